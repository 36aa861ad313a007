"""Queries that apply each corpus operator to a data directory's ``documents`` table, returning one row per document.

Large outputs are reported as counts and digests. Tokenizer files are loaded from ``tokenizer_dir``, which defaults
to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    reduce,
    sha2,
    size,
    transform,
)

from haunts.llm import chunked_bpe, pii, quality, toxicity
from haunts.llm.decontamination import flag_contaminated
from haunts.llm.jaccard_join import (
    SimilarityConfig,
    jaccard_join,
    near_duplicate_groups,
)
from haunts.llm.line_dedup import drop_common_lines
from haunts.llm.pii_rules import RULES
from haunts.llm.substring_dedup import remove_repeated_substrings
from haunts.llm.token_files import read_token_files, write_token_files
from haunts.sources.scratch import create_scratch_dir
from haunts.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


class Holdout(NamedTuple):
    """A label column in the ``labels`` table and the fold of documents held out from training."""

    label: str
    folds: int
    fold: int

    def held_out(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.folds == self.fold

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", col(self.label).alias("label"))


TOXICITY_HOLDOUT = Holdout("toxic", folds=3, fold=1)
QUALITY_HOLDOUT = Holdout("quality", folds=4, fold=2)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs = _read_texts(spark, data_dir)
    model = toxicity.fit_toxicity(
        docs, TOXICITY_HOLDOUT.training_labels(spark, data_dir)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), TOXICITY_HOLDOUT, toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training."""
    docs = _read_texts(spark, data_dir)
    model = quality.fit_quality(docs, QUALITY_HOLDOUT.training_labels(spark, data_dir))
    return _select_predictions(
        quality.score_quality(docs, model), QUALITY_HOLDOUT, quality.THRESHOLD
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, count of matched ``benchmark`` items and longest overlap in words."""
    flagged = flag_contaminated(
        _read_texts(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        _array_size(array_distinct("overlaps.item_id")).alias("n_items"),
        coalesce(array_max(_span_lengths("overlaps")), lit(0))
        .cast("bigint")
        .alias("longest_overlap"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after line deduplication.

    A line of at least 20 characters that appears in three or more documents is kept only in the highest ``doc_id``.
    """
    cleaned = drop_common_lines(_read_texts(spark, data_dir), min_chars=20, min_docs=3)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


COMMON_LINES_SQL = r"""
with parts as (select doc_id, string_split(coalesce(text, ''), chr(10)) as parts from documents),
lines as (select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as place from parts),
keyed as (
    select *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as line_key
    from lines),
common as (
    select line_key, max(doc_id) as keeper from keyed where length(line_key) >= 20
    group by line_key having count(distinct doc_id) >= 3),
judged as (select *, coalesce(keeper <> doc_id, false) as dropped from keyed left join common using (line_key))
select doc_id, count(*) as n_lines, count(*) filter (where dropped) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by place) filter (where not dropped), '')) as kept_sha256
from judged group by doc_id
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph.

    Documents are linked when their 3-word shingles have a Jaccard similarity of at least 90%.
    """
    return near_duplicate_groups(
        jaccard_join(
            _read_texts(spark, data_dir), SimilarityConfig(words=3, percent=90)
        )
    )


JACCARD_COMPONENTS_SQL = r"""
with recursive words as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents),
placed as (select doc_id, len(words) as n, unnest(words) as word, generate_subscripts(words, 1) as place from words),
shingles as (
    select distinct doc_id, concat_ws(' ', word, lead(word) over text_order, lead(word, 2) over text_order) as shingle
    from placed window text_order as (partition by doc_id order by place)
    qualify place <= greatest(n - 2, 1)),
sizes as (select doc_id, count(shingle) as n_shingles from words left join shingles using (doc_id) group by doc_id),
shared as (
    select a.doc_id, b.doc_id as other_id, count(*) as n
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id group by all),
links as (
    select shared.doc_id, other_id from shared
    join sizes a on a.doc_id = shared.doc_id join sizes b on b.doc_id = other_id
    where 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, other_id) as (
    select doc_id, doc_id from sizes
    union select reached.doc_id, links.other_id from reached join links on links.doc_id = reached.other_id)
select doc_id, n_shingles,
       (select min(other_id) from reached where reached.doc_id = sizes.doc_id) as component_id,
       (select count(*) from links where links.doc_id = sizes.doc_id) as n_links
from sizes
"""


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 200-byte substring that occurs more than once."""
    n_removed = reduce(
        _span_lengths("removed"),
        lit(0).cast("bigint"),
        lambda total, length: total + length,
    )
    return remove_repeated_substrings(_read_texts(spark, data_dir), length=200).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        _array_size(col("removed")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return chunked_bpe.encode(
        _read_texts(spark, data_dir), tokenizer_path, round_trip=True
    ).select(
        "doc_id",
        _array_size(col("token_ids")).alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the rule matches, plus all spans, including learned ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return _array_size(F.filter(rule_spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    docs = _read_texts(spark, data_dir)
    rule_spans = F.filter("spans", lambda span: ~span.learned)
    return pii.with_spans(docs, pii.find_pii(docs)).select(
        "doc_id",
        *map(count_matches, RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_files_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files with end-of-document id 1, then read back each document's offset, token count and checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir),
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored: DataFrame, holdout: Holdout, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", holdout.held_out().alias("held_out"), "score", predicted
    )


def _array_size(items: Column) -> Column:
    return size(items).cast("bigint")


def _span_lengths(spans_col: str) -> Column:
    return transform(spans_col, lambda span: span["end"] - span["start"])
