"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from haunts.llm.chunked_bpe import encode
from haunts.llm.corpus import materialize_and_free_shuffle
from haunts.llm.decontamination import drop_contaminated
from haunts.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from haunts.llm.line_dedup import drop_common_lines
from haunts.llm.quality import drop_low_quality, fit_quality
from haunts.llm.queries import BYTE_TOKENIZER, QUALITY_HOLDOUT, read, get_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Null and blank texts are always dropped."""
    return drop_low_quality(
        docs, fit_quality(docs, QUALITY_HOLDOUT.training_labels(spark, sf_dir))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines and recompute ``n_chars``. Drop documents that become blank; null text becomes empty."""
    row_without_text = struct("*").withField("text", lit("")).alias("row")
    cleaned = drop_common_lines(docs.select("doc_id", "text", row_without_text))
    filtered = cleaned.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    result = filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
    return result.withColumn("n_chars", length("text").cast("bigint"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Rows with no words or a null id are always kept."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` for each document. Null or empty text produces no tokens."""
    return encode(docs, get_tokenizer_path(BYTE_TOKENIZER)).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
