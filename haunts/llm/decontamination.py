"""Detects benchmark contamination in a corpus using spaced-seed hashing, which tolerates word substitutions.

A mask such as ``110111`` selects words from an n-gram, and the hash of the selected words is a seed. Corpus seeds
are joined with benchmark seeds, and each candidate is then verified word by word around the seed hits. The default
masks are lossless: for any three substitutions in thirteen words, at least one mask selects only unchanged words
(Kucherov et al., "Multiseed lossless filtration", 2005). Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from haunts.llm.corpus import (
    ROW_KEY,
    attach,
    let,
    row_key,
    materialize_and_free_shuffle,
    join_texts,
    sanitized_text,
)
from haunts.operators.skew import lookup_join

# Maximum number of benchmark seeds to broadcast. Above this threshold, the join shuffles the corpus seeds.
BROADCAST_SEEDS = 2_000_000


def _mask_positions(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    A benchmark item shorter than the window must match exactly and in full. Items shorter than ``min_item_words``
    are too generic and are ignored. Masks that could miss an overlap raise a ``ValueError``.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("110111", "1101011", "1101000011")
    min_item_words: int = 8

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"no mask finds an overlap whose words {substituted} are replaced"
                )
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError(
                f"no mask fits into an item of {self.min_item_words} words"
            )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps`` columns by matching ``docs`` against ``benchmark(item_id, text)``.

    ``overlaps`` holds one ``item_id, start, end`` struct per matching alignment with a benchmark item. Each spans
    the first to the last matching window, as zero-based, end-exclusive word offsets into the document. Words are
    lowercased runs of letters and digits, and a text without words has no overlaps. Items with identical words are
    deduplicated, keeping the smallest id.
    """
    items = materialize_and_free_shuffle(_distinct_benchmark_items(benchmark, rule))
    alignments = materialize_and_free_shuffle(_find_alignments(docs, items, rule))
    candidate_spans = (
        lookup_join(alignments, items, ["item"])
        .groupBy(*ROW_KEY)
        .agg(_candidate_spans(rule).alias("stretches"))
    )
    overlaps = let(
        _hash_words(col("text")),
        lambda words: _verify_overlaps(words, col("stretches"), rule),
    )
    doc_overlaps = (
        join_texts(docs, materialize_and_free_shuffle(candidate_spans))
        .select(*ROW_KEY, overlaps.alias("overlaps"))
        .distinct()
    )
    return attach(
        docs, materialize_and_free_shuffle(doc_overlaps), _contamination_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap a benchmark item, leaving the rest unchanged."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        flag_contaminated(packed, benchmark, rule)
        .filter(~col("contaminated"))
        .select("row.*")
    )


def _hash_words(text: Column) -> Column:
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word))


def _distinct_benchmark_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Deduplicate benchmark items by word sequence. Return ``words, item_id, item``, where ``item`` is the join key."""
    items = benchmark.groupBy(_hash_words(sanitized_text()).alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    return items.filter(size("words") >= rule.min_item_words).withColumn(
        "item", xxhash64("words")
    )


def _generate_seeds(
    tokenized: DataFrame, key_cols: list[str], rule: OverlapRule
) -> DataFrame:
    """Return ``*key_cols, position, seed`` per mask and word position, skipping masks that run past the end."""
    words = col("words")
    position = col("position")
    seeds = [
        when(
            position + len(mask) <= size(words),
            xxhash64(
                lit(mask_index),
                *[words[position + offset] for offset in _mask_positions(mask)],
            ),
        )
        for mask_index, mask in enumerate(rule.masks)
    ]
    # Use posexplode_outer so the optimizer doesn't tokenize the text a second time just to filter out empty arrays.
    exploded = tokenized.select(
        *key_cols, words, posexplode_outer(words).alias("position", "word")
    )
    return exploded.select(
        *key_cols, position, stack(lit(len(seeds)), *seeds).alias("seed")
    ).dropna(subset="seed")


def _find_alignments(docs: DataFrame, items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the item positions of the first and last seed hit for each document, item and relative shift."""
    seed_index = materialize_and_free_shuffle(
        _generate_seeds(items, ["item"], rule).withColumnRenamed(
            "position", "item_position"
        )
    )
    seed_index = (
        broadcast(seed_index) if seed_index.count() <= BROADCAST_SEEDS else seed_index
    )
    hits = _generate_seeds(
        docs.select(*row_key(), _hash_words(sanitized_text()).alias("words")),
        ROW_KEY,
        rule,
    ).join(seed_index, "seed")
    return hits.groupBy(
        *ROW_KEY, "item", (col("position") - col("item_position")).alias("shift")
    ).agg(
        F.min("item_position").alias("first_hit"),
        F.max("item_position").alias("last_hit"),
    )


def _candidate_spans(rule: OverlapRule) -> Column:
    """Collect one span per alignment: the item's words within a window of the hits, and their document offset."""
    item_start = greatest(col("first_hit") - rule.window, -col("shift"), lit(0))
    span = struct(
        "item_id",
        (item_start + col("shift")).alias("start"),
        F.slice(
            "words", item_start + 1, col("last_hit") + rule.window - item_start
        ).alias("words"),
        least(size("words"), lit(rule.window)).alias("window"),
    )
    return collect_list(span)


def _verify_overlaps(words: Column, spans: Column, rule: OverlapRule) -> Column:
    def verify_span(span: Column) -> Column:
        start, window = span["start"], span["window"]
        min_matches = when(
            window == rule.window, window - rule.substitutions
        ).otherwise(window)
        aligned_length = least(size(span["words"]), size(words) - start)

        def window_matches(offset: Column) -> Column:
            doc_words = F.slice(words, start + offset + 1, window)
            item_words = F.slice(span["words"], offset + 1, window)
            matches = zip_with(
                doc_words, item_words, lambda doc_word, item_word: doc_word == item_word
            )
            return (offset + window <= aligned_length) & (
                size(F.filter(matches, lambda is_match: is_match)) >= min_matches
            )

        def build_overlap(offsets: Column) -> Column:
            first_start = start + array_min(offsets)
            last_start = start + array_max(offsets)
            return struct(
                span["item_id"].alias("item_id"),
                first_start.alias("start"),
                (last_start + window).alias("end"),
            )

        return let(
            F.filter(
                sequence(lit(0), greatest(aligned_length - window, lit(0))),
                window_matches,
            ),
            build_overlap,
        )

    return sort_array(
        F.filter(
            transform(spans, verify_span), lambda overlap: overlap["start"].isNotNull()
        )
    )


def _contamination_columns(overlaps: Column) -> dict[str, Column]:
    overlaps = coalesce(overlaps, array())
    return {"contaminated": size(overlaps) > 0, "overlaps": overlaps}
