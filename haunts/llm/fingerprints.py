"""FracMinHash text sketches, implemented as native column expressions.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Its size grows with the text, and
sampling is consistent: a shingle is kept either for every text that contains it or for none. This supports
containment queries, such as finding a paragraph in a book, and lets sketches be merged by set union
(Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022).

A sketch is an ascending ``array<bigint>``. It is empty for null or blank text, and may be empty for short text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    conv,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from haunts.llm.corpus import let, sanitized_text
from haunts.operators.skew import lookup_join

SHINGLE_WORDS = 5
SCALE = 8

_MAX_HASH = 2**63 - 1


def with_sketches(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``sketch`` column. Identical texts produce identical sketches."""
    return docs.withColumn("sketch", sketch(sanitized_text(), scale, shingle_words))


def sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    return sort_array(
        array_distinct(downsample_sketch(shingle_hashes(text, shingle_words), scale))
    )


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a 63-bit hash for each shingle of ``shingle_words`` lowercased words.

    A shorter text produces a single shingle, and a text without words produces none.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda start: _hash_shingle(
                [get(words, start + offset) for offset in range(shingle_words)]
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    return let(array_remove(split(lower(text), r"\s+"), ""), hash_shingles)


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger scale. Sketches can be compared or merged only at the same scale."""
    if scale < 1:
        raise ValueError("scale must be at least 1")
    return F.filter(hashes, lambda value: value <= _MAX_HASH // scale)


def merge(first: Column, second: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(first, second))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` that also occur in ``whole``.

    If ``part`` is empty, return 1 when ``whole`` is also empty (identical sketches always match) and 0 otherwise.
    """
    fraction = try_divide(size(array_intersect(part, whole)), size(part))
    return coalesce(fraction, (size(whole) == 0).cast("double"))


def resemblance(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Return 1 if both sketches are empty."""
    jaccard = try_divide(
        size(array_intersect(first, second)), size(array_union(first, second))
    )
    return coalesce(jaccard, lit(1.0))


def containment_in_corpus(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``doc_id, containment``: the estimated fraction of each document found anywhere in ``corpus``.

    Both inputs should be materialized tables with a ``sketch`` column. The merged corpus sketch is stored as one row
    per hash, so it has no size limit. Rows are aggregated by ``doc_id``, and an empty sketch yields null.
    """
    corpus_hashes = corpus.select(
        explode("sketch").alias("hash"), lit(True).alias("held")
    ).distinct()
    doc_hashes = docs.select("doc_id", explode_outer("sketch").alias("hash"))
    fraction = try_divide(count("held"), count("hash"))
    return (
        lookup_join(doc_hashes, corpus_hashes, ["hash"], "left")
        .groupBy("doc_id")
        .agg(fraction.alias("containment"))
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string of 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Deserialize a sketch encoded by ``sketch_to_hex``."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda hex_hash: conv(hex_hash, 16, 10).cast("bigint"))


def _hash_shingle(words: list[Column]) -> Column:
    return shiftrightunsigned(xxhash64(*words), 1)
