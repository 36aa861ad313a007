"""Exact Jaccard similarity self-join on the word shingles of documents, using vertical partitioning.

Shingles are ordered by hash, and the hash range is split into *fragments*. Every shingle set is split at the same
boundaries, overlaps are counted per fragment, and the partial overlaps are summed per pair (Rong et al., "Fast and
scalable distributed set similarity joins for big data analytics", 2017). Three lossless filters prune the candidates:

1. Exact deduplication: documents with identical sets are reduced to one representative.
2. Unique-shingle filter: a set with too many shingles that occur nowhere else cannot match any other set.
   The leading fragments are enough to detect this.
3. Prefix and positional filter: similar sets must share one of their rarest shingles, at a position early enough
   for the required overlap to still be reachable.

The remaining sets are grouped into bounded-size *blocks* (the ``home`` column), with similar sets co-located. A set
is replicated only to blocks where it has a candidate, so a large cluster of near-duplicates is spread over as many
tasks as it has blocks and fragments. Matches are stored as adjacency lists, one per set and block. Each task reduces
them to match counts and local connected components before any further join.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    reduce,
    row_number,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from haunts.graph.components import connected_components, find_local_roots
from haunts.llm.arrays import (
    hash_to_buckets,
    flatten_lists,
    limit_arrow_batch_bytes,
    unflatten_lists,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    shingle_sets,
    slice_batches,
    split_words,
)
from haunts.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_key,
    materialize_and_free_shuffle,
    split_by_ids,
    join_texts,
    sanitized_text,
)
from haunts.operators.skew import lookup_join

# Approximate number of shingles a task processes at a time when counting frequencies.
SHINGLES_PER_FRAGMENT = 1_500_000

# Approximate total number of shingles per block. Every set counts as at least 1/1000 of this size.
SHINGLES_PER_BLOCK = 400_000

_POSTINGS_SCHEMA = (
    "fragment bigint, shingles array<bigint>, owners array<bigint>, counts array<int>"
)
_SET_SCHEMA = "home bigint, number bigint, size bigint, copies bigint"
_MATCH_TYPE = "struct<number: bigint, size: bigint, copies: bigint, overlap: bigint>"


class SimilarityConfig(NamedTuple):
    """Shingle length (``words``) and the minimum Jaccard similarity (``percent``) for two documents to match."""

    words: int = 5
    percent: int = 80

    def needed(self, size, other_size):
        """Return the minimum overlap required for sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def spare(self, size):
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return size * (100 - self.percent) // 100


class JaccardJoinResult(NamedTuple):
    """The DataFrames returned by ``jaccard_join``.

    ``members``: ``doc_id, n_shingles, set_id`` per input row. ``set_id`` is null for rows ineligible for matching.
    ``sets``: ``set_id, number, leader, copies`` per candidate set, including its smallest id and its row count.
    ``neighbours``: ``number, size, copies, partners`` per set and block, listing the smaller sets it matches there.
    """

    members: DataFrame
    sets: DataFrame
    neighbours: DataFrame

    @property
    def links(self) -> DataFrame:
        """One ``set_id, other_set_id, overlap, union_size`` row per matching pair of distinct sets."""
        neighbours_with_ids = self.neighbours.join(
            self.sets.select("number", "set_id"), "number"
        )
        pairs = neighbours_with_ids.select(
            "set_id", col("size").alias("own_size"), inline("partners")
        )
        pairs = lookup_join(
            pairs,
            self.sets.select("number", col("set_id").alias("other_set_id")),
            ["number"],
        )
        union_size = col("own_size") + col("size") - col("overlap")
        return pairs.select(
            "set_id", "other_set_id", "overlap", union_size.alias("union_size")
        )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    n_fragments: int = 4,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> JaccardJoinResult:
    """Find all pairs of shingle sets that meet the similarity threshold.

    ``n_fragments`` and ``shingles_per_block`` control partitioning only and do not affect which pairs match.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length produces a
    single shingle. Rows with no words or a null ``doc_id`` never match.
    """
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the percentage must be from 1 to 100"
        )
    limit_arrow_batch_bytes(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint"), *row_key(), sanitized_text().alias("text")
    )
    schema = f"doc_id bigint, {ROW_KEY_SCHEMA}, n_shingles bigint, set_id binary, least array<bigint>"
    members = texts.mapInArrow(
        partial(_fingerprint_sets, similarity=similarity), schema
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    members = materialize_and_free_shuffle(
        members.withColumn("set_id", when(is_eligible, col("set_id")))
    )

    candidates = materialize_and_free_shuffle(
        _assign_blocks(
            _find_candidate_sets(texts, members, similarity), shingles_per_block
        )
    )
    candidate_texts = (
        join_texts(docs, candidates)
        .dropDuplicates(ROW_KEY)
        .select("home", "number", "size", "copies", "text")
    )
    sets = materialize_and_free_shuffle(
        candidate_texts.mapInArrow(
            partial(_with_shingles, similarity=similarity),
            f"{_SET_SCHEMA}, shingles array<bigint>",
        )
    )
    return JaccardJoinResult(
        members.select("doc_id", "n_shingles", "set_id"),
        candidates.select("set_id", "number", col("id_key").alias("leader"), "copies"),
        materialize_and_free_shuffle(
            _find_similar_sets(
                materialize_and_free_shuffle(_with_prefixes(sets, similarity)),
                similarity,
                n_fragments,
            )
        ),
    )


def near_duplicate_groups(join_result: JaccardJoinResult) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, n_shingles, component_id, n_links`` for each row.

    ``component_id`` is the smallest id in the row's connected component, or null if ``doc_id`` is null. ``n_links``
    counts the other rows it matches, including exact duplicates. Rows with the same id always share a component.
    """
    local_components = materialize_and_free_shuffle(
        join_result.neighbours.mapInArrow(
            _find_local_components, "number bigint, root bigint, n_links bigint"
        )
    )
    local_components = local_components.join(join_result.sets, "number")
    duplicated_sets = join_result.sets.filter("copies > 1")

    roots = join_result.sets.select(
        col("number").alias("root"), col("leader").alias("centre")
    )
    root_edges = lookup_join(local_components, roots, ["root"]).select(
        "leader", "centre"
    )
    duplicate_edges = lookup_join(
        join_result.members.dropna(subset="set_id"), duplicated_sets, ["set_id"]
    ).select("doc_id", "leader")
    edges = materialize_and_free_shuffle(
        root_edges.union(duplicate_edges).toDF("userid", "friendid")
    )
    nodes = edges.select(
        explode(array("userid", "friendid")).alias("userid")
    ).distinct()
    components = connected_components(nodes, edges).select(
        col("userid").alias("doc_id"), "component_id"
    )

    partial_degrees = local_components.select("set_id", "n_links").union(
        duplicated_sets.select("set_id", col("copies") - 1)
    )
    degrees = materialize_and_free_shuffle(
        partial_degrees.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    )
    joined = lookup_join(join_result.members, degrees, ["set_id"], "left").join(
        components, "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The rows without links, and one row of each group: that with the smallest id, and then the first text."""
    matched = materialize_and_free_shuffle(
        near_duplicate_groups(jaccard_join(docs, similarity)).filter("n_links > 0")
    )
    matched_ids = matched.withColumnRenamed("doc_id", "id_key")
    canonical_docs = split_by_ids(docs, matched_ids.filter("id_key = component_id"))[0]
    first_row = min_by(struct("*"), sanitized_text()).alias("row")
    return split_by_ids(docs, matched_ids)[1].union(
        canonical_docs.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _find_candidate_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per distinct set, pruning sets with too many unique shingles to meet the threshold."""
    sample_fraction = min(1.0, (2.2 * (100 - similarity.percent) + 1) / 100)
    n_fragments = _fragment_count(members, "n_shingles", sample_fraction)

    def build_sampled_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = _batch_shingle_sets(batch, similarity)
            shingles = np.concatenate(sets)
            id_keys = np.repeat(batch["id_key"].to_numpy(), list(map(len, sets)))
            in_sample = _shingle_order_positions(shingles) <= sample_fraction
            yield _build_postings(
                shingles[in_sample], id_keys[in_sample], n_fragments / sample_fraction
            )

    def count_unique_shingles(postings: pa.Table) -> pa.Table:
        """Count each document's shingles in this fragment that occur nowhere else.

        A fragment covers many documents, so the counts are packed into arrays for the shuffle, like the postings.
        """
        _, id_keys, _, totals = _shingle_frequencies(postings)
        id_keys, counts = np.unique(id_keys[totals == 1], return_counts=True)
        buckets = hash_to_buckets(id_keys, n_fragments)
        order = np.argsort(buckets, kind="stable")
        return pa.table(
            _collect_lists_by_key(
                "bucket",
                buckets[order],
                owners=id_keys[order],
                counts=np.int32(counts[order]),
            )
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        id_keys, codes = np.unique(
            flatten_lists(bucket["owners"])[0], return_inverse=True
        )
        return pa.table(
            {
                "id_key": id_keys,
                "own": np.bincount(codes, flatten_lists(bucket["counts"])[0]).astype(
                    int
                ),
            }
        )

    postings = (
        texts.select("id_key", "text")
        .mapInArrow(build_sampled_postings, _POSTINGS_SCHEMA)
        .groupBy("fragment")
    )
    partial_counts = postings.applyInArrow(
        count_unique_shingles, "bucket bigint, owners array<bigint>, counts array<int>"
    )
    unique_counts = partial_counts.groupBy("bucket").applyInArrow(
        sum_partial_counts, "id_key bigint, own bigint"
    )
    by_id = unique_counts.unionByName(
        members.select("id_key", "n_shingles"), allowMissingColumns=True
    ).groupBy("id_key")
    prunable = by_id.agg(
        F.sum("own").alias("own"),
        count("n_shingles").alias("rows"),
        F.max("n_shingles").alias("size"),
    )
    # Counts are aggregated per id and can't be attributed to individual rows, so ids with multiple rows aren't pruned.
    prunable = prunable.filter(
        (col("rows") == 1)
        & (100 * col("own") > (100 - similarity.percent) * col("size"))
    )
    candidates = members.filter(col("set_id").isNotNull()).join(
        prunable, "id_key", "left_anti"
    )
    representative = F.min(
        struct(*ROW_KEY, col("n_shingles").alias("size"), "least")
    ).alias("first")
    return (
        candidates.groupBy("set_id")
        .agg(representative, count("*").alias("copies"))
        .select("set_id", "copies", "first.*")
    )


def _assign_blocks(candidates: DataFrame, shingles_per_block: int) -> DataFrame:
    """Assign each set a surrogate key (``number``) and a block id (``home``).

    Similar sets usually share their smallest shingle hashes, so they tend to land in the same block. Blocks span
    partition boundaries, because a cluster that occupies fewer blocks needs less replication.
    """
    sort_cols = ["least", "set_id"]
    partitioned = candidates.repartitionByRange(*sort_cols).withColumn(
        "base", spark_partition_id() * lit(2**32)
    )
    partition_window = Window.partitionBy("base").orderBy(*sort_cols)
    cumulative_size = F.sum(greatest("size", lit(shingles_per_block // 1000))).over(
        partition_window
    )
    partitioned = materialize_and_free_shuffle(
        partitioned.withColumns(
            {
                "number": col("base") + row_number().over(partition_window),
                "load": cumulative_size,
            }
        )
    )
    # These two DataFrames have only one row per partition.
    partition_totals = partitioned.groupBy("base").agg(F.max("load").alias("total"))
    partition_offsets = partition_totals.select(
        "base",
        (F.sum("total").over(Window.orderBy("base")) - col("total")).alias("earlier"),
    )
    block_id = floor((col("earlier") + col("load")) / shingles_per_block)
    return (
        partitioned.join(broadcast(partition_offsets), "base")
        .withColumn("home", block_id)
        .drop("base", "least", "load", "earlier")
    )


def _with_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each set's rarest shingles as ``prefix``. Those unique to the set are omitted and counted in ``skipped``."""
    n_fragments = _fragment_count(sets, "size")

    def build_block_postings(block: pa.Table) -> pa.Table:
        shingles, _ = flatten_lists(block["shingles"])
        return pa.table(
            _build_postings(
                shingles, np.full(len(shingles), block["home"][0].as_py()), n_fragments
            )
        )

    def find_cross_block_shingles(postings: pa.Table) -> pa.Table:
        shingles, block_ids, counts, totals = _shingle_frequencies(postings)
        shared_indices = np.flatnonzero(totals > counts)
        shared_indices = shared_indices[np.argsort(block_ids[shared_indices])]
        return pa.table(
            _collect_lists_by_key(
                "home",
                block_ids[shared_indices],
                shingles=shingles[shared_indices],
                totals=totals[shared_indices],
            )
        )

    postings = (
        sets.groupBy("home")
        .applyInArrow(build_block_postings, _POSTINGS_SCHEMA)
        .groupBy("fragment")
    )
    cross_block_counts = postings.applyInArrow(
        find_cross_block_shingles,
        "home bigint, shingles array<bigint>, totals array<bigint>",
    )
    schema = (
        f"{_SET_SCHEMA}, shingles array<bigint>, skipped bigint, prefix array<bigint>"
    )
    blocks = sets.groupBy("home").cogroup(cross_block_counts.groupBy("home"))
    prefixed = blocks.applyInArrow(
        lambda block, totals: _compute_prefixes(block, totals, similarity), schema
    )
    return prefixed.filter(F.size("prefix") > 0)


def _find_similar_sets(
    sets: DataFrame, similarity: SimilarityConfig, n_fragments: int
) -> DataFrame:
    """Return ``number, size, copies, partners`` for each set and each block in which it matches smaller sets."""
    size = col("size")
    index_prefix_length = (
        floor(size * (100 - similarity.percent) / (100 + similarity.percent))
        + 1
        - col("skipped")
    )
    prefix_index = sets.select(
        "home",
        explode(F.slice("prefix", 1, greatest(index_prefix_length, lit(0)))).alias(
            "shingle"
        ),
    )
    probes = sets.select(
        "number", col("home").alias("own_home"), explode("prefix").alias("shingle")
    )
    target_blocks = (
        probes.join(prefix_index.distinct(), "shingle")
        .filter("home != own_home")
        .select("number", "home")
        .distinct()
    )
    replicas = (
        sets.drop("home").join(target_blocks, "number").withColumn("guest", lit(True))
    )
    sets_with_replicas = sets.withColumn("guest", lit(False)).unionByName(replicas)

    def extract_segment(fragment: int) -> Column:
        low, high = (
            2**64 * bound // n_fragments - 2**63 for bound in (fragment, fragment + 1)
        )
        return F.filter("shingles", lambda shingle: shingle.between(low, high - 1))

    segment_cols = posexplode(array(*map(extract_segment, range(n_fragments)))).alias(
        "fragment", "segment"
    )
    segments = sets_with_replicas.select("*", segment_cols).select(*_Segment._fields)
    sorted_segments = segments.repartition("home", "fragment").sortWithinPartitions(
        "home", "fragment", "guest", "number"
    )
    schema = f"{_SET_SCHEMA}, partners array<bigint>, sizes array<bigint>, weights array<bigint>, overlaps array<bigint>"
    partial_overlaps = sorted_segments.mapInArrow(
        partial(_partial_overlaps, similarity=similarity), schema
    )

    def add_elementwise(acc: Column, overlaps: Column) -> Column:
        return zip_with(
            acc, overlaps, lambda total, overlap: coalesce(total, lit(0)) + overlap
        )

    total_overlaps = reduce(
        collect_list("overlaps"), array().cast("array<bigint>"), add_elementwise
    )
    pairs = arrays_zip(
        *map(first, ("partners", "sizes", "weights")), total_overlaps
    ).cast(f"array<{_MATCH_TYPE}>")
    candidate_pairs = partial_overlaps.groupBy("home", "number", "size", "copies").agg(
        pairs.alias("pairs")
    )

    def meets_threshold(pair: Column) -> Column:
        return 100 * pair["overlap"] >= similarity.percent * (
            size + pair["size"] - pair["overlap"]
        )

    matches = candidate_pairs.select(
        "number", "size", "copies", F.filter("pairs", meets_threshold).alias("partners")
    )
    return matches.filter(F.size("partners") > 0)


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find connected components within each batch of neighbours, yielding each set's root and matched row count."""
    for batch in filter(len, batches):
        neighbours = batch["partners"].flatten()
        parent_indices = pc.list_parent_indices(batch["partners"])
        endpoints = np.concatenate(
            [batch["number"].take(parent_indices), neighbours.field("number")]
        )
        set_numbers, endpoint_codes = np.unique(endpoints, return_inverse=True)
        neighbour_row_counts = np.concatenate(
            [neighbours.field("copies"), batch["copies"].take(parent_indices)]
        )
        n_links = np.bincount(endpoint_codes.ravel(), neighbour_row_counts).astype(
            np.int64
        )
        roots = set_numbers[
            find_local_roots(len(set_numbers), endpoint_codes.reshape(2, -1))
        ]
        yield pa.record_batch(
            {"number": set_numbers, "root": roots, "n_links": n_links}
        )


def _fragment_count(
    sets: DataFrame, size_col: str, sample_fraction: float = 1.0
) -> int:
    return (
        1
        + int((sets.agg(F.sum(size_col)).first()[0] or 0) * sample_fraction)
        // SHINGLES_PER_FRAGMENT
    )


def _batch_shingle_sets(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> list[np.ndarray]:
    return shingle_sets(split_words(pc.ascii_lower(batch["text"])), similarity.words)


def _fingerprint_sets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = _batch_shingle_sets(batch, similarity)
        fingerprint_cols = {
            "n_shingles": list(map(len, sets)),
            "set_id": list(map(xxhash.xxh3_128_digest, sets)),
            "least": pa.array(
                [shingles[:3] for shingles in sets], pa.list_(pa.int64())
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", *ROW_KEY)} | fingerprint_cols
        )


def _with_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(_batch_shingle_sets(batch, similarity))
        )


def _shingle_order_positions(shingles: np.ndarray) -> np.ndarray:
    """Normalize shingle hashes to their position in the hash range, from 0 to 1."""
    return shingles / 2.0**64 + 0.5


def _collect_lists_by_key(
    key_col: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group consecutive equal keys into one row, collecting each column's values into a list."""
    starts = np.flatnonzero(run_start_mask(keys))
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {key_col: keys[starts]}
        | {name: unflatten_lists(values, offsets) for name, values in columns.items()}
    )


def _build_postings(
    shingles: np.ndarray, owner_ids: np.ndarray, n_fragments: float
) -> pa.RecordBatch:
    """Group distinct shingles by fragment, each with its count and one owner. Pre-aggregating avoids hot keys."""
    order = np.argsort(shingles)
    starts = np.flatnonzero(run_start_mask(shingles[order]))
    distinct_shingles = shingles[order[starts]]
    counts = np.diff(starts, append=len(order)).astype(np.int32)
    fragment_ids = (_shingle_order_positions(distinct_shingles) * n_fragments).astype(
        np.int64
    )
    return _collect_lists_by_key(
        "fragment",
        fragment_ids,
        shingles=distinct_shingles,
        owners=owner_ids[order[starts]],
        counts=counts,
    )


def _shingle_frequencies(postings: pa.Table) -> tuple[np.ndarray, ...]:
    """Flatten a fragment's postings into parallel arrays of shingles, owners, counts and per-shingle totals."""
    shingles, owner_ids, counts = (
        flatten_lists(postings[name])[0] for name in ("shingles", "owners", "counts")
    )
    codes = np.unique(shingles, return_inverse=True)[1]
    return (
        shingles,
        owner_ids,
        counts,
        np.bincount(codes, counts).astype(np.int64)[codes],
    )


def _compute_prefixes(
    block: pa.Table, cross_block_counts: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Add ``skipped`` and ``prefix`` columns to one block.

    ``cross_block_counts`` holds the global frequencies of the block's shingles that also occur in other blocks.
    """
    shingles, offsets = flatten_lists(block["shingles"])
    distinct_shingles, codes, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    frequencies[
        np.searchsorted(
            distinct_shingles, flatten_lists(cross_block_counts["shingles"])[0]
        )
    ] = flatten_lists(cross_block_counts["totals"])[0]
    skipped, prefixes = [], []
    for set_codes in np.split(codes, offsets[1:-1]):
        rarest = set_codes[
            np.argsort(frequencies[set_codes], kind="stable")[
                : similarity.spare(len(set_codes)) + 1
            ]
        ]
        prefixes.append(distinct_shingles[rarest[frequencies[rarest] > 1]])
        skipped.append(len(rarest) - len(prefixes[-1]))
    return block.append_column("skipped", [skipped]).append_column(
        "prefix", pa.array(prefixes, pa.list_(pa.int64()))
    )


class _Segment(NamedTuple):
    """One fragment of a set, either in its assigned block or replicated to another (``guest`` is true)."""

    home: int
    fragment: int
    guest: bool
    number: int
    size: int
    copies: int
    skipped: int
    prefix: np.ndarray
    segment: np.ndarray


def _partial_overlaps(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Index the local segments of one block and fragment at a time, then probe with local and replicated segments."""
    columns = (
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        for batch in batches
    )
    segments = chain.from_iterable(map(_Segment, *values) for values in columns)
    buffer, buffer_size = [], 0
    for (_, _, is_replica), group in groupby(segments, lambda segment: segment[:3]):
        if not is_replica:
            group = list(group)
            count_overlaps = _build_overlap_counter(group, similarity)
        for row in filter(None, map(count_overlaps, group)):
            buffer.append(row)
            if (
                buffer_size := buffer_size + 10 + len(row["partners"])
            ) > SHINGLES_PER_BLOCK:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _build_overlap_counter(
    local_segments: list[_Segment], similarity: SimilarityConfig
) -> Callable[[_Segment], dict | None]:
    """Index the local segments and return a function that counts a probe's overlaps with smaller candidate sets."""
    set_numbers, sizes, copies, skipped = np.array(
        [(seg.number, seg.size, seg.copies, seg.skipped) for seg in local_segments]
    ).T
    prefix_lengths = np.array([len(seg.prefix) for seg in local_segments])
    prefix_index = np.concatenate([seg.prefix for seg in local_segments])
    order = np.argsort(prefix_index)
    prefix_index, set_indices = (
        prefix_index[order],
        np.repeat(np.arange(len(local_segments)), prefix_lengths)[order],
    )
    remaining = (
        sizes[set_indices] - concat_ranges(skipped, skipped + prefix_lengths)[order]
    )

    offsets = sizes_to_offsets([len(seg.segment) for seg in local_segments])
    distinct_shingles, codes = np.unique(
        np.concatenate([seg.segment for seg in local_segments]), return_inverse=True
    )

    def count_overlaps(probe: _Segment) -> dict | None:
        starts = np.searchsorted(prefix_index, probe.prefix)
        ends = np.searchsorted(prefix_index, probe.prefix, "right")
        hits = concat_ranges(starts, ends)
        probe_remaining = np.repeat(
            probe.size - probe.skipped - np.arange(len(starts)), ends - starts
        )
        can_meet_threshold = np.minimum(
            probe_remaining, remaining[hits]
        ) >= similarity.needed(probe.size, sizes[set_indices[hits]])
        candidates = np.flatnonzero(np.bincount(set_indices[hits[can_meet_threshold]]))
        candidates = candidates[
            sizes[candidates] + (set_numbers[candidates] >= probe.number) <= probe.size
        ]
        if not candidates.size:
            return None
        in_probe = np.zeros(len(distinct_shingles), bool)
        in_probe[
            concat_ranges(
                np.searchsorted(distinct_shingles, probe.segment),
                np.searchsorted(distinct_shingles, probe.segment, "right"),
            )
        ] = True
        cumulative_overlap = sizes_to_offsets(
            in_probe[codes[concat_ranges(offsets[candidates], offsets[candidates + 1])]]
        )
        overlaps = np.diff(
            cumulative_overlap[
                sizes_to_offsets(offsets[candidates + 1] - offsets[candidates])
            ]
        )
        probe_fields = {
            "home": probe.home,
            "number": probe.number,
            "size": probe.size,
            "copies": probe.copies,
        }
        return probe_fields | {
            "partners": set_numbers[candidates],
            "sizes": sizes[candidates],
            "weights": copies[candidates],
            "overlaps": overlaps,
        }

    return count_overlaps
