"""Remove every long byte substring that occurs more than once in a corpus, using blockwise suffix sorting.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer: the smallest hash among its
fixed-width substrings. Equal windows have equal anchors, so suffixes are partitioned into blocks by anchor, and each
block gets its own suffix array, in which equal windows are adjacent. Consecutive windows usually share an anchor
and are shuffled together as one *piece* of text.

The job finds the unique windows and removes the rest. A unique window has exactly one source location, so results
never need to be joined back to the many copies of a duplicated passage.

1. Mark windows whose anchor occurs only once as unique. This shuffles no text and resolves most of a corpus.
2. Extract the remaining windows as pieces and deduplicate them, with partial aggregation within each task.
3. Sort each block. Anchors with too many distinct pieces to fit in a block are split again using wider anchors.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from haunts.llm.arrays import (
    extract_byte_ranges,
    flatten_bytes,
    limit_arrow_batch_bytes,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
)
from haunts.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    attach,
    let,
    row_key,
    materialize_and_free_shuffle,
    join_texts,
    sanitized_text,
)
from haunts.llm.suffix_sort import SUFFIXES_PER_BUCKET, suffix_array
from haunts.operators.skew import broadcast_if_small

BLOCK_BYTES = 2**20

# Approximate number of windows to compute anchors for at a time.
_SCAN_WINDOWS = 2**16

# Approximate limit on windows per piece, since the anchor never changes in text that repeats with a short period.
_PIECE_WINDOWS = 512

_RUN_SCHEMA = f"{ROW_KEY_SCHEMA}, start bigint, end bigint"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``removed`` (maximal removed ranges as ``start, end`` UTF-8 byte offsets) and ``kept`` (the remaining bytes).

    A byte is removed if it is covered by a substring of ``length`` bytes that also occurs elsewhere in the input, in
    the same text or another. Occurrences may overlap but never span texts. Every occurrence is removed, so no copy
    of a duplicate row keeps its text. Shorter texts, including null and empty ones, are unaffected. ``kept`` is
    binary because a range can end inside a multi-byte character. ``block_bytes`` sets how much text a task sorts at
    a time and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    limit_arrow_batch_bytes(docs.sparkSession)
    texts = docs.select(
        *row_key(),
        lit(0).alias("start"),
        sanitized_text().cast("binary").alias("bytes"),
    )
    texts = texts.filter(F.length("bytes") >= length)
    windows = texts.select(
        *ROW_KEY, "start", (F.length("bytes") - length + 1).alias("end")
    )
    candidates = materialize_and_free_shuffle(
        _subtract_runs(windows, _unique_anchor_runs(texts, length))
    )
    unique_runs = _find_unique_runs(
        _extract_passages(join_texts(docs, candidates), length), length, block_bytes
    )
    repeated_runs = _subtract_runs(
        candidates.select(*ROW_KEY, inline("runs")),
        reduce(DataFrame.union, unique_runs),
    )
    return attach(
        docs,
        materialize_and_free_shuffle(repeated_runs),
        partial(_remove_covered_bytes, length=length),
    )


def _anchor_widths(length: int) -> list[int]:
    """Return ascending widths up to the full window. Wider anchors are more selective but produce more pieces."""
    return sorted({math.ceil(length * fraction) for fraction in (1 / 3, 0.85, 0.97, 1)})


def _unique_anchor_runs(texts: DataFrame, length: int) -> DataFrame:
    runs = _split_by_anchor(texts, length, _anchor_widths(length)[0], with_bytes=False)
    anchors = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"), *_home("start", "end")
    )
    return anchors.filter("occurrences = 1").select(*ROW_KEY, "start", "end")


def _extract_passages(candidates: DataFrame, length: int) -> DataFrame:
    """Return ``ROW_KEY, start, bytes`` for each run of windows."""

    def extract_passage(data: Column, run: Column) -> Column:
        passage = substring(
            data, run["start"] + 1, run["end"] - run["start"] + length - 1
        )
        return struct(run["start"].alias("start"), passage.alias("bytes"))

    passages = let(
        col("text").cast("binary"),
        lambda data: transform("runs", lambda run: extract_passage(data, run)),
    )
    return candidates.select(*ROW_KEY, inline(passages))


def _find_unique_runs(
    passages: DataFrame, length: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames with the runs of windows that occur only once in the passages."""
    for width in _anchor_widths(length):
        pieces = _split_by_anchor(passages, length, width, with_bytes=True)
        pieces = pieces.groupBy("anchor", "bytes").agg(
            count("*").alias("copies"), *_home("start")
        )
        pieces = materialize_and_free_shuffle(
            pieces.withColumn("size", F.length("bytes"))
        )
        anchor_sizes = pieces.groupBy("anchor").agg(F.sum("size").alias("size"))
        skewed_anchors = materialize_and_free_shuffle(
            anchor_sizes.filter(
                (col("size") > block_bytes) & lit(width < length)
            ).select("anchor")
        )
        skewed_anchors = broadcast_if_small(skewed_anchors)
        n_blocks = 1 + (pieces.agg(F.sum("size")).first()[0] or 0) // block_bytes
        non_skewed_pieces = pieces.join(
            skewed_anchors, "anchor", "left_anti"
        ).withColumn("block", pmod(xxhash64("anchor"), n_blocks))
        yield non_skewed_pieces.groupBy("block").applyInArrow(
            lambda block: _unique_runs_in_block(block, length), _RUN_SCHEMA
        )
        if skewed_anchors.isEmpty():
            return
        # Two copies are enough to mark a piece as a duplicate.
        copy_number = explode(sequence(lit(1), least("copies", lit(2))))
        passages = pieces.join(skewed_anchors, "anchor", "left_semi").withColumn(
            "copy", copy_number
        )


def _home(*offset_cols: str) -> list[Column]:
    """Return aggregates for the source location of a single-row group. They are meaningless for larger groups."""
    return [F.min(name).alias(name) for name in (*ROW_KEY, *offset_cols)]


def _subtract_runs(runs: DataFrame, excluded_runs: DataFrame) -> DataFrame:
    """Subtract disjoint subranges from each text's runs, returning ``ROW_KEY, runs`` for texts with any remaining."""
    bounds = runs.select(*ROW_KEY, "start", "end").union(
        excluded_runs.select(*ROW_KEY, "end", "start")
    )
    starts, ends = (collect_list(col(bound).cast("int")) for bound in ("start", "end"))
    remaining = arrays_zip(
        sort_array(array_except(starts, ends)), sort_array(array_except(ends, starts))
    )
    by_text = bounds.repartition(*ROW_KEY).groupBy(*ROW_KEY)
    return by_text.agg(
        remaining.cast("array<struct<start: int, end: int>>").alias("runs")
    ).filter(size("runs") > 0)


def _remove_covered_bytes(runs: Column, length: int) -> dict[str, Column]:
    """Build the ``removed`` byte ranges and ``kept`` bytes from a text's runs of repeated windows."""
    runs = coalesce(runs, array())

    def has_gap_after(index: Column) -> Column:
        return coalesce(
            get(runs, index + 1)["start"] >= get(runs, index)["end"] + length, lit(True)
        )

    starts = F.filter(runs["start"], lambda _, index: has_gap_after(index - 1))
    ends = transform(
        F.filter(runs["end"], lambda _, index: has_gap_after(index)),
        lambda end: end + length - 1,
    )

    def concat_kept_bytes(data: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substring(data, start + 1, end - start).cast("string")

        return array_join(
            zip_with(
                array_prepend(ends, 0),
                array_append(starts, F.length(data)),
                slice_bytes,
            ),
            "",
        )

    return {
        "removed": zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        ),
        "kept": let(sanitized_text().cast("binary"), concat_kept_bytes).cast("binary"),
    }


def _split_by_anchor(
    passages: DataFrame, length: int, width: int, with_bytes: bool
) -> DataFrame:
    """Split ``ROW_KEY, start, bytes`` rows into runs of windows with the same anchor."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            data, offsets = flatten_bytes(batch["bytes"])
            offset_deltas = batch["start"].to_numpy() - offsets[:-1]
            for row_indices, starts, ends, anchors, occurrences in _anchor_runs(
                data, offsets, length, width
            ):
                columns = {name: batch[name].take(row_indices) for name in ROW_KEY}
                columns |= {
                    "start": starts + offset_deltas[row_indices],
                    "end": ends + offset_deltas[row_indices],
                }
                columns |= {
                    "anchor": anchors.view(np.int64),
                    "occurrences": occurrences,
                }
                if with_bytes:
                    columns["bytes"] = extract_byte_ranges(
                        data, starts, ends + length - 1
                    )
                yield pa.record_batch(columns)

    schema = f"{_RUN_SCHEMA}, anchor bigint, occurrences bigint{', bytes binary' if with_bytes else ''}"
    return passages.select(*ROW_KEY, "start", "bytes").mapInArrow(split_batches, schema)


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays with each run's row index, start, end, anchor and anchor occurrence count.

    A text's runs don't depend on adjacent texts, so a retried task produces the same pieces regardless of row order.
    """
    boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
    scan_starts = np.concatenate(
        [
            np.arange(start, end - length + 1, _SCAN_WINDOWS)
            for start, end in pairwise(offsets)
        ]
    )
    for begin, end in pairwise(
        [
            *scan_starts[
                run_start_mask(scan_starts // _SCAN_WINDOWS)
                | ~np.isin(scan_starts, offsets)
            ],
            len(data),
        ]
    ):
        hashes = rolling_hashes(data[begin : end + length - 1], width)
        anchor_positions = _sliding_argmin(hashes, length - width + 1)
        split_mask = run_start_mask(anchor_positions)
        split_mask[
            boundaries[
                slice(
                    *np.searchsorted(boundaries, [begin, begin + len(anchor_positions)])
                )
            ]
            - begin
        ] = True
        starts = begin + np.flatnonzero(split_mask)
        anchors = hashes[anchor_positions[split_mask]]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + length <= offsets[row_indices + 1]
        first_indices = np.flatnonzero(
            run_start_mask(
                anchors,
                row_indices,
                in_bounds,
                (starts - offsets[row_indices]) // _PIECE_WINDOWS,
            )
        )
        ends = np.append(starts[first_indices[1:]], begin + len(anchor_positions))
        runs = (
            row_indices[first_indices],
            starts[first_indices],
            ends,
            anchors[first_indices],
            np.diff(first_indices, append=len(starts)),
        )
        yield tuple(column[in_bounds[first_indices]] for column in runs)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of hashes, comparing only the upper 32 bits."""
    minima = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _unique_runs_in_block(pieces: pa.Table, length: int) -> pa.Table:
    """Return the runs of windows that differ from both of their neighbours in the block's suffix array."""
    anchors = pieces["anchor"].to_numpy()
    # Skip anchors whose pieces are all duplicates, since their windows are already known to be repeated.
    pieces = pieces.filter(np.isin(anchors, anchors[pieces["copies"].to_numpy() == 1]))
    text, offsets = flatten_bytes(pieces["bytes"].combine_chunks())
    positions = concat_ranges(offsets[:-1], offsets[1:] - length + 1)
    is_unique = np.zeros(len(text), bool)
    is_unique[positions] = np.repeat(
        pieces["copies"].to_numpy() == 1, np.diff(offsets) - length + 1
    )

    order = suffix_array(text, positions)
    for begin in range(0, len(order), SUFFIXES_PER_BUCKET):
        neighbours = order[begin : begin + SUFFIXES_PER_BUCKET + 1]
        windows = np.lib.stride_tricks.sliding_window_view(text, length)[neighbours]
        equals_next = (windows[1:] == windows[:-1]).all(axis=1)
        is_unique[neighbours[1:][equals_next]] = is_unique[
            neighbours[:-1][equals_next]
        ] = False

    unique_positions = np.flatnonzero(is_unique)
    row_indices = np.searchsorted(offsets, unique_positions, "right") - 1
    first_indices = np.flatnonzero(
        run_start_mask(row_indices, unique_positions - np.arange(len(unique_positions)))
    )
    locations = pieces.select([*ROW_KEY, "start"]).take(row_indices[first_indices])
    starts = (
        locations["start"].to_numpy()
        + unique_positions[first_indices]
        - offsets[row_indices[first_indices]]
    )
    runs = {
        "start": starts,
        "end": starts + np.diff(first_indices, append=len(unique_positions)),
    }
    return pa.table({name: locations[name] for name in ROW_KEY} | runs)
