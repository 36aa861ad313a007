"""Helpers for vectorized text processing on flat NumPy arrays with offsets."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Approximate bytes of text a task processes at a time. A single longer text is never split.
SLICE_BYTES = 3 * 2**20

# Operators that don't aggregate across texts gain nothing from batches larger than this.
SMALL_BATCH_BYTES = 3 * 2**18

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# An odd 64-bit multiplier with well-mixed bits.
_HASH_MULTIPLIER = 0xC2B2AE3D27D4EB4F


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    ``codes`` holds each word's index in ``vocabulary``, ``owners`` the index of its text,
    and ``counts`` the number of words per text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def limit_arrow_batch_bytes(spark: SparkSession, size: int = SLICE_BYTES) -> None:
    """Limit Arrow batches to about ``size`` bytes for the rest of the session, unless a limit is already set.

    Spark's default suits narrow rows. A batch of full texts is held in several copies in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, size)


def release_memory() -> None:
    """Return unused Arrow and C allocator memory to the OS. A reused worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of about ``size`` bytes without splitting a text. An empty array gives one empty slice."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // size)) + 1
    return map(slice, [0, *boundaries.tolist()], [*boundaries.tolist(), len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches, which are limited by row count, into batches with about ``size`` bytes in ``column``."""
    for batch in filter(len, batches):
        for row_slice in iter_text_slices(batch[column], size):
            yield batch[row_slice]
            release_memory()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array | np.ndarray], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` slice by slice to get one value per text. Texts must not be null."""

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [pa.array(func(texts[row_slice])) for row_slice in iter_text_slices(texts)]
        )
        release_memory()
        return values

    return arrow_udf(apply, return_type)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    offsets = sizes_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first index and wherever any key differs from its previous value."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy each half-open byte range into an Arrow binary array."""
    view = memoryview(data)
    # Arrow never releases a memoryview that it is given, which would keep all of ``data`` alive.
    return pa.array(
        [
            view[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        pa.binary(),
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of all lists, and their offsets."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. The inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
    return TokenizedTexts(
        encoded.dictionary,
        codes[non_empty],
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def shingle_sets(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so its shingles don't extend into the next one.
    starts = sizes_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = hashes[words.codes]
    shingles = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        shingles += padded[step : step + len(shingles)]
        shingles *= np.uint64(_HASH_MULTIPLIER)
        shingles ^= shingles >> np.uint64(32)
    sizes = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    sorted_runs = (
        np.sort(shingles[start : start + size].view(np.int64))
        for start, size in zip(starts, sizes)
    )
    return [
        np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]]) for run in sorted_runs
    ]


def hash_to_buckets(values: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash 64-bit integers evenly into buckets, regardless of patterns in the input."""
    return (
        (values.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)) >> np.uint64(32)
    ).view(np.int64) % num_buckets


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each ``width``-byte window by doubling. Only the high bits are well mixed."""
    hashes = (data + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, current_width, 2**64))
            + hashes[step:]
        )
        current_width += step
    return hashes
