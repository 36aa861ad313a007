"""Byte-level BPE with chunk deduplication, so text shared between documents is encoded only once.

Content-defined chunking with a rolling hash splits a passage into the same chunks wherever it appears.
Duplicate chunks are encoded once for the whole corpus, and the remaining text is encoded with its document.
A chunk boundary can fall inside a word, so each boundary is re-encoded in a window that expands until its first and
last tokens match the existing ones. The result is exact: a token sequence is the correct encoding of its text if every
adjacent pair is, and the windows extend past the words that a boundary can affect.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    collect_list,
    inline,
    struct,
    substring,
    transform,
)

from haunts.llm.arrays import (
    SMALL_BATCH_BYTES,
    extract_byte_ranges,
    flatten_bytes,
    flatten_lists,
    limit_arrow_batch_bytes,
    unflatten_lists,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    slice_batches,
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
from haunts.llm.tokenizer import Encoder, broadcast_encoder
from haunts.operators.skew import lookup_join

CHUNK_BYTES = 512

# Number of preceding bytes that determine a chunk boundary, and the minimum distance between boundaries.
_HASH_WINDOW_BYTES = 32

# Number of byte positions hashed at a time.
_SCAN_BYTES = 2**16

# Assembly and boundary repair need about 40 bytes of memory per byte of text, so they use smaller batches.
_ASSEMBLY_BATCH_BYTES = SMALL_BATCH_BYTES


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id, token_ids`` for each row, matching the tokenizers library without added special tokens.

    Null or empty text produces no ids. ``round_trip`` adds a ``decoded`` column with the text decoded from the ids.
    ``chunk_bytes`` is the target chunk size; it never changes the result.
    """
    encoder = _byte_level_encoder(docs, tokenizer_path)
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    occurrences = materialize_and_free_shuffle(
        _find_duplicate_chunks(texts, chunk_bytes)
    )
    encoded = lookup_join(
        occurrences,
        materialize_and_free_shuffle(
            _encode_distinct_chunks(texts, occurrences, encoder)
        ),
        ["digest"],
    )
    chunks_by_doc = encoded.groupBy(*ROW_KEY).agg(
        collect_list(struct("start", "end", "ids")).alias("chunks")
    )
    with_chunks = attach(
        texts,
        chunks_by_doc,
        lambda chunks: {"chunks": chunks},
        listed=occurrences.select("id_key").distinct(),
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_ASSEMBLY_BATCH_BYTES):
            ids, offsets = _assemble_token_ids(
                encoder(), batch["text"], batch["chunks"]
            )
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": unflatten_lists(ids.astype(np.int32), offsets),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": encoder().decode(ids, offsets)} if round_trip else {})
            )

    return with_chunks.mapInArrow(
        assemble,
        f"doc_id bigint, token_ids array<int>{', decoded string' * round_trip}",
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, keeping special tokens. Null lists and unknown ids decode to empty text."""
    encoder = _byte_level_encoder(df, tokenizer_path)

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return encoder().decode(*flatten_lists(token_ids))

    return df.withColumn(
        "decoded", arrow_udf(decode_batch, "string")(array_compact("token_ids"))
    )


def _byte_level_encoder(df: DataFrame, tokenizer_path: str) -> Callable[[], Encoder]:
    limit_arrow_batch_bytes(df.sparkSession, SMALL_BATCH_BYTES)
    encoder = broadcast_encoder(df.sparkSession, tokenizer_path)
    if not encoder().is_lossless:
        raise ValueError(
            f"{tokenizer_path} is not a byte-level tokenizer that keeps its input unchanged"
        )
    return encoder


def _find_duplicate_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return ``digest, ROW_KEY, start, end`` for each occurrence of a chunk that appears more than once."""
    schema = f"{ROW_KEY_SCHEMA}, start int, end int, digest binary"
    chunks = materialize_and_free_shuffle(
        texts.select(*row_key(), "text").mapInArrow(
            partial(_split_into_chunks, chunk_bytes=chunk_bytes), schema
        )
    )
    duplicate_digests = materialize_and_free_shuffle(
        chunks.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return lookup_join(chunks, duplicate_digests, ["digest"], "left_semi").distinct()


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges and digests of each text's chunks, skipping those too short to be worth deduplicating."""
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        boundaries = np.union1d(
            offsets, _content_defined_boundaries(data, offsets, chunk_bytes)
        )
        meets_min_size = np.diff(boundaries) >= chunk_bytes // 4
        starts, ends = boundaries[:-1][meets_min_size], boundaries[1:][meets_min_size]
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        digests = [
            xxhash.xxh3_128_digest(data[start:end]) for start, end in zip(starts, ends)
        ]
        yield pa.record_batch(
            {name: batch[name].take(text_indices) for name in ROW_KEY}
            | {
                "start": (starts - offsets[text_indices]).astype(np.int32),
                "end": (ends - offsets[text_indices]).astype(np.int32),
            }
            | {"digest": pa.array(digests, pa.binary())}
        )


def _content_defined_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the UTF-8 character boundaries where the hash of the preceding window falls within the threshold.

    The window must lie within a single text.
    """
    is_candidate = np.zeros(len(data) + 1, bool)
    for end in range(_HASH_WINDOW_BYTES, len(data), _SCAN_BYTES):
        next_bytes = data[end : end + _SCAN_BYTES]
        hashes = rolling_hashes(
            data[end - _HASH_WINDOW_BYTES : end + len(next_bytes) - 1],
            _HASH_WINDOW_BYTES,
        )
        is_candidate[end : end + len(next_bytes)] = (
            hashes <= (2**64 - 1) // chunk_bytes
        ) & (next_bytes & 0xC0 != 0x80)
    positions = np.flatnonzero(is_candidate)
    positions = positions[
        positions - offsets[np.searchsorted(offsets, positions, "right") - 1]
        >= _HASH_WINDOW_BYTES
    ]
    return positions[np.diff(positions, prepend=0) >= _HASH_WINDOW_BYTES]


def _encode_distinct_chunks(
    texts: DataFrame, occurrences: DataFrame, encoder: Callable[[], Encoder]
) -> DataFrame:
    """Encode the first occurrence of each duplicate chunk. Return ``digest, ids``, with the ids packed as bytes."""
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min(struct(*ROW_KEY, "start", "end")).alias("place")
    )
    chunks_by_doc = first_occurrences.select("digest", "place.*").groupBy(*ROW_KEY)
    chunks_by_doc = materialize_and_free_shuffle(
        chunks_by_doc.agg(
            collect_list(struct("digest", "start", "end")).alias("chunks")
        )
    )

    def extract_chunk(data: Column, chunk: Column) -> Column:
        content = substring(data, chunk["start"] + 1, chunk["end"] - chunk["start"])
        return struct(chunk["digest"].alias("digest"), content.alias("text"))

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = encoder().encode(*flatten_bytes(batch["text"]))
            packed = extract_byte_ranges(
                ids.view(np.uint8),
                offsets[:-1] * ids.itemsize,
                offsets[1:] * ids.itemsize,
            )
            yield pa.record_batch({"digest": batch["digest"], "ids": packed})

    contents = let(
        col("text").cast("binary"),
        lambda data: transform("chunks", lambda chunk: extract_chunk(data, chunk)),
    )
    chunks = (
        join_texts(texts, chunks_by_doc)
        .dropDuplicates(ROW_KEY)
        .select(inline(contents))
    )
    return chunks.mapInArrow(encode_chunks, "digest binary, ids binary")


def _assemble_token_ids(
    encoder: Encoder, texts: pa.Array, encoded_chunks: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and offsets for ``texts``, reusing ``encoded_chunks`` and encoding the gaps between them."""
    data, offsets = flatten_bytes(texts)
    chunks = encoded_chunks.flatten()
    text_starts = np.repeat(
        offsets[:-1], pc.list_value_length(encoded_chunks).fill_null(0).to_numpy()
    )
    starts, ends = (
        text_starts + chunks.field(name).to_numpy() for name in ("start", "end")
    )
    packed, packed_offsets = flatten_bytes(chunks.field("ids"))
    chunk_tokens = (
        packed.view(encoder.id_type),
        packed_offsets // encoder.id_type.itemsize,
    )

    boundaries = np.unique(np.concatenate([offsets, starts, ends]))
    is_gap = ~np.isin(boundaries[:-1], starts)
    gap_tokens = encoder.encode(
        *flatten_bytes(
            extract_byte_ranges(data, boundaries[:-1][is_gap], boundaries[1:][is_gap])
        )
    )
    ids = _repair_chunk_boundaries(
        encoder,
        data,
        offsets,
        _interleave(chunk_tokens, starts, gap_tokens, boundaries[:-1][is_gap]),
        boundaries,
    )
    return ids, np.searchsorted(_token_byte_offsets(encoder, ids), offsets)


def _repair_chunk_boundaries(
    encoder: Encoder,
    data: np.ndarray,
    offsets: np.ndarray,
    ids: np.ndarray,
    boundaries: np.ndarray,
) -> np.ndarray:
    """Re-encode around chunk boundaries so the token ids match those from encoding each text whole."""
    inner_boundaries = np.setdiff1d(boundaries, offsets)
    if not inner_boundaries.size:
        return ids
    token_offsets = _token_byte_offsets(encoder, ids)
    word_offsets = encoder.word_bounds(data, offsets)
    text_indices = np.searchsorted(offsets, inner_boundaries, "right") - 1
    next_word = np.searchsorted(word_offsets, inner_boundaries)
    context_words = np.ones(len(inner_boundaries), np.int64)
    while True:
        byte_starts = np.maximum(
            word_offsets.take(next_word - 1 - context_words, mode="clip"),
            offsets[text_indices],
        )
        byte_ends = np.minimum(
            word_offsets.take(next_word + context_words, mode="clip"),
            offsets[text_indices + 1],
        )
        starts, ends, window_indices = _merge_overlapping_ranges(
            np.searchsorted(token_offsets, byte_starts, "right") - 1,
            np.searchsorted(token_offsets, byte_ends),
        )
        new_ids, new_offsets = encoder.encode(
            *flatten_bytes(
                extract_byte_ranges(data, token_offsets[starts], token_offsets[ends])
            )
        )
        left_matches = (new_ids[new_offsets[:-1]] == ids[starts]) | np.isin(
            token_offsets[starts], offsets
        )
        right_matches = (new_ids[new_offsets[1:] - 1] == ids[ends - 1]) | np.isin(
            token_offsets[ends], offsets
        )
        if (converged := left_matches & right_matches).all():
            break
        context_words[~converged[window_indices]] *= 2
    unchanged_starts = np.append(0, ends)
    unchanged_ends = np.append(starts, len(ids))
    unchanged_tokens = ids[
        concat_ranges(unchanged_starts, unchanged_ends)
    ], sizes_to_offsets(unchanged_ends - unchanged_starts)
    return _interleave(
        unchanged_tokens, unchanged_starts, (new_ids, new_offsets), starts
    )


def _token_byte_offsets(encoder: Encoder, ids: np.ndarray) -> np.ndarray:
    return sizes_to_offsets(pc.binary_length(encoder.spellings).to_numpy()[ids])


def _merge_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping ranges around sorted points. Return the merged starts, ends, and each input's merged index."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    ends = np.maximum.accumulate(ends)
    is_new_range = np.append(True, starts[1:] >= ends[:-1])
    return (
        starts[is_new_range],
        ends[np.roll(is_new_range, -1)],
        np.cumsum(is_new_range) - 1,
    )


def _interleave(
    first: tuple,
    first_positions: np.ndarray,
    second: tuple,
    second_positions: np.ndarray,
) -> np.ndarray:
    """Concatenate the token lists of two ``(ids, offsets)`` pairs, ordered by position."""
    (first_ids, first_offsets), (second_ids, second_offsets) = first, second
    offsets = np.concatenate([first_offsets[:-1], second_offsets + len(first_ids)])
    order = np.argsort(np.concatenate([first_positions, second_positions]))
    return np.concatenate([first_ids, second_ids])[
        concat_ranges(offsets[order], offsets[order + 1])
    ]
