"""Batch tokenization using a Hugging Face ``tokenizers`` file."""

import json
from collections.abc import Callable
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from haunts.llm.arrays import unflatten_bytes, flatten_bytes, sizes_to_offsets

# Limits for each worker's token id cache: word count and bytes per word. Its two Arrow arrays total about 25 MB.
REMEMBERED_WORDS = 700_000
_MAX_CACHED_BYTES = 48

# New words are appended as zero-copy chunks. The cache is compacted once it exceeds this many chunks.
_MAX_CACHED_PIECES = 256

_WORDS_PER_CALL = 500

# Normalizers and leading pre-tokenizers for which text before a word boundary cannot affect the tokens after it.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Encoder:
    """Produces the same token ids as ``tokenizers``, without added special tokens, truncation or padding.

    If the tokenizer is known to encode words independently, each distinct word is encoded only once,
    which is about ten times faster. Otherwise texts are encoded without splitting.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._settings = {
            name: value
            for name, value in json.loads(definition).items()
            if name != "model"
        }
        self._remembered = pa.table(
            {name: pa.array([], pa.large_binary()) for name in ("word", "ids")}
        )
        self.id_type = np.dtype(
            "<u2" if max(self._library.get_vocab().values()) < 2**16 else "<u4"
        )

    @property
    def is_lossless(self) -> bool:
        """Whether a text's tokens always decode to its exact original bytes."""
        pre_tokenizer = self._settings["pre_tokenizer"] or {}
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        return (
            is_byte_level
            and not self._settings["normalizer"]
            and self._has_plain_added_tokens
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts delimited by byte ``offsets``. Return flat token ids and per-text token offsets."""
        boundaries = self.word_bounds(data, offsets) if self._splits_words else offsets
        segments = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._packed_ids(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(self.id_type),
            id_offsets[np.searchsorted(boundaries, offsets)] // self.id_type.itemsize,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode byte-level token ids into texts, skipping unknown ids and replacing invalid UTF-8."""
        in_vocab = (ids >= 0) & (ids < len(self.spellings))
        data, byte_offsets = flatten_bytes(
            self.spellings.take(pa.array(ids, mask=~in_vocab)).fill_null(b"")
        )
        texts = unflatten_bytes(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted byte offsets of text and word boundaries.

        A word ends before a space or newline, or between a lowercase ASCII letter and a period or comma.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = 2 + np.flatnonzero(
            (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
        )
        is_boundary[space_indices] = ~self._may_end_space[
            data[space_indices - 2], data[space_indices - 1]
        ]
        punct_indices = 1 + np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[punct_indices] = (data[punct_indices - 1] >= ord("a")) & (
            data[punct_indices - 1] <= ord("z")
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    @cached_property
    def spellings(self) -> pa.Array:
        """Lookup table from token id to bytes for a byte-level vocabulary."""
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {256 + i: byte for i, byte in enumerate(unprintable)}
        vocab = self._library.get_vocab(with_added_tokens=False)
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode()
            for token in self._settings["added_tokens"]
        }
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )

    @cached_property
    def _may_end_space(self) -> np.ndarray:
        """Lookup table of whether a UTF-8 string may end in whitespace, indexed by its last two bytes."""
        table = np.zeros((256, 256), bool)
        for space in filter(str.isspace, map(chr, range(2**16))):
            *prefix, last_byte = space.encode()
            table[prefix[-1] if prefix else slice(None), last_byte] = True
        return table

    @property
    def _has_plain_added_tokens(self) -> bool:
        """Whether all added tokens match regardless of context and never span a word boundary."""
        return not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in self._settings["added_tokens"]
        )

    @cached_property
    def _splits_words(self) -> bool:
        normalizer = self._settings["normalizer"]
        pre_tokenizer = self._settings["pre_tokenizer"] or {}
        normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
        first_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
        return (
            self._has_plain_added_tokens
            and all(step in _WORD_NORMALIZERS for step in normalizers)
            and any(
                first_pre_tokenizer | supported == first_pre_tokenizer
                for supported in _WORD_PRE_TOKENIZERS
            )
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, tokenizing only cache misses. ``words`` must be distinct."""
        # Building the hash table on the input words and probing it with the cache takes less memory than the reverse.
        word_indices = pc.index_in(self._remembered["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        cached_ids = (
            self._remembered["ids"].filter(word_indices.is_valid()).combine_chunks()
        )
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        if not miss_indices.size:
            return cached_ids.take(np.argsort(hit_indices))
        batches = batched(
            miss_indices.tolist(), _WORDS_PER_CALL if self._splits_words else 1
        )
        new_ids = pa.concat_arrays(
            [self._ask_library(words.take(list(batch))) for batch in batches]
        )
        self._remember(pa.table({"word": words.take(miss_indices), "ids": new_ids}))
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _ask_library(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._library.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        sizes = (
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            * self.id_type.itemsize
        )
        return unflatten_bytes(
            np.array(encoding.ids, self.id_type).view(np.uint8), sizes_to_offsets(sizes)
        )

    def _remember(self, new_entries: pa.Table) -> None:
        if len(self._remembered) > REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first are the most likely to recur.
            self._remembered = self._remembered[: REMEMBERED_WORDS * 3 // 4]
        if self._remembered["word"].num_chunks > _MAX_CACHED_PIECES:
            self._remembered = self._remembered.combine_chunks()
        is_cacheable = pc.less_equal(
            pc.binary_length(new_entries["word"]), _MAX_CACHED_BYTES
        )
        self._remembered = pa.concat_tables(
            [self._remembered, new_entries.filter(is_cacheable)]
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer and return a getter that lazily creates one encoder per worker, reused across tasks."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder
