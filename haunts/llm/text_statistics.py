"""Text quality statistics that distinguish prose from noise in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haunts.llm.arrays import flatten_bytes, run_start_mask, shingle_sets, split_words

_PUNCTUATION = ".,;:'\"()-?"

# Byte classes whose relative frequency is measured for each text.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "line_ends": "\n",
    "sentence_marks": _PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
}

STATISTICS = (
    "log_words",
    "log_word_length",
    "byte_entropy",
    *BYTE_CLASSES,
    "short_words",
    "words_without_letters",
    "repeated_words",
    "top_word",
    "repeated_trigrams",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text.

    All but the first three are ratios, square-root transformed to stabilize their variance.
    """
    data, offsets = flatten_bytes(texts)
    byte_freqs = np.zeros((len(texts), 256))
    for row_freqs, text in zip(byte_freqs, np.split(data, offsets[1:-1])):
        row_freqs[:] = np.bincount(text, minlength=256) / max(len(text), 1)
    entropy = -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1)

    words = split_words(texts)
    n_words = np.maximum(words.counts, 1)
    pairs = np.sort(words.owners << 32 | words.codes)
    starts = np.flatnonzero(run_start_mask(pairs))
    text_indices = pairs[starts] >> 32
    codes = pairs[starts] & 0xFFFFFFFF
    counts = np.diff(starts, append=len(pairs))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_indices, counts)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(text_indices, word_values[codes] * counts, len(texts)) / n_words
        )

    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    n_distinct_trigrams = np.array(
        [max(len(shingles), 1) for shingles in shingle_sets(words, 3)]
    )
    ratios = [
        *(
            byte_freqs[:, list(chars.encode())].sum(axis=1)
            for chars in BYTE_CLASSES.values()
        ),
        mean_per_text(has_letter & (lengths <= 3)),
        mean_per_text(~has_letter),
        (words.counts - np.bincount(text_indices, minlength=len(texts))) / n_words,
        np.maximum(top_word_counts - 1, 0) / n_words,
        1 - n_distinct_trigrams / np.maximum(words.counts - 2, 1),
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(mean_per_text(lengths)),
            entropy,
            *np.sqrt(ratios),
        ]
    )
