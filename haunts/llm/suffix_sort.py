"""Blockwise suffix sorting with a difference cover, for a block of text within a single task.

For any two positions there is a shift below ``PERIOD`` that maps both into the cover sample. Once the sample's
suffixes are ranked, two suffixes that share their first ``PERIOD`` bytes can be ordered by comparing two ranks,
regardless of the length of their common prefix. Suffixes can therefore be sorted one bucket at a time, with only the
sample ranks as additional memory (Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007).
"""

import numpy as np

from haunts.llm.arrays import run_start_mask

# Every residue modulo PERIOD is the difference of two elements of the cover.
PERIOD = 21
DIFFERENCE_COVER = (0, 1, 4, 14, 16)

SUFFIXES_PER_BUCKET = 2**16

# A sort key packs the start index of the suffix's tie group, followed by this many bytes, into a 64-bit integer.
_KEY_BYTES = 5
_MAX_POSITIONS = 2 ** (63 - 8 * _KEY_BYTES)

_COVER_INDICES = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFTS = np.argmax(_IN_COVER[:, None, :] & _IN_COVER[None, :, :], axis=2)


def suffix_array(
    text: np.ndarray, positions: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
) -> np.ndarray:
    """Sort distinct ``positions`` in a byte array by the lexicographic order of the suffixes that start there."""
    padded = np.concatenate([text, np.zeros(PERIOD + 8, np.uint8)])
    words = np.ndarray(len(text) + PERIOD, ">u8", padded, strides=(1,))
    ranks = _sample_ranks(words, len(text))
    prefixes = _bytes_at(words, positions)
    splitters = np.unique(np.sort(prefixes)[bucket_size::bucket_size])
    buckets = np.searchsorted(splitters, prefixes, "right")
    return np.concatenate(
        [
            _sort_bucket(words, ranks, positions[buckets == bucket])
            for bucket in range(len(splitters) + 1)
        ]
    )


class _SortState:
    """Partially sorted suffixes. ``heads`` holds the start index of each suffix's tie group."""

    def __init__(self, words: np.ndarray, positions: np.ndarray):
        """Initialize the order by sorting on the first ``PERIOD`` bytes."""
        if len(positions) > _MAX_POSITIONS:
            raise ValueError("the text is too long to be sorted as one block")
        self.order = positions.copy()
        self.heads = np.zeros(len(positions), np.int64)
        self.tied = np.arange(len(positions))
        for depth in range(0, PERIOD, _KEY_BYTES):
            self.split(_bytes_at(words, self.order[self.tied] + depth))

    def split(self, keys: np.ndarray) -> None:
        """Refine each tie group by sorting on one additional key per tied suffix."""
        keys = (self.heads[self.tied] << 8 * _KEY_BYTES) | keys
        key_order = np.argsort(keys, kind="stable")
        self.order[self.tied] = self.order[self.tied[key_order]]
        is_group_start = run_start_mask(keys[key_order])
        self.heads[self.tied] = np.maximum.accumulate(self.tied * is_group_start)
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]


def _bytes_at(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    # NumPy shifts a large temporary in place and leaves it big-endian, so a view would swap its bytes.
    return (words[positions] >> np.uint64(64 - 8 * _KEY_BYTES)).astype(np.int64)


def _sample_indices(positions: np.ndarray) -> np.ndarray:
    """Map sampled text positions to their indices in the cover sample."""
    periods = positions // PERIOD
    return (
        periods * len(DIFFERENCE_COVER) + _COVER_INDICES[positions - periods * PERIOD]
    )


def _sample_ranks(words: np.ndarray, text_length: int) -> np.ndarray:
    """Rank the sample's suffixes by prefix doubling. Positions past the end rank lowest, the furthest first."""
    sample = np.add.outer(
        np.arange(0, text_length + PERIOD, PERIOD), DIFFERENCE_COVER
    ).ravel()
    state = _SortState(words, sample[sample < text_length])
    ranks = np.arange(len(sample))[::-1].copy()
    n_past_end = len(sample) - len(state.order)
    active_indices = np.arange(len(state.order))
    stride = len(DIFFERENCE_COVER)
    while active_indices.size:
        ranks[_sample_indices(state.order[active_indices])] = (
            n_past_end + state.heads[active_indices]
        )
        active_indices = state.tied
        state.split(ranks[_sample_indices(state.order[active_indices]) + stride])
        stride *= 2
    return ranks


def _sort_bucket(
    words: np.ndarray, ranks: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Sort by prefix, then quicksort all tie groups at once, comparing suffixes by sample ranks."""
    state = _SortState(words, positions)
    while state.tied.size:
        tied_positions = state.order[state.tied]
        group_starts = np.flatnonzero(run_start_mask(state.heads[state.tied]))
        group_sizes = np.diff(group_starts, append=len(tied_positions))
        pivots = np.repeat(tied_positions[group_starts + group_sizes // 2], group_sizes)
        shifts = _SHIFTS[tied_positions % PERIOD, pivots % PERIOD]
        state.split(
            1
            + np.sign(
                ranks[_sample_indices(tied_positions + shifts)]
                - ranks[_sample_indices(pivots + shifts)]
            )
        )
    return state.order
