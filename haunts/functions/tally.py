"""Task-local counting of pair co-occurrences in Arrow batches of member lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Approximate number of member list entries per slice, chosen to fit in the CPU cache.
MAX_SLICE_ENTRIES = 100_000


class PairCounts:
    """Co-occurrence counts (``meetings``) for the pairs in a batch, sorted by ``member`` and then ``other``.

    Each input row holds one member's columns and a member list, stored as one ``other_<column>`` array per column.
    Each list entry is one co-occurrence. A member that appears in its own row's list produces a self-pair.
    """

    def __init__(self, batch: pa.RecordBatch):
        self._rosters = batch
        member_ids = batch["member"].to_numpy()
        other_ids = batch["other_member"].flatten().to_numpy()
        row_indices = batch["other_member"].value_parent_indices().to_numpy()
        keys = _composite_keys(
            np.unique(member_ids, return_inverse=True)[1][row_indices], other_ids
        )
        self._entries = np.argsort(keys)
        self._rows = row_indices[self._entries]
        self._starts = _run_starts(keys[self._entries])
        self.member = member_ids[self._rows[self._starts]]
        self.other = other_ids[self._entries[self._starts]]
        self.meetings = np.diff(self._starts, append=len(keys))

    def own(self, column: str) -> np.ndarray:
        """Return the column's value on the ``member`` side of each co-occurrence."""
        return self._rosters[column].to_numpy()[self._rows]

    def theirs(self, column: str) -> np.ndarray:
        """Return the column's value on the ``other`` side of each co-occurrence."""
        return self._rosters[f"other_{column}"].flatten().to_numpy()[self._entries]

    def total(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-co-occurrence values by pair using ``reducer`` (sum by default)."""
        return reducer.reduceat(values, self._starts)

    def trait(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a member-level attribute for the ``member`` and ``other`` sides of each pair."""
        return self.own(column)[self._starts], self.theirs(column)[self._starts]

    def list_trait(self, column: str) -> tuple[pa.ListArray, pa.ListArray]:
        """Like ``trait``, but for an array column."""
        member_lists = self._rosters[column]
        other_lists = self._rosters[f"other_{column}"].flatten()
        return member_lists.take(self._rows[self._starts]), other_lists.take(
            self._entries[self._starts]
        )

    def ranks(self, scores: np.ndarray) -> np.ndarray:
        """Return each pair's 1-based rank within its ``member``, by descending score and then ascending ``other``."""
        starts = _run_starts(self.member)
        group_offsets = np.repeat(starts, np.diff(starts, append=len(scores)))
        ranks = np.empty_like(group_offsets)
        ranks[np.lexsort((-scores, group_offsets))] = (
            np.arange(1, len(scores) + 1) - group_offsets
        )
        return ranks

    def select(self, mask: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
        """Return ``member``, ``other`` and the given per-pair columns, filtered by ``mask``."""
        return [column[mask] for column in (self.member, self.other, *columns)]


def iter_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[PairCounts]:
    """Count pairs in bounded slices without splitting a member's rows. Batches must be sorted by ``member``."""
    buffered = []
    for batch in batches:
        starts = _run_starts(batch["member"].to_numpy())[1:]
        slice_ids = (
            batch["other_member"].offsets.to_numpy()[starts] // MAX_SLICE_ENTRIES
        )
        offset = 0
        for boundary in starts[_run_starts(slice_ids)]:
            yield PairCounts(pa.concat_batches([*buffered, batch[offset:boundary]]))
            buffered, offset = [], boundary
        buffered.append(batch[offset:])
    if buffered:
        yield PairCounts(pa.concat_batches(buffered))


def count_unique_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct rows of the given columns, plus a column of occurrence counts."""
    table = pa.table(list(columns), names=[str(index) for index in range(len(columns))])
    counts = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return [column.to_numpy() for column in counts.columns]


def intersect_lists(
    left: pa.ListArray, right: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect integer lists row by row. Return each match's row index and its index in each flattened input."""
    left_items = left.flatten().to_numpy()
    row_indices = np.concatenate(
        [side.value_parent_indices().to_numpy() for side in (left, right)]
    )
    keys = _composite_keys(
        row_indices, np.concatenate([left_items, right.flatten().to_numpy()])
    )
    _, left_indices, right_indices = np.intersect1d(
        keys[: len(left_items)],
        keys[len(left_items) :],
        assume_unique=True,
        return_indices=True,
    )
    return row_indices[left_indices], left_indices, right_indices


def _composite_keys(positions: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Pack each (position, id) into one integer sort key. Ids are dense-ranked if the key would overflow int64."""
    if not len(ids):
        return positions
    span = int(ids.max()) - int(ids.min()) + 1
    if span * (int(positions.max()) + 1) < 2**63:
        return positions * span + (ids.astype(np.int64) - ids.min())
    return _composite_keys(positions, np.unique(ids, return_inverse=True)[1])


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
