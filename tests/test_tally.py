"""Test per-task pair counting against a pure Python reference implementation."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from haunts.functions.tally import intersect_lists, count_unique_rows, iter_pair_counts

ids = st.one_of(st.integers(-3, 3), st.sampled_from([-(2**63), 2**63 - 1, 2**40]))
member_lists_strategy = st.lists(
    st.tuples(ids, st.integers(0, 9), st.lists(ids, min_size=1, max_size=6)),
    min_size=1,
    max_size=20,
)
ID_LIST_TYPE = pa.list_(pa.int64())


def to_arrow_batches(member_lists, batch_size):
    members, weights, others = zip(*sorted(member_lists))
    return pa.table(
        {
            "member": members,
            "weight": weights,
            "other_member": pa.array(others, ID_LIST_TYPE),
        }
    ).to_batches(batch_size)


@settings(deadline=None)
@given(member_lists_strategy, st.integers(1, 8))
def test_counts_each_pair_once_regardless_of_batch_size(member_lists, batch_size):
    expected_counts = Counter()
    expected_weights = Counter()
    for member, weight, others in member_lists:
        for other in others:
            expected_counts[member, other] += 1
            expected_weights[member, other] += weight
    actual = [
        row
        for pairs in iter_pair_counts(iter(to_arrow_batches(member_lists, batch_size)))
        for row in zip(
            pairs.member, pairs.other, pairs.meetings, pairs.total(pairs.own("weight"))
        )
    ]
    assert actual == [
        (*pair, expected_counts[pair], expected_weights[pair])
        for pair in sorted(expected_counts)
    ]


@settings(deadline=None)
@given(member_lists_strategy)
def test_ranks_by_score_descending_then_id_ascending(member_lists):
    for pairs in iter_pair_counts(iter(to_arrow_batches(member_lists, 100))):
        sort_keys = list(zip(pairs.member, -pairs.meetings, pairs.other))
        expected = [
            sum(other_key[0] == key[0] and other_key <= key for other_key in sort_keys)
            for key in sort_keys
        ]
        assert pairs.ranks(pairs.meetings).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.tuples(st.sets(ids), st.sets(ids)), max_size=8))
def test_intersect_lists_matches_set_intersection(set_pairs):
    left, right = (
        pa.array([sorted(pair[side]) for pair in set_pairs], ID_LIST_TYPE)
        for side in (0, 1)
    )
    row_indices, left_indices, right_indices = intersect_lists(left, right)
    items = left.flatten().to_numpy()[left_indices]
    assert items.tolist() == right.flatten().to_numpy()[right_indices].tolist()
    assert list(zip(row_indices, items)) == [
        (index, item)
        for index, (a, b) in enumerate(set_pairs)
        for item in sorted(a & b)
    ]


def test_count_unique_rows_returns_occurrence_counts():
    assert sorted(
        zip(*count_unique_rows(np.array([1, 2, 1]), np.array([5, 5, 5])))
    ) == [(1, 5, 2), (2, 5, 1)]
