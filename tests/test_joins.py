"""Splitting hot keys must not change join or ranking results."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from haunts.operators import skew
from haunts.operators.ranking import join_top_n, number_rows
from haunts.session import TASK_ROWS, shuffle_partition_count
from tests.support import make_df, rows, session_with

LEFT = [
    (key, value)
    for key, size in {1: 40, None: 30, 2: 3, 3: 1}.items()
    for value in range(size)
] + [(1, 0)]
RIGHT = [
    (key, value)
    for key, size in {1: 12, None: 2, 2: 1, 4: 20}.items()
    for value in range(size)
]


@pytest.fixture
def left(session):
    return make_df(session, LEFT, "key bigint, own bigint")


@pytest.fixture
def right(session):
    return make_df(session, RIGHT, "key bigint, theirs bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(left, right, how):
    assert rows(skew.lookup_join(left, right, ["key"], how)) == rows(
        left.join(right, "key", how)
    )


def test_grid_join_matches_native_join(left, right):
    assert rows(skew.grid_join(left, right, ["key"])) == rows(left.join(right, "key"))


def test_lookup_join_handles_unsplit_keys_beyond_broadcast_limit(
    left, right, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    assert rows(skew.lookup_join(left, right, ["key"], "left")) == rows(
        left.join(right, "key", "left")
    )


def test_grid_join_distributes_hot_key_across_partitions(spark):
    session = session_with(spark, {TASK_ROWS.key: 400})
    skewed_df = make_df(
        session, [(1, value) for value in range(400)], "key bigint, own bigint"
    )
    joined = skew.grid_join(skewed_df, skewed_df.toDF("key", "theirs"), ["key"])
    partition_sizes = rows(joined, spark_partition_id()).values()
    assert sum(partition_sizes) == 400**2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_shuffle_partition_count_scales_with_row_count(spark):
    session = session_with(spark, {"spark.sql.shuffle.partitions": 8000})
    cores = spark.sparkContext.defaultParallelism
    partition_counts = [
        shuffle_partition_count(session, row_count)
        for row_count in (0, 100, 10**6, 10**9, 10**12)
    ]
    assert partition_counts == [1, 1, min(cores, 100), 1000, 8000]


def test_group_sizes(left):
    sizes = Counter(key for key, _ in LEFT)
    expected = [(key, value, sizes[key]) for key, value in LEFT if key is not None]
    assert rows(skew.with_group_size(left, "key", "size")) == Counter(expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    skewed_df = spark.range(300).selectExpr("IF(id < 290, 0, id) AS key", "id")
    expected = [(0, value, 290 - value) for value in range(290)] + [
        (value, value, 1) for value in range(290, 300)
    ]
    assert rows(number_rows(skewed_df, ["key"], [desc("id")], "number")) == Counter(
        expected
    )


def test_join_top_n_applies_per_row_limit(session, right):
    requests = make_df(
        session, [(1, 5), (4, 1), (4, 16), (2, 9), (9, 3)], "key bigint, depth bigint"
    )
    joined = join_top_n(requests, right.dropna(), ["key"], "theirs", "depth")
    expected_counts = [(1, 5, 5), (4, 1, 1), (4, 16, 16), (2, 9, 1)]
    assert rows(joined) == Counter(
        (key, limit, value)
        for key, limit, count in expected_counts
        for value in range(count)
    )
