"""Compare built-in queries with their reference SQL on sample and edge-case data, and test them on empty input."""

from collections import Counter

import duckdb
import pytest

from haunts.plans.listing import all_queries, get_reference_sql
from haunts.sources.tables import SCHEMAS, table_path
from tests import town

pytestmark = pytest.mark.overlapping


@pytest.fixture(params=["sample", "town"])
def data_dir(request, town_dir):
    return (
        town_dir
        if request.param == "town"
        else str(request.getfixturevalue("samples") / "sf0.001")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return town.write_data_dir(tmp_path_factory.mktemp("empty"), {})


def to_row_multiset(table, columns):
    def normalise(value):
        return (
            round(value, 9)
            if isinstance(value, float)
            else tuple(value) if isinstance(value, list) else value
        )

    return Counter(
        tuple(normalise(row[name]) for name in columns) for row in table.to_pylist()
    )


def assert_matches_reference_sql(spark, data_dir, query_name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(get_reference_sql(query_name)).to_arrow_table()
    actual = all_queries()[query_name](spark, data_dir).toArrow()
    assert expected.num_rows > 0
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert to_row_multiset(actual, actual.column_names) == to_row_multiset(
        expected, actual.column_names
    )


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if get_reference_sql(name)]
)
def test_query_matches_reference_sql(standard, data_dir, name):
    assert_matches_reference_sql(standard, data_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "producer_lateness",
        "compact_user_count",
        "serve_friend_lookups",
        "serve_pair_lookups",
        "serve_venue_lookups",
        "stream_pair_emitter",
        "stream_counts_growing_history",
        "stream_same_day_companions",
        "stream_load_by_interval",
    ],
)
def test_query_matches_reference_sql_with_all_keys_split(cramped, town_dir, name):
    assert_matches_reference_sql(cramped, town_dir, name)


@pytest.mark.parametrize("name", all_queries())
def test_query_returns_no_rows_for_empty_tables(standard, empty_dir, name):
    assert all_queries()[name](standard, empty_dir).collect() == []
