"""Tests that jobs avoid unnecessary writes and broadcasts of large tables."""

import re
from collections import Counter
from itertools import pairwise, permutations

import pytest

from haunts.graph import propagation
from haunts.jobs.maintain import recount
from haunts.jobs.updates import increment_counts
from haunts.sources.files import HadoopFileSystem
from haunts.sources.store import Store
from tests.support import make_df, live_rows, rows, session_with

HOT_VENUE_CHECKINS = [(1, user * 7919) for user in range(60)]
HOT_VENUE_COUNTS = dict.fromkeys(
    permutations([user for _, user in HOT_VENUE_CHECKINS], 2), 1
)


@pytest.fixture
def drafts(monkeypatch):
    """Count the temporary directories created under each parent directory."""
    temp_dir_counts = Counter()
    original = HadoopFileSystem.make_temporary_folder

    def counting_wrapper(fs, parent, *args):
        temp_dir_counts[parent] += 1
        return original(fs, parent, *args)

    monkeypatch.setattr(HadoopFileSystem, "make_temporary_folder", counting_wrapper)
    return temp_dir_counts


def test_bulk_increments_write_ranked_rows_without_staging(cramped, home, drafts):
    store = Store(cramped, home)
    increments_df = cramped.range(600).selectExpr(
        "id AS userid", "xxhash64(id) AS friendid", "2L AS raises"
    )
    store.update(lambda snapshot: increment_counts(snapshot, increments_df).changes)
    assert live_rows(store) == rows(increments_df)
    assert drafts[f"{store.root}/user_count"] == 0


def test_core_estimates_are_not_broadcast_every_iteration(
    standard, monkeypatch, capsys
):
    session = session_with(standard, {})
    original = propagation.materialize_measured

    def explain_and_materialize(df, metric):
        if df.sparkSession is session:
            df.explain()
        return original(df, metric)

    monkeypatch.setattr(propagation, "materialize_measured", explain_and_materialize)
    cycle_with_tail = [(*pair, 3) for pair in [*pairwise(range(308)), (0, 299)]]
    edges_df = make_df(
        session, cycle_with_tail, "userid bigint, friendid bigint, weight bigint"
    )
    assert rows(propagation.core_numbers(edges_df), "core_number") == {
        (2,): 300,
        (1,): 8,
    }
    plans = capsys.readouterr().out
    assert "LeftAnti" in plans
    assert not re.search("BroadcastHashJoin.*(Inner|LeftAnti)", plans)
