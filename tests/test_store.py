"""Test upserts, multi-table commits and scratch directories."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

from haunts.jobs import layout
from haunts.session import run_concurrently
from haunts.sources.files import HadoopFileSystem
from haunts.sources.parts import Table
from haunts.sources.scratch import create_scratch_dir, scratch_scope, get_checkpoint_dir
from haunts.sources.store import Attach, ConcurrentCommitError, Replace, Store, Upsert
from tests.support import files_of, make_df, outage_at, rows, write_file

PRICES = Table("prices", "item bigint, price bigint", key=("item",), order=("item",))
ITEMS = Table("items", "item bigint", key=("item",))
LOG = Table("log", "item bigint")


def make_upsert(store, table, *records):
    return Upsert(table, make_df(store.spark, records, table.schema))


def test_upsert_keeps_latest_row_per_key_and_preserves_older_snapshots(store):
    first_snapshot = store.snapshot().commit(
        make_upsert(store, PRICES, (1, 10), (2, 20)), make_upsert(store, LOG, (1,))
    )
    first_snapshot.commit(
        make_upsert(store, PRICES, (2, None), (3, 30)),
        make_upsert(store, LOG, (1,)),
        bookmarks={"seen": 2},
    )
    assert rows(store.read(PRICES)) == Counter([(1, 10), (2, None), (3, 30)])
    assert rows(store.read(LOG)) == {(1,): 2}
    assert rows(first_snapshot.read(PRICES)) == Counter([(1, 10), (2, 20)])
    assert store.snapshot().bookmarks == {"seen": 2}


def test_key_only_table_deduplicates_rows(store, tmp_path):
    snapshot = store.snapshot().commit(
        Attach(ITEMS, [write_file(tmp_path / "items", [(1,), (1,)], ITEMS.schema)])
    )
    assert rows(snapshot.read(ITEMS)) == {(1,): 1}
    assert rows(snapshot.commit(make_upsert(store, ITEMS, (1,), (2,))).read(ITEMS)) == {
        (1,): 1,
        (2,): 1,
    }


def test_failed_commit_leaves_all_tables_unchanged(store):
    base_snapshot = store.snapshot().commit(make_upsert(store, PRICES, (1, 10)))
    with outage_at(HadoopFileSystem, "move"):
        base_snapshot.commit(
            make_upsert(store, PRICES, (1, 11)),
            make_upsert(store, LOG, (1,)),
            bookmarks={"seen": 1},
        )
    assert store.snapshot() == base_snapshot
    assert [Path(path).name[:10] for path in layout.find_unreferenced_parts(store)] == [
        "0000000002"
    ]


def test_concurrent_commits_to_different_tables_and_shared_log_succeed(store):
    base_snapshot = store.snapshot()
    base_snapshot.commit(
        make_upsert(store, PRICES, (1, 10)),
        make_upsert(store, LOG, (1,)),
        bookmarks={"one": 1},
    )
    base_snapshot.commit(
        make_upsert(store, ITEMS, (2,)),
        make_upsert(store, LOG, (2,)),
        bookmarks={"other": 1},
    )
    assert [rows(store.read(table)) for table in (PRICES, ITEMS, LOG)] == [
        {(1, 10): 1},
        {(2,): 1},
        {(1,): 1, (2,): 1},
    ]
    assert store.snapshot().bookmarks == {"one": 1, "other": 1}


def test_concurrent_commit_to_same_keyed_table_or_bookmark_fails(store):
    base_snapshot = store.snapshot()
    base_snapshot.commit(make_upsert(store, PRICES, (1, 10)), bookmarks={"seen": 1})
    with pytest.raises(ConcurrentCommitError):
        base_snapshot.commit(make_upsert(store, PRICES, (1, 11)))
    with pytest.raises(ConcurrentCommitError):
        base_snapshot.commit(bookmarks={"seen": 1})
    assert rows(store.read(PRICES)) == {(1, 10): 1}


@pytest.mark.parametrize("bulk", [0, 2000])
def test_compaction_preserves_rows_and_deletions(cramped, home, monkeypatch, bulk):
    monkeypatch.setattr(layout, "SMALL_PARTS", 2)
    store = Store(cramped, home)
    tombstone = Upsert(
        PRICES,
        make_df(store.spark, [(2, None, True)], f"{PRICES.schema}, deleted boolean"),
    )
    first_snapshot = store.snapshot().commit(
        make_upsert(store, PRICES, *((item, 0) for item in range(1 - bulk, 4)))
    )
    snapshot = first_snapshot.commit(tombstone)
    for step in range(3):
        changes = (
            make_upsert(store, PRICES, (1, step)),
            make_upsert(store, ITEMS, (9,), (step,)),
            make_upsert(store, LOG, (9,)),
        )
        snapshot = snapshot.commit(*changes)
    layout.compact_small_parts(snapshot)
    assert store.snapshot().parts_of(PRICES)[:-1] == (
        first_snapshot.parts_of(PRICES) if bulk else []
    )
    layout.merge_parts(store)
    snapshot = store.snapshot()
    assert {len(snapshot.parts_of(table)) for table in snapshot.all_tables()} == {1}
    assert rows(snapshot.read(PRICES).filter("item > 0")) == Counter([(1, 2), (3, 0)])
    assert rows(snapshot.read(ITEMS)) == Counter([(0,), (1,), (2,), (9,)])
    assert rows(snapshot.read(LOG)) == {(9,): 3}


def test_commit_does_not_conflict_with_concurrent_compaction(store):
    base_snapshot = (
        store.snapshot()
        .commit(make_upsert(store, PRICES, (1, 10), (2, 20)))
        .commit(make_upsert(store, PRICES, (1, 11)))
    )
    layout.merge_parts(store)
    latest_snapshot = base_snapshot.commit(make_upsert(store, PRICES, (2, 21)))
    assert len(latest_snapshot.parts_of(PRICES)) == 2
    assert rows(latest_snapshot.read(PRICES)) == Counter([(1, 11), (2, 21)])
    assert rows(latest_snapshot.changes_since(base_snapshot, PRICES)) == {
        (2, 21, False): 1
    }


def test_key_lookups_return_latest_rows(session, tmp_path):
    store = Store(session, tmp_path)
    snapshot = store.snapshot().commit(
        Replace(PRICES, session.range(20_000).selectExpr("id AS item", "id AS price"))
    )
    snapshot = snapshot.commit(make_upsert(store, PRICES, (5, 50), (6, 60)))
    lookup_keys = make_df(session, [(4,), (5,), (-1,)], ITEMS.schema)
    assert rows(snapshot.look_up(lookup_keys, PRICES)) == Counter(
        [(4, 4), (5, 50), (-1, None)]
    )
    assert rows(
        snapshot.read(PRICES, matching=lookup_keys.union(lookup_keys))
    ) == Counter([(4, 4), (5, 50)])


def test_rows_are_written_in_table_sort_order(store):
    store.snapshot().commit(make_upsert(store, PRICES, (3, 0), (1, 0), (2, 0)))
    assert sum(files_of(store, PRICES), []) == [(1, 0), (2, 0), (3, 0)]


def test_scratch_dirs_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_dir = Path(create_scratch_dir(spark, "lasting"))
    with scratch_scope():
        scoped_dir = Path(
            *run_concurrently(spark, lambda: create_scratch_dir(spark, "passing"))
        )
        assert scoped_dir.exists()
    assert not scoped_dir.exists()
    assert outer_dir.exists()
    assert outer_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
