"""Tests for the jobs that load and maintain the store, using a history small enough to verify by hand."""

from collections import Counter
from datetime import date
from itertools import groupby

import pytest

from haunts.jobs.backlog import fold_pairs
from haunts.jobs.maintain import compact_ranked, expire_checkins, repair_ranked
from haunts.sources.catalog import (
    OFFSETS,
    QUARANTINED_MESSAGES,
    USER_COUNT,
    USER_FRIEND,
)
from haunts.sources.files import HadoopFileSystem
from haunts.sources.store import Upsert
from tests import brute
from tests.support import (
    FakeMessageLog,
    checkin_message,
    files_of,
    seed_store,
    make_df,
    outage_at,
    rows,
)

HISTORY = [(1, 10), (2, 10), (3, 10), (1, 11), (2, 11), (3, 12), (1, 10), (4, 12)]
COUNTS = brute.raised({}, [(1, 2, 2), (1, 1, 3), (2, 1, 3), (3, 1, 4)])

# Synthetic, deliberately malformed input lines.
BAD_LINES = ["{bad", "{bad", checkin_message("5", 10)]


@pytest.fixture
def history(home):
    history_dir = home / "history"
    history_dir.mkdir()
    lines = [checkin_message(user, venue) for user, venue in HISTORY[:-1]]
    (history_dir / "0.txt").write_text("\n".join(lines) + "\n")
    (history_dir / "1.txt").write_text(
        "\n".join([*BAD_LINES, '{"userid": 4, "venueid": 12}'])
    )
    return str(history_dir)


def test_backlog_is_applied_exactly_once(store, home):
    seed_store(store, home, counts={(1, 2): 5, (7, 8): None})
    offsets = [("counter", "live", 0, 1), ("monitor", "live", 0, 0)]
    store.snapshot().commit(
        Upsert(OFFSETS, make_df(store.spark, offsets, OFFSETS.schema))
    )
    feed = FakeMessageLog(home / "feed")
    feed.send(["1,100,2", "1,1,2", "2,1,1", "3,1,3"])
    with outage_at(HadoopFileSystem, "create_text"):
        fold_pairs(feed.log, None, "counter", store)
    assert rows(fold_pairs(feed.log, None, "counter", store)) == Counter(
        [(1, 2, 5, 2, 7), (2, 1, None, 2, 2)]
    )
    assert fold_pairs(feed.log, None, "counter", store).isEmpty()
    assert sum(files_of(store, USER_FRIEND), []) == [(1, 2, 7), (2, 1, 2), (7, 8, None)]
    assert rows(store.read(OFFSETS)) == Counter([("counter", "live", 0, 4), offsets[1]])
    assert rows(store.read(QUARANTINED_MESSAGES), "offset_no", "reason") == {
        (3, "self_pair"): 1
    }


@pytest.mark.overlapping
def test_repair_and_compact_ranked_table(store, home):
    seed_store(store, home, counts=COUNTS)
    corrupt_rows = [
        (1, 2, 2, False),
        (1, 7, 3, True),
        (2, 2, 1, None),
        (5, 1, 6, True),
        (5, 1, 7, None),
    ]
    store.snapshot().commit(
        Upsert(USER_COUNT, make_df(store.spark, corrupt_rows, USER_COUNT.schema))
    )
    assert rows(repair_ranked(store)) == Counter(
        [(1, 2, 2, True), (1, 7, 3, False), (2, 2, 1, True), (5, 1, 6, False)]
    )
    assert repair_ranked(store).isEmpty()
    assert (5, 1, 7, None) in rows(store.read(USER_COUNT))
    compact_ranked(store)
    sorted_keys = sorted(
        (user, -count, friend) for (user, friend), count in COUNTS.items()
    )
    assert sum(files_of(store, USER_COUNT), []) == [
        (user, -count, friend, True) for user, count, friend in sorted_keys
    ]
