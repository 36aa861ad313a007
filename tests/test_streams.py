"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import random
import time
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest
from haunts.sources.catalog import CHECKINS, QUARANTINED_MESSAGES, USER_COUNT
from haunts.sources.tables import SCHEMAS, stream_files
from haunts.streaming import activity, ingest, ranked
from tests import brute
from tests.support import (
    START,
    as_rows,
    checkin_message,
    seed_store,
    rows,
    stored_counts,
    write_file,
)

STORED_CHECKINS = [(10, 1), (10, 2), (10, 3), (11, 1), (11, 2), (12, 3), (12, 4)]
COUNTS = brute.common_counts(STORED_CHECKINS)

# Two batches of synthetic messages. Two of the messages are deliberately invalid.
BATCHES = [
    [checkin_message(4, 10), checkin_message(1, 12), "{bad"],
    [checkin_message(4, 10), checkin_message(0, 10)],
]
PER_VISIT_COUNTS = brute.raised(
    {}, [(1, 2, 2), (1, 2, 3), (1, 3, 4), (2, 1, 3), (2, 2, 4), (3, 3, 4)]
)


@pytest.fixture
def filled(store, home):
    seed_store(store, home, STORED_CHECKINS, COUNTS)
    return store


def read_quarantined_rows(store):
    return rows(store.read(QUARANTINED_MESSAGES), "offset_no", "reason")


@pytest.mark.overlapping
def test_ranked_log_uses_arrival_time_not_delivery_order(filled, feed):
    rng = random.Random(2)
    events = [
        (rng.randint(0, 39), rng.choice([1, 1, 2, 0, -1]), *rng.sample(range(1, 5), 2))
        for _ in range(30)
    ]
    for batch in events[:10], events[10:20], events[20:]:
        payloads = [
            f"{user},{increment},{friend}" for _, increment, user, friend in batch
        ]
        feed.send(payloads, [second for second, *_ in batch])
        ranked.log_ranked_changes(feed.log, None, filled, interval=None)

    counts = COUNTS
    flags = {(user, count, friend): True for (user, friend), count in COUNTS.items()}
    for window in range(4):
        window_events = [
            (user, increment, friend)
            for second, increment, user, friend in events
            if second // 10 == window
        ]
        previous_counts = counts
        counts = brute.raised(counts, window_events)
        for user, friend in brute.raised({}, window_events):
            if (user, friend) in previous_counts:
                flags[user, previous_counts[user, friend], friend] = False
            flags[user, counts[user, friend], friend] = True
    assert rows(filled.read(USER_COUNT)) == as_rows(flags)
    assert stored_counts(filled) == counts


@pytest.mark.overlapping
def test_deduplicates_checkins_and_appends_visits_once_across_restarts(
    spark, filled, feed, home
):
    for batch in BATCHES:
        feed.send(batch)
        unique_df = ingest.append_unique_checkins(
            spark, feed.log, None, str(home / "unique"), interval=None
        )
        valid_df = ingest.append_valid_visits(
            spark, feed.log, "live", str(home / "valid"), interval=None
        )
        ingest.track_checkins(feed.log, None, filled, interval=None)
    assert rows(unique_df, "userid", "venueid") == Counter([(4, 10), (1, 12)])
    assert rows(valid_df, "offset_no") == Counter([(0,), (1,), (3,)])
    assert rows(filled.read(CHECKINS)) == Counter([*STORED_CHECKINS, (10, 4), (12, 1)])


@pytest.mark.overlapping
def test_load_metrics_accumulate_across_batches(filled, feed):
    for batch in *BATCHES, [checkin_message(1, 10), checkin_message(1, 99)]:
        feed.send(batch)
        activity.track_load(feed.log, None, filled, interval=None)
    assert rows(filled.read(activity.STREAM_LOAD)) == Counter(
        [("live", START, 7, 5, 3 + 2 + 3 + 2)]
    )


@pytest.mark.overlapping
def test_late_visits_update_companions_busy_venues_and_visitor_estimates(
    spark, store, home
):
    rng = random.Random(3)
    visits = [
        (rng.randint(1, 5), rng.randint(1, 8), datetime(2024, 1, rng.randint(1, 3), 9))
        for _ in range(70)
    ]
    invalid_records = [
        (1, 0, 3, "2024-01-01 09:00:00", "1", START),
        (None, 1, 3, "2024-01-01 09:00:00", "1", START),
    ]
    for batch_id, batch in enumerate([visits[:30], visits[30:]]):
        records = [
            (venue, user, 3, str(hour.replace(minute=user)), "1", START)
            for venue, user, hour in batch
        ]
        write_file(
            home / "visits" / f"{batch_id}.parquet",
            records + invalid_records,
            SCHEMAS["visits"],
        )
        for tracker in activity.VISIT_TRACKERS.values():
            tracker(
                stream_files(spark, str(home / "visits"), "parquet", SCHEMAS["visits"]),
                store,
                interval=None,
            )

    users_by_hour_venue = brute.sets_by_key(
        ((hour, venue), user) for venue, user, hour in visits
    )
    cooccurrences = brute.sets_by_key(
        (pair, key)
        for key in users_by_hour_venue
        for pair in combinations(sorted(users_by_hour_venue[key]), 2)
    )
    companions = [
        (*pair, len(keys), min(keys)[0].date(), max(keys)[0].date())
        for pair, keys in cooccurrences.items()
    ]
    assert rows(store.read(activity.COMPANIONS)) == Counter(companions)

    visit_counts = Counter((hour, venue) for venue, _, hour in visits)
    busiest = brute.best(
        {key: len(users) for key, users in users_by_hour_venue.items()}
    )
    assert rows(store.read(activity.BUSY_VENUES)) == Counter(
        (*row, visit_counts[row[0], row[2]]) for row in busiest
    )

    visitors = brute.sets_by_key(visit[:2] for visit in visits)
    totals = [
        (venue, count, len(visitors[venue]))
        for venue, count in Counter(visit[0] for visit in visits).items()
    ]
    assert rows(activity.read_visitor_estimates(store)) == Counter(totals)
