"""Tests for reports and serving queries on small synthetic inputs with hand-computed expected results."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from haunts.operators.counts import with_upsert_status
from haunts.operators.visits import get_latest_ratings
from haunts.plans import messages, stored, suggestions
from haunts.plans.counts import venue_pair_load
from haunts.sources.tables import SCHEMAS
from tests import town
from tests.support import START, make_df, rows

pytestmark = pytest.mark.overlapping

MAY = datetime(2024, 5, 31, 23, 59, 59)
JUNE = datetime(2024, 6, 1)

# User 1 has a superseded row, a tie, two live rows for one friend and four friends. User 2 has no live rows.
RANKED_ROWS = [
    (1, 9, 5, False),
    (1, 4, 7, True),
    (1, 4, 6, True),
    (1, 6, 8, True),
    (1, 5, 8, True),
    (1, 1, 5, True),
]
RANKED_ROWS += [(2, 3, 1, False), (2, 2, 1, None)]


@pytest.fixture
def result(spark, home):
    def run_query(query, *columns, **tables):
        result_df = query(spark, town.write_data_dir(home, tables))
        return sorted(
            map(tuple, result_df.select(*columns or result_df.columns).collect()),
            key=str,
        )

    return run_query


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def make_visit(
    venueid, userid, received_at=MAY, rating=3, created_at=str(MAY), key="1"
):
    return venueid, userid, rating, created_at, key, received_at


def make_request(request_id, kind, userid=None, friendid=None, venueid=None):
    return request_id, START, kind, userid, friendid, venueid


def test_producer_lateness(result):
    timings = [(0, 10), (20, 31), (15, 31), (5, 40), (90, 50)]
    visits = [
        make_visit(
            1, 1, timestamp_at(arrival_time), created_at=str(timestamp_at(event_time))
        )
        for event_time, arrival_time in timings
    ]
    visits += [
        make_visit(1, 1, timestamp_at(60), created_at="noon"),
        make_visit(None, None, timestamp_at(0), created_at=None, key=None),
    ]
    assert result(messages.producer_lateness, visits=visits) == [
        ("1", 6, 1, 3, 35, 1),
        (None, 1, 1, 0, None, 0),
    ]


def test_consumer_lag(result):
    log_entries = [
        ("app", 0, 3, 0),
        ("app", 0, 5, 9),
        ("app", 0, 8, 7),
        ("app", 1, 0, 2),
        ("web", 0, 0, 1),
    ]
    log = [
        (topic, partition, offset, timestamp_at(second), None, "")
        for topic, partition, offset, second in log_entries
    ]
    offsets = [("slow", "app", 0, 5), ("slow", "app", 2, 40)]
    assert result(
        messages.consumer_lag, checkin_messages=log, consumer_offsets=offsets
    ) == [
        ("slow", "app", 0, 5, 9, 2, timestamp_at(7)),
        ("slow", "app", 1, None, 1, 1, timestamp_at(2)),
        ("slow", "app", 2, 40, None, 0, None),
    ]


def test_valid_visits(result):
    valid = [
        make_visit(1, 1),
        make_visit(1, 1),
        make_visit(-1, 2, rating=-9, created_at=" ", key=" "),
    ]
    invalid = [
        make_visit(0, 3),
        make_visit(1, 0),
        make_visit(None, 3),
        make_visit(1, 3, rating=None),
        make_visit(1, 3, created_at=""),
    ]
    invalid += [make_visit(1, 3, key=""), make_visit(1, 3, key=None)]
    assert result(messages.valid_visits, "userid", visits=valid + invalid) == [
        (1,),
        (1,),
        (2,),
    ]


def test_pair_symmetry(result):
    symmetric_counts = [(1, 2, 3), (2, 1, 3), (1, 3, None), (3, 1, None), (4, 4, 1)]
    counts = [
        *symmetric_counts,
        (1, 4, 2),
        (4, 1, 3),
        (5, 1, 7),
        (1, 6, None),
        (2, 3, None),
        (3, 2, 0),
    ]
    assert result(stored.audit_pair_symmetry, user_friend=counts) == [
        (1, 4, 2, 3, "unequal"),
        (1, 5, None, 7, "one_way"),
        (1, 6, None, None, "one_way"),
        (2, 3, None, 0, "unequal"),
    ]


def test_count_drift(result):
    checkins = [(10, 1), (10, 2), (10, 2), (11, 1), (11, 2), (12, 0), (12, 1)]
    counts = [(1, 2, 2), (2, 1, 5), (0, 1, None), (3, 4, 1), (4, 3, None), (1, 1, 9)]
    assert result(stored.audit_count_drift, checkins=checkins, user_friend=counts) == [
        (0, 1, 0, 1, -1),
        (1, 0, 0, 1, -1),
        (2, 1, 5, 2, 3),
        (3, 4, 1, 0, 1),
    ]


def test_live_friend_lists(result):
    assert result(stored.top3_live_friends, user_count=RANKED_ROWS) == [
        (1, [8, 6, 7], [6, 4, 4]),
        (2, [], []),
    ]


def test_friend_lookups(result):
    lookups = [
        make_request(1, "friends", 1),
        make_request(2, "friends", 2),
        make_request(3, "friends"),
        make_request(4, "pair", 1, 8),
    ]
    assert result(
        stored.serve_friend_lookups, user_count=RANKED_ROWS, lookups=lookups
    ) == [
        (1, 1, 1, 8, 6),
        (1, 2, 1, 6, 4),
        (1, 3, 1, 7, 4),
        (2, 0, 2, None, None),
        (3, 0, None, None, None),
    ]


def test_pair_lookups(result):
    requested_pairs = [(1, 2), (2, 1), (1, 3), (1, None), (1, 2)]
    lookups = [
        *(
            make_request(request_id, "pair", *pair)
            for request_id, pair in enumerate(requested_pairs)
        ),
        make_request(9, "Pair", 1, 2),
    ]
    assert result(
        stored.serve_pair_lookups,
        user_friend=[(1, 2, 4), (1, 3, None)],
        lookups=lookups,
    ) == [
        (0, 1, 2, True, 4),
        (1, 2, 1, False, None),
        (2, 1, 3, True, None),
        (3, 1, None, False, None),
        (4, 1, 2, True, 4),
    ]


def test_upsert_status(spark):
    existing_df = make_df(
        spark,
        [(1, 2, 5), (1, 3, None), (1, 4, None), (1, 5, 1)],
        SCHEMAS["user_friend"],
    )
    updates_df = make_df(
        spark, [(1, 2, 5), (1, 3, 2), (2, 1, 5)], SCHEMAS["user_friend"]
    )
    expected = [
        (1, 2, 5, "replaced"),
        (1, 3, 2, "replaced"),
        (1, 4, None, "kept"),
        (1, 5, 1, "kept"),
    ]
    assert rows(with_upsert_status(existing_df, updates_df)) == Counter(
        [*expected, (2, 1, 5, "inserted")]
    )


def test_selects_latest_in_range_rating(spark):
    ratings = [
        (1, MAY, 5),
        (1, JUNE, 1),
        (1, JUNE, 2),
        (1, START, 6),
        (1, START, None),
        (2, MAY, -1),
        (None, MAY, 3),
    ]
    visits = [make_visit(10, *fields) for fields in [*ratings, (0, MAY, 0)]]
    assert rows(
        get_latest_ratings(make_df(spark, visits, SCHEMAS["visits"]))
    ) == Counter([(10, 1, 2), (10, 0, 0)])


def test_venue_pair_load(result):
    visits = [
        make_visit(*pair)
        for pair in [
            (0, 0),
            (0, 1),
            (0, 1),
            (0, 2),
            (7, 1),
            (7, 2),
            (8, 1),
            (8, None),
            (None, 1),
        ]
    ]
    assert result(venue_pair_load, visits=visits) == [
        (0, 4, 3, 6, 0.75),
        (7, 2, 2, 2, 0.25),
        (8, 1, 1, 0, 0.0),
    ]


def test_venue_pair_share_is_zero_when_there_are_no_pairs(result):
    assert result(venue_pair_load, visits=[make_visit(8, 1)]) == [(8, 1, 1, 0, 0.0)]


def test_suggestion_changes(result):
    past_visits = [
        make_visit(friend, user) for friend in (2, 3, 4) for user in (1, friend)
    ]
    june_friend_by_venue = {20: 2, 21: 5, 22: 5}
    future_visits = [
        make_visit(venue, user, JUNE)
        for venue, friend in june_friend_by_venue.items()
        for user in (1, friend)
    ]
    assert result(
        suggestions.suggestion_changes,
        visits=past_visits + future_visits + future_visits,
    ) == [
        (1, 3, 2, 3, "moved"),
        (1, 4, 3, None, "removed"),
        (1, 5, None, 2, "added"),
        (5, 1, None, 1, "added"),
    ]


def test_suggestion_backtest(result):
    past_visits = [make_visit(10, user) for user in (0, 1, 2, 3)]
    future_visits = [
        make_visit(10, 0, JUNE),
        make_visit(10, 1, JUNE),
        make_visit(11, 0, JUNE),
        make_visit(11, 1, JUNE),
        make_visit(12, 2, JUNE),
    ]
    assert result(
        suggestions.suggestion_backtest,
        visits=[*past_visits, *future_visits, make_visit(None, 3, JUNE)],
    ) == [
        (1, 4, 3, 2, 2 / 3),
        (2, 4, 3, 0, 0.0),
        (3, 4, 0, 0, None),
    ]
