"""Compare pair counts and rankings with brute-force results, with and without hot-venue isolation and key splitting."""

from collections import Counter
from fractions import Fraction

import pytest

from haunts.operators import insight, sizing, suggest
from haunts.operators.overlap import Overlaps
from haunts.operators.pairs import (
    as_memberships,
    common_counts,
    compute_common_venue_increments,
    compute_visit_increments,
)
from haunts.operators.rosters import Rosters
from haunts.operators.similarity import find_similar_users
from haunts.sources.catalog import CHECKINS
from tests import brute, town
from tests.support import as_rows, make_df, rows

pytestmark = pytest.mark.overlapping

SAMPLE_CHECKINS = town.generate_checkins()
VENUES_BY_USER = brute.venues_by_user(SAMPLE_CHECKINS)
VISITORS_BY_VENUE = brute.sets_by_key(SAMPLE_CHECKINS)
COUNTS = brute.common_counts(SAMPLE_CHECKINS)
JACCARD = {
    (user, friend): count / len(VENUES_BY_USER[user] | VENUES_BY_USER[friend])
    for (user, friend), count in COUNTS.items()
}
SUGGESTION_SCHEMA = (
    "userid bigint, friend_rank int, friendid bigint, common_count bigint"
)


@pytest.fixture
def checkins(session):
    return make_df(session, SAMPLE_CHECKINS, CHECKINS.schema)


def test_only_constrained_session_triggers_skew_handling(checkins, cramped):
    is_constrained = checkins.sparkSession is cramped
    assert Overlaps(as_memberships(checkins)).has_crowds == is_constrained
    assert Rosters(as_memberships(checkins)).splits_members == is_constrained


def test_common_counts(checkins):
    assert rows(common_counts(checkins)) == as_rows(COUNTS)
    assert sum(COUNTS.values()) == sum(
        len(users) * (len(users) - 1) for users in VISITORS_BY_VENUE.values()
    )


def test_common_venue_increments_match_difference_of_full_recounts(session):
    existing_checkins = SAMPLE_CHECKINS[::2]
    new_checkins = SAMPLE_CHECKINS[1::2]
    increments = compute_common_venue_increments(
        make_df(session, new_checkins, CHECKINS.schema),
        make_df(session, existing_checkins, CHECKINS.schema),
    )
    assert rows(increments) == as_rows(
        Counter(COUNTS) - Counter(brute.common_counts(existing_checkins))
    )


def test_each_visit_increments_pair_counts_with_existing_visitors(session, checkins):
    visits = [
        (venue, user, 1 + user % 3)
        for venue, user in town.generate_checkins(seed=5, size=40)
    ] + [(999, 1, 2)]
    events = [
        (user, visit_count, friend)
        for venue, user, visit_count in visits
        for friend in VISITORS_BY_VENUE.get(venue, set()) - {user}
    ]
    increments = compute_visit_increments(
        make_df(session, visits, "venueid bigint, userid bigint, visits bigint"),
        checkins,
    )
    assert rows(increments) == as_rows(brute.raised({}, events))


def test_top_k_by_common_venues(checkins):
    assert rows(suggest.by_common_venues(checkins)) == brute.best(COUNTS)


def test_top_k_by_low_traffic_venues(checkins):
    low_traffic_checkins = [
        (venue, user)
        for venue, user in SAMPLE_CHECKINS
        if len(VISITORS_BY_VENUE[venue]) <= 6
    ]
    assert rows(suggest.by_quiet_venues(checkins, 6, k=2)) == brute.best(
        brute.common_counts(low_traffic_checkins), k=2
    )


def test_top_k_by_jaccard(checkins):
    expected = [
        (user, rank, friend, COUNTS[user, friend], score)
        for user, rank, friend, score in brute.best(JACCARD)
    ]
    assert rows(suggest.by_jaccard(checkins)) == Counter(expected)


@pytest.mark.parametrize("scale", [suggest.RARITY_SCALE, 20])
def test_top_k_by_rare_venues(checkins, scale):
    scores = {
        (a, b): sum(
            scale // len(VISITORS_BY_VENUE[venue])
            for venue in VENUES_BY_USER[a] & VENUES_BY_USER[b]
        )
        for a, b in COUNTS
    }
    assert rows(suggest.by_rare_venues(checkins, scale=scale)) == brute.best(scores)


def test_top_k_by_rating_agreement(session):
    ratings = {visit: hash(visit) % 6 for visit in SAMPLE_CHECKINS}
    agreement_counts = {
        (a, b): sum(
            abs(ratings[v, a] - ratings[v, b]) <= 1
            for v in VENUES_BY_USER[a] & VENUES_BY_USER[b]
        )
        for a, b in COUNTS
    }
    ratings_df = make_df(
        session, as_rows(ratings), "venueid bigint, userid bigint, opinion int"
    )
    expected = [
        (user, rank, friend, score, COUNTS[user, friend])
        for user, rank, friend, score in brute.best(agreement_counts)
    ]
    assert rows(suggest.by_agreement(ratings_df)) == Counter(expected)


def test_related_venues(checkins):
    common_visitor_counts = brute.common_counts(
        (user, venue) for venue, user in SAMPLE_CHECKINS
    )
    assert rows(suggest.venues_by_common_visitors(checkins)) == brute.best(
        common_visitor_counts
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(1, 2), Fraction(1)])
def test_find_similar_users_returns_all_pairs_meeting_threshold(checkins, threshold):
    expected = {
        pair: similarity
        for pair, similarity in JACCARD.items()
        if pair[0] < pair[1] and similarity >= threshold
    }
    assert expected
    assert rows(find_similar_users(checkins, threshold)) == as_rows(expected)


def test_overlap_histogram(checkins):
    def expected_row(threshold):
        matching_pairs = [pair for pair, count in COUNTS.items() if count >= threshold]
        return (
            threshold,
            list(COUNTS.values()).count(threshold) // 2,
            len(matching_pairs) // 2,
            len({user for user, _ in matching_pairs}),
        )

    histogram = sizing.overlap_histogram(Overlaps(as_memberships(checkins)))
    assert rows(histogram) == Counter(map(expected_row, set(COUNTS.values())))


def test_compute_reach(checkins):
    suggested_pairs = {(user, friend) for user, _, friend, _ in brute.best(COUNTS)}
    candidate_counts = Counter(user for user, _ in COUNTS)
    suggested_counts = Counter(friend for _, friend in suggested_pairs)
    mutual_counts = Counter(
        user for user, friend in suggested_pairs if (friend, user) in suggested_pairs
    )
    expected = [
        (user, candidate_counts[user], suggested_counts[user], mutual_counts[user])
        for user in VENUES_BY_USER
    ]
    assert rows(insight.compute_reach(checkins)) == Counter(expected)


def test_recommended_venues(session, checkins):
    scores, friend_counts = Counter(), Counter()
    for user, _, friend, count in brute.best(COUNTS):
        for venue in VENUES_BY_USER[friend] - VENUES_BY_USER[user]:
            scores[user, venue] += count
            friend_counts[user, venue] += 1
    expected = [
        (user, rank, venue, friend_counts[user, venue], score)
        for user, rank, venue, score in brute.best(scores)
    ]
    suggestions = make_df(session, brute.best(COUNTS), SUGGESTION_SCHEMA)
    assert rows(insight.recommend_venues(suggestions, checkins)) == Counter(expected)


def test_explain_suggestions(session, checkins):
    explanations = insight.explain_suggestions(
        make_df(session, brute.best(COUNTS), SUGGESTION_SCHEMA), checkins
    ).collect()
    assert len(explanations) == len(brute.best(COUNTS))
    for row in explanations:
        assert row.venueids == sorted(
            VENUES_BY_USER[row.userid] & VENUES_BY_USER[row.friendid]
        )
        assert row.rarest_venueid == min(
            row.venueids, key=lambda venue: (len(VISITORS_BY_VENUE[venue]), venue)
        )


def test_venue_shared_by_all_users_does_not_cause_pair_explosion(spark):
    num_users = 100_000
    skewed_checkins = spark.range(num_users).selectExpr(
        "explode(array(-1, id div 2)) AS venueid", "id AS userid"
    )
    suggestions = suggest.by_common_venues(skewed_checkins)
    expected = [
        (50, 1, 51, 2),
        (50, 2, 0, 1),
        (50, 3, 1, 1),
        (1, 1, 0, 2),
        (1, 2, 2, 1),
        (1, 3, 3, 1),
    ]
    assert rows(suggestions.filter("userid IN (1, 50)")) == Counter(expected)
