"""Compare approximate results with exact values on edge-case and sample data."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from haunts.graph.walks import _with_locality_keys, recommend_by_random_walk
from haunts.plans.activity import stream_approx_venue_visitors
from haunts.plans.counts import approx_candidate_counts
from haunts.plans.suggestions import random_walk_suggestions
from haunts.sources.catalog import CHECKINS
from haunts.sources.tables import table_path
from tests import brute
from tests.support import make_df

pytestmark = pytest.mark.overlapping


@pytest.fixture(params=["town", "sample"])
def data_dir(request, town_dir, samples):
    return town_dir if request.param == "town" else str(samples / "sf0.01")


@pytest.fixture
def visits(data_dir):
    table = pq.read_table(
        table_path(data_dir, "visits"), columns=["venueid", "userid"]
    ).drop_null()
    return list(zip(*table.to_pydict().values()))


def fraction_within_tolerance(estimates, exact_values, rel_tol, abs_tol):
    return np.mean(
        [
            estimate == pytest.approx(exact_values[key], rel=rel_tol, abs=abs_tol)
            for key, _, estimate in estimates
        ]
    )


def test_approx_candidate_counts_are_within_tolerance(spark, data_dir, visits):
    estimates = approx_candidate_counts(spark, data_dir).collect()
    candidate_counts = Counter(user for user, _ in brute.common_counts(visits))
    assert {user: venue_count for user, venue_count, _ in estimates} == Counter(
        user for _, user in set(visits)
    )
    assert fraction_within_tolerance(estimates, candidate_counts, 0.05, 2) >= 0.95
    assert fraction_within_tolerance(estimates, candidate_counts, 0.2, 5) == 1


def test_approx_visitor_counts_are_within_tolerance(spark, data_dir, visits):
    estimates = stream_approx_venue_visitors(spark, data_dir).collect()
    valid_visits = [visit for visit in visits if 0 not in visit]
    visitor_counts = Counter(venue for venue, _ in set(valid_visits))
    assert {venue: count for venue, count, _ in estimates} == Counter(
        venue for venue, _ in valid_visits
    )
    assert fraction_within_tolerance(estimates, visitor_counts, 0.05, 2) >= 0.99
    assert fraction_within_tolerance(estimates, visitor_counts, 0.2, 5) == 1


def test_random_walk_scores(spark, data_dir, visits):
    users, probabilities = brute.stopping_probabilities(visits)
    np.fill_diagonal(probabilities, 0)
    user_index = {user: index for index, user in enumerate(users)}
    suggestions_by_user = brute.sets_by_key(
        (user, tuple(rest))
        for user, *rest in random_walk_suggestions(spark, data_dir).collect()
    )
    within_tolerance = []
    for user, exact_scores in zip(users, probabilities):
        suggestions = sorted(suggestions_by_user.get(user, []))
        assert [rank for rank, *_ in suggestions] == list(
            range(1, 1 + min(3, (exact_scores > 1e-12).sum()))
        )
        assert suggestions == sorted(suggestions, key=lambda row: (-row[2], row[1]))
        if suggestions:
            friend_indices = [user_index[friend] for _, friend, _ in suggestions]
            max_error = np.abs(
                exact_scores[friend_indices] - [score for *_, score in suggestions]
            ).max()
            within_tolerance.append(
                max_error <= 0.01
                and np.delete(exact_scores, friend_indices).max()
                <= exact_scores[friend_indices].min() + 0.01
            )
    assert np.mean(within_tolerance) >= 0.95


def test_random_walk_returns_full_top_k_when_scores_are_below_tolerance(spark):
    chain = [
        (venue, user) for venue, pair in enumerate(pairwise(range(5))) for user in pair
    ]
    checkins = make_df(spark, [*chain, (10, 10), (10, 11), (20, 20)], CHECKINS.schema)
    actual = recommend_by_random_walk(checkins, tolerance=0.9).collect()
    friends_by_user = brute.sets_by_key((row.userid, row.friendid) for row in actual)
    assert {
        user: len(friends) for user, friends in friends_by_user.items()
    } == dict.fromkeys(range(5), 3) | {10: 1, 11: 1}
    assert friends_by_user[0] == {1, 2, 3}
    assert all(row.score > 0 for row in actual)


def test_hot_venues_contribute_to_random_walk_scores(spark):
    checkins = [(1, user) for user in [*range(298), 900, 901]] + [
        (2, user) for user in [*range(300, 598), 900, 901]
    ]
    actual = (
        recommend_by_random_walk(make_df(spark, checkins, CHECKINS.schema))
        .filter("userid = 900")
        .orderBy("friend_rank")
        .collect()
    )
    assert [row.friendid for row in actual] == [901, 0, 1]
    assert [row.score for row in actual] == pytest.approx(
        [0.5 / 300, 0.25 / 300, 0.25 / 300]
    )


def test_random_walk_converges_to_requested_error_bound(spark):
    chain = [
        (venue, user) for venue, pair in enumerate(pairwise(range(4))) for user in pair
    ]
    _, probabilities = brute.stopping_probabilities(chain)
    actual = recommend_by_random_walk(
        make_df(spark, chain, CHECKINS.schema), error=0.001, tolerance=1e-9
    ).collect()
    assert [row.score for row in actual] == pytest.approx(
        [probabilities[row.userid, row.friendid] for row in actual], abs=1e-4
    )


def test_locality_keys_colocate_each_community_despite_shared_hot_venue(spark):
    local_checkins = [
        (venue, user, 10)
        for user in range(200)
        for venue in range(user // 10 * 3, user // 10 * 3 + 3)
    ]
    checkins_with_counts = make_df(
        spark,
        [*local_checkins, *((999, user, 200) for user in range(200))],
        f"{CHECKINS.schema}, visitors bigint",
    )
    edges = _with_locality_keys(checkins_with_counts).collect()
    assert list(Counter(edge.user_home for edge in edges).values()) == [40] * 20
    assert all(
        (edge.user_home == edge.venue_home) == (edge.venueid != 999)
        and edge.venues == 4
        for edge in edges
    )
