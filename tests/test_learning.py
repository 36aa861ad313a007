"""Evaluate trained models on held-out visits."""

from collections import Counter
from datetime import datetime
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haunts.learning import growth
from haunts.learning.groups import assign_user_clusters, fit_user_clusters
from haunts.learning.nearest import recommend_by_taste, plan_searches
from haunts.learning.taste import (
    HALF_TRUST_VISITS,
    SCORE_DIGITS,
    TASTE_RANK,
    fit_taste_profiles,
)
from haunts.plans import learned
from haunts.plans.inputs import CUTOFF
from haunts.session import TASK_ROWS
from haunts.sources.catalog import CHECKINS
from haunts.sources.tables import table_path
from tests import brute, town
from tests.support import make_df, rows, session_with

pytestmark = pytest.mark.overlapping

CUTOFF_TIME = datetime.fromisoformat(CUTOFF)
VISIT_TIMES_SCHEMA = f"{CHECKINS.schema}, received_at timestamp_ntz"


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


def split_visits(data_dir):
    """Split visits with non-null venue and user IDs into train and test sets at the cutoff."""
    visits = pq.read_table(table_path(data_dir, "visits")).to_pylist()
    valid_visits = [
        visit for visit in visits if None not in (visit["venueid"], visit["userid"])
    ]
    return [
        [
            visit
            for visit in valid_visits
            if (visit["received_at"] < CUTOFF_TIME) == before_cutoff
        ]
        for before_cutoff in (True, False)
    ]


def to_checkin_set(visits):
    return {(visit["venueid"], visit["userid"]) for visit in visits}


def area_under_curve(scores, labels):
    positives = labels.sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_learned_suggestion_precision_beats_random_baseline(spark, data_dir, home):
    train_visits, test_visits = split_visits(data_dir)
    users = {visit["userid"] for visit in train_visits}
    test_pair_counts = brute.common_counts(
        (venue, user) for venue, user in to_checkin_set(test_visits) if user in users
    )
    suggestions = learned.learned_friend_suggestions(
        spark, data_dir, str(home / "model")
    ).collect()
    assert Counter((row.userid, row.friend_rank) for row in suggestions) == Counter(
        product(users, (1, 2, 3))
    )
    assert np.mean(
        [(row.userid, row.friendid) in test_pair_counts for row in suggestions]
    ) >= 5 * len(test_pair_counts) / len(users) / (len(users) - 1)
    assert set(pq.read_table(home / "model")["userid"].to_pylist()) == users


def test_fits_one_accurate_profile_per_user_with_split_keys(cramped):
    checkins = [
        (venue, user)
        for venue, user in product(range(40), repeat=2)
        if venue // 20 == user // 20
    ]
    profiles = sorted(
        fit_taste_profiles(make_df(cramped, checkins, CHECKINS.schema)).collect()
    )
    assert [(row.userid, row.visits) for row in profiles] == [
        (user, 20) for user in range(40)
    ]
    vectors = np.array([row.taste for row in profiles])
    similarities = vectors @ vectors.T
    assert similarities.diagonal() == pytest.approx(1)
    assert (
        min(similarities[:20, :20].min(), similarities[20:, 20:].min())
        > similarities[:20, 20:].max()
    )


def generate_taste_vectors(num_users, towns):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(towns, TASTE_RANK))[rng.integers(towns, size=num_users)]
    vectors += 0.2 * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), rng.integers(
        1, 30, num_users
    )


def test_nearest_neighbour_search_prunes_pairs_and_matches_brute_force(spark):
    vectors, visit_counts = generate_taste_vectors(4500, towns=40)
    vectors[::3], vectors[1] = vectors[0], 0
    profiles = spark.createDataFrame(
        pa.table(
            {"userid": range(4500), "visits": visit_counts, "taste": list(vectors)}
        )
    )
    scores = (
        vectors @ vectors.T * (visit_counts / (visit_counts + HALF_TRUST_VISITS))
    ).round(SCORE_DIGITS)
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    expected = Counter(
        (user, index + 1, friend) for (user, index), friend in np.ndenumerate(top_k)
    )
    assert (
        rows(
            recommend_by_taste(profiles, cell_size=24),
            "userid",
            "friend_rank",
            "friendid",
        )
        == expected
    )
    searches, _ = plan_searches(profiles, 4, cell_size=24)
    assert 24 * searches.selectExpr("sum(size(seekers))").first()[0] < 0.1 * 4500**2


def test_unclustered_vector_search_is_exact_without_per_cell_disk_copies(
    standard, home
):
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
        "spark.checkpoint.dir": str(home),
    }
    session = session_with(standard, checkpoint_conf | {TASK_ROWS.key: 1200})
    vectors, visit_counts = generate_taste_vectors(3000, towns=3000)
    profiles = session.createDataFrame(
        pa.table(
            {"userid": range(3000), "visits": visit_counts, "taste": list(vectors)}
        )
    )
    scores = (
        vectors @ vectors.T * (visit_counts / (visit_counts + HALF_TRUST_VISITS))
    ).round(SCORE_DIGITS)
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    expected = Counter(
        (user, index + 1, friend) for (user, index), friend in np.ndenumerate(top_k)
    )
    assert (
        rows(
            recommend_by_taste(profiles, cell_size=24),
            "userid",
            "friend_rank",
            "friendid",
        )
        == expected
    )
    assert (
        0
        < sum(path.stat().st_size for path in home.rglob("*.parquet"))
        < 8 * vectors.nbytes
    )


def test_clustering_supports_large_cluster_counts(spark):
    vectors, _ = generate_taste_vectors(3000, towns=1200)
    users = spark.createDataFrame(
        pa.table({"userid": range(3000), "behaviour": list(vectors)})
    )
    users = users.selectExpr("*", "3D AS mean_rating", "'night' AS usual_time")
    clusters = fit_user_clusters(users, groups=1500)
    assignments = assign_user_clusters(clusters, users).toPandas()
    # K-means can leave a few clusters empty.
    assert 1480 < assignments.group_id.nunique() <= len(clusters.centres) == 1500
    assert assignments.distance.median() < 0.2


def test_saved_model_is_reused_without_retraining(spark, town_dir, home):
    initial_suggestions = rows(
        learned.learned_friend_suggestions(spark, town_dir, str(home / "model"))
    )
    empty_dir = town.write_data_dir(home / "empty", {})
    assert (
        rows(learned.learned_friend_suggestions(spark, empty_dir, str(home / "model")))
        == initial_suggestions
        != {}
    )


def test_pair_growth_auc_beats_common_count_baseline(spark, data_dir):
    train_visits, test_visits = split_visits(data_dir)
    counts_before = brute.common_counts(to_checkin_set(train_visits))
    counts_after = brute.common_counts(to_checkin_set(train_visits + test_visits))
    predictions = learned.predict_pair_growth(spark, data_dir).toPandas()
    pairs = list(zip(predictions.userid, predictions.friendid))
    assert dict(zip(pairs, predictions.common_count)) == {
        pair: count for pair, count in counts_before.items() if pair[0] < pair[1]
    }
    assert predictions.probability.between(0, 1).all()
    labels = np.array([counts_after[pair] > counts_before[pair] for pair in pairs])
    assert (
        area_under_curve(predictions.probability, labels)
        >= area_under_curve(predictions.common_count, labels) + 0.05
    )


def test_growth_features_emit_each_unordered_pair_once(session):
    visits = make_df(
        session,
        [(1, user, datetime(2024, 1, 1)) for user in range(12)],
        VISIT_TIMES_SCHEMA,
    )
    rosters = growth._build_checkin_features(visits, CUTOFF)
    actual = rosters.tally(
        lambda pairs: [pairs.member, pairs.other], "userid bigint, friendid bigint"
    )
    assert rows(actual) == Counter(combinations(range(12), 2))


def test_predicted_ratings_beat_mean_baseline(spark, data_dir):
    rated_splits = [
        pd.DataFrame(visits).query("0 <= rating <= 5")
        for visits in split_visits(data_dir)
    ]
    train_ratings, test_ratings = (
        visits.groupby(["userid", "venueid"]).rating.mean() for visits in rated_splits
    )
    predictions = (
        learned.predict_ratings(spark, data_dir)
        .toPandas()
        .set_index(["userid", "venueid"])
    )
    assert predictions.actual_rating.to_dict() == pytest.approx(
        test_ratings.drop(train_ratings.index, errors="ignore").to_dict()
    )
    assert predictions.predicted_rating.between(0, 5).all()
    errors = [
        np.linalg.norm(predictions.actual_rating - estimate)
        for estimate in (predictions.predicted_rating, train_ratings.mean())
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_cluster_members_share_venues_more_often_than_random_pairs(spark, data_dir):
    checkins = to_checkin_set(sum(split_visits(data_dir), []))
    assignments = {
        row.userid: row
        for row in learned.learned_taste_groups(spark, data_dir).collect()
    }
    sizes = Counter(row.group_id for row in assignments.values())
    assert assignments.keys() == {user for _, user in checkins}
    for user, row in assignments.items():
        assert row.group_size == sizes[row.group_id]
        assert len(set(row.friendids) - {user}) == min(3, row.group_size - 1)
        assert all(
            assignments[friend].group_id == row.group_id for friend in row.friendids
        )
    high_overlap_pairs = [
        pair for pair, count in brute.common_counts(checkins).items() if count >= 3
    ]
    baseline_rate = sum(size**2 for size in sizes.values()) / len(assignments) ** 2
    assert (
        np.mean(
            [
                assignments[user].group_id == assignments[friend].group_id
                for user, friend in high_overlap_pairs
            ]
        )
        >= 4 * baseline_rate
    )


@pytest.mark.parametrize(
    "query", [learned.learned_friend_suggestions, learned.predict_pair_growth]
)
def test_held_out_visits_do_not_leak_into_training(spark, town_dir, home, query):
    train_dir = town.write_data_dir(
        home,
        {
            "visits": [
                visit for visit in town.tables()["visits"] if visit[-1] < CUTOFF_TIME
            ]
        },
    )
    full_results, train_only_results = (
        sorted(query(spark, input_dir).collect()) for input_dir in (town_dir, train_dir)
    )
    assert full_results
    assert [row[:3] for row in full_results] == [row[:3] for row in train_only_results]
    assert [row[3] for row in full_results] == pytest.approx(
        [row[3] for row in train_only_results]
    )


@pytest.mark.parametrize("users", [1, 2])
def test_models_handle_one_or_two_users(spark, home, users):
    visits = [
        (n, 2**62 + user, 4, None, None, datetime(2024, n, 1))
        for user, n in product(range(users), (5, 6))
    ]
    input_dir = town.write_data_dir(home, {"visits": visits})
    assert learned.learned_friend_suggestions(spark, input_dir).count() == users * (
        users - 1
    )
    assert learned.learned_taste_groups(spark, input_dir).count() == users
    assert [
        row.predicted_rating
        for row in learned.predict_ratings(spark, input_dir).collect()
    ] == [4] * users
