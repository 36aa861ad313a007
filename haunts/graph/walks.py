"""Random-walk proximity on the user-venue bipartite graph, computed without simulating walks.

Each step goes from a user to one of their venues and on to one of its visitors. After each step
the walk stops with probability 0.5. A friend's score is the probability that the walk stops there.

Probabilities are propagated backward from the friend, one step at a time, and pruned below
a tolerance (Andersen et al., "Local computation of PageRank contributions", 2007). They sum
to at most 1, so a venue or user propagates at most 1 / tolerance entries regardless of its
degree. Propagation ends once the unfinished walks can't add more than a given error to any score,
and those walks are treated as stopping at their current node.

A popular venue gives each visitor a probability too small to propagate. Its exact contribution is instead added to
each user's top candidates, which include those ranked highest by popular venues alone.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, mode, pmod, shiftleft, when

from haunts.functions.tally import PairCounts
from haunts.operators.pairs import PAIR_KEY, PAIR_SCHEMA
from haunts.operators.ranking import TOP_K, top_k_friends
from haunts.operators.rosters import Rosters
from haunts.operators.skew import grid_join, lookup_join, with_group_size
from haunts.operators.suggest import by_rare_venues
from haunts.sources.scratch import materialize

STOP_PROBABILITY = 0.5

# Probabilities below this threshold are not propagated.
TOLERANCE = 0.002

# Upper bound on what truncated walks may add to a score.
MAX_RESIDUAL_ERROR = 0.01

# Users and venues with more check-ins than this don't vote on locality keys, which bounds how many can share a key.
_LOCAL_DEGREE = 128


def recommend_by_random_walk(
    checkins: DataFrame,
    k: int = TOP_K,
    error: float = MAX_RESIDUAL_ERROR,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each user's top ``k`` other users, ranked by the probability (``score``) that a walk stops at them."""
    sized_checkins = materialize(with_group_size(checkins, "venueid", "visitors"))
    edges = _with_locality_keys(sized_checkins)
    user_transitions = edges.selectExpr(
        "userid AS member",
        "venueid AS group",
        "1 / venues AS chance",
        "user_home AS home",
    )

    def select_top_candidates(pairs: PairCounts) -> list[np.ndarray]:
        probability = _sum_path_probabilities(pairs).astype(np.float32) * (
            pairs.member != pairs.other
        )
        return pairs.select(
            (pairs.ranks(probability) <= 2 * k) & (probability > 0), probability
        )

    rosters = Rosters(
        user_transitions,
        _venue_stop_probabilities(edges, user_transitions, error, tolerance),
        home="home",
    )
    scores = rosters.tally(select_top_candidates, f"{PAIR_SCHEMA}, score double")
    popular_edges = edges.filter(STOP_PROBABILITY / col("visitors") < tolerance)
    return _backfill_recommendations(
        materialize(
            _top_k_by_score(
                (
                    scores
                    if popular_edges.isEmpty()
                    else _add_popular_venue_scores(scores, popular_edges, k)
                ),
                k,
            )
        ),
        k,
    )


def _with_locality_keys(sized_checkins: DataFrame) -> DataFrame:
    """Add the user's ``venues`` count and the locality keys ``user_home`` and ``venue_home``.

    Users are seeded with their most popular venue. Each venue then takes the most common key of its visitors, and each
    user that of their venues, so neighbours mostly share a key. The keys only affect how work is partitioned.
    """
    is_local = col("visitors") <= _LOCAL_DEGREE
    top_venue = F.max(
        when(is_local, shiftleft("visitors", 32) + pmod(F.hash("venueid"), lit(2**31)))
    )
    user_aggs = [
        count("*").alias("venues"),
        (top_venue % 2**31).cast("int").alias("user_home"),
    ]
    edges = materialize(
        lookup_join(
            sized_checkins,
            materialize(sized_checkins.groupBy("userid").agg(*user_aggs)),
            ["userid"],
        )
    )
    for node_col, locality_col, vote_col in (
        ("venueid", "venue_home", "user_home"),
        ("userid", "user_home", "venue_home"),
    ):
        votes = (
            edges.filter(is_local & (col("venues") <= _LOCAL_DEGREE))
            .select(node_col, vote_col)
            .repartition(node_col)
        )
        locality_keys = materialize(
            votes.groupBy(node_col).agg(
                mode(vote_col, deterministic=True).alias(locality_col)
            )
        )
        edges = lookup_join(
            edges.drop(locality_col), locality_keys, [node_col], "left"
        ).withColumn(locality_col, coalesce(locality_col, F.hash(node_col)))
        edges = materialize(edges)
    return edges


def _venue_stop_probabilities(
    edges: DataFrame, user_transitions: DataFrame, error: float, tolerance: float
) -> DataFrame:
    """Return, per step, the probability (``chance``) that a walk at venue ``group`` stops at user ``member``."""
    continue_probability = 1 - STOP_PROBABILITY
    transition_expr = f"{continue_probability}D / visitors AS chance"
    venue_transitions = edges.selectExpr(
        "venueid AS member", "userid AS group", transition_expr, "venue_home AS home"
    )
    first_step = edges.selectExpr(
        "venueid AS group",
        "userid AS member",
        f"{STOP_PROBABILITY}D / visitors AS chance",
    )
    probabilities = [first_step.filter(col("chance") >= tolerance)]
    # Each step's probabilities are averages of the previous step's, scaled by the probability of continuing.
    while (
        probabilities[-1].agg(F.max("chance")).first()[0] or 0
    ) * continue_probability / STOP_PROBABILITY > error:
        probabilities.append(
            _propagate_backward(
                venue_transitions,
                _propagate_backward(
                    user_transitions,
                    probabilities[-1],
                    tolerance / continue_probability,
                ),
                tolerance,
            )
        )
    final_step = probabilities.pop().withColumn(
        "chance", col("chance") / STOP_PROBABILITY
    )
    return reduce(DataFrame.union, probabilities, final_step)


def _add_popular_venue_scores(
    scores: DataFrame, popular_edges: DataFrame, k: int
) -> DataFrame:
    """Add one-step probabilities via popular venues to the scored pairs and to each user's top ``k`` by those venues."""
    popular_candidates = by_rare_venues(
        popular_edges.select("venueid", "userid"), k, scale=2**50
    ).select(*PAIR_KEY, lit(0.0))
    candidates = materialize(
        scores.union(popular_candidates)
        .groupBy(*PAIR_KEY)
        .agg(F.max("score").alias("score"))
    )
    user_venues = materialize(
        grid_join(candidates.select(*PAIR_KEY), popular_edges, ["userid"])
    )
    common_venues = lookup_join(
        user_venues,
        popular_edges.selectExpr("userid AS friendid", "venueid"),
        ["friendid", "venueid"],
        "left_semi",
    )
    direct_scores = common_venues.selectExpr(
        *PAIR_KEY, f"{STOP_PROBABILITY}D / venues / visitors"
    )
    return (
        candidates.union(direct_scores)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("score").alias("score"))
    )


def _propagate_backward(
    transitions: DataFrame, probabilities: DataFrame, tolerance: float
) -> DataFrame:
    """Propagate the probabilities of ending at a ``member`` from a ``group`` back along one edge."""

    def filter_by_tolerance(pairs: PairCounts) -> list[np.ndarray]:
        probability = _sum_path_probabilities(pairs)
        return pairs.select(probability >= tolerance, probability)

    rosters = Rosters(transitions, probabilities, home="home")
    return materialize(
        rosters.tally(filter_by_tolerance, "group bigint, member bigint, chance double")
    )


def _sum_path_probabilities(pairs: PairCounts) -> np.ndarray:
    return pairs.total(pairs.own("chance") * pairs.theirs("chance"))


def _backfill_recommendations(recommendations: DataFrame, k: int) -> DataFrame:
    """Backfill lists left short by pruning with friends of friends, scored by the probability of a single path."""
    for _ in range(k - 1):
        incomplete = _get_incomplete_lists(recommendations, k)
        if incomplete.isEmpty():
            break
        next_hops = recommendations.selectExpr(
            "userid AS friendid",
            "friendid AS next",
            f"score * {1 - STOP_PROBABILITY}D AS onward",
        )
        paths = lookup_join(incomplete, next_hops, ["friendid"]).selectExpr(
            "userid", "next", "score * onward"
        )
        recommendations = _extend_recommendations(recommendations, paths, k)
    return recommendations


def _get_incomplete_lists(recommendations: DataFrame, k: int) -> DataFrame:
    return lookup_join(
        recommendations,
        recommendations.filter(col("friend_rank") == k).select("userid"),
        ["userid"],
        "left_anti",
    )


def _extend_recommendations(
    recommendations: DataFrame, paths: DataFrame, k: int
) -> DataFrame:
    candidates = (
        recommendations.select(*PAIR_KEY, "score")
        .union(paths)
        .filter("userid != friendid")
    )
    return materialize(
        _top_k_by_score(
            candidates.groupBy(*PAIR_KEY).agg(F.max("score").alias("score")), k
        )
    )


def _top_k_by_score(scores: DataFrame, k: int) -> DataFrame:
    # Round to float precision so that scores differing only by summation order tie.
    return top_k_friends(
        scores.withColumn("score", col("score").cast("float").cast("double")),
        "score",
        k,
    )
