"""Explain, compare and backtest friend suggestions, and derive venue recommendations from them.

``suggestions`` has the columns ``userid, friend_rank, friendid, common_count``.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from haunts.functions.tally import PairCounts
from haunts.operators.overlap import Overlaps
from haunts.operators.pairs import (
    PAIR_KEY,
    as_memberships,
    mirror_pairs,
    join_shared_venues,
)
from haunts.operators.ranking import TOP_K, join_top_n, top_k
from haunts.operators.rosters import Rosters
from haunts.operators.sizing import candidate_count_terms
from haunts.operators.skew import grid_join, key_join, lookup_join, with_group_size
from haunts.session import HOT_GROUP_THRESHOLD
from haunts.sources.scratch import materialize


def explain_suggestions(suggestions: DataFrame, checkins: DataFrame) -> DataFrame:
    """Return each suggestion's shared ``venueids`` and the shared venue with the fewest visitors."""
    shared_venues = join_shared_venues(
        suggestions, with_group_size(checkins, "venueid", "visitors")
    )
    return shared_venues.groupBy("userid", "friend_rank", "friendid").agg(
        sort_array(collect_list("venueid")).alias("venueids"),
        F.min(struct("visitors", "venueid"))["venueid"].alias("rarest_venueid"),
    )


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the suggestions that were added, removed or moved to another rank between two runs."""
    old_ranks = old.select(*PAIR_KEY, col("friend_rank").alias("old_rank"))
    new_ranks = new.select(*PAIR_KEY, col("friend_rank").alias("new_rank"))
    changed = old_ranks.join(new_ranks, PAIR_KEY, "full").filter(
        ~col("old_rank").eqNullSafe(col("new_rank"))
    )
    kind = (
        when(col("old_rank").isNull(), "added")
        .when(col("new_rank").isNull(), "removed")
        .otherwise("moved")
    )
    return changed.withColumn("change_kind", kind)


def backtest(suggestions: DataFrame, later_checkins: DataFrame) -> DataFrame:
    """Compute the hit rate of suggestions per rank against ``later_checkins``.

    A suggestion is ``testable`` if both users checked in again, and a hit if they then shared a venue.
    """
    hits = (
        join_shared_venues(suggestions, later_checkins)
        .select(*PAIR_KEY, lit(True).alias("hit"))
        .distinct()
    )
    returning_users = later_checkins.select("userid").distinct()
    labeled = suggestions.join(hits, PAIR_KEY, "left")
    for id_col in PAIR_KEY:
        flags = returning_users.select(
            col("userid").alias(id_col), lit(True).alias(f"{id_col}_returned")
        )
        labeled = lookup_join(labeled, flags, [id_col], "left")
    per_rank = labeled.groupBy("friend_rank").agg(
        count("*").alias("suggestions"),
        count_if(col("userid_returned") & col("friendid_returned")).alias("testable"),
        count("hit").alias("hits"),
    )
    return per_rank.withColumn("hit_rate", try_divide("hits", "testable"))


def compute_reach(checkins: DataFrame, k: int = TOP_K) -> DataFrame:
    """Count each user's ``candidates``, the users they are ``suggested_to``, and their ``mutual`` suggestions."""
    overlaps = Overlaps(as_memberships(checkins))
    edges = mirror_pairs(
        overlaps.best(k).selectExpr(
            "member AS userid", "other AS friendid", "other AS suggested"
        )
    )
    pair_counts = edges.groupBy(*PAIR_KEY).agg(
        count_if(col("suggested") == col("userid")).alias("suggested_to"),
        (count("*") - 1).alias("mutual"),
    )
    terms = checkins.select("userid")
    for partial_counts in (
        candidate_count_terms(overlaps).withColumnRenamed("member", "userid"),
        pair_counts,
    ):
        terms = terms.unionByName(partial_counts, allowMissingColumns=True)
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("candidates", "suggested_to", "mutual")
    ]
    return terms.groupBy("userid").agg(*totals)


def recommend_venues(
    suggestions: DataFrame, checkins: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unvisited venues.

    A venue's score is the sum of the common counts of the suggested ``friends`` who visited it.
    """

    def select_top_unvisited(pairs: PairCounts) -> list[np.ndarray]:
        weights = pairs.own("weight")
        score = pairs.total(weights) * (pairs.total(weights, np.minimum) > 0)
        ranks = pairs.ranks(score)
        return pairs.select((ranks <= k) & (score > 0), ranks, pairs.meetings, score)

    # Join each user to their friends' venues, and to their own with a weight of 0 to exclude visited venues.
    friend_weights = suggestions.selectExpr(
        "userid AS member", "friendid AS group", "common_count AS weight"
    )
    self_weights = suggestions.filter("friend_rank = 1").selectExpr(
        "userid", "userid", "0"
    )
    rosters = Rosters(
        friend_weights.union(self_weights),
        checkins.selectExpr("venueid AS member", "userid AS group"),
    )
    if (
        rosters.meetings
        > 2 * HOT_GROUP_THRESHOLD.read(checkins.sparkSession) * rosters.entries
        or rosters.splits_members
    ):
        ranked = _recommend_by_friend_subsets(suggestions, checkins, k)
    else:
        ranked = rosters.tally(
            select_top_unvisited,
            "userid long, venueid long, venue_rank int, friends long, score long",
        )
    return ranked.select("userid", "venue_rank", "venueid", "friends", "score")


def _recommend_by_friend_subsets(
    suggestions: DataFrame, checkins: DataFrame, k: int
) -> DataFrame:
    """Compute the same recommendations for skewed data, where friends with many venues are suggested to many users.

    A user has at most ``TOP_K`` suggested friends. Venues visited by the same subset of them have equal
    scores, so only the first few by id can reach the top ``k``. These are computed once per subset.
    """
    venue_counts = materialize(
        checkins.groupBy("userid").agg(count("*").alias("venues"))
    )
    slot_cols = [f"seat_{i}" for i in range(TOP_K)]
    subsets = materialize(
        _build_friend_subsets(suggestions, venue_counts, slot_cols, k)
    )

    shared = grid_join(
        subsets.select(*slot_cols).distinct(),
        checkins.withColumnRenamed("userid", slot_cols[0]),
        slot_cols[:1],
    )
    for slot_col in slot_cols[1:]:
        shared = lookup_join(
            shared,
            checkins.withColumnRenamed("userid", slot_col),
            [slot_col, "venueid"],
            "left_semi",
        )

    candidates = join_top_n(subsets, shared, slot_cols, "venueid", "depth")
    scored = candidates.groupBy("userid", "venueid").agg(
        F.max("friends").alias("friends"), F.max("score").alias("score")
    )
    unvisited = key_join(scored, checkins, ["userid", "venueid"], "left_anti")
    return top_k(unvisited, ["userid"], [desc("score"), "venueid"], k, "venue_rank")


def _build_friend_subsets(
    suggestions: DataFrame, venue_counts: DataFrame, slot_cols: list[str], k: int
) -> DataFrame:
    """Return one row per user and non-empty subset of their suggested friends.

    Each row has the subset's size (``friends``), its ``score``, and the number of venues to read to find
    ``k`` unvisited ones (``depth``). The first slot holds the friend with the fewest venues, and unused
    slots are padded with the last friend.
    """
    with_counts = lookup_join(
        suggestions, venue_counts.withColumnRenamed("userid", "friendid"), ["friendid"]
    )
    friends = sort_array(collect_list(struct("venues", "friendid", "common_count")))
    users = (
        with_counts.groupBy("userid")
        .agg(friends.alias("suggested"))
        .join(venue_counts, "userid")
    )

    def build_subset(indices: tuple[int, ...]):
        members = [get("suggested", index) for index in indices]
        padded = members + members[-1:] * (len(slot_cols) - len(members))
        return struct(
            *[
                member["friendid"].alias(slot_col)
                for member, slot_col in zip(padded, slot_cols)
            ],
            lit(len(members)).cast("bigint").alias("friends"),
            sum(member["common_count"] for member in members).alias("score"),
        )

    structs = [
        build_subset(indices)
        for size in range(len(slot_cols))
        for indices in combinations(range(len(slot_cols)), size + 1)
    ]
    subsets = users.select(
        "userid", (col("venues") + k).alias("depth"), inline(array(*structs))
    )
    return subsets.filter(col("score").isNotNull())
