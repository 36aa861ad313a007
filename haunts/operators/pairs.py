"""Build full pair tables, with one row for every pair of users who share a venue.

These tables are inherently quadratic in a venue's visitor count, so the work is
distributed over a grid of tasks. For queries that do not need every pair,
``haunts.operators.overlap`` avoids the quadratic growth.

Each user's output rows are contiguous and sorted by ``friendid``, unless there are too many for one task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, inline, least

from haunts.functions.tally import PairCounts
from haunts.operators.rosters import Rosters
from haunts.operators.skew import grid_join, lookup_join
from haunts.sources.scratch import materialize

PAIR_KEY = ["userid", "friendid"]
PAIR_SCHEMA = "userid bigint, friendid bigint"


def mirror_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row in both directions, in a single pass over ``pairs``."""
    directions = "array(struct(userid, friendid), struct(friendid AS userid, userid AS friendid))"
    return pairs.select(inline(expr(directions)), *pairs.drop(*PAIR_KEY).columns)


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Put the smaller id first in each pair."""
    return pairs.withColumns(
        {"userid": least(*PAIR_KEY), "friendid": greatest(*PAIR_KEY)}
    )


def as_memberships(checkins: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project check-ins to memberships, with the venue as ``group`` and the user as ``member``."""
    return checkins.selectExpr("venueid AS group", "userid AS member", *extra_exprs)


def common_counts(checkins: DataFrame, both_directions: bool = True) -> DataFrame:
    """Return ``userid, friendid, common_count`` for every pair of users with a venue in common.

    If ``both_directions`` is false, each pair appears once, with the smaller id first.
    """

    def select_counts(pairs: PairCounts) -> list[np.ndarray]:
        return pairs.select(pairs.member != pairs.other, pairs.meetings)

    rosters = (Rosters if both_directions else Rosters.upward)(as_memberships(checkins))
    return rosters.tally(select_counts, f"{PAIR_SCHEMA}, common_count bigint")


def compute_common_venue_increments(
    incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Count the common venues that ``incoming`` check-ins add to ``existing`` ones.

    Return ``userid, friendid, raises`` in both directions. The inputs must be deduplicated and disjoint.
    """

    def select_counts(pairs: PairCounts) -> list[np.ndarray]:
        return pairs.select(pairs.member != pairs.other, pairs.meetings)

    memberships = materialize(
        as_memberships(incoming, "false AS bystander").union(
            as_memberships(existing, "true")
        )
    )
    return Rosters.with_bystanders(memberships).tally(
        select_counts, f"{PAIR_SCHEMA}, raises bigint"
    )


def compute_visit_increments(visit_counts: DataFrame, existing: DataFrame) -> DataFrame:
    """Count, per pair, the visits by either user to a venue where the other has an ``existing`` check-in.

    Return ``userid, friendid, raises`` in both directions. ``visit_counts`` holds ``visits``
    pre-aggregated per user and venue, so repeat visits add no processing cost.
    """

    def sum_visits(pairs: PairCounts) -> list[np.ndarray]:
        return pairs.select(
            pairs.member != pairs.other,
            pairs.total(pairs.own("visits") + pairs.theirs("visits")),
        )

    visitors = as_memberships(visit_counts, "visits", "false AS known")
    memberships = materialize(visitors.union(as_memberships(existing, "0", "true")))
    rosters = Rosters(
        memberships.withColumn("known", ~col("known")), memberships, ["group", "known"]
    )
    return rosters.tally(sum_visits, f"{PAIR_SCHEMA}, raises bigint")


def count_same_day_meetings(
    incoming: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Count the same-day co-occurrences that ``incoming`` daily visitors add to ``existing`` ones.

    Return ``userid, friendid, meetings, first_day, last_day``, with the smaller id first.
    The inputs must be disjoint and hold distinct rows of ``day, venueid, userid``.
    """

    def summarize_meetings(pairs: PairCounts) -> list[np.ndarray]:
        days = pairs.own("day_number")
        day_range = pairs.total(days, np.minimum), pairs.total(days, np.maximum)
        return pairs.select(pairs.member < pairs.other, pairs.meetings, *day_range)

    day_exprs = ["day", "unix_date(day) AS day_number"]
    join_keys = ["group", "day"]
    if existing is None:
        rosters = Rosters(as_memberships(incoming, *day_exprs), on=join_keys)
    else:
        memberships = as_memberships(incoming, *day_exprs, "false AS bystander").union(
            as_memberships(existing, *day_exprs, "true")
        )
        rosters = Rosters.with_bystanders(materialize(memberships), join_keys)
    return rosters.tally(
        summarize_meetings,
        f"{PAIR_SCHEMA}, meetings bigint, first_day date, last_day date",
    )


def join_shared_venues(pairs: DataFrame, checkins: DataFrame) -> DataFrame:
    """Join each row of ``pairs`` to the friend's ``checkins`` row for every venue that both users visited.

    Only the first user's venues are expanded, so a very active friend adds no cost.
    """
    user_venues = materialize(
        grid_join(pairs, checkins.select("userid", "venueid"), ["userid"])
    )
    return lookup_join(
        user_venues,
        checkins.withColumnRenamed("userid", "friendid"),
        ["friendid", "venueid"],
    )
