"""Increment stored pair counts and keep the ranked table in sync with them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    when,
    zeroifnull,
)

from haunts.operators.pairs import PAIR_KEY, mirror_pairs, canonicalize_pairs
from haunts.operators.skew import grid_join, key_join

RANKED_KEY = ["userid", "common_count", "friendid"]

# Visit timestamps for each user and venue are stored in sorted runs of at most 2 ** RUN_BITS elements.
RUN_BITS = 12


def join_other_visitors(visits: DataFrame, visitors: DataFrame) -> DataFrame:
    """Join each visit to every other visitor of the same venue as ``friendid``, and drop ``venueid``."""
    joined = grid_join(
        visits, visitors.withColumnRenamed("userid", "friendid"), ["venueid"]
    )
    return joined.filter(col("userid") != col("friendid")).drop("venueid")


def pair_events(visits: DataFrame, checkins: DataFrame) -> DataFrame:
    """For each message, emit an increment of 1 for every other visitor of its venue.

    The output columns are ``userid, increment_by, friendid`` and the message's ``position``.
    """
    # The position also distinguishes a user's repeat visits, so a burst of them can be spread across tasks.
    position = expr("concat(topic, ':', partition_no, ':', offset_no) AS position")
    pairs = join_other_visitors(visits.select("venueid", "userid", position), checkins)
    return pairs.select("userid", lit(1).alias("increment_by"), "friendid", "position")


def collect_visit_times(visits: DataFrame) -> DataFrame:
    """Collect ``received_at`` into sorted arrays of bounded length, returning ``venueid, userid, times``."""
    keys = ["venueid", "userid"]
    sorted_visits = visits.select(*keys, "received_at").sortWithinPartitions(
        *keys, "received_at"
    )
    runs = sorted_visits.withColumn(
        "run", shiftright(monotonically_increasing_id(), RUN_BITS)
    )
    return (
        runs.groupBy(*keys, "run")
        .agg(sort_array(collect_list("received_at")).alias("times"))
        .drop("run")
    )


def build_timed_pair_events(visit_times: DataFrame, visitors: DataFrame) -> DataFrame:
    """Build pair events for the visits in ``visit_times`` that are strictly after another visitor's ``since``.

    ``visitors`` has columns ``venueid, userid, since, weight``; a null ``since`` precedes
    all visits. Each qualifying visit adds ``weight``. Visits are counted by binary search in each sorted run,
    so a thousand visits by the same user cost about as much as one.
    """
    has_later_visit = col("since").isNull() | (col("since") < element_at("times", -1))
    pairs = (
        join_other_visitors(visit_times, visitors)
        .filter(has_later_visit)
        .withColumn("earlier", lit(0))
    )
    for bit in range(RUN_BITS, -1, -1):
        probe = f"earlier + {2**bit}"
        pairs = pairs.withColumn(
            "earlier", expr(f"IF(get(times, {probe} - 1) <= since, {probe}, earlier)")
        )
    return pairs.select(
        *PAIR_KEY,
        ((size("times") - col("earlier")) * col("weight")).alias("increment_by"),
    )


def sum_pair_increments(
    events: DataFrame, *group_cols: str, width: int | None = None
) -> DataFrame:
    """Sum increments per unordered pair and return ``userid, friendid, raises`` in both directions.

    If ``width`` is set, repartition into that many partitions before aggregating. This avoids map-side
    aggregation, which gains little when pairs rarely repeat.
    """
    pairs = (
        canonicalize_pairs(events).repartition(width, *PAIR_KEY, *group_cols)
        if width
        else canonicalize_pairs(events)
    )
    return mirror_pairs(
        pairs.groupBy(*PAIR_KEY, *group_cols).agg(F.sum("increment_by").alias("raises"))
    )


def changed_counts(after: DataFrame, before: DataFrame) -> DataFrame:
    """Return ``userid, friendid, old_count, raises, new_count`` for pairs that are new or changed in ``after``."""
    joined = key_join(
        after.toDF(*PAIR_KEY, "new_count"),
        before.toDF(*PAIR_KEY, "old_count"),
        PAIR_KEY,
        "left",
    )
    delta = (col("new_count") - zeroifnull("old_count")).alias("raises")
    return joined.filter("new_count IS DISTINCT FROM old_count").select(
        *PAIR_KEY, "old_count", delta, "new_count"
    )


def with_upsert_status(before: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the counts after upserting ``updates``, with ``origin`` set to inserted, replaced or kept."""
    stored = before.toDF(*PAIR_KEY, "old_count").withColumn("is_stored", lit(True))
    joined = stored.join(updates.toDF(*PAIR_KEY, "new_count"), PAIR_KEY, "full")
    status = when(col("is_stored").isNull(), "inserted").when(
        col("new_count").isNull(), "kept"
    )
    return joined.select(
        *PAIR_KEY,
        coalesce("new_count", "old_count").alias("common_count"),
        status.otherwise("replaced").alias("origin"),
    )


def build_ranked_writes(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Build ranked table writes that deactivate each changed pair's old count and activate its new count."""
    counts = expr(
        "IF(old_count != new_count, array(old_count, new_count), array(new_count))"
    )
    exploded = changes.withColumn("common_count", explode(counts))
    return exploded.select(
        *RANKED_KEY,
        (col("common_count") == col("new_count")).alias("flag"),
        *extra_cols,
    )


def build_ranked_overwrites(counts: DataFrame, user_count: DataFrame) -> DataFrame:
    """Build writes that make each row of ``counts`` the only active row for its pair in ``user_count``."""
    active = user_count.filter("flag").select(
        *PAIR_KEY, col("common_count").alias("live_count")
    )
    stale = key_join(counts, active, PAIR_KEY).filter("live_count != common_count")
    superseded = stale.selectExpr(
        *PAIR_KEY, "live_count AS common_count", "false AS flag"
    )
    return counts.withColumn("flag", lit(True)).unionByName(superseded)


def build_ranked_repairs(user_friend: DataFrame, user_count: DataFrame) -> DataFrame:
    """Build writes that reconcile the active rows of ``user_count`` with the counts in ``user_friend``."""
    expected = user_friend.filter(col("common_count").isNotNull()).select(
        *RANKED_KEY, lit(True).alias("flag")
    )
    active = user_count.filter("flag").select(*RANKED_KEY, lit(False).alias("flag"))
    merged = (
        expected.unionByName(active)
        .groupBy(*RANKED_KEY)
        .agg(F.max("flag").alias("flag"), count("*").alias("sides"))
    )
    return merged.filter(col("sides") == 1).drop("sides")
