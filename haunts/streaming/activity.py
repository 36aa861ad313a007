"""Streaming jobs that track venue activity and message load.

State is kept in store tables with no watermark, so late-arriving rows are always counted.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    when,
    zeroifnull,
)

from haunts.functions.times import interval_start
from haunts.jobs.updates import insert_missing_members, get_stored_visitors
from haunts.operators.pairs import PAIR_KEY, count_same_day_meetings
from haunts.operators.ranking import TOP_K, top_k
from haunts.operators.sizing import SKETCH_BITS
from haunts.operators.skew import key_join, lookup_join
from haunts.operators.visits import with_event_time, filter_valid_ids
from haunts.sources.catalog import CHECKINS
from haunts.sources.parts import Table
from haunts.sources.scratch import materialize
from haunts.sources.store import Change, Snapshot, Store, Upsert
from haunts.sources.topics import Topics
from haunts.streaming.batches import BATCH_SECONDS, apply_stream
from haunts.streaming.ingest import checkin_stream

STREAM_LOAD = Table(
    "stream_load",
    "topic string, interval_start timestamp_ntz, messages bigint, valid_messages bigint, pair_events bigint",
    key=("topic", "interval_start"),
    bucket_by=("interval_start",),
)

DAILY_VISITORS = Table(
    "daily_visitors",
    "day date, venueid bigint, userid bigint",
    key=("day", "venueid", "userid"),
    bucket_by=("day", "venueid"),
)
COMPANIONS = Table(
    "companions",
    "userid bigint, friendid bigint, meetings bigint, first_day date, last_day date",
    key=tuple(PAIR_KEY),
)

HOURLY_VISITORS = Table(
    "hourly_visitors",
    "hour_start timestamp_ntz, venueid bigint, userid bigint, visits bigint",
    key=("hour_start", "venueid", "userid"),
    bucket_by=("hour_start", "venueid"),
)
VENUE_HOURS = Table(
    "venue_hours",
    "hour_start timestamp_ntz, venueid bigint, visitors bigint, visit_count bigint",
    key=("hour_start", "venueid"),
)
BUSY_VENUES = Table(
    "busy_venues",
    "hour_start timestamp_ntz, venue_rank int, venueid bigint, visitors bigint, visit_count bigint",
    key=("hour_start", "venue_rank"),
)

VENUE_SKETCHES = Table(
    "venue_sketches",
    "venueid bigint, visit_count bigint, sketch binary",
    key=("venueid",),
)


def track_load(
    source: Topics,
    topics: str | None,
    store: Store,
    interval: float | None = BATCH_SECONDS,
    window_seconds: int = BATCH_SECONDS,
) -> None:
    """Count total messages, valid messages and resulting pair events per topic and ``received_at`` window.

    Pair event counts are derived from venue visitor counts, without generating the events.
    """

    def process_batch(snapshot: Snapshot, messages: DataFrame) -> list[Change]:
        visitors = materialize(get_stored_visitors(snapshot, messages))
        visitor_counts = visitors.groupBy("venueid").agg(count("*").alias("visitors"))
        message_counts = messages.groupBy(*messages.columns).agg(
            count("*").alias("copies")
        )
        with_visitor_counts = lookup_join(
            message_counts, visitor_counts, ["venueid"], "left"
        )
        flagged = lookup_join(
            with_visitor_counts,
            visitors.withColumn("own_row", lit(1)),
            CHECKINS.key,
            "left",
        )
        metrics = flagged.groupBy(*STREAM_LOAD.key).agg(
            F.sum("copies").alias("messages"),
            F.sum(when(col("venueid").isNotNull(), col("copies")).otherwise(0)).alias(
                "valid_messages"
            ),
            F.sum(
                col("copies") * (zeroifnull("visitors") - zeroifnull("own_row"))
            ).alias("pair_events"),
        )
        return [
            _merge_aggregates(
                snapshot,
                STREAM_LOAD,
                metrics,
                messages=add,
                valid_messages=add,
                pair_events=add,
            )
        ]

    stream = checkin_stream(store.spark, source, topics).select(
        "topic",
        interval_start(col("received_at"), window_seconds).alias("interval_start"),
        *[when(col("reason").isNull(), col(name)).alias(name) for name in CHECKINS.key],
    )
    apply_stream(stream, store, "track_load", process_batch, interval)


def track_companions(
    visits: DataFrame, store: Store, interval: float | None = BATCH_SECONDS
) -> None:
    """Track each user pair's number of same-venue, same-day meetings, and the first and last meeting dates."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Change]:
        new_visitors = insert_missing_members(
            snapshot, DAILY_VISITORS, batch_df.distinct()
        )
        stored_visitors = snapshot.read(
            DAILY_VISITORS, matching=new_visitors.rows.select("day", "venueid")
        )
        meetings = count_same_day_meetings(
            new_visitors.rows, stored_visitors if snapshot.has(DAILY_VISITORS) else None
        )
        return [
            new_visitors,
            _merge_aggregates(
                snapshot,
                COMPANIONS,
                meetings,
                meetings=add,
                first_day=least,
                last_day=greatest,
            ),
        ]

    daily_visits = with_event_time(visits).select(
        col("visited_at").cast("date").alias("day"), "venueid", "userid"
    )
    apply_stream(daily_visits, store, "track_companions", process_batch, interval)


def track_busy_venues(
    visits: DataFrame, store: Store, interval: float | None = BATCH_SECONDS
) -> None:
    """Track the top venues by distinct visitors per event-time hour. A late row causes its hour to be reranked."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Change]:
        visit_counts = batch_df.groupBy(*HOURLY_VISITORS.key).agg(
            count("*").alias("added")
        )
        visitors = snapshot.look_up(visit_counts, HOURLY_VISITORS)
        visitors = visitors.withColumn(
            "visits", col("added") + zeroifnull("stored_visits")
        )
        staged_visitors = snapshot.prepare(Upsert(HOURLY_VISITORS, visitors), "added")
        deltas = staged_visitors.rows.groupBy(*VENUE_HOURS.key).agg(
            count_if(col("added") == col("visits")).alias("visitors"),
            F.sum("added").alias("visit_count"),
        )
        staged_totals = snapshot.prepare(
            _merge_aggregates(
                snapshot, VENUE_HOURS, deltas, visitors=add, visit_count=add
            )
        )
        # Counts only increase, so an hour's top venues must come from its previous top venues or its updated ones.
        previous_top = snapshot.read(
            BUSY_VENUES, matching=staged_totals.rows.select("hour_start")
        ).drop("venue_rank")
        candidates = key_join(
            previous_top, staged_totals.rows, VENUE_HOURS.key, "left_anti"
        ).unionByName(staged_totals.rows)
        top_venues = top_k(
            candidates,
            ["hour_start"],
            [desc("visitors"), "venueid"],
            TOP_K,
            "venue_rank",
        )
        return [staged_visitors, staged_totals, Upsert(BUSY_VENUES, top_venues)]

    hour = interval_start(col("visited_at"), 3600).alias("hour_start")
    apply_stream(
        with_event_time(visits).select(hour, "venueid", "userid"),
        store,
        "track_busy_venues",
        process_batch,
        interval,
    )


def track_venue_visitors(
    visits: DataFrame, store: Store, interval: float | None = BATCH_SECONDS
) -> None:
    """Track each venue's visit count and a bounded-size HyperLogLog sketch of its visitors."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Change]:
        sketches = batch_df.groupBy("venueid").agg(
            count("*").alias("visit_count"),
            hll_sketch_agg("userid", SKETCH_BITS).alias("sketch"),
        )
        return [
            _merge_aggregates(
                snapshot, VENUE_SKETCHES, sketches, visit_count=add, sketch=hll_union
            )
        ]

    apply_stream(
        filter_valid_ids(visits).select("venueid", "userid"),
        store,
        "track_venue_visitors",
        process_batch,
        interval,
    )


VISIT_TRACKERS = {
    "companions": track_companions,
    "busy-venues": track_busy_venues,
    "venue-visitors": track_venue_visitors,
}


def read_visitor_estimates(store: Store) -> DataFrame:
    """Return ``venueid, visit_count, approx_visitors`` from the current ``track_venue_visitors`` state."""
    estimate = hll_sketch_estimate("sketch").alias("approx_visitors")
    return store.read(VENUE_SKETCHES).select("venueid", "visit_count", estimate)


def _merge_aggregates(
    snapshot: Snapshot,
    table: Table,
    batch_df: DataFrame,
    **merge_fns: Callable[[Column, Column], Column],
) -> Upsert:
    """Merge batch aggregates (one row per key) into the stored values, using each column's merge function."""
    merged = {
        name: coalesce(merge(col(name), col(f"stored_{name}")), name)
        for name, merge in merge_fns.items()
    }
    return Upsert(table, snapshot.look_up(batch_df, table).withColumns(merged))
