"""Streaming jobs that update the serving tables from pair messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from haunts.functions.times import interval_start
from haunts.jobs.export import Target
from haunts.jobs.updates import increment_counts
from haunts.operators.counts import RANKED_KEY, build_ranked_writes, sum_pair_increments
from haunts.operators.pairs import PAIR_KEY, PAIR_SCHEMA
from haunts.operators.serving import friend_lists
from haunts.operators.skew import key_join
from haunts.sources.catalog import USER_COUNT, USER_FRIEND
from haunts.sources.parts import Table
from haunts.sources.scratch import materialize
from haunts.sources.store import Change, Replace, Snapshot, Store, Upsert
from haunts.sources.topics import MessageSource
from haunts.streaming.batches import BATCH_SECONDS
from haunts.streaming.ingest import apply_pair_stream

SUGGESTIONS = Table(
    "suggestions",
    "userid bigint, friendids array<bigint>, common_counts array<bigint>",
    key=("userid",),
    order=("userid",),
)

# Undo log for ``log_ranked_changes``: each write with its interval's old count and increment, and the row it replaced.
RANKED_WRITES = Table(
    "ranked_writes",
    f"{PAIR_SCHEMA}, interval_start timestamp_ntz, common_count bigint, flag boolean, "
    "old_count bigint, raises bigint, replaced struct<existed: boolean, flag: boolean>",
    key=(*PAIR_KEY, "interval_start", "common_count"),
)


def track_suggestions(
    source: MessageSource,
    topics: str | None,
    store: Store,
    interval: float | None = BATCH_SECONDS,
    targets: Sequence[Target] = (),
) -> None:
    """Apply pair messages to the counts and recompute the affected users' suggestions in the same commit."""
    initial_snapshot = store.snapshot()
    if not initial_snapshot.has(SUGGESTIONS):
        initial_snapshot.commit(
            Replace(
                SUGGESTIONS,
                _build_suggestion_lists(initial_snapshot.read(USER_FRIEND)),
                regroup=False,
            )
        )

    def process_batch(snapshot: Snapshot, events: DataFrame) -> list[Change]:
        updated_pairs, (counts_change, *ranked_changes) = increment_counts(
            snapshot, sum_pair_increments(events)
        )
        affected_counts = snapshot.after(counts_change).read(
            USER_FRIEND, matching=updated_pairs.select("userid")
        )
        return [
            counts_change,
            *ranked_changes,
            Upsert(
                SUGGESTIONS, _build_suggestion_lists(affected_counts), regroup=False
            ),
        ]

    apply_pair_stream(
        source, topics, store, "track_suggestions", process_batch, interval, targets
    )


def log_ranked_changes(
    source: MessageSource,
    topics: str | None,
    store: Store,
    interval: float | None = BATCH_SECONDS,
    targets: Sequence[Target] = (),
    step_seconds: int = BATCH_SECONDS,
) -> None:
    """Maintain the ranked table as a changelog of pair counts per ``step_seconds`` interval of ``received_at``.

    The log doesn't depend on how messages are delivered. If late messages arrive for an interval, the pair's writes
    from that interval on are rolled back and replayed; earlier writes are not considered. Late messages are added
    directly to the current count only if another job has changed the pair's count since that interval.
    """

    def process_batch(snapshot: Snapshot, events: DataFrame) -> list[Change]:
        windowed_events = events.withColumn(
            "interval_start", interval_start(col("received_at"), step_seconds)
        )
        increments = materialize(sum_pair_increments(windowed_events, "interval_start"))
        pairs = increments.groupBy(*PAIR_KEY).agg(
            F.min("interval_start").alias("since")
        )
        pairs = snapshot.look_up(pairs, USER_FRIEND).withColumnRenamed(
            "stored_common_count", "current_count"
        )
        superseded = _find_writes_to_roll_back(snapshot, pairs)
        rolled_back = superseded.filter("is_undone")

        running_counts = _compute_running_counts(
            increments.unionByName(
                rolled_back.filter("flag").select(*increments.columns)
            ),
            pairs,
            rolled_back,
        )
        restored = rolled_back.groupBy(*RANKED_KEY).agg(
            min_by("replaced", "interval_start").alias("restored")
        )
        writes = materialize(_with_replaced_rows(snapshot, running_counts, restored))

        latest_writes = writes.groupBy(*RANKED_KEY).agg(
            max_by("flag", "interval_start").alias("flag")
        )
        reverts = key_join(restored, latest_writes, RANKED_KEY, "left_anti")
        reverts = reverts.select(
            *RANKED_KEY, "restored.flag", (~col("restored.existed")).alias("deleted")
        )
        tombstones = key_join(
            superseded, writes, RANKED_WRITES.key, "left_anti"
        ).withColumn("deleted", lit(True))
        return [
            Upsert(
                USER_COUNT, latest_writes.unionByName(reverts, allowMissingColumns=True)
            ),
            Upsert(USER_FRIEND, latest_writes.filter("flag"), regroup=False),
            Upsert(
                RANKED_WRITES, writes.unionByName(tombstones, allowMissingColumns=True)
            ),
        ]

    apply_pair_stream(
        source, topics, store, "log_ranked_changes", process_batch, interval, targets
    )


def _build_suggestion_lists(counts: DataFrame) -> DataFrame:
    """Build a list for every user in ``counts``, so that users with no positive counts left get an empty one."""
    is_eligible = (col("common_count") > 0) & (col("userid") != col("friendid"))
    return friend_lists(
        counts.withColumn("common_count", when(is_eligible, col("common_count")))
    )


def _find_writes_to_roll_back(snapshot: Snapshot, pairs: DataFrame) -> DataFrame:
    """Return each pair's logged writes from ``since`` on, marked ``is_undone`` if they alone explain its current count."""
    if not snapshot.has(RANKED_WRITES):
        return snapshot.read(RANKED_WRITES).withColumn("is_undone", lit(False))
    logged_writes = snapshot.read(RANKED_WRITES, matching=pairs.select(*PAIR_KEY)).join(
        pairs, PAIR_KEY
    )
    pair_window = Window.partitionBy(*PAIR_KEY)
    initial_count = zeroifnull(min_by("old_count", "interval_start").over(pair_window))
    expected_count = initial_count + F.sum(when(col("flag"), col("raises"))).over(
        pair_window
    )
    superseded = logged_writes.filter("interval_start >= since").withColumn(
        "is_undone", expected_count.eqNullSafe(col("current_count"))
    )
    return materialize(superseded.select(*RANKED_WRITES.columns, "is_undone"))


def _compute_running_counts(
    increments: DataFrame, pairs: DataFrame, rolled_back: DataFrame
) -> DataFrame:
    """Compute ``old_count, raises, new_count`` per pair and interval, from the count before the rolled-back writes."""
    first_rolled_back = rolled_back.groupBy(*PAIR_KEY).agg(
        F.min(struct("interval_start", "old_count")).alias("first")
    )
    initial_count = when(col("first").isNull(), col("current_count")).otherwise(
        col("first.old_count")
    )
    initial_counts = key_join(pairs, first_rolled_back, PAIR_KEY, "left").select(
        *PAIR_KEY, initial_count.alias("opening")
    )
    interval_totals = increments.groupBy(*PAIR_KEY, "interval_start").agg(
        F.sum("raises").alias("raises")
    )
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("interval_start")
    running_counts = interval_totals.join(initial_counts, PAIR_KEY)
    running_counts = running_counts.withColumn(
        "new_count", zeroifnull("opening") + F.sum("raises").over(pair_window)
    )
    return materialize(
        running_counts.withColumn(
            "old_count", coalesce(lag("new_count").over(pair_window), "opening")
        )
    )


def _with_replaced_rows(
    snapshot: Snapshot, running_counts: DataFrame, restored: DataFrame
) -> DataFrame:
    """Return each interval's writes with the row they replace: an earlier write, a restored row or the stored row."""
    writes = build_ranked_writes(
        running_counts, "interval_start", "old_count", "raises"
    )
    existing_row = expr("struct(true AS existed, flag)")
    stored = snapshot.read_buckets(USER_COUNT, running_counts).select(
        *RANKED_KEY, existing_row.alias("stored")
    )
    joined = key_join(
        key_join(writes, stored, RANKED_KEY, "left"), restored, RANKED_KEY, "left"
    )
    key_window = Window.partitionBy(*RANKED_KEY).orderBy("interval_start")
    missing_row = expr("struct(false AS existed, CAST(NULL AS boolean) AS flag)")
    replaced = coalesce(
        lag(existing_row).over(key_window), "restored", "stored", missing_row
    )
    return joined.withColumn("replaced", replaced).select(*RANKED_WRITES.columns)
