"""Serve suggestion requests from point-in-time counts while ingesting check-ins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from haunts.functions.times import interval_start
from haunts.jobs.export import Target
from haunts.jobs.updates import quarantine, increment_counts, get_stored_visitors
from haunts.operators.counts import sum_pair_increments, join_other_visitors
from haunts.operators.messages import filter_accepted
from haunts.operators.pairs import PAIR_KEY, PAIR_SCHEMA
from haunts.operators.serving import lists_as_of
from haunts.operators.skew import estimate_join_size, lookup_join
from haunts.session import in_memory_partition_count
from haunts.sources.catalog import USER_FRIEND
from haunts.sources.parts import PAIR_BYTES, Table, bucket_count_for_size
from haunts.sources.scratch import materialize
from haunts.sources.store import Change, StagedWrite, Snapshot, Store, Upsert
from haunts.sources.topics import MessageSource
from haunts.streaming.batches import BATCH_SECONDS, apply_stream
from haunts.streaming.ingest import checkin_stream

# The increment to each pair's count in the interval that ends at ``counted_from``.
TIMED_INCREMENTS = Table(
    "timed_raises",
    f"{PAIR_SCHEMA}, counted_from timestamp_ntz, raises bigint",
    key=(*PAIR_KEY, "counted_from"),
)

RESPONSES = Table(
    "answers",
    "userid bigint, request_id bigint, as_of timestamp_ntz, friendids array<bigint>, common_counts array<bigint>",
    key=("userid", "request_id"),
)

_REQUEST_COLUMNS = ["userid", "request_id", "as_of"]


def serve_friends(
    source: MessageSource,
    topics: str | None,
    lookups: DataFrame,
    store: Store,
    interval: float | None = BATCH_SECONDS,
    targets: Sequence[Target] = (),
    step_seconds: int = BATCH_SECONDS,
) -> None:
    """Count check-ins as ``count`` does, and upsert a response for each streamed ``friends`` request.

    A response reflects the messages received before the start of the request's ``step_seconds`` interval. If one of
    them is delivered after the request, the response is corrected in the same commit as the counts.
    """
    job = "serve_friends"

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Change]:
        messages = batch_df.filter("request_id IS NULL")
        requests = batch_df.filter("request_id IS NOT NULL").select(*_REQUEST_COLUMNS)
        staged_increments = _stage_timed_increments(
            snapshot, filter_accepted(messages), step_seconds
        )
        by_pair = staged_increments.rows.repartition(
            in_memory_partition_count(store.spark, staged_increments.rows.count()),
            *PAIR_KEY,
        ).groupBy(*PAIR_KEY)
        _, (counts_change, *ranked_changes) = increment_counts(
            snapshot, by_pair.agg(F.sum("added").alias("raises"))
        )
        pending_requests = materialize(
            requests.union(
                _find_stale_requests(snapshot, staged_increments.rows)
            ).distinct()
        )
        updated_snapshot = snapshot.after(staged_increments, counts_change)
        users = pending_requests.select("userid")
        suggestions = lists_as_of(
            pending_requests,
            *(
                materialize(updated_snapshot.read(table, users))
                for table in (USER_FRIEND, TIMED_INCREMENTS)
            ),
        )
        responses = lookup_join(
            pending_requests, materialize(suggestions), ["userid", "as_of"], "left"
        )
        return [
            staged_increments,
            counts_change,
            *ranked_changes,
            Upsert(RESPONSES, responses),
            quarantine(job, messages),
        ]

    as_of = interval_start(col("requested_at"), step_seconds)
    friend_requests = (
        lookups.filter(col("kind") == "friends")
        .withColumn("as_of", as_of)
        .select(*_REQUEST_COLUMNS)
    )
    combined_stream = checkin_stream(store.spark, source, topics).unionByName(
        friend_requests, allowMissingColumns=True
    )
    apply_stream(combined_stream, store, job, process_batch, interval, targets)


def _stage_timed_increments(
    snapshot: Snapshot, visits: DataFrame, step_seconds: int
) -> StagedWrite:
    """Stage an upsert of the ``TIMED_INCREMENTS`` rows that the visits change, with each row's delta in ``added``."""
    interval_end = interval_start(col("received_at"), step_seconds) + expr(
        f"INTERVAL {step_seconds} SECONDS"
    )
    by_interval = visits.groupBy(
        "venueid", "userid", interval_end.alias("counted_from")
    )
    visit_counts = materialize(by_interval.agg(count("*").alias("increment_by")))
    visitors = materialize(get_stored_visitors(snapshot, visits))
    spark = visits.sparkSession
    join_size = estimate_join_size(visit_counts, visitors, ["venueid"])
    totals = sum_pair_increments(
        join_other_visitors(visit_counts, visitors),
        "counted_from",
        width=in_memory_partition_count(spark, join_size),
    )
    increments = snapshot.look_up(totals, TIMED_INCREMENTS)
    merged = increments.withColumns(
        {"added": col("raises"), "raises": col("raises") + zeroifnull("stored_raises")}
    )
    # Each joined row produces two output rows, each about twice the size of a pair count row.
    num_buckets = bucket_count_for_size(spark, 4 * join_size * PAIR_BYTES)
    return snapshot.prepare(
        Upsert(TIMED_INCREMENTS, merged, buckets=num_buckets), "added"
    )


def _find_stale_requests(snapshot: Snapshot, increments: DataFrame) -> DataFrame:
    """Return the requests whose stored responses should have included one of these increments."""
    earliest_increments = increments.groupBy("userid").agg(
        F.min("counted_from").alias("counted_from")
    )
    responses = snapshot.read(RESPONSES, matching=increments.select("userid"))
    return (
        lookup_join(responses, earliest_increments, ["userid"])
        .filter("as_of >= counted_from")
        .select(*_REQUEST_COLUMNS)
    )
