"""Streaming ingestion of check-in messages into typed tables, the set of check-ins, or the archive."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from haunts.jobs.archive import Archiver
from haunts.jobs.export import Target
from haunts.jobs.updates import insert_missing_members, deduplicate_events, quarantine
from haunts.operators.messages import (
    CHECKIN_FIELDS,
    filter_accepted,
    decode_checkins,
    decode_pairs,
    clear_accepted_payloads,
)
from haunts.operators.visits import deduplicate_visits
from haunts.session import starting_with
from haunts.sources.catalog import CHECKINS
from haunts.sources.store import Change, Snapshot, Store
from haunts.sources.topics import (
    POSITION_COLUMNS,
    MessageSource,
    Topics,
    require_offsets,
)
from haunts.streaming.batches import (
    BATCH_SECONDS,
    Batch,
    BatchTransform,
    apply_stream,
    file_sink,
    for_each_batch,
)

STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def checkin_stream(
    spark: SparkSession, source: MessageSource, topics: str | None
) -> DataFrame:
    """Return a stream of check-in messages with their decoded fields or a rejection ``reason``."""
    return clear_accepted_payloads(decode_checkins(source.stream(spark, topics)))


def apply_pair_stream(
    source: MessageSource,
    topics: str | None,
    store: Store,
    job: str,
    transform: BatchTransform,
    interval: float | None,
    targets: Sequence[Target],
) -> None:
    """Apply ``transform`` to each micro-batch's valid, deduplicated pair events and commit the changes."""

    def process_batch(snapshot: Snapshot, messages: DataFrame) -> list[Change]:
        events, dedup_changes = deduplicate_events(
            snapshot, filter_accepted(messages), job
        )
        return [*transform(snapshot, events), *dedup_changes, quarantine(job, messages)]

    messages = clear_accepted_payloads(decode_pairs(source.stream(store.spark, topics)))
    apply_stream(messages, store, job, process_batch, interval, targets)


def append_valid_visits(
    spark: SparkSession,
    source: Topics,
    topics: str | None,
    folder: str,
    interval: float | None = BATCH_SECONDS,
) -> DataFrame:
    """Append each valid message's position and five check-in fields to a Parquet table, and return the table."""
    visits = filter_accepted(checkin_stream(spark, source, topics)).select(
        *POSITION_COLUMNS, *CHECKIN_FIELDS
    )
    file_sink(visits, f"{folder}/_checkpoint", interval).start(
        folder
    ).awaitTermination()
    return spark.read.schema(visits.schema).parquet(folder)


def append_unique_checkins(
    spark: SparkSession,
    source: Topics,
    topics: str | None,
    folder: str,
    interval: float | None = BATCH_SECONDS,
) -> DataFrame:
    """Append check-ins to a Parquet table, dropping duplicates however late they arrive, and return the table.

    There is no watermark, so the state holds every check-in. The state store is RocksDB (on disk) unless the session
    configures another provider.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    checkins = filter_accepted(checkin_stream(spark, source, topics)).select(
        *CHECKIN_FIELDS
    )
    # Streaming deduplication has no map-side combine, so a retry storm would otherwise be shuffled to a single task.
    deduplicated = checkins.mapInArrow(
        deduplicate_within_batches, checkins.schema
    ).dropDuplicates()
    with starting_with(
        spark,
        {
            STATE_PROVIDER_SETTING: spark.conf.get(
                STATE_PROVIDER_SETTING, ROCKSDB_PROVIDER
            )
        },
    ):
        query = file_sink(deduplicated, f"{folder}/_checkpoint", interval).start(folder)
    query.awaitTermination()
    return spark.read.schema(deduplicated.schema).parquet(folder)


def track_checkins(
    source: MessageSource,
    topics: str | None,
    store: Store,
    interval: float | None = BATCH_SECONDS,
    targets: Sequence[Target] = (),
) -> None:
    """Keep the stored set of venue visitors up to date without updating the counts."""
    job = "track_checkins"

    def process_batch(snapshot: Snapshot, messages: DataFrame) -> list[Change]:
        return [
            insert_missing_members(
                snapshot, CHECKINS, deduplicate_visits(filter_accepted(messages))
            ),
            quarantine(job, messages),
        ]

    apply_stream(
        checkin_stream(store.spark, source, topics),
        store,
        job,
        process_batch,
        interval,
        targets,
    )


def archive_stream(
    source: MessageSource,
    topics: str | None,
    archiver: Archiver,
    interval: float | None,
    keep_open: bool = False,
) -> None:
    """Archive incoming messages until the stream stops or the archiver's file limit is reached.

    Files are delivered once full. Partial files are delivered at the end, unless ``keep_open`` leaves them for the
    next run to append to.
    """
    require_offsets(source)

    def archive_batch(batch: Batch) -> None:
        archiver.take_streamed(batch.snapshot, batch.rows, batch.bookmarks)

    archiver.deliver()
    messages = source.stream(archiver.store.spark, topics).select(
        *POSITION_COLUMNS, "msg_value"
    )
    for_each_batch(
        messages,
        archiver.store,
        f"archive_{archiver.group}",
        archive_batch,
        interval,
        go_on=archiver.may_go_on,
    )
    if not keep_open:
        archiver.deliver(closing=True)
