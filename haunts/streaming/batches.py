"""Exactly-once micro-batch processing for the store.

Structured Streaming decodes the source and lands each micro-batch in a Parquet inbox, exactly once via its checkpoint.
The job then reads the landed files as a static DataFrame, with the full batch API available, and commits its changes
atomically with the next batch id. A job that stops before the commit has no visible effect, and one that stops after
it does not reprocess the batch. Unlike ``foreachBatch``, this does not open a callback port.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from haunts.jobs.export import Target, publish
from haunts.jobs.layout import bucket_attached_tables, compact_small_parts
from haunts.session import starting_with
from haunts.sources.scratch import scratch_scope
from haunts.sources.store import Change, ConcurrentCommitError, Snapshot, Store

# Default trigger interval. With an interval of None, a job processes the available data and then returns.
BATCH_SECONDS = 10

# How often an idle job polls for new micro-batches.
POLL_SECONDS = 0.5

# Maximum number of pending micro-batches that a lagging job combines into one batch.
CATCH_UP_BATCHES = 100

# Disable file sink log compaction, so that log entry n lists only the files of micro-batch n.
_NO_LOG_COMPACTION_CONF = {
    "spark.sql.streaming.fileSink.log.compactInterval": str(2**31 - 1)
}

BatchTransform = Callable[[Snapshot, DataFrame], Iterable[Change]]


@dataclass(frozen=True)
class Batch:
    """Rows not yet applied to ``snapshot``, and the bookmarks that mark them as processed once committed."""

    snapshot: Snapshot
    name: str
    rows: DataFrame
    bookmarks: dict[str, int]

    def commit(self, *changes: Change) -> None:
        self.snapshot.commit(*changes, bookmarks=self.bookmarks)


class Inbox:
    """The landing directory for a job's micro-batches."""

    def __init__(self, store: Store, job: str):
        self._files = store.files
        self.checkpoint, self.folder = (
            f"{store.root}/streams/{job}/{name}" for name in ("checkpoint", "inbox")
        )
        self.bookmark = f"{job}.next_batch"

    def waiting(self, snapshot: Snapshot, limit: int) -> list[int]:
        """Return the ids of up to ``limit`` micro-batches that have landed but are not yet applied, oldest first."""
        start = snapshot.bookmarks.get(self.bookmark, 0)
        return list(
            takewhile(
                lambda batch_id: self._files.exists(self._entry(batch_id)),
                range(start, start + limit),
            )
        )

    def files_of(self, batch_id: int) -> list[str]:
        _version, *log_lines = self._files.read_text(self._entry(batch_id)).splitlines()
        return [unquote(json.loads(line)["path"]) for line in log_lines]

    def applied_files(self, snapshot: Snapshot) -> Iterator[str]:
        """Yield the data and log files that are safe to delete. The sink needs its last log entry to continue."""
        next_batch_id = snapshot.bookmarks.get(self.bookmark, 0)
        for batch_id in sorted(
            map(int, self._files.names(f"{self.folder}/_spark_metadata"))
        ):
            if batch_id < next_batch_id:
                yield from filter(self._files.exists, self.files_of(batch_id))
            if batch_id < next_batch_id - 1:
                yield self._entry(batch_id)

    def _entry(self, batch_id: int) -> str:
        return f"{self.folder}/_spark_metadata/{batch_id}"


def applied_inbox_files(store: Store) -> Iterator[str]:
    """Yield the files in every job's inbox that are safe to delete, even while the job is running."""
    for job in store.files.names(f"{store.root}/streams"):
        yield from Inbox(store, job).applied_files(store.snapshot())


def file_sink(
    stream: DataFrame, checkpoint: str, interval: float | None
) -> DataStreamWriter:
    """Return a writer that appends the stream to Parquet files with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint
    )
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{int(interval * 1000)} milliseconds")


def apply_stream(
    stream: DataFrame,
    store: Store,
    job: str,
    transform: BatchTransform,
    interval: float | None,
    targets: Sequence[Target] = (),
) -> None:
    """Commit and publish the changes that ``transform`` returns for each batch, until the streaming query stops."""

    def process_batch(batch: Batch) -> None:
        # A batch that hits a commit conflict has no effect and is retried against a newer snapshot.
        with suppress(ConcurrentCommitError):
            batch.commit(*transform(batch.snapshot, batch.rows))
        publish(store, targets)

    publish(store, targets)
    for_each_batch(stream, store, job, process_batch, interval)


def for_each_batch(
    stream: DataFrame,
    store: Store,
    job: str,
    process_batch: Callable[[Batch], None],
    interval: float | None,
    one_at_a_time: bool = False,
    go_on: Callable[[], bool] = lambda: True,
) -> None:
    """Run the stream until it stops or ``go_on`` returns false. ``process_batch`` must commit each batch's bookmarks.

    Micro-batches that land while ``process_batch`` is running are combined, so a lagging job can catch up.
    With ``one_at_a_time`` they are processed individually, and a batch name always identifies the same rows.
    """
    bucket_attached_tables(store)
    inbox = Inbox(store, job)
    with starting_with(store.spark, _NO_LOG_COMPACTION_CONF):
        query = (
            file_sink(stream, inbox.checkpoint, interval)
            .queryName(f"{job} into {store.root}")
            .start(inbox.folder)
        )
    try:
        while go_on():
            stopped, snapshot = not query.isActive, store.snapshot()
            if batch_ids := inbox.waiting(
                snapshot, 1 if one_at_a_time else CATCH_UP_BATCHES
            ):
                paths = [
                    path for batch_id in batch_ids for path in inbox.files_of(batch_id)
                ]
                df = store.spark.read.schema(stream.schema).parquet(*paths)
                with scratch_scope():
                    process_batch(
                        Batch(
                            snapshot,
                            f"{query.id}-{batch_ids[-1]:010d}",
                            df,
                            {inbox.bookmark: batch_ids[-1] + 1},
                        )
                    )
                    compact_small_parts(store.snapshot())
            elif stopped:
                query.awaitTermination()
                return
            else:
                query.awaitTermination(POLL_SECONDS)
    finally:
        query.stop()
