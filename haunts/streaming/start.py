"""Starting offsets for streams. They apply only to the first run: a restart resumes from the stream's own position."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from haunts.jobs.backlog import (
    PARTITION_KEY,
    committed_offsets,
    next_offset,
    get_pending_messages,
)
from haunts.sources.parts import Table
from haunts.sources.store import Replace, Store
from haunts.sources.topics import KafkaTopics, MessageSource, Topics, require_offsets

EARLIEST = "earliest"
NEWEST = "newest"
GROUP_PREFIX = "group:"


def with_starting_offsets(
    start: str, source: Topics, topics: str | None, store: Store, job: str
) -> MessageSource:
    """Return a source that starts at ``earliest``, ``newest`` or a consumer group's offsets (``group:<name>``).

    Partitions that have no committed offset for the group, or that are added later, are read from the beginning.
    """
    if start not in (EARLIEST, NEWEST) and not start.startswith(GROUP_PREFIX):
        raise ValueError(
            f"a start position is {EARLIEST}, {NEWEST} or {GROUP_PREFIX}<name>, not {start}"
        )
    offsets_table = Table(
        f"start_offsets_{job}", "topic string, partition_no bigint, next_offset bigint"
    )
    snapshot = store.snapshot()
    bookmark_key = f"{job}.start"
    start = snapshot.bookmarks.get(bookmark_key, start)
    use_kafka_latest = start == NEWEST and isinstance(source, KafkaTopics)
    if bookmark_key not in snapshot.bookmarks:
        changes = []
        if start != EARLIEST and not use_kafka_latest:
            require_offsets(source)
            if start == NEWEST:
                offsets = (
                    source.read(store.spark, topics)
                    .groupBy(*PARTITION_KEY)
                    .agg(next_offset())
                )
            else:
                offsets = committed_offsets(snapshot, start.removeprefix(GROUP_PREFIX))
            changes.append(Replace(offsets_table, offsets))
        snapshot = snapshot.commit(*changes, bookmarks={bookmark_key: start})
    if use_kafka_latest:
        return replace(source, starting_offsets="latest")
    return (
        _OffsetFilteredSource(source, snapshot.read(offsets_table))
        if snapshot.has(offsets_table)
        else source
    )


@dataclass(frozen=True)
class _OffsetFilteredSource:
    source: Topics
    offsets: DataFrame
    has_offsets = True

    def stream(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        return get_pending_messages(self.source.stream(spark, topics), self.offsets)
