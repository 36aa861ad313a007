"""Archive messages as lines in numbered text files, one folder per topic.

Messages are buffered in a store table, across batches and restarts, until they fill a file or the archive is closed.
A delivery writes its files to a hidden staging folder and records that in the store. It then renames one folder
per topic into place and commits the offsets of the archived messages. An interrupted delivery is completed
by the next run, so no message is lost or archived twice, and readers never see a partially written file.

File paths are ``topic=<topic>/delivery=<first>-<id>/part-<n>-*.txt``. A file's number in its topic is ``first + n``.
"""

import math
import uuid
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    substring_index,
    when,
)

from haunts.jobs.backlog import (
    PARTITION_KEY,
    advance_offsets,
    committed_offsets,
    get_consumed_messages,
    next_offset,
    get_pending_messages,
)
from haunts.jobs.updates import quarantine
from haunts.operators.messages import filter_accepted
from haunts.session import run_concurrently
from haunts.sources.catalog import OFFSETS
from haunts.sources.files import HadoopFileSystem
from haunts.sources.history import read_history
from haunts.sources.parts import Table
from haunts.sources.scratch import materialize
from haunts.sources.store import Attach, Replace, Snapshot, Store, Upsert
from haunts.sources.topics import Topics, require_offsets

# Every file exceeds this size, by at most two lines, unless it was flushed on close.
TARGET_FILE_BYTES = 20_000_000

# Each partition is split into ranges of this many offsets so that bytes can be summed in parallel.
OFFSETS_PER_RANGE = 2_000_000

_PENDING_SCHEMA = "topic string, partition_no bigint, offset_no bigint, msg_value string, reason string, bytes bigint"


class _FileSplit(NamedTuple):
    """Split plan for a topic's buffered lines: one file per ``span`` bytes, and whether ``files`` covers all lines."""

    topic: str
    span: int
    files: int
    takes_all: bool


class Archiver:
    """A single archiver run for a consumer group. ``file_limit``, if set, caps the number of new files."""

    def __init__(
        self,
        store: Store,
        group: str,
        folder: str,
        file_limit: int | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ):
        self.store = store
        self.group = group
        self._files = HadoopFileSystem(store.spark, str(folder))
        self._folder = self._files.absolute(str(folder))
        self._files_left = math.inf if file_limit is None else file_limit
        self._file_bytes = file_bytes
        self._waiting = Table(f"waiting_lines_{group}", _PENDING_SCHEMA)
        self._opening = Table(
            f"opening_offsets_{group}",
            "topic string, partition_no bigint, next_offset bigint",
        )
        self._staged = f"{group}.staged"
        self._streaming = f"{group}.streaming"
        self._delivered = f"{group}.files"

    def may_go_on(self) -> bool:
        return self._files_left > 0

    def catch_up(
        self, source: Topics, topics: str | None, until: DataFrame | None = None
    ) -> DataFrame:
        """Archive the group's backlog, up to the exclusive ``until`` offsets if given, and close the archive.

        Returns one summary row per partition for the consumed messages.
        """
        require_offsets(source)
        self._finish_delivery()
        snapshot = self.store.snapshot()
        backlog = get_pending_messages(
            source.read(self.store.spark, topics), self._taken_offsets(snapshot)
        )
        consumed = self._take(
            snapshot,
            backlog if until is None else get_consumed_messages(backlog, until),
            {self._streaming: False},
        )
        self.deliver(closing=True)
        return consumed.groupBy(*PARTITION_KEY).agg(
            count_if(col("reason").isNull()).alias("archived"),
            count("reason").alias("skipped"),
            F.sum("bytes").alias("archived_bytes"),
            next_offset(),
        )

    def take_streamed(
        self, snapshot: Snapshot, messages: DataFrame, bookmarks: Mapping[str, object]
    ) -> None:
        """Buffer a micro-batch, skipping messages consumed before the stream started, and flush any full files.

        Micro-batches may arrive out of offset order, so offsets consumed by the stream itself are not used to filter.
        """
        if not snapshot.bookmarks.get(self._streaming) and (
            snapshot.has(OFFSETS) or snapshot.has(self._waiting)
        ):
            snapshot = snapshot.commit(
                Replace(self._opening, self._taken_offsets(snapshot))
            )
        if snapshot.has(self._opening):
            messages = get_pending_messages(messages, snapshot.read(self._opening))
        self._take(snapshot, messages, {**bookmarks, self._streaming: True})
        self.deliver()

    def deliver(self, closing: bool = False) -> None:
        """Flush buffered lines to full files. If ``closing``, also flush each topic's final partial file."""
        self._finish_delivery()
        snapshot = self.store.snapshot()
        if snapshot.has(self._waiting) and self.may_go_on():
            splits = self._cuts(snapshot.read(self._waiting), closing)
            if any(split.files or split.takes_all for split in splits):
                self._stage(snapshot, splits)
                self._finish_delivery()

    def _taken_offsets(self, snapshot: Snapshot) -> DataFrame:
        buffered_offsets = snapshot.read(self._waiting).select(
            *PARTITION_KEY, col("offset_no") + 1
        )
        offsets = committed_offsets(snapshot, self.group).union(buffered_offsets)
        return offsets.groupBy(*PARTITION_KEY).agg(
            F.max("next_offset").alias("next_offset")
        )

    def _take(
        self, snapshot: Snapshot, messages: DataFrame, bookmarks: Mapping[str, object]
    ) -> DataFrame:
        """Buffer messages. Null or multiline ones get a ``reason`` and 0 bytes, and are kept only to track offsets."""
        text = col("msg_value")
        reason = when(text.isNull(), "no_text").when(
            text.contains("\n") | text.contains("\r"), "several_lines"
        )
        size = when(reason.isNull(), octet_length(text) + 1).otherwise(0)
        buffer_write = snapshot.prepare(
            Upsert(
                self._waiting, messages.withColumns({"reason": reason, "bytes": size})
            )
        )
        snapshot.commit(
            buffer_write, quarantine(self.group, buffer_write.rows), bookmarks=bookmarks
        )
        return buffer_write.rows

    def _cuts(self, buffered: DataFrame, closing: bool) -> list[_FileSplit]:
        """Plan file splits. Lines are assigned by midpoint, so a file differs from a span by at most two half lines."""
        last_line = F.max(
            when(col("bytes") > 0, struct("partition_no", "offset_no", "bytes"))
        )
        length_counts = buffered.groupBy("topic", "bytes").agg(
            count("*").alias("lines"), last_line.alias("last")
        )
        repeated_lengths = array_repeat("bytes", least("lines", lit(2)).cast("int"))
        topic_stats = length_counts.groupBy("topic").agg(
            F.sum(col("bytes") * col("lines")),
            F.slice(
                sort_array(flatten(collect_list(repeated_lengths)), asc=False), 1, 2
            ),
            F.max("last")["bytes"],
        )
        splits = []
        for topic, total_bytes, top_lengths, last_bytes in sorted(
            topic_stats.collect()
        ):
            span = max(self._file_bytes + math.ceil(sum(top_lengths) / 2), *top_lengths)
            ready_files = (
                (2 * total_bytes - last_bytes) // (2 * span) + 1
                if closing and total_bytes
                else total_bytes // span
            )
            num_files = min(ready_files, self._files_left)
            splits.append(
                _FileSplit(topic, span, num_files, closing and num_files == ready_files)
            )
            self._files_left -= num_files
        return splits

    def _stage(self, snapshot: Snapshot, splits: list[_FileSplit]) -> None:
        """Write the files and their offsets to a staging folder, and record the pending delivery in the store."""
        spark = self.store.spark
        run_id = uuid.uuid4().hex[:12]
        staging, file_counts = (
            f"{self._folder}/_staging/{run_id}",
            snapshot.bookmarks.get(self._delivered, {}),
        )
        plan = [
            split._asdict()
            | {"delivery": f"{file_counts.get(split.topic, 0):09d}-{run_id}"}
            for split in splits
        ]
        to_flush = snapshot.read(self._waiting)
        assigned = _assign_files(
            to_flush, spark.createDataFrame(pa.Table.from_pylist(plan))
        )
        if all(split.takes_all for split in splits):
            buffer_update = Attach(self._waiting, [])
        else:
            assigned = materialize(assigned)
            is_ready = expr("takes_all OR file < files")
            buffer_update = Replace(self._waiting, assigned.filter(~is_ready))
            to_flush = assigned = assigned.filter(is_ready)
        partitioned = filter_accepted(assigned).repartitionById(
            max(1, *(split.files for split in splits)), col("file").cast("int")
        )
        lines = partitioned.sortWithinPartitions(
            "topic", "delivery", "partition_no", "offset_no"
        )
        writer = lines.select("topic", "delivery", "msg_value").write.option(
            "maxRecordsPerFile", 0
        )
        run_concurrently(
            spark,
            lambda: writer.partitionBy("topic", "delivery").text(f"{staging}/lines"),
            lambda: to_flush.groupBy(*PARTITION_KEY)
            .agg(next_offset())
            .write.parquet(f"{staging}/offsets"),
        )
        file_counts = file_counts | {
            split.topic: file_counts.get(split.topic, 0) + split.files
            for split in splits
        }
        snapshot.commit(
            buffer_update,
            bookmarks={self._staged: staging, self._delivered: file_counts},
        )

    def _finish_delivery(self) -> None:
        """Move a staged delivery into the topic folders, then commit its offsets."""
        if not (staging := self.store.snapshot().bookmarks.get(self._staged)):
            return
        for topic in self._files.names(f"{staging}/lines"):
            for delivery in self._files.names(f"{staging}/lines/{topic}"):
                self._files.move(
                    f"{staging}/lines/{topic}/{delivery}",
                    f"{self._folder}/{topic}/{delivery}",
                )
        end_offsets = self.store.spark.read.schema(self._opening.schema).parquet(
            f"{staging}/offsets"
        )
        self.store.update(
            lambda snapshot: [advance_offsets(snapshot, self.group, end_offsets)],
            {self._staged: None},
        )


def get_archived_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the archive and return ``topic, file_no, line_count, byte_count`` for each file."""
    lines = read_history(spark, folder, "topic", "delivery")
    file_stats = lines.groupBy("topic", "delivery", "file_name").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line_text") + 1).alias("byte_count"),
    )
    first_file_no = substring_index("delivery", "-", 1)
    part_no = F.split("file_name", "-")[1]
    file_no = (first_file_no.cast("bigint") + part_no.cast("bigint")).alias("file_no")
    return file_stats.select("topic", file_no, "line_count", "byte_count")


def _assign_files(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Add each line's ``file`` index within its topic's delivery, and the columns of the topic's split plan."""
    range_key = [*PARTITION_KEY, "stretch"]
    lines = lines.withColumn("stretch", expr(f"offset_no div {OFFSETS_PER_RANGE}"))
    range_sizes = lines.groupBy(*range_key).agg(F.sum("bytes").alias("size"))
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("topic").orderBy("partition_no", "stretch")
    ) - col("size")
    range_starts = range_sizes.select(
        *range_key, preceding_bytes.alias("earlier")
    ).join(splits, "topic")
    cumulative_window = (
        Window.partitionBy(*range_key)
        .orderBy("offset_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line_ends = lines.join(range_starts, range_key).withColumn(
        "end", col("earlier") + F.sum("bytes").over(cumulative_window)
    )
    return line_ends.withColumn("file", expr("(2 * end - bytes) div (2 * span)"))
