"""Message topics backed by a Kafka cluster or a directory.

Every backend returns the columns ``topic, partition_no, offset_no, received_at, msg_key,
msg_value``. A topic list is a comma-separated string of exact names; ``None`` selects all topics.

File backends publish each batch idempotently. Kafka may receive a batch again after a crash, so Kafka messages can
carry an ``origin`` header that consumers use to deduplicate them.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    substring_index,
)

from haunts.functions.times import as_utc
from haunts.sources.files import HadoopFileSystem
from haunts.sources.tables import SCHEMAS, stream_files

MESSAGE_SCHEMA = SCHEMAS["checkin_messages"]
POSITION_COLUMNS = ["topic", "partition_no", "offset_no"]

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_OFFSETS_PER_BATCH = 2**33


class MessageSource(Protocol):
    has_offsets: bool

    def stream(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        """Return existing and future messages as a streaming DataFrame."""


class Topics(MessageSource, Protocol):
    def read(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        """Return the currently available messages as a batch DataFrame."""

    def publish(self, messages: DataFrame, topic: str, batch: str) -> None:
        """Publish each row's ``msg_key`` and ``msg_value``. File backends skip a batch name that already exists."""


def open_topics(address: str) -> Topics:
    """Open ``kafka://host:port[,host:port][?option=value&...]``, ``text:<folder>``, or a Parquet message log path."""
    if address.startswith("kafka://"):
        servers, _, options = address.removeprefix("kafka://").partition("?")
        return KafkaTopics(servers, dict(parse_qsl(options)))
    if address.startswith("text:"):
        return TextTopics(address.removeprefix("text:"))
    return MessageLog(address)


def require_offsets(source: MessageSource) -> None:
    if not source.has_offsets:
        raise ValueError(
            f"the messages of {source} have no offsets, so there is no telling which were taken before"
        )


@dataclass(frozen=True)
class MessageLog:
    """A Parquet file or directory that stores messages with their topic, partition and offset."""

    path: str
    has_offsets = True

    def read(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        return _filter_topics(
            spark.read.schema(MESSAGE_SCHEMA).parquet(
                self.path, recursiveFileLookup=True
            ),
            topics,
        )

    def stream(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        messages = stream_files(
            spark, self.path, "parquet", MESSAGE_SCHEMA, recursiveFileLookup="true"
        )
        return _filter_topics(messages, topics)

    def publish(self, messages: DataFrame, topic: str, batch: str) -> None:
        """Publish one topic partition per Spark task. Each batch gets its own offset range, so offsets have gaps."""
        first_offset = (
            len(HadoopFileSystem(messages.sparkSession, self.path).names(self.path))
            * _OFFSETS_PER_BATCH
        )
        records = messages.select(
            lit(topic).alias("topic"),
            spark_partition_id().cast("bigint").alias("partition_no"),
            (monotonically_increasing_id() % _OFFSETS_PER_BATCH + first_offset).alias(
                "offset_no"
            ),
            as_utc(current_timestamp()).alias("received_at"),
            "msg_key",
            "msg_value",
        )
        self.append(records, batch)

    def append(self, messages: DataFrame, batch: str) -> None:
        """Append messages that already have a topic, partition and offset, e.g. when replaying another log."""
        _write_batch_atomically(messages, self.path, batch, "parquet")


@dataclass(frozen=True)
class TextTopics:
    """A directory laid out as ``<topic>/<batch>/<file>``, with one message per line and no keys or offsets."""

    path: str
    has_offsets = False

    def read(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        return _filter_topics(
            self._messages(spark.read.text(self.path, recursiveFileLookup=True)), topics
        )

    def stream(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        HadoopFileSystem(spark, self.path).make_folder(self.path)
        lines = stream_files(
            spark, self.path, "text", "value string", recursiveFileLookup="true"
        )
        return _filter_topics(self._messages(lines), topics)

    def publish(self, messages: DataFrame, topic: str, batch: str) -> None:
        _write_batch_atomically(
            messages.select("msg_value"), f"{self.path}/{topic}", batch, "text"
        )

    @staticmethod
    def _messages(lines: DataFrame) -> DataFrame:
        return lines.select(
            substring_index(
                substring_index("_metadata.file_path", "/", -3), "/", 1
            ).alias("topic"),
            lit(None).cast("bigint").alias("partition_no"),
            lit(None).cast("bigint").alias("offset_no"),
            as_utc(col("_metadata.file_modification_time")).alias("received_at"),
            lit(None).cast("string").alias("msg_key"),
            col("value").alias("msg_value"),
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector, which receives ``options`` (e.g. for authentication)."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    starting_offsets: str = "earliest"
    max_batch_messages: int = 50_000_000
    has_offsets = True

    def source_options(self, topics: str | None) -> dict[str, str]:
        subscription = (
            {"subscribePattern": "(?!__).*"}
            if topics is None
            else {"subscribe": topics}
        )
        read_options = {
            "startingOffsets": self.starting_offsets,
            "includeHeaders": "true",
            **subscription,
        }
        return read_options | self.connection_options()

    def connection_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def read(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self.source_options(topics))
        )

    def stream(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": self.max_batch_messages,
            **self.source_options(topics),
        }
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, topic: str, batch: str) -> None:
        to_kafka_records(messages, topic).write.format("kafka").options(
            **self.connection_options()
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    origin = expr(
        "string(get(filter(headers, header -> header.key = 'origin'), 0).value) AS origin"
    )
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        as_utc(col("timestamp")).alias("received_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        *([origin] if "headers" in records.columns else []),
    )


def to_kafka_records(messages: DataFrame, topic: str) -> DataFrame:
    headers = ["array(struct('origin' AS key, binary(origin) AS value)) AS headers"] * (
        "origin" in messages.columns
    )
    return messages.selectExpr(
        "msg_key AS key", "msg_value AS value", *headers
    ).withColumn("topic", lit(topic))


def _filter_topics(messages: DataFrame, topics: str | None) -> DataFrame:
    return (
        messages
        if topics is None
        else messages.filter(col("topic").isin(topics.split(",")))
    )


def _write_batch_atomically(
    df: DataFrame, output_dir: str, batch: str, file_format: str
) -> None:
    """Write a batch atomically and idempotently by staging it under a hidden name and then renaming it."""
    fs = HadoopFileSystem(df.sparkSession, output_dir)
    if not fs.exists(f"{output_dir}/{batch}"):
        staging_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        df.write.save(staging_path, file_format)
        fs.move(staging_path, f"{output_dir}/{batch}")
