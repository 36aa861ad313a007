"""Schemas and readers for a data directory, where each table is a Parquet file or directory ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from haunts.sources.files import HadoopFileSystem

SCHEMAS = {
    "visits": "venueid bigint, userid bigint, rating int, created_at string, partitionkey string, "
    "received_at timestamp_ntz",
    "archive_lines": "file_name string, line_text string",
    "checkin_messages": "topic string, partition_no bigint, offset_no bigint, received_at timestamp_ntz, "
    "msg_key string, msg_value string",
    "pair_messages": "topic string, partition_no bigint, offset_no bigint, received_at timestamp_ntz, "
    "msg_value string",
    "consumer_offsets": "group_name string, topic string, partition_no bigint, next_offset bigint",
    "checkins": "venueid bigint, userid bigint",
    "user_friend": "userid bigint, friendid bigint, common_count bigint",
    "user_count": "userid bigint, common_count bigint, friendid bigint, flag boolean",
    "lookups": "request_id bigint, requested_at timestamp_ntz, kind string, userid bigint, friendid bigint, "
    "venueid bigint",
}

# Maximum bytes of backlog that a micro-batch reads per cluster core.
BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), "parquet", SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, file_format: str, schema: str, **options: str
) -> DataFrame:
    """Stream a growing directory, or a single file, in micro-batches of bounded size."""
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source accepts a single file only as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.load(
        path, file_format, schema, maxBytesPerTrigger=batch_bytes, **options
    )
