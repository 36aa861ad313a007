"""Data quality checks for stored tables and incoming messages."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    map_entries,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from haunts.functions.json_text import (
    STRING_MARKER,
    json_type,
    mark_strings,
    parse_object,
)
from haunts.functions.times import epoch_seconds, parse_timestamp
from haunts.operators.messages import (
    INTEGER_FIELDS,
    TEXT_FIELDS,
    CANONICAL_CHECKIN_PATTERN,
)
from haunts.operators.pairs import PAIR_KEY, common_counts, canonicalize_pairs
from haunts.operators.ranking import range_partition_rows
from haunts.operators.skew import broadcast_if_small

# Placeholder JSON object with the canonical check-in schema.
EXPECTED_FIELDS_JSON = json.dumps(
    dict.fromkeys(INTEGER_FIELDS, 0) | dict.fromkeys(TEXT_FIELDS, "")
)


def find_asymmetric_pairs(user_friend: DataFrame) -> DataFrame:
    """Return pairs stored in only one direction (``one_way``) or with ``unequal`` counts, smaller id first."""
    pair_counts = (
        _pivot_by_direction(user_friend)
        .groupBy(*PAIR_KEY)
        .agg(
            F.max("forward_count").alias("forward_count"),
            F.max("backward_count").alias("backward_count"),
            count("*").alias("directions"),
        )
    )
    counts_differ = ~col("forward_count").eqNullSafe(col("backward_count"))
    problem = when(col("directions") == 1, "one_way").when(counts_differ, "unequal")
    return (
        pair_counts.withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .drop("directions")
    )


def count_drift(checkins: DataFrame, user_friend: DataFrame) -> DataFrame:
    """Return ordered pairs with nonzero ``drift`` between ``stored_count`` and a ``recount`` of their common venues."""
    stored = user_friend.filter("userid != friendid").withColumnRenamed(
        "common_count", "stored_count"
    )
    recomputed = common_counts(checkins).withColumnRenamed("common_count", "recount")
    agg_exprs = [
        zeroifnull(F.max(name)).alias(name) for name in ("stored_count", "recount")
    ]
    pair_counts = (
        stored.unionByName(recomputed, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(*agg_exprs)
    )
    return pair_counts.withColumn("drift", col("stored_count") - col("recount")).filter(
        "drift != 0"
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count the history lines and files containing each top-level ``field_name`` and ``json_type``."""

    def extract_field_types(field_map: Column) -> Column:
        def extract_field_type(entry: Column) -> Column:
            name = substr(entry["key"], lit(len(STRING_MARKER) + 1))
            return struct(
                name.alias("field_name"), json_type(entry["value"]).alias("json_type")
            )

        return transform(map_entries(field_map), extract_field_type)

    # All canonical lines share a schema, so parse a single placeholder for them per file.
    json_to_parse = when(
        ~col("line_text").rlike(CANONICAL_CHECKIN_PATTERN), col("line_text")
    ).otherwise(EXPECTED_FIELDS_JSON)
    distinct_lines = lines.groupBy("file_name", json_to_parse.alias("line_text")).agg(
        count("*").alias("copies")
    )
    field_types = parse_object(
        mark_strings(col("line_text")), "map<string, string>", extract_field_types
    )
    fields = distinct_lines.select(
        "file_name", "copies", inline(array_distinct(field_types))
    )
    return fields.groupBy("field_name", "json_type").agg(
        F.sum("copies").alias("line_count"),
        count_distinct("file_name").alias("file_count"),
    )


def lag_by_consumer(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return consumer lag per group and partition: ``next_offset, end_offset, pending, pending_since``.

    A group is considered subscribed to any topic for which it has a committed offset. In a partition with no
    committed offset, all messages are pending. If all of a partition's messages have expired, ``pending`` is 0
    and ``end_offset`` is null.
    """
    offset_key = ["group_name", "topic", "partition_no"]
    subscribed = messages.join(
        broadcast_if_small(offsets.select("group_name", "topic").distinct()), "topic"
    )
    with_offsets = subscribed.join(broadcast_if_small(offsets), offset_key, "left")
    pending_received_at = expr("IF(offset_no < next_offset, NULL, received_at)")
    partition_lag = with_offsets.groupBy(*offset_key).agg(
        (F.max("offset_no") + 1).alias("end_offset"),
        count(pending_received_at).alias("pending"),
        F.min(pending_received_at).alias("pending_since"),
    )
    return offsets.join(partition_lag, offset_key, "full").fillna({"pending": 0})


def lateness_by_producer(visits: DataFrame, late_after_seconds: int) -> DataFrame:
    """Count total rows, unparseable event times, late rows and out-of-order rows per ``partitionkey``.

    A row is out of order if an earlier arrival from the same producer has a later event time.
    The running maximum event time is computed within range partitions of arrival time. Each partition is seeded
    with a sentinel row holding the maximum of all preceding partitions, so no task sorts all of a producer's rows.
    """
    event_time = epoch_seconds(parse_timestamp(col("created_at")))
    arrival_time = epoch_seconds(col("received_at"))
    events = visits.select("partitionkey", "received_at", event_time.alias("clock"))
    event_counts = events.groupBy(*events.columns).agg(count("*").alias("copies"))
    # Break arrival time ties by event time so that simultaneous rows are not out of order relative to each other.
    partitioned = range_partition_rows(
        event_counts, "partitionkey", "received_at", "clock"
    ).drop("_place")

    partition_maxima = partitioned.groupBy("partitionkey", "_slice").agg(
        F.max("clock").alias("clock")
    )
    preceding_window = (
        Window.partitionBy("partitionkey")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sentinel_rows = partition_maxima.withColumns(
        {"clock": F.max("clock").over(preceding_window), "copies": lit(0)}
    )

    running_window = Window.partitionBy("partitionkey", "_slice").orderBy(
        asc_nulls_first("received_at"), "clock"
    )
    with_lateness = partitioned.unionByName(
        sentinel_rows, allowMissingColumns=True
    ).withColumns(
        {
            "latest_clock": F.max("clock").over(running_window),
            "delay": arrival_time - col("clock"),
        }
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return with_lateness.groupBy("partitionkey").agg(
        F.sum("copies").alias("row_count"),
        count_where(col("clock").isNull()).alias("unreadable"),
        count_where(col("delay") > late_after_seconds).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
        count_where(col("latest_clock") > col("clock")).alias("out_of_order"),
    )


def _pivot_by_direction(user_friend: DataFrame) -> DataFrame:
    """Pivot each count into a forward or backward column by its stored direction, then put the smaller id first."""
    is_forward = col("userid") < col("friendid")
    directed = user_friend.filter(col("userid") != col("friendid")).select(
        *PAIR_KEY,
        when(is_forward, col("common_count")).alias("forward_count"),
        when(~is_forward, col("common_count")).alias("backward_count"),
    )
    return canonicalize_pairs(directed)
