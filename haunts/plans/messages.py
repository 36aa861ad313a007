"""Message ingestion queries: decoding, validation, deduplication and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from haunts.jobs.updates import quarantine
from haunts.operators.audit import lag_by_consumer, lateness_by_producer
from haunts.operators.messages import (
    filter_accepted,
    decode_checkins,
    decode_pairs,
    encode_checkins,
    validate_visits,
)
from haunts.plans.inputs import (
    IS_VALID_SQL,
    MESSAGE_FIELDS_SQL,
    SENDER_CLOCK_SQL,
    VALID_MESSAGES_SQL,
    WELL_FORMED_PAIRS_SQL,
    checkin_topics,
    pair_topics,
)
from haunts.sources.catalog import CHECKINS, QUARANTINED_MESSAGES, create_scratch_store
from haunts.sources.scratch import create_scratch_dir
from haunts.sources.tables import read_table
from haunts.sources.topics import POSITION_COLUMNS, MessageLog
from haunts.streaming.batches import BATCH_SECONDS
from haunts.streaming.ingest import (
    append_unique_checkins,
    append_valid_visits,
    track_checkins,
)

LIVE_TOPICS = "checkins_app,checkins_web"


def stream_valid_visits(
    spark: SparkSession, data_dir: str, topics: str = LIVE_TOPICS
) -> DataFrame:
    """Stream typed, validated visits from the subscribed topics into a table and return its rows."""
    return append_valid_visits(
        spark,
        checkin_topics(data_dir),
        topics,
        create_scratch_dir(spark, "visits"),
        interval=None,
    )


STREAM_VALID_VISITS_SQL = f"""
    SELECT topic, partition_no, offset_no, userid, venueid, rating, created_at, partitionkey
    FROM {VALID_MESSAGES_SQL} WHERE list_contains(string_split('{LIVE_TOPICS}', ','), topic)"""


def valid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored visits that pass streaming validation, for batch jobs that must match streaming results."""
    return filter_accepted(validate_visits(read_table(spark, data_dir, "visits"))).drop(
        "reason"
    )


VALID_VISITS_SQL = f"SELECT * FROM visits WHERE {IS_VALID_SQL}"


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the check-in stream to remove producer retries."""
    return append_unique_checkins(
        spark,
        checkin_topics(data_dir),
        None,
        create_scratch_dir(spark, "unique"),
        interval=None,
    )


STREAM_DROP_RETRIES_SQL = f"SELECT DISTINCT userid, venueid, rating, created_at, partitionkey FROM {VALID_MESSAGES_SQL}"


def stream_checkins_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed check-ins into the stored table and return all rows, flagging inserts with ``is_new``."""
    store = create_scratch_store(spark, data_dir, CHECKINS)
    existing_checkins = store.read(CHECKINS).withColumn("is_new", lit(False))
    track_checkins(checkin_topics(data_dir), None, store, interval=None)
    return (
        store.read(CHECKINS)
        .join(existing_checkins, list(CHECKINS.key), "left")
        .fillna({"is_new": True})
    )


STREAM_CHECKINS_UPSERT_SQL = f"""
    SELECT venueid, userid, bool_and(is_new) AS is_new
    FROM (SELECT venueid, userid, FALSE AS is_new FROM checkins
          UNION ALL SELECT venueid, userid, TRUE FROM {VALID_MESSAGES_SQL})
    GROUP BY 1, 2"""


def rejected_checkin_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid check-in messages and return them with their rejection reasons."""
    decoded = decode_checkins(checkin_topics(data_dir).read(spark))
    snapshot = (
        create_scratch_store(spark).snapshot().commit(quarantine("inspection", decoded))
    )
    return snapshot.read(QUARANTINED_MESSAGES).drop("job")


REJECTED_CHECKIN_MESSAGES_SQL = f"""
    SELECT topic, partition_no, offset_no,
           CASE WHEN doc IS NULL THEN 'not_object'
                WHEN (doc ->> '$.userid') IS NULL OR (doc ->> '$.venueid') IS NULL OR (doc ->> '$.rating') IS NULL
                  OR created_at IS NULL OR partitionkey IS NULL THEN 'missing_field'
                WHEN userid IS NULL OR venueid IS NULL OR rating IS NULL THEN 'wrong_type'
                WHEN userid = 0 OR venueid = 0 THEN 'zero_id'
                WHEN created_at = '' OR partitionkey = '' THEN 'empty_text' END AS reason,
           msg_value
    FROM {MESSAGE_FIELDS_SQL} WHERE reason IS NOT NULL"""


def decode_pair_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages passed between the two streaming stages into typed pair events with a validation status."""
    status = coalesce("reason", lit("ok")).alias("status")
    decoded = decode_pairs(pair_topics(data_dir).read(spark))
    return decoded.select(
        *POSITION_COLUMNS, "userid", "increment_by", "friendid", status
    )


DECODE_PAIR_MESSAGES_SQL = f"""
    SELECT topic, partition_no, offset_no, userid, increment_by, friendid,
           CASE WHEN userid IS NULL THEN 'malformed' WHEN userid = friendid THEN 'self_pair' ELSE 'ok' END AS status
    FROM pair_messages LEFT JOIN {WELL_FORMED_PAIRS_SQL} USING (topic, partition_no, offset_no)"""


def encode_checkin_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode stored visits as keyed JSON messages, publish them to a new replay topic and return them."""
    messages = encode_checkins(read_table(spark, data_dir, "visits"))
    MessageLog(create_scratch_dir(spark, "replay")).publish(
        messages, "checkins_replay", batch="visits"
    )
    return messages


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag and the oldest pending message's arrival time per consumer group and topic partition."""
    messages = (
        checkin_topics(data_dir).read(spark).union(pair_topics(data_dir).read(spark))
    )
    return lag_by_consumer(messages, read_table(spark, data_dir, "consumer_offsets"))


CONSUMER_LAG_SQL = """
    SELECT group_name, topic, partition_no, next_offset, max(offset_no) + 1 AS end_offset,
           count(offset_no) FILTER (coalesce(offset_no >= next_offset, TRUE)) AS pending,
           min(received_at) FILTER (coalesce(offset_no >= next_offset, TRUE)) AS pending_since
    FROM (SELECT * FROM checkin_messages UNION ALL BY NAME SELECT * FROM pair_messages)
    JOIN (SELECT DISTINCT group_name, topic FROM consumer_offsets) USING (topic)
    FULL JOIN consumer_offsets USING (group_name, topic, partition_no)
    GROUP BY 1, 2, 3, 4"""


def producer_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the check-ins per producer that arrive out of order or more than one batch interval late."""
    return lateness_by_producer(read_table(spark, data_dir, "visits"), BATCH_SECONDS)


PRODUCER_LATENESS_SQL = f"""
    WITH timed AS (
        SELECT partitionkey, received_at, {SENDER_CLOCK_SQL} AS clock,
               date_diff('second', clock, date_trunc('second', received_at)) AS delay
        FROM visits),
    compared AS (
        SELECT *, max(clock) OVER (PARTITION BY partitionkey ORDER BY epoch_us(received_at)
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_clock
        FROM timed)
    SELECT partitionkey, count(*) AS row_count, count(*) - count(clock) AS unreadable,
           count(*) FILTER (delay > {BATCH_SECONDS}) AS late, max(delay) AS max_delay_seconds,
           count(*) FILTER (latest_clock > clock) AS out_of_order
    FROM compared GROUP BY 1"""
