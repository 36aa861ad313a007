"""Test message decoding and encoding. All payloads are synthetic, and many are deliberately malformed."""

import json
import random
from collections import Counter
from datetime import datetime

from pyspark.sql.functions import col

from haunts.functions.times import interval_start, parse_timestamp
from haunts.operators.messages import (
    CHECKIN_FIELDS,
    decode_checkins,
    decode_pairs,
    encode_checkins,
    encode_pairs,
)
from haunts.sources.tables import SCHEMAS
from haunts.sources.topics import (
    KafkaTopics,
    MessageLog,
    TextTopics,
    from_kafka_records,
    open_topics,
    to_kafka_records,
)
from tests import town
from tests.support import checkin_message, make_df, rows, session_with

EXPECTED_REASONS = {
    checkin_message(1, 2): None,
    checkin_message(-(2**63), 2**63 - 1, rating=-7, created_at=" "): None,
    checkin_message(1, 2, device={"userid": "x"}, fault="none", body=[1]): None,
    "\n" + checkin_message(1, 2).replace(", ", ",\r\n\t"): None,
    checkin_message(1, 2)[:-1] + ', "device": {"a": 1, "a": 2}}': None,
    checkin_message(1, 2) + ',null],"closed":true} garbage': "not_object",
    checkin_message(1, 2) + ',null],"seal":0} garbage': "not_object",
    checkin_message(1, 2)[:-2] + '{"a": 1, "a": 2}}': "wrong_type",
    checkin_message(1, 2, rating='say "5" \\', partitionkey="_"): "wrong_type",
    None: "not_object",
    "": "not_object",
    "null": "not_object",
    "7": "not_object",
    f"[{checkin_message(1, 2)}]": "not_object",
    checkin_message(1, 2)[:-1]: "not_object",
    checkin_message(1, 2) + "}": "not_object",
    checkin_message(1, 2) + checkin_message(3, 4): "not_object",
    checkin_message(1, 2) + "," + checkin_message(3, 4): "not_object",
    checkin_message(1, 2).replace('"', "'"): "not_object",
    checkin_message(1, 2).replace(": 2", ": 02"): "not_object",
    "{}": "missing_field",
    checkin_message(1, 2).replace("userid", "UserId"): "missing_field",
    checkin_message("1", 2, rating=None): "missing_field",
    checkin_message("1", 2): "wrong_type",
    checkin_message(1.0, 2): "wrong_type",
    checkin_message(True, 2): "wrong_type",
    checkin_message([1], 0): "wrong_type",
    checkin_message(1, 2**63): "wrong_type",
    checkin_message(1, 2, rating=2**31): "wrong_type",
    checkin_message(0, 2, created_at=""): "zero_id",
    checkin_message(1, 0): "zero_id",
    checkin_message(1, 2, created_at=""): "empty_text",
    checkin_message(1, 2, partitionkey=""): "empty_text",
}


def make_messages_df(spark, payloads):
    return make_df(spark, [(payload,) for payload in payloads], "msg_value string")


def test_decode_checkins_reports_first_matching_rejection_reason(spark):
    assert (
        dict(
            decode_checkins(make_messages_df(spark, EXPECTED_REASONS))
            .select("msg_value", "reason")
            .collect()
        )
        == EXPECTED_REASONS
    )


def test_decode_checkins_ignores_json_formatting_and_key_order(spark):
    keys = ["1", "a, b: {c}", 'say "hi"', "back\\slash", "東京", "tab\t"]
    payloads = [
        checkin_message(10**17 + index, 5, partitionkey=key)
        for index, key in enumerate(keys)
    ]
    reformatted = [
        json.dumps(json.loads(payload), sort_keys=True, ensure_ascii=False, indent=1)
        for payload in payloads
    ]
    for row in decode_checkins(
        make_messages_df(spark, payloads + reformatted)
    ).collect():
        assert {name: row[name] for name in CHECKIN_FIELDS} == json.loads(row.msg_value)


def test_checkin_encoding_round_trip(spark):
    visits = town.visits(random.Random(4)) + [
        (1, 2, 3, None, 'line\n"two"', datetime(2024, 1, 2, 3, 4, 5, 999_999))
    ]
    encoded = encode_checkins(make_df(spark, visits, SCHEMAS["visits"]))
    expected = Counter(
        (user, venue, rating, created_at or f"{received_at:%Y-%m-%d %H:%M:%S}", key)
        for venue, user, rating, created_at, key, received_at in visits
    )
    assert (
        rows(decode_checkins(encoded.select("msg_value")), *CHECKIN_FIELDS) == expected
    )
    for key, user, venue, rating, created_at, payload in encoded.collect():
        assert "\n" not in payload
        assert json.loads(payload) == dict(
            zip(CHECKIN_FIELDS, [user, venue, rating, created_at, key])
        )


def test_decode_pairs(spark):
    malformed = [
        None,
        "",
        "1,2",
        "1, 1,2",
        "1,1,2\n",
        "1.0,1,2",
        "1,1,",
        f"{2**63},1,2",
        f"1,{2**31},2",
        "١,1,2",
    ]
    expected = dict.fromkeys(malformed, (None, None, None, "malformed")) | {
        "52,1,7": (52, 1, 7, None),
        f"+01,-2,{-(2**63)},more,fields": (1, -2, -(2**63), None),
        "7,1,007": (7, 1, 7, "self_pair"),
    }
    assert {
        payload: tuple(fields)
        for payload, *fields in decode_pairs(
            make_messages_df(spark, expected)
        ).collect()
    } == expected


def test_encode_pairs_produces_csv_with_null_key(spark):
    events = make_df(
        spark, [(52, 1, -7)], "userid bigint, increment_by int, friendid bigint"
    )
    assert rows(encode_pairs(events)) == Counter([(None, "52,1,-7")])


def test_timestamp_parsing_is_strict_and_time_zone_independent(spark):
    session = session_with(spark, {"spark.sql.session.timeZone": "America/New_York"})
    invalid_timestamps = [
        *town.EDGE_CASE_TIMESTAMPS[:-1],
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:59\n",
        "0000-01-01 00:00:00",
    ]
    expected = dict.fromkeys(invalid_timestamps) | {
        "2024-03-10 02:30:59": datetime(2024, 3, 10, 2, 30, 50),
        "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 50),
    }
    interval_starts = make_messages_df(session, expected).withColumn(
        "start", interval_start(parse_timestamp(col("msg_value")), 10)
    )
    assert dict(interval_starts.collect()) == expected


def test_open_topics_parses_backend_and_options_from_uri():
    assert open_topics("kafka://a:9092,b:9092") == KafkaTopics("a:9092,b:9092")
    assert open_topics("text:hdfs:///pairs") == TextTopics("hdfs:///pairs")
    assert open_topics("/log") == MessageLog("/log")
    assert KafkaTopics("a:9092").source_options("app,web")["subscribe"] == "app,web"
    ssl_topics = open_topics(
        "kafka://a:9092?kafka.security.protocol=SSL&failOnDataLoss=false"
    )
    assert (
        ssl_topics.source_options(None).items()
        >= {"kafka.security.protocol": "SSL", "failOnDataLoss": "false"}.items()
    )
    assert ssl_topics.connection_options()["kafka.bootstrap.servers"] == "a:9092"


def test_kafka_record_conversion_round_trip(spark):
    records = spark.sql(
        "SELECT binary('k') AS key, binary('é') AS value, 'app' AS topic, 3 AS partition, 9L AS offset, "
        "timestamp_seconds(60) AS timestamp"
    )
    messages = from_kafka_records(records)
    assert rows(messages) == Counter(
        [("app", 3, 9, datetime(1970, 1, 1, 0, 1), "k", "é")]
    )
    assert to_kafka_records(messages, "copy").first().asDict() == {
        "topic": "copy",
        "key": "k",
        "value": "é",
    }


def test_file_backends_publish_idempotently_and_match_topics_exactly(spark, tmp_path):
    batch = make_df(
        spark, [("k", "a"), ("k", "a"), (None, "b")], "msg_key string, msg_value string"
    )
    for topics in MessageLog(str(tmp_path / "log")), TextTopics(str(tmp_path / "text")):
        for topic, batch_id in (
            ("app", "first"),
            ("app", "first"),
            ("app_old", "second"),
        ):
            topics.publish(batch, topic, batch_id)
        assert rows(topics.read(spark, "app,web"), "topic", "msg_value") == {
            ("app", "a"): 2,
            ("app", "b"): 1,
        }
