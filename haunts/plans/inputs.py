"""Shared query inputs, as DataFrames and as SQL subqueries."""

from pyspark.sql import DataFrame, SparkSession

from haunts.operators.visits import deduplicate_visits, received_before
from haunts.sources.history import write_history
from haunts.sources.scratch import materialize, create_scratch_dir
from haunts.sources.tables import read_table, table_path
from haunts.sources.topics import MessageLog

# For queries that need a time-based split, visits received before this date are the historical data.
CUTOFF = "2024-06-01"


def read_visits_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visits").filter(received_before(CUTOFF))


def read_visits_since_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visits").filter(~received_before(CUTOFF))


def materialize_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the distinct venue-user pairs so the much larger visits table is scanned only once."""
    return materialize(deduplicate_visits(read_table(spark, data_dir, "visits")))


def checkin_topics(data_dir: str) -> MessageLog:
    return MessageLog(table_path(data_dir, "checkin_messages"))


def pair_topics(data_dir: str) -> MessageLog:
    return MessageLog(table_path(data_dir, "pair_messages"))


def history_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore ``archive_lines`` as the text files that batch jobs read, and return their directory."""
    history_dir = f"{create_scratch_dir(spark, 'history')}/lines"
    write_history(read_table(spark, data_dir, "archive_lines"), history_dir)
    return history_dir


EARLIER_SQL = f"received_at < TIMESTAMP '{CUTOFF}'"

SENDER_CLOCK_SQL = """
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND created_at >= '0001'
         THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END"""


def distinct_checkins_sql(source: str = "visits", condition: str = "TRUE") -> str:
    return f"""(
    SELECT DISTINCT venueid, userid FROM {source}
    WHERE venueid IS NOT NULL AND userid IS NOT NULL AND {condition})"""


def common_counts_sql(checkins: str) -> str:
    return f"""(
    SELECT a.userid, b.userid AS friendid, count(*) AS common_count
    FROM {checkins} a JOIN {checkins} b ON a.venueid = b.venueid AND a.userid <> b.userid
    GROUP BY 1, 2)"""


def top_k_friends_sql(pairs: str, score: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY {score} DESC, friendid)::INT AS friend_rank,
               * EXCLUDE (userid)
        FROM {pairs})
    WHERE friend_rank <= 3)"""


def json_objects_sql(table: str, json_col: str) -> str:
    return f"""(
    SELECT *, CASE WHEN json_valid({json_col}) AND regexp_matches({json_col}, '^\\s*[{{]') THEN {json_col} END AS doc
    FROM {table})"""


def checkin_fields_sql(table: str, json_col: str) -> str:
    def extract_int(name: str, sql_type: str) -> str:
        is_integer = f"json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT')"
        return f"CASE WHEN {is_integer} THEN try_cast(doc ->> '$.{name}' AS {sql_type}) END AS {name}"

    return f"""(
    SELECT *, {extract_int("userid", "BIGINT")}, {extract_int("venueid", "BIGINT")}, {extract_int("rating", "INT")},
           doc ->> '$.created_at' AS created_at, doc ->> '$.partitionkey' AS partitionkey
    FROM {json_objects_sql(table, json_col)})"""


def pending_sql(messages: str, consumer_group: str) -> str:
    return f"""(
    SELECT * FROM {messages} m WHERE NOT EXISTS (
        SELECT 1 FROM consumer_offsets o
        WHERE o.group_name = '{consumer_group}' AND o.topic = m.topic AND o.partition_no = m.partition_no
          AND m.offset_no < o.next_offset))"""


def pair_events_sql(checkins: str) -> str:
    return f"""(
    SELECT m.userid, 1 AS increment_by, c.userid AS friendid
    FROM {VALID_MESSAGES_SQL} m JOIN {checkins} c ON m.venueid = c.venueid AND m.userid <> c.userid)"""


def pair_increments_sql(events: str) -> str:
    return f"""(
    SELECT userid, friendid, sum(increment_by)::BIGINT AS raises
    FROM (SELECT userid, friendid, increment_by FROM {events}
          UNION ALL SELECT friendid, userid, increment_by FROM {events})
    GROUP BY 1, 2)"""


def incremented_counts_sql(counts: str, events: str) -> str:
    return f"""(
    SELECT userid, friendid, coalesce(common_count + raises, raises, common_count) AS common_count
    FROM {counts} FULL JOIN {pair_increments_sql(events)} USING (userid, friendid))"""


VISITED_SQL = distinct_checkins_sql()
STORED_VISITED_SQL = distinct_checkins_sql("checkins")
COMMON_COUNTS_SQL = common_counts_sql(VISITED_SQL)
HISTORY_FIELDS_SQL = checkin_fields_sql("archive_lines", "line_text")
HISTORY_VISITED_SQL = distinct_checkins_sql(HISTORY_FIELDS_SQL)
MESSAGE_FIELDS_SQL = checkin_fields_sql("checkin_messages", "msg_value")
IS_VALID_SQL = "userid <> 0 AND venueid <> 0 AND rating IS NOT NULL AND created_at <> '' AND partitionkey <> ''"
VALID_MESSAGES_SQL = f"(SELECT * FROM {MESSAGE_FIELDS_SQL} WHERE {IS_VALID_SQL})"

WELL_FORMED_PAIRS_SQL = """(
    SELECT * FROM (
        SELECT *, try_cast(split_part(msg_value, ',', 1) AS BIGINT) AS userid,
                  try_cast(split_part(msg_value, ',', 2) AS INT) AS increment_by,
                  try_cast(split_part(msg_value, ',', 3) AS BIGINT) AS friendid
        FROM pair_messages WHERE regexp_matches(msg_value, '^([+-]?[0-9]+,){2}[+-]?[0-9]+(,|$)'))
    WHERE userid IS NOT NULL AND increment_by IS NOT NULL AND friendid IS NOT NULL)"""
USABLE_PAIRS_SQL = f"(SELECT * FROM {WELL_FORMED_PAIRS_SQL} WHERE userid <> friendid)"
