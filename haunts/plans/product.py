"""End-to-end production workflows: batch-to-stream cutover, publishing, serving and data retention."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer

from haunts.jobs.archive import Archiver, get_archived_file_stats
from haunts.jobs.export import FolderTarget, publish
from haunts.jobs.load import load_history, load_visits
from haunts.jobs.maintain import compact_ranked, expire_checkins
from haunts.operators.pairs import PAIR_KEY
from haunts.operators.skew import key_join
from haunts.operators.visits import received_before
from haunts.plans.history import ARCHIVER_GROUP, IS_ONE_LINE_SQL
from haunts.plans.inputs import (
    COMMON_COUNTS_SQL,
    MESSAGE_FIELDS_SQL,
    STORED_VISITED_SQL,
    USABLE_PAIRS_SQL,
    VALID_MESSAGES_SQL,
    checkin_topics,
    common_counts_sql,
    pair_topics,
    pending_sql,
    incremented_counts_sql,
    pair_increments_sql,
    distinct_checkins_sql,
)
from haunts.sources.catalog import (
    CHECKINS,
    USER_COUNT,
    USER_FRIEND,
    create_scratch_store,
)
from haunts.sources.scratch import create_scratch_dir
from haunts.sources.tables import read_table, stream_table
from haunts.sources.topics import MessageLog
from haunts.streaming.counting import consume_pairs, go_live
from haunts.streaming.ingest import archive_stream
from haunts.streaming.service import RESPONSES, serve_friends
from haunts.streaming.start import GROUP_PREFIX

ARCHIVER_RESTART = "2024-08-01 18:00:00"
EXPIRY_CUTOFF = "2024-02-01"


def batch_to_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and backfill topic history, stream from the archiver's offsets, and return the pair counts."""
    source = checkin_topics(data_dir)
    store = create_scratch_store(spark)
    archive_dir = create_scratch_dir(spark, "archive")
    offsets = read_table(spark, data_dir, "consumer_offsets").filter(
        col("group_name") == ARCHIVER_GROUP
    )
    Archiver(store, ARCHIVER_GROUP, archive_dir).catch_up(
        source, None, until=offsets.drop("group_name").distinct()
    )
    batch_counts = load_history(archive_dir, store).withColumnRenamed(
        "common_count", "batch_count"
    )
    go_live(source, None, store, start=GROUP_PREFIX + ARCHIVER_GROUP, interval=None)
    joined_counts = key_join(
        store.read(USER_FRIEND), batch_counts, PAIR_KEY, "left"
    ).fillna({"batch_count": 0})
    return joined_counts.selectExpr(
        *PAIR_KEY, "batch_count", "common_count - batch_count AS raises", "common_count"
    )


ARCHIVED_MESSAGES_SQL = f"""(
    SELECT * FROM {MESSAGE_FIELDS_SQL} JOIN consumer_offsets USING (topic, partition_no)
    WHERE group_name = '{ARCHIVER_GROUP}' AND offset_no < next_offset AND {IS_ONE_LINE_SQL})"""
LIVE_EVENTS_SQL = f"""(
    SELECT m.userid, 1 AS increment_by, c.userid AS friendid
    FROM {pending_sql(VALID_MESSAGES_SQL, ARCHIVER_GROUP)} m JOIN past c
      ON m.venueid = c.venueid AND m.userid <> c.userid)"""
BATCH_TO_STREAM_HANDOVER_SQL = f"""
    WITH past AS {distinct_checkins_sql(ARCHIVED_MESSAGES_SQL)}
    SELECT userid, friendid, coalesce(b.common_count, 0) AS batch_count, coalesce(r.raises, 0) AS raises,
           coalesce(b.common_count, 0) + coalesce(r.raises, 0) AS common_count
    FROM {common_counts_sql("past")} b FULL JOIN {pair_increments_sql(LIVE_EVENTS_SQL)} r USING (userid, friendid)"""


def publish_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active rows of two publish targets: one updated throughout, one synced after streaming ends."""
    store = create_scratch_store(spark)
    targets = {
        name: FolderTarget(create_scratch_dir(spark, name))
        for name in ("current", "paused")
    }
    load_visits(read_table(spark, data_dir, "checkins"), store, list(targets.values()))
    consume_pairs(
        pair_topics(data_dir), None, store, interval=None, targets=[targets["current"]]
    )
    compact_ranked(store)
    publish(store, [targets["paused"]])

    def read_target_tables(name: str) -> list[DataFrame]:
        checkins, counts, ranked = (
            targets[name].read(spark, table)
            for table in (CHECKINS, USER_FRIEND, USER_COUNT)
        )
        dfs_by_table = {
            CHECKINS: checkins.select("userid", "venueid", lit(None).cast("bigint")),
            USER_FRIEND: counts.select(*PAIR_KEY, "count"),
            USER_COUNT: ranked.filter("flag").select(*PAIR_KEY, "count"),
        }
        return [
            df.select(lit(name), lit(table.name), "*")
            for table, df in dfs_by_table.items()
        ]

    combined = reduce(
        DataFrame.union, (df for name in targets for df in read_target_tables(name))
    )
    return combined.toDF("target", "table_name", "userid", "other_id", "count")


PUBLISH_SERVING_TABLES_SQL = f"""
    WITH counts AS {incremented_counts_sql(common_counts_sql(STORED_VISITED_SQL), USABLE_PAIRS_SQL)}
    SELECT unnest(['current', 'paused']) AS target, * FROM (
        SELECT 'checkins' AS table_name, userid, venueid AS other_id, NULL::BIGINT AS count FROM {STORED_VISITED_SQL}
        UNION ALL SELECT unnest(['user_friend', 'user_count']), userid, friendid, common_count FROM counts)"""


def realtime_friend_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each friend lookup using the pair counts as of the start of its ten-second window."""
    store = create_scratch_store(spark, data_dir, CHECKINS, USER_FRIEND)
    serve_friends(
        checkin_topics(data_dir),
        None,
        stream_table(spark, data_dir, "lookups"),
        store,
        interval=None,
    )
    exploded_responses = store.read(RESPONSES).select(
        "*", posexplode_outer("friendids").alias("place", "friendid")
    )
    rank_expr = "coalesce(place + 1, 0) AS friend_rank"
    count_expr = "get(common_counts, place) AS common_count"
    return exploded_responses.selectExpr(
        "request_id", rank_expr, "userid", "as_of", "friendid", count_expr
    )


REALTIME_FRIEND_SERVICE_SQL = f"""
    WITH requests AS (
        SELECT request_id, userid, time_bucket(INTERVAL 10 SECOND, requested_at) AS as_of
        FROM lookups WHERE kind = 'friends'),
    events AS (
        SELECT m.userid, c.userid AS friendid, received_at
        FROM {VALID_MESSAGES_SQL} m JOIN {STORED_VISITED_SQL} c ON m.venueid = c.venueid AND m.userid <> c.userid),
    terms AS (
        SELECT *, 1 AS amount FROM events
        UNION ALL SELECT friendid, userid, received_at, 1 FROM events
        UNION ALL SELECT userid, friendid, TIMESTAMP '-infinity', common_count FROM user_friend),
    best AS (
        SELECT request_id, friendid, sum(amount)::BIGINT AS common_count,
               row_number() OVER (PARTITION BY request_id ORDER BY sum(amount) DESC, friendid)::INT AS place
        FROM requests JOIN terms USING (userid) WHERE received_at < as_of AND userid <> friendid
        GROUP BY 1, 2 HAVING sum(amount) > 0 QUALIFY place <= 3)
    SELECT request_id, coalesce(place, 0) AS friend_rank, userid, as_of, friendid, common_count
    FROM requests LEFT JOIN best USING (request_id)"""


def archive_filled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive messages, keeping files open across a restart, then close the archive and return its file stats."""
    store = create_scratch_store(spark)
    archive_dir = create_scratch_dir(spark, "archive")
    log_dir = create_scratch_dir(spark, "checkins")
    messages = checkin_topics(data_dir).read(spark)
    before_restart = received_before(ARCHIVER_RESTART)
    for batch_name, condition in {
        "early": before_restart,
        "late": ~before_restart,
    }.items():
        MessageLog(log_dir).append(messages.filter(condition), batch_name)
        archive_stream(
            MessageLog(log_dir),
            None,
            Archiver(store, ARCHIVER_GROUP, archive_dir),
            interval=None,
            keep_open=True,
        )
    Archiver(store, ARCHIVER_GROUP, archive_dir).deliver(closing=True)
    return get_archived_file_stats(spark, archive_dir)


def expire_old_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all visits, expire check-ins last seen before the cutoff, and return the pair counts that decreased."""
    store = create_scratch_store(spark)
    visits = read_table(spark, data_dir, "visits")
    load_visits(visits, store)
    return expire_checkins(visits, store, EXPIRY_CUTOFF)


RENEWED_SQL = distinct_checkins_sql(
    condition=f"received_at >= TIMESTAMP '{EXPIRY_CUTOFF}'"
)
EXPIRE_OLD_CHECKINS_SQL = f"""
    SELECT userid, friendid, o.common_count AS old_count, coalesce(n.common_count, 0) AS new_count
    FROM {COMMON_COUNTS_SQL} o LEFT JOIN {common_counts_sql(RENEWED_SQL)} n USING (userid, friendid)
    WHERE coalesce(n.common_count, 0) < o.common_count"""
