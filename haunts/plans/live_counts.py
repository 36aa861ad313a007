"""Queries that run the counting streams over all messages in a data directory and return the stored counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit

from haunts.functions.times import epoch_seconds
from haunts.jobs.backlog import fold_pairs
from haunts.jobs.updates import add_visits, diff_counts
from haunts.operators.counts import build_ranked_writes
from haunts.operators.messages import filter_accepted, decode_checkins
from haunts.operators.pairs import PAIR_KEY
from haunts.operators.serving import list_entries
from haunts.plans.inputs import (
    STORED_VISITED_SQL,
    USABLE_PAIRS_SQL,
    VALID_MESSAGES_SQL,
    top_k_friends_sql,
    checkin_topics,
    common_counts_sql,
    pair_events_sql,
    pair_topics,
    pending_sql,
    incremented_counts_sql,
    pair_increments_sql,
)
from haunts.sources.catalog import (
    CHECKINS,
    OFFSETS,
    USER_COUNT,
    USER_FRIEND,
    create_scratch_store,
)
from haunts.sources.scratch import materialize, create_scratch_dir
from haunts.sources.topics import MessageLog, TextTopics
from haunts.streaming import counting, ranked

PAIR_COUNTER_GROUP = "pair_counter"

STORED_PAIR_EVENTS_SQL = pair_events_sql(STORED_VISITED_SQL)
CONSUMED_COUNTS_SQL = incremented_counts_sql("user_friend", USABLE_PAIRS_SQL)


def stream_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment the pair count for each streamed check-in and stored visitor of its venue, and return all counts."""
    store = create_scratch_store(spark, data_dir, CHECKINS, USER_FRIEND, USER_COUNT)
    counting.count_visits(checkin_topics(data_dir), None, store, interval=None)
    return store.read(USER_FRIEND)


STREAM_FRIEND_COUNTS_SQL = (
    f"SELECT * FROM {incremented_counts_sql('user_friend', STORED_PAIR_EVENTS_SQL)}"
)


def preview_ranked_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the check-in messages as one batch, returning the superseded ranked rows and their replacements."""
    snapshot = create_scratch_store(spark, data_dir, CHECKINS, USER_FRIEND).snapshot()
    visits = materialize(
        filter_accepted(decode_checkins(checkin_topics(data_dir).read(spark))).select(
            *CHECKINS.key
        )
    )
    return build_ranked_writes(add_visits(snapshot, visits).raised)


PREVIEW_RANKED_WRITES_SQL = f"""
    WITH raised AS (SELECT * FROM {pair_increments_sql(STORED_PAIR_EVENTS_SQL)} LEFT JOIN user_friend USING (userid, friendid))
    SELECT userid, common_count, friendid, FALSE AS flag FROM raised WHERE common_count IS NOT NULL
    UNION ALL SELECT userid, coalesce(common_count, 0) + raises, friendid, TRUE FROM raised"""


def stream_pair_emitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first streaming stage's pair messages: one per streamed check-in and stored visitor of its venue."""
    pairs = TextTopics(create_scratch_dir(spark, "pairs"))
    store = create_scratch_store(spark, data_dir, CHECKINS)
    counting.emit_pairs(checkin_topics(data_dir), None, store, pairs, interval=None)
    return pairs.read(spark).select("msg_value")


STREAM_PAIR_EMITTER_SQL = (
    f"SELECT userid || ',1,' || friendid AS msg_value FROM {STORED_PAIR_EVENTS_SQL}"
)


def stream_pair_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all counts after the second streaming stage applies the pair messages in both directions."""
    store = create_scratch_store(spark, data_dir, USER_FRIEND, USER_COUNT)
    counting.consume_pairs(pair_topics(data_dir), None, store, interval=None)
    return store.read(USER_FRIEND)


STREAM_PAIR_CONSUMER_SQL = f"SELECT * FROM {CONSUMED_COUNTS_SQL}"


def two_stage_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain both streaming stages, restarting them midway through the messages, and return the changed counts."""
    store = create_scratch_store(spark, data_dir, CHECKINS, USER_FRIEND, USER_COUNT)
    initial_snapshot = store.snapshot()
    checkins = MessageLog(create_scratch_dir(spark, "checkins"))
    pairs = TextTopics(create_scratch_dir(spark, "pairs"))
    for name, messages in _split_by_arrival_time(
        checkin_topics(data_dir).read(spark)
    ).items():
        checkins.append(messages, name)
        counting.emit_pairs(checkins, None, store, pairs, interval=None)
        counting.consume_pairs(pairs, counting.PAIR_TOPIC, store, interval=None)
    return diff_counts(initial_snapshot, store.snapshot())


TWO_STAGE_FRIEND_COUNTS_SQL = f"""
    SELECT userid, friendid, common_count AS old_count, raises, coalesce(common_count, 0) + raises AS new_count
    FROM {pair_increments_sql(STORED_PAIR_EVENTS_SQL)} LEFT JOIN user_friend USING (userid, friendid)"""


def stream_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct common-venue counts that the stream maintains over stored and streamed check-ins."""
    store = create_scratch_store(spark, data_dir, CHECKINS)
    counting.count_distinct_venues(checkin_topics(data_dir), None, store, interval=None)
    return store.read(USER_FRIEND)


ALL_CHECKINS_SQL = f"(SELECT venueid, userid FROM checkins UNION SELECT venueid, userid FROM {VALID_MESSAGES_SQL})"
STREAM_DISTINCT_COUNTS_SQL = f"SELECT * FROM {common_counts_sql(ALL_CHECKINS_SQL)}"


def stream_counts_growing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts incremented by pairing each streamed check-in with all earlier visitors, stored or streamed."""
    store = create_scratch_store(spark, data_dir, CHECKINS, USER_FRIEND)
    initial_snapshot = store.snapshot()
    counting.count_with_earlier_visitors(
        checkin_topics(data_dir), None, store, interval=None
    )
    return diff_counts(initial_snapshot, store.snapshot()).select(
        *PAIR_KEY, col("new_count").alias("common_count")
    )


EARLIER_VISITOR_EVENTS_SQL = f"""(
    WITH live AS {VALID_MESSAGES_SQL},
    visitors AS (
        SELECT venueid, userid, min(received_at) AS since
        FROM (SELECT venueid, userid, received_at FROM live
              UNION ALL SELECT venueid, userid, TIMESTAMP '-infinity' FROM checkins)
        GROUP BY 1, 2)
    SELECT m.userid, 1 AS increment_by, v.userid AS friendid
    FROM live m JOIN visitors v ON m.venueid = v.venueid AND m.userid <> v.userid AND v.since < m.received_at)"""
STREAM_COUNTS_GROWING_HISTORY_SQL = f"""
    SELECT userid, friendid, coalesce(common_count, 0) + raises AS common_count
    FROM {pair_increments_sql(EARLIER_VISITOR_EVENTS_SQL)} LEFT JOIN user_friend USING (userid, friendid)"""


def stream_ranked_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked table after each ten-second window of pair messages supersedes old counts and adds new ones."""
    store = create_scratch_store(spark, data_dir, USER_FRIEND, USER_COUNT)
    ranked.log_ranked_changes(pair_topics(data_dir), None, store, interval=None)
    return store.read(USER_COUNT)


STREAM_RANKED_CHANGELOG_SQL = f"""
    WITH steps AS (
        SELECT userid, friendid, time_bucket(INTERVAL 10 SECOND, received_at) AS step, sum(increment_by) AS raises
        FROM (SELECT userid, friendid, received_at, increment_by FROM {USABLE_PAIRS_SQL}
              UNION ALL SELECT friendid, userid, received_at, increment_by FROM {USABLE_PAIRS_SQL})
        GROUP BY 1, 2, 3),
    counts AS (
        SELECT *, (coalesce(common_count, 0) + sum(raises) OVER pair)::BIGINT AS new_count
        FROM steps LEFT JOIN user_friend USING (userid, friendid)
        WINDOW pair AS (PARTITION BY userid, friendid ORDER BY step)),
    writes AS (
        SELECT userid, common_count, friendid, flag, TIMESTAMP '-infinity' AS step FROM user_count
        UNION ALL
        SELECT userid, lag(new_count, 1, common_count) OVER (PARTITION BY userid, friendid ORDER BY step),
               friendid, FALSE, step FROM counts
        UNION ALL
        SELECT userid, new_count, friendid, TRUE, step FROM counts)
    SELECT userid, common_count, friendid, flag FROM writes WHERE common_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, common_count, friendid ORDER BY step DESC, flag DESC) = 1"""


def stream_live_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three suggestions from the table that the stream updates as pair messages arrive."""
    store = create_scratch_store(spark, data_dir, USER_FRIEND)
    ranked.track_suggestions(pair_topics(data_dir), None, store, interval=None)
    return list_entries(store.read(ranked.SUGGESTIONS))


POSITIVE_COUNTS_SQL = f"(SELECT * FROM {CONSUMED_COUNTS_SQL} WHERE common_count > 0 AND userid <> friendid)"
STREAM_LIVE_TOP3_SQL = (
    f"SELECT * FROM {top_k_friends_sql(POSITIVE_COUNTS_SQL, 'common_count')}"
)


def fold_pair_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the messages past the committed offsets and return the old and new counts of the affected pairs."""
    store = create_scratch_store(spark, data_dir, USER_FRIEND, OFFSETS)
    return fold_pairs(pair_topics(data_dir), None, PAIR_COUNTER_GROUP, store).drop(
        "raises"
    )


FOLD_PAIR_BACKLOG_SQL = f"""
    SELECT userid, friendid, common_count AS old_count, coalesce(common_count, 0) + raises AS new_count
    FROM {pair_increments_sql(pending_sql(USABLE_PAIRS_SQL, PAIR_COUNTER_GROUP))}
    LEFT JOIN user_friend USING (userid, friendid)"""


def _split_by_arrival_time(messages: DataFrame) -> dict[str, DataFrame]:
    arrival_time = epoch_seconds(col("received_at"))
    mean_time = messages.agg(coalesce(avg(arrival_time), lit(0))).first()[0]
    return {
        "early": messages.filter(arrival_time < mean_time),
        "late": messages.filter(arrival_time >= mean_time),
    }
