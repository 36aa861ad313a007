"""Serving, auditing and repairing the three stored tables."""

from pyspark.sql import DataFrame, SparkSession

from haunts.jobs.maintain import compact_ranked, repair_ranked
from haunts.operators import audit, serving
from haunts.operators.visits import deduplicate_visits
from haunts.plans.inputs import STORED_VISITED_SQL, top_k_friends_sql, common_counts_sql
from haunts.sources.catalog import USER_COUNT, USER_FRIEND, create_scratch_store
from haunts.sources.tables import read_table

LIVE_COUNTS_SQL = """(
    SELECT userid, friendid, max(common_count) AS common_count FROM user_count WHERE flag GROUP BY 1, 2)"""
LIVE_FRIENDS_SQL = top_k_friends_sql(LIVE_COUNTS_SQL, "common_count")


def top3_live_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three suggestions as arrays, using the active rows of the ranked table."""
    return serving.live_friend_lists(read_table(spark, data_dir, "user_count"))


TOP3_LIVE_FRIENDS_SQL = f"""
    SELECT userid, coalesce(friendids, []) AS friendids, coalesce(common_counts, []) AS common_counts
    FROM (SELECT DISTINCT userid FROM user_count) LEFT JOIN (
        SELECT userid, list(friendid ORDER BY friend_rank) AS friendids,
               list(common_count ORDER BY friend_rank) AS common_counts
        FROM {LIVE_FRIENDS_SQL} GROUP BY 1) USING (userid)"""


def serve_friend_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's top three suggestions for each friend lookup."""
    lookups = read_table(spark, data_dir, "lookups")
    return serving.answer_friend_requests(
        lookups, read_table(spark, data_dir, "user_count")
    )


SERVE_FRIEND_LOOKUPS_SQL = f"""
    SELECT request_id, coalesce(friend_rank, 0) AS friend_rank, r.userid, f.friendid, common_count
    FROM lookups r LEFT JOIN {LIVE_FRIENDS_SQL} f ON f.userid = r.userid WHERE kind = 'friends'"""


def serve_pair_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored count for each lookup of an ordered user pair."""
    lookups = read_table(spark, data_dir, "lookups")
    return serving.answer_pair_requests(
        lookups, read_table(spark, data_dir, "user_friend")
    )


SERVE_PAIR_LOOKUPS_SQL = """
    SELECT request_id, r.userid, r.friendid, f.userid IS NOT NULL AS is_stored, common_count
    FROM lookups r LEFT JOIN user_friend f ON f.userid = r.userid AND f.friendid = r.friendid WHERE kind = 'pair'"""


def serve_venue_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct visitors for each venue lookup."""
    lookups = read_table(spark, data_dir, "lookups")
    return serving.answer_venue_requests(
        lookups, read_table(spark, data_dir, "checkins")
    )


SERVE_VENUE_LOOKUPS_SQL = """
    SELECT request_id, venueid, coalesce(len(userids), 0) AS visitors, coalesce(userids, []) AS userids
    FROM lookups
    LEFT JOIN (SELECT venueid, list(DISTINCT userid ORDER BY userid) AS userids FROM checkins GROUP BY 1)
    USING (venueid)
    WHERE kind = 'venue'"""


def compact_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ranked table to drop superseded rows, and return the remaining rows ranked per user."""
    store = create_scratch_store(spark, data_dir, USER_COUNT)
    compact_ranked(store)
    return serving.with_friend_rank(store.read(USER_COUNT).select(*USER_FRIEND.columns))


COMPACT_USER_COUNT_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY common_count DESC, friendid)::INT AS friend_rank
    FROM {LIVE_COUNTS_SQL}"""


def repair_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ranked table with the pair counts and return the applied updates."""
    return repair_ranked(create_scratch_store(spark, data_dir, USER_FRIEND, USER_COUNT))


REPAIR_USER_COUNT_SQL = """
    WITH live AS (SELECT userid, common_count, friendid FROM user_count WHERE flag),
    wanted AS (SELECT userid, common_count, friendid FROM user_friend WHERE common_count IS NOT NULL)
    SELECT *, FALSE AS flag FROM (SELECT * FROM live EXCEPT SELECT * FROM wanted)
    UNION ALL SELECT *, TRUE FROM (SELECT * FROM wanted EXCEPT SELECT * FROM live)"""


def audit_pair_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored pairs whose forward and reverse counts differ due to race conditions or lost writes."""
    return audit.find_asymmetric_pairs(read_table(spark, data_dir, "user_friend"))


AUDIT_PAIR_SYMMETRY_SQL = """
    SELECT userid, friendid, f.common_count AS forward_count, b.common_count AS backward_count,
           CASE WHEN f.userid IS NULL OR b.userid IS NULL THEN 'one_way' ELSE 'unequal' END AS problem
    FROM (SELECT * FROM user_friend WHERE userid < friendid) f
    FULL JOIN (SELECT s.friendid AS userid, s.userid AS friendid, common_count
               FROM user_friend s WHERE s.userid > s.friendid) b USING (userid, friendid)
    WHERE f.userid IS NULL OR b.userid IS NULL OR f.common_count IS DISTINCT FROM b.common_count"""


def audit_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored pair counts that differ from counts recomputed from the stored check-ins."""
    checkins = deduplicate_visits(read_table(spark, data_dir, "checkins"))
    return audit.count_drift(checkins, read_table(spark, data_dir, "user_friend"))


AUDIT_COUNT_DRIFT_SQL = f"""
    SELECT userid, friendid, coalesce(s.common_count, 0) AS stored_count, coalesce(c.common_count, 0) AS recount,
           stored_count - recount AS drift
    FROM user_friend s FULL JOIN {common_counts_sql(STORED_VISITED_SQL)} c USING (userid, friendid)
    WHERE userid <> friendid AND drift <> 0"""
