"""Queries that run the monitoring streams over all rows in a data directory and return their results."""

from pyspark.sql import DataFrame, SparkSession

from haunts.plans.inputs import (
    IS_VALID_SQL,
    MESSAGE_FIELDS_SQL,
    SENDER_CLOCK_SQL,
    checkin_topics,
)
from haunts.sources.catalog import CHECKINS, create_scratch_store
from haunts.sources.tables import stream_table
from haunts.streaming import activity

TIMED_VISITS_SQL = f"""(
    SELECT venueid, userid, {SENDER_CLOCK_SQL} AS visited_at FROM visits
    WHERE venueid <> 0 AND userid <> 0 AND visited_at IS NOT NULL)"""


def stream_load_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, valid check-ins and resulting pair events per topic and ten-second window."""
    store = create_scratch_store(spark, data_dir, CHECKINS)
    activity.track_load(checkin_topics(data_dir), None, store, interval=None)
    return store.read(activity.STREAM_LOAD)


STREAM_LOAD_BY_INTERVAL_SQL = f"""
    SELECT topic, time_bucket(INTERVAL 10 SECOND, received_at) AS interval_start, count(*) AS messages,
           count(*) FILTER (is_valid) AS valid_messages,
           coalesce(sum(other_visitors) FILTER (is_valid), 0)::BIGINT AS pair_events
    FROM (SELECT *, {IS_VALID_SQL} AS is_valid,
                 (SELECT count(DISTINCT c.userid) FROM checkins c
                  WHERE c.venueid = m.venueid AND c.userid <> m.userid) AS other_visitors
          FROM {MESSAGE_FIELDS_SQL} m)
    GROUP BY 1, 2"""


def stream_same_day_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs who checked in at the same venue on the same day, with a count and first and last dates."""
    store = create_scratch_store(spark)
    activity.track_companions(
        stream_table(spark, data_dir, "visits"), store, interval=None
    )
    return store.read(activity.COMPANIONS)


STREAM_SAME_DAY_COMPANIONS_SQL = f"""
    WITH present AS (SELECT DISTINCT venueid, userid, visited_at::DATE AS visit_day FROM {TIMED_VISITS_SQL})
    SELECT a.userid, b.userid AS friendid, count(*) AS meetings, min(visit_day) AS first_day,
           max(visit_day) AS last_day
    FROM present a JOIN present b USING (venueid, visit_day) WHERE a.userid < b.userid GROUP BY 1, 2"""


def stream_busy_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three venues by distinct visitors in each hourly event-time window."""
    store = create_scratch_store(spark)
    activity.track_busy_venues(
        stream_table(spark, data_dir, "visits"), store, interval=None
    )
    return store.read(activity.BUSY_VENUES)


STREAM_BUSY_VENUES_SQL = f"""
    SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY visitors DESC, venueid)::INT AS venue_rank,
           venueid, visitors, visit_count
    FROM (SELECT date_trunc('hour', visited_at) AS hour_start, venueid, count(DISTINCT userid) AS visitors,
                 count(*) AS visit_count
          FROM {TIMED_VISITS_SQL} GROUP BY 1, 2)
    QUALIFY venue_rank <= 3"""


def stream_approx_venue_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit counts and approximate distinct visitors per venue, to spot venues at risk of pair explosion."""
    store = create_scratch_store(spark)
    activity.track_venue_visitors(
        stream_table(spark, data_dir, "visits"), store, interval=None
    )
    return activity.read_visitor_estimates(store)
