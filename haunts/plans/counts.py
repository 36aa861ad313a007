"""Queries that derive check-ins and common-venue counts from decoded visits."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from haunts.jobs.load import load_checkins, merge_visits
from haunts.jobs.maintain import recount
from haunts.operators import sizing
from haunts.operators.overlap import Overlaps
from haunts.operators.pairs import as_memberships, common_counts
from haunts.operators.similarity import find_similar_users
from haunts.plans.inputs import (
    COMMON_COUNTS_SQL,
    EARLIER_SQL,
    VISITED_SQL,
    common_counts_sql,
    read_visits_before_cutoff,
    read_visits_since_cutoff,
    materialize_checkins,
    distinct_checkins_sql,
)
from haunts.sources.catalog import CHECKINS, create_scratch_store
from haunts.sources.tables import read_table


def distinct_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct venue-user pairs into a table clustered by venue and return it."""
    store = create_scratch_store(spark)
    load_checkins(read_table(spark, data_dir, "visits"), store)
    return store.read(CHECKINS)


DISTINCT_CHECKINS_SQL = f"SELECT * FROM {VISITED_SQL}"


def common_venue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common venues of each user pair, listing every pair once."""
    return common_counts(materialize_checkins(spark, data_dir), both_directions=False)


COMMON_VENUE_COUNTS_SQL = f"SELECT * FROM {COMMON_COUNTS_SQL} WHERE userid < friendid"


def incremental_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pre-cutoff visits into a store, merge in the remaining visits, and return the counts that increased."""
    store = create_scratch_store(spark)
    load_checkins(read_visits_before_cutoff(spark, data_dir), store)
    recount(store)
    return (
        merge_visits(read_visits_since_cutoff(spark, data_dir), store)
        .drop("raises")
        .fillna({"old_count": 0})
    )


INCREMENTAL_BATCH_MERGE_SQL = f"""
    SELECT userid, friendid, coalesce(o.common_count, 0) AS old_count, n.common_count AS new_count
    FROM {COMMON_COUNTS_SQL} n
    LEFT JOIN {common_counts_sql(distinct_checkins_sql(condition=EARLIER_SQL))} o USING (userid, friendid)
    WHERE n.common_count > coalesce(o.common_count, 0)"""


def venue_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of user pairs each venue generates and its share of the total."""
    return sizing.compute_venue_load(read_table(spark, data_dir, "visits"))


VENUE_PAIR_LOAD_SQL = """
    SELECT *, coalesce(pair_rows / nullif(sum(pair_rows) OVER (), 0), 0)::DOUBLE AS pair_share
    FROM (SELECT venueid, count(*) AS visit_count, count(DISTINCT userid) AS visitors,
                 visitors * (visitors - 1) AS pair_rows
          FROM visits WHERE venueid IS NOT NULL AND userid IS NOT NULL GROUP BY venueid)"""


def common_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and users that reach each common-venue count, for sizing the store and choosing thresholds."""
    return sizing.overlap_histogram(
        Overlaps(as_memberships(materialize_checkins(spark, data_dir)))
    )


COMMON_COUNT_HISTOGRAM_SQL = f"""
    WITH counts AS {COMMON_COUNTS_SQL}
    SELECT h.common_count, count(*) FILTER (c.common_count = h.common_count) // 2 AS pairs,
           count(*) // 2 AS pairs_at_least, count(DISTINCT userid) AS users_at_least
    FROM (SELECT DISTINCT common_count FROM counts) h JOIN counts c ON c.common_count >= h.common_count
    GROUP BY 1"""


def approx_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other users share a venue with each user, without enumerating pairs."""
    return sizing.estimate_candidate_counts(materialize_checkins(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose visited venues have a Jaccard similarity of at least 0.5."""
    return find_similar_users(materialize_checkins(spark, data_dir), Fraction(1, 2))


JACCARD_SQL = f"""(
    WITH sizes AS (SELECT userid, count(*) AS venues FROM {VISITED_SQL} GROUP BY 1)
    SELECT c.*, common_count / (a.venues + b.venues - common_count) AS similarity
    FROM {COMMON_COUNTS_SQL} c JOIN sizes a ON a.userid = c.userid JOIN sizes b ON b.userid = c.friendid)"""

APPROX_SIMILAR_USERS_SQL = f"""
    SELECT userid, friendid, similarity FROM {JACCARD_SQL} WHERE userid < friendid AND similarity >= 0.5"""
