"""Friend and venue suggestions built from decoded visits, with reports for evaluating them."""

from pyspark.sql import DataFrame, SparkSession

from haunts.graph.walks import recommend_by_random_walk
from haunts.operators import insight, suggest
from haunts.operators.visits import deduplicate_visits, get_latest_ratings
from haunts.plans.counts import JACCARD_SQL
from haunts.plans.inputs import (
    COMMON_COUNTS_SQL,
    EARLIER_SQL,
    VISITED_SQL,
    top_k_friends_sql,
    common_counts_sql,
    read_visits_before_cutoff,
    read_visits_since_cutoff,
    materialize_checkins,
    distinct_checkins_sql,
)
from haunts.session import run_concurrently
from haunts.sources.scratch import materialize
from haunts.sources.tables import read_table

# Venues with more visitors than this are a weak signal of user similarity.
QUIET_VENUE_VISITORS = 50

SUGGESTIONS_SQL = top_k_friends_sql(COMMON_COUNTS_SQL, "common_count")
EARLIER_SUGGESTIONS_SQL = top_k_friends_sql(
    common_counts_sql(distinct_checkins_sql(condition=EARLIER_SQL)), "common_count"
)
SIZED_VISITED_SQL = (
    f"(SELECT *, count(*) OVER (PARTITION BY venueid) AS visitors FROM {VISITED_SQL})"
)


def top3_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three friends by common venue count, without down-weighting popular venues."""
    return suggest.by_common_venues(materialize_checkins(spark, data_dir))


TOP3_FRIENDS_SQL = f"SELECT * FROM {SUGGESTIONS_SQL}"


def approx_top3_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ``top3_friends`` result, as it already avoids enumerating all pairs at popular venues."""
    return top3_friends(spark, data_dir)


APPROX_TOP3_FRIENDS_SQL = TOP3_FRIENDS_SQL


def top3_without_crowded_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three friends, counting only common venues with at most fifty visitors."""
    return suggest.by_quiet_venues(
        materialize_checkins(spark, data_dir), QUIET_VENUE_VISITORS
    )


QUIET_VISITED_SQL = distinct_checkins_sql(
    SIZED_VISITED_SQL, f"visitors <= {QUIET_VENUE_VISITORS}"
)
TOP3_WITHOUT_CROWDED_VENUES_SQL = f"""
    SELECT * FROM {top_k_friends_sql(common_counts_sql(QUIET_VISITED_SQL), "common_count")}"""


def top3_by_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three friends by Jaccard similarity, so that very active users don't dominate."""
    return suggest.by_jaccard(materialize_checkins(spark, data_dir))


TOP3_BY_JACCARD_SQL = f"SELECT * FROM {top_k_friends_sql(JACCARD_SQL, 'similarity')}"


def top3_by_rare_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three friends, weighting common venues by inverse visitor count."""
    return suggest.by_rare_venues(materialize_checkins(spark, data_dir))


RARITY_SCORES_SQL = f"""(
    SELECT a.userid, b.userid AS friendid, sum({suggest.RARITY_SCALE} // a.visitors)::BIGINT AS score
    FROM {SIZED_VISITED_SQL} a JOIN {VISITED_SQL} b ON a.venueid = b.venueid AND a.userid <> b.userid
    GROUP BY 1, 2 HAVING score > 0)"""
TOP3_BY_RARE_VENUES_SQL = (
    f"SELECT * FROM {top_k_friends_sql(RARITY_SCORES_SQL, 'score')}"
)


def top3_by_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three friends by number of venues where their latest ratings differ by at most one."""
    return suggest.by_agreement(
        materialize(get_latest_ratings(read_table(spark, data_dir, "visits")))
    )


AGREEMENT_SQL = """(
    WITH opinions AS (
        SELECT venueid, userid, first(rating ORDER BY received_at DESC, rating DESC) AS opinion FROM visits
        WHERE venueid IS NOT NULL AND userid IS NOT NULL AND rating BETWEEN 0 AND 5 GROUP BY 1, 2)
    SELECT a.userid, b.userid AS friendid, count(*) FILTER (abs(a.opinion - b.opinion) <= 1) AS agreed_venues,
           count(*) AS rated_venues
    FROM opinions a JOIN opinions b ON a.venueid = b.venueid AND a.userid <> b.userid
    GROUP BY 1, 2 HAVING agreed_venues > 0)"""
TOP3_BY_RATING_AGREEMENT_SQL = (
    f"SELECT * FROM {top_k_friends_sql(AGREEMENT_SQL, 'agreed_venues')}"
)


def random_walk_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three friends by random-walk landing probability on the user-venue graph."""
    return recommend_by_random_walk(materialize_checkins(spark, data_dir))


def related_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's top three related venues by common visitor count."""
    return suggest.venues_by_common_visitors(materialize_checkins(spark, data_dir))


RELATED_VENUES_SQL = f"""
    SELECT a.venueid, row_number() OVER (PARTITION BY a.venueid ORDER BY count(*) DESC, b.venueid)::INT AS venue_rank,
           b.venueid AS related_venueid, count(*) AS common_visitors
    FROM {VISITED_SQL} a JOIN {VISITED_SQL} b ON a.userid = b.userid AND a.venueid <> b.venueid
    GROUP BY a.venueid, b.venueid QUALIFY venue_rank <= 3"""


def venues_from_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three unvisited venues for each user, based on their suggested friends' check-ins."""
    checkins = materialize_checkins(spark, data_dir)
    return insight.recommend_venues(
        materialize(suggest.by_common_venues(checkins)), checkins
    )


VENUES_FROM_FRIENDS_SQL = f"""
    SELECT s.userid,
           row_number() OVER (PARTITION BY s.userid ORDER BY sum(common_count) DESC, c.venueid)::INT AS venue_rank,
           c.venueid, count(*) AS friends, sum(common_count)::BIGINT AS score
    FROM {SUGGESTIONS_SQL} s JOIN {VISITED_SQL} c ON c.userid = s.friendid
    ANTI JOIN {VISITED_SQL} own ON own.userid = s.userid AND own.venueid = c.venueid
    GROUP BY s.userid, c.venueid QUALIFY venue_rank <= 3"""


def suggestion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suggestion with the pair's common venues, identifying the one with the fewest visitors."""
    checkins = materialize_checkins(spark, data_dir)
    return insight.explain_suggestions(
        materialize(suggest.by_common_venues(checkins)), checkins
    )


SUGGESTION_REASONS_SQL = f"""
    SELECT s.userid, friend_rank, friendid, list(a.venueid ORDER BY a.venueid) AS venueids,
           first(a.venueid ORDER BY a.visitors, a.venueid) AS rarest_venueid
    FROM {SUGGESTIONS_SQL} s JOIN {SIZED_VISITED_SQL} a ON a.userid = s.userid
    JOIN {VISITED_SQL} b ON b.userid = s.friendid AND b.venueid = a.venueid
    GROUP BY 1, 2, 3"""


def suggestion_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's candidates, appearances in other users' suggestions, and mutual suggestions."""
    return insight.compute_reach(materialize_checkins(spark, data_dir))


SUGGESTION_REACH_SQL = f"""
    WITH counts AS {COMMON_COUNTS_SQL}, best AS {top_k_friends_sql("counts", "common_count")}
    SELECT userid,
           (SELECT count(*) FROM counts c WHERE c.userid = u.userid) AS candidates,
           (SELECT count(*) FROM best b WHERE b.friendid = u.userid) AS suggested_to,
           (SELECT count(*) FROM best a JOIN best b ON a.userid = b.friendid AND a.friendid = b.userid
            WHERE a.userid = u.userid) AS mutual
    FROM (SELECT DISTINCT userid FROM {VISITED_SQL}) u"""


def suggestion_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suggestions added, removed or re-ranked by visits since the cutoff, for incremental refreshes."""
    previous, current = run_concurrently(
        spark,
        lambda: _earlier_suggestions(spark, data_dir),
        lambda: top3_friends(spark, data_dir),
    )
    return insight.changes(previous, current)


SUGGESTION_CHANGES_SQL = f"""
    SELECT userid, friendid, o.friend_rank AS old_rank, n.friend_rank AS new_rank,
           CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed' ELSE 'moved' END AS change_kind
    FROM {EARLIER_SUGGESTIONS_SQL} o FULL JOIN {SUGGESTIONS_SQL} n USING (userid, friendid)
    WHERE o.friend_rank IS DISTINCT FROM n.friend_rank"""


def suggestion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate per rank: how often pairs suggested before the cutoff later visited the same venue."""
    suggestions, holdout_checkins = run_concurrently(
        spark,
        lambda: materialize(_earlier_suggestions(spark, data_dir)),
        lambda: materialize(
            deduplicate_visits(read_visits_since_cutoff(spark, data_dir))
        ),
    )
    return insight.backtest(suggestions, holdout_checkins)


SUGGESTION_BACKTEST_SQL = f"""
    WITH later AS (
        SELECT userid, list(venueid) AS venues FROM {distinct_checkins_sql(condition=f"NOT {EARLIER_SQL}")} GROUP BY 1)
    SELECT friend_rank, count(*) AS suggestions,
           count(*) FILTER (a.userid IS NOT NULL AND b.userid IS NOT NULL) AS testable,
           count(*) FILTER (list_has_any(a.venues, b.venues)) AS hits, hits / nullif(testable, 0) AS hit_rate
    FROM {EARLIER_SUGGESTIONS_SQL} s
    LEFT JOIN later a ON a.userid = s.userid LEFT JOIN later b ON b.userid = s.friendid
    GROUP BY 1"""


def _earlier_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggest.by_common_venues(
        materialize(deduplicate_visits(read_visits_before_cutoff(spark, data_dir)))
    )
