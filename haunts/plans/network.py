"""Queries on the user graph, where an edge connects users with at least three venues in common."""

from pyspark.sql import DataFrame, SparkSession

from haunts.graph.components import connected_components
from haunts.graph.distance import shortest_path_lengths
from haunts.graph.links import build_weighted_edges
from haunts.graph.neighbourhood import recommend_by_common_neighbours, count_triangles
from haunts.graph.propagation import detect_communities, core_numbers, pagerank
from haunts.operators.pairs import PAIR_KEY
from haunts.operators.serving import requests_of_kind
from haunts.plans.inputs import (
    COMMON_COUNTS_SQL,
    top_k_friends_sql,
    materialize_checkins,
)
from haunts.sources.tables import read_table

LINKS_SQL = (
    f"(SELECT userid, friendid FROM {COMMON_COUNTS_SQL} WHERE common_count >= 3)"
)


def friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three non-adjacent users for each user, ranked by number of common neighbours."""
    return recommend_by_common_neighbours(
        build_weighted_edges(materialize_checkins(spark, data_dir))
    )


MUTUAL_LINKS_SQL = f"""(
    WITH links AS {LINKS_SQL}
    SELECT a.userid, b.friendid, count(*) AS mutual_links
    FROM links a JOIN links b ON a.friendid = b.userid AND a.userid <> b.friendid
    ANTI JOIN links c ON c.userid = a.userid AND c.friendid = b.friendid
    GROUP BY 1, 2)"""
FRIENDS_OF_FRIENDS_SQL = (
    f"SELECT * FROM {top_k_friends_sql(MUTUAL_LINKS_SQL, 'mutual_links')}"
)


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's degree, triangle count and local clustering coefficient."""
    return count_triangles(build_weighted_edges(materialize_checkins(spark, data_dir)))


FRIEND_TRIANGLES_SQL = f"""
    WITH edges AS {LINKS_SQL}
    SELECT a.userid, count(DISTINCT a.friendid) AS links, count(c.userid) // 2 AS triangles,
           coalesce(triangles / nullif(links * (links - 1) / 2, 0), 0) AS clustering
    FROM edges a JOIN edges b ON a.userid = b.userid
    LEFT JOIN edges c ON c.userid = a.friendid AND c.friendid = b.friendid
    GROUP BY 1"""


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user graph. Each isolated user forms a singleton component."""
    checkins = materialize_checkins(spark, data_dir)
    return connected_components(
        checkins.select("userid").distinct(), build_weighted_edges(checkins)
    )


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who visit the same venues, using ten iterations of label propagation."""
    return detect_communities(
        build_weighted_edges(materialize_checkins(spark, data_dir))
    )


def friend_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's centrality using twenty iterations of PageRank."""
    return pagerank(build_weighted_edges(materialize_checkins(spark, data_dir)))


def friend_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's k-core number, which separates the graph's dense core from its periphery."""
    return core_numbers(build_weighted_edges(materialize_checkins(spark, data_dir)))


def pair_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest path length, up to four hops, for each requested pair of users."""
    requests = requests_of_kind(
        read_table(spark, data_dir, "lookups"), "pair", *PAIR_KEY
    )
    return shortest_path_lengths(
        requests, build_weighted_edges(materialize_checkins(spark, data_dir))
    )


PAIR_SEPARATION_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED {LINKS_SQL},
    requests AS (SELECT request_id, userid, friendid FROM lookups WHERE kind = 'pair'),
    reached AS (
        SELECT userid, userid AS friendid, 0 AS hops FROM requests
        UNION
        SELECT r.userid, l.friendid, hops + 1 FROM reached r JOIN links l ON l.userid = r.friendid WHERE hops < 4)
    SELECT request_id, userid, friendid, min(hops) AS hops
    FROM requests LEFT JOIN reached USING (userid, friendid) GROUP BY 1, 2, 3"""
