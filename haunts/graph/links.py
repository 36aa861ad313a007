"""The user similarity graph, in which an edge connects users who have several venues in common."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, xxhash64

from haunts.operators.overlap import Overlaps, PairStats
from haunts.operators.pairs import PAIR_KEY, PAIR_SCHEMA, as_memberships, mirror_pairs
from haunts.operators.skew import select_hot_keys
from haunts.session import TASK_ROWS, shuffle_partition_count
from haunts.sources.scratch import materialize

MIN_COMMON_VENUES = 3

# Number of iterations to run as one Spark job before materializing the result to truncate the lineage.
ITERATIONS_PER_JOB = 5


def build_weighted_edges(
    checkins: DataFrame, min_common: int = MIN_COMMON_VENUES
) -> DataFrame:
    """Return ``userid, friendid, weight`` for pairs with at least ``min_common`` common venues, smaller id first.

    Qualifying pairs still share a venue after excluding up to ``min_common - 1`` high-traffic venues per user.
    """

    def select_edges(stats: PairStats) -> list[np.ndarray]:
        pairs = stats.pairs
        return pairs.select(
            (stats.shared >= min_common) & (pairs.member < pairs.other), stats.shared
        )

    overlaps = Overlaps(as_memberships(checkins), max_crowds=min_common - 1)
    return materialize(
        overlaps.listed_pairs(select_edges, f"{PAIR_SCHEMA}, weight bigint")
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return the degree of each user with at least one edge, as ``userid, links``."""
    return mirror_pairs(edges).groupBy("userid").agg(count("*").alias("links"))


class PartitionedEdges:
    """Directed edges, partitioned once for iterative message passing from ``userid`` to ``friendid``.

    Every edge must have its reverse. A hub's edges are salted into buckets (``lane``) and its value is replicated
    to each, so no task holds all of a hub's edges. Each user's bucket count (``lanes``) is carried with their
    value to avoid a join. In a graph without hubs, each iteration needs only one shuffle.
    """

    def __init__(self, edges: DataFrame):
        rows_per_bucket = TASK_ROWS.read(edges.sparkSession)
        out_degrees = edges.groupBy("userid").count()
        n_edges, max_degree = (
            stat or 0
            for stat in out_degrees.agg(F.sum("count"), F.max("count")).first()
        )
        self._width = shuffle_partition_count(edges.sparkSession, n_edges)
        self._has_hubs = max_degree > rows_per_bucket
        self._route = ["userid", "lane"] if self._has_hubs else ["userid"]
        if self._has_hubs:
            hubs = select_hot_keys(
                out_degrees, ["userid"], col("count"), rows_per_bucket
            )
            bucket_counts = broadcast(
                hubs.select(
                    "userid", ceil(col("count") / rows_per_bucket).alias("lanes")
                )
            )
            friend_bucket_counts = bucket_counts.toDF("friendid", "friend_lanes")
            joined = edges.join(bucket_counts, "userid", "left").join(
                friend_bucket_counts, "friendid", "left"
            )
            joined = joined.fillna(1, ["lanes", "friend_lanes"])
            self._edges = materialize(
                joined.withColumn("lane", pmod(xxhash64("friendid"), "lanes"))
            )
        else:
            self._edges = edges.selectExpr("*", "1 AS lanes", "1 AS friend_lanes")

    def senders(self, agg_expr: Column) -> DataFrame:
        """Return ``userid, lanes, value``, where ``value`` is ``agg_expr`` over the user's outgoing edges."""
        return self._edges.groupBy("userid", "lanes").agg(agg_expr.alias("value"))

    def repeat(
        self, step: Callable[[DataFrame], DataFrame], values: DataFrame, passes: int
    ) -> DataFrame:
        """Run ``passes`` iterations of ``step``, which sends the values and aggregates each user's incoming messages."""
        for completed in range(0, passes, ITERATIONS_PER_JOB):
            values = values.repartition(self._width, "userid")
            for _ in range(min(ITERATIONS_PER_JOB, passes - completed)):
                values = step(values)
            values = materialize(values)
        return values

    def send(self, values: DataFrame) -> DataFrame:
        """Send each ``userid, lanes, value`` row along the user's outgoing edges.

        Returns one message per edge: the receiver's ``userid`` and ``lanes``, the sender's ``value``, and the edge attributes.
        """
        replicated = values.selectExpr(
            "userid", "value", "explode(sequence(0, lanes - 1)) AS lane"
        )
        joined = self._edges.repartition(self._width, *self._route).join(
            replicated.hint("shuffle_hash"), self._route
        )
        payload_cols = joined.drop(*PAIR_KEY, "lane", "lanes", "friend_lanes").columns
        messages = joined.selectExpr(
            "friendid AS userid", "friend_lanes AS lanes", *payload_cols
        )
        # Messages to hubs must be aggregated before the shuffle to avoid skew. Without hubs, repartition directly.
        return (
            messages if self._has_hubs else messages.repartition(self._width, "userid")
        )
