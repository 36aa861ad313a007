"""Exact shortest path lengths between given pairs of users, up to a hop limit.

Bidirectional breadth-first search (BFS) alone would expand a hub's neighbours again for every nearby
request. Instead, the highest-degree users become landmarks, and a single multi-source BFS with one
bit per landmark covers every path through a landmark. Bidirectional BFS then looks for shorter
paths in the graph with the landmarks removed. It advances one hop at a time, only for
unresolved pairs, and expands the frontier with fewer outgoing edges.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)

from haunts.graph.links import degrees
from haunts.operators.pairs import PAIR_KEY, mirror_pairs
from haunts.operators.skew import grid_join, lookup_join
from haunts.sources.scratch import materialize

MAX_HOPS = 4

# Each landmark uses one bit of a bigint bitmask.
MAX_LANDMARKS = 64


def shortest_path_lengths(
    requests: DataFrame,
    edges: DataFrame,
    max_hops: int = MAX_HOPS,
    landmarks: int = MAX_LANDMARKS,
) -> DataFrame:
    """Add ``hops`` to each ``userid, friendid`` row: the shortest path length, or null if none is within ``max_hops``."""
    pairs = materialize(
        requests.select(*PAIR_KEY).filter(col("userid") != col("friendid")).distinct()
    )
    directed_edges = mirror_pairs(edges.select(*PAIR_KEY))
    hubs = (
        degrees(edges)
        .orderBy(desc("links"), "userid")
        .limit(min(landmarks, MAX_LANDMARKS))
    )
    indexed_hubs = hubs.withColumn(
        "bit", row_number().over(Window.orderBy("userid")) - 1
    )
    masks = materialize(
        indexed_hubs.selectExpr("userid", "shiftleft(1L, bit) AS marks")
    )

    bounds = _distances_via_landmarks(pairs, directed_edges, masks, max_hops)
    bounds = materialize(
        _min_hops_per_pair(bounds.union(pairs.withColumn("hops", lit(max_hops + 1))))
    )
    shortest = _min_hops_per_pair(
        reduce(
            DataFrame.union,
            _distances_avoiding_landmarks(bounds, directed_edges, masks, max_hops),
            bounds,
        )
    )
    hops = when(col("userid") == col("friendid"), 0).when(
        col("hops") <= max_hops, col("hops")
    )
    return lookup_join(requests, materialize(shortest), PAIR_KEY, "left").select(
        *requests.columns, hops.alias("hops")
    )


def _distances_via_landmarks(
    pairs: DataFrame, edges: DataFrame, masks: DataFrame, max_hops: int
) -> DataFrame:
    levels = [masks]
    for _ in range(max_hops):
        propagated = lookup_join(edges, levels[-1], ["userid"]).groupBy(
            col("friendid").alias("userid")
        )
        levels.append(materialize(propagated.agg(bit_or("marks").alias("marks"))))
    reachable = reduce(
        DataFrame.unionByName,
        (level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)),
    )
    source_masks = lookup_join(pairs, reachable, ["userid"])
    pair_masks = lookup_join(
        source_masks,
        reachable.toDF("friendid", "friend_marks", "friend_hops"),
        ["friendid"],
    )
    return pair_masks.filter("(marks & friend_marks) != 0").selectExpr(
        *PAIR_KEY, "hops + friend_hops AS hops"
    )


def _distances_avoiding_landmarks(
    bounds: DataFrame, edges: DataFrame, masks: DataFrame, max_hops: int
) -> Iterator[DataFrame]:
    """For each hop count, yield the pairs connected at that distance whose upper bound in ``bounds`` is larger."""
    for id_col in PAIR_KEY:
        edges = edges.join(
            broadcast(masks.select(col("userid").alias(id_col))), id_col, "left_anti"
        )
    adjacency = materialize(edges.selectExpr("userid AS node", "friendid AS next"))
    out_degrees = materialize(adjacency.groupBy("node").agg(count("*").alias("fanout")))
    endpoints_expr = "inline(array(struct(0 AS side, userid AS node), struct(1 AS side, friendid AS node)))"
    frontiers = bounds.selectExpr(*PAIR_KEY, "hops AS to_beat", endpoints_expr)
    for hops in range(1, max_hops + 1):
        frontiers = materialize(
            lookup_join(frontiers.filter(col("to_beat") > hops), out_degrees, ["node"])
        )
        if frontiers.isEmpty():
            return
        source_fanout, target_fanout = (
            F.sum(when(col("side") == side, col("fanout"))) for side in (0, 1)
        )
        directions = (
            frontiers.groupBy(*PAIR_KEY)
            .agg((target_fanout < source_fanout).cast("int").alias("turn"))
            .dropna()
        )
        frontiers = lookup_join(frontiers, materialize(directions), PAIR_KEY).select(
            *PAIR_KEY, "to_beat", "side", "node", "turn"
        )
        expanded = (
            grid_join(frontiers.filter("side = turn"), adjacency, ["node"])
            .withColumn("node", col("next"))
            .drop("next")
        )
        grouped_nodes = expanded.unionByName(frontiers.filter("side != turn")).groupBy(
            *PAIR_KEY, "to_beat", "node"
        )
        reached = materialize(
            grouped_nodes.agg(
                F.min("side").alias("side"),
                (F.min("side") < F.max("side")).alias("met"),
            )
        )
        resolved_pairs = reached.filter("met").select(*PAIR_KEY).distinct()
        yield resolved_pairs.withColumn("hops", lit(hops))
        frontiers = lookup_join(
            reached.drop("met"), resolved_pairs, PAIR_KEY, "left_anti"
        )


def _min_hops_per_pair(paths: DataFrame) -> DataFrame:
    return paths.groupBy(*PAIR_KEY).agg(F.min("hops").alias("hops"))
