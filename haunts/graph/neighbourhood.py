"""Two-hop neighbourhood analysis: triangle counts and friend-of-friend recommendations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from haunts.graph.links import degrees
from haunts.operators.overlap import Overlaps
from haunts.operators.pairs import PAIR_KEY, mirror_pairs
from haunts.operators.ranking import TOP_K, top_k_friends
from haunts.operators.skew import grid_join, lookup_join, with_group_size
from haunts.session import TASK_ROWS
from haunts.sources.scratch import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return the degree (``links``), number of ``triangles`` and ``clustering`` coefficient of each user with an edge.

    Each edge is oriented towards its higher-degree endpoint. Regardless of hub size, this bounds the out-degree by
    the square root of twice the edge count, and each triangle is found once by intersecting two adjacency lists.
    Long lists are split into blocks using the same hash function and intersected block by block.
    """
    user_degrees = materialize(degrees(edges))
    with_degrees = lookup_join(mirror_pairs(edges), user_degrees, ["userid"])
    with_degrees = lookup_join(
        with_degrees, user_degrees.toDF("friendid", "friend_links"), ["friendid"]
    )
    oriented = materialize(
        with_degrees.filter(
            struct("links", "userid") < struct("friend_links", "friendid")
        ).select(*PAIR_KEY)
    )
    max_out_degree = (
        oriented.groupBy("userid").count().agg(F.max("count")).first()[0] or 1
    )
    n_blocks = math.ceil(
        max_out_degree / math.isqrt(TASK_ROWS.read(edges.sparkSession))
    )
    block = pmod(xxhash64("friendid"), lit(n_blocks)).alias("block")
    adjacency = materialize(
        oriented.groupBy("userid", block).agg(collect_list("friendid").alias("above"))
    )

    source_neighbours = materialize(grid_join(oriented, adjacency, ["userid"]))
    pair_neighbours = lookup_join(
        source_neighbours,
        adjacency.toDF("friendid", "block", "friend_above"),
        ["friendid", "block"],
    )
    triangles = pair_neighbours.select(
        *PAIR_KEY, explode(array_intersect("above", "friend_above")).alias("third")
    )
    vertices = triangles.select(explode(array(*triangles.columns)).alias("userid"))
    counts = user_degrees.join(
        vertices.groupBy("userid").agg(count("*").alias("triangles")), "userid", "left"
    ).fillna(0)
    max_triangles = col("links") * (col("links") - 1) / 2
    return counts.withColumn(
        "clustering", coalesce(try_divide("triangles", max_triangles), lit(0.0))
    )


def recommend_by_common_neighbours(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each user's top ``k`` non-adjacent users, ranked by common neighbour count (``mutual_links``)."""
    directed_edges = mirror_pairs(edges.select(*PAIR_KEY))
    # Existing neighbours are excluded, so a user's top k recommendations are among their top k + degree candidates.
    with_degrees = with_group_size(directed_edges, "userid", "links")
    memberships = materialize(
        with_degrees.selectExpr(
            "userid AS member", "friendid AS group", f"links + {k} AS depth"
        )
    )
    candidates = Overlaps(memberships, traits=["depth"]).contenders("depth")
    non_neighbours = candidates.toDF(*PAIR_KEY, "mutual_links").join(
        directed_edges, PAIR_KEY, "left_anti"
    )
    return top_k_friends(non_neighbours, "mutual_links", k)
