"""Iterative message-passing algorithms: PageRank, label propagation and k-core decomposition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit

from haunts.graph.links import ITERATIONS_PER_JOB, PartitionedEdges, degrees
from haunts.operators.pairs import mirror_pairs
from haunts.operators.ranking import top_k
from haunts.operators.skew import lookup_join, with_group_size
from haunts.sources.scratch import materialize, materialize_measured

# Once at most this fraction of core estimates decreases in an iteration, scanning all edges is no longer worthwhile.
_FEW_FALLEN = 0.01


def pagerank(edges: DataFrame, passes: int = 20, damping: float = 0.85) -> DataFrame:
    """Return ``userid, score`` for each user with an edge, distributing scores in proportion to edge weights."""
    directed_edges = mirror_pairs(edges)
    totals, n_users = materialize_measured(
        directed_edges.groupBy("userid").agg(F.sum("weight").alias("total")), count("*")
    )
    transitions = lookup_join(directed_edges, totals, ["userid"]).selectExpr(
        "userid", "friendid", "weight / total AS share"
    )
    graph = PartitionedEdges(materialize(transitions))
    uniform_score = 1 / max(n_users, 1)

    def update_scores(scores: DataFrame) -> DataFrame:
        score = (1 - damping) * uniform_score + damping * F.sum(
            col("value") * col("share")
        )
        return graph.send(scores).groupBy("userid", "lanes").agg(score.alias("value"))

    scores = graph.repeat(update_scores, graph.senders(lit(uniform_score)), passes)
    return scores.select("userid", col("value").alias("score"))


def detect_communities(edges: DataFrame, passes: int = 10) -> DataFrame:
    """Return ``userid, community_id, community_size`` using synchronous label propagation.

    Neighbours' votes are weighted by edge weight. Each user also votes for their own label with
    their maximum edge weight, which prevents labels from oscillating between two users.
    """
    directed_edges = mirror_pairs(edges)
    self_loops = (
        directed_edges.groupBy("userid")
        .agg(F.max("weight").alias("weight"))
        .withColumn("friendid", col("userid"))
    )
    graph = PartitionedEdges(materialize(directed_edges.unionByName(self_loops)))

    def update_labels(labels: DataFrame) -> DataFrame:
        votes = (
            graph.send(labels)
            .groupBy("userid", "lanes", "value")
            .agg(F.sum("weight").alias("votes"))
        )
        return top_k(votes, ["userid"], [desc("votes"), "value"], 1, "place").drop(
            "votes", "place"
        )

    labels = graph.repeat(update_labels, graph.senders(F.min("userid")), passes)
    members = labels.select("userid", col("value").alias("community_id"))
    return with_group_size(members, "community_id", "community_size").select(
        *members.columns, "community_size"
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``userid, links, core_number``: the largest k such that the user is in a subgraph of minimum degree k.

    Estimates start at the degree, and each update takes the h-index of the neighbours'
    estimates. They decrease monotonically and converge to the core numbers
    (Montresor et al., "Distributed k-core decomposition", 2013). While many are changing, every iteration
    sends all of them. After that, only the neighbours of users whose estimate changed are recomputed.
    Joins shuffle the estimates, because a broadcast would collect them all on the driver in every iteration.
    """
    directed_edges = mirror_pairs(edges.drop("weight"))
    graph = PartitionedEdges(directed_edges)
    estimates, n_users = materialize_measured(graph.senders(count("*")), count("*"))
    while True:
        previous = graph.repeat(
            lambda values: _compute_h_index(graph.send(values)),
            estimates,
            ITERATIONS_PER_JOB - 1,
        )
        estimates = materialize(_compute_h_index(graph.send(previous)))
        changed, n_changed = _get_changed_estimates(estimates, previous)
        if n_changed <= n_users * _FEW_FALLEN:
            break
    while n_changed:
        affected = (
            lookup_join(directed_edges, changed, ["userid"], "left_semi")
            .select("friendid")
            .distinct()
        )
        incoming_edges = lookup_join(
            directed_edges, materialize(affected), ["friendid"], "left_semi"
        )
        messages = lookup_join(
            incoming_edges, estimates.hint("shuffle_hash"), ["userid"]
        )
        updated = _compute_h_index(
            messages.selectExpr("friendid AS userid", "1 AS lanes", "value")
        )
        changed, n_changed = _get_changed_estimates(updated, estimates)
        estimates = materialize(
            estimates.join(changed, "userid", "left_anti").unionByName(changed)
        )
    return degrees(edges).join(
        estimates.select("userid", col("value").alias("core_number")), "userid"
    )


def _get_changed_estimates(
    updated: DataFrame, previous: DataFrame
) -> tuple[DataFrame, int]:
    """Return the updated estimates that differ from the previous ones, and their count."""
    changed = updated.join(
        previous.hint("shuffle_hash"), ["userid", "value"], "left_anti"
    )
    return materialize_measured(changed, count("*"))


def _compute_h_index(messages: DataFrame) -> DataFrame:
    """Return each user's h-index: the largest h such that they received h values of at least h."""
    value_desc_window = Window.partitionBy("userid", "lanes").orderBy(desc("value"))
    value_counts = messages.groupBy("userid", "lanes", "value").count()
    candidates = value_counts.withColumn(
        "backed", least("value", F.sum("count").over(value_desc_window))
    )
    return candidates.groupBy("userid", "lanes").agg(F.max("backed").alias("value"))
