"""Connected components by graph contraction.

In each iteration, every task finds the components of the edges in its partition, and each node
is merged into the node with the smallest hash in its local components. These include all its
neighbours, so on average an iteration removes a constant fraction of the nodes regardless of topology.
Even a long path needs only logarithmically many iterations over a shrinking edge set
(Bögeholz et al., "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, min_by, xxhash64

from haunts.operators.pairs import PAIR_KEY, canonicalize_pairs
from haunts.operators.skew import lookup_join
from haunts.session import TASK_ROWS, shuffle_partition_count
from haunts.sources.scratch import materialize

# Maximum number of Arrow batches a task buffers when computing local components.
MAX_BUFFERED_BATCHES = 200


def connected_components(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``userid, component_id, component_size`` for the distinct ``users``. A component's id is its minimum userid."""
    mappings = _contract_edges(edges.select(*PAIR_KEY))
    # Compose in reverse order, so each mapping is joined only with the smaller ones from later iterations.
    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = _compose_merges(mapping, roots)
    members = materialize(
        users.join(roots, "userid", "left").withColumn(
            "into", coalesce("into", "userid")
        )
    )
    component_stats = members.groupBy("into").agg(
        F.min("userid").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(members, component_stats, ["into"]).drop("into")


def find_local_roots(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's task-local component. ``endpoints`` has two rows of node indices."""
    roots = np.arange(n_nodes)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _contract_edges(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain, returning one ``userid, into`` mapping per iteration."""
    mappings, n_edges = [], edges.count()
    while True:
        seed = lit(len(mappings))
        # Larger partitions contract more edges, so coalesce up to the target row count per task.
        n_tasks = 1 + n_edges // TASK_ROWS.read(edges.sparkSession)
        hashed = edges.coalesce(n_tasks).select(
            *PAIR_KEY, *[xxhash64(id_col, seed) for id_col in PAIR_KEY]
        )
        # A star graph around each local root preserves connectivity with far fewer edges.
        stars = materialize(
            hashed.mapInArrow(_find_local_components, "userid bigint, friendid bigint")
        )
        root = min_by("friendid", xxhash64("friendid", seed))
        n_partitions = shuffle_partition_count(edges.sparkSession, n_edges)
        mapping = materialize(
            stars.groupBy("userid").agg(root.alias("into")).coalesce(n_partitions)
        )
        mappings.append(mapping)
        for id_col in PAIR_KEY:
            stars = (
                lookup_join(stars, mapping.toDF(id_col, "into"), [id_col])
                .drop(id_col)
                .withColumnRenamed("into", id_col)
            )
        edges = materialize(
            canonicalize_pairs(stars.filter("userid != friendid"))
            .distinct()
            .coalesce(n_partitions)
        )
        if not (n_edges := edges.count()):
            return mappings


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to its local component root, given batches of edges and their endpoint hashes."""
    for buffered in batched(batches, MAX_BUFFERED_BATCHES):
        columns = [column.to_numpy() for column in pa.concat_batches(buffered).columns]
        _, first_indices, endpoints = np.unique(
            np.concatenate(columns[2:]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate(columns[:2])[first_indices]
        yield pa.record_batch(
            [nodes, nodes[find_local_roots(len(nodes), endpoints.reshape(2, -1))]],
            names=PAIR_KEY,
        )


def _compose_merges(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Compose ``mapping`` with ``next_mapping``. Nodes with no remaining edges keep their current root."""
    joined = lookup_join(
        mapping, next_mapping.toDF("into", "further"), ["into"], "left"
    )
    return joined.select("userid", coalesce("further", "into").alias("into"))
