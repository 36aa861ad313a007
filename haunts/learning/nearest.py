"""Exact nearest-neighbour search over user taste vectors, without comparing all pairs.

Similar users are grouped into cells. A cell's centroid, angular radius and maximum trust weight give an upper bound
on the score of any member (Ram and Gray, "Maximum inner-product search using cone trees", 2012).
Each query user (seeker) gets an initial score threshold from their own cell, and cells that cannot reach it are pruned.

Thousands of candidate cells can remain, so users are not shuffled to each one. Instead, large blocks of query users
are cross joined with large blocks of cells in a grid of tasks, and pruning happens within each task.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from haunts.learning.clusters import fit_clusters
from haunts.learning.taste import HALF_TRUST_VISITS, SCORE_DIGITS, TASTE_RANK
from haunts.operators.pairs import PAIR_KEY
from haunts.operators.ranking import TOP_K, top_k_friends, number_rows, top_k
from haunts.operators.skew import lookup_join
from haunts.session import TASK_ROWS
from haunts.sources.scratch import materialize

CELL_SIZE = 256

# Clusters are divided into blocks of at most this many cells' worth of users before being split into cells.
_CELLS_PER_BLOCK = 64

# Batch sizes within a task: query cells per search, and candidate cells per bound computation.
_SEEKING_CELLS, _BOUNDED_CELLS = 256, 64

# Exceeds the rounding error of a float32 cosine. Single precision is used only for pruning.
_SCORE_TOLERANCE = 1e-5

_MATCH_SCHEMA = "seeker bigint, friendid bigint, score double"
_CONE_SCHEMA = "cell bigint, centre array<double>, radius double"
_CELL_SCHEMA = (
    f"{_CONE_SCHEMA}, ids array<bigint>, tastes array<double>, trusts array<double>"
)


class _Cell(NamedTuple):
    """A bounding cone and its members, sorted by user id. The smallest user id is the cell id."""

    cell: int
    centre: np.ndarray
    radius: float
    ids: np.ndarray
    tastes: np.ndarray
    trusts: np.ndarray


def recommend_by_taste(
    profiles: DataFrame, k: int = TOP_K, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the top ``k`` other users for each user. ``score`` is cosine similarity times the friend's trust weight.

    The trust weight increases with visit count. Queries are deduplicated by taste vector. Among candidates with
    identical vectors and weights, only the first ``k + 1`` by id can appear in a result.
    """
    matches = _search_block_pairs(
        _build_cells(profiles, k + 1, cell_size),
        k + 1,
        partial(_top_k_members, count=k + 1),
        _MATCH_SCHEMA,
    )
    top_matches = top_k(
        matches, ["seeker"], [desc("score"), "friendid"], k + 1, "place"
    )
    seekers = materialize(
        profiles.groupBy("taste").agg(F.min("userid").alias("seeker"))
    )
    candidates = lookup_join(
        lookup_join(profiles, seekers, ["taste"]), materialize(top_matches), ["seeker"]
    )
    return top_k_friends(
        candidates.filter("userid != friendid").select(*PAIR_KEY, "score"), "score", k
    )


def plan_searches(
    profiles: DataFrame, count: int, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the worst-case plan for a top-``count`` search: the ``seekers`` that probe each cell, and the cells."""

    def collect_probes(seekers: _QueryUsers, cells: list[_Cell]) -> dict:
        probes = list(seekers.visits(cells))
        return {
            "cell": pa.array([cell.cell for cell, _ in probes], pa.int64()),
            "seekers": pa.array(
                [seekers.ids[query_indices] for _, query_indices in probes],
                pa.list_(pa.int64()),
            ),
        }

    cells = _build_cells(profiles, count, cell_size)
    return (
        _search_block_pairs(
            cells, count, collect_probes, "cell bigint, seekers array<bigint>"
        ),
        cells,
    )


def _build_cells(profiles: DataFrame, count: int, cell_size: int) -> DataFrame:
    """Group the users that can appear in a top-``count`` result into cells, and return one row per cell."""

    def build_block_cells(block: pa.Table) -> pa.Table:
        block = block.sort_by("userid")
        ids = block["userid"].to_numpy()
        trusts = block["trust"].to_numpy()
        vectors = _as_matrix(pc.list_flatten(block["taste"]).to_numpy())
        cells = []
        for indices in _split_by_principal_axis(vectors, cell_size):
            vector_sum = vectors[indices].sum(axis=0)
            centroid = vector_sum / (np.linalg.norm(vector_sum) or 1)
            radius = np.arccos((vectors[indices] @ centroid).min().clip(-1, 1))
            cells.append(
                _Cell(
                    ids[indices[0]],
                    centroid,
                    radius,
                    ids[indices],
                    vectors[indices].ravel(),
                    trusts[indices],
                )._asdict()
            )
        return pa.Table.from_pylist(cells)

    candidates = materialize(
        top_k(profiles, ["taste", "visits"], ["userid"], count, "copy")
    )
    clusters = fit_clusters(
        candidates, "taste", math.isqrt(candidates.count()) + 1, passes=3
    )
    clustered = candidates.withColumn("near", clusters.nearest("taste")).select(
        *candidates.columns, "near.*"
    )
    ranked = number_rows(
        materialize(clustered), ["group_id"], ["distance", "userid"], "place"
    )
    users = ranked.selectExpr(
        f"shiftleft(bigint(group_id), 32) + (place - 1) div {cell_size * _CELLS_PER_BLOCK} AS patch",
        "userid",
        "taste",
        f"visits / (visits + {HALF_TRUST_VISITS}) AS trust",
    )
    return materialize(
        users.groupBy("patch").applyInArrow(build_block_cells, _CELL_SCHEMA)
    )


def _split_by_principal_axis(
    vectors: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Yield groups of at most ``max_size`` sorted indices by repeatedly splitting on the first principal component."""
    stack = [np.arange(len(vectors))]
    while stack:
        if len(indices := stack.pop()) <= max_size:
            yield indices
            continue
        centred = vectors[indices] - vectors[indices].mean(axis=0)
        is_positive = (
            centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1] > 0
        )
        stack += (
            [indices[is_positive], indices[~is_positive]]
            if 0 < is_positive.sum() < len(indices)
            else np.array_split(indices, 2)
        )


class _QueryUsers:
    """The query users of a batch of cells. ``floors`` holds each user's threshold: the ``count``-th best score so far."""

    def __init__(self, query_cells: tuple[_Cell, ...], count: int):
        def init_queries(cell: _Cell) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            vectors, first_indices = np.unique(
                _as_matrix(cell.tastes), axis=0, return_index=True
            )
            scores = np.pad(
                _score_members(vectors, cell),
                ((0, 0), (0, count)),
                constant_values=-np.inf,
            )
            return cell.ids[first_indices], vectors, np.sort(scores)[:, -count].copy()

        self.ids, self.tastes, self.floors = map(
            np.concatenate, zip(*map(init_queries, query_cells))
        )

    def visits(self, cells: list[_Cell]) -> Iterator[tuple[_Cell, np.ndarray]]:
        """Yield each candidate cell with the indices of the queries whose threshold it might reach.

        The caller may raise the thresholds during iteration.
        """
        for batch in batched(cells, _BOUNDED_CELLS):
            # The angle to the centroid must not exceed radius + arccos(threshold).
            thresholds = (self.floors - _SCORE_TOLERANCE).clip(0, 1)
            radii = np.array([cell.radius for cell in batch])
            cone_terms = np.column_stack(
                [[cell.centre for cell in batch], -np.cos(radii), np.sin(radii)]
            )
            query_terms = np.vstack(
                [self.tastes.T, thresholds, np.sqrt(1 - thresholds**2)],
                dtype=np.float32,
            )
            for cell, in_range in zip(
                batch,
                (cone_terms.astype(np.float32) @ query_terms >= -_SCORE_TOLERANCE)
                | (thresholds == 0),
            ):
                query_indices = (
                    np.flatnonzero(in_range)
                    if cell.radius < np.pi / 2
                    else np.arange(len(thresholds))
                )
                if (
                    query_indices := query_indices[
                        thresholds[query_indices] <= cell.trusts.max()
                    ]
                ).size:
                    yield cell, query_indices


def _search_block_pairs(
    cells: DataFrame,
    count: int,
    search: Callable[[_QueryUsers, list[_Cell]], dict],
    schema: str,
) -> DataFrame:
    """Apply ``search`` to blocks of query users and cells. Each (user, cell) pair is covered by exactly one call."""

    def search_tile(tile: pa.Table) -> pa.Table:
        cells_by_side = {True: [], False: []}
        for batch in tile.select(["seeks", *_Cell._fields]).to_batches():
            for is_query, *values in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                cells_by_side[is_query].append(_Cell(*values))
        query_batches = (
            _QueryUsers(query_cells, count)
            for query_cells in batched(cells_by_side[True], _SEEKING_CELLS)
        )
        return pa.concat_tables(
            [
                pa.table(search(seekers, cells_by_side[False]))
                for seekers in query_batches
            ]
        )

    spark = cells.sparkSession
    num_cells, num_users = cells.selectExpr(
        "count(*)", "coalesce(sum(size(ids)), 1)"
    ).first()
    grid_cols = math.ceil(num_users / max(TASK_ROWS.read(spark), CELL_SIZE))
    grid_rows = max(
        1,
        min(
            num_cells,
            max(
                grid_cols, math.ceil(spark.sparkContext.defaultParallelism / grid_cols)
            ),
        ),
    )
    numbered = cells.join(
        number_rows(cells.select("cell"), [], ["cell"], "place"), "cell"
    )
    query_tiles = f"transform(sequence(0, {grid_cols - 1}), other -> place % {grid_rows} * {grid_cols} + other)"
    candidate_tiles = f"transform(sequence(0, {grid_rows - 1}), other -> other * {grid_cols} + place % {grid_cols})"
    tiles = numbered.selectExpr(
        "*", f"posexplode(concat({query_tiles}, {candidate_tiles})) AS (copy, tile)"
    )
    tiles = tiles.selectExpr(
        *_Cell._fields, "int(tile) AS tile", f"copy < {grid_cols} AS seeks"
    )
    return (
        tiles.repartitionById(grid_rows * grid_cols, "tile")
        .groupBy("tile")
        .applyInArrow(search_tile, schema)
    )


def _top_k_members(seekers: _QueryUsers, cells: list[_Cell], count: int) -> dict:
    """Return each query user's top ``count`` matches in ``cells``, among those that reach the score threshold."""
    queries_f32 = seekers.tastes.astype(np.float32)
    matches, num_pending = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    ], 0

    def merge_top_k() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        matched_queries, friend_ids, scores = map(np.concatenate, zip(*matches))
        order = np.lexsort((friend_ids, -scores, matched_queries))
        ranks = np.arange(len(order)) - np.searchsorted(
            matched_queries[order], matched_queries[order]
        )
        top_indices = order[ranks < count]
        kth_indices = order[ranks == count - 1]
        np.maximum.at(seekers.floors, matched_queries[kth_indices], scores[kth_indices])
        return (
            matched_queries[top_indices],
            friend_ids[top_indices],
            scores[top_indices],
        )

    for cell, query_indices in seekers.visits(cells):
        weighted_vectors = (_as_matrix(cell.tastes) * cell.trusts[:, None]).astype(
            np.float32
        )
        query_indices = query_indices[
            (weighted_vectors @ queries_f32.take(query_indices, axis=0).T).max(axis=0)
            >= seekers.floors[query_indices] - _SCORE_TOLERANCE
        ]
        scores = _score_members(seekers.tastes[query_indices], cell)
        rows, members = np.nonzero(
            scores >= seekers.floors[query_indices, None] - 10.0**-SCORE_DIGITS
        )
        matches.append((query_indices[rows], cell.ids[members], scores[rows, members]))
        if (num_pending := num_pending + len(rows)) > count * len(queries_f32):
            matches, num_pending = [merge_top_k()], 0
    matched_queries, friend_ids, scores = merge_top_k()
    return {
        "seeker": seekers.ids[matched_queries],
        "friendid": friend_ids,
        "score": scores,
    }


def _score_members(query_vectors: np.ndarray, cell: _Cell) -> np.ndarray:
    return (query_vectors @ _as_matrix(cell.tastes).T * cell.trusts).round(SCORE_DIGITS)


def _as_matrix(flat_vectors: np.ndarray) -> np.ndarray:
    return flat_vectors.reshape(-1, TASTE_RANK)
