"""K-means for any number of clusters. Large k uses two levels: coarse regions first, then clusters within each."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from haunts.learning.taste import SCORE_DIGITS, SEED

# Up to this many clusters, every point is compared with every centre.
MAX_FLAT_CLUSTERS = 500


class ClusterModel(NamedTuple):
    """Region centres, cluster centres, and the region each cluster belongs to."""

    regions: list[list[float]]
    centres: list[list[float]]
    region_of: list[int]

    def nearest(self, features_col: str) -> Column:
        """Return ``group_id, distance`` for the nearest cluster centre within the nearest region."""
        regions, centres, cluster_regions = map(np.array, self)

        @arrow_udf("group_id int, distance double")
        def assign(points: pa.Array) -> pa.Array:
            features = points.flatten().to_numpy().reshape(len(points), -1)
            region_ids = _nearest_centres(features, regions)
            cluster_ids = np.zeros(len(features), np.int32)
            for region in np.unique(region_ids):
                candidates = np.flatnonzero(cluster_regions == region)
                cluster_ids[region_ids == region] = candidates[
                    _nearest_centres(
                        features[region_ids == region], centres[candidates]
                    )
                ]
            distances = np.linalg.norm(features - centres[cluster_ids], axis=1).round(
                SCORE_DIGITS
            )
            return pa.StructArray.from_arrays(
                [cluster_ids, distances], ["group_id", "distance"]
            )

        return assign(features_col)


def fit_clusters(
    df: DataFrame, features_col: str, num_clusters: int, passes: int = 10
) -> ClusterModel:
    """Fit ``num_clusters`` clusters to a materialized array column, capped at the number of distinct points."""
    distinct_points = df.select(features_col).distinct().orderBy(xxhash64(features_col))
    seeds = [
        row[features_col]
        for row in distinct_points.take(
            num_clusters if num_clusters > MAX_FLAT_CLUSTERS else min(num_clusters, 2)
        )
    ]
    if len(seeds) < 2:
        return ClusterModel(seeds, seeds, [0] * len(seeds))
    if num_clusters <= MAX_FLAT_CLUSTERS:
        centres = _fit_k_means(df, features_col, num_clusters, passes).tolist()
        return ClusterModel(centres[:1], centres, [0] * len(centres))

    regions = _fit_k_means(df, features_col, math.isqrt(num_clusters), passes)
    seeded_regions, cluster_regions = np.unique(
        _nearest_centres(np.array(seeds), regions), return_inverse=True
    )
    model = ClusterModel(
        regions[seeded_regions].tolist(), seeds, cluster_regions.tolist()
    )
    for _ in range(passes):
        members = df.select(
            model.nearest(features_col)["group_id"].alias("group_id"), features_col
        )
        for cluster_id, mean in (
            members.groupBy("group_id")
            .agg(Summarizer.mean(array_to_vector(features_col)))
            .collect()
        ):
            model.centres[cluster_id] = mean.toArray().tolist()
    return model


def _fit_k_means(
    df: DataFrame, features_col: str, num_clusters: int, passes: int
) -> np.ndarray:
    model = KMeans(k=num_clusters, maxIter=passes, seed=SEED).fit(
        df.select(array_to_vector(features_col).alias("features"))
    )
    return np.array(model.clusterCenters())


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
