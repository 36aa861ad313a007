"""Learn user taste vectors by factorising the user-venue visit matrix."""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    log1p,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
    zip_with,
)

from haunts.operators.ranking import number_rows
from haunts.operators.skew import lookup_join
from haunts.operators.visits import filter_non_null_ids
from haunts.session import TASK_ROWS, shuffle_partition_count, run_concurrently
from haunts.sources.scratch import materialize

TASTE_RANK = 16
SEED = 7
SCORE_DIGITS = 6

# Visit count at which a profile's trust weight reaches 0.5.
HALF_TRUST_VISITS = 2

# Target minimum rows per ALS block, because every user block exchanges data with every item block.
BLOCK_ROWS = 25_000


def fit_taste_profiles(visits: DataFrame, num_iterations: int = 5) -> DataFrame:
    """Return ``userid, visits, taste``, where ``taste`` embeds the user's venues as a ``TASTE_RANK``-dim unit vector.

    Venue embeddings are learned by implicit-feedback ALS, which solves each user and item in a single task. To limit
    skew, popular venues are sharded into several items, and very active users into several users.
    """
    spark = visits.sparkSession
    counts = materialize(
        filter_non_null_ids(visits)
        .groupBy("userid", "venueid")
        .agg(count("*").alias("visits"))
    )
    num_rows = counts.count()
    if not num_rows:
        return counts.select(
            "userid", "visits", array().cast("array<double>").alias("taste")
        )

    user_shards, venue_shards = run_concurrently(
        spark,
        lambda: _build_shards(counts, "userid"),
        lambda: _build_shards(counts, "venueid"),
    )
    sharded = _with_shard_id(
        _with_shard_id(counts, user_shards, "userid", "user"),
        venue_shards,
        "venueid",
        "item",
    )
    feedback = sharded.select("user", "item", log1p("visits").alias("rating"))
    als = ALS(
        rank=TASTE_RANK,
        maxIter=num_iterations,
        implicitPrefs=True,
        alpha=10.0,
        regParam=0.1,
        seed=SEED,
    )
    num_blocks = min(
        shuffle_partition_count(spark, num_rows), math.ceil(num_rows / BLOCK_ROWS)
    )
    factors = als.setNumBlocks(num_blocks).fit(materialize(feedback)).itemFactors

    shard_factors = venue_shards.join(factors, col("number") == col("id"))
    venue_embeddings = materialize(
        shard_factors.groupBy("venueid").agg(
            _normalized_weighted_sum("features").alias("character")
        )
    )
    weighted_visits = lookup_join(counts, venue_embeddings, ["venueid"]).withColumn(
        "weight", log1p("visits")
    )
    taste = _normalized_weighted_sum("character", weight="weight")
    return weighted_visits.groupBy("userid").agg(
        F.sum("visits").alias("visits"), taste.alias("taste")
    )


def _build_shards(counts: DataFrame, key: str) -> DataFrame:
    """Return one row per ``shard`` of each user or venue, with a ``number`` that fits the 32-bit ids of ALS."""
    num_shards = ceil(count("*") / TASK_ROWS.read(counts.sparkSession))
    totals = counts.groupBy(key).agg(
        F.sum("visits").alias("visits"), num_shards.alias("shards")
    )
    shards = totals.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
    return number_rows(shards, [], [key, "shard"], "number")


def _with_shard_id(
    df: DataFrame, shards: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Assign each row a shard id by hashing. The shards of one user or venue have consecutive ids."""
    first_shards = materialize(
        shards.filter("shard = 0").select(key, "shards", "number")
    )
    # Salt the hash with the key name. Otherwise only user and venue shards with the same index would be connected.
    shard_id = col("number") + pmod(xxhash64(lit(key), "userid", "venueid"), "shards")
    return lookup_join(df, first_shards, [key]).select(
        *df.columns, shard_id.alias(output_col)
    )


def _normalized_weighted_sum(vector_col: str, weight: str = "1") -> Column:
    """Return an aggregate expression for the L2-normalized weighted sum of a vector column."""
    sums = [f"sum({weight} * {vector_col}[{dim}])" for dim in range(TASTE_RANK)]
    norm = sqrt(expr(" + ".join(f"{total} * {total}" for total in sums)))
    return zip_with(
        expr(f"array({', '.join(sums)})"), array_repeat(norm, TASTE_RANK), _safe_divide
    )


def _safe_divide(part: Column, whole: Column) -> Column:
    return coalesce(try_divide(part, whole), lit(0.0))
