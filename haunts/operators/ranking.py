"""Rank rows within groups, including skewed groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, length, lit, sequence

from haunts.operators.skew import grid_join
from haunts.sources.scratch import materialize

# Default number of suggestions per user.
TOP_K = 3


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle as well, so a hot group sends at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def top_k_friends(pairs: DataFrame, score_col: str, k: int = TOP_K) -> DataFrame:
    """Return each user's ``k`` highest-scoring ``pairs`` with their ``friend_rank``. Ties go to the smaller id."""
    extra_cols = [name for name in pairs.columns if name not in ("userid", "friendid")]
    ranked = top_k(pairs, ["userid"], [desc(score_col), "friendid"], k, "friend_rank")
    return ranked.select("userid", "friend_rank", "friendid", *extra_cols)


def range_partition_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort the rows, which spreads skewed groups across tasks.

    Add the partition id as ``_slice``, and an id that is consecutive within each partition as ``_place``.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        ordered.selectExpr(
            "*", "spark_partition_id() _slice", "monotonically_increasing_id() _place"
        )
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number all rows of each group from 1. ``order_by`` must have no ties and ``keys`` no nulls.

    Rows are numbered within their range partition, and only the partition row counts are summed per group.
    """
    partitioned = range_partition_rows(df, *keys, *order_by)
    stats = partitioned.groupBy(*keys, "_slice").agg(
        F.max("_place").alias("_last"), count("*").alias("_length")
    )
    running_count = F.sum("_length").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = stats.select(
        *keys, "_slice", (running_count - col("_last")).alias("_shift")
    )
    return partitioned.join(offsets, [*keys, "_slice"]).select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def join_top_n(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit_col: str,
) -> DataFrame:
    """Join each ``left`` row to its first N matches in ``right``, where N is the left row's ``limit_col``.

    Row numbers are bucketed into tiers that double in size, and a left row joins only the tiers
    within its limit. The join cost scales with the limits rather than the group sizes in ``right``.
    """

    def compute_tier(position_col: str) -> Column:
        return length(F.bin(position_col))

    numbered = number_rows(right, keys, [order_by], "_position").withColumn(
        "_tier", compute_tier("_position")
    )
    exploded = left.withColumn(
        "_tier", explode(sequence(lit(1), compute_tier(limit_col)))
    )
    joined = grid_join(exploded, numbered, [*keys, "_tier"])
    return joined.filter(col("_position") <= col(limit_col)).drop("_tier", "_position")
