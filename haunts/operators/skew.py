"""Skew-aware joins that stay parallel when one key holds a large share of the rows.

``lookup_join`` and ``grid_join`` count rows per key, then salt the hot keys to spread them
over many tasks. Salting only affects partitioning: the result matches a plain join.
Salts are hash-based rather than random, so task retries are deterministic.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from haunts.session import TASK_ROWS, shuffle_partition_count
from haunts.sources.files import HadoopFileSystem
from haunts.sources.scratch import materialize

# Maximum number of hot keys to broadcast. A key outside the top BROADCAST_ROWS accounts
# for less than 1 / BROADCAST_ROWS of the work and does not need salting.
BROADCAST_ROWS = 100_000

# Approximate slowdown when Spark builds a hash table on a composite key instead of a single numeric key.
COMPOSITE_KEY_COST = 8

# Approximate Parquet size of a row with a few id columns, and the fixed overhead of an empty file.
ROW_BYTES, FILE_BYTES = 10, 500

# Inputs with more files than this are sized by directory. Inputs with more directories than this count as large.
FEW_FILES = 100


def estimate_task_count(df: DataFrame) -> float:
    """Estimate how many tasks are needed to process ``df``, based on the size of its input files."""
    paths = [unquote(path) for path in df.inputFiles()]
    if len(paths) > FEW_FILES:
        paths = list({path.rpartition("/")[0] for path in paths})
    if len(paths) > FEW_FILES:
        return math.inf
    by_folder = groupby(sorted(paths), lambda path: path.rpartition("/")[0])
    total_bytes = FILE_BYTES + sum(
        sum(map(HadoopFileSystem(df.sparkSession, folder).size, files))
        for folder, files in by_folder
    )
    return total_bytes / ROW_BYTES / TASK_ROWS.read(df.sparkSession)


def is_small(df: DataFrame, cost: int = 1) -> bool:
    return estimate_task_count(df) * cost <= 1


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a row count shows it is safe; otherwise let Spark choose the join strategy."""
    return (
        broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
    )


def select_hot_keys(
    sizes: DataFrame, keys: Sequence[str], weight: Column, threshold: int
) -> DataFrame:
    """Return up to ``BROADCAST_ROWS`` rows of a per-key table with weight above ``threshold``, largest first."""
    return (
        sizes.filter(weight > threshold)
        .orderBy(weight.desc(), *keys)
        .limit(BROADCAST_ROWS)
    )


def count_rows_per_key(keys: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Count rows per key in each DataFrame, naming each count column after its keyword argument."""
    tagged = [
        df.select(*keys, lit(index).alias("_side"))
        for index, df in enumerate(dfs.values())
    ]
    counts = [
        count_if(col("_side") == index).alias(name) for index, name in enumerate(dfs)
    ]
    return reduce(DataFrame.union, tagged).groupBy(*keys).agg(*counts)


def estimate_join_size(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> float:
    """Return an upper bound on an inner join's row count, using only per-key counts."""
    return (
        count_rows_per_key(keys, _lefts=left, _rights=right)
        .selectExpr("sum(double(_lefts) * _rights)")
        .first()[0]
        or 0
    )


def key_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two tables that both have few rows per key, and therefore no hot keys.

    Millions of pairs can compress to below Spark's broadcast threshold, but are much faster to shuffle.
    """
    prefer_shuffle = (
        len(keys) > 1 and 1 / COMPOSITE_KEY_COST < estimate_task_count(table) <= 1
    )
    return df.join(
        table.hint("shuffle_hash") if prefer_shuffle else table, list(keys), how
    )


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup ``table`` with few rows per key.

    ``how`` is inner, left, left_semi or left_anti. If either side is small, Spark handles the join with a
    broadcast or adaptive skew splitting. Otherwise hot keys are salted. Finding them takes a second scan of ``df``,
    so it should be materialized or cheap to recompute.
    """
    if is_small(table, _key_cost(keys)) or is_small(df):
        return key_join(df, table, keys, how)
    rows_per_task = TASK_ROWS.read(df.sparkSession)
    sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys = select_hot_keys(sizes, keys, col("_rows"), rows_per_task)
    block_counts = hot_keys.select(
        *keys, ceil(col("_rows") / rows_per_task).alias("_blocks")
    )
    salted = _with_block_counts(df, block_counts, keys).select(
        *df.columns, _hash_salt(df, "_blocks").alias("_block")
    )
    replicated = _with_block_counts(table, block_counts, keys).select(
        *table.columns, _explode_salts("_blocks").alias("_block")
    )
    return salted.join(replicated, [*keys, "_block"], how).drop("_block")


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides.

    Each hot key is salted into a grid of left blocks by right blocks, where each cell
    is a separate join key producing about ``TASK_ROWS`` rows. The partition count is
    set explicitly because adaptive execution would size the stage by its small input rather
    than its large output. Both sides are scanned a second time to count rows per key.
    """
    rows_per_task = TASK_ROWS.read(left.sparkSession)
    sizes = count_rows_per_key(keys, _lefts=left, _rights=right)
    # A key missing from one side produces no output, but its rows on the other side still need to be distributed.
    sizes = sizes.withColumns(
        {side: greatest(col(side), lit(1.0)) for side in ("_lefts", "_rights")}
    )
    output_rows = col("_lefts") * col("_rights")
    total_rows, max_key_rows = (
        value or 0
        for value in sizes.agg(F.sum(output_rows), F.max(output_rows)).first()
    )
    num_partitions = shuffle_partition_count(left.sparkSession, total_rows)

    def count_blocks(own: str, other: str) -> Column:
        return ceil(
            col(own) * least(col(other), lit(rows_per_task**0.5)) / rows_per_task
        )

    join_keys = list(keys)
    if max_key_rows > rows_per_task:
        block_counts = select_hot_keys(sizes, keys, output_rows, rows_per_task).select(
            *keys,
            count_blocks("_lefts", "_rights").alias("_left_blocks"),
            count_blocks("_rights", "_lefts").alias("_right_blocks"),
        )
        left = _salt_and_replicate(
            left, block_counts, keys, "_left_block", "_right_block"
        )
        right = _salt_and_replicate(
            right, block_counts, keys, "_right_block", "_left_block"
        )
        join_keys += ["_left_block", "_right_block"]
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_left_block", "_right_block")


def with_group_size(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a column with the row count per key, avoiding a window that would send a hot key to a single task."""
    sizes = df.groupBy(key).agg(count("*").alias(name))
    return lookup_join(df, sizes if is_small(df) else materialize(sizes), [key])


def _key_cost(keys: Sequence[str]) -> int:
    return 1 if len(keys) == 1 else COMPOSITE_KEY_COST


def _with_block_counts(
    df: DataFrame, block_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Attach ``block_counts``, derived from ``select_hot_keys``. The join is null-safe as null can be a hot key."""
    aliases = {key: f"_split_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(
        broadcast(block_counts.withColumnsRenamed(aliases)), join_condition, "left"
    )


def _salt_and_replicate(
    df: DataFrame, block_counts: DataFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    """Salt each row into one block on its own side, and replicate it for every block on the other side."""
    salted = _with_block_counts(df, block_counts, keys).withColumn(
        own, _hash_salt(df, f"{own}s")
    )
    return salted.select(*df.columns, own, _explode_salts(f"{other}s").alias(other))


def _hash_salt(df: DataFrame, block_count_col: str) -> Column:
    return coalesce(pmod(xxhash64(*df.columns), col(block_count_col)), lit(0))


def _explode_salts(block_count_col: str) -> Column:
    return explode(sequence(lit(0), coalesce(col(block_count_col), lit(1)) - 1))
