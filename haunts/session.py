"""Library settings and Spark session setup for the CLI and tests."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let adaptive query execution (AQE) choose join strategies and split skewed partitions from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Micro-batches and graph iterations repeat the same plans, so cache and reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Skip call-site capture and verbose plan descriptions to speed up planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


class Setting(NamedTuple):
    """An integer Spark configuration option. Settings affect how work is partitioned, never the results."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Target output rows per task for a single join key. Skewed keys above this are split across tasks.
TASK_ROWS = Setting("spark.haunts.taskRows", 1_000_000)

# Minimum fraction of TASK_ROWS that justifies the overhead of a separate task.
MIN_TASK_LOAD = 0.01

# Target rows per task for an in-memory sort or hash table.
IN_MEMORY_ROWS = Setting("spark.haunts.heldRows", 2_000_000)

# A group is treated as a hot key if its size exceeds this threshold times the number of
# group combinations it generates per member.
HOT_GROUP_THRESHOLD = Setting("spark.haunts.crowdSize", 64)

# Target maximum bucket size in bytes for store tables. A point lookup reads one bucket from each part.
BUCKET_BYTES = Setting("spark.haunts.bucketBytes", 32 * 2**20)

_STARTUP_LOCK = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster resources come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def starting_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. Streaming queries started in this context retain the overrides."""
    with _STARTUP_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shuffle_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return the partition count for a stage that AQE can't size, capped at ``spark.sql.shuffle.partitions``.

    Small workloads are spread across the cores. The count exceeds the number of cores only when needed to meet
    the ``TASK_ROWS`` target.
    """
    cores = spark.sparkContext.defaultParallelism
    required_tasks = row_count / TASK_ROWS.read(spark)
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or cores)
    return min(
        max_partitions,
        math.ceil(max(1, required_tasks, min(cores, required_tasks / MIN_TASK_LOAD))),
    )


def in_memory_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return the partition count for an in-memory stage, which may exceed ``spark.sql.shuffle.partitions``."""
    return max(
        shuffle_partition_count(spark, row_count),
        math.ceil(row_count / IN_MEMORY_ROWS.read(spark)),
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently within the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
