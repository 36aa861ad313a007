"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from haunts.sources.files import HadoopFileSystem

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="haunts-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty checkpoint subdirectory, deleted when the current ``scratch_scope`` or the application exits."""
    parent = get_checkpoint_dir(spark)
    return HadoopFileSystem(spark, parent).make_temporary_folder(
        parent, f"haunts-{label}", _scope.get()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this scope on exit, so long-running jobs don't accumulate them."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, so they are computed only once.

    Unlike caching, this truncates the lineage and survives executor loss. It also
    gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result together with the value of the ``measure`` aggregate."""
    materialized = materialize(rows)
    return materialized, materialized.agg(measure).first()[0]
