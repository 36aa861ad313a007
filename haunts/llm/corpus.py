"""Row keys for a corpus, and helpers that join results back to it while shuffling as little text as possible."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

from haunts.sources.scratch import materialize

# Composite join key, equal for rows with the same id and text. Neither column is ever null.
ROW_KEY = ["id_key", "text_key"]
ROW_KEY_SCHEMA = "id_key bigint, text_key int"

# Maximum number of ids to broadcast for filtering documents during the scan. Above it, the documents are shuffled.
BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns. Null ids fall back to a hash of the text, so they don't form one hot key."""
    return [_id_key().alias("id_key"), F.hash(sanitized_text()).alias("text_key")]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside an array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory, and clean up its shuffle files as soon as the write completes."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP, "false")
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def split_by_ids(docs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into the rows whose ``id_key`` is in ``listed`` and the unmatched rows."""
    return _split_by_membership(docs, listed, _can_broadcast_ids(listed))


def join_texts(docs: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Join ``text`` onto ``keyed_df``, which has one row per ``ROW_KEY``. Duplicates in ``docs`` are preserved."""
    return (
        _prefilter_docs(docs, keyed_df)
        .select(*row_key(), sanitized_text().alias("text"))
        .join(keyed_df, ROW_KEY)
    )


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text, label`` for the documents that have a label in ``labels(doc_id, label)``."""
    doc_labels = aggregate_labels(labels)
    doc_labels = (
        F.broadcast(doc_labels) if _can_broadcast_ids(doc_labels) else doc_labels
    )
    return (
        docs.select(row_key()[0], sanitized_text().alias("text"))
        .join(doc_labels, "id_key")
        .drop("id_key")
    )


def aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return ``id_key, label``, dropping nulls and averaging conflicting labels for the same document."""
    valid_labels = labels.select(
        col("doc_id").cast("bigint").alias("id_key"), col("label").cast("double")
    ).dropna()
    return valid_labels.groupBy("id_key").agg(avg("label").alias("label"))


def attach(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[..., dict[str, Column]],
    listed: DataFrame | None = None,
) -> DataFrame:
    """Add columns to ``docs`` by left joining ``results``, which has at most one row per ``ROW_KEY``.

    ``derive_columns`` receives the non-key columns of ``results`` as keyword arguments (null for unmatched rows) and
    returns the columns to add. The result ids are read separately, so pass them as ``listed`` if ``results`` is
    expensive to compute.
    """
    listed = results if listed is None else listed
    aliases = {name: _temp_column_name() for name in results.columns}
    join_condition = [
        key == col(aliases[name]) for key, name in zip(row_key(), ROW_KEY)
    ]
    renamed = results.withColumnsRenamed(aliases)
    if _can_broadcast_ids(listed):
        matched, unmatched = _split_by_membership(docs, listed, broadcast=True)
        joined = matched.join(renamed, join_condition, "left").union(
            unmatched.select("*", *[lit(None)] * len(aliases))
        )
    else:
        joined = docs.join(renamed, join_condition, "left")
    result_columns = {
        name: col(alias) for name, alias in aliases.items() if name not in ROW_KEY
    }
    return joined.withColumns(derive_columns(**result_columns)).drop(*aliases.values())


def _id_key() -> Column:
    return coalesce(col("doc_id").cast("bigint"), xxhash64(sanitized_text()))


def _temp_column_name() -> str:
    return f"found_{uuid.uuid4().int}"


def _can_broadcast_ids(listed: DataFrame) -> bool:
    return listed.count() <= BROADCAST_IDS


def _prefilter_docs(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids in ``listed`` if they can be broadcast. Otherwise keep all rows to avoid a shuffle."""
    return (
        _split_by_membership(docs, listed, broadcast=True)[0]
        if _can_broadcast_ids(listed)
        else docs
    )


def _split_by_membership(
    docs: DataFrame, listed: DataFrame, broadcast: bool
) -> tuple[DataFrame, DataFrame]:
    id_col = _temp_column_name()
    ids = listed.select(col("id_key").alias(id_col))
    ids = F.broadcast(ids) if broadcast else ids
    join_condition = _id_key() == col(id_col)
    return docs.join(ids, join_condition, "left_semi"), docs.join(
        ids, join_condition, "left_anti"
    )
