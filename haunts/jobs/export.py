"""Incrementally export the serving tables to external targets.

The store tracks the last exported version per target and table. Each export sends the diff from that version,
so a paused target catches up even if superseded rows have since been dropped, and retries are idempotent.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from haunts.jobs.layout import compact_small_parts
from haunts.sources.catalog import CHECKINS, USER_COUNT, USER_FRIEND
from haunts.sources.parts import Table
from haunts.sources.store import Snapshot, Store, Upsert

SERVING_TABLES = (CHECKINS, USER_FRIEND, USER_COUNT)

# Maps store column names to their names in the serving databases.
SERVING_COLUMN_NAMES = {"common_count": "count"}

# Values that mark a row as deleted in targets that don't support deletes.
_SOFT_DELETE_VALUES = {
    USER_COUNT.name: {"flag": False},
    USER_FRIEND.name: {"common_count": 0},
}

_BOOKMARK_PREFIX = "export."


class Target(Protocol):
    @property
    def identity(self) -> object:
        """A JSON-serializable value that uniquely identifies this target."""

    def send(self, spark: SparkSession, changes: Mapping[Table, DataFrame]) -> None:
        """Upsert each table's rows, and delete those where ``deleted`` is true."""


def open_target(address: str) -> Target:
    """Create a target from ``sink:<format>?<option>=<value>&...`` (a Spark data source) or a folder path."""
    if not address.startswith("sink:"):
        return FolderTarget(address)
    sink_format, _, options = address.removeprefix("sink:").partition("?")
    return SinkTarget(sink_format, dict(parse_qsl(options)))


@dataclass(frozen=True)
class FolderTarget:
    """A separate store whose tables are updated in one atomic commit."""

    path: str
    names: Mapping[str, str] = field(default_factory=SERVING_COLUMN_NAMES.copy)

    @property
    def identity(self) -> object:
        return str(self.path)

    def send(self, spark: SparkSession, changes: Mapping[Table, DataFrame]) -> None:
        upserts = [
            Upsert(table.renamed(self.names), df.withColumnsRenamed(self.names))
            for table, df in changes.items()
        ]
        compact_small_parts(Store(spark, self.path).update(lambda _: upserts))

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        return Store(spark, self.path).read(table.renamed(self.names))


@dataclass(frozen=True)
class SinkTarget:
    """A Spark data source that upserts by key, such as Cassandra. ``{table}`` in an option expands to the table name.

    These sinks don't support deletes. Deleted ranked rows are written as superseded and deleted pairs with a count
    of 0; deleted check-ins remain in the sink.
    """

    sink_format: str
    options: Mapping[str, str]
    names: Mapping[str, str] = field(default_factory=SERVING_COLUMN_NAMES.copy)

    @property
    def identity(self) -> object:
        return [self.sink_format, sorted(self.options.items())]

    def send(self, spark: SparkSession, changes: Mapping[Table, DataFrame]) -> None:
        if len(changes) > 1 and not any(
            "{table}" in value for value in self.options.values()
        ):
            raise ValueError(
                "a sink for several tables needs {table} in one of its options"
            )
        for table, df in changes.items():
            is_deleted, soft_delete_values = col("deleted"), _SOFT_DELETE_VALUES.get(
                table.name, {}
            )
            soft_delete_cols = {
                name: when(is_deleted, value).otherwise(col(name))
                for name, value in soft_delete_values.items()
            }
            df = (
                df.withColumns(soft_delete_cols)
                if soft_delete_values
                else df.filter(~is_deleted)
            )
            options = {
                name: value.replace("{table}", table.name)
                for name, value in self.options.items()
            }
            writer = df.select(*table.columns).withColumnsRenamed(self.names).write
            writer.format(self.sink_format).options(**options).mode("append").save()


def publish(
    store: Store, targets: Sequence[Target], tables: Sequence[Table] = SERVING_TABLES
) -> None:
    """Send each target the changes to the serving tables since its last export."""
    for target in targets:
        snapshot = store.snapshot()
        digest = hashlib.sha256(json.dumps(target.identity).encode()).hexdigest()[:16]
        bookmarks = {
            table: f"{_BOOKMARK_PREFIX}{digest}.{table.name}" for table in tables
        }
        exported_versions = {
            table: snapshot.bookmarks.get(name, 0) for table, name in bookmarks.items()
        }
        if changed_tables := [
            table
            for table in tables
            if snapshot.last_change(table) > exported_versions[table]
        ]:
            changes = {
                table: snapshot.changes_since(
                    store.snapshot(exported_versions[table]), table
                )
                for table in changed_tables
            }
            target.send(store.spark, changes)
            # If a concurrent job exported a later version, this rewinds the bookmark so that version is sent again.
            store.update(
                lambda _: [],
                {bookmarks[table]: snapshot.version for table in changed_tables},
            )


def exported_snapshots(store: Store) -> list[Snapshot]:
    """Return the snapshots last exported to the targets. Their parts are needed to compute the next diffs."""
    versions = {
        version
        for name, version in store.snapshot().bookmarks.items()
        if name.startswith(_BOOKMARK_PREFIX)
    }
    return [store.snapshot(version) for version in versions]
