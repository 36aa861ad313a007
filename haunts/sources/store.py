"""Keyed Parquet tables with atomic multi-table commits.

The jobs need upserts and multi-table transactions, and plain Parquet supports neither. A
versioned manifest therefore lists the parts of every table and stores the jobs' bookmarks.
A commit writes only the changed rows, followed by the next manifest, so readers never see
a partial commit and a job's progress is committed together with its data.

If two jobs modify the same keyed table concurrently, the second commit fails. Log tables allow concurrent appends.
The store requires a file system with atomic renames, such as HDFS, and never deletes a committed file.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from haunts.operators.skew import key_join, lookup_join
from haunts.session import run_concurrently
from haunts.sources.files import HadoopFileSystem
from haunts.sources.parts import Table, bucket_count
from haunts.sources.scratch import materialize


class ConcurrentCommitError(RuntimeError):
    """Another writer has changed one of the same tables since the snapshot was taken."""


@dataclass(frozen=True)
class Upsert:
    """Insert rows, replacing any with the same key. Rows that are already clustered don't need ``regroup``.

    For large writes, setting ``buckets`` avoids an extra write to determine the bucket count.
    """

    table: Table
    rows: DataFrame
    regroup: bool = True
    buckets: int = 1


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows."""

    table: Table
    rows: DataFrame
    regroup: bool = True
    buckets: int = 1


@dataclass(frozen=True)
class Attach:
    """Register existing Parquet files as the table's full contents without copying. They must not change afterwards."""

    table: Table
    parts: Sequence[str]


@dataclass(frozen=True)
class StagedWrite(Attach):
    """An upsert or overwrite whose ``rows`` have been written but not yet committed."""

    rows: DataFrame
    is_upsert: bool

    @property
    def buckets(self) -> int:
        return max(map(bucket_count, self.parts))


@dataclass(frozen=True)
class Compaction(Attach):
    """Replace the consecutive ``originals`` with equivalent parts. This causes no conflicts for other writers."""

    originals: list[str]


Change = Upsert | Replace | Attach


class Store:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, str(root))
        self.root = self.files.absolute(str(root))

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return the snapshot at ``version``, or the latest by default. Version 0 is empty."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self)
        return Snapshot(
            self,
            version,
            **json.loads(self.files.read_text(self.manifest_path(version))),
        )

    def read(self, table: Table, **key_values: object) -> DataFrame:
        """Read a table. Given values for its leading key columns, filter on them and scan only the matching buckets."""
        if not key_values:
            return self.snapshot().read(table)
        lookup_key = self.spark.range(1).select(
            *[lit(value).alias(name) for name, value in key_values.items()]
        )
        df = self.snapshot().read_buckets(table, lookup_key)
        return reduce(
            DataFrame.where,
            (col(name) == value for name, value in key_values.items()),
            df,
        )

    def update(
        self,
        build_changes: Callable[["Snapshot"], Sequence[Change]],
        bookmarks: Mapping[str, object] | None = None,
    ) -> "Snapshot":
        """Build and commit changes against the latest snapshot, rebuilding and retrying on every commit conflict."""
        while True:
            with suppress(ConcurrentCommitError):
                snapshot = self.snapshot()
                return snapshot.commit(*build_changes(snapshot), bookmarks=bookmarks)

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self.files.exists(self.manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


@dataclass(frozen=True)
class Snapshot:
    """The store at one version. ``tables`` holds each table's ``layout``, ``parts`` and last ``changed`` version."""

    store: Store
    version: int = 0
    tables: Mapping[str, dict] = field(default_factory=dict)
    bookmarks: Mapping[str, object] = field(default_factory=dict)

    def all_tables(self) -> list[Table]:
        return [Table(**entry["layout"]) for entry in self.tables.values()]

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return bool(self.parts_of(table))

    def parts_of(self, table: Table) -> list[str]:
        """Return the paths of the table's parts, oldest first."""
        return self.tables.get(table.name, {}).get("parts", [])

    def last_change(self, table: Table) -> int:
        """Return the version in which the table's data was last modified."""
        return self.tables.get(table.name, {}).get("changed", 0)

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined with ``matching``, which holds the leading key columns."""
        if matching is None:
            return self._rows(table)

        def filter_matching(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, matching.distinct(), matching.columns, "left_semi"
            ).select(*df.columns)

        return self._rows(table, self._buckets(table, matching), filter_matching)

    def read_buckets(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read the buckets containing ``keys``. Rows for other keys in those buckets are included and may be stale."""
        return self._rows(table, self._buckets(table, keys))

    def look_up(self, df: DataFrame, table: Table, how: str = "left") -> DataFrame:
        """Join ``df``, which must be unique on the table's key, with the stored values as ``stored_<column>``."""
        df = materialize(df) if self._most_buckets(table) > 1 else df
        aliases = [
            name if name in table.key else f"stored_{name}" for name in table.columns
        ]
        return key_join(df, self.read_buckets(table, df).toDF(*aliases), table.key, how)

    def changes_since(self, baseline: "Snapshot", table: Table) -> DataFrame:
        """Return the changes since ``baseline``: rows to upsert, plus rows to remove flagged as ``deleted``."""
        spark = self.store.spark
        new_parts = self.parts_of(table)
        old_parts = baseline.parts_of(table)
        if not old_parts or new_parts == old_parts:
            return (table.no_rows(spark) if old_parts else self.read(table)).withColumn(
                "deleted", lit(False)
            )
        deltas = [
            table.scan(spark, part)
            for part in new_parts + old_parts
            if (part in new_parts) != (part in old_parts)
        ]
        if set(old_parts) <= set(new_parts):
            return table.last_rows(deltas).fillna({"deleted": False})
        affected_keys = (
            reduce(DataFrame.union, deltas).select(*table.key)
            if set(old_parts) & set(new_parts)
            else None
        )
        before = baseline.read(table, affected_keys)
        after = self.read(table, affected_keys)
        tombstones = before.join(after, list(table.key), "left_anti").withColumn(
            "deleted", lit(True)
        )
        return (
            after.subtract(before)
            .withColumn("deleted", lit(False))
            .unionByName(tombstones)
        )

    def prepare(self, change: Upsert | Replace, *extra_columns: str) -> StagedWrite:
        """Stage a change's rows before the commit, so further changes can be derived without recomputing them."""
        table = change.table
        path_prefix = f"{self.store.root}/{table.name}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        part = table.write(
            change.rows, path_prefix, change.regroup, extra_columns, change.buckets
        )
        schema = StructType(
            [*table.fields, *(change.rows.schema[name] for name in extra_columns)]
        )
        staged = (
            self.store.spark.read.schema(schema).parquet(part).select(*schema.names)
        )
        return StagedWrite(table, [part], staged, isinstance(change, Upsert))

    def after(self, *changes: Attach) -> "Snapshot":
        """Return the snapshot that these staged changes would produce, without committing them."""
        tables = dict(self.tables)
        for change in changes:
            parts = self.parts_of(change.table)
            changed_version = self.version + 1
            if isinstance(change, Compaction):
                start = parts.index(change.originals[0])
                changed_version = self.last_change(change.table)
                parts = [
                    *parts[:start],
                    *change.parts,
                    *parts[start + len(change.originals) :],
                ]
            else:
                parts = [*(parts if _is_upsert(change) else []), *change.parts]
            tables[change.table.name] = {
                "layout": asdict(change.table),
                "parts": parts,
                "changed": changed_version,
            }
        return replace(self, version=self.version + 1, tables=tables)

    def commit(
        self, *changes: Change, bookmarks: Mapping[str, object] | None = None
    ) -> "Snapshot":
        """Atomically apply the changes, at most one per table, and update the bookmarks."""
        bookmarks = bookmarks or {}
        table_names = [change.table.name for change in changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(
                f"a commit takes one change per table, but got {table_names}"
            )
        writes = [
            partial(self.prepare, change)
            for change in changes
            if not isinstance(change, Attach)
        ]
        staged = [
            change for change in changes if isinstance(change, Attach)
        ] + run_concurrently(self.store.spark, *writes)
        latest = self
        while True:
            manifest = json.dumps(
                {
                    "tables": latest.after(*staged).tables,
                    "bookmarks": latest.bookmarks | bookmarks,
                }
            )
            try:
                self.store.files.create_text(
                    self.store.manifest_path(latest.version + 1), manifest
                )
                return Snapshot(self.store, latest.version + 1, **json.loads(manifest))
            except FileExistsError:
                latest = self.store.snapshot()
            conflicts = [
                change.table.name
                for change in staged
                if self._is_outdated(change, latest)
            ]
            conflicts += [
                name
                for name in bookmarks
                if latest.bookmarks.get(name) != self.bookmarks.get(name)
            ]
            if conflicts:
                raise ConcurrentCommitError(
                    f"{conflicts} in {self.store.root} changed after version {self.version}"
                )

    def _is_outdated(self, change: Attach, latest: "Snapshot") -> bool:
        if isinstance(change, Compaction):
            return not set(change.originals) <= set(latest.parts_of(change.table))
        is_log_append = _is_upsert(change) and not change.table.key
        return not is_log_append and latest.last_change(
            change.table
        ) != self.last_change(change.table)

    def _most_buckets(self, table: Table) -> int:
        return max(map(bucket_count, self.parts_of(table)), default=1)

    def _buckets(self, table: Table, keys: DataFrame) -> list[int] | None:
        """Collect the keys' bucket ids in the part with the most buckets. Its bucket count bounds the result size."""
        if (max_buckets := self._most_buckets(table)) == 1:
            return None
        return [
            row["bucket"]
            for row in keys.select(table.bucket(max_buckets)).distinct().collect()
        ]

    def _rows(
        self,
        table: Table,
        bucket_ids: list[int] | None = None,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows, applying ``row_filter`` to the given buckets of each part before merging."""
        if not self.has(table):
            return table.no_rows(self.store.spark)

        def scan_part(part: str) -> DataFrame:
            df = row_filter(table.scan(self.store.spark, part, bucket_ids))
            # Attached files of a set table may contain duplicates, which would be double-counted in every join.
            return (
                df.distinct()
                if table.is_set and not part.startswith(f"{self.store.root}/")
                else df
            )

        return table.current_rows([scan_part(part) for part in self.parts_of(table)])


def _is_upsert(change: Attach) -> bool:
    return isinstance(change, StagedWrite) and change.is_upsert
