"""File maintenance for the store. Compaction never changes a table's rows, and can run alongside other writers."""

from contextlib import suppress
from itertools import takewhile

from haunts.session import BUCKET_BYTES
from haunts.sources.files import HadoopFileSystem
from haunts.sources.parts import Table, bucket_count
from haunts.sources.store import (
    ConcurrentCommitError,
    Compaction,
    Replace,
    Snapshot,
    Store,
)

# Between micro-batches, a stream compacts a table's newest parts if more than this many are small.
SMALL_PARTS = 8


def merge_parts(store: Store) -> None:
    """Compact each multi-part table into a single sorted part, bucketed according to its size."""
    for table in store.snapshot().all_tables():
        snapshot = store.snapshot()
        if len(snapshot.parts_of(table)) > 1 or _needs_bucketing(snapshot, table):
            _compact_parts(snapshot, table, snapshot.parts_of(table))


def compact_small_parts(snapshot: Snapshot) -> None:
    """Compact the parts from recent batches. This rewrites only a few buckets of data, regardless of store size."""
    for table in snapshot.all_tables():
        if len(parts := snapshot.parts_of(table)) > SMALL_PARTS:
            small_parts = list(
                takewhile(lambda part: _is_small(snapshot.store, part), reversed(parts))
            )
            if len(small_parts) > SMALL_PARTS:
                with suppress(ConcurrentCommitError):
                    _compact_parts(snapshot, table, small_parts[::-1])


def bucket_attached_tables(store: Store) -> None:
    """Copy large attached tables into buckets once, to avoid a full scan in every micro-batch."""
    snapshot = store.snapshot()
    for table in snapshot.all_tables():
        if _needs_bucketing(snapshot, table):
            with suppress(ConcurrentCommitError):
                _compact_parts(snapshot, table, snapshot.parts_of(table))


def find_unreferenced_parts(store: Store, *kept: Snapshot) -> list[str]:
    """Return part folders not referenced by the latest or ``kept`` snapshots. Call only while no job is running."""
    latest = store.snapshot()
    referenced = {
        part
        for snapshot in (latest, *kept)
        for table in snapshot.all_tables()
        for part in snapshot.parts_of(table)
    }
    folders = (f"{store.root}/{name}" for name in latest.tables)
    all_parts = (
        f"{folder}/{name}" for folder in folders for name in store.files.names(folder)
    )
    return [part for part in all_parts if part not in referenced]


def _is_small(store: Store, part: str) -> bool:
    return bucket_count(part) == 1 and HadoopFileSystem(store.spark, part).size(
        part
    ) <= BUCKET_BYTES.read(store.spark)


def _needs_bucketing(snapshot: Snapshot, table: Table) -> bool:
    attached = [
        part
        for part in snapshot.parts_of(table)
        if not part.startswith(f"{snapshot.store.root}/")
    ]
    return bool(table.key) and not all(
        _is_small(snapshot.store, part) for part in attached
    )


def _compact_parts(snapshot: Snapshot, table: Table, parts: list[str]) -> None:
    if parts == snapshot.parts_of(table):
        df = snapshot.read(table)
    else:
        df = table.last_rows([table.scan(snapshot.store.spark, part) for part in parts])
    snapshot.commit(
        Compaction(table, snapshot.prepare(Replace(table, df)).parts, parts)
    )
