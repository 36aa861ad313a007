"""Small helpers for building inputs and reading results."""

import itertools
import json
import threading
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haunts.sources.catalog import CHECKINS, USER_COUNT, USER_FRIEND
from haunts.sources.store import Attach
from haunts.sources.topics import MESSAGE_SCHEMA, MessageLog

START = datetime(2024, 8, 1, 16)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def session_with(spark, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def arrow_table(records, schema):
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record, strict=True)) for record in records],
        arrow_schema,
    )


def make_df(spark, records, schema):
    return spark.createDataFrame(arrow_table(records, schema))


def write_file(path, records, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(arrow_table(records, schema), temp_path)
    return str(temp_path.rename(path))


def rows(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def files_of(store, table):
    """Return the rows of each of a table's Parquet files, in storage order."""
    part_dirs = [
        Path(part.removeprefix("file:")) for part in store.snapshot().parts_of(table)
    ]
    paths = [
        path for part_dir in part_dirs for path in sorted(part_dir.rglob("*.parquet"))
    ]
    file_tables = [pq.read_table(path, columns=table.columns) for path in paths]
    return [
        [tuple(row.values()) for row in file_table.to_pylist()]
        for file_table in file_tables
    ]


def stored_counts(store):
    counts = store.read(USER_FRIEND).collect()
    counts_by_pair = {(user, friend): count for user, friend, count in counts}
    assert len(counts_by_pair) == len(counts)
    return counts_by_pair


def live_rows(store):
    return rows(
        store.read(USER_COUNT).filter("flag"), "userid", "friendid", "common_count"
    )


def as_rows(counts):
    return Counter((*pair, count) for pair, count in counts.items())


def seed_store(store, folder, checkins=(), counts=None):
    """Seed a store with check-ins and pair counts, plus one live ranked row per non-null count."""
    counts = counts or {}
    records_by_table = {
        CHECKINS: checkins,
        USER_FRIEND: as_rows(counts),
        USER_COUNT: [
            (user, count, friend, True)
            for (user, friend), count in counts.items()
            if count is not None
        ],
    }
    paths_by_table = {
        table: write_file(folder / table.name, records, table.schema)
        for table, records in records_by_table.items()
    }
    store.snapshot().commit(
        *[Attach(table, [path]) for table, path in paths_by_table.items()]
    )


def checkin_message(userid, venueid, **overrides):
    """Build a JSON check-in message in the producer format."""
    defaults = {
        "partitionkey": "1",
        "userid": userid,
        "venueid": venueid,
        "created_at": str(START),
        "rating": 3,
    }
    return json.dumps(defaults | overrides)


class FakeMessageLog:
    """An appendable message log for tests. Messages arrive one second apart unless ``seconds`` is given."""

    def __init__(self, folder):
        self.folder = folder
        self.log = MessageLog(str(folder))
        self.sent = 0
        folder.mkdir()

    def send(self, payloads, seconds=None, topic="live", partition=0):
        offsets = range(self.sent, self.sent + len(payloads))
        arrival_times = [
            START + timedelta(seconds=second) for second in seconds or offsets
        ]
        messages = [
            (topic, partition, offset, timestamp, None, payload)
            for offset, timestamp, payload in zip(offsets, arrival_times, payloads)
        ]
        write_file(self.folder / f"{self.sent:06d}.parquet", messages, MESSAGE_SCHEMA)
        self.sent += len(payloads)


@contextmanager
def outage_at(owner, method, call=1):
    """Inject a crash just before the nth call to a method and assert that the block raises it. Other threads are unaffected."""
    original = getattr(owner, method)
    thread = threading.current_thread()
    call_counter = itertools.count(1)

    def failing_method(*args, **kwargs):
        if threading.current_thread() is thread and next(call_counter) >= call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, failing_method)
        yield
