"""Test long-running streams with concurrent jobs, large stores and downstream sinks."""

import random
import uuid
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from haunts.jobs.export import publish
from haunts.jobs.maintain import compact_ranked
from haunts.sources.parts import Table
from haunts.sources.tables import SCHEMAS, stream_files
from haunts.sources.topics import from_kafka_records, to_kafka_records
from haunts.streaming import service
from tests import brute
from tests.support import (
    START,
    checkin_message,
    seed_store,
    rows,
    write_file,
)


@dataclass
class NonIdempotentTopics:
    """Fake broker that appends every published batch without deduplicating retries."""

    path: str
    meanwhile: object = list
    has_offsets = True

    def publish(self, messages, topic, batch):
        to_kafka_records(messages, topic).write.parquet(f"{self.path}/{uuid.uuid4()}")
        self.meanwhile()

    def records(self, spark):
        return spark.read.parquet(f"{self.path}/*")

    def stream(self, spark, topics=None):
        records = spark.readStream.schema(self.records(spark).schema).parquet(
            f"{self.path}/*"
        )
        return from_kafka_records(
            records.selectExpr(
                "*", "0 partition", "0L offset", "timestamp_seconds(0) timestamp"
            )
        )


def to_local_path(uri):
    return Path(urlparse(uri).path)


@pytest.mark.overlapping
def test_responses_reflect_exactly_prior_messages_regardless_of_delivery_order(
    store, feed, home
):
    rng = random.Random(0)
    stored_checkins = [(10, 1), (10, 2), (11, 2), (11, 3), (11, 4), (12, 5), (12, 1)]
    initial_counts = {(1, 6): 2, (1, 7): -1, (2, 2): 9, (3, 1): None}
    seed_store(store, home, stored_checkins, initial_counts)
    visits = [
        (rng.randint(1, 7), rng.randint(10, 12), rng.randint(0, 50)) for _ in range(30)
    ]
    requests = [
        (request_id, rng.choice([*range(1, 9), None]), rng.randint(0, 70))
        for request_id in range(30)
    ]
    for batch in range(3):
        batch_visits = visits[batch::3]
        feed.send(
            [checkin_message(user, venue) for user, venue, _ in batch_visits],
            [visit_time for *_, visit_time in batch_visits],
        )
        lookup_rows = [
            (
                request_id,
                START + timedelta(seconds=request_time),
                "friends",
                user,
                None,
                None,
            )
            for request_id, user, request_time in requests
        ]
        write_file(
            home / "lookups" / f"{batch}.parquet",
            lookup_rows[batch::3],
            SCHEMAS["lookups"],
        )
        lookups = stream_files(
            store.spark, str(home / "lookups"), "parquet", SCHEMAS["lookups"]
        )
        service.serve_friends(feed.log, None, lookups, store, interval=None)

    def expected_response(user, cutoff):
        pair_events = [
            (visitor, friend, visit_time)
            for visitor, venue, visit_time in visits
            for stored_venue, friend in stored_checkins
            if stored_venue == venue
        ]
        counts = brute.raised(
            initial_counts,
            [
                (visitor, 1, friend)
                for visitor, friend, visit_time in pair_events
                if visitor != friend and visit_time < cutoff
            ],
        )
        ranking = sorted(
            (-count, friend)
            for (visitor, friend), count in counts.items()
            if visitor == user != friend and (count or 0) > 0
        )
        return [(friend, -negated_count) for negated_count, friend in ranking[:3]]

    responses = store.read(service.RESPONSES).collect()
    actual = sorted(
        (row.request_id, list(zip(row.friendids or [], row.common_counts or [])))
        for row in responses
    )
    assert actual == [
        (request_id, expected_response(user, request_time - request_time % 10))
        for request_id, user, request_time in requests
    ]
