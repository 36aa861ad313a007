"""Store updates shared by batch and streaming jobs. The caller is responsible for committing them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, substring_index, zeroifnull

from haunts.operators.counts import changed_counts, build_ranked_writes
from haunts.operators.messages import filter_rejected
from haunts.operators.pairs import (
    PAIR_KEY,
    compute_common_venue_increments,
    compute_visit_increments,
)
from haunts.operators.visits import deduplicate_visits
from haunts.sources.catalog import (
    CHECKINS,
    QUARANTINED_MESSAGES,
    USER_COUNT,
    USER_FRIEND,
)
from haunts.sources.parts import PAIR_BYTES, Table, bucket_count_for_size
from haunts.sources.scratch import materialize
from haunts.sources.store import Change, StagedWrite, Snapshot, Upsert


class CountUpdate(NamedTuple):
    """The affected pairs as ``userid, friendid, old_count, raises, new_count``, and the changes that persist them."""

    raised: DataFrame
    changes: list[Change]


def quarantine(job: str, decoded: DataFrame) -> Upsert:
    """Build an upsert that quarantines decoded messages with a rejection reason."""
    return Upsert(
        QUARANTINED_MESSAGES, filter_rejected(decoded).withColumn("job", lit(job))
    )


def estimate_pair_buckets(checkins: DataFrame) -> int:
    """Estimate the number of buckets needed for all user pairs that share a venue in ``checkins``."""
    visitor_counts = checkins.groupBy("venueid").count()
    max_pairs = visitor_counts.selectExpr(
        "coalesce(sum(double(count) * (count - 1)), 0)"
    ).first()[0]
    return bucket_count_for_size(checkins.sparkSession, max_pairs * PAIR_BYTES)


def insert_missing_members(
    snapshot: Snapshot, table: Table, members: DataFrame
) -> StagedWrite:
    """Stage an insert of the ``members`` not already in the table. ``members`` must be distinct."""
    return snapshot.prepare(
        Upsert(table, snapshot.look_up(members, table, "left_anti"), regroup=False)
    )


def deduplicate_events(
    snapshot: Snapshot, events: DataFrame, job: str
) -> tuple[DataFrame, list[Change]]:
    """Drop pair events whose ``origin`` the job has seen. Returns the rest and the changes that mark them as seen."""
    if "origin" not in events.columns:
        return events, []
    seen_table = Table(
        f"seen_{job}",
        "batch string, origin string, friendid bigint",
        key=("batch", "origin", "friendid"),
    )
    keyed_events = events.dropna(subset="origin").withColumn(
        "batch", substring_index("origin", "/", 1)
    )
    new_events = materialize(
        snapshot.look_up(
            keyed_events.dropDuplicates(list(seen_table.key)), seen_table, "left_anti"
        )
    )
    return new_events.select(*events.columns).union(events.filter("origin IS NULL")), [
        Upsert(seen_table, new_events)
    ]


def increment_counts(snapshot: Snapshot, increments: DataFrame) -> CountUpdate:
    """Add ``increments``, one row per ordered pair, to the stored counts. Missing or null counts are treated as 0.

    If the store already has counts but no ranked table, none is created.
    """
    stored = snapshot.look_up(increments, USER_FRIEND).withColumnRenamed(
        "stored_common_count", "old_count"
    )
    incremented = stored.withColumn(
        "common_count", zeroifnull("old_count") + col("raises")
    )
    counts = snapshot.prepare(
        Upsert(USER_FRIEND, incremented, regroup=False), "old_count", "raises"
    )
    updated_pairs = counts.rows.select(
        *PAIR_KEY, "old_count", "raises", col("common_count").alias("new_count")
    )
    if snapshot.has(USER_FRIEND) and not snapshot.has(USER_COUNT):
        return CountUpdate(updated_pairs, [counts])
    return CountUpdate(
        updated_pairs,
        [
            counts,
            Upsert(
                USER_COUNT,
                build_ranked_writes(updated_pairs),
                regroup=False,
                buckets=counts.buckets,
            ),
        ],
    )


def diff_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return ``userid, friendid, old_count, raises, new_count`` for pairs whose count differs between snapshots."""
    upserted = (
        after.changes_since(before, USER_FRIEND)
        .filter("NOT deleted")
        .select(*USER_FRIEND.columns)
    )
    return changed_counts(upserted, before.read(USER_FRIEND))


def add_visits(snapshot: Snapshot, visits: DataFrame) -> CountUpdate:
    """Increment the count between each visit's user and every other stored visitor of its venue, including repeats."""
    visit_counts = visits.groupBy("venueid", "userid").agg(count("*").alias("visits"))
    return increment_counts(
        snapshot,
        compute_visit_increments(visit_counts, get_stored_visitors(snapshot, visits)),
    )


def add_checkins(snapshot: Snapshot, visits: DataFrame) -> CountUpdate:
    """Add visits to a store that counts distinct common venues.

    Only a user's first visit to a venue increments the counts, so this is idempotent.
    """
    new_checkins = insert_missing_members(
        snapshot, CHECKINS, deduplicate_visits(visits)
    )
    updated_pairs, changes = increment_counts(
        snapshot,
        compute_common_venue_increments(
            new_checkins.rows, get_stored_visitors(snapshot, new_checkins.rows)
        ),
    )
    return CountUpdate(updated_pairs, [new_checkins, *changes])


def get_stored_visitors(snapshot: Snapshot, visits: DataFrame) -> DataFrame:
    """Return the stored check-ins for the venues in ``visits``."""
    return snapshot.read(CHECKINS, matching=visits.select("venueid"))
