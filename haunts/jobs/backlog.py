"""Process the backlog of messages past a consumer group's committed offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haunts.jobs.updates import deduplicate_events, quarantine, increment_counts
from haunts.operators.counts import sum_pair_increments
from haunts.operators.messages import (
    filter_accepted,
    decode_pairs,
    clear_accepted_payloads,
)
from haunts.operators.pairs import PAIR_KEY
from haunts.operators.skew import broadcast_if_small, key_join
from haunts.sources.catalog import OFFSETS, USER_FRIEND
from haunts.sources.scratch import materialize
from haunts.sources.store import Replace, Snapshot, Store, Upsert
from haunts.sources.topics import Topics, require_offsets

PARTITION_KEY = ["topic", "partition_no"]


def committed_offsets(snapshot: Snapshot, group: str) -> DataFrame:
    """Return ``topic, partition_no, next_offset`` for a consumer group."""
    return snapshot.read(OFFSETS).filter(col("group_name") == group).drop("group_name")


def get_pending_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return messages at or after a group's offsets. Partitions without an offset are returned in full."""
    with_offsets = messages.join(broadcast_if_small(offsets), PARTITION_KEY, "left")
    return with_offsets.filter("(offset_no < next_offset) IS NOT TRUE").drop(
        "next_offset"
    )


def get_consumed_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return messages before the given offsets, the complement of ``get_pending_messages``."""
    return (
        messages.join(broadcast_if_small(offsets), PARTITION_KEY)
        .filter("offset_no < next_offset")
        .drop("next_offset")
    )


def next_offset() -> Column:
    """Return an aggregate expression for the offset after a partition's last message."""
    return (F.max("offset_no") + 1).alias("next_offset")


def advance_offsets(snapshot: Snapshot, group: str, end_offsets: DataFrame) -> Upsert:
    """Build an upsert that advances the group to each partition's ``next_offset``. Offsets never decrease."""
    all_offsets = (
        end_offsets.select(*PARTITION_KEY, "next_offset")
        .dropna()
        .unionByName(committed_offsets(snapshot, group))
    )
    max_offsets = all_offsets.groupBy(*PARTITION_KEY).agg(
        F.max("next_offset").alias("next_offset")
    )
    return Upsert(OFFSETS, max_offsets.withColumn("group_name", lit(group)))


def fold_pairs(
    source: Topics, topics: str | None, group: str, store: Store
) -> DataFrame:
    """Merge pending pair messages into a full rewrite of the counts, committed atomically with the offsets.

    Returns the affected pairs with their old and new counts.
    """
    require_offsets(source)
    snapshot = store.snapshot()
    backlog = get_pending_messages(
        source.read(store.spark, topics), committed_offsets(snapshot, group)
    )
    messages = materialize(clear_accepted_payloads(decode_pairs(backlog)))
    events, dedup_changes = deduplicate_events(
        snapshot, filter_accepted(messages), group
    )
    updated_pairs, (_, *ranked_changes) = increment_counts(
        snapshot, sum_pair_increments(events)
    )
    unchanged_pairs = key_join(
        snapshot.read(USER_FRIEND), updated_pairs, PAIR_KEY, "left_anti"
    )
    snapshot.commit(
        Replace(
            USER_FRIEND,
            unchanged_pairs.union(updated_pairs.select(*PAIR_KEY, "new_count")),
        ),
        *ranked_changes,
        *dedup_changes,
        quarantine(group, messages),
        advance_offsets(
            snapshot, group, messages.groupBy(*PARTITION_KEY).agg(next_offset())
        ),
    )
    return updated_pairs
