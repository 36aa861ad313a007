"""Maintenance jobs for the stored counts and the ranked table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from haunts.jobs.export import Target, publish
from haunts.jobs.updates import estimate_pair_buckets, get_stored_visitors
from haunts.operators.counts import build_ranked_repairs, build_ranked_writes
from haunts.operators.pairs import (
    PAIR_KEY,
    common_counts,
    compute_common_venue_increments,
)
from haunts.operators.serving import live_counts
from haunts.operators.skew import key_join
from haunts.operators.visits import deduplicate_visits, received_before
from haunts.sources.catalog import CHECKINS, USER_COUNT, USER_FRIEND
from haunts.sources.scratch import materialize
from haunts.sources.store import Replace, Store, Upsert


def recount(store: Store) -> None:
    """Recompute all counts from the stored check-ins, and rebuild the ranked table if it exists."""
    snapshot = store.snapshot()
    checkins = materialize(snapshot.read(CHECKINS))
    counts = snapshot.prepare(
        Replace(
            USER_FRIEND,
            common_counts(checkins),
            buckets=estimate_pair_buckets(checkins),
        )
    )
    changes = [counts]
    if snapshot.has(USER_COUNT):
        changes.append(
            Replace(
                USER_COUNT,
                counts.rows.withColumn("flag", lit(True)),
                buckets=counts.buckets,
            )
        )
    snapshot.commit(*changes)


def expire_checkins(
    visits: DataFrame, store: Store, cutoff: str, targets: Sequence[Target] = ()
) -> DataFrame:
    """Delete check-ins with no visit since the cutoff, and decrement the affected pair counts.

    Pairs are generated only for venues with expired check-ins. A pair that reaches 0 is deleted, and its ranked row
    superseded. Returns ``userid, friendid, old_count, new_count`` for pairs whose count decreased.
    """
    snapshot = store.snapshot()
    recent_checkins = deduplicate_visits(visits.filter(~received_before(cutoff)))
    stale = key_join(
        snapshot.read(CHECKINS), recent_checkins, CHECKINS.key, "left_anti"
    )
    expired = snapshot.prepare(Upsert(CHECKINS, stale.withColumn("deleted", lit(True))))
    # The decrements equal the increments from adding the expired check-ins back to the remaining ones.
    decrements = compute_common_venue_increments(
        expired.rows, get_stored_visitors(snapshot.after(expired), expired.rows)
    )
    stored = snapshot.look_up(decrements, USER_FRIEND, "inner").withColumnRenamed(
        "stored_common_count", "old_count"
    )
    new_count = greatest(col("old_count") - col("raises"), lit(0))
    decremented = stored.withColumns(
        {"common_count": new_count, "deleted": new_count == 0}
    )
    counts = snapshot.prepare(
        Upsert(USER_FRIEND, decremented, regroup=False), "old_count"
    )
    updated_pairs = counts.rows.select(
        *PAIR_KEY, "old_count", col("common_count").alias("new_count")
    )
    writes = build_ranked_writes(updated_pairs).filter("common_count != 0")
    ranked_changes = [
        Upsert(USER_COUNT, writes, buckets=counts.buckets)
    ] * snapshot.has(USER_COUNT)
    snapshot.commit(expired, counts, *ranked_changes)
    publish(store, targets)
    return updated_pairs


def compact_ranked(store: Store) -> None:
    """Rewrite the ranked table in serving order, with one live row per pair and no superseded ones."""
    snapshot = store.snapshot()
    snapshot.commit(
        Replace(
            USER_COUNT,
            live_counts(snapshot.read(USER_COUNT)).withColumn("flag", lit(True)),
        )
    )


def repair_ranked(store: Store) -> DataFrame:
    """Reconcile the ranked table's live rows with the pair counts. Returns the rows that were written."""
    snapshot = store.snapshot()
    repairs = materialize(
        build_ranked_repairs(snapshot.read(USER_FRIEND), snapshot.read(USER_COUNT))
    )
    snapshot.commit(Upsert(USER_COUNT, repairs))
    return repairs
