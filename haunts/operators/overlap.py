"""Compute exact overlaps between group members without enumerating every pair in a large group.

Typically users are the members and venues the groups, but the method also applies with
the roles reversed, or to the neighbours of a graph node. It relies on three concepts:

hot groups (``crowds``)
    Each member's few largest groups, provided they exceed a size threshold.
enumerated pair (``listed_pairs``)
    Two members are paired through a group unless it is hot for both. Their overlap
    is the total over these groups plus the hot groups they have in common. The
    largest group generates no pairs, since it is hot for all its members.
bucket (``circle``)
    All members whose hot groups include a given set of groups. Two members who overlap
    but are not an enumerated pair share only hot groups, and therefore a bucket. Members
    are interchangeable within a bucket, so a ranking needs only its first few members
    and a count needs only its size.

The choice of hot groups affects only the cost, never the result. No group is treated
as hot while the pair count is only a small multiple of the membership count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from haunts.functions.arrays import option_combinations
from haunts.functions.tally import PairCounts, intersect_lists
from haunts.operators.ranking import join_top_n, top_k
from haunts.operators.rosters import Rosters
from haunts.operators.skew import lookup_join
from haunts.session import HOT_GROUP_THRESHOLD
from haunts.sources.scratch import materialize

# A member with this many hot groups is in 1,023 buckets. Their remaining groups are enumerated like small ones.
MAX_HOT_GROUPS = 10


@dataclass(frozen=True)
class Scoring:
    """A shared group's contribution to a pair's score, based on the ``value`` of both memberships.

    ``classes`` returns the classes that a value belongs to. ``worth`` must return a fixed
    integer per group if the two values share a class, and 0 otherwise.
    """

    worth: Callable[[np.ndarray, np.ndarray], np.ndarray]
    classes: Callable[[Column], list[Column]] = lambda value: [lit(0)]


@dataclass(frozen=True)
class PairStats:
    """Each pair's ``shared`` group count, shared hot group count (``crowds``) and ``score``. All 0 for self-pairs."""

    pairs: PairCounts
    shared: np.ndarray
    crowds: np.ndarray
    score: np.ndarray


class Overlaps:
    """Pairwise overlaps in ``memberships``, which holds distinct rows of the integers ``member`` and ``group``.

    ``scoring`` requires a ``value`` column. Without ``scoring``, the score is the number of
    shared groups. ``traits`` names additional columns that hold member attributes.
    """

    def __init__(
        self,
        memberships: DataFrame,
        scoring: Scoring | None = None,
        traits: Sequence[str] = (),
        max_crowds: int | Column = MAX_HOT_GROUPS,
    ):
        self._scoring = scoring
        self._traits = list(traits)
        memberships = memberships.select(
            "group", "member", *traits, *(["value"] if scoring else [])
        )
        self._rosters = Rosters(memberships)
        self._crowds = self._choose_crowds(memberships, max_crowds)
        if self.has_crowds:
            flagged = lookup_join(
                memberships, self._crowds.drop(*traits), ["member"], "left"
            )
            flagged = materialize(
                flagged.withColumn(
                    "bystander", expr("array_contains(crowds, group) IS TRUE")
                )
            )
            self._rosters = Rosters.with_bystanders(
                flagged.withColumn("counts", lit(1).cast("tinyint"))
            )

    @property
    def has_crowds(self) -> bool:
        """Whether hot group handling is active. If not, there are no buckets and all pairs are enumerated."""
        return self._crowds is not None

    def listed_pairs(
        self,
        summarize: Callable[[PairStats], Sequence[np.ndarray]],
        schema: str,
        bucket_pairs: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``summarize`` to the enumerated pairs, in both directions, and to any ``bucket_pairs``.

        Pairs that share more than ``max_crowds`` groups are always enumerated.
        """
        score_fn = self._scoring and self._scoring.worth
        has_hot_groups = self.has_crowds
        if bucket_pairs is not None:
            # These rows have zero weight. They only ensure that the pair's shared hot groups are counted.
            zero_cols = [
                "counts",
                "other_counts",
                *(["value", "other_value"] if score_fn else []),
            ]
            bucket_pairs = bucket_pairs.drop("circle").withColumns(
                dict.fromkeys(zero_cols, lit(0).cast("tinyint"))
            )
        return self._rosters.tally(
            lambda pairs: summarize(
                _compute_pair_stats(pairs, score_fn, has_hot_groups)
            ),
            schema,
            bucket_pairs,
        )

    def circles(self) -> DataFrame:
        """Return ``member, crowds, circle`` per member and bucket. Without scoring, ``circle`` lists the group ids."""

        def build_options(group: Column, index: Column) -> Column:
            if self._scoring is None:
                return array(array(group))
            return array(
                *[
                    array(group, label)
                    for label in self._scoring.classes(get("crowd_values", index))
                ]
            )

        return self._crowds.withColumn(
            "circle", explode(option_combinations(transform("crowds", build_options)))
        )

    def best(
        self,
        k: int,
        metric_fn: Callable[[PairStats], np.ndarray] = lambda stats: stats.score,
    ) -> DataFrame:
        """Return ``member, other, rank, shared, score, merit`` for each member's top ``k`` pairs by ``metric_fn``.

        Only pairs with a positive metric (``merit``) are kept, and ties go to the smaller id. A custom metric
        must increase with the score and, for equal scores, prefer the other member with the smaller ``traits``.
        """

        def select_top_pairs(stats: PairStats) -> list[np.ndarray]:
            metrics = metric_fn(stats)
            ranks = stats.pairs.ranks(metrics)
            return stats.pairs.select(
                (ranks <= k) & (metrics > 0), ranks, stats.shared, stats.score, metrics
            )

        bucket_pairs = None
        if self.has_crowds:
            top_members = top_k(
                self.circles(), ["circle"], [*self._traits, "member"], k + 1, "place"
            ).drop("place")
            bucket_pairs = lookup_join(
                self.circles(), materialize(_with_other_prefix(top_members)), ["circle"]
            )
        schema = "member bigint, other bigint, rank int, shared bigint, score bigint, merit double"
        ranked = self.listed_pairs(select_top_pairs, schema, bucket_pairs)
        return (
            top_k(ranked, ["member"], [desc("merit"), "other"], k, "rank")
            if self._rosters.splits_members
            else ranked
        )

    def contenders(self, limit_col: str) -> DataFrame:
        """Return ``member, other, shared`` for a superset of each member's top N pairs.

        N is read from ``limit_col``, which must be one of the ``traits``.
        """

        def select_top_pairs(stats: PairStats) -> list[np.ndarray]:
            within_limit = (
                stats.pairs.ranks(stats.shared) <= stats.pairs.trait(limit_col)[0]
            )
            return stats.pairs.select(within_limit & (stats.shared > 0), stats.shared)

        bucket_pairs = None
        if self.has_crowds:
            buckets = self.circles().withColumn("with_self", col(limit_col) + 1)
            bucket_pairs = join_top_n(
                buckets,
                _with_other_prefix(self.circles()),
                ["circle"],
                "other_member",
                "with_self",
            )
            bucket_pairs = bucket_pairs.drop("with_self")
        return self.listed_pairs(
            select_top_pairs, "member bigint, other bigint, shared bigint", bucket_pairs
        )

    def _choose_crowds(
        self, memberships: DataFrame, max_crowds: int | Column
    ) -> DataFrame | None:
        """Return one row per member with hot groups: their attributes, sorted ``crowds`` and any ``crowd_values``.

        Return None if there are few enough pairs to enumerate them all.
        """
        threshold = HOT_GROUP_THRESHOLD.read(memberships.sparkSession)
        fanout = 1 + (len(self._scoring.classes(col("value"))) if self._scoring else 1)
        if self._rosters.meetings <= threshold * fanout * self._rosters.entries:
            return None
        sizes = self._rosters.sizes.select("group", col("listed").alias("size"))
        candidates = lookup_join(
            memberships,
            materialize(sizes.filter(col("size") > threshold * fanout)),
            ["group"],
        )
        largest = top_k(
            candidates, ["member"], [desc("size"), "group"], MAX_HOT_GROUPS, "place"
        )
        rank = col("place")
        hot_groups = largest.filter(
            (rank <= max_crowds) & (col("size") > threshold * F.pow(lit(fanout), rank))
        )
        fields = (
            {"crowds": "group", "crowd_values": "value"}
            if self._scoring
            else {"crowds": "group"}
        )
        sorted_groups = sort_array(collect_list(struct(*fields.values())))
        arrays = [sorted_groups[field].alias(name) for name, field in fields.items()]
        return materialize(hot_groups.groupBy("member", *self._traits).agg(*arrays))


def _compute_pair_stats(
    pairs: PairCounts, score_fn: Callable | None, has_hot_groups: bool
) -> PairStats:
    """Aggregate each pair's co-occurrences, plus the groups that are hot for both members."""
    counts = pairs.own("counts").astype(np.int64) if has_hot_groups else np.int64(1)
    shared = pairs.total(counts) if has_hot_groups else pairs.meetings
    score = (
        pairs.total(counts * score_fn(pairs.own("value"), pairs.theirs("value")))
        if score_fn
        else None
    )
    shared_hot = np.zeros_like(shared)
    if has_hot_groups:
        pair_idx, left_idx, right_idx = intersect_lists(*pairs.list_trait("crowds"))
        np.add.at(shared_hot, pair_idx, 1)
        if score_fn:
            left_values, right_values = (
                values.flatten().to_numpy()
                for values in pairs.list_trait("crowd_values")
            )
            np.add.at(
                score,
                pair_idx,
                score_fn(left_values[left_idx], right_values[right_idx]).astype(
                    np.int64
                ),
            )
    not_self_pair = pairs.member != pairs.other
    shared = (shared + shared_hot) * not_self_pair
    return PairStats(
        pairs,
        shared,
        shared_hot * not_self_pair,
        score * not_self_pair if score_fn else shared,
    )


def _with_other_prefix(buckets: DataFrame) -> DataFrame:
    return buckets.withColumnsRenamed(
        {name: f"other_{name}" for name in buckets.columns if name != "circle"}
    )
