"""Top-k friend suggestions for each user. All rankings are exact, regardless of venue size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haunts.operators.overlap import Overlaps, Scoring, PairStats
from haunts.operators.pairs import as_memberships
from haunts.operators.ranking import TOP_K
from haunts.operators.skew import lookup_join, with_group_size
from haunts.sources.scratch import materialize

# Rarity weights are scaled to integers so that their sums don't depend on the order of addition.
RARITY_SCALE = 1_000_000_000


def by_common_venues(checkins: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each user's top ``k`` suggestions by number of common venues (``common_count``)."""
    return _as_suggestions(
        Overlaps(as_memberships(checkins)).best(k), "shared AS common_count"
    )


def by_quiet_venues(
    checkins: DataFrame, max_visitors: int, k: int = TOP_K
) -> DataFrame:
    """Rank like ``by_common_venues``, excluding venues with over ``max_visitors`` visitors as uninformative."""
    popular_venues = materialize(
        checkins.groupBy("venueid").count().filter(col("count") > max_visitors)
    )
    return by_common_venues(
        lookup_join(checkins, popular_venues, ["venueid"], "left_anti"), k
    )


def by_rare_venues(
    checkins: DataFrame, k: int = TOP_K, scale: int = RARITY_SCALE
) -> DataFrame:
    """Return each user's top ``k`` suggestions by ``score``, the sum of ``scale // visitors`` over common venues."""
    with_visitor_counts = with_group_size(checkins, "venueid", "visitors")
    weighted = materialize(
        as_memberships(with_visitor_counts, f"{scale} div visitors AS value")
    )
    return _as_suggestions(
        Overlaps(weighted, Scoring(worth=lambda weight, _: weight)).best(k), "score"
    )


def by_jaccard(checkins: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each user's top ``k`` suggestions by the Jaccard ``similarity`` of their visited venues."""

    def compute_jaccard(stats: PairStats) -> np.ndarray:
        own_count, other_count = stats.pairs.trait("venues")
        return stats.shared / (own_count + other_count - stats.shared)

    memberships = materialize(
        as_memberships(with_group_size(checkins, "userid", "venues"), "venues")
    )
    top_k = Overlaps(memberships, traits=["venues"]).best(k, compute_jaccard)
    return _as_suggestions(top_k, "shared AS common_count", "merit AS similarity")


def by_agreement(ratings: DataFrame, k: int = TOP_K, tolerance: int = 1) -> DataFrame:
    """Return each user's top ``k`` suggestions by ``agreed_venues``, where ratings differ by at most ``tolerance``."""
    agreement = Scoring(
        worth=lambda own, other: abs(own - other) <= tolerance,
        classes=lambda rating: [rating - offset for offset in range(tolerance + 1)],
    )
    top_k = Overlaps(as_memberships(ratings, "opinion AS value"), agreement).best(k)
    return _as_suggestions(top_k, "score AS agreed_venues", "shared AS rated_venues")


def venues_by_common_visitors(checkins: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each venue's top ``k`` related venues by number of common visitors."""
    top_k = Overlaps(checkins.selectExpr("userid AS group", "venueid AS member")).best(
        k
    )
    return top_k.selectExpr(
        "member AS venueid",
        "rank AS venue_rank",
        "other AS related_venueid",
        "shared AS common_visitors",
    )


def _as_suggestions(top_k: DataFrame, *extra_exprs: str) -> DataFrame:
    return top_k.selectExpr(
        "member AS userid", "rank AS friend_rank", "other AS friendid", *extra_exprs
    )
