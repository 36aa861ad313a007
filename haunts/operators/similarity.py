"""Find all pairs of users with similar venue sets, using a similarity join with prefix filtering.

Two sets reach a Jaccard similarity of t only if they share at least 2t / (1 + t) of the smaller one
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Candidate generation can therefore
skip each user's most visited venues without missing a pair, provided they make up less than that fraction.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haunts.operators.overlap import Overlaps, PairStats
from haunts.operators.pairs import PAIR_SCHEMA, as_memberships
from haunts.operators.skew import with_group_size
from haunts.sources.scratch import materialize


def find_similar_users(checkins: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``userid, friendid, similarity`` for pairs with Jaccard similarity >= ``threshold``, smaller id first."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )

    def select_similar_pairs(stats: PairStats) -> list[np.ndarray]:
        pairs = stats.pairs
        union_size = sum(pairs.trait("venues")) - stats.shared
        meets_threshold = (
            stats.shared * threshold.denominator >= union_size * threshold.numerator
        )
        return pairs.select(
            meets_threshold & (pairs.member < pairs.other), stats.shared / union_size
        )

    min_overlap_ratio = 2 * threshold / (1 + threshold)
    max_hot_venues = expr(
        f"(venues * {min_overlap_ratio.numerator} - 1) div {min_overlap_ratio.denominator}"
    )
    memberships = materialize(
        as_memberships(with_group_size(checkins, "userid", "venues"), "venues")
    )
    overlaps = Overlaps(memberships, traits=["venues"], max_crowds=max_hot_venues)
    return overlaps.listed_pairs(
        select_similar_pairs, f"{PAIR_SCHEMA}, similarity double"
    )
