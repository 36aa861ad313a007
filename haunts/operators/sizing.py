"""Size statistics for the pair tables, computed without building the tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    size,
)

from haunts.functions.tally import count_unique_rows
from haunts.operators.overlap import Overlaps
from haunts.operators.skew import lookup_join, with_group_size
from haunts.operators.visits import filter_non_null_ids
from haunts.sources.scratch import materialize, materialize_measured

# HyperLogLog sketches have 2 ** SKETCH_BITS buckets: at most 4 KB each, for a standard error of 1.6%.
SKETCH_BITS = 12


def compute_venue_load(visits: DataFrame) -> DataFrame:
    """Return each venue's visit and visitor counts, its ordered ``pair_rows`` and its ``pair_share`` of the total."""
    visit_counts = filter_non_null_ids(visits).groupBy("venueid", "userid").count()
    venues = visit_counts.groupBy("venueid").agg(
        F.sum("count").alias("visit_count"), count("*").alias("visitors")
    )
    venues = venues.withColumn("pair_rows", col("visitors") * (col("visitors") - 1))
    venues, total = materialize_measured(
        venues, F.sum(col("pair_rows").cast("decimal(38, 0)")).cast("double")
    )
    return venues.withColumn(
        "pair_share", col("pair_rows") / total if total else lit(0.0)
    )


def overlap_histogram(overlaps: Overlaps) -> DataFrame:
    """Count the ``pairs`` at each ``common_count``, and the pairs and users at or above it.

    Pairs within a hot-group subset are first binned by their shared hot groups alone. Each
    enumerated pair is then subtracted from that bin and added to the bin for its full count.
    """
    enumerated = materialize(_count_enumerated_overlaps(overlaps))
    ordered_pairs = enumerated.selectExpr(
        "stack(2, shared, others, crowds, -others) AS (common_count, pairs)"
    )
    member_overlaps = enumerated.select("member", "shared")
    if overlaps.has_crowds:
        ordered_pairs = ordered_pairs.unionByName(
            _count_pairs_by_shared_hot_groups(overlaps)
        )
        member_overlaps = member_overlaps.unionByName(
            _count_subset_peers(overlaps)
            .filter("others > 0")
            .select("member", "shared")
        )
    max_per_user = member_overlaps.groupBy("member").agg(
        F.max("shared").alias("common_count")
    )

    bins = ordered_pairs.unionByName(max_per_user, allowMissingColumns=True).groupBy(
        "common_count"
    )
    histogram = bins.agg(
        expr("sum(pairs) div 2").alias("pairs"), count("member").alias("users")
    )
    # An unpartitioned window is safe here: the aggregated histogram has one row per distinct count.
    cumulative_window = Window.orderBy(desc("common_count"))
    return histogram.filter("common_count > 0 AND pairs > 0").select(
        "common_count",
        "pairs",
        F.sum("pairs").over(cumulative_window).alias("pairs_at_least"),
        F.sum("users").over(cumulative_window).alias("users_at_least"),
    )


def candidate_count_terms(overlaps: Overlaps) -> DataFrame:
    """Return ``member, candidates`` rows that sum to the exact number of other members each member overlaps with.

    Candidates from hot groups are counted by inclusion-exclusion over the member's
    hot-group subsets. Enumerated pairs that share no hot group are then added.
    """
    non_hot_terms = (
        _count_enumerated_overlaps(overlaps)
        .filter("crowds = 0")
        .selectExpr("member", "others AS candidates")
    )
    if not overlaps.has_crowds:
        return non_hot_terms
    hot_term = _alternating_sign(col("shared") - 1) * col("others")
    return non_hot_terms.unionByName(
        _count_subset_peers(overlaps).select("member", hot_term.alias("candidates"))
    )


def estimate_candidate_counts(checkins: DataFrame) -> DataFrame:
    """Count each user's ``venues`` and estimate their distinct co-visitors by merging per-venue HLL sketches."""
    sketches = checkins.groupBy("venueid").agg(
        hll_sketch_agg("userid", SKETCH_BITS).alias("sketch")
    )
    estimate = greatest(hll_sketch_estimate(hll_union_agg("sketch")) - 1, lit(0))
    with_sketches = lookup_join(checkins, materialize(sketches), ["venueid"])
    return with_sketches.groupBy("userid").agg(
        count("*").alias("venues"), estimate.alias("approx_candidates")
    )


def _count_enumerated_overlaps(overlaps: Overlaps) -> DataFrame:
    """Count enumerated pairs (``others``) by ``member``, ``shared`` groups and shared hot groups (``crowds``)."""
    enumerated = overlaps.listed_pairs(
        lambda stats: count_unique_rows(stats.pairs.member, stats.shared, stats.crowds),
        "member bigint, shared bigint, crowds bigint, others bigint",
    )
    return enumerated.filter("shared > 0")


def _count_subset_peers(overlaps: Overlaps) -> DataFrame:
    """For each ``member`` and hot-group subset, count its groups (``shared``) and its other members (``others``)."""
    subsets = with_group_size(
        overlaps.circles().select("member", "circle"), "circle", "size"
    )
    return subsets.selectExpr("member", "size(circle) AS shared", "size - 1 AS others")


def _count_pairs_by_shared_hot_groups(overlaps: Overlaps) -> DataFrame:
    """Return terms that sum to the number of ordered ``pairs`` sharing exactly ``common_count`` hot groups.

    A pair sharing s hot groups appears in C(s, t) subsets of size t. Binomial inversion corrects the overcount.
    """
    subsets = (
        overlaps.circles()
        .groupBy("circle")
        .agg(count("*").cast("decimal(12, 0)").alias("size"))
    )
    subset_pairs = F.sum(col("size") * (col("size") - 1)).alias("inside")
    by_subset_size = subsets.groupBy(size("circle").alias("crowds")).agg(subset_pairs)
    terms = by_subset_size.withColumn(
        "common_count", explode(sequence(lit(1), "crowds"))
    )
    binomial_coeff = expr(
        "factorial(crowds) div factorial(common_count) div factorial(crowds - common_count)"
    )
    pairs = (
        _alternating_sign(col("crowds") - col("common_count"))
        * binomial_coeff
        * col("inside")
    )
    return terms.select("common_count", pairs.alias("pairs"))


def _alternating_sign(exponent: Column) -> Column:
    return 1 - 2 * (exponent % 2)
