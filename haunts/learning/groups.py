"""Cluster users by behaviour: venue preferences, ratings and time of day."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    get,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from haunts.functions.times import parse_timestamp
from haunts.learning.clusters import ClusterModel, fit_clusters
from haunts.learning.taste import HALF_TRUST_VISITS
from haunts.operators.ranking import TOP_K, top_k
from haunts.operators.skew import lookup_join
from haunts.operators.visits import HIGHEST_RATING, LOWEST_RATING, filter_non_null_ids
from haunts.sources.scratch import materialize

# Six-hour periods, starting at midnight UTC.
DAYPARTS = ["night", "morning", "afternoon", "evening"]


def build_behaviour_features(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``userid, mean_rating, usual_time`` and a ``behaviour`` vector of taste, rating bias and daypart shares."""
    rating = when(col("rating").between(LOWEST_RATING, HIGHEST_RATING), col("rating"))
    hour = F.hour(coalesce(parse_timestamp(col("created_at")), "received_at"))
    daypart = floor(hour * len(DAYPARTS) / 24)
    visit_features = filter_non_null_ids(visits).select(
        "userid", rating.alias("rating"), daypart.alias("daypart")
    )

    # Smoothing keeps the rating bias and daypart shares near neutral for users with few visits.
    midpoint = (LOWEST_RATING + HIGHEST_RATING) / 2
    rating_bias = zeroifnull(F.sum(col("rating") / midpoint - 1)) / (
        count("rating") + HALF_TRUST_VISITS
    )
    shares = [
        (count_if(col("daypart") == i) + 1) / (count("*") + len(DAYPARTS))
        for i in range(len(DAYPARTS))
    ]
    user_stats = visit_features.groupBy("userid").agg(
        avg("rating").alias("mean_rating"),
        rating_bias.alias("tendency"),
        array(*shares).alias("shares"),
    )
    usual_time = get(
        lit(DAYPARTS), (array_position("shares", array_max("shares")) - 1).cast("int")
    )
    behaviour = concat("taste", array("tendency"), "shares")
    return profiles.join(user_stats, "userid").select(
        "userid",
        "mean_rating",
        usual_time.alias("usual_time"),
        behaviour.alias("behaviour"),
    )


def fit_user_clusters(users: DataFrame, groups: int | None = None) -> ClusterModel:
    """Cluster the output of ``build_behaviour_features``. Defaults to about sqrt(n / 2) clusters for n users."""
    return fit_clusters(
        users, "behaviour", groups or max(math.isqrt(users.count() // 2), 2)
    )


def assign_user_clusters(
    model: ClusterModel, users: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each user's cluster, its size, their ``distance`` to its centre, and its ``k`` most central other users."""
    assigned = users.withColumn("nearest", model.nearest("behaviour")).select(
        "*", "nearest.*"
    )
    members = materialize(
        assigned.select("userid", "group_id", "distance", "mean_rating", "usual_time")
    )

    representatives = (
        top_k(members, ["group_id"], ["distance", "userid"], k + 1, "place")
        .groupBy("group_id")
        .agg(
            sort_array(collect_list(struct("place", "userid")))["userid"].alias(
                "typical"
            )
        )
    )
    summaries = (
        members.groupBy("group_id")
        .agg(count("*").alias("group_size"))
        .join(representatives, "group_id")
    )
    friendids = F.slice(array_remove("typical", col("userid")), 1, k).alias("friendids")
    return lookup_join(members, materialize(summaries), ["group_id"]).select(
        "userid",
        "group_id",
        "group_size",
        "distance",
        "mean_rating",
        "usual_time",
        friendids,
    )
