"""Filter and deduplicate decoded visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from haunts.functions.times import timestamp_literal, parse_timestamp

LOWEST_RATING, HIGHEST_RATING = 0, 5


def filter_non_null_ids(visits: DataFrame) -> DataFrame:
    """Keep visits with non-null user and venue ids. Batch jobs treat 0 as a valid id."""
    return visits.filter(col("userid").isNotNull() & col("venueid").isNotNull())


def filter_valid_ids(visits: DataFrame) -> DataFrame:
    """Keep visits whose ids are neither null nor 0 (sent by faulty clients). Streaming jobs accept only these."""
    return visits.filter((col("userid") != 0) & (col("venueid") != 0))


def filter_valid_ratings(visits: DataFrame) -> DataFrame:
    """Keep visits with non-null ids and a rating in the valid range."""
    return filter_non_null_ids(visits).filter(
        col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    )


def with_event_time(visits: DataFrame) -> DataFrame:
    """Return ``venueid, userid, visited_at`` for visits with valid ids and a parseable client timestamp."""
    parsed = filter_valid_ids(visits).select(
        "venueid", "userid", parse_timestamp(col("created_at")).alias("visited_at")
    )
    return parsed.filter(col("visited_at").isNotNull())


def received_before(cutoff: str) -> Column:
    return col("received_at") < timestamp_literal(cutoff)


def deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Return the distinct ``venueid, userid`` pairs, excluding null ids."""
    return filter_non_null_ids(visits).select("venueid", "userid").distinct()


def get_latest_ratings(visits: DataFrame) -> DataFrame:
    """Return the latest rating per user and venue as ``opinion``, breaking timestamp ties by the higher rating."""
    latest = F.max(struct("received_at", "rating"))["rating"]
    return (
        filter_valid_ratings(visits)
        .groupBy("venueid", "userid")
        .agg(latest.alias("opinion"))
    )
