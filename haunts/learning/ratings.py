"""Predict ratings as the global mean plus a venue bias and a user bias."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, zeroifnull

from haunts.operators.skew import lookup_join
from haunts.operators.visits import HIGHEST_RATING, LOWEST_RATING, filter_valid_ratings
from haunts.sources.files import HadoopFileSystem
from haunts.sources.scratch import materialize, materialize_measured


@dataclass(frozen=True)
class RatingModel:
    mean: float
    user_biases: DataFrame
    venue_biases: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to rows of ``userid, venueid``. Unseen users and venues have zero bias."""
        with_user_bias = lookup_join(
            pairs,
            self.user_biases.withColumnRenamed("bias", "user_bias"),
            ["userid"],
            "left",
        )
        with_biases = lookup_join(
            with_user_bias, self.venue_biases, ["venueid"], "left"
        )
        rating = self.mean + zeroifnull("user_bias") + zeroifnull("bias")
        clipped_rating = least(
            greatest(rating, lit(LOWEST_RATING)), lit(HIGHEST_RATING)
        )
        return with_biases.select(
            *pairs.columns, clipped_rating.alias("predicted_rating")
        )

    def save(self, folder: str) -> None:
        self.user_biases.write.parquet(f"{folder}/users")
        self.venue_biases.write.parquet(f"{folder}/venues")
        HadoopFileSystem(self.user_biases.sparkSession, folder).create_text(
            f"{folder}/mean.txt", repr(self.mean)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RatingModel":
        mean = float(HadoopFileSystem(spark, folder).read_text(f"{folder}/mean.txt"))
        return cls(
            mean,
            spark.read.parquet(f"{folder}/users"),
            spark.read.parquet(f"{folder}/venues"),
        )


def compute_mean_ratings(visits: DataFrame) -> DataFrame:
    """Return the mean ``rating`` per ``userid, venueid``, so repeat visitors carry no extra weight."""
    return (
        filter_valid_ratings(visits)
        .groupBy("userid", "venueid")
        .agg(avg("rating").alias("rating"))
    )


def fit_ratings(
    visits: DataFrame, num_iterations: int = 2, shrinkage: float = 2.0
) -> RatingModel:
    """Fit the biases by alternating least squares.

    Each bias is regularized towards 0, as if by ``shrinkage`` additional ratings with zero residual.
    """
    ratings, mean = materialize_measured(compute_mean_ratings(visits), avg("rating"))
    mean = (LOWEST_RATING + HIGHEST_RATING) / 2 if mean is None else mean

    def solve_biases(df: DataFrame, key: str) -> DataFrame:
        bias = F.sum(col("rating") - mean - col("bias")) / (count("*") + shrinkage)
        return materialize(df.groupBy(key).agg(bias.alias("bias")))

    with_user_bias = ratings.withColumn("bias", lit(0.0))
    for _ in range(num_iterations):
        venue_biases = solve_biases(with_user_bias, "venueid")
        user_biases = solve_biases(
            lookup_join(ratings, venue_biases, ["venueid"]), "userid"
        )
        with_user_bias = lookup_join(ratings, user_biases, ["userid"])
    return RatingModel(mean, user_biases, venue_biases)
