"""Queries that train a model, save it for reuse and apply it.

If ``model_dir`` already holds a model, it is reused and training is skipped. Otherwise the new model is saved there or,
if ``model_dir`` is not given, in a new persistent directory under ``haunts-models`` in the shared checkpoint directory.
"""

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haunts.learning.clusters import ClusterModel
from haunts.learning.groups import (
    assign_user_clusters,
    build_behaviour_features,
    fit_user_clusters,
)
from haunts.learning.growth import GrowthModel, fit_growth
from haunts.learning.nearest import recommend_by_taste
from haunts.learning.ratings import RatingModel, fit_ratings, compute_mean_ratings
from haunts.learning.taste import fit_taste_profiles
from haunts.operators.skew import key_join
from haunts.plans.inputs import (
    CUTOFF,
    read_visits_before_cutoff,
    read_visits_since_cutoff,
)
from haunts.sources.files import HadoopFileSystem
from haunts.sources.scratch import materialize, get_checkpoint_dir
from haunts.sources.tables import read_table

logger = logging.getLogger(__name__)


def learned_friend_suggestions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Suggest three friends per user from taste profiles trained on pre-cutoff visits. No common venue is required."""
    visits = read_visits_before_cutoff(spark, data_dir)
    model_path = _get_or_train_model(
        spark,
        model_dir,
        "taste",
        lambda path: fit_taste_profiles(visits).write.parquet(path),
    )
    return recommend_by_taste(spark.read.parquet(model_path))


def learned_taste_groups(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    groups: int | None = None,
) -> DataFrame:
    """Cluster users by venue taste, ratings and time of day, and suggest each cluster's representative members."""

    def train_and_save(path: str) -> None:
        visits = read_table(spark, data_dir, "visits")
        build_behaviour_features(visits, fit_taste_profiles(visits)).write.parquet(
            f"{path}/users"
        )
        model = fit_user_clusters(spark.read.parquet(f"{path}/users"), groups)
        HadoopFileSystem(spark, path).create_text(
            f"{path}/centres.json", json.dumps(model._asdict())
        )

    model_path = _get_or_train_model(spark, model_dir, "groups", train_and_save)
    model = ClusterModel(
        **json.loads(
            HadoopFileSystem(spark, model_path).read_text(f"{model_path}/centres.json")
        )
    )
    return assign_user_clusters(model, spark.read.parquet(f"{model_path}/users"))


def predict_pair_growth(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each pair with a common venue before the cutoff gains another within a month."""
    visits = read_table(spark, data_dir, "visits")
    model_path = _get_or_train_model(
        spark,
        model_dir,
        "growth",
        lambda path: fit_growth(visits, CUTOFF).save(spark, path),
    )
    return GrowthModel.load(spark, model_path).predict(visits, CUTOFF)


def predict_ratings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return predicted and actual ratings for user-venue pairs first rated on or after the cutoff."""
    train_visits = read_visits_before_cutoff(spark, data_dir)
    model_path = _get_or_train_model(
        spark, model_dir, "ratings", lambda path: fit_ratings(train_visits).save(path)
    )
    test_ratings = compute_mean_ratings(
        read_visits_since_cutoff(spark, data_dir)
    ).withColumnRenamed("rating", "actual_rating")
    unseen_ratings = key_join(
        test_ratings,
        compute_mean_ratings(train_visits),
        ["userid", "venueid"],
        "left_anti",
    )
    return RatingModel.load(spark, model_path).predict(materialize(unseen_ratings))


def _get_or_train_model(
    spark: SparkSession, model_dir: str | None, kind: str, learn: Callable[[str], None]
) -> str:
    """Return the model's path, training it if missing. Writes are staged so a partial model is never loaded."""
    model_path = str(
        model_dir
        or f"{get_checkpoint_dir(spark)}/haunts-models/{kind}-{uuid.uuid4().hex}"
    ).rstrip("/")
    fs = HadoopFileSystem(spark, model_path)
    if not fs.exists(model_path):
        logger.info("saving the %s model to %s", kind, model_path)
        learn(staging_path := f"{model_path}-draft-{uuid.uuid4().hex}")
        fs.move(staging_path, model_path)
    return model_path
