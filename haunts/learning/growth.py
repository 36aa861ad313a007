"""Predict which user pairs will gain another common venue within the prediction horizon.

Training features are computed as of one horizon before the cutoff. The label is
whether the pair's common venue count had increased by the cutoff.
"""

import json
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, log1p

from haunts.functions.tally import PairCounts, count_unique_rows
from haunts.operators.pairs import PAIR_SCHEMA, as_memberships
from haunts.operators.rosters import Rosters
from haunts.operators.skew import lookup_join
from haunts.operators.visits import received_before, filter_non_null_ids
from haunts.session import run_concurrently
from haunts.sources.files import HadoopFileSystem
from haunts.sources.scratch import materialize

HORIZON = timedelta(days=30)

# Per-user counts: distinct venues, total visits, and venues first visited in the last horizon.
ACTIVITY_FEATURES = ["venues", "visits", "new_venues"]
FEATURES = [
    "common_count",
    "rarity",
    *[f"{end}_{name}" for name in ACTIVITY_FEATURES for end in ("lower", "higher")],
]

# Features are log-scaled. For training they are quantized to this step and identical rows are aggregated into
# one weighted example, so the cost of an iteration doesn't grow with the number of pairs.
FEATURE_STEP = 0.5


@dataclass(frozen=True)
class GrowthModel:
    """A logistic regression over ``FEATURES``."""

    intercept: float
    weights: dict[str, float]

    def predict(self, visits: DataFrame, cutoff: str) -> DataFrame:
        """Return ``userid, friendid, common_count, probability`` for pairs with a common venue before ``cutoff``."""
        intercept = self.intercept
        weights = [self.weights[name] for name in FEATURES]

        def score_pairs(pairs: PairCounts) -> list[np.ndarray]:
            has_common_venue, common_count, features = _build_pair_features(pairs)
            log_odds = intercept + sum(
                weight * feature for weight, feature in zip(weights, features)
            )
            return [
                *pairs.select(has_common_venue, common_count),
                1 / (1 + np.exp(-log_odds)),
            ]

        rosters = _build_checkin_features(
            visits.filter(received_before(cutoff)), cutoff
        )
        return rosters.tally(
            score_pairs, f"{PAIR_SCHEMA}, common_count bigint, probability double"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        HadoopFileSystem(spark, folder).create_text(
            f"{folder}/model.json", json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GrowthModel":
        return cls(
            **json.loads(
                HadoopFileSystem(spark, folder).read_text(f"{folder}/model.json")
            )
        )


def fit_growth(visits: DataFrame, cutoff: str) -> GrowthModel:
    """Fit the model on all user pairs, using the visits received before ``cutoff``."""

    def count_quantized_examples(pairs: PairCounts) -> list[np.ndarray]:
        has_common_venue, common_count, features = _build_pair_features(pairs)
        quantized = [
            np.rint(feature / FEATURE_STEP).astype(np.int8) for feature in features
        ]
        return count_unique_rows(
            *quantized,
            (pairs.meetings > common_count)[has_common_venue].astype(np.int8),
        )

    columns = [*FEATURES, "grew"]
    rosters = _build_checkin_features(
        visits.filter(received_before(cutoff)), _subtract_horizon(cutoff)
    )
    example_counts = rosters.tally(
        count_quantized_examples,
        ", ".join([*(f"{name} tinyint" for name in columns), "pairs bigint"]),
    )
    # One all-zero example per class keeps the fit defined when the training data is empty or has a single class.
    prior = visits.sparkSession.range(2, numPartitions=1).select(
        *[lit(0) for _ in FEATURES], "id", lit(1)
    )
    examples = materialize(
        example_counts.union(prior).groupBy(*columns).agg(F.sum("pairs").alias("pairs"))
    )
    regression = LogisticRegression(
        labelCol="grew", weightCol="pairs", regParam=0.01, maxIter=15, tol=1e-4
    )
    model = regression.fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    )
    # Round away floating-point noise caused by summation order, so the same visits give the same model.
    weights = (model.coefficients.toArray() / FEATURE_STEP).round(6)
    return GrowthModel(round(model.intercept, 6), dict(zip(FEATURES, weights.tolist())))


def _build_checkin_features(visits: DataFrame, as_of: str) -> Rosters:
    """Return check-ins of users seen before ``as_of``, with ``was_known`` and point-in-time user and venue features."""
    checkins = (
        filter_non_null_ids(visits)
        .groupBy("venueid", "userid")
        .agg(
            count_if(received_before(as_of)).alias("own_visits"),
            bool_or(received_before(_subtract_horizon(as_of))).alias("is_old"),
        )
    )
    checkins = materialize(checkins)
    known_checkins = checkins.filter("own_visits > 0")
    activity_aggs = [count("*"), F.sum("own_visits"), count_if(~col("is_old"))]
    log_features = [
        log1p(total).cast("float").alias(name)
        for name, total in zip(ACTIVITY_FEATURES, activity_aggs)
    ]
    users, venues = run_concurrently(
        visits.sparkSession,
        lambda: materialize(known_checkins.groupBy("userid").agg(*log_features)),
        lambda: materialize(
            known_checkins.groupBy("venueid").agg((1 / count("*")).alias("rarity"))
        ),
    )
    enriched = lookup_join(
        lookup_join(checkins, users, ["userid"]), venues, ["venueid"], "left"
    ).fillna(0)
    memberships = materialize(
        as_memberships(
            enriched,
            "tinyint(own_visits > 0) AS was_known",
            "rarity",
            *ACTIVITY_FEATURES,
        )
    )
    return Rosters.upward(memberships, unlisted=["rarity"])


def _build_pair_features(
    pairs: PairCounts,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Compute point-in-time features for user pairs (smaller id first).

    Return a mask of the pairs that had a common venue, the common venue count of every pair,
    and the features of the pairs selected by the mask.
    """
    both_known = (pairs.own("was_known") & pairs.theirs("was_known")).astype(np.int64)
    common_count = pairs.total(both_known)
    has_common_venue = common_count > 0
    features = [
        np.log(common_count[has_common_venue]),
        np.log(pairs.total(both_known * pairs.own("rarity"))[has_common_venue]),
    ]
    for name in ACTIVITY_FEATURES:
        user_values, friend_values = (
            values[has_common_venue].astype(np.float64) for values in pairs.trait(name)
        )
        features += [
            np.minimum(user_values, friend_values),
            np.maximum(user_values, friend_values),
        ]
    return has_common_venue, common_count, features


def _subtract_horizon(timestamp: str) -> str:
    return str(datetime.fromisoformat(timestamp) - HORIZON)
