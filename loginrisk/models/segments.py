"""User segmentation by clustering on login behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.clock import day_of_week
from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import after_hours, is_failed_login, login_time
from loginrisk.models.training import repartition_deterministically
from loginrisk.sources.scratch import materialize

SEGMENT_FEATURES = ("night_share", "weekend_share", "failure_share", "away_share")


def build_segment_features(logins: DataFrame) -> DataFrame:
    """Compute each user's shares of night, weekend and failed logins, and of logins outside their top location."""
    conditions = {
        "night": after_hours(),
        "weekend": day_of_week(login_time()).isin(0, 6),
        "failure": is_failed_login(),
    }
    location_counts = (
        logins.filter(all_not_null("user_id", "location_id"))
        .groupBy("user_id", "location_id")
        .agg(
            F.count("*").alias("logins"),
            *[
                F.count_if(condition).alias(kind)
                for kind, condition in conditions.items()
            ],
        )
    )
    return location_counts.groupBy("user_id").agg(
        *[
            (F.sum(kind) / F.sum("logins")).alias(f"{kind}_share")
            for kind in conditions
        ],
        ((F.sum("logins") - F.max("logins")) / F.sum("logins")).alias("away_share"),
    )


def segment_users(
    user_features: DataFrame, num_segments: int = 5, seed: int = 0, num_runs: int = 3
) -> DataFrame:
    """Add each user's ``segment`` from the lowest-cost k-means run, since a single run can reach a local minimum."""
    user_features = materialize(user_features)
    user_count, distinct_count = user_features.agg(
        F.count("*"), F.count_distinct(*SEGMENT_FEATURES)
    ).first()
    if min(num_segments, distinct_count) < 2:
        return user_features.withColumn("segment", F.lit(0))
    vectors = user_features.withColumn(
        "features", array_to_vector(F.array(*SEGMENT_FEATURES))
    )
    training_df = repartition_deterministically(vectors, user_count, ["user_id"])
    estimator = KMeans(
        k=min(num_segments, distinct_count), maxIter=100, predictionCol="segment"
    )
    models = [estimator.setSeed(seed + run).fit(training_df) for run in range(num_runs)]
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / user_count, 9)
    )
    return best_model.transform(vectors).drop("features")


def compute_centroids(segmented: DataFrame) -> DataFrame:
    """Return the user count and mean feature values for each segment."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("users"),
        *[F.avg(name).alias(name) for name in SEGMENT_FEATURES],
    )
