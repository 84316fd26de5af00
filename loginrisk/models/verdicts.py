"""A random forest that predicts which logins analysts will confirm as attacks."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.clock import days_between
from loginrisk.functions.geo import speed_kmh
from loginrisk.functions.logins import is_failed_login, login_time, is_high_sensitivity
from loginrisk.models.training import repartition_deterministically
from loginrisk.operators.rules import POINT_COLUMNS
from loginrisk.operators.scoring import score_logins
from loginrisk.operators.slices import position, through
from loginrisk.sources.tables import Warehouse


def build_login_features(warehouse: Warehouse) -> DataFrame:
    """Build each scored login's ``signals`` feature array from rule points, rule inputs and device/location history."""
    scores = score_logins(
        warehouse,
        user_logins=position(),
        device_logins=through(F.sum, F.lit(1), "device_id"),
        device_failures=through(F.sum, is_failed_login().cast("int"), "device_id"),
        location_logins=through(F.sum, F.lit(1), "location_id"),
    )
    features = [
        *[
            F.col(name)
            for name in (
                *POINT_COLUMNS,
                "composite_score",
                "failures_same_day",
                "days_since_last_login",
            )
        ],
        is_high_sensitivity(),
        F.hour(login_time()),
        F.col("distance_km"),
        speed_kmh(F.col("distance_km"), F.col("hours_since_prev")),
        F.col("device_failures") / F.col("device_logins"),
        F.col("device_logins") / F.col("user_logins"),
        F.col("location_logins") / F.col("user_logins"),
        days_between(F.col("device_first_at"), login_time()),
        days_between(F.col("location_first_at"), login_time()),
    ]
    feature_array = F.array(
        *[F.coalesce(feature.cast("double"), F.lit(-1.0)) for feature in features]
    )
    return scores.select(
        "event_id",
        "event_timestamp",
        "login_date",
        "composite_score",
        feature_array.alias("signals"),
    )


def train(examples: DataFrame, seed: int = 0) -> RandomForestClassificationModel | None:
    """Fit the classifier on login features with a ``confirmed`` label. Return None unless both classes are present."""
    row_count, positive_count = examples.agg(
        F.count("*"), F.count_if("confirmed")
    ).first()
    if positive_count in (0, row_count):
        return None
    training_df = repartition_deterministically(
        examples, row_count, ["event_timestamp", "signals", "confirmed"]
    ).select(
        array_to_vector("signals").alias("features"),
        F.col("confirmed").cast("double").alias("label"),
    )
    return RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=2, seed=seed
    ).fit(training_df)


def predict(
    logins: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Add the attack ``probability`` predicted from each login's features, or 0.5 if there is no model."""
    if model is None:
        return logins.withColumn("probability", F.lit(0.5))
    predictions = model.transform(
        logins.withColumn("features", array_to_vector("signals"))
    )
    return predictions.select(
        *logins.columns, vector_to_array("probability")[1].alias("probability")
    )
