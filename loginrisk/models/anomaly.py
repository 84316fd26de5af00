"""Unsupervised anomaly detection that scores each login against its user's behaviour profile.

Each login has a few categorical features, and the model stores the frequency of each feature value per user.
The anomaly score is the surprisal of the login's values, in bits, minus the user's mean surprisal, so accounts with
highly variable behaviour do not always look anomalous. Behavioural features are also scored against the population
profile, because a sustained attack on a low-activity account would otherwise become that account's baseline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.clock import days_between
from loginrisk.functions.columns import total
from loginrisk.functions.geo import speed_kmh
from loginrisk.functions.logins import is_failed_login, login_time, is_successful_login
from loginrisk.operators.history import along_history, first_at_timestamp, with_trip
from loginrisk.operators.joins import skew_join
from loginrisk.operators.slices import before, whole
from loginrisk.sources.tables import Warehouse

_BEHAVIOR_FEATURES = ("outcome", "part_of_day", "silence", "pace", "day_failures")

# These features have bounded cardinality, so a user's counts fit in one row. Device counts use a separate table.
_FEATURES = ("location_id", "application_id", *_BEHAVIOR_FEATURES)

# All travel speeds below that of a high-speed train share one bucket.
_GROUND_SPEED_KMH = 250

# Pseudocount for feature values never observed for the user.
_UNSEEN_PSEUDOCOUNT = 0.5


def _log_bucket(value: Column) -> Column:
    """Return the base-4 logarithmic bucket, starting at 1. Nulls and values below 1 map to 0."""
    return F.when(value >= 1, F.floor(F.log2(value) / 2) + 1).otherwise(0)


def extract_anomaly_features(warehouse: Warehouse, *passthrough_cols: str) -> DataFrame:
    """Return the features and ``passthrough_cols`` of each login that matches all four dimensions.

    Idle time and travel speed are measured from strictly earlier logins, so no feature depends on event ID order.
    """
    measures = {
        "previous_at": before(F.max, login_time()),
        "previous_stop": before(
            F.max,
            F.when(is_successful_login(), F.struct("event_timestamp", "location_id")),
        ),
        "failures": whole(F.sum, is_failed_login().cast("int"), "login_date"),
    }
    history = along_history(
        warehouse,
        measures,
        {"earlier": first_at_timestamp("previous_at", "previous_stop")},
    )
    features = {
        "outcome": F.when(is_successful_login(), 0)
        .when(is_failed_login(), 1)
        .otherwise(2),
        "part_of_day": F.floor(F.hour(login_time()) / 3),
        "silence": _log_bucket(
            days_between(F.col("earlier.previous_at"), login_time())
        ),
        "pace": _log_bucket(
            speed_kmh(F.col("trip.km"), F.col("trip.hours")) / _GROUND_SPEED_KMH
        ),
        "day_failures": _log_bucket(F.col("failures")),
    }
    trips = with_trip(history, F.col("earlier.previous_stop"), warehouse.locations)
    return trips.withColumns(features).select(
        *passthrough_cols, "user_id", "device_id", *_FEATURES
    )


def _surprisal_bits(count: Column, total_count: Column) -> Column:
    return F.log2(
        (F.coalesce(total_count, F.lit(0)) + 1)
        / F.coalesce(count, F.lit(_UNSEEN_PSEUDOCOUNT))
    )


def fit_user_profiles(
    logins: DataFrame, features: Sequence[str] = ("device_id", *_FEATURES)
) -> DataFrame:
    """Compute each user's login count, mean surprisal and a value-count map per bounded-cardinality feature."""
    feature_index = F.col("trait")
    count = F.col("count")
    counts = (
        logins.select(
            "user_id", F.posexplode(F.array(*features)).alias("trait", "value")
        )
        .groupBy("user_id", feature_index, "value")
        .count()
    )
    total_logins = F.sum(F.when(feature_index == 0, count))
    count_maps = [
        F.map_from_entries(
            F.collect_list(F.when(feature_index == index, F.struct("value", count)))
        ).alias(f"{name}_counts")
        for index, name in enumerate(features)
        if name in _FEATURES
    ]
    # Decimal sums are exact, so the model does not depend on row order.
    mean_log_count = (
        F.sum((count * F.log2(count)).cast("decimal(28,9)")).cast("double")
        / total_logins
    )
    mean_surprisal = len(features) * F.log2(total_logins + 1) - mean_log_count
    return counts.groupBy("user_id").agg(
        total_logins.alias("logins"), mean_surprisal.alias("usual_bits"), *count_maps
    )


def count_device_logins(logins: DataFrame) -> DataFrame:
    return logins.groupBy("user_id", "device_id").agg(
        F.count("*").alias("device_logins")
    )


def fit_population_profile(logins: DataFrame) -> DataFrame:
    """Fit a single-row profile of the behavioural features across all users."""
    return fit_user_profiles(
        logins.withColumn("user_id", F.lit(0)), _BEHAVIOR_FEATURES
    ).drop("user_id")


def score_anomalies(
    logins: DataFrame,
    user_profiles: DataFrame,
    device_counts: DataFrame,
    population: DataFrame,
) -> DataFrame:
    """Add ``anomaly_score`` to logins with extracted features. The logins need not be in the training set."""

    def surprisal(feature: str, prefix: str = "") -> Column:
        return _surprisal_bits(
            F.try_element_at(f"{prefix}{feature}_counts", F.col(feature)),
            F.col(f"{prefix}logins"),
        )

    user_bits = _surprisal_bits(F.col("device_logins"), F.col("logins")) + total(
        surprisal(feature) for feature in _FEATURES
    )
    population_bits = total(
        surprisal(feature, "everyone.") for feature in _BEHAVIOR_FEATURES
    )
    score = (
        user_bits
        - F.coalesce("usual_bits", F.lit(0.0))
        + population_bits
        - F.col("everyone.usual_bits")
    )
    with_device_counts = skew_join(
        logins, device_counts, ["user_id", "device_id"], "left"
    )
    return (
        skew_join(with_device_counts, user_profiles, ["user_id"], "left", source=logins)
        .withColumn("everyone", population.select(F.struct("*")).scalar())
        .select(*logins.columns, score.alias("anomaly_score"))
    )
