"""Per-user login hour distributions, smoothed towards the global distribution for users with little history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.logins import login_hour
from loginrisk.operators.joins import skew_join

_HOURS = range(24)


def _hourly_counts() -> list[Column]:
    return [
        F.coalesce(F.sum(F.when(F.col("login_hour") == hour, F.col("count"))), F.lit(0))
        for hour in _HOURS
    ]


def build_global_hour_profile(logins: DataFrame) -> DataFrame:
    """Return one row with the 24 hourly ``shares`` of all logins, using add-one (Laplace) smoothing."""
    total_logins = F.coalesce(F.sum("count"), F.lit(0))
    shares = F.array(
        *[(count + 1) / (total_logins + len(_HOURS)) for count in _hourly_counts()]
    )
    return logins.groupBy(login_hour()).count().agg(shares.alias("shares"))


def build_user_hour_profiles(
    logins: DataFrame, global_profile: DataFrame, prior_logins: int = 24
) -> DataFrame:
    """Return each user's 24 hourly ``shares``, using the global profile as a prior with weight ``prior_logins``."""

    def smoothed_share(count: Column, global_share: Column) -> Column:
        return (count + prior_logins * global_share) / (F.col("logins") + prior_logins)

    return (
        logins.groupBy("user_id", login_hour())
        .count()
        .groupBy("user_id")
        .agg(F.sum("count").alias("logins"), F.array(*_hourly_counts()).alias("counts"))
        .withColumn("overall", global_profile.scalar())
        .select(
            "user_id",
            "logins",
            F.zip_with("counts", "overall", smoothed_share).alias("shares"),
        )
    )


def score_login_hours(
    logins: DataFrame, user_profiles: DataFrame, global_profile: DataFrame
) -> DataFrame:
    """Compute the probability and surprisal of each login's hour for its user."""
    return (
        skew_join(
            logins.select("event_id", "user_id", login_hour()),
            user_profiles,
            ["user_id"],
            "left",
        )
        .withColumn(
            "probability",
            F.coalesce("shares", global_profile.scalar())[F.col("login_hour")],
        )
        .select(
            "event_id",
            "user_id",
            "login_hour",
            "probability",
            (-F.log2("probability")).alias("surprise_bits"),
        )
    )
