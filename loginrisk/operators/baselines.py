"""Behavioural baselines from each user's own history and their department peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import (
    is_failed_login,
    login_date,
    login_hour,
    is_successful_login,
)
from loginrisk.operators.joins import broadcast_if_small, skew_join
from loginrisk.sources.scratch import materialize


def compute_daily_baselines(logins: DataFrame) -> DataFrame:
    """Compute the distinct devices, locations and hours per user and date, and the mode of each (lowest on a tie)."""
    return (
        logins.filter(all_not_null("user_id"))
        .withColumn("login_hour", login_hour())
        .groupBy("user_id", login_date())
        .agg(
            F.count("*").alias("logins"),
            F.count_if(is_failed_login()).alias("failures"),
            F.sort_array(F.collect_set("device_id")).alias("device_ids"),
            F.sort_array(F.collect_set("location_id")).alias("location_ids"),
            F.sort_array(F.collect_set("login_hour")).alias("login_hours"),
            F.mode("device_id", deterministic=True).alias("typical_device_id"),
            F.mode("location_id", deterministic=True).alias("typical_location_id"),
            F.mode("login_hour", deterministic=True).alias("typical_hour"),
        )
    )


def compute_volume_z_scores(logins: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Compute the z-score of each user's daily login count against the previous ``lookback_days`` days.

    Days without logins count as zero. The windows run over one row per user and date and use exact decimal sums,
    so constant counts give a standard deviation of exactly 0.
    """
    daily_counts = (
        logins.filter(all_not_null("user_id"))
        .groupBy("user_id", login_date())
        .agg(F.count("*").alias("logins"))
    )
    user_window = Window.partitionBy("user_id").orderBy(F.unix_date("login_date"))
    lookback_window = user_window.rangeBetween(-lookback_days, -1)
    count = F.col("logins").cast("decimal(14,0)")
    past_sum = F.col("past_sum")
    past_squares = F.col("past_squares")
    mean = past_sum.cast("double") / lookback_days
    stddev = F.sqrt(
        (past_squares * lookback_days - past_sum * past_sum).cast("double")
        / (lookback_days * (lookback_days - 1))
    )
    return (
        daily_counts.withColumns(
            {
                "first_date": F.min("login_date").over(user_window),
                "past_sum": F.coalesce(F.sum(count).over(lookback_window), F.lit(0)),
                "past_squares": F.coalesce(
                    F.sum(count * count).over(lookback_window), F.lit(0)
                ),
            }
        )
        .filter(F.datediff("login_date", "first_date") >= lookback_days)
        .select(
            *daily_counts.columns,
            mean.alias("baseline_mean"),
            stddev.alias("baseline_stddev"),
            F.try_divide(F.col("logins") - mean, stddev).alias("z_score"),
        )
    )


def find_rare_peer_applications(
    logins: DataFrame, users: DataFrame, applications: DataFrame, rarity_factor: int = 5
) -> DataFrame:
    """Find applications a user logged in to that at most 1 in ``rarity_factor`` active users in their department use."""
    usage = materialize(
        logins.filter(is_successful_login())
        .groupBy("user_id", "application_id")
        .agg(F.count("*").alias("logins"), F.min("event_timestamp").alias("first_at"))
        .join(users.filter(all_not_null("department")), "user_id")
        .join(broadcast_if_small(applications), "application_id")
        .select(
            "user_id",
            "application_id",
            "department",
            "sensitivity_level",
            "logins",
            "first_at",
        )
    )
    department_sizes = usage.groupBy("department").agg(
        F.count_distinct("user_id").alias("department_users")
    )
    rare_applications = (
        usage.groupBy("department", "application_id")
        .agg(F.count("*").alias("app_users"))
        .join(department_sizes, "department")
        .filter(F.col("app_users") * rarity_factor <= F.col("department_users"))
    )
    rare_usage = skew_join(
        usage,
        materialize(rare_applications),
        ["department", "application_id"],
        spread_by="user_id",
    )
    return rare_usage.select(*usage.columns, "app_users", "department_users")
