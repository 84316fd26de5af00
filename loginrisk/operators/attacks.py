"""Detect attack patterns that span multiple logins and are not visible in per-login scores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.functions.clock import DAY
from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import (
    is_failed_login,
    login_order_struct,
    login_date,
    login_time,
    is_high_sensitivity,
    is_successful_login,
)
from loginrisk.operators.joins import broadcast_if_small, skew_join
from loginrisk.operators.slices import with_window_measures, through, whole
from loginrisk.settings import DEFAULT_SETTINGS
from loginrisk.sources.scratch import materialize

FAILURE_THRESHOLD = DEFAULT_SETTINGS.many_failures


def detect_takeover_chains(
    logins: DataFrame,
    applications: DataFrame,
    min_failures: int = FAILURE_THRESHOLD,
    failure_lookback: timedelta = timedelta(hours=96),
    pivot_window: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Find devices whose first success on an account follows repeated failures, with any pivot to a sensitive app."""
    keys = ["user_id", "device_id"]
    candidates = materialize(
        logins.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.min(F.when(is_successful_login(), login_order_struct())).alias("breach"),
            F.count_if(is_failed_login()).alias("ever_failed"),
        )
        .filter(all_not_null("breach") & (F.col("ever_failed") >= min_failures))
    )
    breach_at = F.col("breach.event_timestamp")
    is_prior_failure = is_failed_login() & (login_time() < breach_at)
    is_pivot = (
        is_successful_login()
        & is_high_sensitivity()
        & (login_order_struct() > F.col("breach"))
    )
    return (
        skew_join(logins, candidates, keys)
        .filter(
            login_time().between(breach_at - failure_lookback, breach_at + pivot_window)
        )
        .join(broadcast_if_small(applications), "application_id", "left")
        .groupBy(
            *keys,
            F.col("breach.event_id").alias("breach_event_id"),
            breach_at.alias("breach_at"),
        )
        .agg(
            F.count_if(is_prior_failure).alias("failures"),
            F.min(F.when(is_prior_failure, login_time())).alias("first_failure_at"),
            F.min_by("event_id", F.when(is_pivot, login_order_struct())).alias(
                "pivot_event_id"
            ),
            F.min_by("application_id", F.when(is_pivot, login_order_struct())).alias(
                "pivot_application_id"
            ),
        )
        .filter(F.col("failures") >= min_failures)
    )


def detect_failure_streaks(
    logins: DataFrame, min_failures: int = FAILURE_THRESHOLD, min_days: int = 3
) -> DataFrame:
    """Find streaks of consecutive dates on which an account had at least ``min_failures`` failures per day."""
    failures = logins.filter(is_failed_login() & all_not_null("user_id")).withColumn(
        "login_date", login_date()
    )
    high_failure_days = (
        failures.groupBy("user_id", "login_date")
        .count()
        .filter(F.col("count") >= min_failures)
    )
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    streak_id = F.unix_date("login_date") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("login_date")
    )
    streak_days = materialize(
        high_failure_days.select("user_id", "login_date", streak_id.alias("run"))
        .withColumn(
            "streak_days",
            F.count("*").over(Window.partitionBy("user_id", "run")).cast("int"),
        )
        .filter(F.col("streak_days") >= min_days)
    )
    return (
        skew_join(failures, streak_days, ["user_id", "login_date"])
        .groupBy("user_id", "run")
        .agg(
            F.min("login_date").alias("first_date"),
            F.max("login_date").alias("last_date"),
            F.max("streak_days").alias("streak_days"),
            F.count("*").alias("failures"),
            F.count_distinct("device_id").alias("devices"),
            F.count_distinct("ip_address").alias("addresses"),
        )
        .drop("run")
    )


def detect_failure_bursts(
    logins: DataFrame, min_failures: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Find failed logins where the account has at least ``min_failures`` failures in a rolling 24-hour window.

    Each failure emits +1 at its timestamp and -1 a day later. This turns the sliding window into a
    running sum, which can be split across a hot account's slices.
    """
    delta = F.col("step")
    deltas = (
        logins.filter(is_failed_login() & all_not_null("user_id"))
        .select(
            "event_id",
            "user_id",
            "event_timestamp",
            login_date(),
            F.explode(F.lit([1, -1])).alias("step"),
        )
        .withColumn(
            "step_at", F.when(delta == 1, login_time()).otherwise(login_time() + DAY)
        )
    )
    increment = F.greatest(delta, F.lit(0))
    failure_counts = with_window_measures(
        deltas,
        ["user_id"],
        ["step_at", "step", "event_id"],
        running=through(F.sum, delta),
        tied=whole(F.sum, increment, "event_timestamp"),
        tied_so_far=through(F.sum, increment, "event_timestamp"),
        failures_on_date=whole(F.sum, increment, "login_date"),
    )
    return (
        failure_counts.filter(delta == 1)
        .select(
            "event_id",
            "user_id",
            "event_timestamp",
            (F.col("running") + F.col("tied") - F.col("tied_so_far")).alias(
                "failures_24h"
            ),
            "failures_on_date",
            (F.col("failures_on_date") < min_failures).alias("missed_by_daily_rule"),
        )
        .filter(F.col("failures_24h") >= min_failures)
    )
