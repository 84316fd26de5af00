"""Reduce alert volume for analysts by grouping alerts into cases and throttling notifications per user."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.functions.clock import (
    DAY,
    MICROSECOND,
    timestamp_ntz_literal,
    whole_units_between,
)
from loginrisk.functions.columns import all_not_null, total
from loginrisk.functions.logins import login_order_struct
from loginrisk.operators.joins import skew_join
from loginrisk.operators.ranking import first_by_risk
from loginrisk.operators.rules import POINT_COLUMNS
from loginrisk.operators.slices import SliceBoundaries, with_window_measures, through
from loginrisk.schema import LOGIN_ORDER
from loginrisk.settings import DEFAULT_SETTINGS
from loginrisk.sources.scratch import materialize, release

ALERT_THRESHOLD = DEFAULT_SETTINGS.medium_from


def group_alerts_into_cases(
    scores: DataFrame, alert_threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Sessionise each user's alerts into cases, starting a new case after a gap of more than 24 hours.

    Alerts on the same date always share a case, so the windows need only one row per user and date.
    """
    rule_bits = total(
        F.when(F.col(name) > 0, 1 << bit).otherwise(0)
        for bit, name in enumerate(POINT_COLUMNS)
    )
    daily_alerts = (
        scores.filter(F.col("composite_score") >= alert_threshold)
        .groupBy("user_id", "login_date")
        .agg(
            F.min(login_order_struct()).alias("first"),
            F.max("event_timestamp").alias("last_at"),
            F.count("*").alias("alerts"),
            first_by_risk("event_id").alias("event_id"),
            F.max("composite_score").alias("composite_score"),
            F.bit_or(rule_bits).alias("rule_bits"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("login_date")
    return (
        daily_alerts.withColumn(
            "after_pause",
            F.col("first.event_timestamp") > F.lag("last_at").over(user_window) + DAY,
        )
        .withColumn("case", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "case")
        .agg(
            F.min("first")["event_id"].alias("first_event_id"),
            F.min("first")["event_timestamp"].alias("opened_at"),
            F.max("last_at").alias("last_at"),
            F.sum("alerts").alias("alerts"),
            F.max("composite_score").alias("top_score"),
            first_by_risk("event_id").alias("top_event_id"),
            F.bit_count(F.bit_or("rule_bits")).alias("rules"),
        )
        .select(
            "first_event_id",
            "user_id",
            "opened_at",
            "last_at",
            "alerts",
            "top_score",
            "top_event_id",
            "rules",
        )
    )


def throttle(
    scores: DataFrame,
    alert_threshold: int = ALERT_THRESHOLD,
    cooldown: timedelta = DAY,
    fold_limit: int = 20_000,
) -> DataFrame:
    """Return the alerts sent under a per-user ``cooldown``, with the number of alerts each one suppresses.

    Whether an alert is sent depends on the previously sent alert. Users with up to ``fold_limit`` alerts are
    handled by folding over an array, and higher-volume users by iterative joins. Both methods are exact.
    """
    columns = ["event_id", "user_id", "event_timestamp", "composite_score"]
    alerts = materialize(
        scores.filter(F.col("composite_score") >= alert_threshold).select(*columns)
    )
    hot_users = materialize(
        alerts.groupBy("user_id").count().filter(F.col("count") > fold_limit)
    )
    sent = _throttle_by_fold(
        skew_join(alerts, hot_users, ["user_id"], "left_anti"), cooldown
    )
    if not hot_users.isEmpty():
        hot_user_alerts = materialize(
            skew_join(alerts, hot_users, ["user_id"], "left_semi")
        )
        sent = materialize(
            sent.unionByName(_throttle_by_pointer_jumping(hot_user_alerts, cooldown))
        )

    # Insert a marker row just before each sent alert, then assign every alert to the latest preceding marker.
    timeline = alerts.withColumn("is_alert", F.lit(True))
    markers = sent.select(
        "user_id",
        "alert.*",
        F.col("alert").alias("marker"),
        F.lit(False).alias("is_alert"),
    )
    assigned = SliceBoundaries.plan(
        timeline, ["user_id"], [*LOGIN_ORDER, "is_alert"]
    ).window(
        timeline.unionByName(markers, allowMissingColumns=True),
        {"sent": through(F.max, F.col("marker"))},
    )
    is_suppressed = F.col("event_id") != F.col("sent.event_id")
    score = F.col("composite_score")
    return (
        assigned.filter("is_alert")
        .groupBy("user_id", "sent")
        .agg(
            F.count_if(is_suppressed).alias("held"),
            F.max(F.when(is_suppressed, score)).alias("held_top_score"),
            F.max(F.when(~is_suppressed, score)).alias("composite_score"),
        )
        .select(
            "sent.event_id",
            "user_id",
            "sent.event_timestamp",
            "composite_score",
            "held",
            "held_top_score",
        )
    )


def _throttle_by_fold(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    def append_if_eligible(sent: Column, alert: Column) -> Column:
        is_eligible = (
            alert["event_timestamp"]
            >= F.element_at(sent, -1)["event_timestamp"] + cooldown
        )
        return F.when(is_eligible, F.array_append(sent, alert)).otherwise(sent)

    return (
        alerts.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(login_order_struct())).alias("alerts"))
        .select(
            "user_id",
            F.explode(
                F.aggregate("alerts", F.slice("alerts", 1, 1), append_if_eligible)
            ).alias("alert"),
        )
    )


def _throttle_by_pointer_jumping(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Find sent alerts by pointer jumping. Each iteration doubles the jump length and the resolved chain prefix."""
    pointers = materialize(_find_next_eligible_alert(alerts, cooldown))
    sent = materialize(
        alerts.groupBy("user_id").agg(F.min(login_order_struct()).alias("alert"))
    )
    while True:
        reached = materialize(
            sent.join(pointers, ["user_id", "alert"]).select(
                "user_id", F.col("next").alias("alert")
            )
        )
        if reached.isEmpty():
            release(pointers, reached)
            return sent
        sent = sent.unionByName(reached)
        first_hop = pointers.withColumnRenamed("next", "via")
        second_hop = pointers.withColumnRenamed("alert", "via")
        next_pointers = materialize(
            skew_join(
                first_hop, second_hop, ["user_id", "via"], spread_by="alert"
            ).drop("via")
        )
        release(pointers)
        pointers = next_pointers


def _find_next_eligible_alert(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """For each alert, find the user's first alert at or after the end of its cooldown."""
    timestamp = F.when(
        F.col("ends_silence"), F.col("event_timestamp") + cooldown
    ).otherwise(F.col("event_timestamp"))
    timeline = alerts.withColumn(
        "ends_silence", F.explode(F.lit([False, True]))
    ).select(
        "user_id",
        "event_id",
        "ends_silence",
        login_order_struct().alias("alert"),
        whole_units_between(
            timestamp, timestamp_ntz_literal(datetime(1970, 1, 1)), MICROSECOND
        ).alias("backwards"),
    )
    next_alert = through(F.min, F.when(~F.col("ends_silence"), F.col("alert")))
    return (
        with_window_measures(
            timeline,
            ["user_id"],
            ["backwards", "ends_silence", "event_id"],
            next=next_alert,
        )
        .filter(F.col("ends_silence") & all_not_null("next"))
        .select("user_id", "alert", "next")
    )
