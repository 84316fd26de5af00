"""Summaries of scored logins for dashboards and rule tuning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.functions.clock import days_between, week_start
from loginrisk.functions.columns import total
from loginrisk.functions.logins import login_time
from loginrisk.operators.partitioning import materialize_with_scaled_shuffle
from loginrisk.operators.ranking import with_rank
from loginrisk.operators.rules import POINT_COLUMNS, TIERS, fired_rules
from loginrisk.operators.scoring import score_logins
from loginrisk.operators.slices import whole
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.tables import Warehouse


def count_rule_combinations(scores: DataFrame) -> DataFrame:
    """Count logins and distinct users for each combination of fired rules."""
    return (
        scores.groupBy("composite_score", *POINT_COLUMNS)
        .agg(
            F.count("*").alias("logins"),
            F.count_distinct("user_id").alias("users"),
            F.min("event_id").alias("first_event_id"),
        )
        .withColumn("rule_set", F.array_join(fired_rules(), ","))
        .select("rule_set", "composite_score", "logins", "users", "first_event_id")
    )


def daily_alert_load(
    scores: DataFrame, alert_threshold: int = DEFAULT_SETTINGS.high_from
) -> DataFrame:
    """Compare daily score-based alerts with static alerts on every failure, after-hours login and new device."""
    is_static_alert = (
        (F.col("pts_failed_login") > 0)
        | (F.col("pts_after_hours") > 0)
        | ~F.col("device_seen_before")
    )
    is_scored_alert = F.col("composite_score") >= alert_threshold
    counts = {
        "logins": F.count("*"),
        "static_alerts": F.count_if(is_static_alert),
        "scored_alerts": F.count_if(is_scored_alert),
        "both_alerts": F.count_if(is_static_alert & is_scored_alert),
    }
    per_user = scores.groupBy("user_id", "login_date").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return per_user.groupBy("login_date").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.count_if(F.col("static_alerts") > 0).alias("static_users"),
        F.count_if(F.col("scored_alerts") > 0).alias("scored_users"),
    )


def compute_weekly_drift(scores: DataFrame) -> DataFrame:
    """Compute weekly tier counts and their population stability index (PSI) against the previous week."""
    weekly_stats = scores.groupBy(week_start(login_time()).alias("week_start")).agg(
        F.count("*").alias("logins"),
        *[F.count_if(F.col("risk_tier") == tier).alias(tier.lower()) for tier in TIERS],
        F.avg("composite_score").alias("mean_score"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar week.
    previous_week_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(
        -7, -7
    )

    def compute_psi_term(tier: str) -> Column:
        share = (F.col(tier.lower()) + 1) / (F.col("logins") + len(TIERS))
        previous_share = F.max(share).over(previous_week_window)
        return (share - previous_share) * F.log(share / previous_share)

    return weekly_stats.withColumn(
        "drift", total(compute_psi_term(tier) for tier in TIERS)
    )


def rank_users(
    warehouse: Warehouse,
    settings: ScoringSettings = DEFAULT_SETTINGS,
    half_life_days: float = 7,
) -> DataFrame:
    """Rank users by top score, then by high alert count, and add their exponentially decayed ``current_risk``.

    Scores decay first to the user's last login and then to the latest login overall, so one pass is enough.
    """

    def compute_decay(start: Column, end: Column) -> Column:
        return F.pow(0.5, days_between(start, end) / half_life_days)

    score = F.col("composite_score")
    last_login_at = F.col("last_at")
    user_stats = materialize_with_scaled_shuffle(
        score_logins(warehouse, settings, last_at=whole(F.max, login_time()))
        .groupBy("user_id", "username", last_login_at)
        .agg(
            F.count("*").alias("logins"),
            F.count_if(score >= settings.high_from).alias("high_alerts"),
            F.max(score).alias("top_score"),
            F.sum(score * compute_decay(login_time(), last_login_at)).alias(
                "last_risk"
            ),
        ),
        warehouse.logins,
    )
    return (
        with_rank(user_stats, ["top_score", "high_alerts"], "risk_rank")
        .withColumn("now", user_stats.agg(F.max(last_login_at)).scalar())
        .withColumn(
            "current_risk",
            F.col("last_risk") * compute_decay(last_login_at, F.col("now")),
        )
        .select(
            "user_id",
            "username",
            "logins",
            "high_alerts",
            "top_score",
            "current_risk",
            "risk_rank",
        )
    )


def build_risk_cube(scores: DataFrame) -> DataFrame:
    """Build a cube of login, user and score metrics over department, country, sensitivity and tier.

    Logins are pre-aggregated per user, so far fewer rows are expanded into the 16 grouping sets.
    """
    dimensions = ["department", "country", "sensitivity_level", "risk_tier"]
    per_user = scores.groupBy("user_id", *dimensions).agg(
        F.count("*").alias("user_logins"),
        F.max("composite_score").alias("user_top"),
        F.sum("composite_score").alias("user_points"),
    )
    return (
        per_user.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("user_logins").alias("logins"),
            F.count_distinct("user_id").alias("users"),
            F.max("user_top").alias("top_score"),
            (F.sum("user_points") / F.sum("user_logins")).alias("mean_score"),
        )
        .select("rolled_up", *dimensions, "logins", "users", "top_score", "mean_score")
    )
