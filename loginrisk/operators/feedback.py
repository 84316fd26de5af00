"""Evaluate rules and alert thresholds against analyst verdicts, and compute adaptive rule weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.functions.clock import month_start
from loginrisk.functions.columns import all_not_null, total
from loginrisk.functions.logins import login_time
from loginrisk.operators.joins import broadcast_if_small, hash_join
from loginrisk.operators.rules import POINT_COLUMNS, fired_rules
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings


def _latest_verdict_label() -> Column:
    """Aggregate to the latest verdict's label: true for a true positive, false for a false positive, else null."""
    verdict = F.max_by("verdict", F.struct("decided_at", "verdict_id"))
    return (
        F.when(verdict == "true_positive", True)
        .when(verdict == "false_positive", False)
        .alias("confirmed")
    )


def derive_labels(verdicts: DataFrame) -> DataFrame:
    """Return one row per login whose latest verdict is conclusive, with ``confirmed`` true for attacks."""
    return (
        verdicts.filter(all_not_null("event_id"))
        .groupBy("event_id")
        .agg(_latest_verdict_label())
        .filter(all_not_null("confirmed"))
    )


def _label_counts() -> list[Column]:
    return [
        F.count_if("confirmed").alias("true_positives"),
        F.count_if(~F.col("confirmed")).alias("false_positives"),
    ]


def _sum_where(condition: Column, column_name: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column_name))), F.lit(0))


def _precision() -> Column:
    return F.try_divide(
        "true_positives", F.col("true_positives") + F.col("false_positives")
    )


def evaluate_rules(
    scores: DataFrame,
    verdicts: DataFrame,
    alert_threshold: int = DEFAULT_SETTINGS.high_from,
) -> DataFrame:
    """Compute each rule's precision and how often it fires, fires alone and is needed to reach the alert threshold."""
    score = F.col("composite_score")
    combination_counts = (
        hash_join(scores, derive_labels(verdicts), "event_id", "left")
        .groupBy(score, *POINT_COLUMNS)
        .agg(F.count("*").alias("logins"), *_label_counts())
    )

    def build_rule_metrics(rule: str) -> Column:
        points = F.col(rule)
        return F.struct(
            F.lit(rule).alias("rule_name"),
            _sum_where(points > 0, "logins").alias("fired"),
            _sum_where((points > 0) & (points == score), "logins").alias("fired_alone"),
            _sum_where(
                (score >= alert_threshold) & (score - points < alert_threshold),
                "logins",
            ).alias("decisive"),
            _sum_where(points > 0, "true_positives").alias("true_positives"),
            _sum_where(points > 0, "false_positives").alias("false_positives"),
        )

    rule_metrics = combination_counts.agg(
        F.array(*[build_rule_metrics(rule) for rule in POINT_COLUMNS]).alias("ratings")
    )
    return rule_metrics.select(F.inline("ratings")).withColumn("hit_rate", _precision())


def sweep_thresholds(
    scores: DataFrame, verdicts: DataFrame, thresholds: Sequence[int] = range(0, 150, 5)
) -> DataFrame:
    """Compute alert volume, precision and recall at each threshold from a single score histogram.

    Each user is counted at their maximum score, which is the highest threshold that still alerts on them.
    """
    score = F.col("composite_score")
    count_columns = ["alerts", "alerted_users", "true_positives", "false_positives"]
    histogram = (
        hash_join(scores, derive_labels(verdicts), "event_id", "left")
        .groupBy("user_id", score)
        .agg(F.count("*").alias("alerts"), *_label_counts())
        .withColumn(
            "alerted_users",
            (score == F.max(score).over(Window.partitionBy("user_id"))).cast("bigint"),
        )
        .groupBy(score)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    # A placeholder row keeps every threshold in the result when there are no scores.
    placeholder_row = scores.sparkSession.range(1).select()
    return (
        histogram.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("cutoff", F.explode(F.lit(list(thresholds))))
        .groupBy("cutoff")
        .agg(
            F.sum("true_positives").alias("attacks"),
            *[
                _sum_where(score >= F.col("cutoff"), name).alias(name)
                for name in count_columns
            ],
        )
        .select(
            "cutoff",
            *count_columns,
            _precision().alias("alert_precision"),
            F.try_divide("true_positives", "attacks").alias("alert_recall"),
        )
    )


def compute_monthly_weights(
    scores: DataFrame, verdicts: DataFrame, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute rule weights for each month with logins, using the verdicts as of the start of that month.

    The weight is the rule's points times twice its smoothed precision, so it is unchanged without verdicts. A
    verdict counts from the month after both it and its login exist, until a later verdict supersedes it.
    """
    label_by_column = {"true_positives": True, "false_positives": False}
    current_label = F.col("confirmed")
    previous_label = F.lag(current_label).over(
        Window.partitionBy("event_id").orderBy("decided_month")
    )
    count_deltas = (
        verdicts.groupBy(
            "event_id", month_start(F.col("decided_at")).alias("decided_month")
        )
        .agg(_latest_verdict_label())
        .withColumns(
            {
                name: current_label.eqNullSafe(label).cast("int")
                - previous_label.eqNullSafe(label).cast("int")
                for name, label in label_by_column.items()
            }
        )
        .join(scores, "event_id")
        .select(
            F.add_months(
                F.greatest("decided_month", month_start(login_time())), 1
            ).alias("month_start"),
            F.explode(fired_rules()).alias("rule_name"),
            *label_by_column,
        )
    )
    base_points = F.map_from_arrays(
        F.lit(list(POINT_COLUMNS)), F.lit(list(astuple(settings.points)))
    )
    monthly_base_points = (
        scores.select(month_start(login_time()).alias("month_start"))
        .distinct()
        .select("month_start", F.explode(base_points).alias("rule_name", "points"))
    )
    cumulative_window = Window.partitionBy("rule_name").orderBy("month_start")
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    return (
        monthly_base_points.unionByName(count_deltas, allowMissingColumns=True)
        .groupBy("month_start", "rule_name")
        .agg(
            F.max("points").alias("points"),
            *[F.sum(name).alias(name) for name in label_by_column],
        )
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
                for name in label_by_column
            }
        )
        .filter(all_not_null("points"))
        .withColumn(
            "weight",
            F.col("points")
            * 2
            * (true_positives + 1)
            / (true_positives + false_positives + 2),
        )
    )


def apply_monthly_weights(scores: DataFrame, weights: DataFrame) -> DataFrame:
    """Score each login using its month's weights from ``compute_monthly_weights``."""
    pivoted_weights = weights.groupBy("month_start").agg(
        *[
            F.max(F.when(F.col("rule_name") == rule, F.col("weight"))).alias(
                f"weight_{rule}"
            )
            for rule in POINT_COLUMNS
        ]
    )
    adaptive_score = total(
        F.when(F.col(rule) > 0, F.col(f"weight_{rule}")).otherwise(0.0)
        for rule in POINT_COLUMNS
    )
    return (
        scores.withColumn("month_start", month_start(login_time()))
        .join(broadcast_if_small(pivoted_weights), "month_start")
        .select(
            "event_id",
            "month_start",
            "composite_score",
            adaptive_score.alias("adaptive_score"),
        )
    )
