"""Risk score reports and metrics for tuning rules, weights and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginrisk.operators import feedback, reports, triage
from loginrisk.operators.partitioning import materialize_with_scaled_shuffle
from loginrisk.operators.scoring import SCORE_COLUMNS, score_logins
from loginrisk.schema import VERDICTS
from loginrisk.sources.scratch import materialize
from loginrisk.sources.store import StoredTable, open_store
from loginrisk.sources.stored_warehouse import open_table, open_warehouse

MONTHLY_WEIGHTS = StoredTable("monthly_rule_weights")


def _compute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_logins(open_warehouse(spark, data_dir))


def user_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users and report each user's current risk, computed from time-decayed login scores."""
    return reports.rank_users(open_warehouse(spark, data_dir))


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk by department, country, application sensitivity and tier, including all subtotals."""
    return reports.build_risk_cube(_compute_scores(spark, data_dir))


def rule_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count combinations of rules that fire together, to identify redundant rules and common attack patterns."""
    return reports.count_rule_combinations(_compute_scores(spark, data_dir))


def static_versus_behavioral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily alert volume between static rules and behavioral scoring."""
    warehouse = open_warehouse(spark, data_dir)
    return materialize_with_scaled_shuffle(
        reports.daily_alert_load(score_logins(warehouse)), warehouse.logins
    )


def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the tier distribution. Large drift indicates that the rules need retuning."""
    return reports.compute_weekly_drift(_compute_scores(spark, data_dir))


def review_sample(
    spark: SparkSession, data_dir: str, per_tier: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample, stratified by tier, to estimate each tier's share of false positives."""
    return triage.sample_tiers(_compute_scores(spark, data_dir), per_tier, seed)


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each rule fires, how many high-risk alerts depend on it, and how often analysts confirm it."""
    return feedback.evaluate_rules(
        _compute_scores(spark, data_dir), open_table(spark, data_dir, VERDICTS)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall at each score cutoff, to help choose the tier thresholds."""
    return feedback.sweep_thresholds(
        _compute_scores(spark, data_dir), open_table(spark, data_dir, VERDICTS)
    )


def adaptive_weight_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save monthly rule weights derived from prior analyst verdicts and score each login with its month's weights."""
    scores = materialize(
        _compute_scores(spark, data_dir).select(
            "event_id", "event_timestamp", *SCORE_COLUMNS
        )
    )
    weights = feedback.compute_monthly_weights(
        scores, open_table(spark, data_dir, VERDICTS)
    )
    return feedback.apply_monthly_weights(
        scores, open_store(spark, target).save(MONTHLY_WEIGHTS, weights)
    )
