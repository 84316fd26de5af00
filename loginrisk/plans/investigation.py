"""Jobs for attack pattern detection, alert grouping and linked-account analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginrisk.operators import alerts, attacks, graph, similarity
from loginrisk.operators.feedback import derive_labels
from loginrisk.operators.partitioning import materialize_with_scaled_shuffle
from loginrisk.operators.scoring import score_logins
from loginrisk.schema import APPLICATIONS, LOGINS, VERDICTS
from loginrisk.sources import user_history
from loginrisk.sources.store import open_store
from loginrisk.sources.stored_warehouse import open_table, open_warehouse


def credential_compromise_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeovers: a device's repeated failures, first success, and any quick pivot to a sensitive application."""
    return attacks.detect_takeover_chains(
        open_table(spark, data_dir, LOGINS), open_table(spark, data_dir, APPLICATIONS)
    )


def slow_brute_force_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slow brute force: three or more consecutive days with at least five failures each on one account."""
    return attacks.detect_failure_streaks(open_table(spark, data_dir, LOGINS))


def rolling_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failure bursts in a rolling 24-hour window, including those across midnight that the daily rule misses."""
    return attacks.detect_failure_bursts(open_table(spark, data_dir, LOGINS))


def similar_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP address pairs whose failed logins target similar sets of accounts, a sign of a distributed attack."""
    return similarity.find_similar_sources(open_table(spark, data_dir, LOGINS))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's alerts into cases, so that each attack is investigated once."""
    warehouse = open_warehouse(spark, data_dir)
    return materialize_with_scaled_shuffle(
        alerts.group_alerts_into_cases(score_logins(warehouse)), warehouse.logins
    )


def alert_throttling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to at most one per user in 24 hours, and count the suppressed alerts."""
    return alerts.throttle(score_logins(open_warehouse(spark, data_dir)))


def clustered_login_context(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store logins clustered by user and time, then read back the logins surrounding each confirmed attack."""
    store = open_store(spark, target)
    user_history.write_history(store, open_table(spark, data_dir, LOGINS))
    return user_history.read_surrounding_logins(
        store, derive_labels(open_table(spark, data_dir, VERDICTS)).filter("confirmed")
    )


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared devices."""
    return graph.group_users_by_shared_devices(open_table(spark, data_dir, LOGINS))


def compromise_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable from a confirmed compromise through shared devices, with their earliest exposure time."""
    return graph.trace_compromise(
        open_table(spark, data_dir, LOGINS), open_table(spark, data_dir, VERDICTS)
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk across shared devices to highlight low-scoring accounts linked to high-risk ones."""
    return graph.spread_risk(score_logins(open_warehouse(spark, data_dir)))
