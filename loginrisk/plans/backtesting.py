"""Backtesting jobs that validate the scoring logic without modifying the stored logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginrisk.operators import backtest
from loginrisk.operators.history import get_history_slices
from loginrisk.operators.scoring import (
    VIEW_COLUMNS,
    score_logins,
    rescore_with_settings,
)
from loginrisk.schema import INCIDENTS, LOGINS
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.store import StoredTable, open_store
from loginrisk.sources.stored_warehouse import open_table, open_warehouse

BACKTEST_LOGINS = StoredTable("backtest_logins")
INCIDENT_REPORT = StoredTable("incident_report")
SCORES_BEFORE = StoredTable("run_before")
SCORES_AFTER = StoredTable("run_after")

WITHOUT_COLD_START_FIX = ScoringSettings(exempt_first_login=False)


def incident_overlay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a backtest table of incident events and real logins, dropping a user's logins after ``silence_after``."""
    logins = backtest.overlay_incidents(
        open_table(spark, data_dir, LOGINS), open_table(spark, data_dir, INCIDENTS)
    )
    return open_store(spark, target).save(BACKTEST_LOGINS, logins)


def incident_backtest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the backtest table and report whether each known incident is detected and which rules fire."""
    warehouse = open_warehouse(spark, data_dir).with_logins(
        incident_overlay(spark, data_dir, target)
    )
    incidents = open_table(spark, data_dir, INCIDENTS)
    report = backtest.incident_report(
        score_logins(warehouse, settings), incidents, settings.high_from
    )
    return open_store(spark, target).save(INCIDENT_REPORT, report)


def scenario_recall(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute backtest recall per incident scenario to show which attacks the rules miss."""
    report = incident_backtest(spark, data_dir, target, settings)
    return backtest.recall_by_scenario(report, open_table(spark, data_dir, INCIDENTS))


def scoring_run_diff(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    before: ScoringSettings = WITHOUT_COLD_START_FIX,
    after: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write two scoring runs and return the rows that differ. The defaults show the effect of exempting first logins."""
    warehouse = open_warehouse(spark, data_dir)
    store = open_store(spark, target)
    run_after = store.stage(
        SCORES_AFTER, score_logins(warehouse, after).select(*VIEW_COLUMNS)
    )
    store.commit(
        SCORES_BEFORE.replace(rescore_with_settings(run_after.rows, before)), run_after
    )
    row_count = 2 * get_history_slices(warehouse.logins).row_count
    return backtest.diff_runs(
        store.read(SCORES_BEFORE), store.read(SCORES_AFTER), row_count
    )
