"""Check that diffing two runs shuffles only the rows that may differ and still detects every change."""

from __future__ import annotations

from unittest import mock

from loginrisk import Store, open_warehouse, score_logins
from loginrisk.operators import backtest, scoring
from loginrisk.plans.backtesting import SCORES_AFTER, SCORES_BEFORE, scoring_run_diff
from loginrisk.schema import LOGINS
from loginrisk.settings import DEFAULT_SETTINGS, Points, ScoringSettings
from tests.golden import TABLES
from tests.support import (
    assert_same_rows,
    make_login,
    stopped_before_commit,
    write_tables,
)

CHANGES = [("before", 7, None, 1), ("after", 7, 1, None)]


def runs(spark):
    """Return before and after DataFrames that differ only in which column of one row is null."""
    ids = spark.range(5000)
    before = ids.selectExpr("id", "INT(NULL) AS points", "1 AS score")
    return before, ids.selectExpr(
        "id", "IF(id = 7, 1, NULL) AS points", "IF(id = 7, NULL, 1) AS score"
    )


def test_unchanged_rows_skip_full_comparison(spark):
    with mock.patch.object(
        backtest, "_on_one_side", wraps=backtest._on_one_side
    ) as compare_spy:
        assert_same_rows(backtest.diff_runs(*runs(spark)), CHANGES)
    assert compare_spy.call_args.args[0].count() == 2


def test_filter_false_positives_are_not_reported(spark):
    before, after = runs(spark)
    deleted_rows = [("before", row_id, None, 1) for row_id in range(4900, 5000)]
    with mock.patch.object(backtest, "_FILTER_WORDS", 1):
        assert_same_rows(
            backtest.diff_runs(before.union(before), after.filter("id < 4900")),
            CHANGES + deleted_rows,
        )


def test_scores_both_runs_in_one_history_pass_without_counting_rows(spark, golden_data):
    with (
        mock.patch.object(
            scoring, "along_history", wraps=scoring.along_history
        ) as history_spy,
        mock.patch.object(
            backtest, "count_rows", wraps=backtest.count_rows
        ) as count_rows_spy,
    ):
        scoring_run_diff(spark, golden_data)
    assert (history_spy.call_count, count_rows_spy.call_count) == (1, 0)


def test_stored_runs_match_independent_scoring_with_nulls_and_duplicates(
    spark, tmp_path
):
    edge_case_logins = [
        make_login(901, "2026-03-01 09:00:00", user=None),
        make_login(902, "2026-03-01 09:05:00", status=None),
        *[make_login(903, "2026-03-01 09:10:00", location=4)] * 2,
        make_login(903, "2026-03-01 09:20:00"),
    ]
    data_dir = write_tables(
        tmp_path / "data", {**TABLES, LOGINS: [*TABLES[LOGINS], *edge_case_logins]}
    )
    before_settings = ScoringSettings(
        Points(new_device=3), travel_kmh=1e9, dormant_days=1, exempt_first_login=False
    )
    scoring_run_diff(spark, data_dir, str(tmp_path / "runs"), before=before_settings)
    for table, settings in [
        (SCORES_BEFORE, before_settings),
        (SCORES_AFTER, DEFAULT_SETTINGS),
    ]:
        expected = score_logins(open_warehouse(spark, data_dir), settings).select(
            *scoring.VIEW_COLUMNS
        )
        stored = Store(spark, tmp_path / "runs").read(table)
        assert stored.dtypes == expected.dtypes
        assert sorted(map(repr, stored.collect())) == sorted(
            map(repr, expected.collect())
        )


def test_interrupted_diff_commits_neither_run_and_empty_input_returns_no_rows(
    spark, tmp_path, empty_data
):
    with stopped_before_commit():
        scoring_run_diff(spark, empty_data, str(tmp_path))
    assert Store(spark, tmp_path).version == 0
    assert scoring_run_diff(spark, empty_data, str(tmp_path)).isEmpty()
    assert Store(spark, tmp_path).version == 1
