"""Check that jobs that modify stored tables are idempotent and safe to restart after an interruption."""

from __future__ import annotations

from datetime import date

import pytest

from loginrisk import Store, open_warehouse, score_logins
from loginrisk.functions.logins import login_date
from loginrisk.operators.baselines import compute_daily_baselines
from loginrisk.plans import behavior, daily, derived, feeds, feeds_sql, scoring
from loginrisk.sources.stored_warehouse import replace_warehouse
from tests.golden import EXPECTED_SCORES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    sql_rows,
    stopped_before_commit,
)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "store")


def read_stored_event_ids(spark, path: str) -> list[int]:
    return sorted(row.event_id for row in open_warehouse(spark, path).logins.collect())


def test_feed_append_is_idempotent(spark, awkward_data, target):
    feeds.feed_append(spark, awkward_data, target)
    rerun_result = feeds.feed_append(spark, awkward_data, target)
    outcomes = assert_matches_sql(
        rerun_result, awkward_data, feeds_sql.DELIVERY_OUTCOMES
    )
    appended_ids = [
        event_id for _, event_id, outcome in outcomes if outcome == "appended"
    ]
    assert read_stored_event_ids(spark, target) == sorted(
        read_stored_event_ids(spark, awkward_data) + appended_ids
    )
    quarantined = (
        Store(spark, target)
        .read(feeds.INVALID_DELIVERIES)
        .select("delivery_id", "event_id", "problem")
    )
    assert_same_rows(
        quarantined,
        [row for row in outcomes if row[2] not in ("appended", "duplicate")],
    )


def test_surrogate_keys_are_stable_across_reruns(spark, awkward_data, target):
    feeds.assign_event_keys(spark, awkward_data, target)
    rerun_result = feeds.assign_event_keys(spark, awkward_data, target)
    keyed_rows = assert_matches_sql(
        rerun_result, awkward_data, feeds_sql.KEYED_DELIVERIES
    )
    assert read_stored_event_ids(spark, target) == read_stored_event_ids(
        spark, awkward_data
    ) + sorted(row[1] for row in keyed_rows)


def test_user_upsert_is_idempotent(spark, awkward_data, target):
    first_result = collect_rows(feeds.user_upsert(spark, awkward_data, target))
    assert_same_rows(
        feeds.user_upsert(spark, awkward_data, target),
        [(*row[:-1], "unchanged") for row in first_result],
    )
    problems = (
        Store(spark, target)
        .read(feeds.INVALID_USER_CHANGES)
        .select("problem")
        .distinct()
    )
    assert sorted(collect_rows(problems)) == [("missing_value",), ("too_long",)]


def test_derived_tables_stay_in_sync_with_logins(spark, awkward_data, target):
    feeds.assign_event_keys(spark, awkward_data, target)
    derived.store_scores(Store(spark, target), scoring.STRICT_SETTINGS)
    behavior.daily_user_baseline(spark, target, target)

    feeds.feed_append(spark, awkward_data, target)
    score_changes = collect_rows(feeds.late_event_rescore(spark, awkward_data, target))
    run_no = Store(spark, target).version
    assert (
        score_changes
        and feeds.late_event_rescore(spark, awkward_data, target).isEmpty()
    )

    store = Store(spark, target)
    warehouse = open_warehouse(spark, target)
    assert_same_rows(
        store.read(derived.SCORE_CHANGES).filter(f"run_no = {run_no}").drop("run_no"),
        score_changes,
    )
    scores = store.read(derived.SCORES)
    assert_same_rows(
        scores, score_logins(warehouse, scoring.STRICT_SETTINGS).select(*scores.columns)
    )
    assert_same_rows(
        store.read(derived.BASELINES), compute_daily_baselines(warehouse.logins)
    )


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, awkward_data, target
):
    replace_warehouse(Store(spark, target), open_warehouse(spark, awkward_data))
    with stopped_before_commit():
        feeds.feed_merge(spark, awkward_data, target)
    assert_same_rows(
        open_warehouse(spark, target).logins, open_warehouse(spark, awkward_data).logins
    )
    feeds.feed_merge(spark, awkward_data, target)
    merged = sql_rows(awkward_data, feeds_sql.MERGED_LOGINS)
    assert_same_rows(
        feeds.feed_merge(spark, awkward_data, target),
        [(*row[:-1], "unchanged") for row in merged],
    )


def test_daily_scoring_is_incremental_and_idempotent(spark, golden, target):
    def score_date_range(start_date: date, end_date: date) -> None:
        logins = golden.logins.filter(login_date().between(start_date, end_date))
        daily.score_closed_days(
            Store(spark, target), golden.with_logins(logins), end_date
        )

    score_date_range(date(2026, 1, 1), date(2026, 4, 29))
    with stopped_before_commit():
        score_date_range(date(2026, 4, 30), date(2026, 4, 30))
    score_date_range(date(2026, 4, 30), date(2026, 4, 30))
    score_date_range(date(2026, 4, 30), date(2026, 4, 30))
    score_date_range(date(2026, 5, 1), date(2026, 6, 30))
    scores = (
        Store(spark, target)
        .read(daily.DAILY_SCORES)
        .select("event_id", "composite_score")
    )
    assert sorted(collect_rows(scores)) == sorted(EXPECTED_SCORES.items())


def test_baseline_partition_overwrite_leaves_other_dates_unchanged(
    spark, golden, golden_data, target
):
    partition_date = date(2026, 3, 2)
    before = collect_rows(behavior.daily_user_baseline(spark, golden_data, target))
    store = Store(spark, target)
    derived.overwrite_baseline_partition(
        store, golden.logins.filter("user_id = 31"), partition_date
    )
    assert_same_rows(
        store.read(derived.BASELINES),
        [row for row in before if row[1] != partition_date or row[0] == 31],
    )
