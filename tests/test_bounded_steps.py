"""Tests that the stages around the history windows also scale task count, not task size, with their input."""

from __future__ import annotations

import re
from unittest import mock

from pyspark.sql import DataFrameWriter

from loginrisk.plans import (
    investigation,
    investigation_sql,
    scoring,
    scoring_sql,
    tuning,
    tuning_sql,
)
from loginrisk.schema import ALLOWLIST
from loginrisk.sources.tables import read_warehouse
from tests.golden import TABLES
from tests.support import assert_matches_sql, write_tables
from tests.test_partitioning import limit_rows_per_task


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_min_shuffle_partitions(
    spark, data_dir: str, job, query: str, task_rows: int | None = None
) -> dict[str, int]:
    """Assert that the job's output matches ``query`` and return the minimum partition count per list of shuffle keys.

    ``task_rows`` defaults to one twelfth of the logins, so the session's 8 shuffle partitions are too few.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    task_rows = task_rows or read_warehouse(spark, data_dir).logins.count() // 12
    with limit_rows_per_task(spark, task_rows), mock.patch.object(
        DataFrameWriter, "parquet", record_plan_and_write
    ):
        result = job(spark, data_dir)
        plans.append(get_physical_plan(result))
        assert_matches_sql(result, data_dir, query)
    min_partitions = {}
    for key_exprs, num_partitions in re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), ", "\n".join(plans)
    ):
        key_names = " ".join(re.findall(r"([a-z_]*[a-z])[_\d]*#", key_exprs))
        min_partitions[key_names] = min(
            int(num_partitions), min_partitions.get(key_names, int(num_partitions))
        )
    return min_partitions


def test_hot_user_timestamp_sort_uses_bounded_tasks(spark, awkward_data, hot_keys):
    partitions = get_min_shuffle_partitions(
        spark,
        awkward_data,
        scoring.trusted_history_scores,
        scoring_sql.TRUSTED_HISTORY_SCORES,
    )
    assert partitions["user_id scope login_date event_timestamp"] > 8


def test_ip_address_deduplication_uses_bounded_tasks(spark, awkward_data):
    partitions = get_min_shuffle_partitions(
        spark, awkward_data, scoring.vpn_aware_travel, scoring_sql.VPN_AWARE_SCORES
    )
    assert partitions["ip_address"] >= 12
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_running_failure_count_needs_no_extra_sort(spark, awkward_data):
    scores = scoring.point_in_time_scores(spark, awkward_data)
    assert get_physical_plan(scores).count(" Sort [") == 3
    assert_matches_sql(scores, awkward_data, scoring_sql.POINT_IN_TIME_SCORES)


def test_hot_user_device_and_location_aggregation_uses_bounded_tasks(
    spark, awkward_data, hot_keys
):
    partitions = get_min_shuffle_partitions(
        spark,
        awkward_data,
        scoring.familiar_travel_scores,
        scoring_sql.FAMILIAR_TRAVEL_SCORES,
    )
    assert min(partitions.values()) > 8


def test_department_queue_ranking_uses_bounded_tasks(spark, awkward_data):
    partitions = get_min_shuffle_partitions(
        spark,
        awkward_data,
        scoring.department_daily_queues,
        scoring_sql.DEPARTMENT_QUEUES,
    )
    assert min(partitions.values()) >= 12


def test_allowlist_aggregation_uses_bounded_tasks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {**TABLES, ALLOWLIST: [(user, 1 + user % 3) for user in range(240)]}
    )
    partitions = get_min_shuffle_partitions(
        spark,
        data_dir,
        scoring.allowlist_travel_scores,
        scoring_sql.ALLOWLIST_SCORES,
        task_rows=4,
    )
    assert partitions["user_id"] > 8


def test_user_aggregation_uses_bounded_tasks(spark, awkward_data, hot_keys):
    partitions = get_min_shuffle_partitions(
        spark, awkward_data, tuning.user_risk_ranking, tuning_sql.USER_RANKING
    )
    assert partitions["user_id username last_at"] >= 12


def test_explained_score_date_partitioning_uses_bounded_tasks(spark, awkward_data):
    partitions = get_min_shuffle_partitions(
        spark, awkward_data, scoring.explained_score_table, scoring_sql.EXPLAINED_SCORES
    )
    assert partitions["login_date"] >= 12


def test_alert_case_grouping_uses_bounded_tasks(spark, awkward_data, hot_keys):
    partitions = get_min_shuffle_partitions(
        spark, awkward_data, investigation.alert_cases, investigation_sql.ALERT_CASES
    )
    assert min(partitions["user_id login_date"], partitions["user_id"]) >= 12


def test_daily_user_counts_use_bounded_tasks(spark, awkward_data, hot_keys):
    partitions = get_min_shuffle_partitions(
        spark,
        awkward_data,
        tuning.static_versus_behavioral,
        tuning_sql.DAILY_ALERT_LOAD,
    )
    assert partitions["user_id login_date"] >= 12
