"""Tests that appends and corrections to large score tables do not shuffle the stored rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from loginrisk import Store
from loginrisk.plans import daily
from loginrisk.session import session_conf


@pytest.fixture
def plans(spark):
    """Capture each Parquet write's physical plan by path, with auto-broadcast disabled to simulate large tables."""
    plans_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        plans_by_path[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_conf(spark, conf), mock.patch.object(
        DataFrameWriter, "parquet", record_plan_and_write
    ):
        yield plans_by_path


def find_write_plans(table, plans) -> list[str]:
    return [plan for path, plan in plans.items() if f"/{table.name}/" in path]


def filter_plans_with_shuffle(plans) -> list[str]:
    return [plan for plan in plans if "Exchange hashpartitioning" in plan]


def count_full_scans(path: str, plans) -> int:
    lines = [line for plan in plans.values() for line in plan.splitlines()]
    return sum(path in line and "PartitionFilters: []" in line for line in lines)


def test_daily_scores_write_does_not_shuffle_by_constant_run_number(
    spark, tmp_path, golden, plans
):
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    daily.score_closed_days(Store(spark, tmp_path), golden, date(2030, 1, 1))
    (plan,) = find_write_plans(daily.DAILY_SCORES, plans)
    assert "Exchange" not in plan
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )
