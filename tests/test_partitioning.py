"""Check that jobs scale task count rather than task size as input grows, without changing their results."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from loginrisk.operators.joins import hash_join, skew_join
from loginrisk.operators.partitioning import TASK_ROWS_SETTING
from loginrisk.operators.slices import with_window_measures, position
from loginrisk.plans import daily, investigation, learning, scoring, tuning
from loginrisk.session import session_conf
from loginrisk.sources.tables import read_warehouse
from tests.support import assert_same_rows, get_final_plan, collect_rows


def limit_rows_per_task(spark, max_rows: int):
    """Simulate large-table planning by disabling automatic broadcast joins and capping the rows per task."""
    return session_conf(
        spark,
        {
            TASK_ROWS_SETTING: str(max_rows),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def count_rows_per_partition(df) -> list[int]:
    return [
        row_count
        for _, row_count in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]


@contextmanager
def stage_sizes(spark):
    """Yield a list that is populated on exit with the task count of each stage run in the block.

    File listing is kept on the driver so that it adds no stages.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_conf(
            spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}
        ):
            yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        task_counts += [
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        ]


@pytest.mark.parametrize("row_count", [20_000, 60_000])
def test_window_partition_size_stays_bounded_as_input_grows(spark, row_count):
    df = spark.range(row_count).selectExpr("id", "id div 4 AS key")
    with limit_rows_per_task(spark, 5000):
        partition_sizes = count_rows_per_partition(
            with_window_measures(df, ["key"], ["id"], number=position()).filter(
                "number = id % 4 + 1"
            )
        )
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 1600


def test_skew_join_bounds_partition_size(spark):
    df = spark.range(60_000).selectExpr("id", "id div 4 AS key")
    with limit_rows_per_task(spark, 2000):
        partition_sizes = count_rows_per_partition(
            skew_join(df, spark.range(15_000).toDF("key"), ["key"], spread_by="id")
        )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 2500


def test_hash_join_avoids_sort_and_bounds_partition_size(spark):
    df = spark.range(60_000)
    lookup_df = spark.range(15_000).selectExpr("id * 4 AS id", "id AS detail")
    with limit_rows_per_task(spark, 2000):
        joined = hash_join(df, lookup_df, "id")
        plan = get_final_plan(joined)
        partition_sizes = count_rows_per_partition(joined)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert sum(partition_sizes) == 15_000 and max(partition_sizes) < 600


@pytest.mark.parametrize(
    "job",
    [
        learning.verdict_classifier,
        learning.affinity_discounted_scores,
        scoring.trusted_history_scores,
        scoring.vpn_aware_travel,
        scoring.point_in_time_scores,
        scoring.familiar_travel_scores,
        scoring.department_daily_queues,
        scoring.allowlist_travel_scores,
        tuning.user_risk_ranking,
        tuning.rule_effectiveness,
        learning.score_calibration,
        scoring.explained_score_table,
        daily.incremental_daily_scoring,
        investigation.alert_cases,
        tuning.static_versus_behavioral,
    ],
)
def test_job_scales_beyond_default_shuffle_partitions_with_same_result(
    spark, awkward_data, job
):
    expected = collect_rows(job(spark, awkward_data))
    with limit_rows_per_task(
        spark, read_warehouse(spark, awkward_data).logins.count() // 7
    ), stage_sizes(spark) as task_counts:
        assert_same_rows(job(spark, awkward_data), expected)
    assert max(task_counts) >= 24
