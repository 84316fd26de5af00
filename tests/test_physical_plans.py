"""Check the physical plan properties that keep scoring fast on large tables."""

from __future__ import annotations

import re
from unittest import mock

from loginrisk import score_logins
from loginrisk.operators import slices
from loginrisk.plans import behavior, scoring
from loginrisk.session import session_conf
from tests.support import get_final_plan


def find_login_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "event_timestamp" in line
    ]


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"([a-z_]*[a-z])[_\d]*#", keys)
        for keys in re.findall(r"Exchange hashpartitioning(.*)", plan)
    ]


def test_scoring_scans_and_shuffles_logins_once(spark, small_data):
    plan = get_final_plan(scoring.risk_scores(spark, small_data))
    (scan,) = find_login_scans(plan)
    assert "ip_address" not in scan
    assert extract_shuffle_keys(plan) == [["user_id"]]
    assert plan.count(" Sort [") == 3
    assert not re.search("Python|SinglePartition|NestedLoop|Cartesian", plan)


def test_large_user_and_device_tables_add_one_login_shuffle(spark, golden):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(score_logins(golden))
    assert sorted(extract_shuffle_keys(plan)) == [
        ["device_id"],
        ["device_id"],
        ["user_id"],
        ["user_id"],
    ]


def test_windows_partition_hot_users_by_slice(spark, awkward_data, hot_keys):
    shuffle_keys = extract_shuffle_keys(
        get_final_plan(scoring.risk_scores(spark, awkward_data))
    )
    assert shuffle_keys.count(["user_id", "slice"]) == 1
    assert ["user_id"] not in shuffle_keys


def test_table_is_sampled_for_hot_keys_only_once(spark, awkward_data, hot_keys):
    scoring.risk_scores(spark, awkward_data)
    with mock.patch.object(slices, "draw_probes") as draw_probes_mock:
        scoring.priority_queue(spark, awkward_data)
    draw_probes_mock.assert_not_called()


def test_priority_queue_applies_limit_before_ranking(spark, small_data):
    plan = get_final_plan(scoring.priority_queue(spark, small_data))
    assert plan.index("rank(") < plan.index("TakeOrderedAndProject(limit=20")
    assert "Exchange SinglePartition" not in plan


def test_travel_report_pushes_success_filter_down_to_scan(spark, small_data):
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (scan,) = find_login_scans(
            get_final_plan(behavior.impossible_trips(spark, small_data))
        )
    assert "EqualTo(login_status,success)" in scan


def test_user_filter_is_pushed_down_to_scan(spark, golden):
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (scan,) = find_login_scans(
            get_final_plan(score_logins(golden).filter("user_id = 6"))
        )
    assert "EqualTo(user_id,6)" in scan
