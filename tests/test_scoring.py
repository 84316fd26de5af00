"""Tests for risk scores, tiers, reasons and the priority queue against logins with known results."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loginrisk import Points, ScoringSettings, publish_scores, score_logins
from loginrisk.functions.geo import distance_km
from loginrisk.operators.backtest import diff_runs
from loginrisk.operators.slices import before
from loginrisk.plans import scoring, scoring_sql, tuning, tuning_sql
from loginrisk.schema import LOGINS
from loginrisk.session import session_conf
from tests.golden import EXPECTED_SCORES
from tests.support import assert_matches_sql, frame, collect_rows


def test_scores_and_tiers(golden):
    scores = score_logins(golden).collect()
    assert {row.event_id: row.composite_score for row in scores} == EXPECTED_SCORES
    assert Counter(row.risk_tier for row in scores) == {
        "CRITICAL": 2,
        "HIGH": 4,
        "MEDIUM": 10,
        "LOW": 20,
    }


def test_impossible_travel_evidence(golden):
    evidence_df = score_logins(golden).select(
        "event_id", "impossible_travel_flag", "distance_km", "prev_city"
    )
    travel_by_event = {
        event_id: tuple(rest) for event_id, *rest in evidence_df.collect()
    }
    assert travel_by_event[10] == (False, None, None)
    assert travel_by_event[11] == (None, None, None)
    assert travel_by_event[12] == (True, pytest.approx(10847.845, abs=1e-3), "London")
    assert travel_by_event[31] == (False, None, "Unmapped")


def test_antipodal_distance_is_half_earth_circumference(spark):
    latitude = (F.col("id") / 100).cast("decimal(9,6)")
    start = F.struct(latitude.alias("latitude"), F.lit(10).alias("longitude"))
    end = F.struct((-latitude).alias("latitude"), F.lit(-170).alias("longitude"))
    min_max_km = (
        spark.range(9001)
        .select(distance_km(start, end).alias("km"))
        .agg(F.min("km"), F.max("km"))
        .first()
    )
    assert list(min_max_km) == pytest.approx([math.pi * 6371] * 2)


def test_publish_scores_creates_and_replaces_view(spark, golden):
    max_score_query = "SELECT max(composite_score) FROM risk_scores"
    publish_scores(golden)
    assert collect_rows(spark.sql(max_score_query)) == [(85,)]
    publish_scores(golden, ScoringSettings(Points(failed_login=100)))
    assert collect_rows(spark.sql(max_score_query)) == [(175,)]


def test_diff_runs_returns_changed_added_and_removed_logins(spark):
    before_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, 'a'), (3, 'a') AS run(event_id, city)"
    )
    after_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, 'A'), (4, NULL) AS run(event_id, city)"
    )
    expected = [
        ("after", 2, "A"),
        ("after", 4, None),
        ("before", 2, "a"),
        ("before", 3, "a"),
    ]
    assert sorted(collect_rows(diff_runs(before_df, after_df))) == expected
    assert diff_runs(before_df, before_df).isEmpty()


def test_default_settings_produce_expected_scores(spark, golden_data):
    scores_df = scoring.configured_scores(spark, golden_data).select(
        "event_id", "composite_score"
    )
    assert dict(collect_rows(scores_df)) == EXPECTED_SCORES


def test_settings_round_trip_and_reject_invalid_values():
    assert (
        ScoringSettings.from_dict(scoring.STRICT_SETTINGS.to_dict())
        == scoring.STRICT_SETTINGS
    )
    assert (
        ScoringSettings.from_dict({"points": {"after_hours": 0}}).points.new_device
        == 20
    )
    for invalid_settings in (
        {"high_from": 10},
        {"first_late_hour": 25},
        {"points": {"new_device": -1}},
    ):
        with pytest.raises(ValueError):
            ScoringSettings.from_dict(invalid_settings)


def test_scores_match_sql_with_ansi_broadcast_and_aqe_disabled(spark, awkward_data):
    conf = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_conf(spark, conf):
        assert_matches_sql(
            scoring.risk_scores(spark, awkward_data),
            awkward_data,
            scoring_sql.RISK_SCORES,
        )


def test_reports_handle_empty_warehouse(spark, empty_data):
    assert scoring.priority_queue(spark, empty_data).isEmpty()
    assert tuning.risk_rollup(spark, empty_data).isEmpty()
    rules = assert_matches_sql(
        tuning.rule_effectiveness(spark, empty_data),
        empty_data,
        tuning_sql.RULE_EFFECTIVENESS,
    )
    thresholds = assert_matches_sql(
        tuning.threshold_sweep(spark, empty_data),
        empty_data,
        tuning_sql.THRESHOLD_SWEEP,
    )
    assert (len(rules), len(thresholds)) == (8, 30)
