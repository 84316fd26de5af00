"""Check the models against independent reference solutions and evaluate them on held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loginrisk import Store, open_warehouse
from loginrisk.models import anomaly, segments
from loginrisk.operators.rules import POINT_COLUMNS
from loginrisk.plans import backtesting_sql, learning, scoring_sql, tuning_sql
from loginrisk.schema import LOGINS
from loginrisk.session import session_conf
from tests.support import assert_same_rows, frame, make_login, collect_rows, sql_rows


def roc_area(positives, negatives) -> float:
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def test_rule_weights_reach_same_minimum_as_newtons_method(spark, awkward_data):
    query = f"SELECT {scoring_sql.POINT_COLUMNS_SQL}, 1, confirmed FROM {scoring_sql.SCORED} JOIN {tuning_sql.LABELS}"
    examples = (
        np.array(sql_rows(awkward_data, f"{query} USING (event_id)")) > 0
    ).astype(float)
    x = examples[:, :-1]
    y = examples[:, -1]
    l2_penalty = np.array([0.01] * 8 + [0])

    def objective(weights) -> float:
        return (
            np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))
            + l2_penalty @ weights**2 / 2
        )

    newton_weights = np.zeros(9)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ newton_weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(l2_penalty)
        newton_weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + l2_penalty * newton_weights
        )

    rows_by_term = {
        row.term: row
        for row in learning.learned_rule_weights(spark, awkward_data).collect()
    }
    terms = [rows_by_term[name] for name in (*POINT_COLUMNS, "intercept")]
    assert (
        objective(np.array([term.weight for term in terms])) - objective(newton_weights)
        < 1e-6
    )
    assert [term.examples for term in terms] == list(x.sum(axis=0))


def test_supervised_models_return_empty_or_default_results_without_verdicts(
    spark, golden_data
):
    assert learning.learned_rule_weights(spark, golden_data).isEmpty()
    assert learning.score_calibration(spark, golden_data).isEmpty()
    assert sorted(collect_rows(learning.verdict_classifier(spark, golden_data))) == [
        (14, 50, 0.5),
        (23, 35, 0.5),
    ]


def test_classifier_separates_held_out_verdicts_and_is_deterministic(
    spark, medium_data, tmp_path
):
    predictions = collect_rows(
        learning.verdict_classifier(spark, medium_data, str(tmp_path))
    )
    holdout_query = f"""
        SELECT event_id, composite_score FROM {scoring_sql.SCORED} QUALIFY login_date > max(login_date) OVER () - 30"""
    assert_same_rows(
        [row[:2] for row in predictions], sql_rows(medium_data, holdout_query)
    )

    labels = dict(sql_rows(medium_data, f"FROM {tuning_sql.LABELS}"))
    auc = roc_area(
        *[
            [row[2] for row in predictions if labels.get(row[0]) is label]
            for label in (True, False)
        ]
    )
    assert auc >= 0.8
    assert Store(spark, tmp_path).read(
        learning.CLASSIFIER_QUALITY
    ).first().roc_area == pytest.approx(auc, abs=0.005)
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(learning.verdict_classifier(spark, medium_data), predictions)


def test_segments_have_low_inertia_and_centroids_are_stored(
    spark, medium_data, tmp_path
):
    users = np.array(
        collect_rows(learning.behavior_segments(spark, medium_data, str(tmp_path)))
    )
    features = users[:, 1:5]
    labels = users[:, 5].astype(int)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    stored_centroids = sorted(
        collect_rows(Store(spark, tmp_path).read(learning.SEGMENT_CENTROIDS))
    )
    assert np.allclose([row[2:] for row in stored_centroids], centroids)


def test_feature_ratios_and_clustering_with_fewer_users_than_segments(spark):
    logins = [
        make_login(1, "2025-03-08 05:59:59", status="failure"),
        make_login(2, "2025-03-09 22:00:00", location=2, status="FAILURE"),
        make_login(3, "2025-03-10 06:00:00", location=3),
        make_login(4, "2025-03-10 23:00:00", location=4),
        make_login(5, "2025-03-10 12:00:00", location=None),
        *[
            make_login(10 + n, "2025-03-10 12:00:00", user=user)
            for n, user in enumerate([2, 3, None])
        ],
    ]
    features = segments.build_segment_features(frame(spark, LOGINS, logins))
    first, second, third = sorted(collect_rows(segments.segment_users(features)))
    assert first[:5] == (1, 0.75, 0.5, 0.25, 0.75)
    assert second[1:] == third[1:] and first[5] != second[5]


def test_anomaly_model_ranks_injected_logins_above_real_logins(
    spark, medium_data, tmp_path
):
    scores = collect_rows(
        learning.login_anomaly_model(spark, medium_data, str(tmp_path))
    )
    enriched_sql = scoring_sql.build_enriched_logins_sql(
        f"({backtesting_sql.BACKTEST_LOGINS})"
    )
    expected = sql_rows(
        medium_data, f"SELECT event_id, user_id, incident_id FROM {enriched_sql}"
    )
    assert_same_rows([row[:3] for row in scores], expected)
    assert np.isfinite([row[3] for row in scores]).all()
    auc = roc_area(
        [row[3] for row in scores if row[2] is not None],
        [row[3] for row in scores if row[2] is None],
    )
    assert auc >= 0.8
    assert Store(spark, tmp_path).read(
        learning.ANOMALY_QUALITY
    ).first().roc_area == pytest.approx(auc, abs=0.005)


def test_anomaly_features_are_independent_of_event_ids(spark, awkward_data):
    warehouse = open_warehouse(spark, awkward_data)
    logins = warehouse.logins.withColumn("identity", F.col("event_id"))
    renumbered = logins.withColumn("event_id", -F.col("event_id"))
    assert_same_rows(
        *[
            anomaly.extract_anomaly_features(warehouse.with_logins(df), "identity")
            for df in (logins, renumbered)
        ]
    )


def test_affinity_model_scores_every_first_use_and_beats_popularity_baseline(
    spark, medium_data, tmp_path
):
    scores = learning.access_affinity_model(spark, medium_data, str(tmp_path)).collect()
    first_uses_query = " UNION ALL ".join(
        f"""SELECT date_trunc('month', min(event_timestamp))::DATE, user_id, '{kind}', {kind}_id
        FROM {scoring_sql.build_enriched_logins_sql()} GROUP BY user_id, {kind}_id"""
        for kind in ("application", "location")
    )
    assert_same_rows(
        [row[:4] for row in scores], sql_rows(medium_data, first_uses_query)
    )
    assert all(0 <= row.affinity <= 1 and row.plausible is not None for row in scores)
    metrics = {
        row.kind: row
        for row in Store(spark, tmp_path).read(learning.AFFINITY_QUALITY).collect()
    }
    assert (
        metrics["application"].foreseen_by_peers
        > metrics["application"].foreseen_by_popularity + 0.1
    )
    assert (
        metrics["location"].foreseen_by_peers
        > 1.2 * metrics["location"].foreseen_by_popularity
    )
