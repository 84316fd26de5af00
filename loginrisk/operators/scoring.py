"""Score each login against the user's login history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loginrisk.operators.history import (
    along_history,
    login_history_measures,
    travel_flag,
    with_evidence,
)
from loginrisk.operators.rules import POINT_COLUMNS, Rule, apply_rules
from loginrisk.operators.slices import WindowMeasure
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.tables import Warehouse

SCORE_COLUMNS = ("composite_score", "risk_tier", *POINT_COLUMNS)
CONTEXT_COLUMNS = (
    "username",
    "device_fingerprint",
    "city",
    "country",
    "app_name",
    "sensitivity_level",
    "event_timestamp",
    "login_status",
)
EVIDENCE_COLUMNS = (
    "device_seen_before",
    "location_seen_before",
    "days_since_last_login",
    "failures_same_day",
    "impossible_travel_flag",
    "distance_km",
    "hours_since_prev",
    "prev_city",
)
VIEW_COLUMNS = ("event_id", *CONTEXT_COLUMNS, *SCORE_COLUMNS, *EVIDENCE_COLUMNS)


def score_logins(
    warehouse: Warehouse,
    settings: ScoringSettings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] | None = None,
    **extra_measures: WindowMeasure,
) -> DataFrame:
    """Return every login that matches all four dimensions, with its ids, attributes, evidence, points and tier.

    ``rules`` replaces the standard rules. ``extra_measures`` are computed over the user's history in the same
    shuffle and added as columns that the rules can reference. Spark computes only the columns that are selected.
    """
    history = along_history(warehouse, {**login_history_measures(), **extra_measures})
    return apply_rules(
        with_evidence(history, warehouse.locations, settings), settings, rules
    )


def rescore_with_settings(scores: DataFrame, settings: ScoringSettings) -> DataFrame:
    """Rescore logins with new settings, reusing the evidence in ``scores`` instead of recomputing it from history."""
    return apply_rules(
        scores.withColumn("impossible_travel_flag", travel_flag(settings)), settings
    )


def publish_scores(
    warehouse: Warehouse,
    settings: ScoringSettings = DEFAULT_SETTINGS,
    view_name: str = "risk_scores",
) -> DataFrame:
    """Create or replace the temporary view ``view_name`` with the scores, and return them."""
    scores = score_logins(warehouse, settings).select(*VIEW_COLUMNS)
    scores.createOrReplaceTempView(view_name)
    return scores
