"""Scoring variants, each computed and returned alongside the standard score."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.clock import days_between
from loginrisk.functions.columns import all_not_null
from loginrisk.functions.geo import is_impossible_travel
from loginrisk.functions.logins import (
    is_failed_login,
    login_order_struct,
    login_time,
    is_successful_login,
)
from loginrisk.operators.history import (
    along_history,
    first_at_timestamp,
    login_history_measures,
    previous_location,
    with_evidence,
    with_trip,
)
from loginrisk.operators.partitioning import materialize_with_scaled_shuffle
from loginrisk.operators.rules import apply_rules, risk_tier
from loginrisk.operators.scoring import score_logins
from loginrisk.operators.slices import before, through, whole
from loginrisk.operators.travel import with_vpn_listing
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.tables import Warehouse


def _score_and_tier(
    prefix: str, score: Column, settings: ScoringSettings
) -> list[Column]:
    return [
        score.alias(f"{prefix}_score"),
        risk_tier(score, settings).alias(f"{prefix}_tier"),
    ]


def _suppress_travel_points(
    scores: DataFrame, is_exempt: Column, settings: ScoringSettings
) -> DataFrame:
    travel_points = F.col("pts_impossible_travel")
    adjusted_score = F.col("composite_score") - F.when(
        F.col("suppressed"), travel_points
    ).otherwise(0)
    return scores.withColumn(
        "suppressed", ((travel_points > 0) & is_exempt).eqNullSafe(True)
    ).select(
        "event_id",
        "composite_score",
        "suppressed",
        *_score_and_tier("adjusted", adjusted_score, settings),
    )


def score_at_login_time(
    warehouse: Warehouse, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute point-in-time scores, so failures later in the day do not count against a login."""
    running_failures = through(F.sum, is_failed_login().cast("bigint"), "login_date")
    burst_points = F.when(
        F.col("failures_so_far") >= settings.many_failures,
        settings.points.many_failures,
    )
    live_score = (
        F.col("composite_score")
        - F.col("pts_many_failures")
        + burst_points.otherwise(0)
    )
    return score_logins(warehouse, settings, failures_so_far=running_failures).select(
        "event_id",
        "composite_score",
        "failures_so_far",
        *_score_and_tier("live", live_score, settings),
    )


def score_on_trusted_history(
    warehouse: Warehouse, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score logins using only strictly earlier successes to determine known devices, known locations and dormancy."""
    success_time = F.when(is_successful_login(), login_time())
    first_success_measures = {
        "device_trusted_from": whole(F.min, success_time, "device_id"),
        "location_trusted_from": whole(F.min, success_time, "location_id"),
    }
    prior_success_measures = {"earlier": first_at_timestamp("previous_success")}
    history = along_history(
        warehouse,
        {**login_history_measures(), **first_success_measures},
        prior_success_measures,
    )

    trusted_evidence = apply_rules(
        with_evidence(history, warehouse.locations, settings), settings
    ).withColumns(
        {
            "standard_score": F.col("composite_score"),
            "device_seen_before": (
                F.col("device_trusted_from") < login_time()
            ).eqNullSafe(True),
            "location_seen_before": (
                F.col("location_trusted_from") < login_time()
            ).eqNullSafe(True),
            "days_since_last_login": days_between(
                F.col("earlier.previous_success.event_timestamp"), login_time()
            ),
        }
    )
    return apply_rules(trusted_evidence, settings).select(
        "event_id",
        F.col("standard_score").alias("composite_score"),
        F.col("device_seen_before").alias("device_trusted"),
        F.col("location_seen_before").alias("location_trusted"),
        F.col("days_since_last_login").alias("days_since_success"),
        *_score_and_tier("trusted", F.col("composite_score"), settings),
    )


def score_with_allowlist(
    warehouse: Warehouse,
    allowlist: DataFrame,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score logins, suppressing travel points for trips between two of the user's allowlisted locations.

    The allowlist is joined to the user dimension as an array, with at most one element per known location.
    """
    approved_locations = (
        allowlist.join(warehouse.locations, "location_id", "left_semi")
        .groupBy("user_id")
        .agg(F.collect_set("location_id").alias("approved"))
    )
    users = materialize_with_scaled_shuffle(
        warehouse.users.join(approved_locations, "user_id", "left"),
        warehouse.users,
        allowlist,
    )
    scores = score_logins(replace(warehouse, users=users), settings)
    is_origin_approved = F.array_contains(
        "approved", F.col("previous_success.location_id")
    )
    is_destination_approved = F.array_contains("approved", F.col("location_id"))
    return _suppress_travel_points(
        scores, is_origin_approved & is_destination_approved, settings
    )


def score_with_familiar_places(
    warehouse: Warehouse,
    settings: ScoringSettings = DEFAULT_SETTINGS,
    familiar_after_days: float = 7,
    min_trip_hours: float = 1,
) -> DataFrame:
    """Score logins, suppressing travel points for trips between two of the user's familiar locations.

    A location becomes familiar ``familiar_after_days`` days after the user's first successful login there, so no
    allowlist is needed. Trips shorter than ``min_trip_hours`` keep their points, even between familiar locations.
    """
    first_success_measures = {
        "settled_at": whole(
            F.min, F.when(is_successful_login(), login_time()), "location_id"
        )
    }
    origin_measures = {
        "departure": before(
            F.max, F.when(is_successful_login(), login_order_struct("settled_at"))
        )
    }
    history = along_history(
        warehouse,
        {**login_history_measures(), **first_success_measures},
        origin_measures,
    )
    known_days = days_between(
        F.greatest("settled_at", "departure.settled_at"), login_time()
    )
    is_exempt = (known_days >= familiar_after_days) & (
        F.col("hours_since_prev") >= min_trip_hours
    )
    scores = apply_rules(
        with_evidence(history, warehouse.locations, settings), settings
    )
    return _suppress_travel_points(scores, is_exempt, settings)


def score_without_vpn_travel(
    warehouse: Warehouse,
    vpn_exits: DataFrame,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score logins, excluding VPN logins from the travel check because they do not reflect the user's location."""
    tagged_logins = with_vpn_listing(warehouse.logins, vpn_exits).withColumn(
        "via_vpn", all_not_null("vpn")
    )
    is_non_vpn_success = is_successful_login() & ~F.col("via_vpn")
    scores = score_logins(
        warehouse.with_logins(tagged_logins),
        settings,
        previous_direct=previous_location(is_non_vpn_success),
    )
    scores = with_trip(scores, F.col("previous_direct"), warehouse.locations)
    travel_flag = is_non_vpn_success & is_impossible_travel(
        F.col("trip.km"), F.col("trip.hours"), settings
    )
    travel_points = F.when(
        F.col("travel_flag"), settings.points.impossible_travel
    ).otherwise(0)
    adjusted_score = (
        F.col("composite_score") - F.col("pts_impossible_travel") + travel_points
    )
    return scores.withColumn("travel_flag", travel_flag).select(
        "event_id",
        "composite_score",
        "via_vpn",
        "travel_flag",
        *_score_and_tier("adjusted", adjusted_score, settings),
    )
