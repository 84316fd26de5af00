"""Per-login features derived from each user's login history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.clock import days_between, hours_between
from loginrisk.functions.geo import distance_km, is_impossible_travel
from loginrisk.functions.logins import (
    is_failed_login,
    login_order_struct,
    login_date,
    login_time,
    is_successful_login,
)
from loginrisk.operators.joins import broadcast_if_small, skew_join, join_on_ids
from loginrisk.operators.slices import WindowMeasure, SliceBoundaries, before, whole
from loginrisk.schema import LOGIN_ORDER
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.tables import Warehouse

# Sorting by date first does not change the order, but lets the per-date windows reuse the sort.
_HISTORY_ORDER = ("login_date", *LOGIN_ORDER)


def get_history_slices(logins: DataFrame) -> SliceBoundaries:
    """Return slice boundaries for per-user history windows. Logins are counted and sampled only on the first call."""
    return SliceBoundaries.plan(
        logins.withColumn("login_date", login_date()), ["user_id"], _HISTORY_ORDER
    )


def along_history(
    warehouse: Warehouse, *passes: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Inner-join logins to all four dimensions and compute window measures over each user's history.

    A measure may use the login's own columns, its ``login_date`` and the results of an earlier pass. The windows
    and the user join share one shuffle; each further pass adds a shuffle only if there are hot users.
    The user join can be deferred because an unknown user's logins do not affect any other user's history.
    Locations and applications are semi-joined first and their attributes added last, to keep the sorted rows narrow.
    Callers that need no device attributes can pass just the device IDs to avoid shuffling the logins by device.
    """
    logins = warehouse.logins.withColumn("login_date", login_date())
    slices = get_history_slices(warehouse.logins)
    locations = broadcast_if_small(warehouse.locations)
    applications = broadcast_if_small(warehouse.applications)
    df = logins.join(locations, "location_id", "left_semi").join(
        applications, "application_id", "left_semi"
    )
    if warehouse.devices.columns == ["device_id"]:
        df = join_on_ids(df, warehouse.devices, source=logins)
    else:
        df = skew_join(df, warehouse.devices, ["device_id"], source=logins)
    for measures in passes:
        df = slices.window(df, measures)
    if not passes:
        df = slices.spread(df)
    return (
        slices.join(df, warehouse.users)
        .drop(slices.column)
        .join(locations, "location_id")
        .join(applications, "application_id")
    )


def previous_location(condition: Column) -> WindowMeasure:
    """Build a measure for the time and location of the user's previous login that satisfies ``condition``."""
    return before(F.max, F.when(condition, login_order_struct("location_id")))


def first_at_timestamp(*columns: str) -> WindowMeasure:
    """Build a measure for a struct of ``columns`` from the user's first login at the current timestamp.

    That login is preceded only by logins with strictly earlier timestamps.
    """
    return whole(F.min, F.struct("event_id", *columns), "login_date", "event_timestamp")


def with_trip(
    history: DataFrame, previous_login: Column, locations: DataFrame
) -> DataFrame:
    """Add a ``trip`` struct (``km``, ``hours``, ``from_city``) for travel from a ``previous_location`` to this login.

    The distance is null if either location lacks a coordinate; there is no fallback to an older login.
    """
    origin = F.col("start")
    trip = F.struct(
        distance_km(origin, F.struct("latitude", "longitude")).alias("km"),
        hours_between(previous_login["event_timestamp"], login_time()).alias("hours"),
        origin["city"].alias("from_city"),
    )
    origins = locations.select(
        F.col("location_id").alias("start_id"),
        F.struct(*locations.columns).alias("start"),
    )
    joined = history.join(
        broadcast_if_small(origins),
        previous_login["location_id"] == F.col("start_id"),
        "left",
    )
    return joined.withColumn("trip", trip).drop("start_id", "start")


def login_history_measures() -> dict[str, WindowMeasure]:
    """Return the measures used to derive evidence. History includes all logins; travel uses only successful ones."""
    return {
        "previous_login_at": before(F.max, login_time()),
        "previous_success": previous_location(is_successful_login()),
        "failures_same_day": whole(
            F.sum, is_failed_login().cast("bigint"), "login_date"
        ),
        "device_first_at": whole(F.min, login_time(), "device_id"),
        "location_first_at": whole(F.min, login_time(), "location_id"),
    }


def travel_flag(settings: ScoringSettings) -> Column:
    """Flag impossible travel for successful logins. This is the only evidence column that depends on the settings."""
    return F.when(
        is_successful_login(),
        is_impossible_travel(F.col("distance_km"), F.col("hours_since_prev"), settings),
    )


def with_travel_evidence(
    history: DataFrame, locations: DataFrame, settings: ScoringSettings
) -> DataFrame:
    """Add four travel columns comparing each successful login with ``previous_success``; null for other logins."""
    trip = F.when(is_successful_login(), F.col("trip"))
    return (
        with_trip(history, F.col("previous_success"), locations)
        .withColumns(
            {
                "distance_km": trip["km"],
                "hours_since_prev": trip["hours"],
                "prev_city": trip["from_city"],
            }
        )
        .withColumn("impossible_travel_flag", travel_flag(settings))
        .drop("trip")
    )


def with_evidence(
    history: DataFrame,
    locations: DataFrame,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Derive the evidence columns used by the scoring rules from ``login_history_measures``."""
    return with_travel_evidence(history, locations, settings).withColumns(
        {
            "device_seen_before": F.col("device_first_at") < login_time(),
            "location_seen_before": F.col("location_first_at") < login_time(),
            "days_since_last_login": days_between(
                F.col("previous_login_at"), login_time()
            ),
        }
    )
