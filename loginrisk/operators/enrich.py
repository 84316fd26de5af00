"""Enrich logins with the user, device, location and application dimensions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.clock import day_of_week
from loginrisk.functions.columns import matching_condition_names
from loginrisk.functions.logins import login_hour, login_time
from loginrisk.operators.joins import broadcast_if_small, skew_join
from loginrisk.schema import APPLICATIONS, DIMENSIONS, LOCATIONS, Table
from loginrisk.sources.tables import Warehouse


def _join_dimensions(
    logins: DataFrame, dimensions: Iterable[tuple[Table, DataFrame]], how: str
) -> DataFrame:
    """Join ``logins`` to each dimension. Its first column must be its key, which salts hot users and devices."""
    joined = logins
    for table, dimension in dimensions:
        if table in (LOCATIONS, APPLICATIONS):
            joined = joined.join(broadcast_if_small(dimension), table.key, how)
        else:
            joined = skew_join(
                joined,
                dimension,
                [table.key],
                how,
                spread_by=logins.columns[0],
                source=logins,
            )
    return joined


def enrich_logins(warehouse: Warehouse) -> DataFrame:
    """Inner-join logins to all four dimensions and add the login hour and day of week."""
    return _join_dimensions(warehouse.logins, warehouse.dimensions(), "inner").select(
        "event_id",
        "user_id",
        "username",
        "device_id",
        "device_fingerprint",
        "location_id",
        "city",
        "country",
        "latitude",
        "longitude",
        "application_id",
        "app_name",
        "sensitivity_level",
        "event_timestamp",
        "login_status",
        login_hour(),
        day_of_week(login_time()).alias("day_of_week"),
    )


def with_unmatched_keys(warehouse: Warehouse, null_is_unmatched: bool) -> DataFrame:
    """Add ``unmatched`` to logins: the names of the foreign key columns with no matching dimension row."""
    key_lookups = [
        (t, df.select(t.key, F.lit(True).alias(f"in_{t.name}")))
        for t, df in warehouse.dimensions()
    ]
    unmatched = matching_condition_names(
        (
            table.key,
            F.isnull(f"in_{table.name}")
            & (F.isnotnull(table.key) | F.lit(null_is_unmatched)),
        )
        for table in DIMENSIONS
    )
    joined = _join_dimensions(warehouse.logins, key_lookups, "left")
    return joined.select(*warehouse.logins.columns, unmatched.alias("unmatched"))


def find_unscorable_logins(warehouse: Warehouse) -> DataFrame:
    """Return the logins excluded from scoring, with the names of their null or unmatched foreign keys."""
    return (
        with_unmatched_keys(warehouse, null_is_unmatched=True)
        .filter(F.size("unmatched") > 0)
        .select("event_id", "user_id", "event_timestamp", "login_status", "unmatched")
    )
