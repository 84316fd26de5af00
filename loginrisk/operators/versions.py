"""Account version history (SCD Type 2) and as-of joins from logins to account versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.clock import timestamp_ntz_literal
from loginrisk.operators.slices import before, with_window_measures, position, through
from loginrisk.schema import LOGINS
from loginrisk.sources.scratch import materialize

TRACKED_COLUMNS = ("full_name", "department", "role")
_TIME_ORDER_COLUMNS = ["is_dated", "moment"]


def _build_time_sort_keys(timestamp_column: str) -> dict[str, Column]:
    """Build non-null sort keys for a timestamp column. A null timestamp is an unbounded start and sorts first."""
    return {
        "is_dated": F.isnotnull(timestamp_column).cast("int"),
        "moment": F.coalesce(
            timestamp_column, timestamp_ntz_literal(datetime(1970, 1, 1))
        ),
    }


def build_account_versions(states: DataFrame) -> DataFrame:
    """Deduplicate each user's consecutive identical ``states``, then assign version numbers and validity intervals.

    A null ``changed_at`` marks the account's initial state. Timestamp ties are resolved by the highest ``change_id``.
    """
    state = F.struct("username", *TRACKED_COLUMNS)
    latest_per_timestamp = materialize(
        states.groupBy("user_id", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by(state, F.struct("change_id")).alias("state"))
        .withColumns(_build_time_sort_keys("valid_from"))
    )
    states_with_previous = with_window_measures(
        latest_per_timestamp,
        ["user_id"],
        _TIME_ORDER_COLUMNS,
        previous=before(F.max, F.struct(*_TIME_ORDER_COLUMNS, "state")),
    )
    changed_states = materialize(
        states_with_previous.filter(
            ~F.col("state").eqNullSafe(F.col("previous.state"))
        ).drop("previous")
    )
    versions = materialize(
        with_window_measures(
            changed_states, ["user_id"], _TIME_ORDER_COLUMNS, version_no=position()
        )
    )
    version_ends = versions.select(
        "user_id", F.col("version_no") - 1, "valid_from"
    ).toDF("user_id", "version_no", "valid_to")
    return versions.join(version_ends, ["user_id", "version_no"], "left").select(
        "user_id", F.col("version_no").cast("int"), "state.*", "valid_from", "valid_to"
    )


def join_versions_as_of_login(logins: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the ``version_no``, department and role valid at each login's timestamp, or nulls if no version applies.

    Versions and logins are unioned into one sorted timeline, so an account's cost grows with the sum of its logins
    and versions rather than their product.
    """
    version = F.struct("version_no", "department", "role").alias("version")
    version_starts = versions.withColumns(_build_time_sort_keys("valid_from")).select(
        "user_id", *_TIME_ORDER_COLUMNS, version
    )
    timeline = (
        logins.withColumns(
            {**_build_time_sort_keys("event_timestamp"), "is_login": F.lit(1)}
        )
        .unionByName(version_starts, allowMissingColumns=True)
        .fillna(0, ["is_login", "event_id"])
    )
    forward_filled = with_window_measures(
        timeline,
        ["user_id"],
        [*_TIME_ORDER_COLUMNS, "is_login", "event_id"],
        held=through(F.max, F.col("version")),
    )
    return forward_filled.filter("is_login = 1").select(*LOGINS.columns, "held.*")
