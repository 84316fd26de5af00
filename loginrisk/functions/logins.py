"""Column expressions for login events.

Statuses and sensitivity levels are matched exactly: ``locked`` or ``FAILURE`` is neither a success nor a failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loginrisk.schema import LOGIN_ORDER
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings


def is_successful_login() -> Column:
    return F.col("login_status") == "success"


def is_failed_login() -> Column:
    return F.col("login_status") == "failure"


def is_high_sensitivity() -> Column:
    return F.col("sensitivity_level").eqNullSafe("high")


def has_ip_address() -> Column:
    return F.col("ip_address") != ""


def login_time() -> Column:
    return F.col("event_timestamp")


def login_date() -> Column:
    return login_time().cast("date").alias("login_date")


def login_hour() -> Column:
    return F.hour(login_time()).alias("login_hour")


def after_hours(settings: ScoringSettings = DEFAULT_SETTINGS) -> Column:
    return ~F.hour(login_time()).between(
        settings.first_working_hour, settings.first_late_hour - 1
    )


def login_order_struct(*columns: str) -> Column:
    """Return a struct that sorts by ``LOGIN_ORDER``, so ``min`` gives the earliest login and ``max`` the latest."""
    return F.struct(*LOGIN_ORDER, *columns)
