"""Account activity: first uses, inactivity, duplicate records and login sequencing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.clock import DAY, days_between, whole_units_between
from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import (
    login_order_struct,
    login_time,
    is_high_sensitivity,
    is_successful_login,
)
from loginrisk.operators.history import along_history
from loginrisk.operators.ranking import assign_surrogate_keys
from loginrisk.operators.slices import before, with_window_measures, whole
from loginrisk.schema import LOGIN_ORDER, LOGINS
from loginrisk.settings import DEFAULT_SETTINGS
from loginrisk.sources.tables import Warehouse


def summarise_first_uses(logins: DataFrame) -> DataFrame:
    """Return each user's first use, last use and first successful login per device and per location."""
    usage = (
        logins.filter(all_not_null("user_id"))
        .groupBy("user_id", "device_id", "location_id")
        .agg(
            F.count("*").alias("logins"),
            F.min(login_order_struct()).alias("first"),
            F.max("event_timestamp").alias("last_at"),
            F.min(F.when(is_successful_login(), login_time())).alias(
                "first_success_at"
            ),
        )
    )
    items = F.create_map(F.lit("device"), "device_id", F.lit("location"), "location_id")
    return (
        usage.select("*", F.explode(items).alias("kind", "item_id"))
        .filter(all_not_null("item_id"))
        .groupBy("user_id", "kind", "item_id")
        .agg(
            F.sum("logins").alias("logins"),
            F.min("first")["event_timestamp"].alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min("first")["event_id"].alias("first_event_id"),
            F.min("first_success_at").alias("first_success_at"),
        )
    )


def find_reactivations(
    warehouse: Warehouse, dormant_days: float = DEFAULT_SETTINGS.dormant_days
) -> DataFrame:
    """Find logins that follow at least ``dormant_days`` of inactivity and compare each with the previous login."""
    history = along_history(
        warehouse,
        {"previous": before(F.max, login_order_struct("device_id", "location_id"))},
    )
    previous = F.col("previous")
    return history.select(
        "event_id",
        "user_id",
        "event_timestamp",
        "login_status",
        previous["event_id"].alias("previous_event_id"),
        days_between(previous["event_timestamp"], login_time()).alias("silent_days"),
        (previous["device_id"] == F.col("device_id")).alias("same_device"),
        (previous["location_id"] == F.col("location_id")).alias("same_location"),
        is_high_sensitivity().alias("sensitive_app"),
    ).filter(F.col("silent_days") >= dormant_days)


def find_inactive_accounts(
    logins: DataFrame,
    users: DataFrame,
    dormant_days: float = DEFAULT_SETTINGS.dormant_days,
) -> DataFrame:
    """Find accounts never used, or inactive for at least ``dormant_days`` as of the latest login in the dataset."""
    last_login = F.col("last_login_at")
    as_of = F.col("now")
    return (
        users.join(
            logins.groupBy("user_id").agg(
                F.max("event_timestamp").alias("last_login_at")
            ),
            "user_id",
            "left",
        )
        .withColumn("now", logins.agg(F.max("event_timestamp")).scalar())
        .filter(last_login.isNull() | (days_between(last_login, as_of) >= dormant_days))
        .select(
            "user_id",
            "username",
            "department",
            F.when(last_login.isNull(), "never_used")
            .otherwise("dormant")
            .alias("state"),
            last_login,
            whole_units_between(last_login, as_of, DAY).alias("idle_days"),
        )
    )


def find_duplicate_logins(logins: DataFrame) -> DataFrame:
    """Find logins that match a login with a lower ``event_id`` on every other column."""
    with_duplicate_counts = with_window_measures(
        logins,
        LOGINS.columns[1:],
        ["event_id"],
        original_event_id=whole(F.min, F.col("event_id")),
        copies=whole(F.sum, F.lit(1)),
    )
    return with_duplicate_counts.select(
        "event_id", "original_event_id", "copies"
    ).filter("event_id <> original_event_id")


def resequence(logins: DataFrame) -> DataFrame:
    """Assign sequential IDs starting at 1, ordered by user and time, with null users last."""
    user_order = {
        "anonymous": F.isnull("user_id"),
        "known_user": F.coalesce("user_id", F.lit(0)),
    }
    numbered = assign_surrogate_keys(
        logins.withColumns(user_order), "new_event_id", [*user_order, *LOGIN_ORDER]
    )
    return numbered.select("new_event_id", *logins.columns)
