"""Validation, deduplication and change detection for feeds with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.columns import any_of, all_not_null
from loginrisk.operators.enrich import with_unmatched_keys
from loginrisk.operators.ranking import assign_surrogate_keys, get_max_key
from loginrisk.schema import LOGINS, USER_FEED, USERS, Table
from loginrisk.sources.scratch import materialize
from loginrisk.sources.tables import Warehouse, conform_to_schema


def _constraint_violation(table: Table) -> Column:
    missing_required = any_of(
        F.isnull(field.name) for field in table.fields if field.required
    )
    too_long = any_of(
        F.length(field.name) > field.max_length
        for field in table.fields
        if field.max_length
    )
    return F.when(missing_required, "missing_value").when(too_long, "too_long")


def validate_logins(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate deliveries and add ``problem``: the first violated constraint, or null if valid."""
    violation = (
        _constraint_violation(LOGINS)
        .when(F.size("unmatched") > 0, "unknown_reference")
        .when(F.isnull("event_id"), "no_key")
    )
    deliveries = with_unmatched_keys(
        warehouse.with_logins(materialize(feed.distinct())), null_is_unmatched=False
    )
    return deliveries.select(*feed.columns, violation.alias("problem"))


def validate_user_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate directory changes and add ``problem``: the first violated constraint, or null if valid."""
    return feed.distinct().withColumn("problem", _constraint_violation(USER_FEED))


def filter_valid(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(F.isnull("problem")).drop("problem")


def filter_invalid(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(all_not_null("problem"))


def get_latest_records(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest record per key. Uses an aggregation so that hot keys are reduced before the shuffle."""
    latest = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(key).agg(latest.alias("latest")).select("latest.*")


def with_append_outcome(deliveries: DataFrame, logins: DataFrame) -> DataFrame:
    """Add ``outcome``: the ``problem`` if invalid, 'appended' for a new login's first valid delivery, else 'duplicate'."""
    first_deliveries = materialize(
        filter_valid(deliveries)
        .groupBy("event_id")
        .agg(F.min("delivery_id").alias("delivery_id"))
    )
    existing_logins = logins.join(first_deliveries, "event_id", "left_semi")
    appended = first_deliveries.join(existing_logins, "event_id", "left_anti").select(
        "delivery_id", F.lit("appended").alias("outcome")
    )
    outcome = F.coalesce("problem", "outcome", F.lit("duplicate"))
    return deliveries.join(appended, "delivery_id", "left").withColumn(
        "outcome", outcome
    )


def find_changed_rows(
    source: DataFrame, target: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return new or changed source rows, with the matching target row attached as the struct ``old``.

    The semi-join lets Spark filter a large target by a small source without shuffling the target.
    """
    matched = target.join(source, key_columns, "left_semi").select(
        *key_columns, F.struct(*target.columns).alias("old")
    )
    is_changed = any_of(
        ~F.col(name).eqNullSafe(F.col("old")[name]) for name in source.columns
    )
    action = F.when(F.isnull("old"), "inserted").otherwise("updated")
    return (
        source.join(matched, key_columns, "left")
        .filter(is_changed)
        .withColumn("action", action)
    )


def compute_login_changes(deliveries: DataFrame, logins: DataFrame) -> DataFrame:
    """Return the logins to upsert by applying ``find_changed_rows`` to the latest valid delivery of each."""
    latest_logins = materialize(
        get_latest_records(
            filter_valid(deliveries), "event_id", ["delivery_id"]
        ).select(*LOGINS.columns)
    )
    return find_changed_rows(latest_logins, logins, ["event_id"])


def compute_user_changes(
    changes: DataFrame, users: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Return the user rows to upsert, each with its ``action``, from the latest valid change per username."""
    latest_changes = materialize(
        get_latest_records(
            filter_valid(changes), "username", ["changed_at", "change_id"]
        )
    )
    changed_users = materialize(
        find_changed_rows(
            latest_changes.drop("change_id", "changed_at"), users, ["username"]
        )
    )
    updated = changed_users.filter(all_not_null("old")).select(
        "*", "old.user_id", "old.created_at"
    )
    new_accounts = latest_changes.join(
        changed_users.filter(F.isnull("old")), "username", "left_semi"
    )
    inserted = assign_surrogate_keys(
        new_accounts, "user_id", ["change_id"], after=get_max_key("user_id", users)
    )
    return (
        conform_to_schema(updated, USERS)
        .withColumn("action", F.lit("updated"))
        .unionByName(
            conform_to_schema(inserted, USERS, load_time).withColumn(
                "action", F.lit("inserted")
            )
        )
    )


def with_action(
    df: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add the ``action`` recorded in ``changes`` to each row of ``df``, defaulting to 'unchanged'."""
    joined = df.join(changes.select(*key_columns, "action"), list(key_columns), "left")
    return joined.select(
        *df.columns, F.coalesce("action", F.lit("unchanged")).alias("action")
    )
