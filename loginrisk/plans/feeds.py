"""Incremental ingestion of at-least-once feeds into a stored warehouse and its derived tables.

A ``target`` with no warehouse is initialised with a copy of the one in the data directory. Each job then makes one
commit that writes only the affected date partitions, so reruns and restarts are idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.functions.columns import all_not_null
from loginrisk.operators import deliveries
from loginrisk.operators.baselines import compute_daily_baselines
from loginrisk.operators.ranking import assign_surrogate_keys, get_max_key
from loginrisk.plans import derived
from loginrisk.plans.loading import DRY_RUN_LOAD_TIME
from loginrisk.schema import LOGIN_FEED, LOGINS, USER_FEED, USERS, WAREHOUSE_TABLES
from loginrisk.sources.scratch import materialize
from loginrisk.sources.store import Store, StoredTable, range_partition
from loginrisk.sources.stored_warehouse import (
    open_table,
    to_stored_table,
    read_stored_warehouse,
    open_working_copy,
)

INVALID_DELIVERIES = StoredTable(
    "invalid_deliveries",
    key=("delivery_id",),
    partition_by=range_partition("delivery_id"),
)
INVALID_USER_CHANGES = StoredTable("invalid_user_changes", key=("change_id",))
DELIVERY_OUTCOMES = StoredTable(
    "delivery_outcomes",
    key=("delivery_id",),
    partition_by=range_partition("delivery_id"),
)
KEYED_DELIVERIES = StoredTable("keyed_deliveries")


def merge_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid delivery for each event and return the inserted or updated logins."""
    warehouse = read_stored_warehouse(store)
    validated = materialize(deliveries.validate_logins(feed, warehouse))
    changes = materialize(deliveries.compute_login_changes(validated, warehouse.logins))
    quarantine_write = INVALID_DELIVERIES.upsert(deliveries.filter_invalid(validated))
    derived.commit_logins(
        store,
        changes,
        quarantine_write,
        replaced=changes.filter(all_not_null("old")).select("old.*"),
    )
    return changes


def feed_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the feed's new, valid logins and return each delivery's outcome. Existing logins are never updated."""
    store = open_working_copy(spark, data_dir, target, *WAREHOUSE_TABLES)
    warehouse = read_stored_warehouse(store)
    feed = open_table(spark, data_dir, LOGIN_FEED)
    is_appended = F.col("outcome") == "appended"
    pending = feed
    if store.has(DELIVERY_OUTCOMES):
        pending = feed.join(
            store.read(DELIVERY_OUTCOMES).filter(is_appended),
            "delivery_id",
            "left_anti",
        )
    validated = materialize(deliveries.validate_logins(pending, warehouse))
    outcomes = materialize(deliveries.with_append_outcome(validated, warehouse.logins))
    derived.commit_logins(
        store,
        outcomes.filter(is_appended),
        DELIVERY_OUTCOMES.upsert(outcomes.select("delivery_id", "event_id", "outcome")),
        INVALID_DELIVERIES.upsert(deliveries.filter_invalid(validated)),
    )
    return store.read(DELIVERY_OUTCOMES).join(
        feed.select("delivery_id").distinct(), "delivery_id", "left_semi"
    )


def feed_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected logins, and return the merged table with each row's merge action."""
    store = open_working_copy(spark, data_dir, target, *WAREHOUSE_TABLES)
    changes = merge_feed(store, open_table(spark, data_dir, LOGIN_FEED))
    return deliveries.with_action(
        store.read(to_stored_table(LOGINS)), changes, ["event_id"]
    )


def assign_event_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append otherwise valid logins with no key, assigning surrogate keys after the highest stored or delivered key."""
    store = open_working_copy(spark, data_dir, target, *WAREHOUSE_TABLES)
    warehouse = read_stored_warehouse(store)
    feed = open_table(spark, data_dir, LOGIN_FEED)
    unkeyed = deliveries.validate_logins(
        feed.filter(F.isnull("event_id")), warehouse
    ).filter("problem = 'no_key'")
    pending = unkeyed = materialize(unkeyed.select("delivery_id", *LOGINS.columns))
    if store.has(KEYED_DELIVERIES):
        pending = unkeyed.join(store.read(KEYED_DELIVERIES), "delivery_id", "left_anti")
    max_key = get_max_key("event_id", warehouse.logins, feed)
    keyed = materialize(
        assign_surrogate_keys(pending, "event_id", ["delivery_id"], after=max_key)
    )
    derived.commit_logins(store, keyed, KEYED_DELIVERIES.append(keyed))
    return store.read(KEYED_DELIVERIES).join(unkeyed, "delivery_id", "left_semi")


def user_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Upsert directory changes by username and return all users. New users get a surrogate key and the load time."""
    store = open_working_copy(spark, data_dir, target, USERS)
    user_table = to_stored_table(USERS)
    validated = deliveries.validate_user_changes(open_table(spark, data_dir, USER_FEED))
    changes = materialize(
        deliveries.compute_user_changes(validated, store.read(user_table), load_time)
    )
    store.commit(
        user_table.upsert(changes.drop("action")),
        INVALID_USER_CHANGES.upsert(deliveries.filter_invalid(validated)),
    )
    return deliveries.with_action(store.read(user_table), changes, ["user_id"])


def rehearse_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the user upsert on a temporary copy of the user table with a fixed load time."""
    return user_upsert(spark, data_dir, load_time=DRY_RUN_LOAD_TIME)


def late_event_rescore(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed, update the affected users' stored scores, and return the score changes."""
    store = open_working_copy(spark, data_dir, target, *WAREHOUSE_TABLES)
    if not store.has(derived.SCORES):
        derived.store_scores(store)
    merge_feed(store, open_table(spark, data_dir, LOGIN_FEED))
    return derived.read_latest_run_log(store, derived.SCORE_CHANGES)


def daily_baseline_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed, recompute only the affected baselines, and return the refreshed table."""
    store = open_working_copy(spark, data_dir, target, *WAREHOUSE_TABLES)
    if not store.has(derived.BASELINES):
        store.commit(
            derived.BASELINES.replace(
                compute_daily_baselines(store.read(to_stored_table(LOGINS)))
            )
        )
    merge_feed(store, open_table(spark, data_dir, LOGIN_FEED))
    actions = derived.read_latest_run_log(store, derived.BASELINE_ACTIONS)
    return deliveries.with_action(
        store.read(derived.BASELINES), actions, derived.BASELINES.key
    )
