"""Maintenance jobs for a stored warehouse: persistent views, compaction, account history and erasure."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.functions.logins import login_date
from loginrisk.operators import deliveries, versions
from loginrisk.operators.joins import skew_join
from loginrisk.plans import behavior, derived, feeds
from loginrisk.plans.views import publish_view, query_warehouse
from loginrisk.schema import (
    ALLOWLIST,
    DEVICES,
    LOGIN_FEED,
    LOGINS,
    USER_FEED,
    USERS,
    VERDICTS,
    WAREHOUSE_TABLES,
)
from loginrisk.sources.scratch import materialize, temporary_scratch
from loginrisk.sources.store import Store, StoredTable, date_partition
from loginrisk.sources.stored_warehouse import (
    open_table,
    to_stored_table,
    open_working_copy,
)
from loginrisk.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

ACCOUNT_STATES = StoredTable("account_states", key=("user_id",))
USER_VERSIONS = StoredTable("user_versions", key=("user_id",))
VERSIONED_LOGINS = StoredTable(
    "versioned_logins", ("event_id",), date_partition("event_timestamp", "login_date")
)
ERASURE_REPORT = StoredTable("erasure_report")
COMPACTION_REPORT = StoredTable("compaction_report")

# Per-user tables derived by other jobs. Erasing a user cascades to these tables.
_PER_USER_DERIVED_TABLES = (
    derived.SCORES,
    derived.BASELINES,
    ACCOUNT_STATES,
    USER_VERSIONS,
    VERSIONED_LOGINS,
)


def persistent_score_view(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: str = "risk_scores",
) -> DataFrame:
    """Publish a persistent scoring view, append the feed, and query the view by name from a new session."""
    folder = open_working_copy(spark, data_dir, target, *WAREHOUSE_TABLES).root
    publish_view(spark, folder, view)
    feeds.feed_append(spark, data_dir, folder)
    return query_warehouse(spark.newSession(), folder, f"SELECT * FROM `{view}`")


def compact_logins(store: Store) -> DataFrame:
    """Compact each login date partition into one folder and report its changes since the last compaction.

    ``added``, ``removed`` and ``changed`` are summed over the merges since then. Unchanged partitions are not
    rewritten.
    """
    logins_table = to_stored_table(LOGINS)
    change_columns = ["added", "removed", "changed"]
    store.compact(logins_table)
    daily_counts = (
        store.read(logins_table)
        .groupBy(login_date())
        .agg(F.count("*").alias("logins_after"))
    )
    daily_counts = daily_counts.withColumns(dict.fromkeys(change_columns, F.lit(0)))
    writes = []
    if store.has(derived.DATE_CHANGES):
        changes = store.read(derived.DATE_CHANGES)
        daily_counts = daily_counts.unionByName(
            changes.withColumn("logins_after", F.lit(0))
        )
        writes.append(derived.DATE_CHANGES.replace(changes.limit(0)))
    logins_after, added, removed, changed = (
        F.sum(name) for name in ("logins_after", *change_columns)
    )
    report = daily_counts.groupBy("login_date").agg(
        (logins_after - added + removed).alias("logins_before"),
        *[F.sum(name).alias(name) for name in (*change_columns, "logins_after")],
        (added + removed + changed > 0).alias("rewritten"),
    )
    store.commit(COMPACTION_REPORT.replace(report), *writes)
    _vacuum_superseded_folders(store)
    return store.read(COMPACTION_REPORT)


def login_table_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed, compact the affected date partitions, and report the changes per date."""
    store = open_working_copy(spark, data_dir, target, *WAREHOUSE_TABLES)
    feeds.merge_feed(store, open_table(spark, data_dir, LOGIN_FEED))
    return compact_logins(store)


def user_version_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 history of each account and count the logins per version.

    Both feeds are applied first. All valid changes are retained, so late-arriving changes are ordered correctly.
    """
    store = open_working_copy(spark, data_dir, target, *WAREHOUSE_TABLES)
    feeds.merge_feed(store, open_table(spark, data_dir, LOGIN_FEED))
    users = store.read(to_stored_table(USERS))
    columns = ["user_id", *USER_FEED.columns]
    validated = materialize(
        deliveries.validate_user_changes(open_table(spark, data_dir, USER_FEED))
    )
    states = users.unionByName(
        conform_to_schema(spark.range(0), USER_FEED), allowMissingColumns=True
    ).select(*columns)
    if store.has(ACCOUNT_STATES):
        states = store.read(ACCOUNT_STATES).union(
            states.join(store.read(ACCOUNT_STATES), "user_id", "left_anti")
        )

    all_changes = validated.unionByName(
        states.dropna(subset="change_id").drop("user_id"), allowMissingColumns=True
    )
    changed_users = materialize(
        deliveries.compute_user_changes(all_changes, users, load_time).drop("action")
    )
    user_ids = materialize(
        users.union(changed_users).select("user_id", "username").distinct()
    )
    incoming_states = skew_join(
        deliveries.filter_valid(validated),
        user_ids,
        ["username"],
        spread_by="change_id",
    )
    states = materialize(states.union(incoming_states.select(*columns)).distinct())
    history = materialize(versions.build_account_versions(states))
    store.commit(
        to_stored_table(USERS).upsert(changed_users),
        feeds.INVALID_USER_CHANGES.upsert(deliveries.filter_invalid(validated)),
        ACCOUNT_STATES.replace(states),
        USER_VERSIONS.replace(history),
        VERSIONED_LOGINS.replace(
            versions.join_versions_as_of_login(
                store.read(to_stored_table(LOGINS)), history
            )
        ),
    )
    login_counts = (
        store.read(VERSIONED_LOGINS)
        .groupBy("user_id", "version_no")
        .agg(F.count("*").alias("logins"))
    )
    return (
        store.read(USER_VERSIONS)
        .join(login_counts, ["user_id", "version_no"], "left")
        .fillna(0, ["logins"])
    )


def erase_accounts(store: Store, accounts: DataFrame) -> DataFrame:
    """Cascade-delete the given ``user_id`` values in one commit and return the cumulative erasure report.

    This deletes their logins, the verdicts on those logins and the devices that no other login uses. The store must
    contain the users, devices, logins, verdicts and allowlist tables. Stored scores, baselines and versions are also
    erased, but quarantine and report tables are not scanned. Superseded folders from earlier runs are logged, not
    removed.
    """
    dfs = {
        table: store.read(to_stored_table(table))
        for table in (USERS, DEVICES, LOGINS, VERDICTS, ALLOWLIST)
    }
    with temporary_scratch():
        accounts = materialize(accounts.select("user_id").distinct())

        def filter_by_accounts(df: DataFrame, how: str = "left_semi") -> DataFrame:
            salt_column = next(name for name in df.columns if name != "user_id")
            return skew_join(df, accounts, ["user_id"], how, salt_column).select(
                *df.columns
            )

        logins = materialize(filter_by_accounts(dfs[LOGINS]))
        devices_in_use = (
            filter_by_accounts(dfs[LOGINS], "left_anti").select("device_id").distinct()
        )
        orphaned_devices = (
            logins.select("device_id")
            .distinct()
            .join(devices_in_use, "device_id", "left_anti")
        )
        rows_to_delete = {
            LOGINS: logins,
            USERS: filter_by_accounts(dfs[USERS]),
            ALLOWLIST: filter_by_accounts(dfs[ALLOWLIST]),
            DEVICES: materialize(
                dfs[DEVICES].join(orphaned_devices, "device_id", "left_semi")
            ),
            VERDICTS: materialize(
                skew_join(
                    dfs[VERDICTS], logins, ["event_id"], "left_semi", "verdict_id"
                )
            ),
        }
        table_reports = [
            df.groupBy(
                F.lit(table.name).alias("table_name"), F.col(table.key).alias("row_id")
            ).agg(F.count("*").alias("deleted_rows"))
            for table, df in rows_to_delete.items()
        ]
        store.commit(
            *[
                to_stored_table(table).delete(df)
                for table, df in rows_to_delete.items()
            ],
            *[
                table.delete(filter_by_accounts(store.read(table)))
                for table in _PER_USER_DERIVED_TABLES
                if store.has(table)
            ],
            derived.DATE_CHANGES.append(
                derived.count_changes_per_date(logins.limit(0), logins)
            ),
            ERASURE_REPORT.append(reduce(DataFrame.unionByName, table_reports)),
        )
    _vacuum_superseded_folders(store)
    return store.read(ERASURE_REPORT)


def account_erasure(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Erase dormant and never-used accounts from stored copies of the tables and report the deleted rows."""
    store = open_working_copy(
        spark, data_dir, target, *WAREHOUSE_TABLES, VERDICTS, ALLOWLIST
    )
    return erase_accounts(store, behavior.dormant_accounts(spark, data_dir))


def _vacuum_superseded_folders(store: Store) -> None:
    remaining = store.free_unused()
    if remaining:
        log.warning(
            "Earlier runs left %d superseded folders, which still hold their rows: %s",
            len(remaining),
            remaining,
        )
