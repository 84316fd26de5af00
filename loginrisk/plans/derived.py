"""Incremental maintenance of the stored tables derived from logins.

Login changes and the resulting derived table updates are committed atomically, so the tables stay consistent.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.columns import any_of, all_not_null
from loginrisk.functions.logins import login_date
from loginrisk.operators.baselines import compute_daily_baselines
from loginrisk.operators.deliveries import find_changed_rows
from loginrisk.operators.joins import skew_join
from loginrisk.operators.rules import POINT_COLUMNS
from loginrisk.operators.scoring import SCORE_COLUMNS, score_logins
from loginrisk.schema import LOGINS, Table
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.scratch import materialize
from loginrisk.sources.store import Store, StoredTable, TableWrite, range_partition
from loginrisk.sources.stored_warehouse import to_stored_table, read_stored_warehouse
from loginrisk.sources.tables import Warehouse

SCORES = StoredTable(
    "scores", key=("event_id",), partition_by=range_partition("event_id")
)
BASELINES = StoredTable(
    "daily_baselines", key=("user_id", "login_date"), partition_by="login_date"
)

# Change logs for the two tables above. ``run_no`` is the version of the commit that changed the logins.
SCORE_CHANGES = StoredTable("score_moves", partition_by="run_no")
BASELINE_ACTIONS = StoredTable("baseline_actions", partition_by="run_no")

# Per-date counts of logins added, removed and changed since the login table was last compacted.
DATE_CHANGES = StoredTable("date_changes")

_STORED_SCORE_COLUMNS = ("event_id", "user_id", *SCORE_COLUMNS)


def store_scores(store: Store, settings: ScoringSettings = DEFAULT_SETTINGS) -> None:
    """Recompute all stored scores and save the settings for later incremental updates."""
    scores = score_logins(read_stored_warehouse(store), settings).select(
        *_STORED_SCORE_COLUMNS
    )
    store.commit(SCORES.replace(scores), notes={"scoring": settings.to_dict()})


def overwrite_baseline_partition(store: Store, logins: DataFrame, day: date) -> None:
    """Recompute the stored baselines for one date without reading or writing other partitions."""
    existing = store.read_dates(BASELINES, day, day)
    store.commit(
        BASELINES.upsert(
            compute_daily_baselines(logins.filter(login_date() == day)), delete=existing
        )
    )


def commit_logins(
    store: Store,
    logins: DataFrame,
    *other_writes: TableWrite,
    replaced: DataFrame | None = None,
) -> None:
    """Write logins to the stored warehouse and update any derived tables that exist in the store.

    ``replaced`` holds the stored rows that ``logins`` overwrites; omit it if all logins are new. Only the affected
    date partitions are rewritten. ``other_writes`` may append the dimension rows that the logins reference.
    """
    logins = logins.select(*LOGINS.columns)
    login_table = to_stored_table(LOGINS)
    writes = [
        login_table.append(logins) if replaced is None else login_table.upsert(logins),
        *other_writes,
    ]
    replaced = logins.limit(0) if replaced is None else replaced

    def read_with_pending_writes(table: Table) -> DataFrame:
        existing = store.read(to_stored_table(table))
        existing = (
            existing.join(replaced, "event_id", "left_anti")
            if table == LOGINS
            else existing
        )
        return reduce(
            DataFrame.unionByName,
            [write.rows for write in writes if write.table == to_stored_table(table)],
            existing,
        )

    affected_logins = logins.unionByName(replaced)
    derived_writes = [DATE_CHANGES.append(count_changes_per_date(logins, replaced))]
    if store.has(SCORES):
        derived_writes += _build_score_updates(
            store, Warehouse.of(read_with_pending_writes), affected_logins
        )
    if store.has(BASELINES):
        derived_writes += _build_baseline_updates(
            store, read_with_pending_writes(LOGINS), affected_logins
        )
    store.commit(*writes, *derived_writes)


def count_changes_per_date(written: DataFrame, replaced: DataFrame) -> DataFrame:
    """Count the logins added, removed and changed per date when ``written`` overwrites ``replaced``."""
    is_new = F.isnotnull("is_new")
    is_old = F.isnotnull("is_old")
    join_keys = ["event_id", "login_date"]
    return (
        written.select("event_id", login_date(), F.lit(True).alias("is_new"))
        .join(
            replaced.select("event_id", login_date(), F.lit(True).alias("is_old")),
            join_keys,
            "full",
        )
        .groupBy("login_date")
        .agg(
            F.count_if(~is_old).alias("added"),
            F.count_if(~is_new).alias("removed"),
            F.count_if(is_old & is_new).alias("changed"),
        )
    )


def read_latest_run_log(store: Store, log_table: StoredTable) -> DataFrame:
    """Return the latest commit's rows from ``SCORE_CHANGES`` or ``BASELINE_ACTIONS``; earlier runs remain stored."""
    return store.read_near(
        log_table, store.spark.range(1).select(F.lit(store.version).alias("run_no"))
    ).drop("run_no")


def _append_run_log(store: Store, log_table: StoredTable, df: DataFrame) -> TableWrite:
    return log_table.append(df.withColumn("run_no", F.lit(store.version + 1)))


def _build_score_updates(
    store: Store, warehouse: Warehouse, affected_logins: DataFrame
) -> list[TableWrite]:
    """Rescore the affected users and return writes for only the rows that changed."""
    users = materialize(affected_logins.select("user_id").distinct())
    user_logins = materialize(
        skew_join(warehouse.logins.drop("ip_address"), users, ["user_id"], "left_semi")
    )
    new_scores = score_logins(
        warehouse.with_logins(user_logins),
        ScoringSettings.from_dict(store.note("scoring")),
    )
    old_scores = skew_join(store.read(SCORES), users, ["user_id"], "left_semi")
    old, new = F.col("old"), F.col("new")
    diff = materialize(
        old_scores.select("event_id", F.struct(*_STORED_SCORE_COLUMNS).alias("old"))
        .join(
            new_scores.select(
                "event_id", F.struct(*_STORED_SCORE_COLUMNS).alias("new")
            ),
            "event_id",
            "full",
        )
        .filter(~old.eqNullSafe(new))
    )
    points_differ = any_of(old[name] != new[name] for name in POINT_COLUMNS)
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(points_differ, "changed")
    )
    score_changes = diff.select(
        "event_id",
        change_kind.alias("change_kind"),
        old["composite_score"].alias("old_score"),
        old["risk_tier"].alias("old_tier"),
        new["composite_score"].alias("new_score"),
        new["risk_tier"].alias("new_tier"),
    )
    return [
        SCORES.upsert(
            diff.filter(new.isNotNull()).select("new.*"),
            delete=diff.filter(new.isNull()),
        ),
        _append_run_log(
            store, SCORE_CHANGES, score_changes.filter(all_not_null("change_kind"))
        ),
    ]


def _build_baseline_updates(
    store: Store, logins: DataFrame, affected_logins: DataFrame
) -> list[TableWrite]:
    """Return writes that refresh the affected (user, date) baselines and delete those with no logins left."""
    key = list(BASELINES.key)
    user_days = materialize(
        affected_logins.filter(all_not_null("user_id"))
        .select("user_id", login_date())
        .distinct()
    )
    recomputed = materialize(
        compute_daily_baselines(
            skew_join(logins.select("*", login_date()), user_days, key, "left_semi")
        )
    )
    changed = materialize(
        find_changed_rows(recomputed, store.read_near(BASELINES, user_days), key).drop(
            "old"
        )
    )
    return [
        BASELINES.upsert(
            changed.drop("action"), delete=user_days.join(recomputed, key, "left_anti")
        ),
        _append_run_log(store, BASELINE_ACTIONS, changed.select(*key, "action")),
    ]
