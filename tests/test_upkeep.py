"""Tests for compaction, persistent views, imports, account history and erasure on stored tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loginrisk import (
    ScoringSettings,
    Store,
    open_warehouse,
    publish_view,
    query_warehouse,
    score_logins,
)
from loginrisk.plans import (
    feeds,
    feeds_sql,
    importing,
    importing_sql,
    upkeep,
    upkeep_sql,
)
from loginrisk.schema import LOGINS, WAREHOUSE_TABLES
from loginrisk.session import session_conf
from loginrisk.sources.stored_warehouse import (
    replace_warehouse,
    to_stored_table,
    open_working_copy,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    collect_rows,
    sql_rows,
    stopped_before_commit,
)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "store")


def test_merge_and_compaction_rewrite_only_changed_dates_and_reads_avoid_key_shuffle(
    spark, awkward_data, target
):
    logins = to_stored_table(LOGINS)
    partitions_before = open_working_copy(
        spark, awkward_data, target, *WAREHOUSE_TABLES
    ).partitions(logins)
    feeds.feed_merge(spark, awkward_data, target)
    with stopped_before_commit():
        upkeep.compact_logins(Store(spark, target))
    report = assert_matches_sql(
        upkeep.compact_logins(Store(spark, target)),
        awkward_data,
        upkeep_sql.CHANGES_PER_DATE,
    )

    store = Store(spark, target)
    partitions_after = store.partitions(logins)
    unchanged = {f"login_date={day}" for day, *_, rewritten in report if not rewritten}
    assert unchanged and unchanged == {
        name
        for name in partitions_after
        if partitions_after[name] == partitions_before.get(name)
    }
    assert (
        all(len(segments) == 1 for segments in partitions_after.values())
        and store.unused_folders() == []
    )
    assert_same_rows(
        store.read(logins),
        [row[:-1] for row in sql_rows(awkward_data, feeds_sql.MERGED_LOGINS)],
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning(event_id" not in get_final_plan(
            score_logins(open_warehouse(spark, target))
        )
    assert (
        upkeep.compact_logins(store).filter("rewritten").isEmpty()
        and store.partitions(logins) == partitions_after
    )


def test_published_view_is_replaced_by_name_and_reflects_reloaded_data(
    spark, golden, target
):
    def query_view_counts() -> list[tuple]:
        query = "SELECT count(*), count_if(pts_dormant_reactivation > 0) FROM Watch JOIN dim_user USING (username)"
        return collect_rows(query_warehouse(spark.newSession(), target, query))

    replace_warehouse(Store(spark, target), golden)
    publish_view(spark, target, "watch")
    publish_view(spark, target, "WATCH", ScoringSettings(dormant_days=90))
    assert query_view_counts() == [(36, 1)]
    replace_warehouse(
        Store(spark, target), golden.with_logins(golden.logins.filter("user_id = 6"))
    )
    assert query_view_counts() == [(9, 0)]


def test_csv_import_remaps_keys_and_quarantines_invalid_rows(
    spark, golden, target, tmp_path
):
    # Synthetic extract in which one user, one location and the application already exist under different IDs.
    login_ids = ["9,70,1,5,1", "9,71,1,6,1", "3,71,,6,1", "4,72,,,"]
    csv_by_table = {
        "dim_user": "user_id,username\n70,user6\n71,newcomer\n72,",
        "dim_device": "device_id,device_fingerprint\n1,DEV-NEW",
        "dim_location": "location_id,city,country\n5,Unmapped,Nowhere\n6,Unmapped,",
        "dim_application": "application_id,app_name\n1,APP_8",
        "fact_login_events": "event_id,user_id,device_id,location_id,application_id,event_timestamp,login_status\n"
        + "\n".join(f"{ids},2026-07-01 09:00:00,success" for ids in login_ids),
    }
    (tmp_path / "extract").mkdir()
    for table, csv_text in csv_by_table.items():
        (tmp_path / "extract" / f"{table}.csv").write_text(csv_text)
    replace_warehouse(Store(spark, target), golden)
    outcomes_df = importing.source_login_import(
        spark, str(tmp_path / "extract"), target
    )
    assert [row[3:9] for row in sorted(collect_rows(outcomes_df))] == [
        ("imported", 38, 6, 3, 15, 8),
        ("duplicate", None, None, None, None, None),
        ("imported", 39, 36, None, 16, 8),
        ("unknown_reference", None, None, None, None, None),
    ]
    quarantined_df = (
        Store(spark, target)
        .read(importing.QUARANTINE)
        .select("table_name", "line_id", "reason")
    )
    assert sorted(collect_rows(quarantined_df)) == [
        ("dim_user", 4, "rejected"),
        ("fact_login_events", 5, "unknown_reference"),
    ]


def test_import_is_idempotent(spark, awkward_data, target):
    importing.source_login_import(spark, awkward_data, target)
    table_snapshots = [
        collect_rows(df) for _, df in open_warehouse(spark, target).tables()
    ]
    rerun_df = importing.source_login_import(spark, awkward_data, target)
    outcomes = assert_matches_sql(rerun_df, awkward_data, importing_sql.IMPORTED_LOGINS)
    for (_, df), snapshot in zip(
        open_warehouse(spark, target).tables(), table_snapshots
    ):
        assert_same_rows(df, snapshot)
    imported_rows = [row[4:] for row in outcomes if row[3] == "imported"]
    assert_same_rows(
        table_snapshots[-1],
        collect_rows(open_warehouse(spark, awkward_data).logins) + imported_rows,
    )


def test_user_version_history_rerun_adds_no_versions(spark, awkward_data, target):
    initial_versions = collect_rows(
        upkeep.user_version_history(spark, awkward_data, target).drop("logins")
    )
    assert_same_rows(
        upkeep.user_version_history(spark, awkward_data, target).drop("logins"),
        initial_versions,
    )
    assert (
        Store(spark, target).read(upkeep.VERSIONED_LOGINS).count()
        == open_warehouse(spark, target).logins.count()
    )


def test_erasure_purges_accounts_from_all_files_and_rerun_preserves_report(
    spark, awkward_data, target
):
    upkeep.account_erasure(spark, awkward_data, target)
    rerun_df = upkeep.account_erasure(spark, awkward_data, target)
    report = assert_matches_sql(rerun_df, awkward_data, upkeep_sql.ERASED_ROWS)
    erased_ids = {row_id for table, row_id, _ in report if table == "dim_user"}
    arrow_tables = [
        pq.read_table(path, partitioning=None)
        for path in Path(target).rglob("*.parquet")
    ]
    remaining_ids = {
        user_id
        for table in arrow_tables
        if "user_id" in table.column_names
        for user_id in table["user_id"].to_pylist()
    }
    assert erased_ids and remaining_ids and not erased_ids & remaining_ids
    expected_logins = [
        row
        for row in collect_rows(open_warehouse(spark, awkward_data).logins)
        if row[1] not in erased_ids
    ]
    assert_same_rows(open_warehouse(spark, target).logins, expected_logins)
