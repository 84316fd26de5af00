"""Tests for store commits, upserts and scratch folders."""

from __future__ import annotations

from pathlib import Path

import pytest

from loginrisk.session import session_conf
from loginrisk.sources import store as store_module
from loginrisk.sources import user_history
from loginrisk.sources.scratch import create_scratch_folder, temporary_scratch
from loginrisk.sources.store import (
    KEY_BUCKETS_SETTING,
    Store,
    StoredTable,
    range_partition,
)
from tests.support import get_final_plan, collect_rows, stopped_before_commit

UNPARTITIONED = StoredTable("plain", key=("id",))
PARTITIONED = StoredTable("split", key=("id",), partition_by="value")
BUCKETED = StoredTable(
    "bucketed", key=("id",), partition_by=range_partition("id"), bucket_by="id"
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    with session_conf(spark, {KEY_BUCKETS_SETTING: "3"}):
        return Store(spark, tmp_path / "a store")


def pairs(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS pairs(id, value)"
    )


def read_sorted_rows(store: Store, table: StoredTable) -> list[tuple]:
    return sorted(collect_rows(Store(store.spark, store.root).read(table)))


def list_data_folders(store: Store, table: StoredTable) -> set[Path]:
    return {Path(file).parent for file in store.read(table).inputFiles()}


@pytest.mark.parametrize(
    "table", [UNPARTITIONED, PARTITIONED, BUCKETED], ids=lambda table: table.name
)
def test_append_upsert_and_delete(spark, store, table):
    store.commit(table.replace(pairs(spark, (1, 10), (2, 20), (3, 30))))
    store.commit(
        table.upsert(
            pairs(spark, (1, 11), (4, 40)), delete=pairs(spark, (1, 0), (2, 0))
        )
    )
    store.commit(table.append(pairs(spark, (5, 50))))
    assert read_sorted_rows(store, table) == [(1, 11), (3, 30), (4, 40), (5, 50)]
    store.commit(table.upsert(pairs(spark, (2, 22)), delete=pairs(spark, (4, 0))))
    assert read_sorted_rows(store, table) == [(1, 11), (2, 22), (3, 30), (5, 50)]
    assert sorted(collect_rows(store.read(table, matching=spark.range(2, 5)))) == [
        (2, 22),
        (3, 30),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, store):
    store.commit(
        PARTITIONED.replace(
            pairs(spark, (1, 10), (2, 20), (3, 20), "(4, NULL)", "(5, NULL)")
        )
    )
    partitions_before = store.partitions(PARTITIONED)
    store.commit(
        PARTITIONED.upsert(pairs(spark, (2, 30)), delete=pairs(spark, (4, 0))),
        PARTITIONED.append(pairs(spark, (6, 20))),
    )
    assert read_sorted_rows(store, PARTITIONED) == [
        (1, 10),
        (2, 30),
        (3, 20),
        (5, None),
        (6, 20),
    ]
    assert [
        name
        for name in partitions_before
        if store.partitions(PARTITIONED)[name] == partitions_before[name]
    ] == ["value=10"]
    assert "Join" not in get_final_plan(store.read(PARTITIONED))


def test_compaction_rewrites_only_fragmented_partitions(spark, store):
    store.commit(PARTITIONED.replace(pairs(spark, (1, 10), (2, 20))))
    partitions_before = store.partitions(PARTITIONED)
    for key in (3, 4):
        store.commit(PARTITIONED.append(pairs(spark, (key, 20))))
    assert store.compact(PARTITIONED, min_segments=4) == [] and store.compact(
        PARTITIONED
    ) == ["value=20"]
    assert read_sorted_rows(store, PARTITIONED) == [(1, 10), (2, 20), (3, 20), (4, 20)]
    assert (
        store.partitions(PARTITIONED)["value=10"] == partitions_before["value=10"]
        and len(list_data_folders(store, PARTITIONED)) == 2
    )


def test_free_unused_deletes_only_superseded_folders_from_current_run(
    spark, store, monkeypatch
):
    store.commit(PARTITIONED.replace(pairs(spark, (1, 10), (2, 20))))
    monkeypatch.setattr(store_module, "_own_folders", set())
    for value in (30, 40):
        store.commit(PARTITIONED.upsert(pairs(spark, (2, value))))
    previous_run_folder, current_run_folder = sorted(store.unused_folders())
    assert store.free_unused() == [
        previous_run_folder
    ] and previous_run_folder.endswith("value=20")
    assert Path(previous_run_folder).exists() and not Path(current_run_folder).exists()
    assert read_sorted_rows(store, PARTITIONED) == [(1, 10), (2, 40)]


def test_failed_or_interrupted_commit_leaves_tables_unchanged(spark, store):
    store.commit(
        UNPARTITIONED.replace(pairs(spark, (1, 1))),
        PARTITIONED.replace(pairs(spark, (1, 1))),
    )
    failing_df = spark.range(2).selectExpr(
        "id", "CAST(raise_error('broken row') AS INT) AS value"
    )
    with pytest.raises(Exception, match="broken row"):
        store.commit(
            UNPARTITIONED.replace(pairs(spark, (2, 2))), PARTITIONED.replace(failing_df)
        )
    with stopped_before_commit():
        store.commit(UNPARTITIONED.append(pairs(spark, (3, 3))))
    assert (
        read_sorted_rows(store, UNPARTITIONED)
        == read_sorted_rows(store, PARTITIONED)
        == [(1, 1)]
    )
    store.commit(UNPARTITIONED.append(pairs(spark, (3, 3))))
    assert read_sorted_rows(store, UNPARTITIONED) == [(1, 1), (3, 3)]


def test_reads_are_snapshot_isolated_and_stale_commit_fails(spark, store):
    store.commit(UNPARTITIONED.replace(pairs(spark, (1, 1))), notes={"day": "first"})
    stale_store = Store(spark, store.root)
    store.commit(UNPARTITIONED.replace(pairs(spark, (2, 2))), notes={"day": "second"})
    assert (collect_rows(stale_store.read(UNPARTITIONED)), stale_store.note("day")) == (
        [(1, 1)],
        "first",
    )
    with pytest.raises(FileExistsError):
        stale_store.commit(UNPARTITIONED.replace(pairs(spark, (3, 3))))
    assert read_sorted_rows(store, UNPARTITIONED) == [(2, 2)]


def test_superseded_folders_are_listed_but_not_deleted(spark, store):
    first_file, *_ = store.save(UNPARTITIONED, pairs(spark, (1, 1))).inputFiles()
    assert store.unused_folders() == []
    store.save(UNPARTITIONED, pairs(spark, (2, 2)))
    (unused_folder,) = store.unused_folders()
    assert (
        Path(unused_folder).exists()
        and Path(unused_folder).name == Path(first_file).parent.name
    )


def test_store_opens_at_latest_commit(spark, store):
    for commit_number in range(1, 20):
        store.commit(notes={"number": commit_number})
        assert Store(spark, store.root).note("number") == commit_number
    with pytest.raises(LookupError):
        store.read(UNPARTITIONED)


def test_temporary_scratch_deletes_only_its_own_folders_in_checkpoint_dir(spark):
    outer_folder = Path(create_scratch_folder(spark, "lasting"))
    with temporary_scratch():
        scoped_folder = Path(create_scratch_folder(spark, "passing"))
        assert scoped_folder.exists()
    assert outer_folder.exists() and not scoped_folder.exists()
    assert (
        outer_folder.parent
        == scoped_folder.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )


def test_read_user_history_is_ordered_and_prunes_partitions(store, golden):
    user_history.write_history(store, golden.logins, buckets=4)
    history_df = user_history.read_user_history(store, 6)
    assert [row.event_id for row in history_df.collect()] == list(range(1, 10))
    assert "PartitionFilters: [isnotnull(user_bucket" in get_final_plan(history_df)
