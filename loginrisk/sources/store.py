"""A directory of partitioned Parquet tables with atomic multi-table commits.

Each write goes to a new directory, called a *segment*. A small JSON commit file, published last, lists the
segments that make up each partition, so readers never see the partial output of a failed job::

    <root>/_commits/0000000007.json
    <root>/<table>/segment_id=.../login_date=2025-03-09/

A read is a plain scan of the listed directories. An append adds directories, and an upsert rewrites only the
affected partitions. A store supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from copy import deepcopy
from dataclasses import dataclass
from datetime import date
from typing import Any, Literal

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loginrisk.session import session_conf
from loginrisk.sources.files import Folder
from loginrisk.sources.scratch import create_scratch_folder

# The number of hash buckets in a new store's tables. Defaults to one per 200 shuffle partitions.
KEY_BUCKETS_SETTING = "spark.loginrisk.keyBuckets"

# The data is mostly IDs and timestamps, which the default codec compresses poorly.
COMPRESSION = "zstd"

# Broadcast up to this many keys to avoid shuffling the stored rows, which are wider and far more numerous.
MAX_BROADCAST_KEYS = 1_000_000

# Without a shuffle, each task sorts its whole input and writes one file per partition. Input splits of about a
# million rows bound that sort without creating unnecessary small files.
_FILE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "24m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.minPartitionNum": "1",
}

_SEGMENT_COLUMN = "segment_id"
_BUCKET_COLUMN = "key_bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Directories created by this process. Only these are eligible for deletion.
_own_folders: set[str] = set()


@dataclass(frozen=True)
class DerivedPartition:
    """A partition column computed from ``columns`` by the ``sql`` expression rather than stored in the rows."""

    name: str
    sql: str
    columns: tuple[str, ...]


def date_partition(column: str, name: str) -> DerivedPartition:
    return DerivedPartition(name, f"CAST({column} AS DATE)", (column,))


def range_partition(column: str) -> DerivedPartition:
    """Partition sequential IDs by range, so recent rows span few partitions. Yields at most 1,024 for any IDs."""
    return DerivedPartition(
        "id_range", f"pmod(shiftright(CAST({column} AS BIGINT), 26), 1024)", (column,)
    )


@dataclass(frozen=True)
class StoredTable:
    """A table's key and physical layout.

    ``key`` identifies the rows that an upsert replaces. Each value of ``partition_by``, a date or an integer, gets
    a directory, which is subdivided by a hash of the ``bucket_by`` column.

    With ``rebalance`` off, rows are written by the tasks that read them. This avoids a shuffle at the cost of more
    files, and suits large tables loaded directly from stored or materialized data.
    """

    name: str
    key: tuple[str, ...] = ()
    partition_by: str | DerivedPartition | None = None
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    rebalance: bool = True

    @property
    def layout_columns(self) -> set[str]:
        """The columns that determine a row's partition."""
        spec = self.partition_by
        return {
            *(spec.columns if isinstance(spec, DerivedPartition) else [spec]),
            self.bucket_by,
        } - {None}

    def replace(self, rows: DataFrame) -> TableWrite:
        return TableWrite(self, "replace", rows)

    def append(self, rows: DataFrame) -> TableWrite:
        """Build a write that appends ``rows``. Their keys must not already exist in the table."""
        return TableWrite(self, "append", rows)

    def upsert(self, rows: DataFrame, delete: DataFrame | None = None) -> TableWrite:
        """Build a write that deletes the keys in ``delete``, then upserts ``rows``. Both are read more than once."""
        if not self.key:
            raise ValueError(f"table {self.name} has no key to upsert by")
        keys = rows.select(*self.key)
        return TableWrite(
            self,
            "upsert",
            rows,
            keys if delete is None else keys.union(delete.select(*self.key)),
        )

    def delete(self, rows: DataFrame) -> TableWrite:
        """Build a write that deletes the stored rows whose keys appear in ``rows``."""
        return self.upsert(rows.limit(0), delete=rows)


@dataclass(frozen=True)
class TableWrite:
    """A write to one table within a commit. An upsert removes the stored rows that match ``keys``.

    For a staged write, ``segment`` names the segment that already contains its rows.
    """

    table: StoredTable
    mode: Literal["replace", "append", "upsert"]
    rows: DataFrame
    keys: DataFrame | None = None
    segment: str | None = None


class Store:
    """A snapshot of the tables under ``root`` taken on open, plus any commits made through this instance."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        self.version = self._latest_version()
        if self.version:
            self._state = json.loads(
                self._commits.read_text(_commit_file_name(self.version))
            )
        else:
            default = max(int(spark.conf.get("spark.sql.shuffle.partitions")) // 200, 1)
            self._state = {
                "buckets": int(spark.conf.get(KEY_BUCKETS_SETTING, str(default))),
                "tables": {},
                "notes": {},
            }

    def has(self, table: StoredTable) -> bool:
        return table.name in self._state["tables"]

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as the last scored date."""
        return self._state["notes"].get(name, default)

    def partitions(self, table: StoredTable) -> dict[str, list[str]]:
        """Return each partition's segments, keyed by directory name. An unpartitioned table has the single key ''."""
        if not self.has(table):
            raise LookupError(f"{self.root} holds no table {table.name}")
        return self._state["tables"][table.name]["partitions"]

    def read(self, table: StoredTable, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching`` on all of its columns."""
        if matching is None:
            return self._scan(table, self.partitions(table))
        pruned_df = self.read_near(table, matching)
        return pruned_df.join(matching, matching.columns, "left_semi").select(
            *pruned_df.columns
        )

    def read_near(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        """List and read only the partitions that ``rows`` map to, or all of them if a layout column is missing."""
        if not table.layout_columns <= set(rows.columns):
            return self.read(table)
        return self._scan(table, self._partitions_of(table, rows))

    def read_dates(self, table: StoredTable, start: date, end: date) -> DataFrame:
        """Read a date-partitioned table from ``start`` to ``end``, inclusive."""
        dates = {
            name: name.split("/")[0].partition("=")[2]
            for name in self.partitions(table)
        }
        return self._scan(
            table,
            [
                name
                for name, day in dates.items()
                if start.isoformat() <= day <= end.isoformat()
            ],
        )

    def stage(self, table: StoredTable, rows: DataFrame) -> TableWrite:
        """Stage a table overwrite before its commit, so that the commit's other writes can read its ``rows``."""
        segment, _ = self._carry_out(table.replace(rows))
        staged_df = self.spark.read.schema(rows.schema).parquet(
            f"{self.root}/{table.name}/{segment}"
        )
        return TableWrite(
            table, "replace", staged_df.select(*rows.columns), segment=segment
        )

    def commit(
        self, *writes: TableWrite, notes: dict | None = None, drop_others: bool = False
    ) -> None:
        """Commit all writes and notes atomically. ``drop_others`` drops every other table and note.

        Each write sees the pre-commit snapshot of its table, so a commit can include only one upsert per table.
        """
        state = (
            {**self._state, "tables": {}, "notes": {}}
            if drop_others
            else deepcopy(self._state)
        )
        split_conf = (
            {} if all(write.table.rebalance for write in writes) else _FILE_SPLIT_CONF
        )
        with session_conf(self.spark, split_conf), ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self._carry_out), write
                )
                for write in writes
            ]
        for write, future in zip(writes, futures):
            if write.mode == "replace" or write.table.name not in state["tables"]:
                state["tables"][write.table.name] = {
                    "schema": write.rows.schema.jsonValue(),
                    "partitions": {},
                }
            self._record(state, write.table, *future.result())
        state["notes"].update(notes or {})
        self._publish(state)

    def compact(self, table: StoredTable, min_segments: int = 2) -> list[str]:
        """Compact each partition with at least ``min_segments`` segments into one, and return those partitions."""
        fragmented = [
            name
            for name, segments in self.partitions(table).items()
            if len(segments) >= min_segments
        ]
        if fragmented:
            state = deepcopy(self._state)
            self._record(
                state,
                table,
                self._write(table, self._scan(table, fragmented)),
                fragmented,
            )
            self._publish(state)
        return fragmented

    def save(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        self.commit(table.replace(rows))
        return self.read(table)

    def new_folder(self, subdir: str) -> str:
        """Return an unused path under the root. For non-table output, publish the path by committing it as a note."""
        path = f"{self.root}/{subdir}/{_SEGMENT_COLUMN}={self._new_name()}"
        _own_folders.add(path)
        return path

    def unused_folders(self) -> list[str]:
        """List superseded or never-committed directories. Only readers of older snapshots may still need them."""
        root, active = Folder(self.spark, self.root), {}
        for name, entry in self._state["tables"].items():
            for partition, segments in entry["partitions"].items():
                for segment in segments:
                    active.setdefault(f"{name}/{segment}", set()).add(
                        f"{name}/{segment}/{partition}".rstrip("/")
                    )
        notes_json, unused = json.dumps(self._state["notes"]), []
        for segment in root.glob(f"*/{_SEGMENT_COLUMN}=*"):
            if segment in active:
                depth = min(active[segment]).count("/") - 1
                unused += [
                    folder
                    for folder in root.glob(segment + "/*=*" * depth)
                    if folder not in active[segment]
                ]
            elif (
                segment.rpartition("=")[2] < f"v{self.version + 1:010d}"
                and segment not in notes_json
            ):
                unused.append(segment)
        return [f"{self.root}/{name}" for name in unused]

    def free_unused(self) -> list[str]:
        """Delete the ``unused_folders`` written by this process, and return those left by earlier runs."""
        remaining_paths = []
        for path in self.unused_folders():
            segment_path = "/".join(
                [self.root, *path.removeprefix(f"{self.root}/").split("/")[:2]]
            )
            if segment_path in _own_folders:
                Folder(self.spark, path).remove()
            else:
                remaining_paths.append(path)
        return remaining_paths

    def _new_name(self) -> str:
        return f"v{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _publish(self, state: dict) -> None:
        self._commits.publish_text(
            _commit_file_name(self.version + 1),
            json.dumps(state),
            f"{self._new_name()}.draft",
        )
        self._state, self.version = state, self.version + 1

    def _latest_version(self) -> int:
        """Find the latest commit version by exponential search, which relies on versions having no gaps."""
        version, step = 0, 1
        while step:
            if self._commits.exists(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _layout(self, table: StoredTable) -> dict[str, Column]:
        """Return the expression for each partition column, in directory order."""
        spec, exprs = table.partition_by, {}
        if spec:
            exprs.update(
                {spec.name: F.expr(spec.sql)}
                if isinstance(spec, DerivedPartition)
                else {spec: F.col(spec)}
            )
        if table.bucket_by and self._state["buckets"] > 1:
            exprs[_BUCKET_COLUMN] = F.pmod(
                F.xxhash64(F.col(table.bucket_by).cast("string")),
                F.lit(self._state["buckets"]),
            )
        return exprs

    def _partitions_of(self, table: StoredTable, rows: DataFrame) -> set[str]:
        """Return the existing partitions that ``rows`` map to."""
        existing = set(self.partitions(table))
        partition_exprs = self._layout(table)
        if not (existing and partition_exprs):
            return existing
        path_parts = [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(expr.cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name, expr in partition_exprs.items()
        ]
        return existing & {
            name
            for (name,) in rows.select(F.concat_ws("/", *path_parts))
            .distinct()
            .collect()
        }

    def _scan(self, table: StoredTable, partitions: Iterable[str]) -> DataFrame:
        segments = self.partitions(table)
        base_path = f"{self.root}/{table.name}"
        schema = StructType.fromJson(
            self._state["tables"][table.name]["schema"]
        ).toNullable()
        paths = [
            f"{base_path}/{segment}/{name}"
            for name in sorted(partitions)
            for segment in segments[name]
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _carry_out(self, write: TableWrite) -> tuple[str, set[str]]:
        """Execute a write and return its segment and the partitions it supersedes."""
        if write.segment:
            return write.segment, set()
        table = write.table
        rows = write.rows
        affected_partitions = set()
        rebalance = write.table.rebalance
        if write.mode == "upsert" and self.has(table):
            key_cols = list(table.key)
            affected_df = write.keys
            if not table.layout_columns <= set(key_cols):
                affected_df = self.read(table).join(write.keys, key_cols, "left_semi")
            affected_partitions = self._partitions_of(table, affected_df)
            existing_df = self._scan(table, affected_partitions)
            rebalance = rebalance or write.keys.count() > MAX_BROADCAST_KEYS
            delete_keys = write.keys if rebalance else F.broadcast(write.keys)
            rows = (
                existing_df.join(delete_keys, key_cols, "left_anti")
                .unionByName(rows)
                .select(*existing_df.columns)
            )
        return self._write(table, rows, rebalance), affected_partitions

    def _write(
        self, table: StoredTable, rows: DataFrame, rebalance: bool = True
    ) -> str:
        partition_exprs = self._layout(table)
        path = self.new_folder(table.name)
        if partition_exprs:
            rows = rows.withColumns(partition_exprs)
            if rebalance:
                # Rebalancing writes few files per partition while splitting skewed partitions across tasks.
                rows = rows.hint("rebalance", *partition_exprs)
            rows = rows.sortWithinPartitions(*partition_exprs, *table.sort_by)
        rows.write.partitionBy(*partition_exprs).parquet(path, compression=COMPRESSION)
        return path.rpartition("/")[2]

    def _record(
        self, state: dict, table: StoredTable, segment: str, superseded: Iterable[str]
    ) -> None:
        partitions = state["tables"][table.name]["partitions"]
        for name in superseded:
            partitions[name] = [
                seg
                for seg in partitions[name]
                if seg not in self.partitions(table)[name]
            ]
            if not partitions[name]:
                del partitions[name]
        pattern = "/".join(f"{column}=*" for column in self._layout(table))
        for name in (
            Folder(self.spark, f"{self.root}/{table.name}/{segment}").glob(pattern)
            if pattern
            else [""]
        ):
            partitions.setdefault(name, []).append(segment)


def open_store(spark: SparkSession, target: str | None = None) -> Store:
    """Open the store at ``target``, or, if omitted, a temporary store that lasts as long as the application."""
    return Store(spark, target or create_scratch_folder(spark, "store"))


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
