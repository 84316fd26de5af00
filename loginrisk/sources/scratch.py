"""Working folders under the cluster's shared ``spark.checkpoint.dir``.

Every folder handed out here is new, and only such folders are ever removed: by ``release``, when the enclosing
``temporary_scratch`` block ends, or else when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from loginrisk.session import session_conf
from loginrisk.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark falls back to sorting by partition once a task has this many open writers. A boolean column needs only two.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_folder_by_dataframe: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "folders_of_block", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory accessible to all executors and return its path."""
    folder = Folder(
        spark, f"{_get_shared_root(spark)}/loginrisk-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create()
    scoped_folders = _scoped_folders.get()
    if scoped_folders is None:
        folder.file_system.deleteOnExit(folder.hadoop_path())
    else:
        scoped_folders.append(folder)
    return folder.path


def materialize(
    rows: DataFrame, split_by: str | None = None, **write_options: str
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    The result survives executor loss and its lineage is truncated, so upstream shuffle files are freed immediately.
    Spark also gets accurate size statistics, so a join broadcasts it only if it is under the broadcast threshold,
    and can otherwise split skewed partitions.

    ``split_by`` names a boolean column to partition by, so that filters on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "rows")
    with session_conf(
        spark, _SHUFFLE_CLEANUP_CONF | (_CONCURRENT_WRITERS_CONF if split_by else {})
    ):
        rows.write.mode("append").options(**write_options).parquet(
            path, partitionBy=split_by
        )
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _folder_by_dataframe[materialized_df] = Folder(spark, path)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        folder = _folder_by_dataframe.pop(df, None)
        if folder:
            folder.remove()


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit. Intended for long-running jobs."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()
