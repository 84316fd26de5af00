"""Scale shuffle partitions with the row count to keep per-task memory bounded.

A session has a fixed number of shuffle partitions, and adaptive query execution coalesces them by compressed size.
Logins take many times that size once they are sorted or hashed, so neither mechanism bounds a task's memory use.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from loginrisk.operators.hot_keys import count_rows
from loginrisk.session import session_conf
from loginrisk.sources.scratch import materialize

# Approximate maximum number of rows that one task should hold in memory.
TASK_ROWS_SETTING = "spark.loginrisk.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Roughly the compressed size of one million of the narrowest rows.
_MERGED_TASK_BYTES = "8m"


def _compute_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partitions needed, rounded up to a multiple of the core count, or 0 if session defaults suffice."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= min(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return 0
    return ceil(num_partitions / cores) * cores


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition ``df`` by ``keys`` for a stage that holds ``row_count`` rows in memory across all tasks.

    The partition count is a multiple of the core count. If session defaults suffice, ``df`` is returned unchanged.
    """
    num_partitions = _compute_partition_count(df.sparkSession, row_count)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def scaled_shuffle_partitions(*sources: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales shuffle partitions to the total row count of ``sources``.

    Unlike ``repartition_by_row_count``, this allows partial aggregation before the shuffle, which hot keys require.
    """
    spark = sources[0].sparkSession
    num_partitions = _compute_partition_count(spark, sum(map(count_rows, sources)))
    conf = {
        "spark.sql.shuffle.partitions": str(
            max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _MERGED_TASK_BYTES,
    }
    return session_conf(spark, conf if num_partitions else {})


def materialize_with_scaled_shuffle(df: DataFrame, *sources: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``scaled_shuffle_partitions``, assuming no stage has more rows than ``sources``."""
    with scaled_shuffle_partitions(*sources):
        return materialize(df)
