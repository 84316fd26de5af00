"""Detect hot (skewed) keys that have too many rows for one task.

Group sizes are estimated by random sampling, as in Spark's range partitioning. The estimates only determine how
work is distributed: every row is processed, so a wrong estimate affects performance, not correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Minimum number of rows per slice of a hot group. A group is considered hot at about twice this size.
SLICE_ROWS_SETTING = "spark.loginrisk.sliceRows"
DEFAULT_SLICE_ROWS = 25_000

# Approximate upper bound on the number of slices; slice size grows with the input to stay within it. This bounds
# the sample size, the list of hot keys and everything that is planned from them.
MAX_PARTS = 32_768
_SAMPLES_PER_PART = 64

Finding = TypeVar("Finding")


def run_cached_probe(rows: DataFrame, probe: Callable[[DataFrame], Finding]) -> Finding:
    """Return ``probe(rows)``, cached by query plan and input files, similar to table statistics in a database.

    A new table version has new files and so misses the cache. A stale result affects performance, not correctness.
    """
    slice_rows_setting = rows.sparkSession.conf.get(SLICE_ROWS_SETTING, None)
    cache_entry = _get_cache_entry(
        probe,
        slice_rows_setting,
        rows.semanticHash(),
        rows.schema.simpleString(),
        hash(tuple(rows.inputFiles())),
    )
    if not cache_entry:
        cache_entry.append(probe(rows))
    return cache_entry[0]


@lru_cache(maxsize=128)
def _get_cache_entry(*identity: object) -> list:
    return []


def count_rows(rows: DataFrame) -> int:
    """Return the cached row count. It may be stale, so use it only for planning."""
    return run_cached_probe(rows, _count_rows)


def _count_rows(rows: DataFrame) -> int:
    return rows.count()


def get_rows_per_part(rows: DataFrame) -> int:
    """Return the target number of rows per slice of a hot group."""
    min_rows = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    return max(min_rows, count_rows(rows) // MAX_PARTS + 1)


def draw_probes(rows: DataFrame) -> tuple[DataFrame, int] | None:
    """Return a random sample and the expected samples per slice, or None if ``rows`` is too small to have hot keys."""
    rows_per_part = get_rows_per_part(rows)
    if count_rows(rows) < 2 * rows_per_part:
        return None
    samples_per_part = min(_SAMPLES_PER_PART, rows_per_part)
    return rows.sample(samples_per_part / rows_per_part, seed=0), samples_per_part


def select_schema(rows: DataFrame, column_names: Iterable[str]) -> StructType:
    return StructType([rows.schema[name] for name in column_names])


def _hash_sql(key_schema: StructType) -> str:
    cast_exprs = [
        f"CAST(`{key.name}` AS {key.dataType.simpleString()})" for key in key_schema
    ]
    return f"xxhash64({', '.join(cast_exprs) or 0})"


def group_hash(key_schema: StructType) -> Column:
    """Hash the grouping keys, which may be null. Keys are cast so that both sides of a join hash identically."""
    return F.expr(_hash_sql(key_schema))


def is_in_groups(key_schema: StructType, hashes: Iterable[int]) -> Column:
    return F.expr(
        f"{_hash_sql(key_schema)} IN ({', '.join(f'{value}L' for value in hashes)})"
    )
