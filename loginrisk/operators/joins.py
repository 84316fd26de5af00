"""Joins between a large DataFrame that may have hot keys and a lookup table with few rows per key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loginrisk.operators.hot_keys import (
    select_schema,
    count_rows,
    draw_probes,
    group_hash,
    is_in_groups,
    run_cached_probe,
)
from loginrisk.operators.partitioning import repartition_by_row_count
from loginrisk.sources.scratch import materialize

# Tables that do not grow with login volume, such as locations or distinct scores, are broadcast up to this size.
_MAX_BROADCAST_BYTES = 32 << 20

# A hash table cannot spill, so each of its rows counts as this many sorted rows when sizing partitions.
_HASHED_ROW_WEIGHT = 4

_SALT_COLUMN = "join_salt"
_MATCHES_COLUMN = "join_matches"


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins, without running a job. For stored tables, this is the file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most ``_MAX_BROADCAST_BYTES``."""
    return F.broadcast(df) if _estimate_size_bytes(df) <= _MAX_BROADCAST_BYTES else df


def hash_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a smaller ``lookup_df`` without sorting or counting ``df``, which must have no hot keys.

    Each task holds a bounded partition of the lookup table in memory and streams the rows of ``df`` against it.
    """
    if not _is_broadcastable(lookup_df):
        lookup_df = repartition_by_row_count(
            lookup_df, [join_key], _HASHED_ROW_WEIGHT * count_rows(lookup_df)
        ).hint("shuffle_hash")
    return df.join(lookup_df, join_key, how)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "event_id",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` with ``lookup_df`` without sending all the rows of a hot key to one task.

    Spark automatically broadcasts a lookup table under the session's broadcast threshold. Otherwise, the rows of
    each hot key, including null, are salted by a hash of ``spread_by``, and its lookup rows are replicated for
    every salt. Hot key detection scans ``df``; pass its upstream DataFrame as ``source`` if that is cheaper to scan.
    """
    if _is_broadcastable(lookup_df):
        return df.join(lookup_df, list(join_keys), how)
    source = df if source is None else source
    key_schema = select_schema(source, join_keys)
    groups = source.select(group_hash(key_schema).alias("group"))
    salt_count = _salt_count_column(groups, key_schema)
    if salt_count is not None:
        df = df.withColumn(_SALT_COLUMN, F.pmod(F.hash(spread_by), salt_count))
        lookup_df = lookup_df.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        join_keys = [*join_keys, _SALT_COLUMN]
    # Spark co-partitions df with the lookup table, or avoids shuffling df if the column-pruned lookup can be broadcast.
    return df.join(
        repartition_by_row_count(lookup_df, join_keys, count_rows(groups)),
        list(join_keys),
        how,
    ).drop(_SALT_COLUMN)


def join_on_ids(df: DataFrame, ids_df: DataFrame, source: DataFrame) -> DataFrame:
    """Inner join ``df``, derived from ``source``, with ``ids_df``, whose only column is the join key.

    The join affects only rows whose id is missing from or duplicated in ``ids_df``. If ``ids_df`` is too large to
    broadcast, only those ids are looked up, so ``df`` is shuffled only if that subset is also too large to broadcast.
    """
    (join_key,) = ids_df.columns
    if _is_broadcastable(ids_df):
        return skew_join(df, ids_df, [join_key])
    all_ids_df = source.select(join_key, F.lit(0).alias(_MATCHES_COLUMN)).union(
        ids_df.withColumn(_MATCHES_COLUMN, F.lit(1))
    )
    match_counts_df = all_ids_df.groupBy(join_key).agg(
        F.sum(_MATCHES_COLUMN).cast("int").alias(_MATCHES_COLUMN)
    )
    missing_or_duplicate_df = materialize(
        match_counts_df.filter(F.col(_MATCHES_COLUMN) != 1)
    )
    explode_matches = F.explode(
        F.array_repeat(F.lit(0), F.coalesce(_MATCHES_COLUMN, F.lit(1)))
    )
    return (
        skew_join(
            df.filter(F.isnotnull(join_key)),
            missing_or_duplicate_df,
            [join_key],
            "left",
            source=source,
        )
        .withColumn(_MATCHES_COLUMN, explode_matches)
        .drop(_MATCHES_COLUMN)
    )


def _salt_count_column(groups: DataFrame, key_schema: StructType) -> Column | None:
    """Return the salt count for each row's key (a power of two for hot keys, otherwise 1), or None if no key is hot."""
    groups_by_salt_count = run_cached_probe(groups, _hot_groups_by_salt_count)
    cases = [
        F.when(is_in_groups(key_schema, hashes), salt_count)
        for salt_count, hashes in groups_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def _hot_groups_by_salt_count(groups: DataFrame) -> dict[int, list[int]]:
    sample = draw_probes(groups)
    groups_by_salt_count = defaultdict(list)
    if sample is not None:
        probes_df, probes_per_partition = sample
        for group, count in sorted(
            probes_df.groupBy("group")
            .count()
            .filter(F.col("count") >= 2 * probes_per_partition)
            .collect()
        ):
            groups_by_salt_count[
                1 << (count // probes_per_partition).bit_length()
            ].append(group)
    return groups_by_salt_count
