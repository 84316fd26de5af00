"""Ranking, row numbering and top-N queries that avoid sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.operators.joins import broadcast_if_small
from loginrisk.operators.slices import before, with_window_measures, position
from loginrisk.sources.scratch import materialize

_NUM_SALTS = 1024


def risk_sort_order() -> list[Column]:
    """Return the sort order shared by all queues: score descending, then event id ascending."""
    return [F.desc("composite_score"), F.asc("event_id")]


def first_by_risk(value: Column | str) -> Column:
    """Build an aggregate that returns ``value`` from the group's first login in ``risk_sort_order``."""
    return F.min_by(value, F.struct(-F.col("composite_score"), "event_id"))


def with_rank(df: DataFrame, order_by: Sequence[str], rank_column: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows that are strictly higher in the numeric ``order_by`` columns.

    Only the counts per distinct value are sorted. ``df`` is scanned twice.
    """
    negated_columns = {f"minus_{column}": -F.col(column) for column in order_by}
    counts = materialize(df.groupBy(*order_by).count().withColumns(negated_columns))
    ranks = with_window_measures(
        counts, [], list(negated_columns), higher=before(F.sum, F.col("count"))
    )
    return df.join(
        broadcast_if_small(
            ranks.select(
                *order_by, (F.coalesce("higher", F.lit(0)) + 1).alias(rank_column)
            )
        ),
        list(order_by),
    )


def assign_surrogate_keys(
    df: DataFrame, key: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Set ``key`` to consecutive integers starting at ``after + 1``, ordered by the non-null ``order_by`` columns."""
    numbered = with_window_measures(df, [], order_by, row_position=position())
    return numbered.withColumn(key, F.col("row_position") + after).drop("row_position")


def get_max_key(key: str, *tables: DataFrame) -> int:
    """Return the maximum value of ``key`` across the tables, or 0 if there is none."""
    max_keys = [table.agg(F.max(key)).first()[0] for table in tables]
    return max((value for value in max_keys if value is not None), default=0)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, salt_by: str
) -> DataFrame:
    """Return the top ``n`` rows per group. A salted first pass bounds the number of rows in the final window."""
    salt = F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS))
    for partition_keys in ([*keys, salt], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        df = (
            df.withColumn("place", row_number).filter(F.col("place") <= n).drop("place")
        )
    return df
