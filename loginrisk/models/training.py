"""Shared helpers for model training and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.functions.logins import login_date

HOLDOUT_DAYS = 30
_ROWS_PER_TRAINING_TASK = 250_000


def get_holdout_start(logins: DataFrame, days: int = HOLDOUT_DAYS) -> date:
    """Return the first date of a holdout period of ``days`` calendar days ending on the latest login date."""
    last_day = logins.agg(F.max(login_date())).first()[0] or date(1970, 1, 1)
    return last_day - timedelta(days=days - 1)


def repartition_deterministically(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Partition and sort by content alone, so that a seeded estimator produces the same model on any cluster."""
    return df.repartition(
        row_count // _ROWS_PER_TRAINING_TASK + 1, *keys
    ).sortWithinPartitions(*keys)


def compute_roc_auc(
    df: DataFrame, score: Column, is_positive: Column, decimals: int
) -> DataFrame:
    """Return one row with the class counts and the ROC AUC, which is null if either class is empty.

    Scores have a bounded range and are rounded to ``decimals`` places, which keeps the histogram small.
    """
    histogram = df.groupBy(F.round(score, decimals).alias("score")).agg(
        F.count_if(is_positive).alias("hits"), F.count_if(~is_positive).alias("misses")
    )
    negatives_below = (
        F.sum("misses").over(Window.orderBy("score")) - F.col("misses") / 2
    )
    positives, negatives = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("hits", "misses")
    )
    return histogram.withColumn("beaten", negatives_below).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(
            F.sum(F.col("hits") * F.col("beaten")), positives.cast("double") * negatives
        ).alias("roc_area"),
    )
