"""Helpers for combining column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null."""
    return all_of(F.col(name).isNotNull() for name in names)


def matching_condition_names(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions])
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` in a generator so downstream filters reuse its result instead of re-evaluating it."""
    return F.explode(F.array(expression))
