"""Skew-resistant windows and joins that stay parallel when one key holds a large share of the rows.

Spark runs each window partition in one task, and adaptive execution cannot split it. This module range-partitions
each hot group into consecutive *slices* of its sort order and evaluates the windows per slice. A few
pre-aggregated *carry* rows provide each slice with the aggregates of the rest of its group. They go through the
same shuffle, so the input rows are still shuffled only once. Non-skewed groups have one slice and no carry rows.

Slice boundaries affect only how the work is distributed. Every row is processed, and any boundaries give the
same result.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from loginrisk.operators.hot_keys import (
    select_schema,
    count_rows,
    draw_probes,
    group_hash,
    is_in_groups,
    run_cached_probe,
    get_rows_per_part,
)
from loginrisk.operators.partitioning import repartition_by_row_count

_GROUP_HASH_COLUMN = "group_hash"
_BOUNDARY_POSITION_COLUMN = "place_among_cuts"
_CARRY_COLUMN = "carry"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_plan_counter = itertools.count()

# Windows over different frames sort a task's rows one after another, and each sort buffers its own copy.
_SORTED_COPIES = 4

AggregateFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate that applies ``combine`` (``F.min``, ``F.max`` or ``F.sum``) to ``value`` over a frame.

    ``within`` lists extra partition columns that subdivide the group, such as the device within a user's logins.
    """

    combine: AggregateFunction
    value: Column
    frame: Literal["whole", "before", "through"]
    within: tuple[str, ...]


def whole(combine: AggregateFunction, value: Column, *within: str) -> WindowMeasure:
    """Define an aggregate over all rows of the group."""
    return WindowMeasure(combine, value, "whole", within)


def before(combine: AggregateFunction, value: Column, *within: str) -> WindowMeasure:
    """Define a running aggregate that excludes the current row."""
    return WindowMeasure(combine, value, "before", within)


def through(combine: AggregateFunction, value: Column, *within: str) -> WindowMeasure:
    """Define a running aggregate that includes the current row."""
    return WindowMeasure(combine, value, "through", within)


def position() -> WindowMeasure:
    """Define a measure for the 1-based row number within the group."""
    return through(F.sum, F.lit(1))


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split the hot groups of ``keys`` into slices along ``order``.

    ``hot_groups`` maps a group's key hash to its slice IDs, and ``cuts`` holds the boundaries as JSON rows in
    ascending order. The order columns must not be null. A plan can be reused for similarly distributed data.
    """

    keys: StructType
    order: StructType
    hot_groups: dict[int, list[int]] = field(default_factory=dict)
    cuts: tuple[str, ...] = ()
    row_count: int = 0
    hot_row_count: int = 0
    column: str = field(default_factory=lambda: f"slice_{next(_plan_counter)}")

    @classmethod
    def plan(
        cls, rows: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
    ) -> SliceBoundaries:
        """Detect hot groups and choose boundaries at regular intervals among their sampled rows."""
        key_schema = select_schema(rows, keys)
        order_schema = select_schema(rows, order_columns)
        sort_keys = rows.select(
            group_hash(key_schema).alias(_GROUP_HASH_COLUMN), *order_columns
        )
        boundary_rows = run_cached_probe(sort_keys, _find_slice_boundaries)
        hot_groups = {}
        for slice_id, (key_hash, _, _) in enumerate(boundary_rows, 1):
            hot_groups.setdefault(key_hash, [slice_id]).append(slice_id + 1)
        boundaries = tuple(boundary for _, _, boundary in boundary_rows)
        hot_row_count = (len(boundaries) + len(hot_groups)) * get_rows_per_part(
            sort_keys
        )
        return cls(
            key_schema,
            order_schema,
            hot_groups,
            boundaries,
            count_rows(sort_keys),
            hot_row_count,
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by group and slice, scaling the partition count with the plan's row count."""
        partition_columns = self.keys.names
        if self.cuts:
            rows = self._label(rows)
            partition_columns = [*partition_columns, self.column]
        if not partition_columns:
            return rows
        return repartition_by_row_count(
            rows.repartition(*partition_columns),
            partition_columns,
            _SORTED_COPIES * self.row_count,
        )

    def window(
        self, rows: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """Add one column per measure, leaving the result partitioned for further calls on this plan."""
        values = {name: measure.value for name, measure in measures.items()}
        if not self.cuts:
            return self._with_windows(
                self.spread(rows), measures, values, self.keys.names
            )

        is_partitioned = self.column in rows.columns
        rows = self._label(rows)
        is_hot = F.col(self.column) > 0
        for name, measure in measures.items():
            # The carry row of a whole-group measure already includes the slice's own rows.
            row_value = (
                F.when(~is_hot, measure.value)
                if measure.frame == "whole"
                else measure.value
            )
            values[name] = F.when(
                F.col(_CARRY_COLUMN).isNotNull(), F.col(_CARRY_COLUMN)[name]
            ).otherwise(row_value)
        carry_rows = self._carries(
            rows.filter(self._is_hot()), measures, is_partitioned
        )
        partition_columns = [*self.keys.names, self.column]
        return (
            self.spread(rows.unionByName(carry_rows, allowMissingColumns=True))
            .transform(self._with_windows, measures, values, partition_columns)
            .filter(F.col(_CARRY_COLUMN).isNull())
            .drop(_CARRY_COLUMN)
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to a lookup table with one row per key, replicating hot keys to each of their slices."""
        if not self.cuts:
            return rows.join(lookup, self.keys.names, how)
        slice_ids_by_hash = F.from_json(
            F.lit(json.dumps(self.hot_groups)), "map<string, array<int>>"
        )
        slice_ids = F.when(
            self._is_hot(), slice_ids_by_hash[group_hash(self.keys).cast("string")]
        ).otherwise(F.array(F.lit(0)))
        replicated_lookup = lookup.withColumn(self.column, F.explode(slice_ids))
        return self._label(rows).join(
            replicated_lookup, [*self.keys.names, self.column], how
        )

    def _is_hot(self) -> Column:
        return is_in_groups(self.keys, self.hot_groups)

    def _label(self, rows: DataFrame) -> DataFrame:
        """Assign slice IDs: 1 plus the number of boundaries below the row for hot groups, and 0 otherwise.

        The binary search over the boundaries uses one projection per step so that it stays in generated code.
        """
        if self.column in rows.columns:
            return rows
        boundaries_schema = ArrayType(
            StructType([StructField(_GROUP_HASH_COLUMN, LongType()), *self.order])
        )
        sort_key = F.struct(
            group_hash(self.keys).alias(_GROUP_HASH_COLUMN), *self.order.names
        )
        search_index = F.col(self.column)
        rows = rows.withColumns(
            {
                _BOUNDARY_POSITION_COLUMN: F.when(self._is_hot(), sort_key),
                self.column: F.when(self._is_hot(), 0),
            }
        )
        for step in reversed(range(len(self.cuts).bit_length())):
            midpoints = ",".join(self.cuts[2**step - 1 :: 2 ** (step + 1)])
            midpoint = F.get(
                F.from_json(F.lit(f"[{midpoints}]"), boundaries_schema, _JSON_OPTIONS),
                search_index,
            )
            rows = rows.withColumn(
                self.column,
                2 * search_index
                + F.when(midpoint < F.col(_BOUNDARY_POSITION_COLUMN), 1).otherwise(0),
            )
        return rows.withColumn(
            self.column, F.coalesce(search_index + 1, F.lit(0))
        ).drop(_BOUNDARY_POSITION_COLUMN)

    def _follows_order(self, measure: WindowMeasure) -> bool:
        """Return whether ``measure.within`` is a prefix of the order columns, so the group's sort can be reused."""
        return list(measure.within) == self.order.names[: len(measure.within)]

    def _with_windows(
        self,
        rows: DataFrame,
        measures: Mapping[str, WindowMeasure],
        values: Mapping[str, Column],
        partition_columns: Sequence[str],
    ) -> DataFrame:
        """Add the window columns, grouping those that can share a sort, since each extra sort buffers the rows again.

        Carry rows have null order columns, so they sort first within their slice.
        """
        columns = {}
        for name, measure in sorted(
            measures.items(), key=lambda item: not self._follows_order(item[1])
        ):
            window_spec = Window.partitionBy(*partition_columns, *measure.within)
            if measure.frame != "whole":
                frame_end = -1 if measure.frame == "before" else Window.currentRow
                order_columns = [
                    column
                    for column in self.order.names
                    if column not in measure.within
                ] or self.order.names
                window_spec = window_spec.orderBy(*order_columns).rowsBetween(
                    Window.unboundedPreceding, frame_end
                )
            columns[name] = measure.combine(values[name]).over(window_spec)
        return rows.withColumns(columns).select(
            *dict.fromkeys([*rows.columns, *measures])
        )

    def _carries(
        self,
        hot_rows: DataFrame,
        measures: Mapping[str, WindowMeasure],
        is_partitioned: bool,
    ) -> DataFrame:
        """Build one carry row per slice and subgroup, holding the cross-slice aggregate of each measure.

        A *scope* is one set of ``within`` columns, such as device or date. The rows are aggregated once by all
        subgroup columns, and that smaller result is rolled up per scope, as with grouping sets.
        A timestamp-level scope yields about as many groups as rows, so the partition count scales with the hot
        row count. ``is_partitioned`` indicates that an earlier step already partitioned the rows by slice.
        """
        scopes = list(dict.fromkeys(measure.within for measure in measures.values()))
        subgroup_columns = list(dict.fromkeys(itertools.chain(*scopes)))
        keys, scope = self.keys.names, F.col("scope")

        def mask_by_scope(scope_ids: list[int], name: str) -> Column:
            return F.when(scope.isin(scope_ids), F.col(name))

        buffered_row_count = _SORTED_COPIES * self.hot_row_count
        if not is_partitioned:
            hot_rows = repartition_by_row_count(
                hot_rows, [*keys, self.column], buffered_row_count
            )
        partial_aggregates = hot_rows.groupBy(
            self.column, *keys, *subgroup_columns
        ).agg(
            *[
                measure.combine(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )
        slice_aggregates = (
            partial_aggregates.withColumn(
                "scope", F.explode(F.sequence(F.lit(0), F.lit(len(scopes) - 1)))
            )
            .withColumns(
                {
                    n: mask_by_scope(
                        [i for i, within in enumerate(scopes) if n in within], n
                    )
                    for n in subgroup_columns
                }
            )
            .groupBy(self.column, *keys, "scope", *subgroup_columns)
            .agg(
                *[
                    m.combine(mask_by_scope([scopes.index(m.within)], name)).alias(name)
                    for name, m in measures.items()
                ]
            )
        )
        slice_aggregates = repartition_by_row_count(
            slice_aggregates, [*keys, "scope", *subgroup_columns], buffered_row_count
        )
        all_slices = Window.partitionBy(*keys, "scope", *subgroup_columns)
        preceding_slices = all_slices.orderBy(self.column).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_columns = [
            measure.combine(F.col(name))
            .over(all_slices if measure.frame == "whole" else preceding_slices)
            .alias(name)
            for name, measure in measures.items()
        ]
        return slice_aggregates.select(
            *keys,
            self.column,
            *subgroup_columns,
            F.struct(*carry_columns).alias(_CARRY_COLUMN),
        )


def _find_slice_boundaries(places: DataFrame) -> list[Row]:
    """Return the slice boundaries in ascending order. ``places`` holds the group hash, then the order columns."""
    sample = draw_probes(places)
    order_columns = places.columns[1:]
    if sample is None:
        return []
    sampled_rows, samples_per_slice = sample
    group_window = Window.partitionBy(_GROUP_HASH_COLUMN)
    sample_rank = F.col("probe")
    boundaries = (
        sampled_rows.withColumns(
            {
                "probe": F.row_number().over(group_window.orderBy(*order_columns)),
                "all": F.count("*").over(group_window),
            }
        )
        .filter(
            (sample_rank % samples_per_slice == 0)
            & (F.col("all") - sample_rank >= samples_per_slice)
        )
        .select(
            _GROUP_HASH_COLUMN,
            sample_rank,
            F.to_json(F.struct(_GROUP_HASH_COLUMN, *order_columns), _JSON_OPTIONS),
        )
    )
    return sorted(boundaries.collect())


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window measures per group of ``keys``, or over all rows if there are no keys.

    ``rows`` is scanned more than once, so pass a stored or materialized table.
    """
    slices = SliceBoundaries.plan(rows, keys, order_columns)
    return slices.window(rows, measures).drop(slices.column)
