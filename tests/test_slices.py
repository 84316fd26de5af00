"""Tests for sliced windows and skew joins: correctness against brute-force results and hot key distribution."""

from __future__ import annotations

import re
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loginrisk.operators.hot_keys import MAX_PARTS, SLICE_ROWS_SETTING
from loginrisk.operators.joins import skew_join
from loginrisk.operators.ranking import (
    assign_surrogate_keys,
    top_n_per_group,
    with_rank,
)
from loginrisk.operators.slices import (
    SliceBoundaries,
    before,
    with_window_measures,
    position,
    through,
    whole,
)
from loginrisk.session import session_conf
from tests.support import assert_same_rows, get_final_plan, collect_rows

ROWS = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, None]),
        st.sampled_from([1, 2, None]),
        st.none() | st.integers(-9, 9),
    ),
    max_size=60,
)


def aggregate_non_null(agg_func, rows):
    values = [value for *_, value in rows if value is not None]
    return agg_func(values) if values else None


@settings(
    max_examples=12, deadline=timedelta(minutes=2), derandomize=True, database=None
)
@given(rows=ROWS, slice_rows=st.integers(1, 6), keys=st.sampled_from([["key"], []]))
def test_window_measures_are_independent_of_slice_boundaries(
    spark, rows, slice_rows, keys
):
    rows = [(index, *row) for index, row in enumerate(rows)]
    columns = ["place", "key", "kind", "value"]
    df = spark.createDataFrame(
        pa.table(
            [pa.array([r[i] for r in rows[::-1]], pa.int64()) for i in range(4)],
            columns,
        )
    )
    value = F.col("value")
    with session_conf(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        result_df = with_window_measures(
            df,
            keys,
            ["place"],
            total=whole(F.sum, value),
            least_of_kind=whole(F.min, value, "kind"),
            highest_before=before(F.max, value),
            running_of_kind=through(F.sum, value, "kind"),
            number=position(),
        )

    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other[1] == row[1]]
        subgroup = [other for other in group if other[2] == row[2]]
        preceding = [other for other in group if other[0] < row[0]]
        running_sum = aggregate_non_null(
            sum, [other for other in subgroup if other[0] <= row[0]]
        )
        expected.append(
            (
                *row,
                aggregate_non_null(sum, group),
                aggregate_non_null(min, subgroup),
                aggregate_non_null(max, preceding),
                running_sum,
                len(preceding) + 1,
            )
        )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "moment",
    ["id", "0L", "IF(id < 3000, id * 1000000, 5)"],
    ids=["even", "tied", "burst"],
)
def test_hot_key_is_split_into_small_slices(spark, moment):
    df = spark.range(300_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 5000) AS key", f"{moment} AS moment"
    )
    with session_conf(spark, {SLICE_ROWS_SETTING: "5000"}):
        slices = SliceBoundaries.plan(df, ["key"], ["moment", "id"])
    numbered_df = slices.window(df, {"number": position()})
    sizes_df = numbered_df.groupBy("key", slices.column).agg(
        F.count("*").alias("size"), F.sum("number").alias("numbers")
    )
    max_size, hot_row_number_sum = sizes_df.agg(
        F.max("size"), F.sum(F.when(F.col("key") == -1, F.col("numbers")))
    ).first()
    assert len(slices.hot_groups) == 1
    assert max_size < 15_000
    assert hot_row_number_sum == 100_000 * 100_001 // 2


def test_unskewed_groups_are_not_sliced(spark):
    assert not SliceBoundaries.plan(
        spark.range(200_000).selectExpr("id", "id % 1000 AS key"), ["key"], ["id"]
    ).cuts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_salts_above_broadcast_threshold_and_matches_plain_join(
    spark, hot_keys, how
):
    df = spark.range(400).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(50).selectExpr("CAST(id AS INT) AS key", "-id AS detail")
    assert "BroadcastHashJoin" in get_final_plan(
        skew_join(df, lookup_df, ["key"], how, spread_by="id")
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        joined_df = skew_join(df, lookup_df, ["key"], how, spread_by="id")
        assert re.search(
            r"SortMergeJoin \[key#\w+, join_salt", get_final_plan(joined_df)
        )
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_skew_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(240_000).selectExpr("id", "IF(id % 3 = 0, 7, id % 5000) AS key")
    conf = {
        SLICE_ROWS_SETTING: "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_conf(spark, conf):
        joined_df = skew_join(
            df, spark.range(5000).toDF("key"), ["key"], spread_by="id"
        )
        partition_sizes = [
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 240_000 and max(partition_sizes) < 1.5 * 240_000 / 8


def test_slice_boundary_count_is_capped(spark):
    df = spark.range(5 * MAX_PARTS - 1)
    with session_conf(spark, {SLICE_ROWS_SETTING: "1"}):
        slices = SliceBoundaries.plan(df, [], ["id"])
    assert MAX_PARTS / 2 < len(slices.cuts) <= MAX_PARTS
    assert (
        slices.window(df, {"number": position()}).filter("number <> id + 1").isEmpty()
    )


def test_surrogate_keys_are_consecutive_in_sort_order(spark, hot_keys):
    keyed_df = assign_surrogate_keys(
        spark.range(100).selectExpr("-id AS arrival"), "key", ["arrival"], after=2**40
    )
    assert sorted(collect_rows(keyed_df)) == [
        (n - 100, 2**40 + n) for n in range(1, 101)
    ]


def test_ties_share_a_rank_and_leave_gaps(spark):
    scores_df = spark.range(1).select(
        F.explode(F.lit([5, 9, 5, 0, 9, 9])).alias("score")
    )
    assert sorted(collect_rows(with_rank(scores_df, ["score"], "rank"))) == [
        (0, 6),
        (5, 4),
        (5, 4),
        (9, 1),
        (9, 1),
        (9, 1),
    ]


def test_top_n_per_group_keeps_small_and_null_groups(spark):
    df = spark.range(5000).selectExpr("id", "IF(id < 2, 1, NULL) AS team")
    top_df = top_n_per_group(df, ["team"], [F.desc("id")], 3, "id")
    assert sorted(row.id for row in top_df.collect()) == [0, 1, 4997, 4998, 4999]
