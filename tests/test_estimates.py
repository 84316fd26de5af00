"""Check approximate and sampled results against exact results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pytest
from loginrisk.operators import sketches
from loginrisk.plans import estimates
from loginrisk.schema import LOGINS
from tests.support import (
    assert_same_rows,
    make_login,
    collect_rows,
    sql_rows,
    write_tables,
)


@pytest.fixture(params=["awkward_data", "medium_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_weekly_distinct_counts(spark, data):
    query = """
        SELECT application_id, date_trunc('week', event_timestamp)::DATE, count(*), count(DISTINCT user_id),
            count(DISTINCT device_id), count(DISTINCT ip_address)
        FROM fact_login_events WHERE application_id IS NOT NULL GROUP BY 1, 2"""
    exact = sorted(sql_rows(data, query))
    estimated = sorted(collect_rows(estimates.approx_active_users(spark, data)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_distinct_counts_exclude_nulls_but_include_empty_strings(spark, tmp_path):
    logins = [make_login(1, "2025-03-09 23:59:59", user=None, device=None, address="")]
    weekly_counts = estimates.approx_active_users(
        spark, write_tables(tmp_path, {LOGINS: logins})
    )
    assert collect_rows(weekly_counts) == [(1, date(2025, 3, 3), 1, 0, 0, 1)]


def test_gap_quantiles(spark, data):
    query = """
        SELECT department, list(gap ORDER BY gap) FROM (
            SELECT department, (epoch_us(event_timestamp)
                - lag(epoch_us(event_timestamp)) OVER (PARTITION BY user_id ORDER BY event_timestamp)) // 1000000 AS gap
            FROM fact_login_events JOIN dim_user USING (user_id)
        ) WHERE gap IS NOT NULL GROUP BY 1"""
    exact = dict(sql_rows(data, query))
    estimated = collect_rows(estimates.approx_gap_quantiles(spark, data))
    assert len(estimated) == len(exact)
    for department, count, dormant_count, *quantiles in estimated:
        gaps = exact[department]
        assert (count, dormant_count) == (
            len(gaps),
            sum(gap >= 5_184_000 for gap in gaps),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                gaps[max(min_rank, 1) - 1] <= estimate <= gaps[min(max_rank, count) - 1]
            )


def test_failure_source_heavy_hitters(spark, data):
    query = "SELECT ip_address FROM fact_login_events WHERE login_status = 'failure' AND ip_address <> ''"
    exact = Counter(address for (address,) in sql_rows(data, query))
    total = exact.total()
    estimated = collect_rows(estimates.approx_heavy_failure_sources(spark, data))
    assert {address for address, count in exact.items() if count >= 0.005 * total} <= {
        row[0] for row in estimated
    }
    for address, failures, total_failures in estimated:
        assert total_failures == total
        assert exact[address] >= 0.004 * total
        assert abs(failures - exact[address]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "CASE WHEN id % 1000 < 5 THEN 'heavy' WHEN id % 1000 < 8 THEN 'light' ELSE string(id) END AS ip_address"
    failures = spark.range(400_000).selectExpr(ip_expr, "'failure' AS login_status")
    (row,) = sketches.find_frequent_failure_sources(failures).collect()
    assert (row.ip_address, row.failures) == ("heavy", pytest.approx(2000, abs=400))


def test_known_device_screen(spark, data):
    known_pairs = set(
        sql_rows(data, "SELECT user_id, device_id FROM fact_login_events")
    )
    deliveries = sql_rows(
        data, "SELECT DISTINCT delivery_id, user_id, device_id FROM login_feed"
    )
    results = collect_rows(estimates.approx_known_device_screen(spark, data))
    assert_same_rows(
        [row[:3] for row in results], [row for row in deliveries if None not in row]
    )
    assert all(row[3] for row in results if row[1:3] in known_pairs)
    unknown_results = {row[1:] for row in results if row[1:3] not in known_pairs}
    assert (
        sum(maybe_known for *_, maybe_known in unknown_results)
        <= 0.02 * len(unknown_results) + 3
    )


def test_device_bloom_filter_has_low_false_positive_rate(spark):
    pairs = spark.range(200_000).selectExpr(
        "id div 40 AS user_id", "id % 40 AS device_id"
    )
    known_pairs = pairs.filter("device_id < 20")
    num_words = sketches.compute_bloom_filter_size(known_pairs)
    matches = sketches.check_device_bloom_filter(
        pairs, sketches.build_device_bloom_filter(known_pairs, num_words), num_words
    ).filter("maybe_known")
    counts = dict(collect_rows(matches.groupBy(matches.device_id < 20).count()))
    assert counts[True] == 100_000 and counts[False] < 1000
