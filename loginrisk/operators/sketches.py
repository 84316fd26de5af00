"""Approximate aggregations using compact, mergeable sketches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.clock import DAY, SECOND, whole_units_between
from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import (
    is_failed_login,
    has_ip_address,
    login_date,
    login_time,
)
from loginrisk.operators.joins import skew_join
from loginrisk.operators.slices import SliceBoundaries, before
from loginrisk.schema import LOGIN_ORDER
from loginrisk.settings import DEFAULT_SETTINGS

_DISTINCT_COUNT_COLUMNS = {
    "users": "user_id",
    "devices": "device_id",
    "addresses": "ip_address",
}
_MERGE_GROUPS = 1024

# Four pairs per 64-bit word, with six bits each, give a Bloom filter false positive rate of about 0.4%.
_PAIRS_PER_WORD = 4
_BITS_PER_PAIR = 6


def build_daily_usage_sketches(logins: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Build HyperLogLog sketches of users, devices and IPs per application and date; at most 8 KB each by default."""
    # Values are hashed first because a sketch would skip the empty string.
    sketches = [
        F.hll_sketch_agg(
            F.when(all_not_null(column), F.xxhash64(column)), lg_config_k
        ).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    daily_groups = logins.filter(all_not_null("application_id")).groupBy(
        "application_id", login_date()
    )
    return daily_groups.agg(F.count("*").alias("logins"), *sketches)


def merge_usage_sketches(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct counts per application and ``period``, which can be any expression over ``login_date``."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return sketches.groupBy("application_id", period).agg(
        F.sum("logins").alias("logins"), *estimates
    )


def estimate_login_gap_quantiles(
    logins: DataFrame,
    users: DataFrame,
    dormant_days: float = DEFAULT_SETTINGS.dormant_days,
) -> DataFrame:
    """Estimate per-department quantiles of the seconds between a user's logins, with at most 0.05% rank error."""
    slices = SliceBoundaries.plan(logins, ["user_id"], LOGIN_ORDER)
    history = slices.window(
        logins.select("user_id", *LOGIN_ORDER),
        {"previous_at": before(F.max, login_time())},
    )
    quantiles = F.percentile_approx("gap", [0.5, 0.9, 0.99], 2000)
    return (
        slices.join(history.filter(all_not_null("previous_at")), users)
        .withColumn(
            "gap", whole_units_between(F.col("previous_at"), login_time(), SECOND)
        )
        .groupBy("department")
        .agg(
            F.count("*").alias("gaps"),
            F.count_if(F.col("gap") >= dormant_days * (DAY // SECOND)).alias(
                "dormant_gaps"
            ),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
            quantiles[2].alias("p99_seconds"),
        )
    )


def find_frequent_failure_sources(
    logins: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find every IP with at least ``min_share`` of the failed logins. IPs just below it may also be returned.

    A single pass builds frequent-items sketches sized to keep the error below a tenth of ``min_share``. They are
    merged in two stages so that no single task has to read every sketch.
    """
    max_items_tracked = F.lit(int(40 / min_share))
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        logins.filter(is_failed_login() & has_ip_address())
        .groupBy(
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group")
        )
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("ip_address"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("failures"),
        )
        .groupBy(F.lit(True).alias("everything"))
        .agg(merged_sketch.alias("sketch"), F.sum("failures").alias("total_failures"))
        .withColumn(
            "heaviest",
            F.call_function(
                "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share))
            ),
        )
        .select(F.inline("heaviest").alias("ip_address", "failures"), "total_failures")
        .filter(F.col("failures") >= F.col("total_failures") * (min_share * 0.9))
    )


def compute_bloom_filter_size(logins: DataFrame) -> int:
    """Return the number of 64-bit words that ``build_device_bloom_filter`` needs for these logins."""
    pair_count = logins.agg(
        F.approx_count_distinct(F.xxhash64("user_id", "device_id"))
    ).first()[0]
    return pair_count // _PAIRS_PER_WORD + 1


def _bloom_filter_probe(num_words: int) -> dict[str, Column]:
    """Return the word index and bit mask for a (user, device) pair."""
    pair_hash = F.xxhash64("device_id", "user_id", F.lit(num_words))
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftright(pair_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_PAIR)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, position) for position in bit_positions],
    )
    return {
        "word": F.pmod(F.xxhash64("user_id", "device_id"), F.lit(num_words)),
        "mask": mask,
    }


def build_device_bloom_filter(logins: DataFrame, num_words: int) -> DataFrame:
    """Build a blocked Bloom filter of the known (user, device) pairs.

    The filter is a DataFrame of 64-bit words rather than a single object, so it never has to fit on one machine.
    """
    pairs = logins.filter(all_not_null("user_id", "device_id")).withColumns(
        _bloom_filter_probe(num_words)
    )
    return pairs.groupBy("word").agg(F.bit_or("mask").alias("bits"))


def check_device_bloom_filter(
    logins: DataFrame, bloom_filter: DataFrame, num_words: int
) -> DataFrame:
    """Add ``maybe_known``, which is false only if the (user, device) pair is definitely not in ``bloom_filter``."""
    all_bits_set = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    probed = skew_join(
        logins.withColumns(_bloom_filter_probe(num_words)),
        bloom_filter,
        ["word"],
        "left",
        spread_by=logins.columns[0],
    )
    return probed.select(*logins.columns, all_bits_set.alias("maybe_known"))
