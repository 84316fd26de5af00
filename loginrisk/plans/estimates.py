"""Approximate query jobs based on sketches and Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.functions.clock import week_start
from loginrisk.functions.columns import all_not_null
from loginrisk.operators import sketches
from loginrisk.schema import LOGIN_FEED, LOGINS, USERS
from loginrisk.sources.store import Store, StoredTable, open_store
from loginrisk.sources.stored_warehouse import open_table

USAGE_SKETCHES = StoredTable("usage_sketches")
DEVICE_FILTER = StoredTable("device_filter")


def store_device_filter(store: Store, logins: DataFrame) -> None:
    """Build and store a Bloom filter of (user, device) pairs, using about four bytes per pair."""
    num_words = sketches.compute_bloom_filter_size(logins)
    store.commit(
        DEVICE_FILTER.replace(sketches.build_device_bloom_filter(logins, num_words)),
        notes={"device_filter_words": num_words},
    )


def screen_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Check each delivery with a non-null user and device, using only the stored Bloom filter."""
    deliveries = (
        feed.filter(all_not_null("user_id", "device_id"))
        .select("delivery_id", "user_id", "device_id")
        .distinct()
    )
    return sketches.check_device_bloom_filter(
        deliveries, store.read(DEVICE_FILTER), store.note("device_filter_words")
    )


def approx_known_device_screen(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Identify delivered logins whose device is definitely new to the user."""
    store = open_store(spark, target)
    store_device_filter(store, open_table(spark, data_dir, LOGINS))
    return screen_feed(store, open_table(spark, data_dir, LOGIN_FEED))


def approx_active_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate weekly distinct users, devices and IP addresses per application by merging stored daily sketches."""
    daily_sketches = sketches.build_daily_usage_sketches(
        open_table(spark, data_dir, LOGINS)
    )
    week = week_start(F.col("login_date")).alias("week_start")
    return sketches.merge_usage_sketches(
        open_store(spark, target).save(USAGE_SKETCHES, daily_sketches), week
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-department quantiles of the time between a user's logins, for tuning the dormancy threshold."""
    return sketches.estimate_login_gap_quantiles(
        open_table(spark, data_dir, LOGINS), open_table(spark, data_dir, USERS)
    )


def approx_heavy_failure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses with the most failed logins (heavy hitters) without counting every address."""
    return sketches.find_frequent_failure_sources(open_table(spark, data_dir, LOGINS))
