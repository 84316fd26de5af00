"""User behavior jobs: login history, activity baselines and location patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginrisk.functions.columns import all_not_null
from loginrisk.operators import activity, baselines, travel
from loginrisk.plans.derived import BASELINES
from loginrisk.schema import (
    ALLOWLIST,
    APPLICATIONS,
    LOCATIONS,
    LOGINS,
    USERS,
    VPN_EXITS,
)
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.store import open_store
from loginrisk.sources.stored_warehouse import open_table, open_warehouse


def resequenced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all logins sequential IDs from 1, ordered by user and time, retaining the original IDs."""
    return activity.resequence(open_table(spark, data_dir, LOGINS))


def double_logged_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate attempts logged under different event IDs, which inflate failure counts and novelty points."""
    return activity.find_duplicate_logins(open_table(spark, data_dir, LOGINS))


def first_use_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first use, last use and first successful login, if any, per device and per location."""
    return activity.summarise_first_uses(open_table(spark, data_dir, LOGINS))


def dormant_reactivations(
    spark: SparkSession, data_dir: str, days: float = DEFAULT_SETTINGS.dormant_days
) -> DataFrame:
    """Find logins that follow a long period of inactivity, along with the previous login."""
    return activity.find_reactivations(open_warehouse(spark, data_dir), days)


def dormant_accounts(
    spark: SparkSession, data_dir: str, days: float = DEFAULT_SETTINGS.dormant_days
) -> DataFrame:
    """Find dormant or never-used accounts so they can be closed before someone reactivates them."""
    return activity.find_inactive_accounts(
        open_table(spark, data_dir, LOGINS), open_table(spark, data_dir, USERS), days
    )


def daily_user_baseline(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each user's daily devices, locations and login hours, partitioned by date."""
    return open_store(spark, target).save(
        BASELINES,
        baselines.compute_daily_baselines(open_table(spark, data_dir, LOGINS)),
    )


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each user's daily login count against their previous four weeks."""
    return baselines.compute_volume_z_scores(open_table(spark, data_dir, LOGINS))


def peer_rare_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who access applications that few others in their department use."""
    logins = open_table(spark, data_dir, LOGINS)
    users = open_table(spark, data_dir, USERS)
    return baselines.find_rare_peer_applications(
        logins, users, open_table(spark, data_dir, APPLICATIONS)
    )


def impossible_trips(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find impossible trips between a user's consecutive successful logins, with their endpoints and implied speed."""
    return travel.describe_trips(
        travel.find_impossible_travel_logins(open_warehouse(spark, data_dir), settings)
    )


def recurring_travel_pairs(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find users who repeatedly trigger the travel rule for the same location pair, which suggests a false positive."""
    return travel.find_recurring_location_pairs(
        travel.find_impossible_travel_logins(open_warehouse(spark, data_dir), settings)
    )


def simultaneous_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a user's simultaneous successful logins from distant locations, which the travel rule cannot flag."""
    return travel.find_simultaneous_distant_logins(
        open_table(spark, data_dir, LOGINS), open_table(spark, data_dir, LOCATIONS)
    )


def home_location_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's frequent locations and whether they are already allowlisted."""
    return travel.find_frequent_locations(
        open_table(spark, data_dir, LOGINS), open_table(spark, data_dir, ALLOWLIST)
    )


def vpn_tagged_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logins from networks that were listed as VPN exits at login time."""
    logins = travel.with_vpn_listing(
        open_table(spark, data_dir, LOGINS), open_table(spark, data_dir, VPN_EXITS)
    )
    return logins.filter(all_not_null("vpn")).select(
        "event_id", "user_id", "ip_address", "vpn.cidr", "vpn.provider"
    )
