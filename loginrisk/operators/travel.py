"""Login location analysis: impossible travel, simultaneous logins, frequent locations and VPN exits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.columns import all_not_null
from loginrisk.functions.geo import distance_km, speed_kmh
from loginrisk.functions.logins import login_date, login_time, is_successful_login
from loginrisk.functions.network import (
    ipv4_to_long,
    is_ipv4_address,
    is_cidr,
    network_prefix,
)
from loginrisk.operators.history import (
    along_history,
    previous_location,
    with_travel_evidence,
)
from loginrisk.operators.joins import broadcast_if_small, skew_join
from loginrisk.operators.partitioning import materialize_with_scaled_shuffle
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.scratch import materialize
from loginrisk.sources.tables import Warehouse


def find_impossible_travel_logins(
    warehouse: Warehouse, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the logins flagged by the impossible travel rule. Only successful logins are shuffled."""
    successes = warehouse.with_logins(warehouse.logins.filter(is_successful_login()))
    history = along_history(
        successes, {"previous_success": previous_location(is_successful_login())}
    )
    return with_travel_evidence(history, warehouse.locations, settings).filter(
        "impossible_travel_flag"
    )


def describe_trips(flagged_logins: DataFrame) -> DataFrame:
    """Return the origin, destination and implied speed of each flagged login's trip."""
    return flagged_logins.select(
        "event_id",
        "user_id",
        F.col("previous_success.event_id").alias("previous_event_id"),
        F.col("previous_success.location_id").alias("from_location_id"),
        F.col("location_id").alias("to_location_id"),
        "distance_km",
        F.col("hours_since_prev").alias("hours"),
        speed_kmh(F.col("distance_km"), F.col("hours_since_prev")).alias("speed_kmh"),
    )


def find_recurring_location_pairs(
    flagged_logins: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Return each user's location pairs with at least ``min_trips`` flagged trips, counting both directions."""
    origin = F.col("previous_success.location_id")
    destination = F.col("location_id")
    location_pair = [
        F.least(origin, destination).alias("low_location_id"),
        F.greatest(origin, destination).alias("high_location_id"),
    ]
    return (
        flagged_logins.groupBy("user_id", *location_pair)
        .agg(
            F.count("*").alias("trips"),
            F.count_if(origin < destination).alias("trips_from_low"),
            F.count_distinct("login_date").alias("trip_days"),
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
        )
        .filter(F.col("trips") >= min_trips)
    )


def find_simultaneous_distant_logins(
    logins: DataFrame,
    locations: DataFrame,
    threshold_km: float = DEFAULT_SETTINGS.travel_km,
) -> DataFrame:
    """Find timestamps at which a user logged in successfully from locations more than ``threshold_km`` apart.

    Locations are deduplicated per user and timestamp, so each array is bounded by the size of the location table.
    """
    geocoded_locations = broadcast_if_small(
        locations.filter(all_not_null("latitude", "longitude"))
    )
    successes = logins.filter(is_successful_login() & all_not_null("user_id"))
    group_keys = ["user_id", "event_timestamp"]
    multi_location_flags = successes.groupBy(*group_keys).agg(
        (F.min("location_id") < F.max("location_id")).alias("split")
    )
    simultaneous_logins = (
        skew_join(
            successes,
            materialize(multi_location_flags.filter("split")),
            group_keys,
            "left_semi",
        )
        .join(geocoded_locations, "location_id")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("logins"),
            F.size(F.collect_set("location_id")).cast("bigint").alias("locations"),
            F.min("event_id").alias("first_event_id"),
            F.collect_set(F.struct("latitude", "longitude")).alias("places"),
        )
    )

    def max_distance_from(origin: Column) -> Column:
        return F.array_max(
            F.transform("places", lambda destination: distance_km(origin, destination))
        )

    return (
        simultaneous_logins.withColumn(
            "max_distance_km", F.array_max(F.transform("places", max_distance_from))
        )
        .filter(F.col("max_distance_km") > threshold_km)
        .drop("places")
    )


def find_frequent_locations(
    logins: DataFrame,
    allowlist: DataFrame,
    min_days: int = 5,
    min_share_denominator: int = 5,
) -> DataFrame:
    """Find each user's frequent locations, based on successful logins.

    A location must appear on at least ``min_days`` days and ``1 / min_share_denominator`` of the user's active days.
    """
    successes = logins.filter(
        is_successful_login() & all_not_null("user_id", "location_id")
    )
    distinct_days = F.count_distinct(login_date())
    user_active_days = successes.groupBy("user_id").agg(
        distinct_days.alias("active_days")
    )
    allowlisted_locations = allowlist.distinct().withColumn("listed", F.lit(True))
    return (
        successes.groupBy("user_id", "location_id")
        .agg(
            distinct_days.alias("location_days"),
            F.max("event_timestamp").alias("last_at"),
        )
        .filter(F.col("location_days") >= min_days)
        .join(allowlisted_locations, ["user_id", "location_id"], "left")
        .join(user_active_days, "user_id")
        .filter(F.col("location_days") * min_share_denominator >= F.col("active_days"))
        .withColumn("allowlisted", all_not_null("listed"))
        .select(
            "user_id",
            "location_id",
            "location_days",
            "active_days",
            "last_at",
            "allowlisted",
        )
    )


def _match_vpn_listings(logins: DataFrame, vpn_exits: DataFrame) -> DataFrame:
    """Return each login IP address in a listed VPN network, with its matching listings sorted by precedence.

    An equi-join looks up each address once per distinct prefix length in the list, at most 33 times.
    """
    cidr = F.col("cidr")
    prefix_length = F.col("length")
    networks = (
        vpn_exits.filter(is_cidr(cidr))
        .distinct()
        .withColumn("length", F.substring_index(cidr, "/", -1).try_cast("int"))
        .withColumn(
            "prefix",
            network_prefix(
                ipv4_to_long(F.substring_index(cidr, "/", 1)), prefix_length
            ),
        )
    )
    prefixes = (
        logins.select("ip_address")
        .distinct()
        .filter(is_ipv4_address(F.col("ip_address")))
        .withColumn("number", ipv4_to_long(F.col("ip_address")))
        .withColumn("lengths", networks.agg(F.collect_set(prefix_length)).scalar())
        .withColumn("length", F.explode("lengths"))
        .select(
            "ip_address",
            prefix_length,
            network_prefix(F.col("number"), prefix_length).alias("prefix"),
        )
    )
    precedence = [
        (32 - prefix_length).alias("host_bits"),
        cidr,
        F.isnull("provider").alias("anonymous"),
        "provider",
    ]
    return (
        prefixes.join(broadcast_if_small(networks), ["length", "prefix"])
        .groupBy("ip_address")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*precedence, "listed_from", "listed_to"))
            ).alias("listings")
        )
    )


def with_vpn_listing(logins: DataFrame, vpn_exits: DataFrame) -> DataFrame:
    """Add ``vpn``: the longest-prefix match for the IP address among listings active at login time, or null."""

    def is_active(listing: Column) -> Column:
        has_started = listing["listed_from"].isNull() | (
            listing["listed_from"] <= login_time()
        )
        return has_started & (
            listing["listed_to"].isNull() | (login_time() < listing["listed_to"])
        )

    listings_by_ip = materialize_with_scaled_shuffle(
        _match_vpn_listings(logins, vpn_exits), logins
    )
    return (
        skew_join(logins, listings_by_ip, ["ip_address"], "left")
        .withColumn("vpn", F.get(F.filter("listings", is_active), 0))
        .select(*logins.columns, "vpn")
    )
