"""Peer-group affinity model that scores the plausibility of a user's first use of an application or location.

For applications, the peer group is the user's department. For locations, it is the users with the same home
country, because individual locations have too few users to learn from. The home country comes from the location
with the most successful logins in the user's first month. An item's affinity is the share of peers who have used it
successfully, smoothed towards its global share for small groups. Each month is scored using earlier months only.

Only observed first uses are scored, so the full user-item matrix is never built.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.clock import month_start
from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import login_time, is_successful_login
from loginrisk.operators.history import along_history
from loginrisk.operators.joins import hash_join, skew_join
from loginrisk.operators.rules import risk_tier
from loginrisk.operators.scoring import score_logins
from loginrisk.operators.slices import whole
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.scratch import materialize
from loginrisk.sources.tables import Warehouse

# Minimum affinity for a plausible first use. Peers are spread over far more locations than applications.
MIN_PLAUSIBLE_AFFINITY = {"application": 0.1, "location": 0.03}

_AFFINITY_KEYS = ["month_start", "kind", "peer_group", "item_id"]
_NO_PEER_GROUP = "none"


def summarise_usage(warehouse: Warehouse) -> DataFrame:
    """Return the first-use month, first-success month and peer group per user, ``kind`` and item in the scored logins.

    ``member_since`` is the month of the user's first successful login across all items.
    """
    month = F.col("month_start")
    success_month = F.when(F.col("successes") > 0, F.col("month_start"))
    items = F.create_map(
        F.lit("application"), "application_id", F.lit("location"), "location_id"
    )
    item_usage = materialize(
        along_history(warehouse)
        .select(
            "*",
            month_start(login_time()).alias("month_start"),
            F.explode(items).alias("kind", "item_id"),
        )
        .groupBy("user_id", "department", "kind", "item_id", month)
        .agg(
            F.count_if(is_successful_login()).alias("successes"),
            F.min("country").alias("country"),
        )
        .groupBy("user_id", "department", "kind", "item_id")
        .agg(
            F.min(month).alias("month_start"),
            F.min(success_month).alias("adopted_in"),
            F.min_by("successes", success_month).alias("first_successes"),
            F.min("country").alias("country"),
        )
    )
    home_countries = (
        item_usage.filter((F.col("kind") == "location") & all_not_null("adopted_in"))
        .groupBy("user_id")
        .agg(
            F.min("adopted_in").alias("member_since"),
            F.min_by(
                "country", F.struct("adopted_in", -F.col("first_successes"), "item_id")
            ).alias("home"),
        )
    )
    peer_attribute = F.when(F.col("kind") == "location", F.col("home")).otherwise(
        F.col("department")
    )
    peer_group = F.coalesce(
        F.concat(F.lit("with "), peer_attribute), F.lit(_NO_PEER_GROUP)
    )
    return item_usage.join(home_countries, "user_id", "left").select(
        "user_id",
        "kind",
        "item_id",
        month,
        "adopted_in",
        "member_since",
        peer_group.alias("peer_group"),
    )


def _select_first_uses(usage: DataFrame) -> DataFrame:
    """Mask the location peer group until the month that determines the user's home country has ended."""
    is_known = (F.col("kind") != "location") | (
        F.col("member_since") < F.col("month_start")
    )
    return usage.withColumn(
        "peer_group", F.when(is_known, F.col("peer_group")).otherwise(_NO_PEER_GROUP)
    )


def fit_affinities(usage: DataFrame, prior_users: int = 10) -> DataFrame:
    """Compute ``affinity`` and global ``popularity`` for each month, peer group and item with an observed first use."""

    def with_historical_count(
        df: DataFrame, name: str, source: DataFrame, month_col: str, *keys: str
    ) -> DataFrame:
        monthly = source.groupBy(*keys, F.col(month_col).alias("month")).count()
        counts = materialize(
            monthly.groupBy(*keys).agg(
                F.collect_list(F.struct("month", "count")).alias(name)
            )
        )
        earlier_counts = F.filter(
            name, lambda entry: entry["month"] < F.col("month_start")
        )
        total = F.aggregate(
            earlier_counts,
            F.lit(0).cast("bigint"),
            lambda acc, entry: acc + entry["count"],
        )
        return df.join(counts, list(keys), "left").withColumn(
            name, F.coalesce(total, F.lit(0))
        )

    members = usage.select("user_id", "kind", "peer_group", "member_since").distinct()
    has_peers = F.col("peer_group") != _NO_PEER_GROUP
    usage_counts = (
        _select_first_uses(usage)
        .select(*_AFFINITY_KEYS)
        .distinct()
        .transform(
            with_historical_count,
            "peers_using",
            usage.filter(has_peers),
            "adopted_in",
            "kind",
            "peer_group",
            "item_id",
        )
        .transform(
            with_historical_count,
            "peers",
            members.filter(has_peers),
            "member_since",
            "kind",
            "peer_group",
        )
        .transform(
            with_historical_count, "all_using", usage, "adopted_in", "kind", "item_id"
        )
        .transform(with_historical_count, "everyone", members, "member_since", "kind")
    )
    popularity = F.col("all_using") / F.greatest("everyone", F.lit(1))
    affinity = (F.col("peers_using") + prior_users * popularity) / (
        F.col("peers") + prior_users
    )
    rates = [popularity.alias("popularity"), affinity.alias("affinity")]
    return usage_counts.select(*_AFFINITY_KEYS, "peers", "peers_using", *rates)


def score_first_uses(
    usage: DataFrame,
    affinities: DataFrame,
    min_affinity: Mapping[str, float] = MIN_PLAUSIBLE_AFFINITY,
    min_peers: int = 2,
) -> DataFrame:
    """Score each first use. ``plausible`` requires ``min_affinity`` and earlier use by at least ``min_peers`` peers."""
    threshold = F.coalesce(
        *[F.when(F.col("kind") == kind, share) for kind, share in min_affinity.items()]
    )
    is_plausible = (F.col("affinity") >= threshold) & (
        F.col("peers_using") >= min_peers
    )
    scored = skew_join(
        _select_first_uses(usage), affinities, _AFFINITY_KEYS, spread_by="user_id"
    ).withColumn("plausible", is_plausible)
    return scored.select(
        "month_start",
        "user_id",
        "kind",
        "item_id",
        "peers",
        "peers_using",
        "popularity",
        "affinity",
        "plausible",
    )


def evaluate_affinities(first_use_scores: DataFrame) -> DataFrame:
    """Compare mean affinity with the popularity baseline per kind, over the first uses of users who have peers."""
    return (
        first_use_scores.filter(F.col("peers") > 0)
        .groupBy("kind")
        .agg(
            F.count("*").alias("first_uses"),
            F.avg(F.col("plausible").cast("int")).alias("plausible_share"),
            F.avg("affinity").alias("foreseen_by_peers"),
            F.avg("popularity").alias("foreseen_by_popularity"),
        )
    )


def discount_first_uses(
    warehouse: Warehouse,
    first_use_scores: DataFrame,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Adjust scores so a plausible new location adds no points and cannot trigger the sensitive-app rule by itself."""
    scores = score_logins(
        warehouse,
        settings,
        application_first_at=whole(F.min, login_time(), "application_id"),
    )
    for kind in ("location", "application"):
        # Salt repeat uses with their event ID so a high-volume user's usual location does not become a hot join key.
        salt = F.when(F.col(f"{kind}_first_at") < login_time(), F.col("event_id"))
        plausibility = first_use_scores.filter(F.col("kind") == kind).select(
            F.array("user_id", "item_id", F.lit(None)).alias("first_use"),
            F.col("plausible").alias(f"{kind}_plausible"),
        )
        keyed_scores = scores.withColumn(
            "first_use", F.array("user_id", f"{kind}_id", salt)
        )
        scores = hash_join(keyed_scores, plausibility, "first_use", "left")

    has_other_risk = (
        ~F.col("device_seen_before")
        | (F.col("days_since_last_login") >= settings.dormant_days)
        | ~F.col("application_plausible")
    )
    discount = F.col("pts_unusual_location") + F.when(has_other_risk, 0).otherwise(
        F.col("pts_sensitive_app_risky_context")
    )
    adjusted_score = F.col("composite_score") - F.when(
        F.col("location_plausible"), discount
    ).otherwise(0)
    return scores.select(
        "event_id",
        "composite_score",
        "location_plausible",
        "application_plausible",
        adjusted_score.alias("adjusted_score"),
        risk_tier(adjusted_score, settings).alias("adjusted_tier"),
    )
