"""Jobs that compute risk scores, scoring variants and analyst triage queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginrisk.operators import enrich, triage, variants
from loginrisk.operators.partitioning import (
    scaled_shuffle_partitions,
    materialize_with_scaled_shuffle,
)
from loginrisk.operators.rules import standard_rules
from loginrisk.operators.scoring import SCORE_COLUMNS, publish_scores, score_logins
from loginrisk.schema import ALLOWLIST, VPN_EXITS
from loginrisk.settings import DEFAULT_SETTINGS, Points, ScoringSettings
from loginrisk.sources.store import StoredTable, open_store
from loginrisk.sources.stored_warehouse import open_table, open_warehouse

EXPLAINED_SCORES = StoredTable("explained_scores", partition_by="login_date")

# Settings for organisations that want earlier alerts and weight location more heavily than device.
STRICT_SETTINGS = ScoringSettings(
    points=Points(
        failed_login=5,
        new_device=15,
        unusual_location=30,
        after_hours=5,
        many_failures=35,
        sensitive_app_risky_context=20,
        dormant_reactivation=25,
        impossible_travel=50,
    ),
    first_working_hour=7,
    first_late_hour=20,
    many_failures=3,
    dormant_days=30,
    travel_km=500,
    travel_kmh=800,
    medium_from=30,
    high_from=60,
    critical_from=90,
)


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich logins with user, device, location and application attributes, plus the hour and day of week."""
    return enrich.enrich_logins(open_warehouse(spark, data_dir))


def unscored_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logins left unscored by a null or unmatched foreign key, so that none is dropped silently."""
    return enrich.find_unscorable_logins(open_warehouse(spark, data_dir))


def risk_scores(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each login's points, score, tier and evidence, and publish them as the SQL view ``risk_scores``."""
    return publish_scores(open_warehouse(spark, data_dir), settings)


def priority_queue(
    spark: SparkSession,
    data_dir: str,
    length: int = triage.QUEUE_LENGTH,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the highest-risk logins in descending score order, with human-readable reasons."""
    scores = score_logins(open_warehouse(spark, data_dir), settings)
    return triage.build_queue(scores, length, standard_rules(settings)).drop("event_id")


def explained_score_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save each login's score, global rank and reasons, partitioned by date, so that reports can avoid rescoring."""
    warehouse = open_warehouse(spark, data_dir)
    store = open_store(spark, target)
    explained_scores = triage.explain_scores(score_logins(warehouse))
    with scaled_shuffle_partitions(warehouse.logins):
        return store.save(EXPLAINED_SCORES, explained_scores)


def department_daily_queues(
    spark: SparkSession, data_dir: str, length: int = triage.QUEUE_LENGTH
) -> DataFrame:
    """Build a ranked queue with reasons for each department and day, with at most one entry per user."""
    warehouse = open_warehouse(spark, data_dir)
    return materialize_with_scaled_shuffle(
        triage.department_queues(score_logins(warehouse), length), warehouse.logins
    )


def configured_scores(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each login's points, score and tier using the given weights, rule thresholds and tier thresholds."""
    return score_logins(open_warehouse(spark, data_dir), settings).select(
        "event_id", *SCORE_COLUMNS
    )


def watchful_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logins with ``STRICT_SETTINGS``, which is tuned for earlier alerts."""
    return configured_scores(spark, data_dir, STRICT_SETTINGS)


def point_in_time_scores(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each login using only the data available at its event time."""
    return variants.score_at_login_time(open_warehouse(spark, data_dir), settings)


def trusted_history_scores(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score logins against successful login history only.

    This prevents failed attempts from marking an attacker's device and location as known.
    """
    return variants.score_on_trusted_history(open_warehouse(spark, data_dir), settings)


def allowlist_travel_scores(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score logins, suppressing impossible-travel false positives between a user's allowlisted locations."""
    allowlist = open_table(spark, data_dir, ALLOWLIST)
    return variants.score_with_allowlist(
        open_warehouse(spark, data_dir), allowlist, settings
    )


def familiar_travel_scores(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score logins, suppressing impossible-travel false positives between locations known from the user's history."""
    return variants.score_with_familiar_places(
        open_warehouse(spark, data_dir), settings
    )


def vpn_aware_travel(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score logins, excluding those from known VPN exit nodes from the impossible-travel check."""
    vpn_exits = open_table(spark, data_dir, VPN_EXITS)
    return variants.score_without_vpn_travel(
        open_warehouse(spark, data_dir), vpn_exits, settings
    )
