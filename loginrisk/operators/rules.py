"""Weighted risk rules. Scores, tiers and reasons are all derived from one ordered list of rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.columns import matching_condition_names, total
from loginrisk.functions.logins import after_hours, is_failed_login, is_high_sensitivity
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings

TIERS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
POINT_COLUMNS = tuple(f"pts_{rule}" for rule in asdict(DEFAULT_SETTINGS.points))


@dataclass(frozen=True)
class Rule:
    """A rule that adds ``points`` when ``fires`` is true. ``reason`` is a message or a function that builds one."""

    name: str
    points: int
    fires: Column
    reason: str | Callable[[], Column]

    @property
    def column(self) -> str:
        return f"pts_{self.name}"


def _dormancy_reason() -> Column:
    days = F.round("days_since_last_login").cast("bigint")
    return F.format_string("Dormant account reactivated after %s days", days)


def _travel_reason() -> Column:
    km = F.bround("distance_km").cast("bigint")
    # Twelve decimal places keep microsecond precision, so exactly 0.15 hours rounds to 0.2 despite float error.
    hours = F.round(F.col("hours_since_prev").cast("decimal(24,12)"), 1).cast("string")
    message = F.format_string(
        "Impossible travel: %s km from %s in %s hours", km, "prev_city", hours
    )
    return F.when(F.col("prev_city").isNotNull(), message)


def standard_rules(settings: ScoringSettings = DEFAULT_SETTINGS) -> list[Rule]:
    """Return the eight standard rules in the order their reasons are listed."""
    points = settings.points
    gap_days = F.col("days_since_last_login")
    is_eligible = gap_days.isNotNull() if settings.exempt_first_login else F.lit(True)
    is_new_device = is_eligible & ~F.col("device_seen_before")
    is_new_location = is_eligible & ~F.col("location_seen_before")
    is_dormant = gap_days >= settings.dormant_days
    failure_limit = "Five" if settings.many_failures == 5 else settings.many_failures
    return [
        Rule(
            "failed_login",
            points.failed_login,
            is_failed_login(),
            "Failed login attempt",
        ),
        Rule(
            "new_device",
            points.new_device,
            is_new_device,
            "New device never used by this user",
        ),
        Rule(
            "unusual_location",
            points.unusual_location,
            is_new_location,
            "Location never used by this user",
        ),
        Rule(
            "after_hours",
            points.after_hours,
            after_hours(settings),
            "After-hours login",
        ),
        Rule(
            "many_failures",
            points.many_failures,
            F.col("failures_same_day") >= settings.many_failures,
            f"{failure_limit} or more failures same day",
        ),
        Rule(
            "sensitive_app_risky_context",
            points.sensitive_app_risky_context,
            is_high_sensitivity() & (is_new_device | is_new_location | is_dormant),
            "Sensitive app accessed in risky context",
        ),
        Rule(
            "dormant_reactivation",
            points.dormant_reactivation,
            is_dormant,
            _dormancy_reason,
        ),
        Rule(
            "impossible_travel",
            points.impossible_travel,
            F.col("impossible_travel_flag"),
            _travel_reason,
        ),
    ]


def risk_tier(score: Column, settings: ScoringSettings = DEFAULT_SETTINGS) -> Column:
    return (
        F.when(score >= settings.critical_from, "CRITICAL")
        .when(score >= settings.high_from, "HIGH")
        .when(score >= settings.medium_from, "MEDIUM")
        .otherwise("LOW")
    )


def apply_rules(
    evidence: DataFrame,
    settings: ScoringSettings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Add one points column per rule, their sum as ``composite_score``, and the resulting ``risk_tier``."""
    rules = rules or standard_rules(settings)
    return (
        evidence.withColumns(
            {
                rule.column: F.when(rule.fires, rule.points).otherwise(0)
                for rule in rules
            }
        )
        .withColumn("composite_score", total(F.col(rule.column) for rule in rules))
        .withColumn("risk_tier", risk_tier(F.col("composite_score"), settings))
    )


def build_reasons(rules: Sequence[Rule] | None = None) -> Column:
    """Concatenate the reasons of the rules that added points to a login; the string is empty if none did."""
    messages = [
        F.when(
            F.col(rule.column) > 0,
            rule.reason if isinstance(rule.reason, str) else rule.reason(),
        )
        for rule in rules or standard_rules()
    ]
    return F.concat_ws(", ", *messages).alias("reasons")


def fired_rules() -> Column:
    """Return the names of the points columns with a positive value, in alphabetical order."""
    return matching_condition_names(
        (name, F.col(name) > 0) for name in sorted(POINT_COLUMNS)
    )
