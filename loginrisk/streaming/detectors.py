"""Streaming detectors that need no risk scores: daily failures, new devices, sessions and password spraying."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loginrisk.functions.clock import DAY, HOUR, date_sequence, floor_timestamp
from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import (
    is_failed_login,
    has_ip_address,
    login_order_struct,
    login_date,
    login_time,
    is_successful_login,
)
from loginrisk.operators.joins import skew_join
from loginrisk.settings import DEFAULT_SETTINGS
from loginrisk.sources.scratch import materialize
from loginrisk.sources.store import (
    DerivedPartition,
    StoredTable,
    TableWrite,
    date_partition,
)
from loginrisk.streaming.runner import Batch, run_into_store

# Sessions longer than a day go to the null partition, so all others can be located from any of their login dates.
_SHORT_SESSION_END_DATE = DerivedPartition(
    "end_date",
    "IF(ended_at <= started_at + INTERVAL 1 DAY, CAST(ended_at AS DATE), NULL)",
    ("started_at", "ended_at"),
)
_USER_DAY_KEY = ("user_id", "login_date")

FAILURE_COUNTS = StoredTable(
    "failure_tallies", _USER_DAY_KEY, partition_by="login_date", bucket_by="user_id"
)
FAILURE_DAYS = StoredTable("failure_days", _USER_DAY_KEY, partition_by="login_date")
FIRST_DEVICES = StoredTable("first_devices", key=("user_id",), bucket_by="user_id")
NEW_DEVICE_ALERTS = StoredTable(
    "new_device_alerts", key=("user_id", "device_id"), bucket_by="user_id"
)
SESSIONS = StoredTable(
    "sessions",
    ("user_id", "device_id", "started_at", "ended_at"),
    _SHORT_SESSION_END_DATE,
    bucket_by="user_id",
)
ADDRESS_COUNTS = StoredTable(
    "address_tallies",
    partition_by=date_partition("quarter", "login_date"),
    bucket_by="ip_address",
)
SPRAY_ALERTS = StoredTable(
    "spray_alerts",
    ("ip_address", "window_start"),
    date_partition("window_start", "window_date"),
)

_QUARTER_HOUR = HOUR / 4


def start_failure_days(
    logins: DataFrame,
    target: str,
    min_failures: int = DEFAULT_SETTINGS.many_failures,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row in ``FAILURE_DAYS`` per user and date with at least ``min_failures`` failed logins.

    Running counts are stored in a table, so late failures are always counted without unbounded executor state.
    """
    failure_events = logins.filter(is_failed_login() & all_not_null("user_id")).select(
        "user_id",
        login_date(),
        F.lit(1).cast("bigint").alias("failures"),
        login_time().alias("first_at"),
        login_time().alias("last_at"),
    )
    agg_exprs = [
        agg(name).alias(name)
        for agg, name in ((F.sum, "failures"), (F.min, "first_at"), (F.max, "last_at"))
    ]

    def process_batch(batch: Batch) -> list[TableWrite]:
        counts = batch.rows
        if batch.store.has(FAILURE_COUNTS):
            counts = counts.union(
                batch.store.read(
                    FAILURE_COUNTS, matching=counts.select(*_USER_DAY_KEY).distinct()
                )
            )
        totals = materialize(counts.groupBy(*_USER_DAY_KEY).agg(*agg_exprs))
        return [
            FAILURE_COUNTS.upsert(totals),
            FAILURE_DAYS.upsert(totals.filter(F.col("failures") >= min_failures)),
        ]

    return run_into_store(failure_events, target, process_batch, every)


def start_new_device_alerts(
    logins: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``NEW_DEVICE_ALERTS``: the first login per user and device, excluding each user's first device."""
    known_devices = (
        logins.filter(all_not_null("user_id", "device_id"))
        .groupBy("user_id", "device_id")
        .agg(
            F.min(login_order_struct("device_id", "login_status", "ip_address")).alias(
                "first"
            )
        )
    )
    alert_cols = [
        f"first.{name}"
        for name in (
            "device_id",
            "event_id",
            "event_timestamp",
            "login_status",
            "ip_address",
        )
    ]

    def process_batch(batch: Batch) -> list[TableWrite]:
        device_logins = batch.rows.select("user_id", "first")
        if batch.store.has(FIRST_DEVICES):
            # A late login can change a user's first device, in which case the previous one becomes an alert.
            existing = batch.store.read(
                FIRST_DEVICES, matching=device_logins.select("user_id").distinct()
            )
            unchanged = existing.select("*", "first.device_id").join(
                batch.rows, ["user_id", "device_id"], "left_anti"
            )
            device_logins = materialize(
                device_logins.union(unchanged.select(*device_logins.columns))
            )
        first_devices = materialize(
            device_logins.groupBy("user_id").agg(F.min("first").alias("first"))
        )
        exempt_keys = first_devices.select("user_id", "first.device_id")
        alerts = device_logins.select("user_id", *alert_cols).join(
            exempt_keys, ["user_id", "device_id"], "left_anti"
        )
        return [
            FIRST_DEVICES.upsert(first_devices),
            NEW_DEVICE_ALERTS.upsert(alerts, delete=exempt_keys),
        ]

    return run_into_store(known_devices, target, process_batch, every)


def merge_sessions(sessions: DataFrame, pause: timedelta) -> DataFrame:
    """Merge sessions of the same user and device that overlap or are at most ``pause`` apart.

    Sessions that start in the same time bucket of length ``pause`` always merge. Pre-aggregating them bounds the
    size of each window partition by the time range covered, regardless of the account's login volume.
    """
    key_cols = ["user_id", "device_id"]
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in ("logins", "successes", "failures")],
    ]
    window_spec = Window.partitionBy(*key_cols).orderBy("started_at")
    last_activity = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy(
            *key_cols, floor_timestamp(F.col("started_at"), pause).alias("period")
        )
        .agg(*agg_exprs)
        .withColumn("after_pause", F.col("started_at") > last_activity + pause)
        .withColumn("session", F.count_if("after_pause").over(window_spec))
        .groupBy(*key_cols, "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def _build_candidate_sessions(logins: DataFrame, pause: timedelta) -> DataFrame:
    """Build placeholder sessions for partition pruning.

    Emits a short and a long session for each date on which a short session within ``pause`` of a login can end.
    """
    end_dates = date_sequence(
        F.col("started_at") - pause, F.col("ended_at") + pause + DAY
    )
    user_days = (
        logins.select("user_id", end_dates.alias("dates"))
        .distinct()
        .withColumn("day", F.explode("dates"))
    )
    end = F.col("day").cast("timestamp_ntz")
    return user_days.select(
        "user_id",
        end.alias("ended_at"),
        F.explode(F.array(end, end - 2 * DAY)).alias("started_at"),
    )


def start_sessions(
    logins: DataFrame,
    target: str,
    pause: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize logins into ``SESSIONS``, including open sessions. A late login can merge two stored sessions."""
    single_login_sessions = logins.filter(all_not_null("user_id", "device_id")).select(
        "user_id",
        "device_id",
        login_time().alias("started_at"),
        login_time().alias("ended_at"),
        F.lit(1).cast("bigint").alias("logins"),
        is_successful_login().cast("bigint").alias("successes"),
        is_failed_login().cast("bigint").alias("failures"),
    )

    def process_batch(batch: Batch) -> list[TableWrite]:
        sessions, affected_sessions = batch.rows, None
        if batch.store.has(SESSIONS):
            time_bounds = sessions.groupBy("user_id", "device_id").agg(
                (F.min("started_at") - pause).alias("reach_from"),
                (F.max("ended_at") + pause).alias("reach_to"),
            )
            affected_sessions = materialize(
                batch.store.read_near(
                    SESSIONS, _build_candidate_sessions(sessions, pause)
                )
                .join(time_bounds, ["user_id", "device_id"])
                .filter(
                    (F.col("ended_at") >= F.col("reach_from"))
                    & (F.col("started_at") <= F.col("reach_to"))
                )
            )
            sessions = sessions.union(affected_sessions.select(*sessions.columns))
        return [
            SESSIONS.upsert(
                materialize(merge_sessions(sessions, pause)), delete=affected_sessions
            )
        ]

    return run_into_store(single_login_sessions, target, process_batch, every)


def _explode_quarter_hours(start_col: str, direction: int) -> Column:
    return F.explode(
        F.array(
            *[
                F.col(start_col) + direction * offset * _QUARTER_HOUR
                for offset in range(4)
            ]
        )
    )


def _aggregate_suspicious_windows(
    counts: DataFrame, batch_counts: DataFrame, min_users: int
) -> DataFrame:
    """Aggregate the one-hour windows affected by ``batch_counts`` where an IP failed on at least ``min_users`` users.

    Only failures are exploded into the sliding windows; all logins are then counted for the few that qualify.
    """
    quarter_key = ["ip_address", "quarter"]
    window_key = list(SPRAY_ALERTS.key)
    suspicious_quarters = materialize(
        counts.filter(all_not_null("failed_user"))
        .withColumn("window_start", _explode_quarter_hours("quarter", -1))
        .groupBy(*window_key)
        .agg(F.count_distinct("failed_user").alias("failed_users"))
        .filter(F.col("failed_users") >= min_users)
        .withColumn("quarter", _explode_quarter_hours("window_start", 1))
    )
    affected_windows = suspicious_quarters.join(
        batch_counts.select(*quarter_key).distinct(), quarter_key, "left_semi"
    )
    return (
        skew_join(counts, suspicious_quarters, quarter_key, spread_by="failed_user")
        .groupBy(*window_key, "failed_users")
        .agg(F.sum("logins").alias("logins"), F.sum("failures").alias("failures"))
        .join(affected_windows, window_key, "left_semi")
        .select(*window_key, "logins", "failures", "failed_users")
    )


def start_spray_alerts(
    logins: DataFrame, target: str, min_users: int = 10, every: str | None = None
) -> StreamingQuery:
    """Maintain ``SPRAY_ALERTS``: windows where most logins from an IP failed, across at least ``min_users`` accounts.

    Windows are one hour long and slide every 15 minutes. Quarter-hour counts are stored in a table, from which each
    batch reads only the affected addresses and windows. Late successful logins can retract an alert.
    """
    quarter = F.col("quarter")
    mostly_failed = F.col("failures") * 2 > F.col("logins")

    def process_batch(batch: Batch) -> list[TableWrite]:
        counts = batch_counts = materialize(
            batch.rows.groupBy(
                "ip_address",
                quarter,
                F.when(is_failed_login(), F.col("user_id")).alias("failed_user"),
            ).agg(
                F.count("*").alias("logins"),
                F.count_if(is_failed_login()).alias("failures"),
            )
        )
        if batch.store.has(ADDRESS_COUNTS):
            window_quarters = F.explode(
                F.array(*[quarter + offset * _QUARTER_HOUR for offset in range(-3, 4)])
            )
            lookup_keys = batch_counts.select(
                "ip_address", window_quarters.alias("quarter")
            ).distinct()
            counts = batch_counts.unionByName(
                materialize(batch.store.read(ADDRESS_COUNTS, matching=lookup_keys))
            )
        windows = materialize(
            _aggregate_suspicious_windows(counts, batch_counts, min_users)
        )
        return [
            ADDRESS_COUNTS.append(batch_counts),
            SPRAY_ALERTS.upsert(
                windows.filter(mostly_failed), delete=windows.filter(~mostly_failed)
            ),
        ]

    ip_logins = logins.filter(has_ip_address()).withColumn(
        "quarter", floor_timestamp(login_time(), _QUARTER_HOUR)
    )
    return run_into_store(
        ip_logins.select("ip_address", "quarter", "user_id", "login_status"),
        target,
        process_batch,
        every,
    )
