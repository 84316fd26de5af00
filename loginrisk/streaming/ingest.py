"""Streaming jobs that ingest login deliveries and join analyst verdicts to their logins."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loginrisk.functions.clock import DAY, date_sequence, hours_between
from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import login_date, login_time
from loginrisk.operators import deliveries
from loginrisk.operators.joins import skew_join
from loginrisk.schema import LOGINS
from loginrisk.sources.scratch import materialize
from loginrisk.sources.store import StoredTable, TableWrite, range_partition
from loginrisk.sources.tables import Warehouse
from loginrisk.streaming.runner import Batch, run_into_store

CURRENT_LOGINS = StoredTable(
    "current_logins", key=("event_id",), partition_by=range_partition("event_id")
)
QUARANTINE = StoredTable(
    "invalid_deliveries",
    key=("delivery_id",),
    partition_by=range_partition("delivery_id"),
)
SEEN_LOGINS = StoredTable(
    "seen_logins", partition_by="login_date", bucket_by="event_id"
)
SEEN_VERDICTS = StoredTable("seen_verdicts", partition_by="decided_date")
VERDICT_MATCHES = StoredTable(
    "verdict_matches", partition_by=range_partition("verdict_id")
)


def start_feed_ingest(
    feed: DataFrame,
    target: str,
    dimensions: Warehouse,
    late_after: timedelta = DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest valid delivery of each login into ``CURRENT_LOGINS``, and invalid ones into ``QUARANTINE``.

    New logins are appended. Only corrections trigger a rewrite, which is limited to their ID range partitions.
    """

    def process_batch(batch: Batch) -> list[TableWrite]:
        validated = materialize(deliveries.validate_logins(batch.rows, dimensions))
        is_late = (F.col("received_at") > login_time() + late_after).alias("late")
        latest = deliveries.get_latest_records(
            deliveries.filter_valid(validated), "event_id", ["delivery_id"]
        )
        incoming = materialize(
            latest.select(*LOGINS.columns, "delivery_id", "received_at", is_late)
        )
        quarantine_write = QUARANTINE.upsert(deliveries.filter_invalid(validated))
        if not batch.store.has(CURRENT_LOGINS):
            return [CURRENT_LOGINS.append(incoming), quarantine_write]
        existing = batch.store.read(
            CURRENT_LOGINS, matching=incoming.select("event_id")
        )
        existing = materialize(
            existing.select("event_id", F.col("delivery_id").alias("held_delivery"))
        )
        corrections = (
            incoming.join(existing, "event_id")
            .filter("delivery_id > held_delivery")
            .drop("held_delivery")
        )
        new_logins = incoming.join(existing, "event_id", "left_anti")
        return [
            CURRENT_LOGINS.append(new_logins),
            CURRENT_LOGINS.upsert(corrections),
            quarantine_write,
        ]

    return run_into_store(feed, target, process_batch, every)


def start_verdict_match(
    logins: DataFrame,
    verdicts: DataFrame,
    target: str,
    within: timedelta = 7 * DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Append each verdict decided at most ``within`` after its login to ``VERDICT_MATCHES``.

    Either side may arrive first and be arbitrarily late, so a stream-stream join would have to keep every login in
    executor state. Instead, both sides are stored in tables and each batch reads only the dates that can match.
    """
    decided_at = F.col("decided_at")
    login_stream = logins.select(
        "event_id", "user_id", "login_status", "event_timestamp", login_date()
    )
    verdict_stream = verdicts.filter(all_not_null("event_id")).select(
        "verdict_id",
        "event_id",
        "verdict",
        decided_at,
        decided_at.cast("date").alias("decided_date"),
    )

    def process_batch(batch: Batch) -> list[TableWrite]:
        store = batch.store
        new_logins = batch.rows.filter(F.isnull("verdict_id")).select(
            *login_stream.columns
        )
        new_verdicts = batch.rows.filter(all_not_null("verdict_id")).select(
            *verdict_stream.columns
        )
        join_inputs = [(new_verdicts, new_logins)]
        if store.has(SEEN_LOGINS):
            login_dates = F.explode(
                date_sequence(decided_at - within, decided_at)
            ).alias("login_date")
            verdict_dates = F.explode(
                date_sequence(login_time(), login_time() + within)
            ).alias("decided_date")
            join_inputs.append(
                (
                    new_verdicts,
                    store.read(
                        SEEN_LOGINS,
                        matching=new_verdicts.select("event_id", login_dates),
                    ),
                )
            )
            join_inputs.append(
                (
                    store.read_near(SEEN_VERDICTS, new_logins.select(verdict_dates)),
                    new_logins,
                )
            )
        joined_dfs = [
            skew_join(*pair, ["event_id"], spread_by="verdict_id")
            for pair in join_inputs
        ]
        matches = (
            reduce(DataFrame.unionByName, joined_dfs)
            .filter(decided_at.between(login_time(), login_time() + within))
            .withColumn("hours_to_verdict", hours_between(login_time(), decided_at))
            .select(
                "verdict_id",
                "event_id",
                "user_id",
                "login_status",
                "verdict",
                "hours_to_verdict",
            )
        )
        return [
            SEEN_LOGINS.append(new_logins),
            SEEN_VERDICTS.append(new_verdicts),
            VERDICT_MATCHES.append(matches),
        ]

    return run_into_store(
        login_stream.unionByName(verdict_stream, allowMissingColumns=True),
        target,
        process_batch,
        every,
    )
