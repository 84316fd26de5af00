"""Incremental scoring of each completed day from persisted state, without rereading earlier logins."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.functions.logins import login_date
from loginrisk.operators.landmarks import (
    LANDMARKS,
    LOGIN_FACTS,
    NOVELTY_COLUMNS,
    landmarks,
    score_after,
)
from loginrisk.operators.scoring import SCORE_COLUMNS
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.scratch import materialize, temporary_scratch
from loginrisk.sources.store import Store, StoredTable, open_store
from loginrisk.sources.stored_warehouse import open_warehouse
from loginrisk.sources.tables import Warehouse

DAILY_SCORES = StoredTable("daily_scores", partition_by="run_no", rebalance=False)
_RECENT_LOGINS = StoredTable("recent_logins", partition_by="login_date")


def score_closed_days(
    store: Store,
    warehouse: Warehouse,
    end_date: date,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> None:
    """Score the logins dated after the store's watermark (the last scored date), up to and including ``end_date``.

    The warehouse only needs the logins in that range. Scores, state and the watermark are updated in one commit, so
    rerunning a day is a no-op. Use ``late_event_rescore`` for late-arriving logins on dates already scored.
    """
    logins = warehouse.logins.filter(login_date() <= end_date)
    prior_state = None
    if store.has(DAILY_SCORES):
        watermark = date.fromisoformat(store.note("scored_through"))
        if end_date <= watermark:
            return
        logins = logins.filter(login_date() > watermark)
        prior_state = store.read(
            LANDMARKS, matching=logins.select("user_id").distinct()
        )

    run_no = store.note("run_no", -1) + 1
    with temporary_scratch():
        scores = score_after(warehouse.with_logins(logins), prior_state, settings)
        scores = materialize(
            scores.select(
                "user_id", *LOGIN_FACTS, "login_date", *SCORE_COLUMNS, *NOVELTY_COLUMNS
            )
        )
        store.commit(
            DAILY_SCORES.append(
                scores.select(
                    "event_id",
                    "login_date",
                    F.lit(run_no).alias("run_no"),
                    *SCORE_COLUMNS,
                )
            ),
            LANDMARKS.upsert(landmarks(scores)),
            notes={"scored_through": end_date.isoformat(), "run_no": run_no},
        )


def incremental_daily_scoring(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    daily_runs: int = 3,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill older scores in one run, then score each of the last ``daily_runs`` dates in a separate run."""
    warehouse = open_warehouse(spark, data_dir)
    store = open_store(spark, target)
    latest_date = warehouse.logins.agg(F.max(login_date())).first()[0] or date(
        1970, 1, 1
    )
    backfill_end = latest_date - timedelta(days=daily_runs)
    score_closed_days(store, warehouse, backfill_end, settings)

    logins_with_date = warehouse.logins.select("*", login_date())
    recent_logins = open_store(spark).save(
        _RECENT_LOGINS, logins_with_date.filter(F.col("login_date") > backfill_end)
    )
    for day_offset in range(1, daily_runs + 1):
        run_date = backfill_end + timedelta(days=day_offset)
        score_closed_days(
            store,
            warehouse.with_logins(
                recent_logins.filter(F.col("login_date") == run_date)
            ),
            run_date,
            settings,
        )
    return store.read(DAILY_SCORES)
