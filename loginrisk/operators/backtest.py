"""Backtesting: inject known attacks into real login history and compare scoring runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import login_time
from loginrisk.operators.hot_keys import count_rows
from loginrisk.operators.joins import skew_join
from loginrisk.operators.partitioning import repartition_by_row_count
from loginrisk.operators.ranking import first_by_risk, with_rank
from loginrisk.operators.rules import POINT_COLUMNS, fired_rules
from loginrisk.operators.scoring import SCORE_COLUMNS
from loginrisk.schema import LOGINS
from loginrisk.settings import DEFAULT_SETTINGS
from loginrisk.sources.scratch import materialize

# Maximum number of 64-bit words in the broadcast Bloom filter. Saturation affects performance, not correctness.
_FILTER_WORDS = 1 << 19


def overlay_incidents(logins: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the stored logins with the incident logins upserted by ``event_id``.

    Stored logins later than the earliest ``silence_after`` in their user's incident rows are dropped.
    """
    cutoffs = (
        incidents.filter(all_not_null("silence_after"))
        .groupBy("user_id")
        .agg(F.min("silence_after").alias("cutoff"))
    )
    return (
        skew_join(logins, cutoffs, ["user_id"], "left")
        .filter(F.col("cutoff").isNull() | (login_time() <= F.col("cutoff")))
        .join(incidents, "event_id", "left_anti")
        .select(*LOGINS.columns)
        .unionByName(
            incidents.select(*LOGINS.columns, "incident_id"), allowMissingColumns=True
        )
    )


def incident_report(
    scores: DataFrame,
    incidents: DataFrame,
    alert_threshold: int = DEFAULT_SETTINGS.high_from,
) -> DataFrame:
    """Report each incident's detection status, best rank and fired rules from scored ``overlay_incidents`` output."""
    scored = materialize(scores.select("event_id", "incident_id", *SCORE_COLUMNS))
    incident_stats = (
        with_rank(scored, ["composite_score"], "rank")
        .filter(all_not_null("incident_id"))
        .groupBy("incident_id")
        .agg(
            F.count("*").alias("scored"),
            F.max("composite_score").alias("top_score"),
            first_by_risk("risk_tier").alias("top_tier"),
            first_by_risk("event_id").alias("top_event_id"),
            F.min("rank").alias("best_rank"),
            *[F.max(name).alias(name) for name in POINT_COLUMNS],
        )
    )
    return (
        incidents.groupBy("incident_id")
        .agg(F.count("*").alias("injected"))
        .join(incident_stats, "incident_id", "left")
        .select(
            "incident_id",
            "injected",
            F.coalesce("scored", F.lit(0)).alias("scored"),
            "top_score",
            "top_tier",
            "top_event_id",
            "best_rank",
            fired_rules().alias("rules_fired"),
            (F.col("top_score") >= alert_threshold).eqNullSafe(True).alias("surfaced"),
        )
    )


def recall_by_scenario(report: DataFrame, incidents: DataFrame) -> DataFrame:
    """Aggregate an ``incident_report`` by attack scenario."""
    return (
        report.join(
            incidents.select("incident_id", "scenario").distinct(), "incident_id"
        )
        .groupBy("scenario")
        .agg(
            F.count("*").alias("incidents"),
            F.count_if("surfaced").alias("surfaced"),
            (F.count_if("surfaced") / F.count("*")).alias("recall"),
            F.avg("top_score").alias("mean_top_score"),
            F.min("best_rank").alias("best_rank"),
        )
    )


def diff_runs(
    before: DataFrame, after: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return the symmetric difference of two runs, with ``side`` identifying each row's run.

    Rows whose 128-bit digest occurs in both runs count as equal. The other digests go into a Bloom filter, and only
    the rows that pass it are shuffled and compared in full. Each run is scanned more than once, so pass materialized
    inputs. ``row_count`` is the approximate total for both runs, used only to size tasks, and is computed if omitted.
    """
    sides = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    digest = _digest(before.columns)
    row_count = count_rows(sides) if row_count is None else row_count
    sides = sides.withColumns(digest)

    word_index = F.pmod("digest_high", F.lit(_FILTER_WORDS))
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, INT(shiftright(digest_low, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    unmatched_digests = _on_one_side(sides, list(digest), row_count)
    bloom_filter = unmatched_digests.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bit_mask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(bit_mask) == bit_mask
    )
    candidates = sides.join(
        F.broadcast(materialize(bloom_filter)), might_contain, "left_semi"
    )

    side = F.when(F.col("in_after"), "after").otherwise("before")
    return _on_one_side(candidates, before.columns, row_count).select(
        side.alias("side"), *before.columns
    )


def _digest(columns: Sequence[str]) -> dict[str, Column]:
    """Build a 128-bit row digest. Null indicators are included because Spark's hash skips nulls."""
    hash_inputs = [*map(F.isnull, columns), *columns]
    return {
        name: F.xxhash64(F.lit(name), *hash_inputs)
        for name in ("digest_high", "digest_low")
    }


def _on_one_side(sides: DataFrame, columns: Sequence[str], row_count: int) -> DataFrame:
    """Return the distinct values of ``columns`` that occur in exactly one run."""
    return (
        repartition_by_row_count(sides, columns, row_count)
        .groupBy(*columns)
        .agg(
            F.bool_or(~F.col("is_after")).alias("in_before"),
            F.bool_or("is_after").alias("in_after"),
        )
        .filter(F.col("in_before") != F.col("in_after"))
    )
