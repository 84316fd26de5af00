"""Mix sources according to target weights, with a cap on the number of epochs per source.

Capped water-filling converts the weights into a target size per source. Every document of a source is then included
once per full epoch, and a seeded sample of its documents covers the remaining fractional epoch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.llm.tables import word_count
from loginrisk.llm.tasks import prepare_workers
from loginrisk.operators.joins import broadcast_if_small
from loginrisk.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# One row per source is collected and broadcast, so inputs with more sources than this are rejected.
MAX_SOURCES = 100_000

_SOURCE_PLAN_SCHEMA = "source string, source_no int, source_size long, target double, epochs int, remainder double, slices long"


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float | Fraction,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, cap each source at ``max_epochs`` times its size, and redistribute the excess.

    A source without a weight is allocated 0. If every weighted source is capped, part of the budget stays unused.
    """
    if any(weight < 0 for weight in weights.values()) or budget < 0 or max_epochs < 0:
        raise ValueError("weights, budget and epochs must not be negative")
    source_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(source_weights.values())
    # Sources reach their caps in order of size-to-weight ratio, so a single pass reaches the fixed point.
    for source in sorted(
        source_weights, key=lambda source: sizes[source] / source_weights[source]
    ):
        targets[source] = min(
            Fraction(max_epochs) * sizes[source],
            remaining_budget * source_weights[source] / remaining_weight,
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - source_weights[source]
    return targets


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines the number of copies of each document. Created by ``plan_mix``."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    picks: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` per input row."""
        copies_df = self._with_copies(self.sizes).withColumn(
            "taken", F.col("size") * F.col("copies")
        )
        return copies_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row repeated once per copy and all columns preserved."""
        copies_df = self._with_copies(
            self.docs.select(F.struct("*").alias("row"), "doc_id", "source")
        )
        return copies_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        draws_df = _with_random_draws(df, self.sources, self.seed).join(
            broadcast_if_small(self.picks), ["source_no", "draw"], "left"
        )
        is_sampled = (F.col("slice") < F.col("last_slice")) | F.col(
            "picked"
        ).isNotNull()
        return draws_df.withColumn(
            "copies", F.col("epochs") + F.when(is_sampled, 1).otherwise(0)
        )


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, allocated to each ``source`` by weight.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources sorted in
    code-point order, null last. Documents are never split, regardless of length, so a source deviates from its target
    by at most half of one document. Sampling depends only on ids and ``seed``, not on partitioning.

    A null source is treated as a separate source, and null or empty text has size 0. Duplicate rows are all counted;
    rows within a source that share an id, or have a null id, are sampled together. Other columns pass through
    ``MixPlan.documents`` regardless of their names, and empty input produces an empty mix.
    """
    spark = docs_df.sparkSession
    sizes_df = materialize(
        docs_df.select("doc_id", "source", word_count().alias("size"))
    )
    totals = (
        sizes_df.groupBy("source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    totals.sort(key=lambda total: (total.source is None, total.source))
    source_sizes = {total.source: total.size for total in totals}
    source_weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = allocate_budget(
        source_sizes,
        source_weights,
        Fraction(volume) * sum(source_sizes.values()),
        max_epochs,
    )

    plan_rows = []
    for source_no, (source, size, row_count) in enumerate(totals):
        epochs, remainder = divmod(targets[source], size or 1)
        # Both the slice count and the rows per slice grow only with the square root of the source's row count.
        num_slices = math.isqrt(row_count) // 16 + 1
        plan_rows.append(
            (
                source,
                source_no,
                size,
                float(targets[source]),
                epochs,
                float(remainder),
                num_slices,
            )
        )
    sources_df = materialize(
        spark.createDataFrame(plan_rows, _SOURCE_PLAN_SCHEMA).coalesce(1)
    )
    sources_df = materialize(
        sources_df.join(
            _find_cutoff_slices(_with_random_draws(sizes_df, sources_df, seed)),
            "source_no",
            "left",
        )
    )

    prepare_workers(spark)
    picks_df = materialize(
        _with_random_draws(sizes_df, sources_df, seed)
        .filter(F.col("slice") == F.col("last_slice"))
        .groupBy("source_no", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("source_no")
        .applyInArrow(_fill_remaining_budget, "source_no int, draw long")
        .withColumn("picked", F.lit(True))
    )
    return MixPlan(docs_df, sizes_df, sources_df, picks_df, seed)


def _with_random_draws(df: DataFrame, sources_df: DataFrame, seed: int) -> DataFrame:
    """Join each row to its source plan, and add a seeded hash (``draw``) and its bucket in the source (``slice``)."""
    plans_df = F.broadcast(sources_df.withColumnRenamed("source", "planned_source"))
    draw = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    return df.join(
        plans_df, F.col("source").eqNullSafe(F.col("planned_source"))
    ).withColumns({"draw": draw, "slice": F.pmod(draw, F.col("slices"))})


def _find_cutoff_slices(draws_df: DataFrame) -> DataFrame:
    """Find the slice where each source's fractional epoch ends, and the remaining budget (``room``) for that slice."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("slice")
    )
    return (
        draws_df.filter(F.col("remainder") > 0)
        .groupBy("source_no", "remainder", "slice")
        .agg(F.sum("size").alias("size"))
        .withColumn("room", F.col("remainder") - (cumulative_size - F.col("size")))
        .filter(F.col("size") >= F.col("room"))
        .groupBy("source_no")
        .agg(F.min("slice").alias("last_slice"), F.max("room").alias("room"))
    )


def _fill_remaining_budget(last_slice: pa.Table) -> pa.Table:
    """Greedily select rows that fit the budget in draw order, then the smallest skipped row if it reduces the error."""
    last_slice = last_slice.sort_by("draw")
    remaining_budget = last_slice["room"][0].as_py()
    selected = []
    skipped = []
    for index, size in enumerate(last_slice["size"].to_pylist()):
        if size <= remaining_budget:
            selected.append(index)
            remaining_budget -= size
        else:
            skipped.append((size, index))
    if skipped and min(skipped)[0] < 2 * remaining_budget:
        selected.append(min(skipped)[1])
    return last_slice.select(["source_no", "draw"]).take(pa.array(selected, pa.int64()))
