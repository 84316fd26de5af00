"""Test water-filling allocation against iterative redistribution, and sampling against per-source targets."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loginrisk.llm import jobs
from loginrisk.llm.mixing import allocate_budget, plan_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns, split_words
from tests.support import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_budget_allocation(sizes, weights, budget, max_epochs) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if weight and source not in capped
        }
        shares = {
            s: Fraction((budget - sum(capped.values())) * w) / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return {**dict.fromkeys(sizes, 0), **capped, **shares}
        capped.update(newly_capped)


def test_redistributed_budget_can_cap_another_source():
    targets = allocate_budget(
        {"a": 10, "b": 60, "c": 130}, {"a": 3, "b": 1, "c": 1}, budget=300, max_epochs=2
    )
    assert targets == {"a": 20, "b": 120, "c": 160}


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 5))),
    st.integers(0, 999),
    st.integers(1, 4),
)
def test_single_pass_allocation_matches_iterative_reference(
    sources, budget, max_epochs
):
    sizes, weights = (
        {str(i): source[field] for i, source in enumerate(sources)} for field in (0, 1)
    )
    assert allocate_budget(
        sizes, weights, budget, max_epochs
    ) == reference_budget_allocation(sizes, weights, budget, max_epochs)


def test_sampling_approximates_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(4)
    sources = ["hot"] * 12 + ["Zeta", "alpha", "alpha", "é", None, None]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for doc_id in range(5000)
    ]
    rows += [(-1 - i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(-50, "w " * 90_000, "hot"), (-51, "", "void")]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    report = jobs.plan_training_mix(docs_df).report().collect()
    assert_same_rows(
        jobs.plan_training_mix(docs_df.repartition(5)).report(),
        [tuple(row) for row in report],
    )

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in report:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    assert {row.doc_id: row.size for row in report} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in rows
    }
    weights = {"Zeta": 3, "alpha": 1, "hot": 2, "odd": 3, "void": 1, "é": 2, None: 3}
    targets = reference_budget_allocation(
        source_sizes, weights, Fraction(3, 2) * sum(source_sizes.values()), 2
    )
    for row in report:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            float(targets[row.source]),
        )
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / (row.source_size or 1)) < 1
        )
    assert all(
        abs(sampled_sizes[source] - target) <= (45_000 if source == "hot" else 5)
        for source, target in targets.items()
    )


def test_upsampling_duplicates_rows_and_preserves_columns(spark):
    rows = [(1, "a b", "twice")] * 2 + [
        (None, "c", "twice"),
        (2, "d e f", "unweighted"),
        (3, "g h", None),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "copies",
        "size",
        "target",
        "slice",
    )
    mixed_df = plan_mix(docs_df, {"twice": 5, None: 1}, volume=1.2).documents()
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2, 3: 1}


def test_different_seeds_sample_different_documents(spark):
    docs_df = spark.createDataFrame(
        [(doc_id, "w", "only") for doc_id in range(1200)], DOCUMENT_SCHEMA
    )
    first, second = (
        set(plan_mix(docs_df, {"only": 1}, 0.5, seed=seed).documents().collect())
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 600 and 240 < len(first & second) < 360


def test_empty_input_produces_empty_mix(spark):
    mix = jobs.plan_training_mix(spark.createDataFrame([], DOCUMENT_SCHEMA))
    assert collect_rows(mix.report()) == collect_rows(mix.documents()) == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        allocate_budget({"a": 1}, {"a": -1}, 1, 1)
