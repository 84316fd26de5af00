"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loginrisk.llm import jobs, jobs_sql
from loginrisk.llm.arrays import mix64
from loginrisk.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from loginrisk.llm.jaccard_tiles import build_bitmap_signatures, overlap_upper_bounds
from loginrisk.llm.shingles import Shingling
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_prose,
    query_corpus,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def make_shingles(text, shingle_size=5) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    )


def brute_force_similar_pairs(shingle_sets: dict, min_percent: int) -> list[tuple]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in itertools.combinations(sorted(shingle_sets), 2)
    )
    candidates = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in candidates
        if 100 * overlap >= min_percent * union
    ]


def brute_force_duplicate_groups(rows, min_percent=80, shingle_size=5) -> list[tuple]:
    shingle_sets = {doc_id: make_shingles(text, shingle_size) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets, min_percent):
        low, high = sorted((components[a], components[b]))
        components = (
            {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
            if low < high
            else components
        )
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    return [
        (doc_id, len(shingles), components[doc_id], canonical_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus with borderline near-duplicates, a long chain, a hot group, boilerplate and band-boundary sizes."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for length in (12, 36, 68, 132, 260):
        original = random_prose(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 30))
            for _ in range(12)
        ]
        texts += [
            " ".join(original.split()[:end])
            for end in range(length * 3 // 4, length, 1 + length // 25)
        ]
    chain_words = random_prose(rng, 700).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    hot_text = random_prose(rng, 130)
    boilerplate = random_prose(rng, 60)
    long_text = random_prose(rng, 60_000)
    texts += [hot_text] * 60 + [
        apply_random_edits(rng, hot_text, rng.randint(1, 6)) for _ in range(150)
    ]
    texts += [
        f"{random_prose(rng, rng.randint(1, 30))} {boilerplate}" for _ in range(60)
    ] + [long_text, apply_random_edits(rng, long_text, 300)]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("block_shingles", [1 << 19, 8000])
def test_components_match_brute_force_regardless_of_tile_size(
    spark, corpus, block_shingles
):
    components_df = jaccard_components(
        documents(spark, corpus), JaccardSettings(block_shingles=block_shingles)
    )
    assert_same_rows(components_df, brute_force_duplicate_groups(corpus))


def test_pairs_and_equivalence_classes_match_brute_force_at_custom_threshold(
    spark, corpus
):
    settings = JaccardSettings(Shingling(3), min_percent=60, block_shingles=20_000)
    pairs_df, classes_df = jaccard_pairs(documents(spark, corpus), settings)
    expected = brute_force_duplicate_groups(corpus, 60, 3)
    assert_same_rows(
        classes_df,
        [(doc_id, size, canonical_id) for doc_id, size, _, canonical_id in expected],
    )
    canonical_ids = {canonical_id for *_, canonical_id in expected}
    shingle_sets = {
        doc_id: make_shingles(text, 3)
        for doc_id, text in corpus
        if doc_id in canonical_ids
    }
    assert_same_rows(pairs_df, brute_force_similar_pairs(shingle_sets, 60))


def test_links_documents_at_threshold_but_not_below(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = [
        (1, make_text("a", 75)),
        (2, make_text("A", 60)),
        (3, make_text("b", 75)),
        (4, make_text("b", 59)),
    ]
    components_df = jaccard_components(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert dict(components_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 4}


@given(st.lists(st.sets(st.integers(0, 300), min_size=1), min_size=2, max_size=6))
def test_bitmap_bound_never_underestimates_overlap(sets):
    hashes = [mix64(np.array(sorted(elements))) for elements in sets]
    bounds = overlap_upper_bounds(
        build_bitmap_signatures(hashes),
        np.array([len(elements) for elements in sets]),
        0,
        np.arange(len(sets)),
    )
    assert all(
        bound >= len(sets[0] & elements) for bound, elements in zip(bounds, sets)
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    expected = [(3, "A b  c"), (7, "other"), (8, None), (9, None), (None, "a b c")]
    rows = [(5, "a b c"), (3, "A b  c"), (7, "low"), *expected]
    docs_df = with_clashing_columns(documents(spark, rows), "component_id", "anchor")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_has_no_components(spark):
    assert collect_rows(jaccard_components(documents(spark, []))) == []


def test_job_matches_reference_sql(spark, medium_data):
    expected = query_corpus(medium_data, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL)
    assert any(
        component_id != canonical_id for _, _, component_id, canonical_id in expected
    )
    assert_same_rows(jobs.near_duplicate_groups(spark, medium_data), expected)
