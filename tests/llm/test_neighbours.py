"""Test graph-based approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from loginrisk.llm import jobs
from loginrisk.llm.neighbours import (
    GraphSettings,
    build_index,
    measure_recall,
    search_index,
)
from loginrisk.llm.proximity_graph import ProximityGraph, l2_normalise
from tests.llm.corpus import query_corpus, with_clashing_columns
from tests.support import collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results, ids: np.ndarray, vectors: np.ndarray) -> float:
    """Return the mean recall@20, and assert that scores, ranks and ordering are correct."""
    vectors, recalls = vectors.astype(np.float64), []
    for query_id in ids[ids % 20 == 0]:
        scores = dict(
            zip(ids.tolist(), (vectors * vectors[ids == query_id]).sum(axis=1))
        )
        del scores[query_id]
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, 21))
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], rel=1e-12
        )
        ground_truth = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:20]
        recalls.append(len(set(ground_truth) & {row.vec_id for row in neighbours}) / 20)
    return float(np.mean(recalls))


def make_synthetic_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(4000, 48))
    if kind == "uneven_lengths":
        vectors *= rng.lognormal(0, 0.7, size=(4000, 1))
    elif kind == "tight_clusters":
        vectors += 8 * rng.normal(size=(60, 48))[rng.integers(60, size=4000)]
    elif kind == "a_third_equal":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize("kind", ["uneven_lengths", "tight_clusters", "a_third_equal"])
def test_recall_on_edge_case_distributions(spark, kind):
    vectors = make_synthetic_vectors(kind)
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    index_df = build_index(embeddings_df, GraphSettings(shard_rows=2500))
    assert sorted(
        row[0] for row in index_df.selectExpr("explode(vec_ids)").collect()
    ) == list(range(4000))
    results = search_index(
        index_df, embeddings_df.filter("vec_id % 20 = 0"), block_rows=80
    ).collect()
    assert compute_recall(results, np.arange(4000), vectors) >= 0.95


def test_job_meets_recall_target(spark, medium_data):
    ids, vectors = map(
        np.array,
        zip(*query_corpus(medium_data, "SELECT vec_id, embedding FROM embeddings")),
    )
    assert (
        compute_recall(
            jobs.nearest_neighbours(spark, medium_data).collect(), ids, vectors
        )
        >= 0.95
    )


def test_measured_recall_matches_brute_force(spark):
    vectors = make_synthetic_vectors("plain")[:1000]
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    sparse_index_df = build_index(
        embeddings_df, GraphSettings(shard_rows=600, degree=4)
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert (
        compute_recall(
            search_index(sparse_index_df, queries_df, beam=None).collect(),
            np.arange(1000),
            vectors,
        )
        == 1
    )
    expected = compute_recall(
        search_index(sparse_index_df, queries_df, beam=21).collect(),
        np.arange(1000),
        vectors,
    )
    assert expected < 0.9 and measure_recall(
        sparse_index_df, queries_df, beam=21
    ) == pytest.approx(expected)


def test_relaxed_pruning_keeps_more_edges_than_strict_pruning():
    points = l2_normalise(np.random.default_rng(7).normal(size=(600, 3)))
    strict, relaxed = (
        ProximityGraph.build(points, 24, 24, relaxation) for relaxation in (1.0, 1.5)
    )
    assert (strict.edges != strict.none).sum() < (relaxed.edges != relaxed.none).sum()
    assert (relaxed.search(points, 8)[:, 0] == np.arange(600)).all()


@pytest.mark.parametrize("beam", [128, None])
def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark, beam):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [2.0, 7.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (4, [-3.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (6, [1.0, 0.0, 4.0]),
        *[(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)],
    ]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), "shard", "score"
    )
    results_df = search_index(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"), beam=beam
    )
    assert sorted(collect_rows(results_df)) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 6, 1.0),
        (0, 4, 4, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_when_index_has_no_other_vectors(spark, rows):
    query_df = spark.createDataFrame([(0, [1.0])], EMBEDDING_SCHEMA)
    assert (
        collect_rows(
            search_index(
                build_index(spark.createDataFrame(rows, EMBEDDING_SCHEMA)), query_df
            )
        )
        == []
    )
