"""Approximate maximum inner product search (MIPS) with one proximity graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so clustered vectors cannot cause skew. Each block of
queries is run against every shard, and the per-shard results are merged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.llm.arrays import (
    run_start_mask,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    find_runs,
)
from loginrisk.llm.proximity_graph import ProximityGraph
from loginrisk.llm.tasks import map_buckets, prepare_workers
from loginrisk.sources.scratch import materialize, release

DEFAULT_BEAM_WIDTH = 128

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    """Index settings: about ``shard_rows`` nodes per shard, with up to ``degree`` edges from ``build_beam`` candidates.

    A ``relaxation`` above 1 keeps edges that strict pruning would drop. Larger shards mean fewer searches per query
    but need a wider search beam for the same recall.
    """

    shard_rows: int = 8192
    degree: int = 48
    build_beam: int = 48
    relaxation: float = 1.2


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a nonzero ``embedding`` whose components are all finite."""
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Index all valid vectors, returning a plain DataFrame with one row per node that can be saved and reloaded.

    Identical vectors in a shard share one node, which lists their ids. Rows with a null id are dropped, as are
    vectors that are null, empty, all zero, or contain a null or non-finite component. Other columns are ignored.
    """
    num_shards = vectors.count() // settings.shard_rows + 1
    bucketed = filter_valid_vectors(vectors).withColumn(
        "bucket", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    )
    vector_type = vectors.schema["embedding"].dataType.simpleString()
    schema = f"shard int, node int, vec_ids array<long>, embedding {vector_type}, edges array<int>, is_entry boolean"
    return materialize(
        map_buckets(bucketed, num_shards, partial(_build_shard, settings), schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int | None = DEFAULT_BEAM_WIDTH,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` neighbours, excluding its own id: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product of the original vectors, with shorter vectors zero-padded. Ties
    are broken by lowest id. Duplicate ids in the queries or the index are deduplicated, keeping the highest score.
    Queries that ``build_index`` would drop as invalid return no rows, as does searching an empty index.

    A wider ``beam`` improves recall. Pass None for an exact, brute-force search over all nodes.
    """
    prepare_workers(index.sparkSession)
    queries = filter_valid_vectors(queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = queries.count() // block_rows + 1
    replicated_index = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    shard_queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
    candidates = (
        replicated_index.groupBy("shard", "block")
        .cogroup(shard_queries.groupBy("shard", "block"))
        .applyInArrow(
            lambda nodes, query_block: _search_shard(nodes, query_block, k, beam),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 20, beam: int = DEFAULT_BEAM_WIDTH
) -> float:
    """Return recall@k for the given ``beam`` relative to exact search, or 1 if there are no true neighbours."""
    ground_truth = materialize(search_index(index, queries, k, beam=None))
    missed = ground_truth.join(
        search_index(index, queries, k, beam), ["query_id", "vec_id"], "left_anti"
    )
    recall = 1 - missed.count() / max(ground_truth.count(), 1)
    release(ground_truth)
    return recall


def _to_padded_matrix(
    lists: pa.ChunkedArray, fill_value: float | int, dtype: type
) -> np.ndarray:
    """Convert lists to a matrix with one row per list, padded to the length of the longest."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=1)), fill_value, dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _build_shard(settings: GraphSettings, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors, first_indices, nodes = np.unique(
        _to_padded_matrix(rows["embedding"], 0, np.float64),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    graph = ProximityGraph.build(
        vectors, settings.degree, settings.build_beam, settings.relaxation
    )
    order = np.argsort(nodes, kind="stable")
    nodes = nodes[order]
    ids = rows["vec_id"].to_numpy()[order]
    distinct_mask = run_start_mask(nodes, ids)
    edge_mask = graph.edges != graph.none
    node_ids = np.arange(len(vectors), dtype=np.int32)
    return pa.table(
        {
            "shard": np.full(len(vectors), rows["bucket"][0].as_py(), np.int32),
            "node": node_ids,
            "vec_ids": to_list_array(
                ids[distinct_mask], np.bincount(nodes[distinct_mask])
            ),
            "embedding": rows["embedding"]
            .take(first_indices)
            .cast(pa.list_(rows["embedding"].type.value_type)),
            "edges": to_list_array(graph.edges[edge_mask], edge_mask.sum(axis=1)),
            "is_entry": np.isin(node_ids, graph.entries),
        }
    )


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam: int | None
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(nodes) or not len(query_block):
        return schema.empty_table()
    nodes = nodes.sort_by("node")
    query_block = query_block.sort_by("vec_id")
    vectors = _to_padded_matrix(nodes["embedding"], 0, np.float64)
    entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
    graph = ProximityGraph(
        vectors, _to_padded_matrix(nodes["edges"], len(nodes), np.int32), entry_points
    )
    id_counts = pc.list_value_length(nodes["vec_ids"]).to_numpy()
    ids = pc.list_flatten(nodes["vec_ids"]).to_numpy()
    id_offsets = counts_to_offsets(id_counts)
    dim = vectors.shape[1]

    results = []
    for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
        batch = query_block.slice(start, _QUERY_BATCH_SIZE)
        queries = np.pad(
            _to_padded_matrix(batch["embedding"], 0, np.float64), [(0, 0), (0, dim)]
        )[:, :dim]
        if beam is None:
            scores = queries @ vectors.T
            candidates = np.broadcast_to(np.arange(len(vectors)), scores.shape)
        else:
            candidates = graph.search(queries, max(beam, k + 1))
            scores = np.stack(
                [
                    (vectors.take(col, 0, mode="clip") * queries).sum(axis=1)
                    for col in candidates.T
                ],
                1,
            )
            scores[candidates == graph.none] = -np.inf
        cutoff_scores = np.sort(scores, axis=1)[:, [-min(k + 1, scores.shape[1])]]
        rows, cols = np.nonzero((candidates != graph.none) & (scores >= cutoff_scores))
        top_nodes = candidates[rows, cols]
        counts = np.minimum(id_counts[top_nodes], k + 1)
        query_ids = np.repeat(batch["vec_id"].to_numpy()[rows], counts)
        results.append(
            (
                query_ids,
                ids[concat_ranges(id_offsets[top_nodes], counts)],
                np.repeat(scores[rows, cols], counts),
            )
        )
    return pa.table(_top_k_per_query(*map(np.concatenate, zip(*results)), k), schema)


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    order = np.lexsort([-scores, ids, query_ids])
    order = order[
        run_start_mask(query_ids[order], ids[order]) & (query_ids[order] != ids[order])
    ]
    order = order[np.lexsort([-scores[order], query_ids[order]])]
    run_starts, counts = find_runs(query_ids[order])
    order = order[concat_ranges(run_starts, np.minimum(counts, k))]
    return [query_ids[order], ids[order], scores[order]]
