"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical shingle sets form an *equivalence class*; only its lowest id takes part in the join.
2. Each shingle is counted across the corpus and assigned an *anchor*, a document that contains it. With sets ordered
   by ascending shingle frequency, two matching sets must overlap in their prefixes (prefix filtering), so a document
   joins only on the anchors of its prefix. Documents with too many unique shingles are pruned.
3. Each anchor's documents are partitioned into bands by set size, and large bands into memory-bounded tiles.
4. Within a tile, each set is hashed to a bitmap. The Hamming distance between two bitmaps gives an upper bound on
   their overlap, and only the pairs that pass this filter are intersected as sorted arrays.

Every step is exact, except that shingles are identified by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.llm.arrays import mix64, find_runs
from loginrisk.llm.jaccard_tiles import PAIRS_SCHEMA, SPANNING_EDGES_SCHEMA, Tile
from loginrisk.llm.shingles import (
    CommonShingles,
    Shingling,
    find_common_shingles,
    frequency_level,
)
from loginrisk.llm.tables import deduplicate_by_id, total_text_bytes
from loginrisk.llm.tasks import Batches, bucket_count, map_chunks, shuffle_packed
from loginrisk.operators.graph import connected_components
from loginrisk.operators.joins import skew_join
from loginrisk.sources.scratch import materialize, release

_POSTINGS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "token": pa.uint32(), "doc_id": pa.int64()}
)
_BAND_KEYS = ["anchor", "band"]
# Makes common shingles sort after all shingles that were counted per bucket.
_COMMON_LEVEL_OFFSET = 128
# Fixed per-document overhead added to a tile's load, which caps the number of documents per tile.
_LOAD_PER_DOCUMENT = 512


@dataclass(frozen=True)
class JaccardSettings:
    """Jaccard join settings. Two sets match when their intersection is at least ``min_percent`` of their union.

    The size settings bound task memory without affecting results: each counting bucket holds the shingles from
    ``bucket_text_bytes`` of text, and each side of a tile holds about ``block_shingles`` shingles.
    """

    shingling: Shingling = Shingling()
    min_percent: int = 80
    bucket_text_bytes: int = 16 << 20
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")


def jaccard_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` per document.

    ``component_id`` is the lowest id in the connected component, and ``class_id`` the lowest id with an identical
    set. Already connected pairs are skipped, so a large cluster costs about one comparison per member.

    Text that is null or has no words yields an empty set and matches nothing. Text is never truncated. Rows with a
    null id are dropped, and duplicate ids are deduplicated by keeping the maximum text value. Other columns are
    ignored, and empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    classes = _build_equivalence_classes(docs, settings)
    members = _assign_bands(docs, classes, settings)
    shingle_sets = _build_shingle_sets(members, docs, settings)

    def find_spanning_edges(tiles: DataFrame) -> DataFrame:
        grouped = tiles.join(shingle_sets, "doc_id").groupBy(*_BAND_KEYS, "tile")
        return grouped.applyInArrow(
            lambda rows: Tile(rows, settings.min_percent).spanning_links(),
            SPANNING_EDGES_SCHEMA,
        )

    large_bands = members.filter(F.col("load") > settings.block_shingles)
    edges = find_spanning_edges(
        _build_single_tiles(members.filter(F.col("load") <= settings.block_shingles))
    )
    if not large_bands.isEmpty():
        pivot_edges = materialize(
            find_spanning_edges(_build_pivot_tiles(large_bands, settings))
        )
        connected = (
            pivot_edges.toDF("doc_id", "pivot")
            .distinct()
            .withColumn("reached", F.lit(True))
        )
        is_resolved = F.col("reached").isNotNull() | (F.col("doc_id") == F.col("pivot"))
        flagged = materialize(
            large_bands.join(connected, ["doc_id", "pivot"], "left").withColumn(
                "settled", is_resolved
            )
        )
        edges = edges.union(pivot_edges).union(
            find_spanning_edges(_build_unresolved_pair_tiles(flagged, settings))
        )

    components = connected_components(edges).withColumnRenamed("node", "class_id")
    release(shingle_sets, members)
    return skew_join(
        classes, components, ["class_id"], "left", spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "class_id").alias("component_id"),
        "class_id",
    )


def jaccard_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching class pairs (``left_id`` < ``right_id``, ``jaccard``) and each document's ``class_id``.

    Nulls and duplicate ids are handled as in ``jaccard_components``. Prefer that function if only the clusters are
    needed, since the number of pairs can grow quadratically with cluster size.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    classes = _build_equivalence_classes(docs, settings)
    members = _assign_bands(docs, classes, settings)
    tiles = _build_unresolved_pair_tiles(
        members.withColumn("settled", F.lit(False)), settings
    )
    grouped = tiles.join(
        _build_shingle_sets(members, docs, settings), "doc_id"
    ).groupBy(*_BAND_KEYS, "tile")
    return (
        grouped.applyInArrow(
            lambda rows: Tile(rows, settings.min_percent).pairs(), PAIRS_SCHEMA
        ).distinct(),
        classes,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id and preserving all columns.

    Rows with a null id have no usable join key, so they are all kept.
    """
    unique_docs = deduplicate_by_id(docs)
    duplicate_ids = (
        jaccard_components(unique_docs, settings)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    deduplicated = unique_docs.join(materialize(duplicate_ids), "doc_id", "left_anti")
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)


def _build_equivalence_classes(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    def compute_digests(chunks: Batches) -> Batches:
        for chunk in chunks:
            sets = settings.shingling.sets(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": sets.digests(),
                }
            )

    digests = materialize(
        map_chunks(docs, compute_digests, "doc_id long, n_shingles long, digest binary")
    )
    duplicate_digests = materialize(
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("lowest"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    classes = materialize(
        skew_join(
            digests, duplicate_digests, ["digest"], "left", spread_by="doc_id"
        ).select(
            "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("class_id")
        )
    )
    release(digests, duplicate_digests)
    return classes


def _partition_postings(
    shingling: Shingling,
    common: Broadcast[CommonShingles],
    buckets: int,
    chunks: Batches,
) -> Batches:
    """Bucket postings by the hash's high bits. Common shingles need no counting, so they are bucketed by document."""
    for batch in shingling.postings(chunks):
        hashes = batch["hash"].to_numpy()
        ids = batch["doc_id"].to_numpy()
        tokens = hashes.astype(np.uint32)
        partition_keys = (hashes >> 32).astype(np.uint32)
        common_rows, _ = common.value.tokens.find(tokens)
        partition_keys[common_rows] = mix64(ids[common_rows]) >> 32
        yield pa.record_batch(
            [(partition_keys % buckets).astype(np.int32), tokens, ids], _POSTINGS_SCHEMA
        )


def _count_shared_shingles(
    common: Broadcast[CommonShingles], postings: pa.RecordBatch
) -> pa.Table:
    """Count each document's shared shingles in one bucket, grouped by frequency level and anchor."""
    tokens = postings["token"].to_numpy()
    sort_keys = np.sort(
        tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
    )
    tokens = (sort_keys >> 32).astype(np.uint32)
    ids = postings["doc_id"].to_numpy()[sort_keys.astype(np.uint32)]
    run_starts, counts = find_runs(tokens)
    levels = frequency_level(counts)
    anchors = np.minimum.reduceat(ids, run_starts)
    common_runs, lookup_indices = common.value.tokens.find(tokens[run_starts])
    levels[common_runs] = _COMMON_LEVEL_OFFSET + common.value.levels[lookup_indices]
    anchors[common_runs] = common.value.holders[lookup_indices]
    is_shared = levels > 0
    shared_postings = pa.table(
        {
            "doc_id": ids[np.repeat(is_shared, counts)],
            "level": np.repeat(levels[is_shared], counts[is_shared]),
            "anchor": np.repeat(anchors[is_shared], counts[is_shared]),
        }
    )
    totals = shared_postings.group_by(
        shared_postings.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return totals.rename_columns({"count_all": "shingles"})


def _assign_bands(
    docs: DataFrame, classes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the members of each (``anchor``, ``band``), with its ``load`` and most representative member, ``pivot``.

    If the first shingle shared by two sets has this anchor, their overlap is at most the length of the suffix that
    starts there. This bounds the size of a candidate match. Each pair is compared in the band of its smaller set.
    """
    spark = docs.sparkSession
    percent = settings.min_percent
    size = F.col("n_shingles")
    common = spark.sparkContext.broadcast(
        find_common_shingles(docs, settings.shingling)
    )
    buckets = bucket_count(spark, total_text_bytes(docs), settings.bucket_text_bytes)
    shared_counts = shuffle_packed(
        docs,
        partial(_partition_postings, settings.shingling, common, buckets),
        _POSTINGS_SCHEMA,
        buckets,
        partial(_count_shared_shingles, common),
        "doc_id long, level int, anchor long, shingles long",
    )

    def get_band(set_size: Column) -> Column:
        return F.length(F.bin(set_size))

    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("level"), F.desc("anchor")
    )
    min_match_size = F.expr(f"(n_shingles * {percent} + 99) div 100")
    max_match_size = F.col("largest_partner")
    candidates = materialize(
        shared_counts.withColumn("overlap", F.sum("shingles").over(suffix_window))
        .groupBy("doc_id", "anchor")
        .agg(F.max("overlap").alias("overlap"))
        .join(classes.filter("doc_id = class_id").drop("class_id"), "doc_id")
        .withColumn(
            "largest_partner",
            F.expr(f"overlap * {100 + percent} div {percent} - n_shingles"),
        )
        .filter(max_match_size >= min_match_size)
        .withColumn(
            "band",
            F.explode(
                F.sequence(
                    get_band(min_match_size), get_band(F.least(size, max_match_size))
                )
            ),
        )
    )
    common.unpersist()
    can_be_smaller_set = (max_match_size >= size) & (get_band(size) == F.col("band"))
    band_stats = materialize(
        candidates.groupBy(*_BAND_KEYS)
        .agg(
            F.count("*").alias("entrants"),
            F.sum(size + _LOAD_PER_DOCUMENT).alias("load"),
            F.min(F.when(can_be_smaller_set, size)).alias("smallest"),
            F.min_by("doc_id", F.struct(-F.col("overlap") / size, "doc_id")).alias(
                "pivot"
            ),
        )
        .filter("entrants > 1")
    )
    members = materialize(
        skew_join(candidates, band_stats, _BAND_KEYS, spread_by="doc_id")
        .filter(max_match_size >= F.col("smallest"))
        .select(*_BAND_KEYS, "doc_id", "n_shingles", "load", "pivot")
    )
    release(candidates, band_stats)
    return members


def _build_shingle_sets(
    members: DataFrame, docs: DataFrame, settings: JaccardSettings
) -> DataFrame:
    def pack_sets(chunks: Batches) -> Batches:
        for chunk in chunks:
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "set": settings.shingling.sets(chunk["text"]).packed(),
                }
            )

    candidate_docs = docs.join(
        members.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
    )
    return materialize(map_chunks(candidate_docs, pack_sets, "doc_id long, set binary"))


def _assign_tile(
    members: DataFrame, block: Column, other_block: Column, is_root: Column
) -> DataFrame:
    """Assign members to the tile for two (possibly equal) blocks. An ``is_root`` member labels its component."""
    tile = F.array(
        F.least(block, other_block).cast("long"),
        F.greatest(block, other_block).cast("long"),
    )
    side_flags = [
        (block <= other_block).alias("on_left"),
        (block >= other_block).alias("on_right"),
    ]
    return members.select(
        *_BAND_KEYS, "doc_id", tile.alias("tile"), *side_flags, is_root.alias("leads")
    )


def _build_single_tiles(members: DataFrame) -> DataFrame:
    return _assign_tile(members, F.lit(0), F.lit(0), F.lit(False))


def _build_pivot_tiles(members: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Build one self-join tile per block of a large band, replicating the pivot to every block."""
    num_blocks = F.ceil(F.col("load") / settings.block_shingles)
    is_pivot = F.col("doc_id") == F.col("pivot")
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), num_blocks))
    )
    return _assign_tile(
        members.withColumn("block", F.explode(block_ids)),
        F.col("block"),
        F.col("block"),
        is_pivot,
    )


def _build_unresolved_pair_tiles(
    members: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Build tiles covering all pairs in a band, except pairs of ``settled`` members, which are already connected."""
    is_resolved = F.col("settled")
    n_unresolved = F.col("open_blocks")
    n_resolved = F.col("settled_blocks")

    def count_blocks(condition: Column) -> Column:
        load = F.when(condition, F.col("n_shingles") + _LOAD_PER_DOCUMENT).otherwise(0)
        return F.ceil(F.sum(load) / settings.block_shingles)

    agg_exprs = [
        count_blocks(~is_resolved).alias("open_blocks"),
        count_blocks(is_resolved).alias("settled_blocks"),
    ]
    block_counts = materialize(members.groupBy(*_BAND_KEYS).agg(*agg_exprs))
    id_hash = F.xxhash64("doc_id")
    block = F.when(is_resolved, n_unresolved + F.pmod(id_hash, n_resolved)).otherwise(
        F.pmod(id_hash, n_unresolved)
    )
    other_blocks = F.sequence(
        F.lit(0), n_unresolved + F.when(is_resolved, 0).otherwise(n_resolved) - 1
    )
    assignments = (
        skew_join(members, block_counts, _BAND_KEYS, spread_by="doc_id")
        .filter(n_unresolved > 0)
        .withColumn("block", block)
        .withColumn("other_block", F.explode(other_blocks))
    )
    return _assign_tile(assignments, F.col("block"), F.col("other_block"), F.lit(False))
