"""Detect and remove training documents that contain exact or fuzzy matches of benchmark items.

One pass over the corpus counts the benchmark's words to identify its rare n-grams (seeds). The benchmark is then
processed in bounded-size blocks: one pass per block joins texts to items on those seeds and aligns the surrounding
passages. The corpus is not shuffled. Rarity is based on unigram frequencies, so an item keeps its seeds even if it
has leaked into thousands of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.llm.alignment import LeakSettings, SeedIndex, normalise_words
from loginrisk.llm.tables import text_bytes
from loginrisk.llm.tasks import Batches, map_chunks
from loginrisk.llm.words import Words
from loginrisk.operators.slices import before, with_window_measures
from loginrisk.sources.scratch import materialize, release

# Target text size of a benchmark block, accurate to within one item. Each block's index is broadcast.
BLOCK_BYTES = 8 << 20

# Count words in hash buckets to bound the size of the result collected to the driver.
_WORD_HASH_BUCKETS = 1 << 22
_LEAKS_SCHEMA = "doc_id long, row_key long, item_id long, points long, similarity double, start long, end long"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    ``points`` is the word-level Smith-Waterman score (2 per match, -1 per substitution, insertion or deletion), and
    ``similarity`` is its ratio to the exact-match score. ``start`` and ``end`` are zero-based word offsets in the
    document. Case, punctuation and spacing are ignored, and each Chinese or Japanese ideograph is a word. ``row_key``
    is a hash of id and text that distinguishes rows with the same id.

    Null and empty texts on either side never match; long texts are not truncated. A null ``doc_id`` or
    ``item_id`` is reported as null. Duplicate rows are reported once, and ties go to the earliest alignment.
    Other columns are ignored. The result is empty if either input is empty.
    """
    keyed_docs = _with_row_keys(docs).select("doc_id", "row_key", "row.text")
    surprisals = _compute_surprisals(docs, benchmark)
    leak_dfs = [docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        leak_dfs.append(_find_block_leaks(keyed_docs, items, surprisals, settings))
    return reduce(DataFrame.unionByName, leak_dfs).distinct()


def build_leak_report(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and maximum ``similarity`` (or 0) per input row."""
    leaks_by_row = materialize(
        find_leaks(docs, benchmark, settings)
        .groupBy("row_key")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return (
        _with_row_keys(docs)
        .join(leaks_by_row, "row_key", "left")
        .select(
            "doc_id",
            F.col("similarity").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all input columns regardless of their names."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, settings).select("row_key").distinct()
    )
    return (
        _with_row_keys(docs)
        .join(contaminated_keys, "row_key", "left_anti")
        .select("row.*")
    )


def _with_row_keys(docs: DataFrame) -> DataFrame:
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    return docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long"), row_key
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.filter(text_bytes() > 0).select(
        F.col("item_id").cast("long"),
        "text",
        F.xxhash64("item_id", "text").alias("draw"),
    )
    items_with_block = materialize(
        with_window_measures(
            items, [], ["draw"], earlier=before(F.sum, text_bytes())
        ).select(
            "item_id",
            "text",
            F.expr(f"coalesce(earlier, 0) div {block_bytes}").alias("block"),
        )
    )
    for (block,) in sorted(items_with_block.select("block").distinct().collect()):
        yield items_with_block.filter(F.col("block") == block).toArrow()
    release(items_with_block)


def _cells(words: Words) -> np.ndarray:
    return (words.hashes & _WORD_HASH_BUCKETS - 1).astype(np.intp)


def _count_words_by_bucket(texts: DataFrame, bucket_mask: np.ndarray) -> np.ndarray:
    """Count words in each hash bucket selected by ``bucket_mask``; the last element counts all other words."""
    broadcast_mask = texts.sparkSession.sparkContext.broadcast(np.packbits(bucket_mask))

    def count_partition(chunks: Batches) -> Batches:
        counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
        for chunk in chunks:
            np.add.at(counts, _cells(normalise_words(chunk["text"])), 1)
        buckets = np.flatnonzero(
            (counts > 0) & np.unpackbits(broadcast_mask.value).view(bool)
        )
        selected_counts = counts[buckets]
        yield pa.record_batch({"cell": buckets, "seen": selected_counts})
        yield pa.record_batch(
            {
                "cell": [_WORD_HASH_BUCKETS],
                "seen": [counts.sum() - selected_counts.sum()],
            }
        )

    partial_counts = map_chunks(
        texts.select("text"), count_partition, "cell long, seen long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    broadcast_mask.unpersist()
    counts = np.zeros(_WORD_HASH_BUCKETS + 1, np.int64)
    counts[totals["cell"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _compute_surprisals(docs: DataFrame, benchmark: DataFrame) -> np.ndarray:
    """Return -log2 of the relative corpus frequency of each benchmark word's hash bucket, with add-one smoothing."""
    in_benchmark = (
        _count_words_by_bucket(benchmark, np.ones(_WORD_HASH_BUCKETS, bool))[:-1] > 0
    )
    counts = _count_words_by_bucket(docs, in_benchmark)
    return np.log2((counts.sum() + in_benchmark.sum() + 1) / (counts[:-1] + 1))


def _find_block_leaks(
    docs: DataFrame, items: pa.Table, surprisals: np.ndarray, settings: LeakSettings
) -> DataFrame:
    words = normalise_words(items["text"].combine_chunks())
    item_ids = items["item_id"].combine_chunks()
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        SeedIndex(words, surprisals[_cells(words)], settings)
    )

    def align_partition(chunks: Batches) -> Batches:
        for chunk in chunks:
            matches = broadcast_index.value.copies_in(chunk["text"])
            doc_rows = matches.pop("text")
            item_rows = matches.pop("item")
            key_columns = {
                "doc_id": chunk["doc_id"].take(doc_rows),
                "row_key": chunk["row_key"].take(doc_rows),
            }
            yield pa.record_batch(
                {**key_columns, "item_id": item_ids.take(item_rows), **matches}
            )

    leaks = materialize(map_chunks(docs, align_partition, _LEAKS_SCHEMA))
    broadcast_index.unpersist()
    return leaks
