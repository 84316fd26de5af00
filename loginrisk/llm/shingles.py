"""Build sets of hashed word n-grams (shingles), and find the shingles that are common across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.llm.arrays import (
    HashIndex,
    to_binary_array,
    run_start_mask,
    gram_hashes,
    min_per_group,
    counts_to_offsets,
    concat_ranges,
    find_runs,
)
from loginrisk.llm.tasks import Batches, coalesce_batches, map_chunks
from loginrisk.llm.words import Words
from loginrisk.sources.scratch import materialize, release

# Row limit for the table of common shingles, which makes it safe to broadcast.
MAX_COMMON = 1 << 18

_POSTINGS_PER_BATCH = 1 << 20
_MIN_BATCH_OCCURRENCES = 6


@dataclass(frozen=True)
class Shingling:
    """Converts a text to its set of distinct n-grams of ``words`` words. A shorter text becomes a single shingle."""

    words: int = 5
    fold_case: bool = True

    def sets(self, texts: pa.Array) -> ShingleSets:
        words = Words(pc.ascii_lower(texts) if self.fold_case else texts)
        counts = np.maximum(words.counts - self.words + 1, np.minimum(words.counts, 1))
        ngram_hashes = np.concatenate(
            [gram_hashes(words.hashes, self.words), np.zeros(self.words, np.uint64)]
        )
        for doc_index in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.words)
        ):
            start, end = words.bounds[doc_index : doc_index + 2]
            ngram_hashes[start] = xxhash.xxh3_64_intdigest(words.hashes[start:end])
        hashes = ngram_hashes[concat_ranges(words.bounds[:-1], counts)]
        offsets = counts_to_offsets(counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        distinct = run_start_mask(hashes, doc_indices)
        return ShingleSets(
            hashes[distinct], np.bincount(doc_indices[distinct], minlength=len(counts))
        )

    def postings(self, chunks: Batches) -> Iterator[pa.RecordBatch]:
        """Yield large batches of (``hash``, ``doc_id``), keeping only the lowest id among identical sets in a chunk."""

        def build_postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
            sets = self.sets(chunk["text"])
            doc_ids = chunk["doc_id"].to_numpy()
            is_min_id = doc_ids == min_per_group(
                sets.digests().dictionary_encode().indices.to_numpy(), doc_ids
            )
            hashes = sets.hashes[np.repeat(is_min_id, sets.sizes)]
            return pa.record_batch(
                {"hash": hashes, "doc_id": np.repeat(doc_ids, sets.sizes * is_min_id)}
            )

        return coalesce_batches(_POSTINGS_PER_BATCH, map(build_postings, chunks))


@dataclass(frozen=True)
class ShingleSets:
    """Concatenated sets of 64-bit hashes with lengths ``sizes``, each sorted in ascending order."""

    hashes: np.ndarray
    sizes: np.ndarray

    def packed(self) -> pa.BinaryArray:
        return to_binary_array(self.hashes, 8 * counts_to_offsets(self.sizes)).cast(
            pa.binary()
        )

    def digests(self) -> pa.BinaryArray:
        """Return a 128-bit digest of each set."""
        offsets = counts_to_offsets(self.sizes).tolist()
        return pa.array(
            [
                xxhash.xxh3_128_digest(self.hashes[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            pa.binary(),
        )


@dataclass(frozen=True)
class CommonShingles:
    """Shingles keyed by the low 32 bits of their hash, each with its ``frequency_level`` and an example document id."""

    tokens: HashIndex
    levels: np.ndarray
    holders: np.ndarray


def frequency_level(counts: np.ndarray) -> np.ndarray:
    """Map counts to a logarithmic scale: 0 for a count of one, and two levels per doubling."""
    return np.ceil(2 * np.log2(counts)).astype(np.int32)


def find_common_shingles(docs: DataFrame, shingling: Shingling) -> CommonShingles:
    """Find the shingles that are frequent enough to cause skew when used as shuffle keys.

    Scans every document. Such hot keys occur repeatedly within a single batch, so only the per-batch counts of repeated
    shingles are shuffled. The result affects only how work is distributed, never an operator's output.
    """

    def count_frequent_shingles(chunks: Batches) -> Batches:
        for batch in shingling.postings(chunks):
            tokens = batch["hash"].to_numpy().astype(np.uint32)
            sorted_tokens = np.sort(tokens)
            run_starts, counts = find_runs(sorted_tokens)
            is_frequent = counts >= _MIN_BATCH_OCCURRENCES
            index = HashIndex(sorted_tokens[run_starts[is_frequent]])
            positions, key_indices = index.find(tokens)
            min_doc_ids = np.full(len(index.keys), np.iinfo(np.int64).max)
            np.minimum.at(
                min_doc_ids, key_indices, batch["doc_id"].to_numpy()[positions]
            )
            yield pa.record_batch(
                {
                    "token": index.keys.astype(np.int64),
                    "seen": counts[is_frequent],
                    "holder": min_doc_ids,
                }
            )

    totals = materialize(
        map_chunks(
            docs.select("doc_id", "text"),
            count_frequent_shingles,
            "token long, seen long, holder long",
        )
        .groupBy("token")
        .agg(F.sum("seen").alias("seen"), F.min("holder").alias("holder"))
    )
    frequency_bin = F.floor(8 * F.log2("seen"))
    remaining_rows = MAX_COMMON
    cutoff_bin = -1
    for bin_index, count in sorted(
        totals.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        remaining_rows -= count
        if remaining_rows < 0:
            cutoff_bin = bin_index
            break
    table = totals.filter(frequency_bin > cutoff_bin).toArrow().sort_by("token")
    release(totals)
    tokens, frequencies, min_doc_ids = (
        table[name].to_numpy() for name in ("token", "seen", "holder")
    )
    return CommonShingles(
        HashIndex(tokens.astype(np.uint32)), frequency_level(frequencies), min_doc_ids
    )
