"""Remove passages duplicated from earlier documents, using super-k-mer partitioning.

Each window of words has a *minimiser*, the smallest of its short n-grams under a fixed ordering. Equal windows have
equal minimisers, so bucketing by minimiser co-locates all occurrences of a window. Consecutive windows usually share
a minimiser and are shuffled as one string, a *super-k-mer*, cutting shuffle volume from thirteen times the text size
to about three. Within a bucket, windows are compared by their exact words, so hash collisions cannot cause removals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.llm.arrays import (
    run_start_mask,
    gram_hashes,
    min_per_group,
    to_list_array,
    mix64,
    concat_ranges,
    find_runs,
)
from loginrisk.llm.shingles import CommonShingles, Shingling, find_common_shingles
from loginrisk.llm.tables import deduplicate_by_id, total_text_bytes
from loginrisk.llm.tasks import (
    Batches,
    bucket_count,
    iter_chunks,
    map_chunks,
    shuffle_packed,
)
from loginrisk.llm.words import Words, concat_groups
from loginrisk.sources.scratch import materialize

# A record with null text marks a span that is already known to be a duplicate.
_SUPER_KMERS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "words": pa.int32(),
        "text": pa.large_binary(),
    }
)
_COMBINE_BATCH_BYTES = 16 << 20
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string"


@dataclass(frozen=True)
class WindowSettings:
    """Only ``window_words`` affects the result. A bucket receives about ``bucket_bytes`` of super-k-mers."""

    window_words: int = 13
    minimiser_words: int = 4
    bucket_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.minimiser_words <= self.window_words:
            raise ValueError(
                "a minimiser must have from one word to as many as a window"
            )

    @property
    def grams_per_window(self) -> int:
        return self.window_words - self.minimiser_words + 1

    @property
    def expansion(self) -> float:
        """The expected size of a text's super-k-mers, as a multiple of the text size."""
        return 1 + 2 * (self.window_words - 1) / (self.grams_per_window + 1)


def remove_repeated_passages(
    docs: DataFrame,
    settings: WindowSettings = WindowSettings(),
    keep_spacing: bool = True,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a lower id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges (zero-based, end-exclusive) and the
    remaining ``text``. A retained word keeps its trailing whitespace, or gets one space if ``keep_spacing`` is false;
    the result is trimmed. Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within a single document are retained.

    A null text counts as empty, and a text shorter than a window loses no words. Texts are never truncated. Rows
    with a null id are dropped, and rows that share an id are deduplicated, keeping the greatest text. Other
    columns are ignored, and an empty table gives an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    spark = docs.sparkSession
    common_shingles = spark.sparkContext.broadcast(
        find_common_shingles(docs, Shingling(settings.minimiser_words, fold_case=False))
    )
    buckets = bucket_count(
        spark, settings.expansion * total_text_bytes(docs), settings.bucket_bytes
    )
    spans = shuffle_packed(
        docs,
        lambda chunks: (
            extract_super_kmers(chunk, settings, common_shingles.value, buckets)
            for chunk in chunks
        ),
        _SUPER_KMERS_SCHEMA,
        buckets,
        partial(_find_repeated_spans, settings.window_words),
        "doc_id long, start int, end int",
        combine=partial(_deduplicate_within_batches, buckets),
    )
    spans_by_doc = materialize(
        spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
    )
    common_shingles.unpersist()
    docs_with_spans = docs.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return map_chunks(
        docs_with_spans,
        partial(map, partial(_remove_spans, keep_spacing)),
        _RESULT_SCHEMA,
    )


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining the results of two shorter windows that cover it."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def extract_super_kmers(
    chunk: pa.RecordBatch,
    settings: WindowSettings,
    common_shingles: CommonShingles,
    buckets: int,
) -> pa.RecordBatch:
    """Extract a chunk's super-k-mers. Common n-grams rank last in the minimiser ordering to avoid bucket skew."""
    words = Words(chunk["text"])
    ngram_hashes = gram_hashes(words.hashes, settings.minimiser_words)
    sort_keys = ngram_hashes >> 8
    common_positions, key_indices = common_shingles.tokens.find(
        ngram_hashes.astype(np.uint32)
    )
    sort_keys[common_positions] |= (
        common_shingles.levels[key_indices].astype(np.uint64) << 56
    )

    windows = words.window_starts(settings.window_words)
    minimisers = _sliding_reduce(np.minimum, sort_keys, settings.grams_per_window)[
        windows
    ]
    doc_indices = words.owners[windows]
    run_starts, window_counts = find_runs(minimisers, doc_indices)
    starts = windows[run_starts]
    doc_indices = doc_indices[run_starts]
    lengths = window_counts + settings.window_words - 1
    columns = [
        (mix64(minimisers[run_starts]) % buckets).astype(np.int32),
        chunk["doc_id"].to_numpy()[doc_indices],
        (starts - words.bounds[doc_indices]).astype(np.int32),
        lengths.astype(np.int32),
        words.phrases(starts, lengths),
    ]
    return pa.record_batch(columns, _SUPER_KMERS_SCHEMA)


def _deduplicate_within_batches(buckets: int, found: Batches) -> Batches:
    """Deduplicate super-k-mers per batch, so that even a passage in a third of all documents causes no bucket skew.

    Occurrences in the batch's higher-id documents are known duplicates, so they get null text and are bucketed by id.
    """
    for batch in iter_chunks(found, _COMBINE_BATCH_BYTES):
        doc_ids = batch["doc_id"].to_numpy()
        is_duplicate = doc_ids > min_per_group(
            batch["text"].dictionary_encode().indices.to_numpy(), doc_ids
        )
        bucket_ids = np.where(
            is_duplicate,
            (mix64(doc_ids) % buckets).astype(np.int32),
            batch["bucket"].to_numpy(),
        )
        texts = pc.if_else(
            is_duplicate, pa.scalar(None, pa.large_binary()), batch["text"]
        )
        yield pa.record_batch(
            [bucket_ids, doc_ids, batch["start"], batch["words"], texts],
            _SUPER_KMERS_SCHEMA,
        )


def _rank_windows(words: Words, windows: np.ndarray, window_words: int) -> np.ndarray:
    """Assign ranks that are equal if and only if the windows are, by prefix doubling (Manber and Myers, 1993).

    Words are dictionary-encoded, and longer sequences are ranked by sorting the rank pairs of their halves. Windows are
    never materialised, so a text that repeats one phrase a million times uses no more memory than any other of its length.
    """

    def rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left << 32 | right, return_inverse=True)[1]

    _, starts, ends = _merge_spans(
        np.zeros_like(windows), windows, windows + window_words
    )
    word_positions = concat_ranges(starts, ends - starts)
    word_ids = (
        words.single_spaced()
        .take(word_positions)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    return _sliding_reduce(rank_pairs, word_ids, window_words)[
        np.searchsorted(word_positions, windows)
    ]


def _find_repeated_spans(window_words: int, records: pa.RecordBatch) -> pa.Table:
    """Find a bucket's duplicate spans. Windows with a unique hash are skipped; the rest are compared exactly by rank."""
    doc_ids, starts, lengths = (
        records[name].to_numpy() for name in ("doc_id", "start", "words")
    )
    words = Words(records["text"])
    windows = words.window_starts(window_words)
    hashes = gram_hashes(words.hashes, window_words)[windows]
    order = np.argsort(hashes)
    _, counts = find_runs(hashes[order])
    windows = np.sort(windows[order[np.repeat(counts > 1, counts)]])

    window_doc_ids = doc_ids[words.owners[windows]]
    windows = windows[
        window_doc_ids
        > min_per_group(_rank_windows(words, windows, window_words), window_doc_ids)
    ]
    record_indices = words.owners[windows]
    positions = starts[record_indices] + windows - words.bounds[record_indices]

    is_known_duplicate = words.counts == 0
    merged = _merge_spans(
        np.concatenate([doc_ids[record_indices], doc_ids[is_known_duplicate]]),
        np.concatenate([positions, starts[is_known_duplicate]]),
        np.concatenate(
            [
                positions + window_words,
                starts[is_known_duplicate] + lengths[is_known_duplicate],
            ]
        ),
    )
    return pa.table(list(merged), ["doc_id", "start", "end"])


def _merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort spans by group and start, and merge adjacent or overlapping spans within each group."""
    order = np.lexsort([starts, group_ids])
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    group_offsets = np.cumsum(run_start_mask(group_ids)) << 32
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (group_offsets + starts)[1:] > np.maximum.accumulate(
        group_offsets + ends
    )[:-1]
    run_starts = np.flatnonzero(is_new_span)
    return (
        group_ids[run_starts],
        starts[run_starts].astype(np.int32),
        np.maximum.reduceat(ends, run_starts).astype(np.int32),
    )


def _remove_spans(keep_spacing: bool, chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(chunk["text"])
    spans = chunk["spans"].flatten()
    doc_indices = pc.list_parent_indices(chunk["spans"]).to_numpy()
    doc_indices, starts, ends = _merge_spans(
        doc_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(words.bounds[doc_indices] + starts, ends - starts)] = False
    retained_counts = np.bincount(words.owners[keep_mask], minlength=len(chunk))
    spaced_words = words.as_spaced() if keep_spacing else words.single_spaced()
    retained_texts = concat_groups(
        spaced_words.filter(keep_mask), retained_counts
    ).cast(pa.large_string())
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - retained_counts,
            "removed": to_list_array(
                removed_spans, np.bincount(doc_indices, minlength=len(chunk))
            ),
            "text": pc.ascii_rtrim_whitespace(retained_texts).cast(pa.string()),
        }
    )
