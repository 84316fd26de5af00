"""Fuzzy matching of benchmark items in a batch of texts, using rare n-gram seeds and Smith-Waterman alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loginrisk.llm.arrays import (
    HashIndex,
    to_bytes_and_offsets,
    run_start_mask,
    extend_hashes,
    counts_to_offsets,
    concat_ranges,
)
from loginrisk.llm.words import Words

MATCH_POINTS = 2
MISMATCH_POINTS = -1
GAP_POINTS = -1

# Split long items into overlapping passages to bound the size of the alignment matrix.
_PASSAGE_WORDS, _PASSAGE_STEP = 128, 64
_SEED_NGRAM_SIZES = range(2, 9)
_HITS_AT_ONCE = 1 << 18
_ALIGNMENT_BATCH_SIZE = 256

# Chinese and Japanese ideographs and punctuation. All have a UTF-8 lead byte of 0xE3 or higher.
_IDEOGRAPH_PATTERN = r"[\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"
_FULLWIDTH_PUNCTUATION_PATTERN = r"[\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for matching a benchmark item.

    An alignment must reach ``min_similarity`` times the exact-match score, and at least the score of ``min_words``
    matching words. The score of ``sure_words`` matching words always qualifies, as does an exact match of a whole item.
    Items under ``min_item_words`` words are too short to identify and are skipped. A seed is the shortest n-gram of
    two to eight words whose surprisal, based on corpus word frequencies, reaches ``seed_bits``.
    """

    min_similarity: float = 0.45
    min_words: int = 8
    sure_words: int = 13
    min_item_words: int = 5
    seed_bits: float = 28.0

    def required_points(self, words: np.ndarray) -> np.ndarray:
        return MATCH_POINTS * np.minimum(
            words, np.clip(self.min_similarity * words, self.min_words, self.sure_words)
        )


def _is_word_separator(data: np.ndarray) -> np.ndarray:
    """Flag bytes of ASCII other than a-z and 0-9, and of the punctuation blocks U+0080-U+00BF and U+2000-U+207F."""
    is_separator = (
        (data < 0x80)
        & (data - np.uint8(ord("a")) >= 26)
        & (data - np.uint8(ord("0")) >= 10)
    )
    latin_punct = np.flatnonzero(data[:-1] == 0xC2)
    general_punct = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] <= 0x81))
    is_separator[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = True
    return is_separator


def normalise_words(texts: pa.Array) -> Words:
    """Tokenize, ignoring case, punctuation and spacing. Ideographs are not space-delimited, so each is a word."""
    if to_bytes_and_offsets(texts)[0].max(initial=0) >= 0xE3:
        texts = pc.replace_substring_regex(texts, _FULLWIDTH_PUNCTUATION_PATTERN, " ")
        texts = pc.replace_substring_regex(texts, _IDEOGRAPH_PATTERN, r" \0 ")
    return Words(pc.utf8_lower(texts), _is_word_separator)


def smith_waterman(
    patterns: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, start and end of the best local alignment for each row pair of ``patterns`` and ``texts``.

    Each cell is packed as ``score * radix + start_column``, so no traceback is needed. With linear gap
    costs, each matrix row can be computed from the previous one with a running maximum.
    """
    radix = np.int32(texts.shape[1] + 1)
    zero_score_row = np.arange(radix, dtype=np.int32)
    gap_costs = -GAP_POINTS * radix * zero_score_row
    row = np.tile(zero_score_row, (len(texts), 1))
    best = row.copy()
    for word in patterns.T:
        diagonal = row[:, :-1] + np.where(
            texts == word[:, None], MATCH_POINTS * radix, MISMATCH_POINTS * radix
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] + GAP_POINTS * radix), zero_score_row[1:]
        )
        row = np.maximum.accumulate(row + gap_costs, axis=1) - gap_costs
        np.maximum(best, row, out=best)
    ends = (best // radix).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(best)), ends], radix)
    return scores, starts, ends


class _PostingLists:
    """Inverted index from each integer key in ``range(size)`` to its distinct ``values``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, size: int) -> None:
        keys, self._values = _distinct_rows(keys, values)
        self.counts = np.bincount(keys, minlength=size)
        self._firsts = counts_to_offsets(self.counts)

    def expand(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all postings for ``keys`` as parallel arrays of (index into ``keys``, value)."""
        counts = self.counts[keys]
        return (
            np.repeat(np.arange(len(keys)), counts),
            self._values[concat_ranges(self._firsts[keys], counts)],
        )


class SeedIndex:
    """Index from rare n-grams to passages for one block of benchmark items. ``surprisals`` has one value per word.

    Duplicate passages, within or across items, are indexed and aligned only once.
    """

    def __init__(
        self, items: Words, surprisals: np.ndarray, settings: LeakSettings
    ) -> None:
        self._settings = settings
        self._words = items.hashes
        passage_counts = (
            np.maximum(-((_PASSAGE_WORDS - items.counts) // _PASSAGE_STEP), 0) + 1
        )
        passage_counts[
            items.counts < max(settings.min_item_words, _SEED_NGRAM_SIZES[0])
        ] = 0
        item_rows = np.repeat(np.arange(len(items.counts)), passage_counts)
        offsets = _PASSAGE_STEP * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        passage_starts = items.bounds[item_rows] + offsets
        lengths = np.minimum(items.counts[item_rows] - offsets, _PASSAGE_WORDS)
        passage_ids = (
            items.phrases(passage_starts, lengths)
            .dictionary_encode()
            .indices.to_numpy()
        )
        _, unique_indices = np.unique(passage_ids, return_index=True)
        self._firsts = passage_starts[unique_indices]
        self._lengths = lengths[unique_indices]
        self._items = _PostingLists(passage_ids, item_rows, len(unique_indices))

        passages = np.repeat(np.arange(len(self._firsts)), self._lengths)
        starts = concat_ranges(self._firsts, self._lengths)
        cumulative_surprisal = np.append(0, np.cumsum(surprisals))
        hashes = self._words[starts]
        prefixes = []
        seeds = []
        seed_passages = []
        for ngram_size in _SEED_NGRAM_SIZES:
            in_bounds = starts + ngram_size <= (self._firsts + self._lengths)[passages]
            starts = starts[in_bounds]
            passages = passages[in_bounds]
            hashes = extend_hashes(
                hashes[in_bounds], self._words[starts + ngram_size - 1]
            )
            is_rare = (
                cumulative_surprisal[starts + ngram_size] - cumulative_surprisal[starts]
                >= settings.seed_bits
            )
            # Always accept maximum-length n-grams so that a passage of frequent words still has seeds.
            is_seed = is_rare | (
                ngram_size == np.minimum(self._lengths[passages], _SEED_NGRAM_SIZES[-1])
            )
            prefixes.append(hashes)
            seeds.append(hashes[is_seed])
            seed_passages.append(passages[is_seed])
            starts = starts[~is_seed]
            passages = passages[~is_seed]
            hashes = hashes[~is_seed]

        keys = np.sort(np.concatenate(prefixes))
        self._prefixes = HashIndex(keys[run_start_mask(keys)])
        key_indices = np.searchsorted(self._prefixes.keys, np.concatenate(seeds))
        self._holders = _PostingLists(
            key_indices, np.concatenate(seed_passages), len(self._prefixes.keys)
        )

    def copies_in(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the best qualifying alignment for each (``text``, ``item``) pair; both are row indices."""
        words = normalise_words(texts)
        matches = [self._copies_around(words, *hits) for hits in self._seed_hits(words)]
        rows, passages, scores, starts, ends = np.hstack(matches)
        match_indices, items = self._items.expand(passages)
        order = np.lexsort(
            [starts[match_indices], -scores[match_indices], items, rows[match_indices]]
        )
        order = order[run_start_mask(rows[match_indices[order]], items[order])]
        best = match_indices[order]
        return {
            "text": rows[best],
            "item": items[order],
            "points": scores[best],
            "similarity": scores[best] / (MATCH_POINTS * self._lengths[passages[best]]),
            "start": starts[best],
            "end": ends[best],
        }

    def _copies_around(
        self, words: Words, positions: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Align regions around seed hits; return one (text, passage, score, start, end) column per qualifying match."""
        # Bucket hits by passage length. Each bucket is aligned as one region, padded by 1.5 passage lengths per side.
        rows = words.owners[positions]
        buckets = (positions - words.bounds[rows]) // self._lengths[passages]
        lengths, passages, rows, buckets = _distinct_rows(
            self._lengths[passages], passages, rows, buckets
        )
        region_starts = np.maximum((2 * buckets - 3) * lengths // 2, 0)
        region_lengths = (
            np.minimum((2 * buckets + 5) * lengths // 2, words.counts[rows])
            - region_starts
        )

        scores, starts, ends = np.zeros((3, len(rows)), np.int64)
        for batch_start in range(0, len(rows), _ALIGNMENT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _ALIGNMENT_BATCH_SIZE)
            patterns = _to_padded_matrix(
                self._words, self._firsts[passages[batch]], lengths[batch], 0
            )
            regions = _to_padded_matrix(
                words.hashes,
                words.bounds[rows[batch]] + region_starts[batch],
                region_lengths[batch],
                1,
            )
            scores[batch], starts[batch], ends[batch] = smith_waterman(
                patterns, regions
            )
        alignments = np.stack(
            [rows, passages, scores, region_starts + starts, region_starts + ends]
        )
        return alignments[:, scores >= self._settings.required_points(lengths)]

    def _seed_hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word positions, passages) arrays pairing each seed occurrence with every passage that has the seed.

        Thousands of items generated from one template can share seeds, so hits are yielded in bounded batches.
        """
        starts = np.arange(len(words))
        hashes = words.hashes
        positions, seeds = [], []
        for ngram_size in _SEED_NGRAM_SIZES:
            hashes = extend_hashes(
                hashes, words.hashes.take(starts + ngram_size - 1, mode="clip")
            )
            matched, key_indices = self._prefixes.find(hashes)
            in_bounds = (
                starts[matched] + ngram_size
                <= words.bounds[words.owners[starts[matched]] + 1]
            )
            starts = starts[matched[in_bounds]]
            hashes = hashes[matched[in_bounds]]
            key_indices = key_indices[in_bounds]
            is_seed = self._holders.counts[key_indices] > 0
            positions.append(starts[is_seed])
            seeds.append(key_indices[is_seed])
        positions, seeds = _distinct_rows(
            np.concatenate(positions), np.concatenate(seeds)
        )
        splits = np.flatnonzero(
            run_start_mask(
                counts_to_offsets(self._holders.counts[seeds])[:-1] // _HITS_AT_ONCE
            )
        )[1:]
        for batch_positions, batch_seeds in zip(
            np.split(positions, splits), np.split(seeds, splits)
        ):
            hits, passages = self._holders.expand(batch_seeds)
            yield batch_positions[hits], passages


def _distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """Return the columns with their rows sorted lexicographically and deduplicated."""
    order = np.lexsort(columns[::-1])
    order = order[run_start_mask(*[column[order] for column in columns])]
    return [column[order] for column in columns]


def _to_padded_matrix(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pad_value: int
) -> np.ndarray:
    matrix = np.full((len(lengths), lengths.max()), pad_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values[
        concat_ranges(starts, lengths)
    ]
    return matrix
