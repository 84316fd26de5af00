"""Language-independent text metrics and hashed features for the quality scorer."""

from __future__ import annotations

import string
import unicodedata
from dataclasses import dataclass, fields
from functools import lru_cache

import numpy as np
import pyarrow as pa

from loginrisk.llm.arrays import run_start_mask, gram_hashes, mix64, find_runs
from loginrisk.llm.words import Words

FEATURE_COUNT = 1 << 16

# Character classes. Caseless letters count as lowercase so that their scripts are not penalised.
_LOWER, _UPPER, _DIGIT, _STOP, _EXCLAMATION, _PUNCTUATION, _SPACE, _SYMBOL = range(8)
# Added to the class of a UTF-8 continuation byte.
_CONTINUATION_FLAG = 8
_ASCII_CLASS_MEMBERS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".?",
    "!",
    ",;:'\"()-/",
    string.whitespace,
)
_CLASS_BY_BYTE = bytes(
    [
        next(
            (
                n
                for n, members in enumerate(_ASCII_CLASS_MEMBERS)
                if chr(byte) in members
            ),
            _SYMBOL,
        )
        for byte in range(128)
    ]
    + [_SYMBOL + _CONTINUATION_FLAG] * 128
)
# Non-ASCII lookups: by Unicode category (or its first letter), and by Unicode name suffix for sentence terminators.
_CLASS_BY_CATEGORY = {
    "Lu": _UPPER,
    "L": _LOWER,
    "M": _LOWER,
    "Cf": _LOWER,
    "N": _DIGIT,
    "P": _PUNCTUATION,
    "Z": _SPACE,
}
_CLASS_BY_PUNCTUATION_NAME = {
    "FULL STOP": _STOP,
    "DANDA": _STOP,
    "QUESTION MARK": _STOP,
    "EXCLAMATION MARK": _EXCLAMATION,
}

# Smoothing terms added to ratio denominators so that very short texts do not produce extreme values.
_BENEFIT_WORDS, _BENEFIT_CHARACTERS = 8, 40
_BIN_EDGES = np.array([0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.85])


@dataclass(frozen=True)
class TextMetrics:
    """One array per metric, holding a ratio in [0, 1] for each text. Ordinary prose scores low on all metrics."""

    symbols: np.ndarray
    punctuation: np.ndarray
    digits: np.ndarray
    capitals: np.ndarray
    exclamations: np.ndarray
    non_words: np.ndarray
    commonest_word: np.ndarray
    missing_vocabulary: np.ndarray
    stutter: np.ndarray
    repeated_phrases: np.ndarray
    repeated_lines: np.ndarray
    run_on: np.ndarray


@lru_cache(1 << 16)
def _classify_non_ascii(encoded: int) -> int:
    """Classify a character from its UTF-8 bytes packed as a little-endian integer. Invalid UTF-8 counts as a symbol."""
    character = encoded.to_bytes(4, "little").decode(errors="replace")[0]
    category = unicodedata.category(character)
    name = unicodedata.name(character, "")
    if category == "Po" and not name.startswith("INVERTED"):
        return next(
            (
                char_class
                for suffix, char_class in _CLASS_BY_PUNCTUATION_NAME.items()
                if name.endswith(suffix)
            ),
            _PUNCTUATION,
        )
    return _CLASS_BY_CATEGORY.get(
        category, _CLASS_BY_CATEGORY.get(category[0], _SYMBOL)
    )


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Return a character class for each byte of UTF-8 text.

    A multi-byte character has its class on the first byte, and its class plus ``_CONTINUATION_FLAG`` on the last.
    """
    classes = np.frombuffer(bytearray(data).translate(_CLASS_BY_BYTE), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lengths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    char_bytes = data.take(lead_offsets[:, None] + np.arange(4), mode="clip") * (
        np.arange(4) < lengths[:, None]
    )
    unique_chars, inverse = np.unique(
        char_bytes.ravel().view("<u4"), return_inverse=True
    )
    char_classes = np.array(
        [_classify_non_ascii(character) for character in unique_chars.tolist()],
        np.uint8,
    )[inverse]
    last_offsets = lead_offsets + lengths - 1
    is_complete = data.take(last_offsets, mode="clip") >> 6 == 0b10
    classes[lead_offsets], classes[last_offsets[is_complete]] = (
        char_classes,
        char_classes[is_complete] + _CONTINUATION_FLAG,
    )
    return classes


def _distinct_and_max_counts(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash count and the highest hash frequency for each text."""
    keys = np.sort(text_indices.astype(np.uint64) << 44 | hashes >> 20)
    run_starts, counts = find_runs(keys)
    run_text_indices = (keys[run_starts] >> 44).astype(np.intp)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, counts)
    return np.bincount(run_text_indices, minlength=num_texts), max_counts


class AnalysedTexts:
    """Splits a chunk of texts into ``words`` and computes their metrics as ``measures``."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words(texts)
        byte_classes = _classify_characters(words.data)
        self._opening, self._closing = (
            byte_classes[idx] % _CONTINUATION_FLAG
            for idx in (words.starts, words.ends - 1)
        )
        num_texts = len(texts)
        offsets = words.text_offsets.tolist()
        histograms = [
            np.bincount(byte_classes[start:end], minlength=2 * _CONTINUATION_FLAG)
            for start, end in zip(offsets, offsets[1:])
        ]
        class_counts = np.array(histograms)[:, :_CONTINUATION_FLAG]
        non_space_counts = class_counts.sum(axis=1) - class_counts[:, _SPACE]
        letter_counts = class_counts[:, _LOWER] + class_counts[:, _UPPER]

        def count_words_where(condition: np.ndarray) -> np.ndarray:
            return np.bincount(words.owners[condition], minlength=num_texts)

        vocab_sizes, top_word_counts = _distinct_and_max_counts(
            words.owners, words.hashes, num_texts
        )
        trigram_starts = words.window_starts(3)
        distinct_trigrams, _ = _distinct_and_max_counts(
            words.owners[trigram_starts],
            gram_hashes(words.hashes, 3)[trigram_starts],
            num_texts,
        )
        lines = Words(texts, lambda data: data == 0x0A)
        distinct_lines, _ = _distinct_and_max_counts(
            lines.owners, lines.hashes, num_texts
        )
        words_per_sentence = words.counts / (
            class_counts[:, _STOP] + class_counts[:, _EXCLAMATION] + 1
        )
        smoothed_word_counts = words.counts + _BENEFIT_WORDS
        # Heaps' law: vocabulary size grows as a power of text length, roughly the square root for book-length prose.
        expected_vocab_sizes = np.minimum(
            words.counts**0.85, 30 * np.sqrt(words.counts)
        )
        self.measures = TextMetrics(
            symbols=class_counts[:, _SYMBOL] / (non_space_counts + _BENEFIT_CHARACTERS),
            punctuation=(non_space_counts - letter_counts - class_counts[:, _DIGIT])
            / (non_space_counts + _BENEFIT_CHARACTERS),
            digits=class_counts[:, _DIGIT] / (non_space_counts + _BENEFIT_CHARACTERS),
            capitals=class_counts[:, _UPPER] / (letter_counts + _BENEFIT_CHARACTERS),
            exclamations=count_words_where(self._closing == _EXCLAMATION)
            / smoothed_word_counts,
            non_words=count_words_where(
                (self._opening == _SYMBOL) | (self._closing == _SYMBOL)
            )
            / smoothed_word_counts,
            commonest_word=np.maximum(top_word_counts - 1, 0) / smoothed_word_counts,
            missing_vocabulary=np.maximum(
                1 - (vocab_sizes + 1) / (expected_vocab_sizes + 1), 0
            ),
            stutter=count_words_where(~run_start_mask(words.hashes, words.owners))
            / smoothed_word_counts,
            repeated_phrases=(np.maximum(words.counts - 2, 0) - distinct_trigrams)
            / smoothed_word_counts,
            repeated_lines=(lines.counts - distinct_lines) / (lines.counts + 1),
            run_on=words_per_sentence / (words_per_sentence + 100),
        )

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse feature matrix in COO format (text, feature, value). Duplicate entries are additive.

        The features are relative frequencies of words and word shapes, plus an indicator for each bin edge that a
        metric reaches.
        """
        words = self.words
        shapes = (
            np.minimum(words.ends - words.starts, 12) * 8 + self._opening
        ) * 8 + self._closing
        word_weights = 1 / words.counts[words.owners]
        metric_values = np.column_stack(
            [getattr(self.measures, field.name) for field in fields(TextMetrics)]
        )
        text_indices, bin_indices = np.nonzero(
            (metric_values[:, :, None] >= _BIN_EDGES).reshape(len(metric_values), -1)
        )
        hashes = np.concatenate([words.hashes, mix64(shapes), mix64(~bin_indices)])
        return (
            np.concatenate([words.owners, words.owners, text_indices]),
            (hashes & FEATURE_COUNT - 1).astype(np.intp),
            np.concatenate([word_weights, word_weights, np.ones(len(text_indices))]),
        )
