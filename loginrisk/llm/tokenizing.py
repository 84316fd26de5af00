"""Encode chunks of text as token ids using a ``tokenizers`` vocabulary."""

from __future__ import annotations

import itertools
import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loginrisk.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    counts_to_offsets,
)

_REMEMBERED_BYTES = 16 << 20
_PIECES_PER_CALL = 256


class Encoder:
    """Encodes text with the tokenizer in the JSON ``definition``, without adding special tokens or truncating.

    A byte-level BPE tokenizer never merges a space with a preceding non-whitespace character. For these tokenizers,
    texts are split before such spaces and each distinct piece is encoded once, which is several times faster. Encoded
    pieces are reused across chunks through a bounded cache. Other tokenizers encode each text without splitting.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._by_pieces = _can_split_before_spaces(json.loads(definition))
        self.vocabulary_size = (
            max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to single-threaded tokenization because Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens have one character per byte."""
        sizes = np.zeros(self.vocabulary_size, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            sizes[token_id] = len(token)
        return sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts produce no tokens."""
        if not self._by_pieces:
            return self._encode_whole(texts.fill_null(""))
        data, text_offsets = to_bytes_and_offsets(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)

        dict_encoded = pa.concat_arrays(
            [self._pieces, to_binary_array(data, split_offsets)]
        ).dictionary_encode()
        num_cached = len(self._pieces)
        ids_by_piece = pa.concat_arrays(
            [self._ids, self._encode_pieces(dict_encoded.dictionary.slice(num_cached))]
        )
        ids = ids_by_piece.take(dict_encoded.indices.slice(num_cached))

        # Cache the earliest pieces, since they tend to be the most frequent.
        cumulative_bytes = to_bytes_and_offsets(dict_encoded.dictionary)[1][
            1:
        ] + 8 * np.arange(len(dict_encoded.dictionary))
        num_to_cache = int(np.searchsorted(cumulative_bytes, _REMEMBERED_BYTES))
        self._pieces, self._ids = dict_encoded.dictionary.slice(
            0, num_to_cache
        ), ids_by_piece.slice(0, num_to_cache)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)]
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        counts = np.fromiter(map(len, encodings), np.int64, len(encodings))
        ids = itertools.chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(ids, np.uint32, counts.sum()), counts

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Concatenate adjacent pieces where safe, encode them, and split the ids back into pieces by byte offset."""
        data, offsets = to_bytes_and_offsets(pieces)
        is_text_boundary = ~_safe_split_mask(data)[offsets]
        is_text_boundary[::_PIECES_PER_CALL] = is_text_boundary[-1] = True
        texts = to_binary_array(data, offsets[is_text_boundary]).cast(pa.large_string())
        # The tokenizer's Encoding objects are large, so encode in small batches to limit memory use.
        id_batches = [
            self._encode_whole(texts.slice(start, 64))[0]
            for start in range(0, len(texts) + 1, 64)
        ]
        ids = np.concatenate(id_batches)
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )


def _can_split_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_are_safe = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in definition.get("added_tokens", [])
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and added_tokens_are_safe
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets ``[0, len(data)]`` marking spaces that follow a known non-whitespace character.

    In UTF-8, all non-ASCII whitespace has the lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    """
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    split_mask[2:-1] &= data[:-2] != 0xC2
    split_mask[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    return split_mask
