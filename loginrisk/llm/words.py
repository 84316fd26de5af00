"""Vectorised tokenisation and word hashing on the UTF-8 bytes of a text batch, with no Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loginrisk.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    extend_hashes,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 40


def white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


class Words:
    """The words in a batch of texts, indexed consecutively. Null texts contain no words.

    ``is_delimiter`` flags the bytes between words and must match the line feed. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` spans words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(
        self,
        texts: pa.Array,
        is_delimiter: Callable[[np.ndarray], np.ndarray] = white_space,
    ) -> None:
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        self.data, self.text_offsets = to_bytes_and_offsets(terminated)
        self._gaps = is_delimiter(self.data)
        edges = np.flatnonzero(np.diff(self._gaps, prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = (np.searchsorted(edges, self.text_offsets) + 1) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks. Long words fall back to xxHash."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks_by_offset = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_blocks = (
            blocks_by_offset[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(extend_hashes(lengths.view(np.uint64), first_blocks))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_blocks = (
                blocks_by_offset[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_blocks)
            pending = pending[remaining > 8]
        view = memoryview(padded)
        spans = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` consecutive words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def single_spaced(self) -> pa.LargeBinaryArray:
        """Return each word with a single trailing space."""
        keep_mask = ~self._gaps
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = 0x20
        return to_binary_array(data, offsets)

    def as_spaced(self) -> pa.LargeBinaryArray:
        """Return each word with its original trailing delimiters."""
        return to_binary_array(self.data, np.append(self.starts, len(self.data)))

    def phrases(
        self, start_indices: np.ndarray, counts: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Return the single-spaced phrases of ``counts`` words beginning at each of ``start_indices``."""
        return concat_groups(
            self.single_spaced().take(concat_ranges(start_indices, counts)), counts
        )


def concat_groups(values: pa.Array, group_sizes: np.ndarray) -> pa.LargeBinaryArray:
    """Concatenate consecutive values into one value per entry in ``group_sizes``."""
    data, offsets = to_bytes_and_offsets(values)
    return to_binary_array(data, offsets[counts_to_offsets(group_sizes)])
