"""Length-limited canonical Huffman coding with independently decodable blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from loginrisk.llm.arrays import run_start_mask, counts_to_offsets

# Codes are read from a byte-aligned 32-bit window, which may start up to 7 bits before the code.
MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most ``max_bits``; unused symbols get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot be coded in up to {max_bits} bits (at most {MAX_CODE_BITS})"
        )
    symbols_by_count = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights = items = counts[symbols_by_count].astype(np.int64)
    leaf_masks = [np.ones(len(used_symbols), bool)]
    for _ in range(max_bits - 1):
        merged = np.concatenate([weights, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        leaf_masks.append(order < len(used_symbols))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for leaf_mask in reversed(leaf_masks):
        num_leaves = int(leaf_mask[:num_selected].sum())
        lengths[symbols_by_count[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from per-symbol code lengths. Codes are ordered by length, then by symbol.

    Bits are written most significant first. A *checkpoint* is the bit offset of every ``block_symbols``-th symbol.
    """

    def __init__(self, lengths: np.ndarray, block_symbols: int) -> None:
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_symbols = block_symbols
        self._width = int(self.lengths.max(initial=1))
        used_symbols = np.flatnonzero(self.lengths)
        self._symbols = used_symbols[
            np.argsort(self.lengths[used_symbols], kind="stable")
        ].astype(np.uint32)
        self._shares = 1 << self._width - self.lengths[self._symbols].astype(np.int64)
        self._left_aligned = np.zeros(len(self.lengths), np.uint64)
        self._left_aligned[self._symbols] = (
            counts_to_offsets(self._shares)[:-1].astype(np.uint64) << 64 - self._width
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding lookup table that maps the next ``_width`` bits to ``symbol << 5 | code_length``."""
        entries = np.repeat(
            self._symbols << 5 | self.lengths[self._symbols], self._shares
        )
        return np.resize(entries, 1 << self._width)

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of symbols and return the bitstream and its checkpoints."""
        lengths = self.lengths.take(symbols)
        if not lengths.all():
            raise ValueError("a symbol has no code")
        offsets = counts_to_offsets(lengths)
        starts = offsets[:-1].view(np.uint64)
        # Shift each code into a 64-bit window starting at its 32-bit word; the lower half overflows into the next word.
        shifted_codes = self._left_aligned.take(symbols) >> (starts & 31)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(run_start_mask(starts >> 5))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            offsets[: -1 : self.block_symbols].copy(),
        )

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode the blocks at ``checkpoints`` in lockstep and return the first ``count`` symbols."""
        padded = bitstream + bytes(self.block_symbols * self._width // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        table = self._table
        bit_offsets = np.array(checkpoints, np.int64)
        entries = np.empty(
            (min(self.block_symbols, count), len(bit_offsets)), np.uint32
        )
        for row in entries:
            lookahead = windows.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            row[:] = table.take(lookahead >> 32 - self._width)
            bit_offsets += row & 31
        return entries.T.ravel()[:count] >> 5
