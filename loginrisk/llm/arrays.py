"""Small vectorised building blocks for the code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The polynomial hashes of sequences after one more element."""
    return hashes * _GOLDEN_RATIO + following


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` elements from each position that has so many left."""
    count = max(len(hashes) - length + 1, 0)
    grams = hashes[:count].copy()
    for step in range(1, length):
        grams *= _GOLDEN_RATIO
        grams += hashes[step : step + count]
    return mix64(grams)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by their total."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(firsts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first row, and wherever some column differs from the row before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    firsts = np.flatnonzero(run_start_mask(*columns))
    return firsts, np.diff(firsts, append=len(columns[0]))


def min_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, the least of the int64 ``values`` in its group. Groups are small non-negative integers."""
    least = np.full(int(groups.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, groups, values)
    return least[groups]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The stretches of ``data`` between byte ``offsets``, without a copy of the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``binary_array``, for any string or binary array; nulls are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


class HashIndex:
    """Sorted, distinct hashes, behind a table of their low bits that turns most misses away without a search."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._mask = (1 << (8 * len(keys) + 1024).bit_length()) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[self._cells(keys)] = True

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & self._mask).astype(np.intp)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of those ``hashes`` that are keys, and their places among the keys."""
        likely = np.flatnonzero(self._occupied[self._cells(hashes)])
        places = np.minimum(
            np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1
        )
        found = self.keys[places] == hashes[likely]
        return likely[found], places[found]
