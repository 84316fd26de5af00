"""Find matching pairs of sets within one tile of the Jaccard join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from loginrisk.llm.arrays import to_bytes_and_offsets

SPANNING_EDGES_SCHEMA = "node long, neighbour long"
PAIRS_SCHEMA = "left_id long, right_id long, jaccard double"


def build_bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Build a bitmap per set as a row of 64-bit words, with two to four bits per element of the largest set.

    Each element flips the bit selected by its hash, so shared elements cancel out when two rows are XORed.
    """
    num_bits = max(64, 2 << max(map(len, sets)).bit_length())
    parities = (
        np.bincount((elements % num_bits).astype(np.intp), minlength=num_bits) & 1
        for elements in sets
    )
    return np.stack([np.packbits(parity.astype(bool)) for parity in parities]).view(
        np.uint64
    )


def overlap_upper_bounds(
    signatures: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return upper bounds on intersection sizes. Each differing bit implies an element in only one of the two sets."""
    distances = np.bitwise_count(signatures[candidates] ^ signatures[probe]).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        (sizes[probe] + sizes[candidates] - distances) // 2,
        np.minimum(sizes[probe], sizes[candidates]),
    )


class Tile:
    """Compares ``on_left`` sets with ``on_right`` sets. In a single-block tile, every set is on both sides."""

    def __init__(self, rows: pa.Table, min_percent: int) -> None:
        ids = rows["doc_id"].to_numpy()
        is_root = rows["leads"].to_numpy()
        order = np.lexsort([ids, ~is_root])
        data, offsets = to_bytes_and_offsets(rows["set"].combine_chunks())
        self._ids, self._percent = ids[order], min_percent
        self._left = rows["on_left"].to_numpy()[order]
        self._right = rows["on_right"].to_numpy()[order]
        self._sets = [
            data[offsets[row] : offsets[row + 1]].view(np.uint64) for row in order
        ]
        self._sizes = np.diff(offsets)[order] // 8
        self._signatures = build_bitmap_signatures(self._sets)

    def pairs(self) -> pa.Table:
        """Return all pairs that meet the similarity threshold."""
        matches = []
        for i in range(len(self._ids) - 1):
            for j in self._candidates(i, self._partners(i)):
                overlap = self._overlap(i, j)
                if self._suffices(overlap, i, j):
                    union_size = self._sizes[i] + self._sizes[j] - overlap
                    matches.append(
                        {
                            "left_id": self._ids[i],
                            "right_id": self._ids[j],
                            "jaccard": overlap / union_size,
                        }
                    )
        schema = pa.schema(
            {"left_id": pa.int64(), "right_id": pa.int64(), "jaccard": pa.float64()}
        )
        return pa.Table.from_pylist(matches, schema)

    def spanning_links(self) -> pa.Table:
        """Return an edge from each non-root set to its root, the first set in its connected component."""
        indices = np.arange(len(self._ids))
        roots = indices.copy()
        for i in indices[:-1]:
            opposite_indices = self._partners(i)
            candidates = self._candidates(
                i, opposite_indices[roots[opposite_indices] != roots[i]]
            )
            for j in candidates:
                if roots[j] != roots[i] and self._suffices(self._overlap(i, j), i, j):
                    new_root, old_root = sorted((roots[i], roots[j]))
                    roots[roots == old_root] = new_root
        return pa.table(
            {
                "node": self._ids[roots != indices],
                "neighbour": self._ids[roots[roots != indices]],
            }
        )

    def _partners(self, probe: int) -> np.ndarray:
        opposite_mask = self._right if self._left[probe] else self._left
        return probe + 1 + np.flatnonzero(opposite_mask[probe + 1 :])

    def _candidates(self, probe: int, indices: np.ndarray) -> np.ndarray:
        return indices[
            self._suffices(
                overlap_upper_bounds(self._signatures, self._sizes, probe, indices),
                probe,
                indices,
            )
        ]

    def _suffices(
        self, overlap: int | np.ndarray, probe: int, candidates: int | np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            self._sizes[probe] + self._sizes[candidates] - overlap
        )

    def _overlap(self, probe: int, candidate: int) -> int:
        left = self._sets[probe]
        right = self._sets[candidate]
        return np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
