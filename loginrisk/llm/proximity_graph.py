"""A proximity graph over the points of one shard, built with robust pruning (Vamana; Subramanya et al., "DiskANN", 2019).

Edges are chosen by *cosine similarity*, while search ranks by inner product. On vectors with varying norms this gives
much higher recall than the usual reduction of inner products to distances. Search and pruning are both vectorised
over a batch of points, so that every step is one NumPy operation.
"""

from __future__ import annotations

import numpy as np

from loginrisk.llm.arrays import run_start_mask, concat_ranges, find_runs

_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 8
_CHUNK_BYTES = 1 << 17
_RANDOM_ENTRY_POINTS = 32
# The highest-norm vectors are likely results for any query, so one node in this many is also an entry point.
_NODES_PER_HIGH_NORM_ENTRY = 16
# A beam slot is packed into one integer: the inner product's float32 bits, the node id, and a low "expanded" bit.
_NODE_MASK = np.uint64(0xFFFFFFFF)
# An empty slot sorts last and counts as expanded.
_EMPTY_SLOT = np.uint64(2**64 - 1)


class ProximityGraph:
    """Directed ``edges`` between non-zero ``points``, padded with ``len(points)``. Searches start at ``entries``."""

    def __init__(
        self, points: np.ndarray, edges: np.ndarray, entries: np.ndarray
    ) -> None:
        self.none = len(points)
        self.edges, self.entries = edges, entries
        self._points = np.vstack(
            [points / np.abs(points).max(), np.zeros(points.shape[1])]
        ).astype(np.float32)

    @classmethod
    def build(
        cls, points: np.ndarray, max_degree: int, beam_width: int, alpha: float
    ) -> ProximityGraph:
        """Insert points in growing batches: search for candidate neighbours, prune them, and add reverse edges."""
        num_points = len(points)
        order = np.random.default_rng(0).permutation(num_points)
        graph = cls(
            l2_normalise(points),
            np.full((num_points, max_degree), num_points, np.int32),
            order[:1],
        )
        inserted = 1
        while inserted < num_points:
            batch = order[inserted : inserted + min(inserted // 4 + 1, _BATCH_SIZE)]
            entries = np.broadcast_to(graph.entries, (len(batch), len(graph.entries)))
            candidates = np.hstack([graph.search(points[batch], beam_width), entries])
            # Reserve a quarter of each adjacency list for reverse edges, so most nodes need no re-pruning per batch.
            graph._link(batch, candidates, max_degree - max_degree // 4, alpha)
            graph._link_back(batch, alpha)
            inserted += len(batch)
            graph.entries = order[: min(inserted, _RANDOM_ENTRY_POINTS)]
        high_norm_nodes = np.argsort(-np.linalg.norm(points, axis=1), kind="stable")[
            : num_points // _NODES_PER_HIGH_NORM_ENTRY
        ]
        graph = cls(points, graph.edges, np.union1d(graph.entries, high_norm_nodes))
        graph._reach_everything()
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes per query found by greedy beam search, by descending inner product.

        A node is scored at most once per query, and a beam is re-sorted only when a new node outranks its last slot.
        """
        queries = l2_normalise(queries).astype(np.float32)
        visited = np.zeros((len(queries), self.none + 1), bool)
        visited[:, self.none] = visited[:, self.entries] = True
        entry_keys = _encode_sort_keys(
            queries @ self._points[self.entries].T, self.entries
        )
        beams = np.sort(
            np.hstack([entry_keys, np.full((len(queries), beam_width), _EMPTY_SLOT)]),
            axis=1,
        )[:, :beam_width].copy()
        while True:
            rows, columns = np.nonzero((beams & 1) == 0)
            if not len(rows):
                return np.minimum(_decode_node_ids(beams), self.none)
            run_starts, counts = find_runs(rows)
            to_expand = concat_ranges(
                run_starts, np.minimum(counts, _EXPANSIONS_PER_STEP)
            )
            rows = rows[to_expand]
            columns = columns[to_expand]
            beams[rows, columns] |= 1
            rows, nodes = self._visit_neighbours(
                visited, rows, _decode_node_ids(beams[rows, columns])
            )
            candidate_keys = _encode_sort_keys(
                self._products(queries, rows, nodes), nodes
            )
            is_better = candidate_keys < beams[rows, -1]
            updated_rows, new_keys = _group_values_by_key(
                rows[is_better], candidate_keys[is_better], _EMPTY_SLOT
            )
            beams[updated_rows] = np.sort(
                np.hstack([beams[updated_rows], new_keys]), axis=1
            )[:, :beam_width]

    def _visit_neighbours(
        self, visited: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mark each node's neighbours in its row of ``visited``, and return the new (row, node) pairs, sorted."""
        flat_indices = (
            rows[:, None] * visited.shape[1] + self.edges.take(nodes, axis=0)
        ).ravel()
        flat_indices = np.sort(flat_indices[~visited.take(flat_indices)])
        visited.put(flat_indices, True)
        return np.divmod(flat_indices[run_start_mask(flat_indices)], visited.shape[1])

    def _products(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product of each node with its row of ``queries``, in chunks that fit the CPU cache."""
        products = np.empty(len(nodes), np.float32)
        chunk_size = _CHUNK_BYTES // self._points[0].nbytes + 1
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            products[chunk] = np.vecdot(
                queries.take(rows[chunk], axis=0),
                self._points.take(nodes[chunk], axis=0),
            )
        return products

    def _link(
        self, nodes: np.ndarray, candidates: np.ndarray, max_edges: int, alpha: float
    ) -> None:
        """Set out-edges by robust pruning, dropping candidates much closer to a selected neighbour than to the node.

        Candidates are scanned nearest first. The strict pass runs first, so long-range edges between distant regions
        are selected before the pass relaxed by ``alpha`` fills the remaining slots with short-range ones.
        """
        candidates = np.sort(candidates, axis=1)
        invalid = (candidates == self.none) | (candidates == nodes[:, None])
        invalid[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
        # All points have the same norm during construction, so this gives half the squared distance.
        squared_norm = np.square(self._points[0]).sum()
        distances = np.full(candidates.shape, np.inf, np.float32)
        distances[~invalid] = squared_norm - self._products(
            self._points, nodes[np.nonzero(~invalid)[0]], candidates[~invalid]
        )
        order = np.argsort(distances, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, 1)
        distances = np.take_along_axis(distances, order, 1)

        points = self._points.take(candidates, axis=0)
        pairwise_distances = squared_norm - np.matmul(points, points.transpose(0, 2, 1))
        selected = np.zeros(candidates.shape, bool)
        degrees = np.zeros(len(nodes), np.int32)
        for factor in (1.0, alpha**2):
            eligible = np.isfinite(distances) & ~selected
            for column in range(candidates.shape[1]):
                newly_selected = eligible[:, column] & (degrees < max_edges)
                selected[:, column] |= newly_selected
                degrees += newly_selected
                rows = np.flatnonzero(selected[:, column] & (degrees < max_edges))
                farther = slice(column + 1, None)
                eligible[rows, farther] &= (
                    factor * pairwise_distances[rows, column, farther]
                    > distances[rows, farther]
                )
        self.edges[nodes] = self.none
        self.edges[
            np.repeat(nodes, degrees), concat_ranges(np.zeros_like(degrees), degrees)
        ] = candidates[selected]

    def _link_back(self, batch: np.ndarray, alpha: float) -> None:
        max_degree = self.edges.shape[1]
        rows, columns = np.nonzero(self.edges[batch] != self.none)
        targets = self.edges[batch][rows, columns]
        order = np.argsort(targets, kind="stable")
        unique_targets, sources = _group_values_by_key(
            targets[order], batch[rows[order]].astype(np.int32), self.none
        )
        merged = np.sort(np.hstack([self.edges[unique_targets], sources]), axis=1)
        self.edges[unique_targets] = merged[:, :max_degree]
        degrees = (merged != self.none).sum(axis=1)
        to_prune = np.flatnonzero(degrees > max_degree)
        to_prune = to_prune[np.argsort(degrees[to_prune], kind="stable")]
        for start in range(0, len(to_prune), _BATCH_SIZE):
            chunk = to_prune[start : start + _BATCH_SIZE]
            self._link(
                unique_targets[chunk],
                merged[chunk, : degrees[chunk].max()],
                max_degree - max_degree // 4,
                alpha,
            )

    def _reach_everything(self) -> None:
        """Add entry points until every node is reachable from at least one."""
        visited = np.zeros(self.none + 1, bool)
        visited[self.none] = True
        frontier = self.entries
        while True:
            visited[frontier] = True
            if visited.all():
                return
            neighbours = self.edges[frontier].ravel()
            frontier = np.unique(neighbours[~visited[neighbours]])
            if not len(frontier):
                frontier = np.flatnonzero(~visited)[:1]
                self.entries = np.append(self.entries, frontier)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm; zero vectors stay zero."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(np.float64).tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _group_values_by_key(
    keys: np.ndarray, values: np.ndarray, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and a row of ``values`` for each, padded to equal length. ``keys`` must be sorted."""
    run_starts, counts = find_runs(keys)
    matrix = np.full((len(run_starts), counts.max(initial=0)), fill_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < counts[:, None]] = values
    return keys[run_starts], matrix


def _encode_sort_keys(products: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack inner products and node ids into integer keys that sort by descending inner product."""
    bits = products.view(np.uint32)
    descending_bits = np.where(bits >> 31, bits, bits ^ 0x7FFFFFFF).astype(np.uint64)
    return descending_bits << 32 | nodes.astype(np.uint64) << 1


def _decode_node_ids(sort_keys: np.ndarray) -> np.ndarray:
    return ((sort_keys & _NODE_MASK) >> 1).astype(np.intp)
