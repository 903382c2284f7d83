"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Queries are processed in batches so that the search can be vectorized with NumPy.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from nightledger.functions.arrays import run_start_mask

NO_NODE = -1

# Each beam entry is packed into one integer that sorts by distance: distance bits, node id, and a 1-bit expanded flag.
_EMPTY_ENTRY = np.uint64(2**64 - 1)
_EXPANSION_BATCH_SIZE = 4
_MAX_VALUES_PER_BATCH = 1 << 14


def layer_sizes(n_nodes: int, degree: int) -> list[int]:
    """Return the number of nodes in each layer, from the bottom up."""
    sizes = [n_nodes]
    while sizes[-1] > degree:
        sizes.append(sizes[-1] // degree)
    return sizes


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index over randomly ordered vectors. A layer of size n holds the adjacency lists of the first n nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build the graph by inserting nodes in order, in batches that are small relative to the current graph."""
        sizes = layer_sizes(len(vectors), degree)
        graph = cls(
            vectors.astype(np.float32),
            [np.full((size, degree), NO_NODE, np.int32) for size in sizes],
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            end = min(
                n_inserted + 1 + n_inserted // 4,
                *(size for size in sizes if size > n_inserted)
            )
            graph._insert(np.arange(n_inserted, end), beam)
            n_inserted = end
        return graph

    def search(
        self, queries: np.ndarray, beam: int, level: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found per query, padded with ``NO_NODE``, and their cosine distances."""
        entries = np.empty((len(queries), beam), np.uint64)
        for batch in self._parts(len(queries)):
            batch_queries = queries[batch].astype(np.float32)
            entry_points = np.zeros(len(batch_queries), np.int32)
            for layer in self.layers[:level:-1]:
                entry_points = _decode_node_ids(
                    self._explore(layer, batch_queries, entry_points, 1)
                )[:, 0]
            entries[batch] = self._explore(
                self.layers[level], batch_queries, entry_points, beam
            )
        distances = (entries >> 32).astype(np.uint32).view(np.float32)
        return _decode_node_ids(entries), np.where(
            entries == _EMPTY_ENTRY, np.inf, distances
        )

    def _parts(self, n_items: int) -> list[slice]:
        batch_size = max(_MAX_VALUES_PER_BATCH // max(self.vectors.shape[1], 64), 16)
        return [
            slice(start, start + batch_size) for start in range(0, n_items, batch_size)
        ]

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0], 0
        )

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distance_bits = (
            self._distances(queries, nodes).view(np.uint32).astype(np.uint64)
        )
        return np.where(
            nodes == NO_NODE,
            _EMPTY_ENTRY,
            distance_bits << 32 | nodes.astype(np.uint64) << 1,
        )

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run best-first search in one layer until all entries in every beam have been expanded."""
        beams = np.full((len(queries), beam), _EMPTY_ENTRY)
        beams[:, :1] = self._entries(queries, entry_points[:, None])
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, NO_NODE] = True
        while len(active):
            active_beams = beams[active]
            rows = np.arange(len(active))
            candidates = []
            for _ in range(min(_EXPANSION_BATCH_SIZE, beam)):
                nearest_unexpanded = (active_beams & 1).argmin(axis=1)
                active_beams[rows, nearest_unexpanded] |= 1
                neighbours = layer[
                    _decode_node_ids(active_beams[rows, nearest_unexpanded])
                ]
                candidates.append(
                    np.where(visited[active[:, None], neighbours], NO_NODE, neighbours)
                )
                visited[active[:, None], neighbours] = True
            active_beams = np.sort(
                np.hstack(
                    [
                        active_beams,
                        self._entries(queries[active], np.hstack(candidates)),
                    ]
                )
            )[:, :beam]
            beams[active] = active_beams
            active = active[~(active_beams & 1).all(axis=1)]
        return beams

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        for level, layer in enumerate(self.layers):
            if nodes[0] < len(layer):
                layer[nodes] = self._diverse(
                    nodes,
                    self.search(self.vectors[nodes], beam, level)[0],
                    layer.shape[1],
                )
                self._link_back(layer, nodes)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes as candidates, best-ranked first, and rerun neighbour selection."""
        degree = layer.shape[1]
        ranks, rows = np.nonzero(layer[nodes].T != NO_NODE)
        order = np.argsort(layer[nodes[rows], ranks], kind="stable")
        sources = nodes[rows[order]]
        targets = layer[nodes[rows], ranks][order]
        is_first = run_start_mask(targets)
        target_row = np.cumsum(is_first) - 1
        slot = np.arange(len(targets)) - np.flatnonzero(is_first)[target_row]
        candidates = np.full((is_first.sum(), degree // 2), NO_NODE, np.int32)
        in_bounds = slot < candidates.shape[1]
        candidates[target_row[in_bounds], slot[in_bounds]] = sources[in_bounds]
        targets = targets[is_first]
        layer[targets] = self._diverse(
            targets, np.hstack([layer[targets], candidates]), degree
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning any candidate closer to a selected neighbour than to the node.

        This preserves edges out of dense clusters of near duplicates. Pruned candidates fill any remaining slots.
        """
        neighbours = np.full((len(nodes), degree), NO_NODE, np.int32)
        for batch in self._parts(len(nodes)):
            node_vectors = self.vectors[nodes[batch]]
            sorted_candidates = _decode_node_ids(
                np.sort(self._entries(node_vectors, candidates[batch]))
            )
            candidate_vectors = self.vectors.take(sorted_candidates, axis=0)
            dominates = (
                1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
                <= self._distances(node_vectors, sorted_candidates)[:, None, :]
            )
            is_selected = sorted_candidates != NO_NODE
            for rank in range(sorted_candidates.shape[1] - 1):
                is_selected[:, rank + 1 :] &= ~(
                    is_selected[:, rank, None] & dominates[:, rank, rank + 1 :]
                )
            top_indices = np.argsort(~is_selected, axis=1, kind="stable")[:, :degree]
            neighbours[batch, : top_indices.shape[1]] = np.take_along_axis(
                sorted_candidates, top_indices, axis=1
            )
        return neighbours


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
