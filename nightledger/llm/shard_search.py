"""Near-duplicate search between two HNSW-indexed shards of embeddings."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from nightledger.llm.hnsw import NO_NODE, HnswGraph, layer_sizes

Pairs = tuple[np.ndarray, np.ndarray]

# The graphs use float32, so candidates that miss the threshold by at most this margin are also verified.
_FLOAT32_TOLERANCE = 1e-4
# A query with more links than this in one shard is in a dense cluster, where beam search may miss neighbours.
DENSE_CLUSTER_LINKS = 7
_QUERY_BATCH_SIZE = 2048
_FLOOD_FILL_BATCH_SIZE = 128
_MAX_MATRIX_CELLS = 1 << 21


def l2_normalize(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Scale embeddings to unit length as float64. They must be finite, non-zero and of equal dimension."""
    vectors = (
        embeddings.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class RecallAudit(NamedTuple):
    """Final beam width and measured recall of an audit. ``recall`` is None if no probe had a link."""

    beam: int
    recall: float | None


@dataclass(frozen=True)
class Shard:
    """A shard's vectors, their HNSW graph and the minimum cosine similarity for two vectors to be linked."""

    vectors: np.ndarray
    graph: HnswGraph
    threshold: float

    @classmethod
    def read(cls, index: pa.Table, threshold: float) -> Self:
        """Rebuild a shard from its index rows, which must be sorted by node."""
        neighbours = index["neighbours"].combine_chunks()
        adjacency = neighbours.flatten()
        adjacency = adjacency.flatten().to_numpy().reshape(len(adjacency), -1)
        node_offsets = neighbours.offsets.to_numpy() - neighbours.offsets[0].as_py()
        sizes = layer_sizes(len(index), adjacency.shape[1])
        layers = [
            adjacency[node_offsets[:size] + level] for level, size in enumerate(sizes)
        ]
        vectors = l2_normalize(index["embedding"])
        return cls(vectors, HnswGraph(vectors.astype(np.float32), layers), threshold)

    def scan(self, queries: np.ndarray) -> Iterator[Pairs]:
        """Yield all (query, node) links by brute force, in bounded batches. Only used for recall audits."""
        batch_size = max(_MAX_MATRIX_CELLS // len(self.vectors), 1)
        for start in range(0, len(queries), batch_size):
            rows, nodes = np.nonzero(
                queries[start : start + batch_size] @ self.vectors.T >= self.threshold
            )
            yield rows + start, nodes

    def search(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a beam search and return the query and node indices of the verified links, plus a seed per query.

        The seed is a node in the query's dense cluster, or ``NO_NODE`` if it is not in one. Links of queries with a
        seed are omitted here and found by :meth:`flood`.
        """
        links = [np.empty((2, 0), np.int64)]
        seeds = np.full(len(queries), NO_NODE)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            nodes, distances = self.graph.search(queries[batch], beam)
            is_near = distances <= 1 - self.threshold + _FLOAT32_TOLERANCE
            is_dense = is_near[:, min(DENSE_CLUSTER_LINKS, beam - 1)]
            seeds[batch] = np.where(
                is_dense,
                nodes.min(axis=1, where=is_near, initial=len(self.vectors)),
                NO_NODE,
            )
            rows, cols = np.nonzero(is_near & ~is_dense[:, None])
            pairs = np.stack([rows + start, nodes[rows, cols]])
            links.append(
                pairs[
                    :,
                    np.einsum("ij,ij->i", queries[pairs[0]], self.vectors[pairs[1]])
                    >= self.threshold,
                ]
            )
        return *np.hstack(links), seeds

    def flood(self, queries: np.ndarray, seeds: np.ndarray) -> Iterator[Pairs]:
        """Yield the links of queries that have a seed, flood-filling until the frontier leaves the dense cluster.

        Edges are followed in both directions from every node within twice the maximum link distance. Queries are
        batched by seed and share a traversal, so one matrix product verifies a visited node against all of them.
        """
        edges = self.graph.layers[0]
        dense_rows = np.flatnonzero(seeds != NO_NODE)
        dense_rows = dense_rows[np.argsort(seeds[dense_rows])]
        for start in range(0, len(dense_rows), _FLOOD_FILL_BATCH_SIZE):
            query_rows = dense_rows[start : start + _FLOOD_FILL_BATCH_SIZE]
            frontier = np.unique(seeds[query_rows])
            is_visited = np.zeros(len(edges), bool)
            while len(frontier):
                # The extra trailing element is the slot indexed by NO_NODE.
                is_visited[frontier], in_radius = True, np.zeros(len(edges) + 1, bool)
                for nodes in np.array_split(
                    frontier, len(frontier) * len(query_rows) // _MAX_MATRIX_CELLS + 1
                ):
                    cosines = queries[query_rows] @ self.vectors[nodes].T
                    in_radius[nodes] = cosines.max(axis=0) >= 2 * self.threshold - 1
                    rows, cols = np.nonzero(cosines >= self.threshold)
                    yield query_rows[rows], nodes[cols]
                is_reached = np.append(in_radius[edges].any(axis=1), False)
                is_reached[edges[in_radius[:-1]]] = True
                frontier = np.flatnonzero(is_reached[:-1] & ~is_visited)

    def audit(
        self, queries: np.ndarray, beam: int, n_probes: int, least_recall: float
    ) -> RecallAudit:
        """Double the beam width until the mean per-query recall reaches ``least_recall``.

        Most real queries have no links and say nothing about recall, so a sample of them is supplemented with
        synthetic probes just within the threshold of a node, where links are hardest to find. The audit also stops
        once the beam width reaches the shard size, regardless of recall.
        """
        rng = np.random.default_rng(len(self.vectors))
        probes = np.vstack(
            [rng.permutation(queries)[:n_probes], self._plant(rng, n_probes)]
        )

        def count_links(links: Iterable[Pairs]) -> np.ndarray:
            return sum(
                (np.bincount(rows, minlength=len(probes)) for rows, _ in links),
                np.zeros(len(probes)),
            )

        if not (n_true := count_links(self.scan(probes))).any():
            return RecallAudit(beam, None)
        while True:
            *links, seeds = self.search(probes, beam)
            n_found = count_links(chain([links], self.flood(probes, seeds)))
            recall = float((n_found[n_true > 0] / n_true[n_true > 0]).mean())
            if recall >= least_recall or beam >= len(self.vectors):
                return RecallAudit(beam, min(recall, 1.0))
            beam *= 2

    def _plant(self, rng: np.random.Generator, n_probes: int) -> np.ndarray:
        targets = rng.choice(self.vectors, n_probes)
        orthogonal = rng.standard_normal(targets.shape)
        orthogonal -= targets * np.sum(orthogonal * targets, axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
        angle = 0.99 * np.arccos(self.threshold)
        return np.cos(angle) * targets + np.sin(angle) * orthogonal


def find_links_between(
    left: Shard, right: Shard, left_beam: int, right_beam: int
) -> Iterator[Pairs]:
    """Yield each link once, whichever side finds it. A shard paired with itself yields both directions of a link."""
    forward = right.search(left.vectors, right_beam)
    backward = forward if left is right else left.search(right.vectors, left_beam)
    is_left_dense = forward[2] != NO_NODE
    is_right_dense = backward[2] != NO_NODE
    left_nodes, right_nodes = np.unique(
        np.hstack([forward[:2], backward[1::-1]]), axis=1
    )
    is_sparse = ~is_left_dense[left_nodes] & ~is_right_dense[right_nodes]
    yield left_nodes[is_sparse], right_nodes[is_sparse]
    yield from right.flood(left.vectors, forward[2])
    for right_nodes, left_nodes in left.flood(right.vectors, backward[2]):
        yield left_nodes[~is_left_dense[left_nodes]], right_nodes[
            ~is_left_dense[left_nodes]
        ]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair in place. Paths stay fully compressed: every node points to its root."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
