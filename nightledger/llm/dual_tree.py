"""Exact top-k inner product search between two sets of sparse, non-negative integer vectors, within a single task.

Each set is indexed in a tree whose nodes store the coordinate-wise maxima of their vectors. The inner product of two
nodes' maxima is an upper bound on every score in their subtrees. If it is below the lowest k-th best score in the
item node, no document in the other node can reach the top k of any of those items, so the node pair is pruned.

Both trees are traversed together. The traversal passes down a list of *matches*, the terms shared by each surviving
node pair, so the cost of a pair is proportional to its shared terms and pruned pairs need no further work.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from nightledger.functions.arrays import mix64, run_start_mask
from nightledger.llm.arrays import expand_ranges

FAN_OUT = 4

# Number of matches expanded per batch, which bounds memory use at each level of the traversal.
_MATCHES_AT_ONCE = 1 << 18
# Unrelated items share few terms, so item nodes have loose bounds and are expanded this many levels earlier.
_ITEM_DESCENT_LEAD = 3


class _TreeLevel(NamedTuple):
    """The coordinates of all nodes at one height, sorted by term and node.

    For coordinate i, the child nodes' coordinates for the same term range from ``children[i]`` to
    ``children[i + 1]`` in the level below.
    """

    terms: np.ndarray
    nodes: np.ndarray
    maxima: np.ndarray
    children: np.ndarray | None


@dataclass(frozen=True)
class MaxWeightTree:
    """A tree index over vectors. Leaf i is vector ``vectors[i]``, and ``levels`` is ordered from leaves to root."""

    vectors: np.ndarray
    levels: list[_TreeLevel]

    @classmethod
    def of(cls, lengths: np.ndarray, terms: np.ndarray, values: np.ndarray) -> Self:
        """Build a tree from concatenated sparse vectors.

        Bounds are tighter when adjacent leaves are similar, so leaves are sorted by size, then by a MinHash of terms.
        """
        vector_indices = np.repeat(np.arange(len(lengths)), lengths)
        signatures = np.full(len(lengths), np.iinfo(np.uint64).max)
        np.minimum.at(signatures, vector_indices, mix64(terms.astype(np.uint64) + 1))
        vector_order = np.lexsort((signatures, np.rint(2 * np.log2(lengths + 1))))
        leaves = np.argsort(vector_order).astype(np.int32)[vector_indices]
        order = np.argsort(terms.astype(np.int64) << 32 | leaves)
        levels = [
            _TreeLevel(
                terms[order], leaves[order], values[order].astype(np.int64), None
            )
        ]
        while FAN_OUT ** (len(levels) - 1) < len(vector_order):
            child_level = levels[-1]
            parents = child_level.nodes // FAN_OUT
            starts = np.flatnonzero(
                run_start_mask(child_level.terms) | run_start_mask(parents)
            )
            maxima = np.maximum.reduceat(child_level.maxima, starts)
            levels.append(
                _TreeLevel(
                    child_level.terms[starts],
                    parents[starts],
                    maxima,
                    np.append(starts, len(parents)),
                )
            )
        return cls(vector_order, levels)


class _NodePairSide(NamedTuple):
    """One tree's side of a batch of node pairs: the node for each pair and the coordinate for each match."""

    tree: MaxWeightTree
    height: int
    nodes: np.ndarray
    coordinates: np.ndarray

    @property
    def maxima(self) -> np.ndarray:
        return self.tree.levels[self.height].maxima[self.coordinates]

    def only(self, pairs: np.ndarray, matches: np.ndarray) -> Self:
        return self._replace(
            nodes=self.nodes[pairs], coordinates=self.coordinates[matches]
        )


def _open(
    side: _NodePairSide, other_side: _NodePairSide, match_to_pair: np.ndarray
) -> tuple[_NodePairSide, _NodePairSide, np.ndarray]:
    """Expand each node on ``side`` into its children, pairing each child with the node on ``other_side``."""
    child_offsets = side.tree.levels[side.height].children
    starts = child_offsets[side.coordinates]
    counts = child_offsets[side.coordinates + 1] - starts
    coordinates = expand_ranges(starts, counts)
    child_slots = side.tree.levels[side.height - 1].nodes[coordinates] % FAN_OUT
    child_nodes = (side.nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    return (
        _NodePairSide(side.tree, side.height - 1, child_nodes, coordinates),
        other_side._replace(
            nodes=other_side.nodes.repeat(FAN_OUT),
            coordinates=other_side.coordinates.repeat(counts),
        ),
        match_to_pair.repeat(counts) * FAN_OUT + child_slots,
    )


class TopKRankings:
    """The top k documents per item among those searched so far. Ties are broken by the smaller document id.

    Args:
        item_tree: the tree index over the items.
        min_scores: a positive score threshold per item; documents scoring below it are ignored.

    Attributes:
        item_numbers, doc_ids, scores: the concatenated rankings of all items.
        n_scored: the number of item-document pairs that could not be pruned.
    """

    def __init__(self, item_tree: MaxWeightTree, k: int, min_scores: np.ndarray):
        self._items = item_tree
        self._k = k
        self._floors = min_scores.copy()
        self.item_numbers = self.doc_ids = self.scores = np.empty(0, np.int64)
        self.n_scored = 0

    def search(self, doc_tree: MaxWeightTree, doc_ids: np.ndarray) -> None:
        """Search another batch of documents and update the rankings."""
        trees = (self._items, doc_tree)
        root = np.zeros(1, np.int64)
        shared_terms, *coordinates = np.intersect1d(
            *(tree.levels[-1].terms for tree in trees), True, return_indices=True
        )
        sides = (
            _NodePairSide(tree, len(tree.levels) - 1, root, tree_coordinates)
            for tree, tree_coordinates in zip(trees, coordinates)
        )
        self._visit(
            *sides, np.zeros(len(shared_terms), np.int64), doc_ids[doc_tree.vectors]
        )

    def _weakest(self, items: _NodePairSide) -> np.ndarray:
        """Return the minimum score threshold in each node's subtree."""
        thresholds = self._floors[self._items.vectors]
        min_thresholds = np.minimum.reduceat(
            thresholds, np.arange(0, len(thresholds), FAN_OUT**items.height)
        )
        return min_thresholds.take(items.nodes, mode="clip")

    def _visit(
        self,
        items: _NodePairSide,
        docs: _NodePairSide,
        match_to_pair: np.ndarray,
        leaf_doc_ids: np.ndarray,
    ) -> None:
        bounds = np.zeros(len(items.nodes), np.int64)
        np.add.at(bounds, match_to_pair, items.maxima * docs.maxima)
        if items.height == docs.height == 0:
            self.n_scored += np.count_nonzero(bounds)
            is_candidate = bounds >= self._weakest(items)
            self._admit(
                self._items.vectors[items.nodes[is_candidate]],
                leaf_doc_ids[docs.nodes[is_candidate]],
                bounds[is_candidate],
            )
            return
        for pairs in self._portions(items, bounds, match_to_pair):
            is_active = np.zeros(len(bounds), bool)
            is_active[pairs] = True
            is_active &= bounds >= self._weakest(items)
            matches = np.flatnonzero(is_active[match_to_pair])
            active_items = items.only(is_active, matches)
            active_docs = docs.only(is_active, matches)
            active_match_to_pair = (np.cumsum(is_active) - 1)[match_to_pair[matches]]
            if items.height and items.height + _ITEM_DESCENT_LEAD > docs.height:
                active_items, active_docs, active_match_to_pair = _open(
                    active_items, active_docs, active_match_to_pair
                )
            else:
                active_docs, active_items, active_match_to_pair = _open(
                    active_docs, active_items, active_match_to_pair
                )
            self._visit(active_items, active_docs, active_match_to_pair, leaf_doc_ids)

    def _portions(
        self, items: _NodePairSide, bounds: np.ndarray, match_to_pair: np.ndarray
    ) -> list[np.ndarray]:
        """Split unpruned pairs into batches of bounded size. High bounds go first to raise the thresholds early."""
        thresholds = self._weakest(items)
        pairs = np.flatnonzero(bounds >= thresholds)
        pairs = pairs[np.argsort(thresholds[pairs] / bounds[pairs])]
        match_counts = np.bincount(match_to_pair, minlength=len(bounds))[pairs]
        return np.split(
            pairs,
            np.flatnonzero(run_start_mask(np.cumsum(match_counts) // _MATCHES_AT_ONCE)),
        )[1:]

    def _admit(self, *candidates: np.ndarray) -> None:
        items, doc_ids, scores = map(
            np.concatenate,
            zip((self.item_numbers, self.doc_ids, self.scores), candidates),
        )
        order = np.lexsort((doc_ids, -scores, items))
        ranks = np.arange(len(order)) - items[order].searchsorted(items[order])
        top_k = order[ranks < self._k]
        kth_best = order[ranks == self._k - 1]
        self._floors[items[kth_best]] = scores[kth_best]
        self.item_numbers, self.doc_ids, self.scores = (
            items[top_k],
            doc_ids[top_k],
            scores[top_k],
        )
