"""Decision trees stored as a single sorted node array, and vectorized tree traversal within a task.

Each row has one *code* per feature: the bin index of a numeric value, or the 1-based index of a category (0 if
unknown). A node key packs the tree ID in the high bits and the heap-order node ID in the low bits. A node with no valid
split passes all its rows to its left child, which resamples candidate features; only splits and leaves are stored.
"""

from collections.abc import Iterator
from copy import copy
from typing import NamedTuple, Self

import numpy as np

from nightledger.functions.arrays import (
    take_unchecked,
    raise_malloc_trim_threshold,
    run_start_mask,
)
from nightledger.models.code_table import CodeTable

# Number of (row, tree) pairs that a task traverses per batch.
PAIR_BATCH_SIZE = 1 << 19
# Number of levels to descend before filtering out the pairs that have reached a leaf.
_STEPS_PER_PASS = 3
# Minimum number of rows branching off at one split for group traversal to be cheaper than per-row traversal.
_LEAST_CROWD = 1000
# Approximate cost of traversing one row to its leaf, measured in index entry reads.
_READS_PER_ROW = 8

NODE_BITS = 32
NODE_MASK = (1 << NODE_BITS) - 1
LEAF = -1

# A split sends a row right if its code for feature ``slot`` is in [low, high]. A leaf has slot LEAF and a value.
NODE_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("slot", "<i4"),
        ("low", "<i4"),
        ("high", "<i4"),
        ("value", "<f8"),
        ("gain", "<f8"),
    ]
)
EMPTY_NODES = np.empty(0, NODE_DTYPE)


def leaves(keys: np.ndarray, values: np.ndarray | float = 0.0) -> np.ndarray:
    """Create leaf nodes with the given keys and values."""
    nodes = np.zeros(len(keys), NODE_DTYPE)
    nodes["key"], nodes["slot"], nodes["value"] = keys, LEAF, values
    return nodes


def get_tree_ids(nodes: np.ndarray) -> np.ndarray:
    """Return the tree ID of each node."""
    return nodes["key"] >> NODE_BITS


def children(keys: np.ndarray, side: int) -> np.ndarray:
    """Return the keys of the left (``side=0``) or right (``side=1``) children."""
    return keys + (keys & NODE_MASK) + side


class RowGroup(NamedTuple):
    """A large group of rows that last branched off at node ``turn`` of one tree and reach the same leaf."""

    tree: int
    turn: int
    leaf: int
    rows: np.ndarray


class LeafAssignments(NamedTuple):
    """The leaf that each table row reaches in a batch of trees. Trees are indexed from 0 in ``roots`` order.

    Attributes:
        usual: the leaf of each tree's main path, which follows the whole table's majority side at every split.
        turns: indexed by tree and row; 0 if the row stays on the main path, otherwise a node it branched off to.
        crowds: the large groups of rows that left the main path together.
        trees, rows, leaves: the remaining (tree, row) pairs that left the main path, sorted, and the leaf of each.
    """

    roots: np.ndarray
    usual: np.ndarray
    turns: np.ndarray
    crowds: list[RowGroup]
    trees: np.ndarray
    rows: np.ndarray
    leaves: np.ndarray

    def trees_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's tree index within this batch."""
        return self.roots.searchsorted(nodes, "right") - 1

    def look_up(self, values: np.ndarray) -> np.ndarray:
        """Return the entry of ``values`` for each assigned leaf, indexed by tree and row."""
        n_rows = self.turns.shape[1]
        leaf_values = values[self.usual].repeat(n_rows)
        leaf_values[self.trees * n_rows + self.rows] = take_unchecked(
            values, self.leaves
        )
        leaf_values = leaf_values.reshape(-1, n_rows)
        for group in self.crowds:
            leaf_values[group.tree][group.rows] = values[group.leaf]
        return leaf_values


class Trees:
    """Key-sorted nodes with precomputed child pointers. ``roots`` holds the index of each tree's root node."""

    def __init__(self, nodes: np.ndarray):
        keys = np.ascontiguousarray(nodes["key"])
        is_root = run_start_mask(get_tree_ids(nodes))
        self.roots = np.flatnonzero(is_root)
        self.values = np.ascontiguousarray(nodes["value"])
        self._slots = nodes["slot"].clip(min=0).astype(np.int64)
        self._lows = np.ascontiguousarray(nodes["low"])
        self._highs = np.ascontiguousarray(nodes["high"])
        self._is_split = nodes["slot"] != LEAF
        self._depth = int((keys & NODE_MASK).max(initial=1)).bit_length() - 1
        # A node's two child pointers are adjacent. Both pointers of a leaf refer to the leaf itself.
        self._successors = np.arange(len(nodes)).repeat(2)
        unlinked = np.flatnonzero(~is_root)
        child_keys = keys[~is_root]
        while len(unlinked):
            parent_keys = child_keys - ((child_keys & NODE_MASK) + 1) // 2
            parent_idx = keys.searchsorted(parent_keys)
            is_stored = keys[parent_idx] == parent_keys
            self._successors[
                2 * parent_idx[is_stored] + (child_keys[is_stored] & 1)
            ] = unlinked[is_stored]
            unlinked = unlinked[~is_stored]
            child_keys = parent_keys[~is_stored]

    def _sends_right(self, slot: int, code: int) -> np.ndarray:
        return (
            self._is_split
            & (self._slots == slot)
            & (self._lows <= code)
            & (code <= self._highs)
        )

    def given(self, slot: int, code: int) -> Self:
        """Return a copy of the trees that routes every row as if feature ``slot`` had the value ``code``."""
        conditioned = copy(self)
        splits = np.flatnonzero(self._is_split & (self._slots == slot))
        forced_children = self._successors[
            2 * splits + self._sends_right(slot, code)[splits]
        ]
        conditioned._successors = self._successors.copy()
        conditioned._successors.reshape(-1, 2)[splits] = forced_children[:, None]
        return conditioned

    def telling_apart(self, slot: int, code: int) -> np.ndarray:
        """Return the roots of trees that can route ``code`` at ``slot`` differently from 0, which always goes left."""
        return self.roots[
            np.logical_or.reduceat(self._sends_right(slot, code), self.roots)
        ]

    def total(self, table: CodeTable, roots: np.ndarray | None = None) -> np.ndarray:
        """Sum each row's leaf values over all trees, or only those with the given roots."""
        row_sums = np.zeros(len(table))
        for assignments in self.descend(table, roots):
            main_values = self.values[assignments.usual]
            deltas = take_unchecked(self.values, assignments.leaves) - take_unchecked(
                main_values, assignments.trees
            )
            row_sums += main_values.sum() + np.bincount(
                assignments.rows, deltas, len(table)
            )
            for group in assignments.crowds:
                np.add.at(
                    row_sums,
                    group.rows,
                    self.values[group.leaf] - main_values[group.tree],
                )
        return row_sums

    def descend(
        self, table: CodeTable, roots: np.ndarray | None = None, least_crowd: float = 0
    ) -> Iterator[LeafAssignments]:
        """Yield leaf assignments for all trees, or those with the given roots, one batch of trees at a time.

        Rows that leave a tree's main path are looked up in the table's index. The remaining rows, usually the majority
        when there are many indicator features, need no traversal. A group of rows that branches off gets its own main
        path if its size is at least both ``least_crowd`` and ``_LEAST_CROWD``.
        """
        raise_malloc_trim_threshold()
        roots = self.roots if roots is None else roots
        batch_size = max(PAIR_BATCH_SIZE // len(table), 1)
        is_selected = np.isin(self.roots, roots).repeat(
            np.diff(self.roots, append=len(self.values))
        )
        splits = np.flatnonzero(is_selected & self._is_split)
        ranges = np.zeros((2, len(self.values)), table.cells.dtype)
        ranges[:, splits] = table.cell_ranges(
            self._slots[splits], self._lows[splits], self._highs[splits]
        )
        for start in range(0, len(roots), batch_size):
            yield self._routes(
                table,
                roots[start : start + batch_size],
                ranges,
                max(least_crowd, _LEAST_CROWD),
            )

    def _main_paths(
        self,
        table: CodeTable,
        branches: np.ndarray,
        branch: int,
        ranges: np.ndarray,
        least_crowd: float,
    ) -> Iterator[tuple[int, int]]:
        """Advance one tree's rows from node ``branch``, yielding the branch node and leaf of each large row group.

        Updates ``branches`` in place. Stops before a leaf if per-row traversal is cheaper than scanning the index.
        """
        node = branch
        n_rows = np.count_nonzero(branches == branch)
        while self._is_split[node] and n_rows >= least_crowd:
            is_right, rows = table.smaller_side(
                self._slots[node], ranges[0, node], ranges[1, node]
            )
            if len(rows) > _READS_PER_ROW * n_rows:
                break
            majority = self._successors.item(2 * node + 1 - is_right)
            minority = self._successors.item(2 * node + is_right)
            if len(rows) and minority != majority:
                rows = rows.astype(np.intp)
                rows = rows.compress(take_unchecked(branches, rows) == branch)
                branches[rows], n_rows = minority, n_rows - len(rows)
                if len(rows) >= least_crowd:
                    yield from self._main_paths(
                        table, branches, minority, ranges, least_crowd
                    )
            node = majority
        if n_rows >= least_crowd and not self._is_split[node]:
            yield branch, node
        elif node != branch:
            branches[np.flatnonzero(branches == branch)] = node

    def _routes(
        self,
        table: CodeTable,
        roots: np.ndarray,
        ranges: np.ndarray,
        least_crowd: float,
    ) -> LeafAssignments:
        (cell_starts, cell_ends), path, segments = ranges, roots, []
        for _ in range(self._depth):
            lefts, rights = self._successors.reshape(-1, 2)[path].T
            base, start, end = (
                self._slots[path] * len(table),
                table.starts[cell_starts[path]],
                table.starts[cell_ends[path]],
            )
            path = np.where(2 * (end - start) > len(table), rights, lefts)
            for *bounds, child in (
                (base, start, lefts),
                (start, end, rights),
                (end, base + len(table), lefts),
            ):
                segments.append(
                    (np.arange(len(roots)), *bounds, child * (child != path))
                )
        segments = (
            np.array(segments[::-1], int)
            .reshape(-1, 4, len(roots))
            .swapaxes(1, 2)
            .reshape(-1, 4)
        )
        branches = np.zeros(
            (len(roots), len(table)), np.min_scalar_type(len(self.values))
        )
        segments = segments[
            (segments[:, 1] < segments[:, 2]) & (segments[:, 3] > 0)
        ].tolist()
        # Splits closer to the root are written last, so they take precedence.
        for tree, start, end, child in segments:
            branches[tree][table.rows[start:end].astype(np.intp)] = child
        is_ungrouped, groups = branches > 0, []
        large_branches = {
            (tree, child)
            for tree, start, end, child in segments
            if end - start >= least_crowd
        }
        for tree, child in sorted(large_branches):
            for branch, leaf in self._main_paths(
                table, branches[tree], child, ranges, least_crowd
            ):
                is_member = branches[tree] == branch
                is_ungrouped[tree] ^= is_member
                groups.append(RowGroup(tree, branch, leaf, np.flatnonzero(is_member)))
        pairs = np.flatnonzero(is_ungrouped)
        trees = pairs // len(table)
        pair_nodes = take_unchecked(branches, pairs).astype(np.intp)
        rows = pairs - trees * len(table)
        widths = cell_ends - cell_starts
        active = np.flatnonzero(take_unchecked(self._is_split, pair_nodes))
        while len(active):
            nodes = take_unchecked(pair_nodes, active)
            row_starts = take_unchecked(rows, active) * table.cells.shape[1]
            for _ in range(_STEPS_PER_PASS):
                # Cells are unsigned, so a cell below the range start wraps around and fails the width check.
                offsets = take_unchecked(
                    table.cells, row_starts + take_unchecked(self._slots, nodes)
                ) - take_unchecked(cell_starts, nodes)
                nodes = take_unchecked(
                    self._successors,
                    2 * nodes + (offsets < take_unchecked(widths, nodes)),
                )
            pair_nodes[active] = nodes
            active = active[take_unchecked(self._is_split, nodes)]
        return LeafAssignments(roots, path, branches, groups, trees, rows, pair_nodes)
