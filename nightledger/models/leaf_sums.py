"""Build split histograms for one block of rows across a subset of a model's trees.

Splits on one-hot indicators send few rows right, so most rows land in a tree's default leaf (``usual``) or in a
leaf shared by a large group of rows (``crowds``). Such a leaf samples its vector positions once and reads only the
rows in which they are set. Only the remaining rows are processed individually.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from nightledger.functions.arrays import take_unchecked
from nightledger.models.code_table import CodeTable
from nightledger.models.histograms import Histogram, cell_keys, sum_by_group, total_keys
from nightledger.models.tree_draws import is_hash_sampled, hash_positions
from nightledger.models.tree_nodes import LeafAssignments

# Histogram entries as parallel arrays of leaves, code table cells and sums.
_Entries = tuple[np.ndarray, np.ndarray, np.ndarray]

_DRAW_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LeafSums:
    """Aggregates rows that have been assigned to leaves into histograms.

    Attributes:
        sums: fixed-point weight, gradient and Hessian, by tree and row. A tree axis of length 1 applies to all trees.
        positions, is_level: each table cell's vector position, and whether it is a categorical level or a numeric bin.
        node_hashes, chance: the hash that seeds each node's sampling, and the probability of sampling each position.
    """

    table: CodeTable
    routes: LeafAssignments
    sums: np.ndarray
    positions: np.ndarray
    is_level: np.ndarray
    node_hashes: np.ndarray
    chance: np.float64

    def histograms(self, leaf_ids: np.ndarray) -> Iterator[Histogram]:
        """Yield the totals of non-empty leaves, then their sampled cells. ``leaf_ids`` gives each node's ID in the keys."""
        leaves, sums = self._totals()
        yield Histogram(total_keys(leaf_ids[leaves]), sums)
        entries = (
            self._all_cells()
            if self.chance == 1
            else (self._drawn_by_usual(), self._drawn_by_others())
        )
        leaves, cells, sums = map(np.hstack, zip(*entries))
        valid_indices = np.flatnonzero((self.table.codes > 0)[cells] & (sums[0] > 0))
        keys = cell_keys(0, self.table.slots, self.table.codes, self.is_level)
        yield Histogram(
            total_keys(leaf_ids)[leaves[valid_indices]] | keys[cells[valid_indices]],
            take_unchecked(sums, valid_indices, axis=1),
        )

    def _terms(self, trees: np.ndarray | int, rows: np.ndarray) -> np.ndarray:
        flat_indices = (
            rows if self.sums.shape[1] == 1 else trees * len(self.table) + rows
        )
        return take_unchecked(self.sums.reshape(3, -1), flat_indices, axis=1)

    @cached_property
    def _turned_terms(self) -> np.ndarray:
        return self._terms(self.routes.trees, self.routes.rows)

    @cached_property
    def _other_leaves(self) -> np.ndarray:
        return np.flatnonzero(np.bincount(self.routes.leaves))

    @cached_property
    def _crowded_leaves(self) -> np.ndarray:
        return np.array([group.leaf for group in self.routes.crowds], int)

    def _totals(self) -> tuple[np.ndarray, np.ndarray]:
        assignments = self.routes
        leaves = self._other_leaves
        n_trees = len(self.routes.roots)
        other_sums = sum_by_group(
            assignments.leaves, self._turned_terms, len(self.node_hashes)
        )[:, leaves]
        other_sums = np.column_stack(
            [
                other_sums,
                *(
                    self._terms(group.tree, group.rows).sum(axis=1)
                    for group in assignments.crowds
                ),
            ]
        )
        leaves = np.append(leaves, self._crowded_leaves)
        default_sums = self.sums.sum(axis=2) - sum_by_group(
            assignments.trees_of(leaves), other_sums, n_trees
        )
        has_rows = assignments.turns.min(axis=1) == 0
        return np.append(leaves, assignments.usual[has_rows]), np.hstack(
            [other_sums, default_sums[:, has_rows]]
        )

    def _drawn_by_usual(self) -> _Entries:
        assignments = self.routes
        leaves = np.append(self.routes.usual, self._crowded_leaves)
        branch_ids = np.array(
            [0] * len(assignments.usual) + [group.turn for group in assignments.crowds],
            assignments.turns.dtype,
        )
        is_sampled = is_hash_sampled(
            self.node_hashes[leaves, None], hash_positions(self.positions), self.chance
        )
        leaf_indices, cells = np.divmod(
            np.flatnonzero(is_sampled & (self.table.codes > 0)), len(self.positions)
        )
        rows, row_counts = self.table.rows_of(cells)
        tree_indices = assignments.trees_of(leaves)[leaf_indices].repeat(row_counts)
        terms = self._terms(tree_indices, rows)
        terms *= take_unchecked(
            assignments.turns, tree_indices * len(self.table) + rows
        ) == branch_ids[leaf_indices].repeat(row_counts)
        return (
            leaves[leaf_indices],
            cells,
            np.add.reduceat(terms, row_counts.cumsum() - row_counts, axis=1),
        )

    def _drawn_by_others(self) -> _Entries:
        assignments = self.routes
        position_hashes = hash_positions(self.positions)
        cells = take_unchecked(self.table.cells, assignments.rows, axis=0)
        leaf_hashes = take_unchecked(self.node_hashes, assignments.leaves)[:, None]
        is_sampled = np.empty(cells.shape, bool)
        batch_size = _DRAW_BATCH_SIZE // cells.shape[1]
        for start in range(0, len(cells), batch_size):
            batch = slice(start, start + batch_size)
            is_sampled[batch] = is_hash_sampled(
                leaf_hashes[batch],
                take_unchecked(position_hashes, cells[batch]),
                self.chance,
            )
        sampled_indices = np.flatnonzero(is_sampled)
        assignment_indices = sampled_indices // cells.shape[1]
        keys = take_unchecked(assignments.leaves, assignment_indices) * len(
            position_hashes
        ) + take_unchecked(cells, sampled_indices)
        keys, sums = Histogram.of(
            keys, take_unchecked(self._turned_terms, assignment_indices, axis=1)
        )
        return *np.divmod(keys, len(position_hashes)), sums

    def _all_cells(self) -> tuple[_Entries, _Entries]:
        """Return entries for all cells, deriving the default leaves' by subtracting the others from the block's sums."""
        leaves, cells, sums = map(np.hstack, zip(*self._all_cells_of_others()))
        n_trees = len(self.routes.roots)
        n_cells = len(self.positions)
        other_sums = sum_by_group(
            self.routes.trees_of(leaves) * n_cells + cells, sums, n_trees * n_cells
        )
        default_sums = self.table.cell_sums(self.sums) - other_sums.reshape(
            3, n_trees, n_cells
        )
        default_entries = (
            self.routes.usual.repeat(n_cells),
            np.tile(np.arange(n_cells), n_trees),
            default_sums.reshape(3, -1),
        )
        return (leaves, cells, sums), default_entries

    def _all_cells_of_others(self) -> Iterator[_Entries]:
        leaves = self._other_leaves
        terms = self._turned_terms
        leaf_indices = np.zeros(len(self.node_hashes), int)
        leaf_indices[leaves] = np.arange(len(leaves))
        leaf_indices = take_unchecked(leaf_indices, self.routes.leaves)
        offset = 0
        for column, width in zip(self.table.cells.T, np.bincount(self.table.slots)):
            keys = leaf_indices * width + take_unchecked(
                column - offset, self.routes.rows
            )
            if len(leaves) * width <= len(keys):
                sums = sum_by_group(keys, terms, len(leaves) * width)
                keys = np.flatnonzero(sums[0])
                sums = take_unchecked(sums, keys, axis=1)
            else:
                keys, sums = Histogram.of(keys, terms)
            yield leaves[keys // width], offset + keys % width, sums
            offset += width
