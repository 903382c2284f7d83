"""Grow every tree in training by one level in a single Spark job.

Each task routes its rows to their leaves and builds a histogram; see :mod:`nightledger.models.leaf_sums`. Rows are
never shuffled or collected. Instead, the histograms are partitioned by leaf to reducers that merge them and choose the
splits, and a leaf with very many positions is salted across several reducers. Small histograms skip the shuffle.

The rows are stored as an RDD of NumPy blocks, because training a model runs about a thousand of these jobs in sequence,
and planning a DataFrame query for each costs several times as much as executing it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from typing import NamedTuple, Protocol

import numpy as np
from pyspark import RDD

from nightledger.functions.arrays import run_start_mask, shorten_garbage_collection
from nightledger.models.code_table import CodeTable
from nightledger.models.histograms import Histogram, to_fixed_point, total_keys
from nightledger.models.leaf_sums import LeafSums
from nightledger.models.tree_draws import combine_hashes
from nightledger.models.tree_nodes import (
    LEAF,
    NODE_MASK,
    Trees,
    children,
    leaves,
    get_tree_ids,
)

# A position packs a feature's slot with its categorical level (0 for numeric features) in this many low bits.
LEVEL_BITS = 32
# Histogram cells (32 bytes each) merged per reducer. If all tasks together emit no more, the shuffle is skipped.
CELLS_AT_ONCE = 1 << 20
# Histograms with a larger size estimate also skip the shuffle if their actual cell count is within this limit.
_FEW_CELLS = 1 << 18

_MIN_SPLIT_GAIN = 1e-9


class TrainingBlock(NamedTuple):
    """A block of feature patterns for model ``fit``, all training or all held out, with their running ``scores``."""

    fit: int
    is_held_out: bool
    table: CodeTable
    hashes: np.ndarray
    n_days: np.ndarray
    n_occupied: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class ModelSpecs:
    """Task-side metadata for the models trained together. Tree t of model m has the id ``t * n_models + m``.

    Attributes:
        seeds, n_numbers: each model's seed and number of numeric features.
        chances: for each model, the probability that a node samples any given position.
        n_slots: the maximum number of features in any model.
    """

    seeds: np.ndarray
    n_numbers: np.ndarray
    chances: np.ndarray
    n_slots: int

    def __len__(self) -> int:
        return len(self.seeds)

    @property
    def row_type(self) -> np.dtype:
        """The dtype of a model's feature pattern, with its initial ``score``, before it is packed into a block."""
        float_fields = [(name, "<f8") for name in ("n_days", "n_occupied", "score")]
        block_key_fields = [("fit", "<i4"), ("is_held_out", "?")]
        return np.dtype(
            [
                ("hash", "<u8"),
                *float_fields,
                ("codes", "<i4", (self.n_slots,)),
                *block_key_fields,
            ],
            align=True,
        )

    def with_trees(
        self, blocks: Iterable[TrainingBlock], nodes: np.ndarray
    ) -> Iterator[tuple[TrainingBlock, Trees, np.ndarray]]:
        """Yield each block with its model's trees and the indices of their nodes in ``nodes``."""
        node_fits = get_tree_ids(nodes) % len(self)
        for fit, model_blocks in groupby(blocks, lambda block: block.fit):
            node_indices = np.flatnonzero(node_fits == fit)
            trees = Trees(nodes.take(node_indices))
            yield from ((block, trees, node_indices) for block in model_blocks)

    def tree_hashes(self, nodes: np.ndarray) -> np.ndarray:
        """Return, for each node, the hash that seeds its tree's random sampling."""
        tree_indices, fits = np.divmod(get_tree_ids(nodes), len(self))
        return combine_hashes(self.seeds[fits], tree_indices)


class Objective(Protocol):
    """The training objective that the trees optimize."""

    def prepare(self, blocks: Iterable[TrainingBlock]) -> Iterable[TrainingBlock]:
        """Return the blocks of the models still in training, with their current scores."""

    def losses(self, block: TrainingBlock) -> np.ndarray:
        """Return the per-row loss of a held-out block."""

    def sums(self, block: TrainingBlock, tree_hashes: np.ndarray) -> np.ndarray:
        """Return the weight, gradient and Hessian by tree and row. If equal for all trees, one entry is shared."""


def _find_best_splits(parts: Iterable[tuple[int, Histogram]]) -> Iterator[np.ndarray]:
    yield Histogram.merged(histogram for _, histogram in parts).best_splits()


def _merge_best_splits(*choices: np.ndarray) -> np.ndarray:
    """Select the best split per leaf from several tasks' candidates, breaking ties as a single task would."""
    splits = np.concatenate(choices)
    splits = splits[
        np.lexsort((splits["low"], splits["slot"], -splits["gain"], splits["leaf"]))
    ]
    return splits[run_start_mask(splits["leaf"])]


def _newton_steps(sums: np.ndarray) -> np.ndarray:
    _, gradient, hessian = sums.T
    return np.divide(gradient, hessian, out=np.zeros(len(sums)), where=hessian > 0)


def _apply_splits(active_nodes: np.ndarray, splits: np.ndarray) -> np.ndarray:
    parents = active_nodes[splits["leaf"]]
    is_split = splits["gain"] > _MIN_SPLIT_GAIN
    parents[["slot", "low", "high", "gain"]], parents["value"] = (
        splits[["slot", "low", "high", "gain"]],
        0,
    )
    left = leaves(
        children(parents["key"], 0),
        _newton_steps(splits["total"] - splits["right"] * is_split[:, None]),
    )
    right = leaves(children(parents["key"], 1), _newton_steps(splits["right"]))
    nodes = np.concatenate(
        [
            np.delete(active_nodes, splits["leaf"]),
            parents[is_split],
            left,
            right[is_split],
        ]
    )
    return nodes[np.argsort(nodes["key"])]


@dataclass
class TreeGrower:
    """Runs the Spark job that grows the trees by one level.

    Attributes:
        n_patterns, n_tasks: the total row count across all models, and the number of tasks that hold those rows.
        n_codes: the maximum number of bins and categorical levels in any model.
        were_large: whether any task's histogram has ever been too large to skip the shuffle.
    """

    models: ModelSpecs
    n_patterns: int
    n_tasks: int
    n_codes: int
    were_large: bool = False

    def run(
        self, blocks: RDD, active_nodes: np.ndarray, objective: Objective
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the trees grown by one level, and each model's mean held-out loss (NaN if it has no held-out rows).

        The value of a new leaf is its gradient divided by its Hessian.
        """
        histograms = blocks.mapPartitions(
            partial(self._histogram, active_nodes, objective)
        )
        n_partitions, n_salts = self._shares(active_nodes)
        if collected := (
            histograms.collect()
            if n_partitions == 1
            else self._collect_if_small(histograms)
        ):
            splits = Histogram.merged(collected).best_splits()
        else:
            shards = histograms.flatMap(
                lambda histogram: histogram.dealt(n_partitions, n_salts)
            )
            splits = (
                shards.partitionBy(n_partitions, int)
                .mapPartitions(_find_best_splits)
                .reduce(_merge_best_splits)
            )
        losses = np.full(len(self.models), np.nan)
        loss_totals = splits[splits["leaf"] < 0]
        losses[~loss_totals["leaf"]] = (
            loss_totals["total"][:, 1] / loss_totals["total"][:, 0]
        )
        return _apply_splits(active_nodes, splits[splits["leaf"] >= 0]), losses

    def _collect_if_small(self, histograms: RDD) -> list[Histogram] | None:
        """Collect the histograms, or return None if any exceeds its task's share of ``_FEW_CELLS``.

        This wastes at most one job per fit. When nodes sample positions, most of those occur in none of a leaf's
        rows, which no upfront size bound can predict.
        """
        if self.were_large or self.models.chances.max() == 1:
            return None
        max_cells_per_task = _FEW_CELLS // self.n_tasks
        collected = histograms.map(
            lambda histogram: (
                histogram if len(histogram.keys) <= max_cells_per_task else None
            )
        ).collect()
        self.were_large = any(histogram is None for histogram in collected)
        return None if self.were_large else collected

    def _shares(self, active_nodes: np.ndarray) -> tuple[int, int]:
        """Return the number of partitions for merging histograms, and the number of salts for one leaf's levels."""
        sample_rate = self.models.chances.max()
        n_trees = len(np.unique(get_tree_ids(active_nodes))) / len(self.models)
        cells_per_leaf = (
            min(self.n_tasks * self.n_codes, self.n_patterns * self.models.n_slots)
            * sample_rate
            + self.n_tasks
        )
        cells_per_tree = self.n_patterns * (self.models.n_slots * sample_rate + 1)
        n_cells = min(
            cells_per_leaf * np.count_nonzero(active_nodes["slot"] == LEAF),
            cells_per_tree * n_trees,
        )
        n_partitions = min(max(ceil(n_cells / CELLS_AT_ONCE), 1), self.n_tasks + 1)
        return n_partitions, min(ceil(cells_per_leaf / CELLS_AT_ONCE), n_partitions)

    def _histogram(
        self,
        active_nodes: np.ndarray,
        objective: Objective,
        blocks: Iterable[TrainingBlock],
    ) -> list[Histogram]:
        shorten_garbage_collection()
        return [
            Histogram.merged(self._block_histograms(active_nodes, objective, blocks))
        ]

    def _block_histograms(
        self,
        active_nodes: np.ndarray,
        objective: Objective,
        blocks: Iterable[TrainingBlock],
    ) -> Iterator[Histogram]:
        for block, trees, node_indices in self.models.with_trees(
            objective.prepare(blocks), active_nodes
        ):
            if block.is_held_out:
                # Encode the model's held-out loss as the totals of a pseudo-leaf with a negative index.
                weight, loss = (
                    to_fixed_point(values).sum()
                    for values in (block.n_days, objective.losses(block))
                )
                yield Histogram(
                    total_keys(np.array([~block.fit])),
                    np.array([[weight], [loss], [loss]]),
                )
                continue
            table = block.table
            nodes = active_nodes.take(node_indices)
            sample_rate = self.models.chances[block.fit]
            tree_hashes = self.models.tree_hashes(nodes)
            node_hashes = combine_hashes(tree_hashes, nodes["key"] & NODE_MASK)
            is_categorical = table.slots >= self.models.n_numbers[block.fit]
            positions = table.slots << LEVEL_BITS | np.where(
                is_categorical, table.codes, 0
            )
            # A large row group scans all block rows with a sampled position, so ``least_crowd`` must be several times that.
            for routes in trees.descend(
                table, least_crowd=3 * sample_rate * len(table)
            ):
                sums = to_fixed_point(objective.sums(block, tree_hashes[routes.roots]))
                yield from LeafSums(
                    table,
                    routes,
                    sums,
                    positions,
                    is_categorical,
                    node_hashes,
                    sample_rate,
                ).histograms(node_indices)
