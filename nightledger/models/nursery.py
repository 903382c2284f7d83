"""Train multiple tree models in the same Spark jobs from a single table of training rows.

MLlib's trees store a bin for every feature vector position of every row, which is quadratic in the number of
properties. Here each row stores one code per feature, and each job makes a single pass over the rows; see
:mod:`nightledger.models.deepening`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, get, lit, xxhash64

from nightledger.functions.arrays import as_matrix, run_start_mask
from nightledger.models.binning import MAX_BINS, Bins, learn_bins
from nightledger.models.code_table import CodeTable, downcast_unsigned
from nightledger.models.deepening import (
    TrainingBlock,
    TreeGrower,
    ModelSpecs,
    Objective,
)
from nightledger.models.encoding import Examples
from nightledger.models.features import LABEL, WEIGHT
from nightledger.models.histograms import MAX_FEATURES
from nightledger.models.tree_draws import (
    sample_bootstrap_counts,
    combine_hashes,
    hash_rows,
)
from nightledger.models.tree_nodes import NODE_BITS, NODE_MASK, leaves, get_tree_ids
from nightledger.models.trees import TreeEnsemble
from nightledger.operators.rows import union_all
from nightledger.scaling import materialize
from nightledger.shipping import ship_library

FEATURE_SAMPLINGS = ("sqrt", "all")

_MAX_TREE_DEPTH = 30
_PATTERNS_PER_CHUNK = 5000
_CHUNKS_PER_BLOCK = 8
# Number of trees per forest that are trained concurrently.
_TREE_BATCH_SIZE = 64

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters common to all tree learners.

    Attributes:
        feature_sampling: ``sqrt`` samples about the square root of the number of feature vector positions as split
            candidates, independently for each node; ``all`` considers every position.
        max_bins: a numeric feature with up to this many distinct values can be split at any of them; otherwise it is
            discretised into this many quantile bins.
    """

    n_trees: int
    max_depth: int
    seed: int = 1
    feature_sampling: str = "sqrt"
    max_bins: int = MAX_BINS

    def __post_init__(self):
        if self.n_trees < 1 or not 1 <= self.max_depth <= _MAX_TREE_DEPTH:
            raise ValueError(
                f"A model needs at least one tree, of depth 1 to {_MAX_TREE_DEPTH}"
            )
        if self.feature_sampling not in FEATURE_SAMPLINGS:
            raise ValueError(
                f"feature_sampling must be sqrt or all, not {self.feature_sampling!r}"
            )
        if self.max_bins < 2:
            raise ValueError(
                f"A number needs at least two bins to be split, not {self.max_bins}"
            )

    def position_chance(self, width: int) -> float:
        """Return the probability that a node samples a given position in a feature vector of size ``width``."""
        return max(width, 1) ** -0.5 if self.feature_sampling == "sqrt" else 1.0


def _pack_patterns(
    models: ModelSpecs, bins: Sequence[Bins], scores: np.ndarray, batches: Batches
) -> Batches:
    for batch in filter(len, batches):
        rows = np.zeros(len(batch), models.row_type)
        for name in ("fit", "is_held_out", "n_days", "n_occupied"):
            rows[name] = batch[name].to_numpy(zero_copy_only=False)
        rows["score"] = scores[rows["fit"]]
        for model_id in np.unique(rows["fit"]):
            indices = np.flatnonzero(rows["fit"] == model_id)
            values = as_matrix(batch["values"].take(indices))
            rows["hash"][indices], rows["codes"][indices, : values.shape[1]] = (
                hash_rows(values),
                bins[model_id].codes(values),
            )
        is_chunk_start = run_start_mask(rows["fit"]) | run_start_mask(
            rows["is_held_out"]
        )
        is_chunk_start[::_PATTERNS_PER_CHUNK] = True
        yield pa.record_batch(
            {
                "piece": [
                    chunk.tobytes()
                    for chunk in np.split(rows, np.flatnonzero(is_chunk_start))[1:]
                ]
            }
        )


def _chunks_to_blocks(pieces: Iterable[np.ndarray]) -> Iterator[TrainingBlock]:
    for group_key, chunks in groupby(
        pieces, lambda chunk: chunk[["fit", "is_held_out"]][0].item()
    ):
        for rows in map(np.concatenate, batched(chunks, _CHUNKS_PER_BLOCK)):
            counts = downcast_unsigned(rows["n_days"]), downcast_unsigned(
                rows["n_occupied"]
            )
            yield TrainingBlock(
                *group_key,
                CodeTable(rows["codes"]),
                rows["hash"].copy(),
                *counts,
                rows["score"].copy(),
            )


class TreeTrainer:
    """Trains multiple models, each with its own settings, on patterns keyed by the model index ``fit``.

    Packed patterns are checkpointed and stay cached until the ``with`` block exits.

    Attributes:
        occupancies: the fraction of occupied days in each model's training rows.
        patterns_per_task: the average number of training patterns per task.
        digest: a checksum of all rows.
    """

    def __init__(
        self,
        examples: Sequence[Examples],
        settings: Sequence[TreeSettings],
        with_held_out: bool = False,
    ):
        spark = examples[0].rows.sparkSession
        feature_sets = [dataset.encoder.features for dataset in examples]
        ship_library(spark)
        widths = np.array([dataset.encoder.width for dataset in examples])
        self.models = ModelSpecs(
            seeds=np.array([config.seed for config in settings]),
            n_numbers=np.array([len(features.numeric) for features in feature_sets]),
            chances=np.array(
                [
                    config.position_chance(width)
                    for config, width in zip(settings, widths)
                ]
            ),
            n_slots=max(1, *(len(features.names) for features in feature_sets)),
        )
        if self.models.n_slots > MAX_FEATURES:
            raise ValueError(f"Trees take at most {MAX_FEATURES} features")
        self._max_bins = settings[0].max_bins
        self._order = ("values", "fit") if with_held_out else ("fit", "values")
        n_patterns = sum(dataset.n_patterns for dataset in examples)
        self._n_tasks = Examples.n_tasks(spark, n_patterns)
        n_codes = int((widths + self.models.n_numbers * self._max_bins).max())
        self._deepening = TreeGrower(self.models, n_patterns, self._n_tasks, n_codes)
        self._blocks = spark.sparkContext.emptyRDD()
        self._replaced = []
        self.patterns_per_task = n_patterns / self._n_tasks

        combined_df = union_all(
            (dataset.all_rows if with_held_out else dataset.rows).select(
                lit(model_id).alias("fit"),
                "is_held_out",
                dataset.encoder.values(),
                LABEL,
                WEIGHT,
            )
            for model_id, dataset in enumerate(examples)
        )
        counts = F.sum(WEIGHT).alias("n_days"), F.sum(col(WEIGHT) * col(LABEL)).alias(
            "n_occupied"
        )
        self._patterns = materialize(
            combined_df.groupBy("fit", "is_held_out", "values")
            .agg(*counts)
            .coalesce(self._n_tasks)
        )
        totals = self._patterns.groupBy("fit", "is_held_out").agg(
            F.sum("n_occupied") / F.sum("n_days"),
            bit_xor(xxhash64(*self._patterns.columns)),
        )
        totals = sorted(totals.collect())
        self.occupancies = np.array(
            [occupancy for _, is_held_out, occupancy, _ in totals if not is_held_out]
        )
        self.digest = sum(digest for *_, digest in totals)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._replaced.append(self._blocks)
        self._release()

    def _release(self) -> None:
        while self._replaced:
            self._replaced.pop().unpersist()

    def learn_bins(self) -> list[Bins]:
        """Compute each model's bin boundaries from its own training rows."""
        n_numeric = get(lit(self.models.n_numbers.astype(np.int32)), "fit")
        numeric_values = F.slice("values", 1, n_numeric).alias("numbers")
        train_df = self._patterns.filter("NOT is_held_out")
        return learn_bins(
            train_df.select("fit", numeric_values), len(self.models), self._max_bins
        )

    def pack(self, bins: Sequence[Bins], scores: np.ndarray) -> None:
        """Encode the patterns as blocks of bin codes. ``scores`` holds each model's initial score.

        Range partitioning co-locates a model's similar rows, so few tasks contribute to any one histogram cell. Models
        that may stop early are each spread across all tasks, so no task goes idle when a model finishes.
        """
        partitioned_df = self._patterns.repartitionByRange(self._n_tasks, *self._order)
        row_type = self.models.row_type
        sorted_df = partitioned_df.sortWithinPartitions("fit", "is_held_out").coalesce(
            self._n_tasks
        )
        packed_df = sorted_df.mapInArrow(
            partial(_pack_patterns, self.models, bins, scores), "piece binary"
        )
        self._keep(
            packed_df.rdd.map(
                lambda row: np.frombuffer(row.piece, row_type)
            ).mapPartitions(_chunks_to_blocks)
        )

    def update(
        self,
        transform: Callable[[Iterable[TrainingBlock]], Iterable[TrainingBlock]],
        checkpoint: bool = True,
    ) -> None:
        """Lazily apply ``transform`` to the blocks of each partition. It is evaluated as part of the next job."""
        self._keep(self._blocks.mapPartitions(transform), checkpoint)

    def _keep(self, blocks: RDD, checkpoint: bool = True) -> None:
        self._replaced.append(self._blocks)
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if checkpoint:
            blocks.checkpoint()

    def deepen(
        self, nodes: np.ndarray, objective: Objective
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow the trees by one level; see :meth:`TreeGrower.run`."""
        result = self._deepening.run(self._blocks, nodes, objective)
        self._release()
        return result

    def seedlings(self, start: int, stop: int) -> np.ndarray:
        """Create every model's root nodes for tree indices ``start`` (inclusive) to ``stop`` (exclusive)."""
        return leaves(
            np.arange(start * len(self.models), stop * len(self.models)) << NODE_BITS
            | 1
        )

    def ensembles(
        self, nodes: np.ndarray, bins: Sequence[Bins], log_odds: list[float | None]
    ) -> list[TreeEnsemble]:
        """Group the trained trees into one ensemble per model."""
        tree_indices, model_ids = np.divmod(get_tree_ids(nodes), len(self.models))
        nodes["key"] = tree_indices << NODE_BITS | nodes["key"] & NODE_MASK
        model_args = zip(bins, log_odds, self.models.seeds.tolist())
        return [
            TreeEnsemble(nodes[model_ids == model_id], *args)
            for model_id, args in enumerate(model_args)
        ]


class _BaggingObjective:
    """Objective that fits the occupancy rate of a bootstrap sample of the weighted patterns."""

    def prepare(self, blocks: Iterable[TrainingBlock]) -> Iterable[TrainingBlock]:
        return blocks

    def sums(self, block: TrainingBlock, tree_hashes: np.ndarray) -> np.ndarray:
        terms = np.array([block.n_days, block.n_occupied, block.n_days], np.float64)
        return terms[:, None] * sample_bootstrap_counts(
            combine_hashes(tree_hashes[:, None], block.hashes)
        )


def fit_forests(
    examples: Sequence[Examples], settings: TreeSettings
) -> list[TreeEnsemble]:
    """Fit a random forest per dataset on bootstrap samples of its patterns. Leaves store occupancy rates."""
    with TreeTrainer(examples, [settings] * len(examples)) as trainer:
        bins, trained_batches = trainer.learn_bins(), []
        trainer.pack(bins, np.zeros(len(examples)))
        for start in range(0, settings.n_trees, _TREE_BATCH_SIZE):
            nodes = trainer.seedlings(
                start, min(start + _TREE_BATCH_SIZE, settings.n_trees)
            )
            for _ in range(settings.max_depth):
                nodes, _ = trainer.deepen(nodes, _BaggingObjective())
            trained_batches.append(nodes)
    return trainer.ensembles(
        np.concatenate(trained_batches), bins, [None] * len(examples)
    )
