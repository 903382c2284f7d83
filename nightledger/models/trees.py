"""Fitted decision tree ensemble with full and staged scoring, saving and loading."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, posexplode
from pyspark.sql.types import ArrayType, DoubleType

from nightledger import folders
from nightledger.functions.arrays import as_matrix, sigmoid
from nightledger.models.binning import Bins
from nightledger.models.code_table import CodeTable
from nightledger.models.encoding import Encoder
from nightledger.models.tree_draws import (
    sample_bootstrap_counts,
    combine_hashes,
    hash_rows,
)
from nightledger.models.tree_nodes import LEAF, NODE_DTYPE, Trees, get_tree_ids
from nightledger.shipping import ship_library


def explode_stage_probs(scored_df: DataFrame, tree_counts: Sequence[int]) -> DataFrame:
    """Explode ``probs`` from :meth:`TreeEnsemble.stage_probs` into one row per ``n_trees``, with its ``prob``."""
    keep_cols = scored_df.drop("probs").columns
    stages = scored_df.select("*", posexplode("probs").alias("_stage", "prob"))
    return stages.select(
        *keep_cols,
        get(lit(list(map(int, tree_counts))), "_stage").alias("n_trees"),
        "prob",
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted tree ensemble. Its size is bounded by the hyperparameters, regardless of the training data size.

    Attributes:
        nodes: the splits and leaves, sorted by key.
        log_odds: the initial log-odds that boosted leaf values are added to. None for a forest, which averages them.
        seed: the random seed used for sampling during training.
    """

    nodes: np.ndarray
    bins: Bins
    log_odds: float | None
    seed: int

    @property
    def is_boosted(self) -> bool:
        """Whether this is a boosted ensemble rather than a random forest."""
        return self.log_odds is not None

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return int(get_tree_ids(self.nodes[-1])) + 1

    def first(self, n_trees: int) -> Self:
        """Return the model truncated to its first ``n_trees`` trees, equivalent to training with that many."""
        return replace(
            self, nodes=self.nodes[: get_tree_ids(self.nodes).searchsorted(n_trees)]
        )

    def score(self, df: DataFrame, encoder: Encoder, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and the predicted ``prob``. ``df`` must have the encoder's lookups applied."""
        return self.score_stages(df, encoder, [self.n_trees], *keep_cols).drop(
            "n_trees"
        )

    def score_stages(
        self,
        df: DataFrame,
        encoder: Encoder,
        tree_counts: Sequence[int],
        *keep_cols: str,
        out_of_bag: bool = False,
    ) -> DataFrame:
        """Score ``df`` with the first ``n_trees`` trees for each of ``tree_counts``, traversing each tree once.

        ``df`` must have the encoder's lookups applied.
        """
        return explode_stage_probs(
            self.stage_probs(
                df, encoder, tree_counts, *keep_cols, out_of_bag=out_of_bag
            ),
            tree_counts,
        )

    def stage_probs(
        self,
        df: DataFrame,
        encoder: Encoder,
        tree_counts: Sequence[int],
        *keep_cols: str,
        out_of_bag: bool = False,
    ) -> DataFrame:
        """Return ``keep_cols`` and ``probs``, an array with the predicted probability at each of ``tree_counts``.

        ``df`` must have the encoder's lookups applied. With ``out_of_bag``, a forest scores each training row using
        only the trees whose bootstrap sample excluded it; the probability is null if there are no such trees.
        """
        if not all(1 <= size <= self.n_trees for size in tree_counts):
            raise ValueError(
                f"The model has {self.n_trees} trees, so it cannot be cut to {list(tree_counts)}"
            )
        if out_of_bag and self.is_boosted:
            raise ValueError("Only a forest leaves rows out of its bags")
        ship_library(df.sparkSession)
        broadcast_model, tree_counts = df.sparkSession.sparkContext.broadcast(
            self.first(max(tree_counts))
        ), np.array(tree_counts, np.int32)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = broadcast_model.value
            trees = Trees(model.nodes)
            for batch in filter(len, batches):
                probs = model._stages(
                    trees, as_matrix(batch["values"]), tree_counts, out_of_bag
                ).ravel()
                offsets = np.arange(len(batch) + 1) * len(tree_counts)
                probs_by_row = pa.ListArray.from_arrays(
                    offsets, pa.array(probs, from_pandas=True)
                )
                yield batch.select(keep_cols).append_column("probs", probs_by_row)

        schema = (
            df.select(*keep_cols)
            .schema.toNullable()
            .add("probs", ArrayType(DoubleType()))
        )
        return df.select(*keep_cols, encoder.values()).mapInArrow(score_batches, schema)

    def _stages(
        self,
        trees: Trees,
        features: np.ndarray,
        tree_counts: np.ndarray,
        out_of_bag: bool,
    ) -> np.ndarray:
        """Compute each row's predicted probability at each tree count."""
        table = CodeTable(self.bins.codes(features))
        hashes = hash_rows(features) if out_of_bag else None
        values_by_tree = chain.from_iterable(
            assignments.look_up(trees.values) for assignments in trees.descend(table)
        )
        running_totals = np.zeros((2, len(features)))
        stages = np.empty((len(tree_counts), 2, len(features)))
        for tree_id, leaf_values in enumerate(values_by_tree):
            votes = 1
            if out_of_bag:
                votes = (
                    sample_bootstrap_counts(
                        combine_hashes(
                            combine_hashes(np.array([self.seed]), np.array([tree_id])),
                            hashes,
                        )
                    )
                    == 0
                )
                leaf_values *= votes
            running_totals[0] += leaf_values
            running_totals[1] += votes
            stages[tree_counts == tree_id + 1] = running_totals
        leaf_sums, n_votes = stages.transpose(1, 2, 0)
        if self.is_boosted:
            return sigmoid(self.log_odds + leaf_sums)
        return np.divide(
            leaf_sums, n_votes, out=np.full(leaf_sums.shape, np.nan), where=n_votes > 0
        ).clip(0, 1)

    def gains(self, n_features: int) -> np.ndarray:
        """Return the total split gain for each feature."""
        splits = self.nodes[self.nodes["slot"] != LEAF]
        return np.bincount(splits["slot"], splits["gain"], n_features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes as Parquet and the model metadata as JSON."""
        nodes = pa.table(
            {name: np.ascontiguousarray(self.nodes[name]) for name in NODE_DTYPE.names}
        )
        spark.createDataFrame(nodes).write.parquet(f"{path}/nodes")
        metadata = {
            "cuts": self.bins.cuts,
            "log_odds": self.log_odds,
            "seed": self.seed,
        }
        folders.write_text(spark, f"{path}/ensemble.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        table = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("key")
        nodes = np.asarray(
            np.rec.fromarrays(
                [table[name].to_numpy() for name in NODE_DTYPE.names], NODE_DTYPE
            )
        )
        metadata = json.loads(folders.read_text(spark, f"{path}/ensemble.json"))
        return cls(nodes, Bins(metadata.pop("cuts")), **metadata)
