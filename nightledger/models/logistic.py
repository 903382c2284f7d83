"""L2-regularised logistic regression with a coefficient per property, fitted by Newton's method on Spark.

Each row activates only one property indicator, so given the remaining *shared* coefficients, each property's
coefficient is a one-dimensional problem. Patterns are therefore grouped into blocks that never split a property, and
each Newton step runs as one Spark job:

1. Each task solves exactly for the coefficients of its properties.
2. It eliminates them from the Newton system (the Schur complement), leaving a gradient and a Hessian over the shared
   coefficients only. Spark sums these across tasks.
3. The driver solves the reduced system, whose size depends on the number of towns, seasons and other attributes, not
   on the number of properties.

Property coefficients are never collected or broadcast during training: they are recomputed at each step and returned
as a DataFrame.
"""

import json
import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from nightledger import folders
from nightledger.functions.arrays import sigmoid
from nightledger.models.encoding import Encoder, Examples
from nightledger.models.features import LABEL, WEIGHT
from nightledger.scaling import broadcast_if_small, materialize
from nightledger.shipping import ship_library

log = logging.getLogger(__name__)

# Limits memory use: each task and the solver hold a dense square matrix of this dimension.
MOST_SHARED_WEIGHTS = 4000

_PROPERTY_COL = "property_code"
_PROPERTY_WEIGHTS_SCHEMA = f"{_PROPERTY_COL}_rank int, home_weight double"
_PATTERNS_PER_BLOCK = 4000
_MAX_PROPERTY_ITERATIONS = 100

Batches = Iterator[pa.RecordBatch]


def _get_shared_encoder(encoder: Encoder) -> Encoder:
    return (
        encoder.without(_PROPERTY_COL)
        if _PROPERTY_COL in encoder.features.categorical
        else encoder
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model.

    Attributes:
        weights: the intercept, followed by the shared coefficients in feature vector order.
        home_weights: the per-property coefficients.
    """

    weights: list[float]
    home_weights: DataFrame

    def score(
        self, encoded_df: DataFrame, encoder: Encoder, *keep_cols: str
    ) -> DataFrame:
        """Return ``keep_cols`` and ``prob`` for encoded rows. Null and unseen values contribute nothing."""
        return self.log_odds(encoded_df, encoder, *keep_cols).select(
            *keep_cols, (1 / (1 + exp(-col("log_odds")))).alias("prob")
        )

    def log_odds(
        self, encoded_df: DataFrame, encoder: Encoder, *keep_cols: str
    ) -> DataFrame:
        """Return ``keep_cols`` and ``log_odds``, the intercept plus one term per feature, for encoded rows."""
        shared_encoder, (intercept, *weights) = _get_shared_encoder(encoder), (
            f"{weight!r}D" for weight in self.weights
        )
        terms = [
            f"{weights[shared_encoder.offsets[name]]} * double(`{name}`)"
            for name in shared_encoder.features.numeric
        ]
        for name in shared_encoder.features.categorical:
            level_weights = weights[shared_encoder.offsets[name] :][
                : shared_encoder.n_levels[name]
            ]
            terms.append(f"get(array({', '.join(level_weights)}), `{name}_rank`)")
        if shared_encoder is not encoder:
            encoded_df = encoded_df.join(
                broadcast_if_small(self.home_weights, encoder.n_levels[_PROPERTY_COL]),
                f"{_PROPERTY_COL}_rank",
                "left",
            )
            terms.append("home_weight")
        log_odds = expr(
            " + ".join([intercept, *(f"coalesce({term}, 0D)" for term in terms)])
        )
        return encoded_df.select(*keep_cols, log_odds.alias("log_odds"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the property coefficients as Parquet, and the intercept and shared coefficients as JSON."""
        self.home_weights.write.parquet(f"{path}/home_weights")
        folders.write_text(spark, f"{path}/weights.json", json.dumps(self.weights))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        property_weights_df = spark.read.schema(_PROPERTY_WEIGHTS_SCHEMA).parquet(
            f"{path}/home_weights"
        )
        return cls(
            json.loads(folders.read_text(spark, f"{path}/weights.json")),
            property_weights_df,
        )


class _PropertyBlock:
    """All patterns for a group of properties, with their optimal coefficients given the shared coefficients.

    Each pattern is laid out as property rank (-1 if absent), label, sample weight and ``Encoder.values``.
    """

    def __init__(self, problem: "_Problem", flat_patterns: np.ndarray):
        patterns = flat_patterns.reshape(-1, 3 + len(problem.offsets))
        ranks, self._labels, self._n_days = patterns[:, :3].T
        values = patterns[:, 3:]
        is_categorical = np.arange(len(problem.offsets)) >= problem.n_numbers
        columns = (
            1
            + problem.offsets
            + np.where(is_categorical, values - 1, 0).astype(np.int64)
        )
        self._columns = np.insert(columns, 0, 0, axis=1)
        self._entries = np.insert(
            np.where(is_categorical, values > 0, values), 0, 1, axis=1
        )
        self._penalty = problem.penalty
        self._width = len(problem.weights)
        self.ranks, self._homes = np.unique(ranks.astype(np.int32), return_inverse=True)
        self.weights = np.zeros(len(self.ranks))

        shared_scores = (problem.weights[self._columns] * self._entries).sum(axis=1)
        for _ in range(_MAX_PROPERTY_ITERATIONS):
            self._scores = shared_scores + self.weights[self._homes]
            probs = sigmoid(self._scores)
            self._slopes = self._n_days * (probs - self._labels)
            self._curvatures = self._n_days * probs * (1 - probs)
            hessian_diag = np.bincount(self._homes, self._curvatures) + self._penalty
            self._compliance = (self.ranks >= 0) / hessian_diag
            steps = (
                np.bincount(self._homes, self._slopes) + self._penalty * self.weights
            ) * self._compliance
            if np.abs(steps).max() < 1e-10:
                break
            # Clip the Newton step to 1 in log-odds to prevent overshooting.
            self.weights -= steps.clip(-1, 1)

    def add_to(self, system: np.ndarray) -> None:
        """Accumulate this block into ``system`` in place, with the property coefficients eliminated.

        ``system`` holds the Hessian, plus a final row containing the gradient followed by the loss.
        """
        columns = self._columns
        weighted_entries = self._entries * self._curvatures[:, None]
        flat_indices = columns[:, :, None] * len(system) + columns[:, None]
        np.add.at(
            system.ravel(),
            flat_indices.ravel(),
            (weighted_entries[:, :, None] * self._entries[:, None]).ravel(),
        )
        active_columns, inverse_indices = np.unique(columns, return_inverse=True)
        cross_hessian = np.zeros((len(self.ranks), len(active_columns)))
        np.add.at(
            cross_hessian,
            (self._homes[:, None], inverse_indices.reshape(columns.shape)),
            weighted_entries,
        )
        system[np.ix_(active_columns, active_columns)] -= cross_hessian.T @ (
            cross_hessian * self._compliance[:, None]
        )
        system[-1, :-1] += np.bincount(
            columns.ravel(),
            (self._entries * self._slopes[:, None]).ravel(),
            self._width,
        )
        system[-1, -1] += self._n_days @ (
            np.logaddexp(0, self._scores) - self._labels * self._scores
        )
        system[-1, -1] += self._penalty / 2 * (self.weights @ self.weights)


@dataclass(frozen=True)
class _Problem:
    """Solver state: shared coefficients, shared feature offsets, numeric feature count and L2 penalty."""

    weights: np.ndarray
    offsets: np.ndarray
    n_numbers: int
    penalty: float

    def _blocks(self, batches: Batches) -> Iterator[_PropertyBlock]:
        return (
            _PropertyBlock(self, block.values.to_numpy())
            for batch in batches
            for block in batch["block"]
        )

    def _partial_system(self, batches: Batches) -> Batches:
        system = np.zeros((len(self.weights) + 1,) * 2)
        for block in self._blocks(batches):
            block.add_to(system)
        flat_indices = np.flatnonzero(np.tril(system))
        yield pa.record_batch(
            {"cell": flat_indices, "value": system.ravel()[flat_indices]}
        )

    def newton_system(self, blocks: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the regularised loss, its gradient and its Hessian."""
        sums = (
            blocks.mapInArrow(self._partial_system, "cell long, value double")
            .groupBy("cell")
            .sum("value")
            .toArrow()
        )
        system = np.zeros((len(self.weights) + 1,) * 2)
        system.ravel()[sums[0].to_numpy()] = sums[1].to_numpy()
        penalties = np.insert(np.full(len(self.weights) - 1, self.penalty), 0, 0)
        lower = system[:-1, :-1]
        hessian = lower + np.tril(lower, -1).T + np.diag(penalties)
        return (
            system[-1, -1] + penalties @ self.weights**2 / 2,
            system[-1, :-1] + penalties * self.weights,
            hessian,
        )

    def home_weights(self, batches: Batches) -> Batches:
        """Yield the rank and coefficient of each property."""
        for block in self._blocks(batches):
            columns = [
                values[block.ranks >= 0] for values in (block.ranks, block.weights)
            ]
            yield pa.record_batch(columns, [f"{_PROPERTY_COL}_rank", "home_weight"])


def _build_property_blocks(examples: Examples, shared_encoder: Encoder) -> DataFrame:
    """Bucket patterns into blocks by property hash, or by feature hash where there is no property.

    A property has at most one pattern per day, so blocks are roughly equal in size.
    """
    has_property_feature = shared_encoder is not examples.encoder
    values = shared_encoder.values()
    property_rank = col(f"{_PROPERTY_COL}_rank") if has_property_feature else lit(None)
    bucket_hash = when(property_rank.isNotNull(), xxhash64(property_rank)).otherwise(
        xxhash64(values)
    )
    pattern = concat(
        array(coalesce(property_rank, lit(-1)), LABEL, WEIGHT).cast("array<double>"),
        values,
    )
    grouped = examples.rows.groupBy(
        pmod(bucket_hash, lit(ceil(examples.n_patterns / _PATTERNS_PER_BLOCK)))
    )
    blocks = grouped.agg(
        flatten(sort_array(collect_list(pattern))).alias("block")
    ).select("block")
    return materialize(
        blocks.repartition(Examples.n_tasks(blocks.sparkSession, examples.n_patterns))
    )


def fit_logistic_model(
    examples: Examples, penalty: float, max_iterations: int, tolerance: float
) -> LogisticModel:
    """Fit the model by Newton's method until the expected decrease in mean loss is within ``tolerance``.

    A step that increases the loss is halved. If ``max_iterations`` is reached, a warning is logged and the best
    coefficients found so far are used.
    """
    shared_encoder = _get_shared_encoder(examples.encoder)
    if shared_encoder.width > MOST_SHARED_WEIGHTS:
        raise ValueError(
            f"The features other than the home take {shared_encoder.width} positions; Newton's method allows"
            f" {MOST_SHARED_WEIGHTS}, and WideLogistic any number"
        )
    ship_library(examples.rows.sparkSession)
    blocks = _build_property_blocks(examples, shared_encoder)
    offsets = np.array(list(shared_encoder.offsets.values()), np.int64)
    best = _Problem(
        np.zeros(1 + shared_encoder.width),
        offsets,
        len(shared_encoder.features.numeric),
        penalty,
    )
    best_loss, step = np.inf, 0.0
    for _ in range(max_iterations):
        candidate = replace(best, weights=best.weights - step)
        loss, gradient, hessian = candidate.newton_system(blocks)
        if loss > best_loss:
            step = step / 2
            continue
        best = candidate
        best_loss = loss
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step / 2 <= tolerance * examples.n_rows:
            break
    else:
        log.warning(
            "Logistic regression has not converged after %d iterations", max_iterations
        )
    return LogisticModel(
        best.weights.tolist(),
        materialize(blocks.mapInArrow(best.home_weights, _PROPERTY_WEIGHTS_SCHEMA)),
    )
