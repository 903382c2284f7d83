"""Discretize numeric features into a bounded number of bins, using cut points learned from the training data."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx, posexplode

MAX_BINS = 256

# Maximum rank error of the quantile sketch, as a fraction of one bin.
_QUANTILE_ERROR_PER_BIN = 1 / 40


@dataclass(frozen=True)
class Bins:
    """The ascending cut points of each numeric feature. A value's bin index is the number of cut points below it."""

    cuts: list[list[float]]

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Map the numeric columns of ``Encoder.values`` to bin indices. Trailing categorical columns are unchanged."""
        codes = np.empty(values.shape, np.int32)
        for slot, cuts in enumerate(self.cuts):
            codes[:, slot] = np.searchsorted(cuts, values[:, slot])
        codes[:, len(self.cuts) :] = values[:, len(self.cuts) :]
        return codes


def _midpoints(values: list[float]) -> list[float]:
    """Return the midpoints of adjacent distinct values, or the lower value where no double lies between them."""
    distinct = np.unique(values)
    lower, upper = distinct[:-1], distinct[1:]
    midpoints = lower / 2 + upper / 2
    return np.where(midpoints < upper, midpoints, lower).tolist()


def learn_bins(df: DataFrame, n_fits: int, max_bins: int = MAX_BINS) -> list[Bins]:
    """Learn each model's bins from rows with the model index in ``fit`` and the numeric features in ``numbers``.

    Cut points lie between ``max_bins`` evenly spaced quantiles of a feature's distinct values, estimated with a
    mergeable sketch. If a feature has at most ``max_bins`` distinct values, the quantiles include them all, so each
    value gets its own bin and no candidate split is lost.
    """
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / max_bins}D' for i in range(max_bins))})"
    )
    quantiles = percentile_approx(
        "value", probabilities, round(max_bins / _QUANTILE_ERROR_PER_BIN)
    )
    distinct_values = df.select(
        "fit", posexplode("numbers").alias("slot", "value")
    ).distinct()
    quantile_rows = sorted(
        distinct_values.groupBy("fit", "slot").agg(quantiles).collect()
    )
    return [
        Bins(
            [
                _midpoints(values)
                for row_fit, _, values in quantile_rows
                if row_fit == fit
            ]
        )
        for fit in range(n_fits)
    ]
