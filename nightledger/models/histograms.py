"""Split histograms: row weights, gradients and Hessians, summed by leaf, feature and code.

The sums are fixed-point integers, so they are exact and independent of summation order.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from nightledger.functions.arrays import run_start_mask

MAX_FEATURES = 255

# The best split of a leaf, with the sums of the whole leaf and of its right child.
SPLIT_DTYPE = np.dtype(
    [
        ("leaf", "<i8"),
        *((name, "<i4") for name in ("slot", "low", "high")),
        ("gain", "<f8"),
    ]
    + [(name, "<f8", (3,)) for name in ("total", "right")]
)

_FIXED_POINT_UNIT = 2.0**-22
_CODE_BITS = 32
_CELL_BITS = _CODE_BITS + MAX_FEATURES.bit_length()
_MERGE_THRESHOLD_CELLS = 1 << 20


def cell_keys(
    leaves: np.ndarray, slots: np.ndarray, codes: np.ndarray, is_categorical: np.ndarray
) -> np.ndarray:
    """Pack leaf, feature and code into keys that sort in that order, after the leaf's totals.

    The lowest bit distinguishes a categorical level from a numeric bin.
    """
    return total_keys(leaves) | (slots + 1) << _CODE_BITS | codes << 1 | is_categorical


def total_keys(leaves: np.ndarray) -> np.ndarray:
    """Return the keys that hold each leaf's totals over all its rows."""
    return leaves << _CELL_BITS


def to_fixed_point(values: np.ndarray) -> np.ndarray:
    """Convert floats to the fixed-point integers stored in a histogram."""
    return np.rint(values / _FIXED_POINT_UNIT).astype(np.int64)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum each row of integer ``values`` by zero-based group ID."""
    sums = np.zeros((len(values), n_groups), np.int64)
    for row_sums, row_values in zip(sums, values):
        np.add.at(row_sums, group_ids, row_values.view(row_sums.dtype))
    return sums


class Histogram(NamedTuple):
    """A sparse histogram: the distinct ``keys`` of its non-empty cells, and three rows of ``sums``."""

    keys: np.ndarray = np.empty(0, np.int64)
    sums: np.ndarray = np.empty((3, 0), np.int64)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        """Build a histogram by summing ``values`` by key."""
        group_ids, unique_keys = pd.factorize(keys)
        return cls(unique_keys, sum_by_group(group_ids, values, len(unique_keys)))

    @classmethod
    def merged(cls, histograms: Iterable[Self]) -> Self:
        """Merge any number of histograms, using memory proportional to the result."""
        buffer, n_unmerged = [cls()], 0
        for histogram in histograms:
            buffer.append(histogram)
            n_unmerged += len(histogram.keys)
            if n_unmerged > max(len(buffer[0].keys), _MERGE_THRESHOLD_CELLS):
                buffer = [cls.of(*map(np.hstack, zip(*buffer)))]
                n_unmerged = 0
        return cls.of(*map(np.hstack, zip(*buffer)))

    def dealt(self, n_partitions: int, n_salts: int) -> Iterator[tuple[int, Self]]:
        """Partition the histogram by leaf, salting each leaf's categorical levels across ``n_salts`` partitions.

        The leaf's totals are replicated to each of those partitions.
        """
        total_indices = np.flatnonzero(self.keys % (1 << _CELL_BITS) == 0)
        indices = np.concatenate(
            [np.arange(len(self.keys)), np.tile(total_indices, n_salts - 1)]
        )
        levels = (self.keys & 1) * (self.keys % (1 << _CODE_BITS) >> 1)
        salts = np.concatenate(
            [levels % n_salts, np.arange(1, n_salts).repeat(len(total_indices))]
        )
        partition_ids = ((self.keys[indices] >> _CELL_BITS) + salts) % n_partitions
        order = np.argsort(partition_ids)
        for chunk in np.split(
            order, np.flatnonzero(run_start_mask(partition_ids[order]))
        )[1:]:
            yield int(partition_ids[chunk[0]]), Histogram(
                self.keys[indices[chunk]], self.sums[:, indices[chunk]]
            )

    def best_splits(self) -> np.ndarray:
        """Find the split of each leaf that most reduces the squared error of its gradients.

        The right child is one categorical level, or all numeric bins at or above a threshold. The left child's sums
        are derived by subtracting it from the leaf's totals. Ties go to the first feature and the lowest code.
        """
        order = np.argsort(self.keys)
        keys, sums = self.keys[order], self.sums[:, order]
        leaves, cells = np.divmod(keys, 1 << _CELL_BITS)
        codes, is_categorical = np.divmod(cells % (1 << _CODE_BITS), 2)
        leaf_starts = np.flatnonzero(cells == 0)
        group_ids = np.cumsum(cells == 0) - 1
        is_segment_start = (is_categorical == 1) | run_start_mask(keys >> _CODE_BITS)
        prefix_sums = sums.cumsum(axis=1)
        segment_ends = (
            np.append(np.flatnonzero(is_segment_start), len(keys))[
                np.cumsum(is_segment_start)
            ]
            - 1
        )
        total = sums[:, leaf_starts[group_ids]] * _FIXED_POINT_UNIT
        right = (prefix_sums[:, segment_ends] - prefix_sums + sums) * _FIXED_POINT_UNIT
        left = total - right
        contrast = right[1] * left[0] - left[1] * right[0]
        denominator = left[0] * right[0] * total[0]
        gains = np.divide(
            contrast**2, denominator, out=np.zeros(len(keys)), where=denominator > 0
        )

        best = np.flatnonzero(
            gains == np.maximum.reduceat(gains, leaf_starts)[group_ids]
        )
        best = best[run_start_mask(group_ids[best])]
        slots = (cells[best] >> _CODE_BITS) - 1
        upper_bounds = np.where(
            is_categorical[best], codes[best], np.iinfo(np.int32).max
        )
        fields = [
            leaves[best],
            slots,
            codes[best],
            upper_bounds,
            gains[best],
            total.T[best],
            right.T[best],
        ]
        return np.asarray(np.rec.fromarrays(fields, SPLIT_DTYPE))
