"""Small NumPy helpers for the work inside a task."""

import gc
from functools import cache

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def take_unchecked(
    values: np.ndarray, places: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """``take`` for places that are known to exist. Without the check of their bounds it is up to thrice as fast."""
    return values.take(places, axis, mode="wrap")


def raise_malloc_trim_threshold() -> None:
    """Have the process keep the memory of short-lived arrays instead of faulting it in anew for each.

    glibc holds on to twice the largest block, up to 32 MB, that it has seen freed. This one is never touched.
    """
    np.empty(30 << 20, np.uint8)


@cache
def shorten_garbage_collection() -> None:
    """Exempt what the process holds now, mainly its modules, from searches for cycles. Only the first call counts.

    A worker makes such a search after each task, and with pandas loaded that takes as long as a short task does.
    """
    gc.freeze()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities, without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Some lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
