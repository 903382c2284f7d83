"""Deterministic sampling for tree learners: feature sampling per node and row sampling per tree.

Every sampling decision is derived from a hash of its inputs. Tasks therefore need no precomputed samples, retried
tasks produce the same results, and the fitted model does not depend on how its rows are partitioned.
"""

from functools import cache
from statistics import NormalDist

import numpy as np

from nightledger.functions.arrays import mix64, take_unchecked
from nightledger.functions.draws import POISSON_CDF

# Binomial counts are sampled from a table of 2**_QUANTILE_BITS quantiles, which are exact up to
# _MAX_EXACT_BINOMIAL_DAYS and use a normal approximation above that.
_QUANTILE_BITS = 12
_MAX_EXACT_BINOMIAL_DAYS = 256
_QUANTILE_PROBS = (np.arange(1 << _QUANTILE_BITS) + 0.5) / (1 << _QUANTILE_BITS)
_NORMAL_QUANTILES = np.array(list(map(NormalDist().inv_cdf, _QUANTILE_PROBS)))
# Odd 32-bit multiplier derived from the golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit integers into element-wise hashes."""
    return mix64(mix64(hashes.astype(np.uint64)) + values.astype(np.uint64))


def hash_rows(values: np.ndarray) -> np.ndarray:
    """Hash each row of a matrix of doubles."""
    return combine_hashes(
        np.arange(1, values.shape[1] + 1), values.view(np.uint64)
    ).sum(axis=1, dtype=np.uint64)


def hash_positions(positions: np.ndarray) -> np.ndarray:
    """Return the 32-bit hash of each feature vector position, for use in feature sampling."""
    return mix64(positions.astype(np.uint64) + 1).astype(np.uint32)


def is_hash_sampled(
    node_hashes: np.ndarray, position_hashes: np.ndarray, sampling_probs: np.ndarray
) -> np.ndarray:
    """Like :func:`is_position_sampled`, but for positions already hashed with :func:`hash_positions`."""
    mixed_hashes = (node_hashes.astype(np.uint32) ^ position_hashes) * _HASH_MULTIPLIER
    return (mixed_hashes ^ mixed_hashes >> 15) * _HASH_MULTIPLIER <= (
        sampling_probs * np.iinfo(np.uint32).max
    ).astype(np.uint32)


def is_position_sampled(
    node_hashes: np.ndarray, positions: np.ndarray, sampling_probs: np.ndarray
) -> np.ndarray:
    """Return whether each position is a split candidate for each node. The three arrays are broadcast together."""
    return is_hash_sampled(node_hashes, hash_positions(positions), sampling_probs)


def sample_bootstrap_counts(hashes: np.ndarray) -> np.ndarray:
    """Return each item's count in a bootstrap sample, drawn from a Poisson distribution with mean 1."""
    return np.searchsorted(POISSON_CDF, (hashes >> 11) / 2.0**53, "right")


@cache
def _binomial_quantiles(share: float) -> np.ndarray:
    table = np.empty((_MAX_EXACT_BINOMIAL_DAYS + 1, len(_QUANTILE_PROBS)), np.int16)
    pmf = np.ones(1)
    for n_days in range(_MAX_EXACT_BINOMIAL_DAYS + 1):
        table[n_days] = np.cumsum(pmf).searchsorted(_QUANTILE_PROBS)
        pmf = np.convolve(pmf, [1 - share, share])
    return table


def sample_day_counts(
    n_days: np.ndarray, share: float, hashes: np.ndarray
) -> np.ndarray:
    """Draw a binomial count per pattern, keeping each of its ``n_days`` independently with probability ``share``."""
    quantile_indices = (hashes >> (64 - _QUANTILE_BITS)).astype(np.int64)
    row_offsets = (
        np.minimum(n_days, _MAX_EXACT_BINOMIAL_DAYS).astype(np.int64) << _QUANTILE_BITS
    )
    counts = take_unchecked(
        _binomial_quantiles(share), row_offsets + quantile_indices
    ).astype(np.float64)
    use_normal_approx = np.broadcast_to(n_days > _MAX_EXACT_BINOMIAL_DAYS, counts.shape)
    n_trials, quantile_indices = (
        np.broadcast_to(values, counts.shape)[use_normal_approx]
        for values in (n_days, quantile_indices)
    )
    counts[use_normal_approx] = np.rint(
        n_trials * share
        + np.sqrt(n_trials * share * (1 - share)) * _NORMAL_QUANTILES[quantile_indices]
    ).clip(0, n_trials)
    return counts
