"""Deterministic random sampling based on a hash of the row key.

Unlike ``rand()``, the values do not depend on row order or partitioning, so a retried task produces the same results.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

# CDF of the Poisson distribution with mean 1. The truncated tail has a probability below 1e-10.
POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(13))
)


def uniform_draw(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined by the seed and the key columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)


def poisson_count(uniform: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) count: the number of times a row appears in a bootstrap sample."""
    count = when(uniform < POISSON_CDF[0], 0)
    for value, cumulative_prob in enumerate(POISSON_CDF[1:], start=1):
        count = count.when(uniform < cumulative_prob, value)
    return count.otherwise(len(POISSON_CDF))
