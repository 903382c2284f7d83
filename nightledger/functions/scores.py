"""Column expressions for evaluating predicted probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
)

_PROB_EPSILON = 1e-15

# Means of equal values can differ by floating-point error, so a series with a range within this counts as constant.
_CONSTANT_TOLERANCE = 1e-12


def predicted_class(prob: Column) -> Column:
    """Return 1 if the booking probability is above 0.5, otherwise 0. Exactly 0.5 gives 0."""
    return (prob > 0.5).cast("int")


def row_log_loss(label: Column, prob: Column) -> Column:
    """Return the log loss of one prediction. Probabilities are clipped away from 0 and 1 to keep the loss finite."""
    clipped = least(greatest(prob, lit(_PROB_EPSILON)), lit(1 - _PROB_EPSILON))
    return -log(when(label == 1, clipped).otherwise(1 - clipped))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate the Pearson correlation over rows where both values are non-null. Null if either series is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_vary = (F.max(x) - F.min(x) > _CONSTANT_TOLERANCE) & (
        F.max(y) - F.min(y) > _CONSTANT_TOLERANCE
    )
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(both_vary, greatest(least(correlation, lit(1.0)), lit(-1.0)))
