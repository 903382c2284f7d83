"""Recommend the nightly rate that maximises expected rent.

The forecast gives the booking probability at the posted rate. Booking odds are assumed to follow a power law in the
rate, ``odds = posted_odds * (rate / posted_rate) ** -sensitivity``. Expected rent is then maximised where the odds
equal ``sensitivity - 1``, so the rate should rise for nights with higher odds and fall for nights with lower odds.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    log,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
    var_pop,
    when,
    year,
)

from nightledger.operators.price_tests import estimate_demand_slopes

# At this sensitivity, rates increase exactly when the probability exceeds 0.5, the lower review threshold.
ASSUMED_SENSITIVITY = 2.0

# An estimated sensitivity is used only if it is at least this many standard errors above zero.
_MIN_Z_SCORE = 3.0

# A property's rate is bounded by these quantiles of its historical paid-to-posted rate ratio. Properties with too
# few paid nights fall back to the default band.
_PAID_QUANTILES = (0.05, 0.95)
MIN_PAID_NIGHTS = 30
_DEFAULT_PRICE_BAND = (0.9, 1.1)


@dataclass(frozen=True)
class PriceSensitivity:
    """The price elasticity of the booking odds, and whether it was estimated or assumed."""

    value: float
    source: str


def estimate_sensitivity(
    priced_history_df: DataFrame, default: float = ASSUMED_SENSITIVITY
) -> PriceSensitivity:
    """Estimate price sensitivity by regressing occupancy on log posted rate within each property across years.

    Each property is compared with itself in the same series, season and day type, controlling for market-wide effects
    in each year. Managers tend to raise rates when demand is high, which can mask the effect or reverse its sign, so
    ``default`` is used unless the slope is significantly negative.
    """
    group_cols = ["property_code", "series", "season", "weekend"]
    yearly_df = (
        priced_history_df.filter("posted_rate > 0")
        .groupBy(*group_cols, year("day").alias("year"))
        .agg(
            avg(log("posted_rate")).alias("log_rate"),
            avg("occupied").alias("occupancy"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    mean_occupancy = avg("occupancy").over(group_window)
    demeaned_df = yearly_df.withColumns(
        {
            "x": col("log_rate") - avg("log_rate").over(group_window),
            "y": col("occupancy") - mean_occupancy,
            "steepness": mean_occupancy * (1 - mean_occupancy),
        }
    )
    agg_exprs = {
        "n": count("*"),
        "xx": regr_sxx("y", "x"),
        "xy": regr_sxy("y", "x"),
        "yy": regr_syy("y", "x"),
        "steepness": F.sum("steepness"),
    }
    market_stats_df = demeaned_df.groupBy("year", "season", "weekend").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    n, sxx, sxy, syy, logistic_slope_sum = market_stats_df.agg(
        *map(F.sum, agg_exprs)
    ).first()
    if not n or sxx / n < 1e-12 or sxy >= 0 or n * sxy**2 < _MIN_Z_SCORE**2 * sxx * syy:
        return PriceSensitivity(default, "assumed")
    return PriceSensitivity(-(sxy / sxx) / (logistic_slope_sum / n), "measured")


def estimate_sensitivity_from_test(
    nights_df: DataFrame, default: float = ASSUMED_SENSITIVITY
) -> PriceSensitivity:
    """Estimate price sensitivity from a price test, using ``default`` unless the slope is significantly negative."""
    demand = estimate_demand_slopes(
        nights_df.withColumn("is_tested", lit(True)), "is_tested"
    ).first()
    if (
        not demand
        or demand.std_error is None
        or -demand.slope <= _MIN_Z_SCORE * demand.std_error
    ):
        return PriceSensitivity(default, "assumed")
    return PriceSensitivity(
        -demand.slope / nights_df.agg(var_pop("occupied")).first()[0], "price_test"
    )


def compute_price_bands(
    priced_history_df: DataFrame, min_paid_nights: int = MIN_PAID_NIGHTS
) -> DataFrame:
    """Compute ``lowest`` and ``highest`` bounds on the paid-to-posted ratio per property with enough paid nights."""
    ratio = col("daily_rental_rate") / col("posted_rate")
    return (
        priced_history_df.filter(
            "occupied = 1 AND daily_rental_rate > 0 AND posted_rate > 0"
        )
        .groupBy("property_code")
        .agg(
            count("*").alias("n_nights"),
            percentile_approx(ratio, _PAID_QUANTILES).alias("band"),
        )
        .filter(col("n_nights") >= min_paid_nights)
        .selectExpr(
            "property_code",
            "least(band[0], 1) AS lowest",
            "greatest(band[1], 1) AS highest",
        )
    )


def recommend_rates(
    days_df: DataFrame, bands_df: DataFrame, sensitivity: PriceSensitivity
) -> DataFrame:
    """Return each day's optimal rate within the property's price band, with its booking probability and expected rent.

    Args:
        days_df: one row per property and day with ``prob``, ``posted_rate`` and ``is_booked``.
        bands_df: the output of :func:`compute_price_bands`.
        sensitivity: the output of :func:`estimate_sensitivity`.

    Returns:
        The input rows with ``recommended_rate``, ``recommended_prob``, ``posted_rent``, ``recommended_rent`` and an
        ``action`` of raise, lower, keep, booked or unpriced. Booked and unpriced days get no recommendation.
        ``price_band`` is ``paid`` if the property's own band was applied and ``fixed`` for the default band.
    """
    prob = col("prob")
    posted_rate = col("posted_rate")
    factor = col("factor")
    optimal_factor = col("highest")
    if sensitivity.value > 1:
        unconstrained_factor = try_divide(
            prob, (1 - prob) * (sensitivity.value - 1)
        ) ** (1 / sensitivity.value)
        optimal_factor = greatest(least(unconstrained_factor, "highest"), "lowest")
    is_open = ~col("is_booked") & (posted_rate > 0)
    scaled_prob = prob * factor**-sensitivity.value
    action = (
        when(col("is_booked"), "booked")
        .when(isnull(factor), "unpriced")
        .when(factor > 1, "raise")
        .when(factor < 1, "lower")
        .otherwise("keep")
    )
    return (
        days_df.join(bands_df, "property_code", "left")
        .withColumn("price_band", when(isnull("lowest"), "fixed").otherwise("paid"))
        .fillna(dict(zip(("lowest", "highest"), _DEFAULT_PRICE_BAND)))
        .withColumn("factor", when(is_open, optimal_factor))
        .withColumn("recommended_prob", scaled_prob / (scaled_prob + 1 - prob))
        .select(
            *days_df.columns,
            (posted_rate * factor).alias("recommended_rate"),
            "recommended_prob",
            when(is_open, posted_rate * prob).alias("posted_rent"),
            (posted_rate * factor * col("recommended_prob")).alias("recommended_rent"),
            action.alias("action"),
            "price_band",
            lit(float(sensitivity.value)).alias("sensitivity"),
            lit(sensitivity.source).alias("sensitivity_source"),
        )
    )
