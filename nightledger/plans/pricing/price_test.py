"""Price test analysis: price sensitivity of demand and backtests of forecast-driven rate policies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from nightledger.functions.dates import in_month_range
from nightledger.operators.history import slice_days
from nightledger.operators.price_tests import (
    best_tested_change,
    estimate_demand_slopes,
    get_price_test_nights,
    replay_policies,
)
from nightledger.operators.rate_cards import attach_posted_rate
from nightledger.scaling import materialize, disable_broadcast
from nightledger.settings import (
    FORECAST_START,
    PEAK_SEASON,
    PRODUCTION_MODEL,
    REVIEW_THRESHOLDS,
    PeakSeason,
)
from nightledger.sources.tables import read_inputs


def price_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    before: date = FORECAST_START,
    peak: PeakSeason = PEAK_SEASON,
) -> DataFrame:
    """Estimate how occupancy responds to the rate, per series and for the portfolio, split by peak and off-peak."""
    days, price_tests = read_inputs(spark, data_dir, "property_days", "price_tests")
    nights = (
        get_price_test_nights(slice_days(days, before=before), price_tests)
        .withColumn("is_peak", in_month_range("day", peak.months))
        .withColumn("is_portfolio", explode(lit([False, True])))
        .withColumn("series", when(~col("is_portfolio"), col("series")))
    )
    return estimate_demand_slopes(nights, "is_portfolio", "series", "is_peak")


def rate_policy_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    peak: PeakSeason = PEAK_SEASON,
    model: str = PRODUCTION_MODEL,
    raise_above: float = REVIEW_THRESHOLDS[-1],
    raise_by: int = 10,
) -> DataFrame:
    """Backtest three rate policies on the base year's peak season and compare their rent per night.

    ``posted`` keeps the posted rate, ``threshold`` raises it when the booking probability exceeds ``raise_above``, and
    ``demand_model`` maximises expected rent using the demand slope estimated from the test's earlier peak seasons.
    """
    table_names = ("property_days", "price_tests", "validation_scores", "season_rates")
    days, price_tests, scores, rates = read_inputs(spark, data_dir, *table_names)
    year_start = date(peak.base_year, 1, 1)
    next_year_start = date(peak.base_year + 1, 1, 1)
    peak_days = slice_days(days, before=next_year_start, months=peak.months).select(
        "property_code", "day", "occupied"
    )
    nights = materialize(get_price_test_nights(peak_days, price_tests))
    slope_row = estimate_demand_slopes(
        slice_days(nights, before=year_start).withColumn("is_peak", lit(True)),
        "is_peak",
    ).first()
    slope = slope_row and slope_row.slope or 0.0

    forecast = slice_days(scores, year=peak.base_year, months=peak.months).filter(
        col("model") == model
    )
    scored = nights.join(
        disable_broadcast(forecast.select("property_code", "day", "prob")),
        ["property_code", "day"],
    )
    policies = {
        "posted": lit(0),
        "threshold": when(col("prob") > raise_above, raise_by).otherwise(0),
        "demand_model": best_tested_change(col("prob"), slope),
    }
    priced = attach_posted_rate(scored, rates, (year_start, next_year_start))
    return replay_policies(priced.filter("posted_rate > 0"), policies)
