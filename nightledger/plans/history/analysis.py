"""Analytical queries over the stored daily table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, month, percentile_approx

from nightledger import settings
from nightledger.operators import daily_analysis, history
from nightledger.operators.homes import get_latest_details
from nightledger.sources.tables import read_input, read_inputs

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def slice_days(
    spark: SparkSession,
    data_dir: str,
    *,
    property_code: str | None = None,
    start: date | None = None,
    before: date | None = settings.FORECAST_START,
    months: tuple[int, int] | None = settings.PEAK_SEASON.months,
    year: int | None = settings.PEAK_SEASON.base_year,
) -> DataFrame:
    """Return the daily rows matching all non-None filters. Defaults to the base year's peak season."""
    days = history.slice_days(
        read_input(spark, data_dir, "property_days"),
        property_code,
        start,
        before,
        months,
        year,
    )
    return days.select(
        "property_code",
        "day",
        "season",
        "reservation_type",
        "daily_rental_rate",
        "occupied",
    )


def history_gap_check(
    spark: SparkSession, data_dir: str, *, start: date = settings.FORECAST_START
) -> DataFrame:
    """Report missing days and history length for each property in the daily table."""
    return daily_analysis.summarize_missing_days(
        read_input(spark, data_dir, "property_days"), start
    )


def rolling_occupancy(
    spark: SparkSession, data_dir: str, *, lengths: tuple[int, ...] = (28, 364)
) -> DataFrame:
    """Compute each property's occupancy over trailing windows (4 and 52 weeks by default)."""
    return daily_analysis.trailing_occupancy(
        read_input(spark, data_dir, "property_days"), lengths
    )


def vacancy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each property's runs of consecutive vacant days and flag those too short for the minimum stay."""
    return daily_analysis.find_vacant_runs(read_input(spark, data_dir, "property_days"))


def occupancy_revenue_rollup(
    spark: SparkSession, data_dir: str, *, before: date = settings.FORECAST_START
) -> DataFrame:
    """Roll up occupancy, revenue, average daily rate and revenue per available night by year, month and city."""
    days = read_input(spark, data_dir, "property_days")
    return daily_analysis.revenue_rollup(history.slice_days(days, before=before))


def amenity_occupancy(
    spark: SparkSession, data_dir: str, *, before: date = settings.FORECAST_START
) -> DataFrame:
    """Compare occupancy between properties with and without each amenity."""
    days, details = read_inputs(spark, data_dir, "property_days", "property_details")
    return daily_analysis.occupancy_by_amenity(
        history.slice_days(days, before=before), get_latest_details(details)
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p10, p50 and p90 of the nightly rate paid, by city and calendar month."""
    percentiles = (10, 50, 90)
    rate_quantiles = percentile_approx(
        "daily_rental_rate", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        read_input(spark, data_dir, "property_days")
        .filter("occupied = 1 AND daily_rental_rate > 0")
        .groupBy("property_city", month("day").alias("month"))
        .agg(
            count("*").alias("n_nights"),
            *(
                rate_quantiles[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )
