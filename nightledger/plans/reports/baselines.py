"""Jobs that build the retail calendar and the historical baselines derived from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from nightledger import settings
from nightledger.folders import resolve_output_dir
from nightledger.operators import baselines
from nightledger.operators.history import daily_totals_from_stays, slice_days
from nightledger.operators.homes import distinct_properties, get_managed_codes
from nightledger.operators.horizon import horizon_days, explode_horizon_days
from nightledger.operators.reports import horizon_start, with_baseline
from nightledger.settings import PeakSeason
from nightledger.sources.schemas import PROPERTY_TABLES
from nightledger.sources.tables import read_input, read_inputs, store


def _load_history(spark: SparkSession, data_dir: str, before: date) -> DataFrame:
    return slice_days(read_input(spark, data_dir, "property_days"), before=before)


def retail_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``calendar``: the 4-5-4 year, month, week and weekday of every day spanned by the history or forecast."""
    history, forecasts = read_inputs(
        spark, data_dir, "property_days", "forecast_scores"
    )
    calendar = baselines.retail_calendar(
        history.select("day").union(forecasts.select("day"))
    )
    return store(
        calendar, f"{resolve_output_dir(spark, out_dir, 'retail_calendar')}/calendar"
    )


def baseline_portfolio_year(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = settings.FORECAST_START,
    n_days: int = settings.HORIZON_DAYS,
) -> DataFrame:
    """Compute historical portfolio occupancy for each retail day in the horizon, directly from reservations."""
    managed_codes = get_managed_codes(*read_inputs(spark, data_dir, *PROPERTY_TABLES))
    daily_totals = daily_totals_from_stays(
        read_input(spark, data_dir, "reservations"), managed_codes
    )
    baseline = baselines.slot_means_from_totals(slice_days(daily_totals, before=start))
    return baselines.join_baseline_by_slot(
        horizon_days(spark, start, n_days), baseline, how="inner"
    )


def _load_property_baselines(
    spark: SparkSession,
    data_dir: str,
    start: date,
    n_days: int,
    peak: PeakSeason | None,
) -> DataFrame:
    history = _load_history(spark, data_dir, start)
    days = explode_horizon_days(distinct_properties(history), start, n_days)
    return with_baseline(days, history, start, peak).dropna(subset="occupied")


def baseline_property_year(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = settings.FORECAST_START,
    n_days: int = settings.HORIZON_DAYS,
) -> DataFrame:
    """Compute each property's historical occupancy for each retail day in the horizon. No forecast is required."""
    return _load_property_baselines(spark, data_dir, start, n_days, peak=None)


def baseline_property_peak(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = settings.FORECAST_START,
    n_days: int = settings.HORIZON_DAYS,
    peak: PeakSeason = settings.PEAK_SEASON,
) -> DataFrame:
    """Compute each property's scaled base-year occupancy for each peak-season retail day in the horizon."""
    return _load_property_baselines(spark, data_dir, start, n_days, peak)


def baseline_portfolio_peak(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = settings.FORECAST_START,
    n_days: int = settings.HORIZON_DAYS,
    peak: PeakSeason = settings.PEAK_SEASON,
) -> DataFrame:
    """Compute the portfolio's scaled base-year occupancy for each peak-season retail day in the horizon."""
    history = read_input(spark, data_dir, "property_days")
    return with_baseline(
        horizon_days(spark, start, n_days), history, start, peak
    ).dropna(subset="occupied")


def slot_mean_by_property(
    spark: SparkSession, data_dir: str, *, before: date = settings.FORECAST_START
) -> DataFrame:
    """Compute each property's mean occupancy per retail slot."""
    return baselines.expand_slot_columns(
        baselines.slot_means(_load_history(spark, data_dir, before), "property_code")
    )


def slot_mean_portfolio(
    spark: SparkSession, data_dir: str, *, before: date = settings.FORECAST_START
) -> DataFrame:
    """Compute the portfolio's occupancy per retail slot, pooled over all properties and years."""
    return baselines.expand_slot_columns(
        baselines.slot_means(_load_history(spark, data_dir, before))
    )


def horizon_target_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast day with its retail slot, row count, property count and the horizon start date."""
    forecasts = read_input(spark, data_dir, "forecast_scores")
    daily_counts = forecasts.groupBy("day").agg(
        count("*").alias("n_rows"),
        count_distinct("property_code").alias("n_properties"),
    )
    counts_with_slot = baselines.attach_retail_slot(daily_counts).select(
        "day", "slot", "n_rows", "n_properties"
    )
    return baselines.expand_slot_columns(counts_with_slot).withColumn(
        "start_date", horizon_start(forecasts)
    )


def baseline_with_fallback(
    spark: SparkSession, data_dir: str, *, before: date = settings.FORECAST_START
) -> DataFrame:
    """Attach a baseline to every forecast day, falling back to the town or portfolio if the property has none."""
    days = (
        read_input(spark, data_dir, "forecast_scores")
        .select("property_code", "day")
        .distinct()
    )
    return baselines.with_fallback_baseline(
        days, _load_history(spark, data_dir, before)
    )


def retail_week_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each town's retail weeks year over year, using only properties and days present in both years."""
    return baselines.compare_weeks_year_over_year(
        read_input(spark, data_dir, "property_days")
    )


def baseline_confidence_band(
    spark: SparkSession,
    data_dir: str,
    *,
    before: date = settings.FORECAST_START,
    n_resamples: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for portfolio occupancy in each retail week."""
    return baselines.weekly_confidence_band(
        _load_history(spark, data_dir, before), n_resamples, seed
    )
