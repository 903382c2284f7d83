"""Dashboard datasets: menu options, forecast charts and model comparisons.

Forecasts are read from ``forecast_scores`` or, if ``scores_dir`` is given, from a forecast job's ``scores`` output.
History is read from ``property_days`` or the catalog table ``history_table``. A table written by ``build_history`` is
bucketed by property, so a single-property chart reads one bucket and all-property charts avoid shuffling it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from nightledger.folders import resolve_output_dir
from nightledger.operators import reports
from nightledger.operators.history import slice_days
from nightledger.settings import (
    FORECAST_START,
    MODEL_NAMES,
    PEAK_SEASON,
    PRODUCTION_MODEL,
    PeakSeason,
)
from nightledger.sources.catalog import (
    YEAR_PROPERTY_LAYOUT,
    TableLayout,
    unique_table_name,
    read_property_days,
    write_table,
)
from nightledger.sources.tables import read_input, read_stored


def _read_forecast_scores(
    spark: SparkSession, data_dir: str, scores_dir: str | None
) -> DataFrame:
    return (
        read_stored(spark, scores_dir)
        if scores_dir
        else read_input(spark, data_dir, "forecast_scores")
    )


def _read_history_and_scores(
    spark: SparkSession,
    data_dir: str,
    model: str,
    scores_dir: str | None,
    history_table: str | None,
) -> tuple[DataFrame, DataFrame]:
    scores = reports.get_model_scores(
        _read_forecast_scores(spark, data_dir, scores_dir), model
    )
    return read_property_days(spark, data_dir, history_table), scores


def property_year_report(
    spark: SparkSession,
    data_dir: str,
    *,
    property_code: str | None = None,
    model: str = PRODUCTION_MODEL,
    scores_dir: str | None = None,
    history_table: str | None = None,
) -> DataFrame:
    """Compare the forecast with occupancy on the same retail day of earlier years, for one or all properties."""
    history, scores = _read_history_and_scores(
        spark, data_dir, model, scores_dir, history_table
    )
    return reports.property_report(history, scores, property_code)


def report_from_published_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str | None = None,
    layout: TableLayout = YEAR_PROPERTY_LAYOUT,
) -> DataFrame:
    """Publish the daily rows as a catalog table for the charts, and build every property's year report from it.

    The table is partitioned by year and bucketed by property, and stays readable while it is being replaced. If
    ``table`` is omitted, a unique name is generated.
    """
    table_name = table or unique_table_name("history")
    days = read_input(spark, data_dir, "property_days").withColumn("year", year("day"))
    write_table(
        days,
        table_name,
        "replace",
        out_dir if table else resolve_output_dir(spark, out_dir, table_name),
        layout,
    )
    return property_year_report(spark, data_dir, history_table=table_name)


def portfolio_year_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = PRODUCTION_MODEL,
    scores_dir: str | None = None,
    history_table: str | None = None,
) -> DataFrame:
    """Compare the portfolio's mean forecast with its pooled occupancy on the same retail day of earlier years."""
    history, scores = _read_history_and_scores(
        spark, data_dir, model, scores_dir, history_table
    )
    return reports.portfolio_report(history, scores)


def property_peak_report(
    spark: SparkSession,
    data_dir: str,
    *,
    property_code: str | None = None,
    peak: PeakSeason = PEAK_SEASON,
    model: str = PRODUCTION_MODEL,
    scores_dir: str | None = None,
    history_table: str | None = None,
) -> DataFrame:
    """Compare the peak-season forecast with scaled base-year occupancy, for one or all properties."""
    history, scores = _read_history_and_scores(
        spark, data_dir, model, scores_dir, history_table
    )
    return reports.property_report(history, scores, property_code, peak)


def portfolio_peak_report(
    spark: SparkSession,
    data_dir: str,
    *,
    peak: PeakSeason = PEAK_SEASON,
    model: str = PRODUCTION_MODEL,
    scores_dir: str | None = None,
    history_table: str | None = None,
) -> DataFrame:
    """Compare the portfolio's peak-season forecast with its scaled base-year occupancy."""
    history, scores = _read_history_and_scores(
        spark, data_dir, model, scores_dir, history_table
    )
    return reports.portfolio_report(history, scores, peak)


def occupancy_report(
    spark: SparkSession,
    data_dir: str,
    *,
    choice: str | None = None,
    period: str = "year",
    peak: PeakSeason = PEAK_SEASON,
    model: str = PRODUCTION_MODEL,
    scores_dir: str | None = None,
    history_table: str | None = None,
) -> DataFrame:
    """Return the ``year`` or ``peak`` dashboard chart for a property, or for the portfolio if ``choice`` is None."""
    season = reports.get_chart_season(period, peak)
    history, scores = _read_history_and_scores(
        spark, data_dir, model, scores_dir, history_table
    )
    if choice is None:
        return reports.portfolio_report(history, scores, season)
    return reports.property_report(history, scores, choice, season).drop(
        "property_code"
    )


def high_summer_report(
    spark: SparkSession, data_dir: str, *, base_year: int = 2016
) -> DataFrame:
    """Compare the portfolio's July and August forecast with its unscaled occupancy in ``base_year``."""
    summer = PeakSeason(months=(7, 8), base_year=base_year, divisor=1.0)
    return occupancy_report(spark, data_dir, period="peak", peak=summer)


def property_options(
    spark: SparkSession, data_dir: str, *, as_of: date = FORECAST_START
) -> DataFrame:
    """List the dashboard menu options: the portfolio, then properties with more than two years of history."""
    return reports.build_menu_options(
        reports.get_eligible_properties(
            read_input(spark, data_dir, "property_days"), as_of
        )
    )


def dashboard_series(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = FORECAST_START,
    model: str = PRODUCTION_MODEL,
    scores_dir: str | None = None,
    history_table: str | None = None,
) -> DataFrame:
    """Return the days that have both a baseline and a forecast, for every menu option."""
    history, scores = _read_history_and_scores(
        spark, data_dir, model, scores_dir, history_table
    )
    return reports.baseline_vs_forecast(history, scores, as_of)


def top_peak_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    peak: PeakSeason = PEAK_SEASON,
    model: str = PRODUCTION_MODEL,
    scores_dir: str | None = None,
) -> DataFrame:
    """Rank the top ``k`` properties by mean forecast over the peak season."""
    scores = reports.get_model_scores(
        _read_forecast_scores(spark, data_dir, scores_dir), model
    )
    return reports.top_properties(slice_days(scores, months=peak.months), k)


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    models: tuple[str, ...] = MODEL_NAMES,
    scores_dir: str | None = None,
) -> DataFrame:
    """Align the models' forecasts and the baseline by date, per property and for the portfolio."""
    history = read_input(spark, data_dir, "property_days")
    return reports.compare_models(
        history, _read_forecast_scores(spark, data_dir, scores_dir), models
    )


def model_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    models: tuple[str, ...] = MODEL_NAMES,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compute the correlation of each model's forecast with the baseline, per property and for the portfolio."""
    comparison = model_comparison(spark, data_dir, models=models, scores_dir=scores_dir)
    return reports.baseline_correlation(comparison, models, "is_portfolio", "choice")
