"""Jobs that build dashboard charts from a saved model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.concurrency import run_concurrently
from nightledger.folders import resolve_output_dir
from nightledger.models.features import ROW_KEY
from nightledger.models.learners import BoostedTrees, Learner
from nightledger.models.occupancy import OccupancyModel, TrainingSet
from nightledger.operators.history import slice_days
from nightledger.operators.horizon import build_horizon_features
from nightledger.operators.reports import CHARTS, build_menu_charts
from nightledger.scaling import materialize
from nightledger.settings import FORECAST_START, HORIZON_DAYS, PEAK_SEASON, PeakSeason
from nightledger.sources.catalog import unique_table_name, read_table, write_table
from nightledger.sources.tables import read_inputs


def chart_saved_model(
    spark: SparkSession,
    model_dir: str,
    horizon_table: str,
    history_table: str,
    choices: tuple[str | None, ...] = (),
    charts: tuple[str, ...] = CHARTS,
    as_of: date = FORECAST_START,
    peak: PeakSeason = PEAK_SEASON,
) -> DataFrame:
    """Score ``horizon_table`` once with a saved model and chart it against ``history_table``, without retraining.

    ``choices`` holds property codes, with None for the portfolio. If it is empty, every menu option is charted.
    """
    scores = OccupancyModel.load(spark, model_dir).score(
        read_table(spark, horizon_table)
    )
    scores = materialize(scores.select(*ROW_KEY, "prob"))
    return build_menu_charts(
        read_table(spark, history_table), scores, as_of, peak, choices, charts
    )


def charts_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    horizon_table: str | None = None,
    history_table: str | None = None,
    choices: tuple[str, ...] = (),
    charts: tuple[str, ...] = CHARTS,
    learner: Learner = BoostedTrees(),
    start: date = FORECAST_START,
) -> DataFrame:
    """Build the year and peak charts for the portfolio and every eligible property from a saved model.

    If the model or either catalog table is not given, it is first built from the input tables. Tables built here
    are not bucketed: bucketing full daily rows costs more than shuffling the charts' aggregates.
    """
    folder = resolve_output_dir(spark, out_dir, "charts_from_saved_model")

    def fit_and_save_model() -> str:
        (days,) = read_inputs(spark, data_dir, "property_days")
        TrainingSet.of_days(slice_days(days, before=start)).fit(learner).save(
            f"{folder}/model"
        )
        return f"{folder}/model"

    def create_table(table_type: str) -> str:
        days, rates = read_inputs(spark, data_dir, "property_days", "season_rates")
        table_name = unique_table_name(table_type)
        df = (
            build_horizon_features(days, rates, start, HORIZON_DAYS)
            if table_type == "horizon"
            else days
        )
        write_table(df, table_name, path=f"{folder}/{table_name}")
        return table_name

    sources = run_concurrently(
        spark,
        lambda: model_dir or fit_and_save_model(),
        lambda: horizon_table or create_table("horizon"),
        lambda: history_table or create_table("history"),
    )
    return chart_saved_model(spark, *sources, choices, charts, as_of=start)
