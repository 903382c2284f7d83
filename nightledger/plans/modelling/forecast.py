"""Jobs that produce next year's occupancy forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit

from nightledger.concurrency import map_concurrently
from nightledger.folders import resolve_output_dir
from nightledger.models.drift import compute_category_drift
from nightledger.models.features import (
    CATEGORICAL_FEATURES,
    DEFAULT_FEATURES,
    ROW_KEY,
    Features,
)
from nightledger.models.learners import MODEL_FAMILIES, BoostedTrees, Learner
from nightledger.models.occupancy import OccupancyModel, TrainingSet
from nightledger.operators.baselines import join_baseline_by_slot, slot_means
from nightledger.operators.history import slice_days
from nightledger.operators.homes import get_managed_properties
from nightledger.operators.horizon import build_horizon_features
from nightledger.operators.reports import baseline_correlation, portfolio_forecast
from nightledger.plans.history.build import build_training_rows
from nightledger.scaling import materialize
from nightledger.settings import FORECAST_START, HORIZON_DAYS, PRODUCTION_MODEL
from nightledger.sources.catalog import read_property_days
from nightledger.sources.schemas import PROPERTY_TABLES
from nightledger.sources.stages import StageCache
from nightledger.sources.tables import (
    input_path,
    read_input,
    read_inputs,
    store,
    create_summary_df,
)


def _fit(
    history: DataFrame, learner: Learner, features: Features, output_dir: str
) -> OccupancyModel:
    return TrainingSet.of_days(history, features).fit(
        learner, progress_dir=f"{output_dir}/_progress"
    )


def _forecast(model: OccupancyModel, model_name: str, horizon: DataFrame) -> DataFrame:
    """Score the horizon, returning the ``forecast_scores`` columns that the reports read, plus ``prediction``."""
    return model.score(horizon).select(
        *ROW_KEY, lit(model_name).alias("model"), "prob", "prediction"
    )


def _production_forecast(model_dir: str, horizon: DataFrame) -> DataFrame:
    return _forecast(
        OccupancyModel.load(horizon.sparkSession, model_dir),
        PRODUCTION_MODEL,
        materialize(horizon),
    )


def horizon_feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FORECAST_START,
    n_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Measure categorical feature drift between the training history and the forecast horizon before scoring."""
    days, rates = read_inputs(spark, data_dir, "property_days", "season_rates")
    horizon = build_horizon_features(days, rates, start, n_days)
    return compute_category_drift(
        slice_days(days, before=start), horizon, CATEGORICAL_FEATURES
    )


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    learner: Learner = BoostedTrees(),
    features: Features = DEFAULT_FEATURES,
    start: date = FORECAST_START,
    n_days: int = HORIZON_DAYS,
    training_table: str | None = None,
) -> DataFrame:
    """Score every known property over the forecast horizon with a saved model and write ``scores``.

    If ``model_dir`` is omitted, a model is first fitted on the days before ``start`` and saved as ``model``.
    Properties and their history come from the catalog table ``training_table`` if given, otherwise ``property_days``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "score_saved_model")
    days = read_property_days(spark, data_dir, training_table)
    rates = read_input(spark, data_dir, "season_rates")
    if model_dir is None:
        model_dir = f"{output_dir}/model"
        _fit(slice_days(days, before=start), learner, features, output_dir).save(
            model_dir
        )
    scores = _production_forecast(
        str(model_dir), build_horizon_features(days, rates, start, n_days)
    )
    return store(scores, f"{output_dir}/scores").drop("model")


def forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    learner: Learner = BoostedTrees(),
    features: Features = DEFAULT_FEATURES,
    start: date = FORECAST_START,
    n_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Run the pipeline from bookings to the portfolio report: each day's mean forecast and historical baseline.

    Writes ``training`` (the days before ``start``), ``model``, ``scores`` and ``report``. A rerun with the same
    inputs, arguments and ``out_dir`` skips completed stages and fits only the remaining trees.
    """
    table_names = ("reservations", "season_rates", *PROPERTY_TABLES)
    output_dir = resolve_output_dir(spark, out_dir, "forecast_end_to_end")
    input_paths = [input_path(data_dir, table) for table in table_names]
    stages = StageCache(
        spark, output_dir, input_paths, (learner, features, start, n_days)
    )
    reservations, rates, *property_tables = read_inputs(spark, data_dir, *table_names)
    properties = get_managed_properties(*property_tables)

    history = stages.table(
        "training",
        lambda: slice_days(
            build_training_rows(reservations, properties, rates), before=start
        ),
    )
    model_dir = stages.run(
        "model", lambda path: _fit(history, learner, features, output_dir).save(path)
    )
    scores = stages.table(
        "scores",
        lambda: _production_forecast(
            model_dir, build_horizon_features(history, rates, start, n_days)
        ),
    )
    report = join_baseline_by_slot(portfolio_forecast(scores), slot_means(history))
    return stages.table(
        "report", lambda: report.select("day", "n_properties", "occupied", "prob")
    )


def select_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    learners: tuple[Learner, ...] = MODEL_FAMILIES,
    features: Features = DEFAULT_FEATURES,
    start: date = FORECAST_START,
    n_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit each model family and save, as ``model``, the one whose portfolio forecast correlates best with the baseline.

    Every family's forecast is written to ``scores`` for the comparison charts.
    """
    output_dir = resolve_output_dir(spark, out_dir, "select_model")
    days, rates = read_inputs(spark, data_dir, "property_days", "season_rates")
    history = slice_days(days, before=start)
    model_names = [learner.name for learner in learners]
    training_set = TrainingSet.of_days(history, features)
    models = dict(zip(model_names, map_concurrently(spark, training_set.fit, learners)))
    horizon = materialize(build_horizon_features(history, rates, start, n_days))
    forecasts = training_set.score_with_each(models, horizon).select(
        *ROW_KEY, "model", "prob", "prediction"
    )
    daily_means = (
        store(forecasts, f"{output_dir}/scores")
        .groupBy("day")
        .pivot("model", model_names)
        .avg("prob")
    )
    means_with_baseline = join_baseline_by_slot(daily_means, slot_means(history))
    results = (
        baseline_correlation(means_with_baseline, model_names)
        .orderBy(desc_nulls_last("correlation"), "model")
        .collect()
    )
    best_model_name = results[0].model
    models[best_model_name].save(f"{output_dir}/model")
    rows = (
        {**result.asDict(), "is_chosen": result.model == best_model_name}
        for result in results
    )
    return create_summary_df(
        spark,
        rows,
        "model string, n_days bigint, correlation double, is_chosen boolean",
    )
