"""Isotonic calibration of predicted probabilities against observed outcomes."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    lead,
    row_number,
    sequence,
    when,
)

from nightledger.concurrency import map_concurrently
from nightledger.scaling import join_lookup, materialize
from nightledger.sources.tables import create_summary_df

_NUM_GRID_CELLS = 1024


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit a non-decreasing step function from ``prob`` to the observed ``occupied`` label for each model.

    MLlib pools the scores within probability ranges in parallel and merges only the resulting steps. With
    binary labels the step values are distinct fractions, so there are far fewer steps than scores.

    Returns:
        One row per step: ``model``, ``from_prob`` and ``calibrated_prob``.
    """
    weighted_points = materialize(
        scores.groupBy("model", "prob").agg(
            avg("occupied").alias("label"), count("*").alias("weight")
        )
    )

    def fit_steps(model: str) -> list[dict]:
        regression = IsotonicRegression(featuresCol="prob", weightCol="weight")
        fitted = regression.fit(weighted_points.filter(col("model") == model))
        boundaries = fitted.boundaries.tolist()
        predictions = fitted.predictions.tolist()
        return [
            {"model": model, "from_prob": boundary, "calibrated_prob": prediction}
            for boundary, prediction, previous in zip(
                boundaries, predictions, [None, *predictions]
            )
            if prediction != previous
        ]

    models = [row.model for row in weighted_points.select("model").distinct().collect()]
    steps_by_model = map_concurrently(scores.sparkSession, fit_steps, models)
    rows = (step for model_steps in steps_by_model for step in model_steps)
    return create_summary_df(
        scores.sparkSession,
        rows,
        "model string, from_prob double, calibrated_prob double",
    )


def apply_calibration(forecasts: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated_prob`` from the step containing ``prob``, or from the first step if ``prob`` is below them all.

    Steps are exploded onto a fixed grid of cells, which turns the range join into an equi-join.
    """
    step_window = Window.partitionBy("model").orderBy("from_prob")
    step_cells = steps.select(
        "model",
        "calibrated_prob",
        when(row_number().over(step_window) > 1, col("from_prob"))
        .otherwise(0.0)
        .alias("low"),
        lead("from_prob", default=1 + 1 / _NUM_GRID_CELLS)
        .over(step_window)
        .alias("high"),
    ).withColumn(
        "cell",
        explode(
            sequence(
                floor(col("low") * _NUM_GRID_CELLS),
                floor(col("high") * _NUM_GRID_CELLS),
            )
        ),
    )
    bucketed_forecasts = forecasts.withColumn(
        "cell", floor(col("prob") * _NUM_GRID_CELLS)
    )
    return (
        join_lookup(
            bucketed_forecasts,
            step_cells,
            ["model", "cell"],
            "left",
            ["property_code", "day"],
        )
        .filter("low IS NULL OR (prob >= low AND prob < high)")
        .select(*forecasts.columns, "calibrated_prob")
    )
