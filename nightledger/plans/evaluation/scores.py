"""Jobs that evaluate the stored out-of-fold scores and use them to calibrate forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from nightledger.folders import resolve_output_dir
from nightledger.functions.dates import date_parts
from nightledger.functions.scores import row_log_loss
from nightledger.models.calibration import apply_calibration, fit_calibration
from nightledger.operators import metrics
from nightledger.operators.history import slice_days
from nightledger.scaling import disable_broadcast
from nightledger.settings import PEAK_SEASON, PRODUCTION_MODEL, PeakSeason
from nightledger.sources.tables import read_input, read_inputs, store

THRESHOLD_PERCENTS = tuple(range(5, 100, 5))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on log loss, accuracy and exact AUC, pooled across folds."""
    model_metrics = metrics.score_metrics(
        read_input(spark, data_dir, "validation_scores"), "model"
    )
    return model_metrics.select("model", "n_rows", "log_loss", "accuracy", "auc")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve with a point at every distinct probability."""
    return metrics.roc_curve(read_input(spark, data_dir, "validation_scores"), "model")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's AUC across the cross-validation folds that contain both classes."""
    fold_metrics = metrics.score_metrics(
        read_input(spark, data_dir, "validation_scores"), "model", "fold"
    )
    return fold_metrics.groupBy("model").agg(
        count("auc").alias("n_folds"), *metrics.fold_statistics(col("auc"))
    )


def approx_auc_by_month(
    spark: SparkSession, data_dir: str, *, max_error: float = 0.005
) -> DataFrame:
    """Estimate each model's monthly AUC in a single pass, to within ``max_error``."""
    scores = read_input(spark, data_dir, "validation_scores").withColumns(
        date_parts("day")
    )
    return metrics.sketched_auc(scores, "model", "year", "month", max_error=max_error)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: tuple[int, ...] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute each model's confusion matrix per threshold, to help choose the one that triggers a rate review."""
    return metrics.confusion_by_threshold(
        read_input(spark, data_dir, "validation_scores"), percents, "model"
    )


def error_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: tuple[str, ...] = ("property_city", "season", "weekend"),
) -> DataFrame:
    """Report each model's mean forecast, log loss and actual occupancy by segment (default: city, season, day type)."""
    scores, days = read_inputs(spark, data_dir, "validation_scores", "property_days")
    days = slice_days(days, start=scores.agg(F.min("day")).scalar()).select(
        "property_code", "day", *segments
    )
    return (
        scores.join(disable_broadcast(days), ["property_code", "day"])
        .groupBy("model", *segments)
        .agg(
            count("*").alias("n_rows"),
            avg("prob").alias("mean_prob"),
            avg("occupied").alias("occupancy"),
            avg(row_log_loss(col("occupied"), col("prob"))).alias("log_loss"),
        )
    )


def last_year_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = PRODUCTION_MODEL,
    peak: PeakSeason = PEAK_SEASON,
) -> DataFrame:
    """Backtest the model against the same-as-last-year rule and the plain retail baseline, in and out of season."""
    scores, days = read_inputs(spark, data_dir, "validation_scores", "property_days")
    return metrics.against_simple_rules(
        scores.filter(col("model") == model), days, peak.months
    )


def calibrate_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's forecasts using its held-out scores, and write the calibration steps to ``mapping``."""
    scores, forecasts = read_inputs(
        spark, data_dir, "validation_scores", "forecast_scores"
    )
    calibration = store(
        fit_calibration(scores),
        f"{resolve_output_dir(spark, out_dir, 'calibrate_forecast')}/mapping",
    )
    return apply_calibration(forecasts.distinct(), calibration)
