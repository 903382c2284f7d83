"""Streaming jobs over the daily occupancy table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nightledger.folders import resolve_output_dir
from nightledger.operators.baselines import attach_retail_slot, expand_slot_columns
from nightledger.operators.history import slice_days
from nightledger.settings import FORECAST_START
from nightledger.sources.keyed_table import KeyedTable
from nightledger.streaming import runner

_SLOT_TOTALS_SCHEMA = (
    "month_no int, week_no int, day_no int, n_days bigint, n_occupied bigint"
)


def stream_slot_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = runner.FILES_PER_BATCH,
    before: date = FORECAST_START,
) -> DataFrame:
    """Maintain the portfolio-wide occupancy rate per retail calendar slot as daily rows arrive.

    ``baseline`` stores total and occupied day counts per slot, so that batches can be merged exactly.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream_slot_baseline")
    baseline = KeyedTable(
        spark,
        f"{job_dir}/baseline",
        ["month_no", "week_no", "day_no"],
        _SLOT_TOTALS_SCHEMA,
    )
    days = slice_days(
        runner.read_input_stream(spark, data_dir, "property_days", files_per_batch),
        before=before,
    )
    deltas = attach_retail_slot(days).select(
        "slot", lit(1).alias("n_days"), col("occupied").alias("n_occupied")
    )
    runner.process_available_batches(
        expand_slot_columns(deltas), job_dir, partial(runner.add_to_totals, baseline)
    )
    return (
        baseline.read()
        .withColumn("occupied", col("n_occupied") / col("n_days"))
        .drop("n_occupied")
    )
