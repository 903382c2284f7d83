"""Exchange data between jobs through staged CSV files and catalog tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from nightledger import settings
from nightledger.folders import resolve_output_dir
from nightledger.operators.history import slice_days
from nightledger.scaling import repartition_if_needed
from nightledger.sources.catalog import (
    TableExistsError,
    unique_table_name,
    read_table,
    write_table,
)
from nightledger.sources.schemas import SCHEMAS
from nightledger.sources.staged_csv import read_staged_csv, write_csv
from nightledger.sources.tables import read_input, create_summary_df

_LOAD_LOG_SCHEMA = """
    step int, mode string, outcome string, n_rows bigint, n_properties bigint, n_occupied bigint, revenue double"""


def staged_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write property details to the indexed CSV directory ``details`` and read them back as a downstream job would."""
    path = f"{resolve_output_dir(spark, out_dir, 'staged_csv_round_trip')}/details"
    write_csv(read_input(spark, data_dir, "property_details"), path, index=True)
    return read_staged_csv(spark, path, SCHEMAS["property_details"])


def _summarize_table(df: DataFrame) -> dict:
    totals = df.agg(
        count("*").alias("n_rows"),
        count_distinct("property_code").alias("n_properties"),
        count_if(col("occupied") == 1).alias("n_occupied"),
        coalesce(F.sum("daily_rental_rate"), lit(0.0)).alias("revenue"),
    )
    return totals.first().asDict()


def table_load_modes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str | None = None,
    append_from: date = date(settings.LAST_FULL_YEAR, 1, 1),
    start: date = settings.FORECAST_START,
) -> DataFrame:
    """Load a catalog table with each write mode and summarize its contents after every load.

    Creates the table from the days before ``append_from``, appends the rest, attempts a second create (which is
    rejected), then overwrites it with the days before ``start``. If ``table`` is omitted, a unique name is generated.
    """
    table = table or unique_table_name("property_days")
    path = f"{resolve_output_dir(spark, out_dir, 'table_load_modes')}/{table}"
    days = read_input(spark, data_dir, "property_days")
    loads = [
        ("fail", slice_days(days, before=append_from)),
        ("append", slice_days(days, start=append_from)),
        ("fail", days),
        ("replace", slice_days(days, before=start)),
    ]
    load_log = []
    for step, (mode, df) in enumerate(loads, start=1):
        try:
            write_table(repartition_if_needed(df, "property_code"), table, mode, path)
            outcome = "written"
        except TableExistsError:
            outcome = "refused"
        load_log.append(
            {
                "step": step,
                "mode": mode,
                "outcome": outcome,
                **_summarize_table(read_table(spark, table)),
            }
        )
    return create_summary_df(spark, load_log, _LOAD_LOG_SCHEMA)
