"""Build the daily history from CSV directories staged by the export ingestion and scraping jobs."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.concurrency import run_concurrently
from nightledger.folders import resolve_output_dir
from nightledger.operators.history import build_history_from_nights
from nightledger.plans.ingest.exports import build_nights
from nightledger.plans.ingest.pages import scrape_property_details
from nightledger.sources.catalog import unique_table_name, publish_table
from nightledger.sources.staged_csv import read_staged_csv
from nightledger.sources.tables import read_input

NIGHTS_SCHEMA = """
    file_id bigint, record_no bigint, day date, reservation_id bigint, property_code string, property_city string,
    property_zip string, series string, reservation_type string, daily_rental_rate double, occupied int"""
DETAILS_SCHEMA = """
    property_code string, url string, num_guests int, num_bedrooms int, num_bathrooms double, allows_pets string,
    property_size string, manager_rating double, property_rating double"""


def history_from_staged_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    nights_dir: str | None = None,
    details_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Build the daily history from staged nights and details CSVs and overwrite the catalog ``table`` with it.

    If ``nights_dir`` or ``details_dir`` is omitted, its upstream job runs first. If both are given,
    ``property_rules`` is the only input table read. If ``table`` is omitted, a unique name is generated.
    """
    output_dir = resolve_output_dir(spark, out_dir, "history_from_staged_files")
    run_concurrently(
        spark,
        lambda: nights_dir or build_nights(spark, data_dir, output_dir),
        lambda: details_dir or scrape_property_details(spark, data_dir, output_dir),
    )
    nights = read_staged_csv(
        spark, str(nights_dir or f"{output_dir}/nights"), NIGHTS_SCHEMA
    )
    details = read_staged_csv(
        spark, str(details_dir or f"{output_dir}/details"), DETAILS_SCHEMA
    )
    history = build_history_from_nights(
        nights, details, read_input(spark, data_dir, "property_rules")
    )
    table_name = table or unique_table_name("history")
    return publish_table(
        history, table_name, path=None if table else f"{output_dir}/{table_name}"
    )
