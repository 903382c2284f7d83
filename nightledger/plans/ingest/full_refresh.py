"""Full refresh of the ingestion pipeline as a single resumable job."""

import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from nightledger.concurrency import map_concurrently, run_concurrently
from nightledger.folders import resolve_output_dir
from nightledger.operators import exports
from nightledger.operators import pages as site
from nightledger.operators.history import build_history_from_nights
from nightledger.operators.homes import filter_managed_stays, get_valid_property_codes
from nightledger.operators.ranges import get_day_range
from nightledger.operators.rate_cards import build_season_periods
from nightledger.operators.stays import expand_stays
from nightledger.sources.export_folder import read_export_files
from nightledger.sources.stages import StageCache
from nightledger.sources.tables import input_path, read_input, create_summary_df

log = logging.getLogger(__name__)


def _build_training_table(
    nights: DataFrame, details: DataFrame, rates: DataFrame, rules: DataFrame
) -> DataFrame:
    seasons = build_season_periods(
        rates, get_day_range(nights), newest_first=[asc("url"), desc("line_no")]
    )
    return build_history_from_nights(nights, details, rules, seasons)


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    counts = dict(
        zip(tables, map_concurrently(spark, lambda df: df.count(), tables.values()))
    )
    log.info("Rows per stage: %s", counts)
    rows = ({"stage": stage, "n_rows": n_rows} for stage, n_rows in counts.items())
    return create_summary_df(spark, rows, "stage string, n_rows bigint")


def full_refresh_from_raw(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    exports_dir: str | None = None
) -> DataFrame:
    """Build the training table from raw stored pages and export files.

    Writes ``listings``, ``page_blocks``, ``details``, ``rates``, ``rejected_files``, ``nights`` and ``training``,
    plus their ``row_counts``. A rerun with the same inputs and ``out_dir`` skips the stages that have already
    completed.
    """
    input_paths = [
        input_path(data_dir, table) for table in ("site_pages", "property_rules")
    ]
    input_paths.append(str(exports_dir or input_path(data_dir, "export_files")))
    stages = StageCache(
        spark, resolve_output_dir(spark, out_dir, "full_refresh_from_raw"), input_paths
    )
    pages = read_input(spark, data_dir, "site_pages")
    rules = read_input(spark, data_dir, "property_rules")
    files = read_export_files(spark, data_dir, exports_dir)

    listings = stages.table("listings", lambda: site.extract_listings(pages))

    def ingest_property_pages() -> tuple[DataFrame, DataFrame]:
        blocks = stages.table(
            "page_blocks", lambda: site.parse_listed_property_blocks(pages, listings)
        )
        return (
            stages.table(
                "details", lambda: site.extract_details(blocks, "property_code", "url")
            ),
            stages.table(
                "rates",
                lambda: site.extract_season_rates(blocks, "property_code", "url"),
            ),
        )

    def ingest_exports() -> DataFrame:
        get_exports = cache(lambda: exports.read_exports(files))
        stages.table("rejected_files", lambda: get_exports().rejected_files)
        valid_codes = get_valid_property_codes(listings, rules)
        return stages.table(
            "nights",
            lambda: expand_stays(
                filter_managed_stays(get_exports().stays, valid_codes)
            ),
        )

    (details, rates), nights = run_concurrently(
        spark, ingest_property_pages, ingest_exports
    )
    training = stages.table(
        "training", lambda: _build_training_table(nights, details, rates, rules)
    )
    stages.table("row_counts", lambda: _row_counts(spark, stages.tables))
    return training
