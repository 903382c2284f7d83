"""Jobs that ingest yearly booking exports into stays and nights.

Exports are read from the ``export_files`` table or, if ``exports_dir`` is given, from the CSV files in that directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from nightledger import settings
from nightledger.concurrency import run_concurrently
from nightledger.folders import resolve_output_dir
from nightledger.operators import exports
from nightledger.operators.homes import filter_managed_stays, get_valid_property_codes
from nightledger.operators.pages import extract_listings
from nightledger.operators.stays import expand_stays
from nightledger.scaling import materialize
from nightledger.sources.export_folder import read_export_files
from nightledger.sources.staged_csv import write_csv
from nightledger.sources.tables import read_inputs, store

log = logging.getLogger(__name__)


def load_yearly_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """Read all exports into one typed table of stays, regardless of encoding and column order.

    Writes ``rejected_files``, which lists the missing and duplicate columns of each rejected file.
    """
    parsed_exports = exports.read_exports(
        read_export_files(spark, data_dir, exports_dir)
    )
    store(
        parsed_exports.rejected_files,
        f"{resolve_output_dir(spark, out_dir, 'load_yearly_exports')}/rejected_files",
    )
    return parsed_exports.stays


def build_nights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """Explode the exported stays of listed, non-excluded properties into one row per occupied night.

    Writes the CSV directory ``nights`` and the tables ``stays``, ``rejected_files`` and ``stays_read``.
    ``stays_read`` has a count for each file with at least one stay, plus a grand total with a null ``file_id``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "build_nights")
    files = read_export_files(spark, data_dir, exports_dir)
    pages, rules = read_inputs(spark, data_dir, "site_pages", "property_rules")
    parsed_exports, valid_codes = run_concurrently(
        spark,
        lambda: exports.read_exports(files),
        lambda: materialize(get_valid_property_codes(extract_listings(pages), rules)),
    )
    stays, *_ = run_concurrently(
        spark,
        lambda: store(parsed_exports.stays, f"{output_dir}/stays"),
        lambda: store(parsed_exports.rejected_files, f"{output_dir}/rejected_files"),
        lambda: store(
            parsed_exports.stays.rollup("file_id").agg(count("*").alias("n_stays")),
            f"{output_dir}/stays_read",
        ),
    )
    log.info(
        "Read %d stays; the count of each file is in %s/stays_read",
        stays.count(),
        output_dir,
    )
    nights = expand_stays(filter_managed_stays(stays, valid_codes))
    key_cols = ["file_id", "record_no", "day"]
    nights = nights.select(*key_cols, *nights.drop(*key_cols).columns)
    write_csv(nights, f"{output_dir}/nights")
    return nights


def ingest_audit(
    spark: SparkSession, data_dir: str, *, exports_dir: str | None = None
) -> DataFrame:
    """Report each export's usable column count and its row counts before and after cleaning."""
    return (
        exports.read_exports(read_export_files(spark, data_dir, exports_dir))
        .audit()
        .select(
            "file_id",
            "export_year",
            "n_columns",
            "accepted",
            "n_rows_read",
            "n_rows_kept",
            "n_bad_dates",
        )
    )


def export_header_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    base_year: int = settings.LAST_FULL_YEAR,
) -> DataFrame:
    """Report schema drift: each year's export columns and whether they also appear in the base year."""
    return exports.summarize_header_drift(
        read_export_files(spark, data_dir, exports_dir), base_year
    )
