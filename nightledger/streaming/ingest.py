"""Streaming ingestion of raw export files and fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.folders import resolve_output_dir
from nightledger.operators import exports
from nightledger.operators.pages import parse_detail_blocks, extract_details
from nightledger.scaling import broadcast_if_small, materialize, repartition_if_needed
from nightledger.sources import export_folder
from nightledger.sources.keyed_table import KeyedTable
from nightledger.streaming import runner

_OFFICE_YEAR_KEY = ["office_id", "export_year"]
_DELIVERY_COLUMNS = ["received_at", "file_id"]
_STAYS_SCHEMA = """
    received_at timestamp_ntz, office_id bigint, export_year int, file_id bigint, record_no bigint,
    reservation_id bigint, property_code string, property_city string, property_zip string, series string,
    reservation_type string, arrival_date date, num_nights int, rental_rate double"""


def _repartition_batch(batch_df: DataFrame) -> DataFrame:
    return repartition_if_needed(batch_df, n_pieces=batch_df.rdd.getNumPartitions())


def _read_export_stream(
    spark: SparkSession, data_dir: str, exports_dir: str | None, files_per_batch: int
) -> DataFrame:
    if exports_dir is None:
        return runner.read_input_stream(
            spark, data_dir, "export_files", files_per_batch
        )
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **export_folder.FILE_OPTIONS
    )
    return export_folder.as_export_files(
        reader.load(str(exports_dir), "binaryFile", export_folder.FILE_SCHEMA)
    )


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    exports_dir: str | None = None,
    files_per_batch: int = runner.FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally load exports into ``stays``, keeping only the latest accepted file per office and year.

    Files are read from the ``export_files`` table, or as CSV files from ``exports_dir`` if set. Rejected files are
    recorded in ``quarantine`` with the reason. Each current file also gets a marker row with a null ``record_no``,
    so that a file with no stays still replaces the previous one.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream_export_ingest")
    stays = KeyedTable(spark, f"{job_dir}/stays", _OFFICE_YEAR_KEY, _STAYS_SCHEMA)

    def load_batch(batch_df: DataFrame, label: str) -> None:
        records, statuses = exports.read_exports(
            _repartition_batch(batch_df), "received_at", *_OFFICE_YEAR_KEY
        )
        runner.append_batch_idempotent(
            statuses.filter("NOT accepted").drop("accepted"),
            f"{job_dir}/quarantine",
            label,
        )
        accepted_files = statuses.filter("accepted").select(
            *_OFFICE_YEAR_KEY, *_DELIVERY_COLUMNS
        )
        newer_files = materialize(stays.newer_rows(accepted_files, _DELIVERY_COLUMNS))
        newer_file_ids = broadcast_if_small(
            newer_files.select("file_id"), newer_files.count()
        )
        records = records.join(newer_file_ids, "file_id", "left_semi")
        stays.commit(records.unionByName(newer_files, allowMissingColumns=True), label)

    runner.process_available_batches(
        _read_export_stream(spark, data_dir, exports_dir, files_per_batch),
        job_dir,
        load_batch,
    )
    return stays.read().dropna(subset="record_no").drop("received_at")


def stream_page_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = runner.FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each URL's latest attributes and ratings into ``details``, ignoring failed fetches and error pages."""
    job_dir = resolve_output_dir(spark, out_dir, "stream_page_details")
    pages = runner.read_input_stream(spark, data_dir, "site_pages", files_per_batch)
    pages = pages.filter("page_kind = 'detail' AND html IS NOT NULL").drop("page_kind")

    def parse_pages(fetched_pages: DataFrame) -> DataFrame:
        return extract_details(
            parse_detail_blocks(fetched_pages), "url", "fetched_at", "page_id"
        )

    details = KeyedTable(
        spark, f"{job_dir}/details", ["url"], parse_pages(pages).schema
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        details.commit(
            details.newer_rows(
                parse_pages(_repartition_batch(batch_df)), ["fetched_at", "page_id"]
            ),
            label,
        )

    runner.process_available_batches(pages, job_dir, upsert_batch)
    return details.read().drop("fetched_at")
