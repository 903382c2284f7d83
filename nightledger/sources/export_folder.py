"""Read a directory of yearly CSV exports in the format of the ``export_files`` table.

The year is parsed from a parent directory such as ``export_year=2017``, falling back to the first two- or four-digit
number in the file name (``bookings_17.csv``). The office ID is parsed from a parent directory such as
``office_id=12`` and defaults to 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    replace,
    shiftrightunsigned,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from nightledger.sources.csv_pieces import CHUNK_BYTES, split_into_chunks
from nightledger.sources.tables import read_input

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[cC][sS][vV]"}


def as_export_files(files_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source, or their chunks, to the ``export_files`` format."""
    file_name = url_decode(
        replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    )
    office_id = coalesce(
        regexp_extract("path", r"/office_id=(\d+)/", 1).try_cast("bigint"), lit(0)
    )
    year_from_name = regexp_extract(
        file_name, r"(?<!\d)(\d{4}|\d{2})(?!\d)", 1
    ).try_cast("int")
    export_year = coalesce(
        regexp_extract("path", r"/export_year=(\d{4})/", 1).try_cast("int"),
        when(year_from_name < 100, year_from_name + 2000).otherwise(year_from_name),
        raise_error(concat(lit("Cannot tell the export year of "), "path")),
    )
    return files_df.select(
        shiftrightunsigned(xxhash64("path"), 1).alias("file_id"),
        office_id.alias("office_id"),
        export_year.alias("export_year"),
        file_name.alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        *files_df.drop("path", "modificationTime", "length").columns,
    )


def read_export_files(
    spark: SparkSession,
    data_dir: str,
    exports_dir: str | None = None,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read the CSV files under ``exports_dir``, chunking large ones, or the ``export_files`` table if it is None."""
    if exports_dir is None:
        return read_input(spark, data_dir, "export_files")
    files_df = spark.read.load(
        str(exports_dir), "binaryFile", FILE_SCHEMA, **FILE_OPTIONS
    )
    return as_export_files(split_into_chunks(files_df, piece_bytes))
