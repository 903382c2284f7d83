"""Combine one office's yearly CSV files, keeping all non-private columns."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.concurrency import map_concurrently
from nightledger.operators.exports import type_stay_columns
from nightledger.settings import LAST_FULL_YEAR
from nightledger.sources.csv_pieces import CHUNK_BYTES
from nightledger.sources.yearly_csv import (
    conform_schema,
    normalize_columns,
    read_yearly_csv,
    union_years,
)

EXPORT_YEARS = tuple(range(2012, 2019))


def combine_yearly_files(
    spark: SparkSession,
    data_dir: str,
    *,
    file_name: str = "bookings_{yy}.csv",
    years: tuple[int, ...] = EXPORT_YEARS,
    base_year: int = LAST_FULL_YEAR,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Union the yearly CSV files in ``data_dir``, conforming them to the base year's schema.

    ``file_name`` is a template, with a ``{year}`` or ``{yy}`` placeholder, for a year's file or directory of files
    with the same header. Every year must have all the base year's columns except the private ones, which are
    dropped. Files may be any size: those larger than ``piece_bytes`` are split into chunks and read in parallel.
    """
    if base_year not in years:
        raise ValueError(f"The base year {base_year} is not among the years {years}")

    def read_year(year: int) -> DataFrame:
        name = file_name.format(year=year, yy=f"{year % 100:02d}")
        return normalize_columns(
            read_yearly_csv(spark, f"{data_dir}/{name}", year, piece_bytes)
        )

    exports_by_year = dict(zip(years, map_concurrently(spark, read_year, years)))
    base_columns = exports_by_year[base_year].columns
    return type_stay_columns(
        union_years(conform_schema(df, base_columns) for df in exports_by_year.values())
    )
