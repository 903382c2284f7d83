"""Read and write Parquet and JDBC tables. For catalog tables, see :mod:`nightledger.sources.catalog`."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger import folders
from nightledger.sources.schemas import SCHEMAS

_SAVE_MODES = {"fail": "errorifexists", "append": "append", "replace": "overwrite"}


class SchemaMismatchError(ValueError):
    """Raised when input data does not match its declared schema."""


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_input(spark, data_dir, table) for table in tables]


def check_input_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise if a declared column is missing, has the wrong type or violates a NOT NULL constraint."""
    expected_schema = StructType.fromDDL(SCHEMAS[table])
    df = spark.read.parquet(input_path(data_dir, table))
    # Writers differ in whether they mark timestamps as timezone-aware; both kinds can be read as the declared type.
    actual_types = {
        name: "timestamp_ntz" if data_type == "timestamp" else data_type
        for name, data_type in df.dtypes
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    not_null_cols = [field.name for field in expected_schema if not field.nullable]
    if not df.where(" OR ".join(f"{name} IS NULL" for name in not_null_cols)).isEmpty():
        raise SchemaMismatchError(
            f"{table}: {', '.join(not_null_cols)} must never be null"
        )


def store(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as the latest version of the Parquet table at ``path`` and read it back."""
    with folders.new_version(df.sparkSession, path) as version_dir:
        df.write.partitionBy(*partition_by).parquet(version_dir)
    return (
        df.sparkSession.read.schema(df.schema).parquet(version_dir).select(df.columns)
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by :func:`store`, or a plain Parquet directory."""
    return spark.read.parquet(folders.get_latest_version_path(spark, path))


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from precomputed values. The data is passed via Arrow, so no tasks are launched."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(fields)), fields
    )


def save_mode(if_exists: str) -> str:
    """Map an ``if_exists`` value to the corresponding Spark save mode."""
    if if_exists not in _SAVE_MODES:
        raise ValueError(
            f"if_exists must be one of {', '.join(_SAVE_MODES)}, not {if_exists!r}"
        )
    return _SAVE_MODES[if_exists]


def write_database_table(
    df: DataFrame,
    url: str,
    name: str,
    if_exists: str = "fail",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Bulk-load ``df`` over JDBC in ``fail``, ``append`` or ``replace`` mode, with one connection per partition."""
    df.write.jdbc(
        url, name, mode=save_mode(if_exists), properties=dict(properties or {})
    )


def read_database_table(
    spark: SparkSession,
    url: str,
    name: str,
    day_bounds: tuple[date, date],
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a full daily table over JDBC, with one connection per core.

    ``day_bounds`` only sets the partition bounds for the ``day`` column; rows outside that range are still read.
    """
    lower_bound, upper_bound = day_bounds
    partition_options = {
        "partitionColumn": "day",
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
    }
    reader = spark.read.options(
        numPartitions=spark.sparkContext.defaultParallelism, **partition_options
    )
    return reader.jdbc(url, name, properties=dict(properties or {}))
