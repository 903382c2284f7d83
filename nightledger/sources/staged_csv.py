"""Lossless CSV staging for passing tables between jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    monotonically_increasing_id,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from nightledger import folders
from nightledger.sources.tables import SchemaMismatchError

# Null is written as an empty field and the empty string as "". Spark reads both as null unless emptyValue is set,
# so a pair of Unicode noncharacters serves as a sentinel for the empty string.
_EMPTY_STRING_SENTINEL = chr(0xFFFF) + chr(0xFFFE)
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _serialize_field(field: StructField) -> Column:
    column = col(field.name)
    return (
        to_json(column)
        if isinstance(field.dataType, ArrayType)
        else column.cast("string")
    ).alias(field.name)


def _deserialize_field(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, ArrayType):
        return from_json(column, field.dataType, {"mode": "FAILFAST"}).alias(field.name)
    return (
        when(column == _EMPTY_STRING_SENTINEL, "")
        .otherwise(column)
        .cast(field.dataType)
        .alias(field.name)
    )


def write_csv(df: DataFrame, path: str, index: bool = False) -> None:
    """Write a new CSV version, with headers, at ``path``. Readers see the previous version until the write completes.

    Arrays are serialized as JSON. ``index`` adds the unnamed leading index column that pandas-style tools expect.
    """
    index_cols = [monotonically_increasing_id().alias("")] if index else []
    with folders.new_version(df.sparkSession, path) as version_dir:
        df.select(*index_cols, *map(_serialize_field, df.schema)).write.csv(
            version_dir, header=True, **_CSV_OPTIONS
        )


def read_staged_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest version written by :func:`write_csv`, or plain CSV files, using a declared schema.

    Columns are matched by name, and extra columns such as the index are dropped. The read fails if a declared column
    is missing or duplicated in the header, or if headers differ between files.
    """
    fields = StructType.fromDDL(schema)
    version_dir = folders.get_latest_version_path(spark, path)
    header = spark.read.csv(
        version_dir, multiLine=True, emptyValue=_EMPTY_STRING_SENTINEL, **_CSV_OPTIONS
    ).first()
    header_cols = [name or "" for name in header] if header else fields.names
    if invalid_cols := [name for name in fields.names if header_cols.count(name) != 1]:
        raise SchemaMismatchError(
            f"The header in {version_dir} must name these columns once: {', '.join(invalid_cols)}"
        )
    string_schema = StructType(
        [StructField(name, StringType()) for name in header_cols]
    )
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "lineSep": "\n",
        "mode": "FAILFAST",
    }
    raw_df = spark.read.csv(
        version_dir,
        string_schema,
        emptyValue=_EMPTY_STRING_SENTINEL,
        **options,
        **_CSV_OPTIONS,
    )
    return raw_df.select(*map(_deserialize_field, fields))
