"""Read and write tables in the session catalog, which jobs and users use to share data.

A load that creates or replaces a table writes the full table to a new directory before pointing the table name at
it. Readers see the old data until then, and a failed load leaves it intact. Files are never deleted, so queries that
are still reading the old data are also unaffected.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nightledger.sources.tables import SchemaMismatchError, read_input, save_mode

log = logging.getLogger(__name__)

# Temporary name of the old table between the two renames of a swap.
_BACKUP_NAME_TEMPLATE = "{}__retiring"


class TableExistsError(RuntimeError):
    """Raised when the target table already exists in ``fail`` mode, or the target is a view."""


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and bucketing settings for a table.

    Filters on ``partition_by`` prune partitions. A filter on ``bucket_by`` reads one of the ``n_buckets`` buckets,
    and joins and aggregations on that column avoid shuffling the table.
    """

    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    n_buckets: int = 32

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket, so that each bucket has one file per table partition."""
        return df.repartition(self.n_buckets, self.bucket_by) if self.bucket_by else df


# Layout for daily tables. The date range bounds the rows per property, so buckets are not skewed. Increase the bucket
# count as the portfolio grows.
YEAR_PROPERTY_LAYOUT = TableLayout(("year",), "property_code")


def write_table(
    df: DataFrame,
    name: str,
    if_exists: str = "fail",
    path: str | None = None,
    layout: TableLayout = TableLayout(),
) -> None:
    """Bulk-load a DataFrame into a catalog table, creating the table from its schema if needed.

    Args:
        df: the data to load. It may be derived from the table being replaced.
        name: the table name in the session catalog.
        if_exists: ``fail`` raises :class:`TableExistsError`, ``append`` adds to the table, matching columns by
            name, and ``replace`` swaps it for a new one.
        path: the base directory for a new table's files. Defaults to the catalog's warehouse directory.
        layout: the partitioning and bucketing of a new table.
    """
    spark = df.sparkSession
    mode = save_mode(if_exists)
    _recover_interrupted_swap(spark, name)
    table_exists = spark.catalog.tableExists(name)
    if table_exists and mode == "errorifexists":
        raise TableExistsError(f"Table {name} already exists")
    if table_exists and spark.catalog.getTable(name).tableType not in (
        "EXTERNAL",
        "MANAGED",
    ):
        raise TableExistsError(f"{name} is a view, which cannot be loaded")
    if table_exists and mode == "append":
        _append(df, name)
        return
    suffix = uuid.uuid4().hex[:12]
    staged = f"{name}__{suffix}"
    location = f"{path or _warehouse_path(spark, name)}/{suffix}"
    writer = layout.arrange(df).write.partitionBy(*layout.partition_by)
    writer = (
        writer.bucketBy(layout.n_buckets, layout.bucket_by)
        if layout.bucket_by
        else writer
    )
    writer.saveAsTable(staged if table_exists else name, "parquet", path=location)
    if table_exists:
        _swap_table(spark, name, staged, location)


def _warehouse_path(spark: SparkSession, name: str) -> str:
    database, _, table = name.rpartition(".")
    return f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{table}.loads"


def _append(df: DataFrame, name: str) -> None:
    target_dtypes = dict(df.sparkSession.table(name).dtypes)
    if dict(df.dtypes) != target_dtypes:
        raise SchemaMismatchError(
            f"{name} has the columns {target_dtypes}, not {dict(df.dtypes)}"
        )
    df.select(*target_dtypes).write.insertInto(name)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(
        "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
        args={"old": old, "new": new},
    )


def _unregister_table(spark: SparkSession, name: str) -> None:
    """Free a table name but keep the files. Managed tables are renamed, since dropping them deletes their files."""
    if spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    else:
        _rename(spark, name, archived_name := unique_table_name(name))
        log.warning(
            "The replaced table is kept as %s; drop it to free its files", archived_name
        )


def _get_plain_table_columns(
    spark: SparkSession, name: str
) -> list[tuple[str, str]] | None:
    """Return the dtypes of an unpartitioned, unbucketed external Parquet table, or None for any other table."""
    metadata = {
        key: value
        for key, value, _ in spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?)", [name]
        ).collect()
    }
    is_external_parquet = (metadata["Type"], metadata["Provider"]) == (
        "EXTERNAL",
        "parquet",
    )
    return (
        spark.table(name).dtypes
        if is_external_parquet and not metadata.keys() & {"Num Buckets", "# col_name"}
        else None
    )


def _swap_table(spark: SparkSession, name: str, staged: str, location: str) -> None:
    """Replace the table ``name`` with the staged table.

    If only the location differs, the swap is atomic. Otherwise it takes two renames, between which
    :func:`read_table` falls back to the old table under its backup name.
    """
    staged_dtypes = _get_plain_table_columns(spark, staged)
    if staged_dtypes and staged_dtypes == _get_plain_table_columns(spark, name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION {location}",
            {"name": name},
            location=location,
        )
        _unregister_table(spark, staged)
    else:
        _rename(spark, name, _BACKUP_NAME_TEMPLATE.format(name))
        _rename(spark, staged, name)
        _recover_interrupted_swap(spark, name)


def _recover_interrupted_swap(spark: SparkSession, name: str) -> None:
    """Finish a swap if its second rename succeeded, and otherwise roll it back."""
    if spark.catalog.tableExists(backup_name := _BACKUP_NAME_TEMPLATE.format(name)):
        if spark.catalog.tableExists(name):
            _unregister_table(spark, backup_name)
        else:
            _rename(spark, backup_name, name)


def read_table(
    spark: SparkSession, name: str, where: str = "true", **values: Any
) -> DataFrame:
    """Read a catalog table. ``:name`` parameters in ``where`` are bound to ``values``, never interpolated."""
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(
        _BACKUP_NAME_TEMPLATE.format(name)
    ):
        name = _BACKUP_NAME_TEMPLATE.format(name)
    return spark.sql(
        f"SELECT * FROM IDENTIFIER(:_table) WHERE {where}",
        args={"_table": name, **values},
    )


def read_property_days(
    spark: SparkSession, data_dir: str, table: str | None
) -> DataFrame:
    """Read daily rows from a catalog table or, if none is given, from the ``property_days`` input table."""
    return (
        read_table(spark, table)
        if table
        else read_input(spark, data_dir, "property_days")
    )


def unique_table_name(kind: str) -> str:
    """Generate a unique table name prefixed with ``kind``."""
    return f"{kind}_{uuid.uuid4().hex[:12]}"


def register_input(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register an input table as a temporary view and return the view name."""
    view_name = unique_table_name(table)
    read_input(spark, data_dir, table).createTempView(view_name)
    return view_name


def publish_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    layout: TableLayout = TableLayout(),
) -> DataFrame:
    """Replace the catalog table ``name`` with ``df`` and read it back."""
    write_table(df, name, "replace", path, layout)
    return read_table(df.sparkSession, name).select(df.columns)


def append_new_rows(
    df: DataFrame, name: str, keys: Sequence[str], path: str | None = None
) -> None:
    """Append the rows whose keys are not yet in the catalog table, using null-safe key comparison."""
    _recover_interrupted_swap(df.sparkSession, name)
    if df.sparkSession.catalog.tableExists(name):
        existing_df = read_table(df.sparkSession, name)
        df = df.join(
            existing_df,
            [df[key].eqNullSafe(existing_df[key]) for key in keys],
            "left_anti",
        )
    write_table(df, name, "append", path)
