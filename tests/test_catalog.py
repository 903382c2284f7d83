"""Test catalog tables: failed or interrupted writes lose no data, and bucketing reduces scans and shuffles."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, nullif, year

from nightledger.plans.history.build import build_history
from nightledger.plans.reports import charts
from nightledger.sources import catalog
from nightledger.sources.catalog import (
    YEAR_PROPERTY_LAYOUT,
    TableLayout,
    append_new_rows,
    read_table,
    write_table,
)
from nightledger.sources.tables import SchemaMismatchError, read_input
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    read_input_rows,
    physical_plan,
    rows_of,
)

parametrize_layouts = pytest.mark.parametrize(
    "layout",
    [TableLayout(), TableLayout(("kind",), "id", 2)],
    ids=["plain", "bucketed"],
)


@pytest.fixture
def name():
    return catalog.unique_table_name("numbers")


def numbers(spark, n_rows):
    return spark.range(n_rows).selectExpr("id", "int(id % 2) AS kind")


def list_tables_with_prefix(spark, prefix):
    return [table.name for table in spark.catalog.listTables(pattern=f"{prefix}*")]


@parametrize_layouts
def test_failed_replace_preserves_existing_rows(spark, name, layout):
    write_table(numbers(spark, 3), name, layout=layout)
    with pytest.raises(Exception, match="made-up fault"):
        write_table(
            numbers(spark, 50).filter("id < 49 OR raise_error('made-up fault')"),
            name,
            "replace",
            layout=layout,
        )
    assert rows_of(spark.table(name)) == rows_of(numbers(spark, 3))
    assert list_tables_with_prefix(spark, name) == [name]


@parametrize_layouts
def test_replace_can_read_from_target_table_and_keeps_old_files(spark, name, layout):
    write_table(numbers(spark, 5), name, layout=layout)
    old_files = spark.table(name).inputFiles()
    write_table(
        read_table(spark, name, "id > :least", least=2), name, "replace", layout=layout
    )
    write_table(numbers(spark, 1).select("kind", "id"), name, "append")
    assert rows_of(spark.table(name)) == [(0, 0), (3, 1), (4, 0)]
    assert list_tables_with_prefix(spark, name) == [name]
    assert spark.read.parquet(*old_files).count() == 5


def test_replace_with_same_schema_and_layout_is_atomic(spark, name, monkeypatch):
    write_table(numbers(spark, 1), name)
    monkeypatch.delattr(catalog, "_rename")
    write_table(numbers(spark, 4), name, "replace")
    assert spark.table(name).count() == 4


def test_swap_interrupted_between_renames_stays_readable_and_rolls_back(
    spark, name, monkeypatch
):
    def crash_on_rename_to_target(session, old_name, new_name):
        if new_name == name:
            raise SimulatedCrash
        original_rename(session, old_name, new_name)

    original_rename = catalog._rename
    write_table(numbers(spark, 2), name)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(catalog, "_rename", crash_on_rename_to_target)
        write_table(spark.range(9), name, "replace")
    assert read_table(spark, name).count() == 2
    write_table(numbers(spark, 1), name, "append")
    assert spark.table(name).count() == 3


def test_replacing_managed_table_in_another_database_keeps_data_files(spark, name):
    spark.sql(f"CREATE DATABASE {name}")
    numbers(spark, 2).write.saveAsTable(f"{name}.own")
    old_files = [
        Path(urlparse(file).path).name
        for file in spark.table(f"{name}.own").inputFiles()
    ]
    write_table(spark.range(7), f"{name}.own", "replace")
    database_dir = Path(urlparse(spark.catalog.getDatabase(name).locationUri).path)
    assert spark.table(f"{name}.own").count() == 7
    assert set(old_files) <= {file.name for file in database_dir.rglob("*")}


def test_append_skips_existing_keys_and_rejects_schema_mismatch(spark, name):
    df = numbers(spark, 3).withColumn("id", nullif("id", lit(0)))
    append_new_rows(df.limit(2), name, ["id"])
    append_new_rows(df, name, ["id"])
    assert rows_of(spark.table(name)) == rows_of(df)
    with pytest.raises(SchemaMismatchError):
        write_table(spark.range(1), name, "append")


@pytest.fixture(scope="module")
def bucketed(spark, sample):
    days_df = read_input(spark, sample, "property_days").withColumn("year", year("day"))
    write_table(days_df, "by_home", layout=YEAR_PROPERTY_LAYOUT)
    return "by_home"


def test_single_property_report_prunes_to_one_bucket(spark, sample, bucketed):
    property_code = read_input_rows(sample, "property_days")[0]["property_code"]
    report_df = charts.occupancy_report(
        spark, sample, choice=property_code, history_table=bucketed
    )
    assert (
        f"SelectedBucketsCount: 1 out of {YEAR_PROPERTY_LAYOUT.n_buckets}"
        in physical_plan(report_df)
    )
    assert_same_rows(
        report_df, charts.occupancy_report(spark, sample, choice=property_code)
    )
