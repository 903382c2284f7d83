"""Tests for staging data between jobs and keeping outputs intact after interrupted writes."""

from datetime import date
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from nightledger import folders
from nightledger.plans.ingest.hand_over import staged_csv_round_trip, table_load_modes
from nightledger.sources.catalog import TableExistsError, read_table, write_table
from nightledger.sources.keyed_table import KeyedTable
from nightledger.sources.staged_csv import read_staged_csv, write_csv
from nightledger.sources.stages import StageCache
from nightledger.sources.tables import (
    SchemaMismatchError,
    read_database_table,
    read_stored,
    store,
    write_database_table,
)
from tests.support import (
    assert_same_rows,
    read_input_rows,
    physical_plan,
    rows_of,
    run_sql,
    stop_before_marker,
    write_inputs,
)

# Placeholder URL; no connection is ever opened.
DATABASE_URL = "jdbc:postgresql://db.example/rentals"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "\\N",
    "null",
    "#",
    "畳",
]


def test_staged_csv_round_trip_is_lossless(spark, tmp_path):
    amenity_lists = [None, [], [None], [""], EDGE_CASE_TEXTS]
    ratings = [None, 0.1 + 0.2, -1e-300, 1.7e308]
    details = [
        {
            "row_no": row_no,
            "property_code": text,
            "property_size": text,
            "manager_rating": ratings[row_no % len(ratings)],
            "amenities": amenity_lists[row_no % len(amenity_lists)],
        }
        for row_no, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_inputs(tmp_path / "in", property_details=details)
    assert_same_rows(
        staged_csv_round_trip(spark, data_dir, tmp_path / "out"),
        read_input_rows(data_dir, "property_details"),
    )
    header = (
        next((tmp_path / "out" / "details").glob("*/*.csv"))
        .read_text(encoding="utf-8")
        .splitlines()[0]
    )
    assert header.replace('"', "").startswith(",row_no,property_code,")


def test_staged_csv_matches_columns_by_name_and_rejects_invalid_headers(
    spark, tmp_path
):
    schema = "code string, town string"
    (tmp_path / "one.csv").write_text(",town,extra,code\n0,Ashby,x,Hut\n")
    assert rows_of(read_staged_csv(spark, str(tmp_path), schema)) == [("Hut", "Ashby")]
    with pytest.raises(SchemaMismatchError, match="once: series"):
        read_staged_csv(spark, str(tmp_path), f"{schema}, series string")
    (tmp_path / "two.csv").write_text(",code,extra,town\n0,Barn,x,Ashby\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_staged_csv(spark, str(tmp_path), schema).collect()


def test_interrupted_csv_write_keeps_previous_output_readable(spark, tmp_path):
    write_csv(spark.range(2), str(tmp_path))
    with stop_before_marker("_COMPLETE"):
        write_csv(spark.range(5), str(tmp_path))
    assert rows_of(read_staged_csv(spark, str(tmp_path), "id long")) == [(0,), (1,)]
    write_csv(spark.range(0), str(tmp_path))
    assert rows_of(read_staged_csv(spark, str(tmp_path), "id long")) == []


def test_load_modes_create_append_fail_and_replace(spark, messy):
    def query_totals(condition):
        aggregates = "count(*), count(DISTINCT property_code), count(*) FILTER (occupied = 1), sum(daily_rental_rate)"
        return (
            run_sql(messy, f"SELECT {aggregates} FROM property_days WHERE {condition}")
            .to_pylist()[0]
            .values()
        )

    assert rows_of(table_load_modes(spark, messy, table="daily")) == [
        pytest.approx((1, "fail", "written", *query_totals("day < '2017-01-01'"))),
        pytest.approx((2, "append", "written", *query_totals("true"))),
        pytest.approx((3, "fail", "refused", *query_totals("true"))),
        pytest.approx((4, "replace", "written", *query_totals("day < '2018-02-01'"))),
    ]
    assert_same_rows(
        read_table(spark, "daily"),
        run_sql(messy, "FROM property_days WHERE day < '2018-02-01'"),
    )


def test_catalog_tables_reject_overwrite_by_default_and_bind_parameters(spark):
    df = spark.sql("VALUES (\"O'Neil\"), ('Other')").toDF("code")
    write_table(df, "codes")
    with pytest.raises(TableExistsError):
        write_table(df, "codes")
    with pytest.raises(ValueError, match="fail, append, replace"):
        write_table(df, "codes", "merge")
    assert rows_of(read_table(spark, "codes", "code = :code", code="O'Neil")) == [
        ("O'Neil",)
    ]


@pytest.mark.parametrize(
    ("if_exists", "save_mode"), [("fail", "errorifexists"), ("replace", "overwrite")]
)
def test_jdbc_write_maps_if_exists_to_save_mode(spark, if_exists, save_mode):
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        write_database_table(spark.range(1), DATABASE_URL, "history", if_exists)
    assert mock_jdbc.call_args.kwargs["mode"] == save_mode


def test_jdbc_read_is_partitioned_by_day(spark):
    with patch.object(DataFrameReader, "options") as mock_options:
        read_database_table(
            spark, DATABASE_URL, "history", (date(2012, 1, 1), date(2018, 12, 31))
        )
    assert mock_options.call_args.kwargs == {
        "partitionColumn": "day",
        "lowerBound": "2012-01-01",
        "upperBound": "2018-12-31",
        "numPartitions": spark.sparkContext.defaultParallelism,
    }


def test_stage_is_recomputed_only_when_inputs_or_parameters_change(spark, tmp_path):
    input_path = tmp_path / "input.txt"
    build_calls = []

    def run_stage(parameter):
        def build():
            build_calls.append(parameter)
            return spark.range(parameter)

        return (
            StageCache(spark, f"{tmp_path}/out", [str(input_path)], parameter)
            .table("numbers", build)
            .count()
        )

    input_path.write_text("first")
    assert [run_stage(1), run_stage(1), run_stage(2), run_stage(1)] == [1, 1, 2, 1]
    input_path.write_text("changed")
    run_stage(1)
    assert build_calls == [1, 2, 1, 1]


def test_keyed_table_upsert_replaces_all_rows_per_key_across_compactions(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key string, value int", max_change_sets=2
    )
    assert rows_of(table.read()) == []
    batches = [
        [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        [("a", 5)],
        [("a", 6), (None, 7)],
        [("c", 8)],
        [("b", 9)],
    ]
    expected = []
    for batch_id, batch in enumerate(batches):
        assert table.commit(
            spark.createDataFrame(batch, "key string, value int"), f"load-{batch_id}"
        )
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert sorted(rows_of(table.read()), key=str) == sorted(expected, key=str)
    assert table.labels() == [f"load-{batch_id}" for batch_id in range(5)]
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 2


def test_keyed_table_ignores_incomplete_and_duplicate_commits(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.commit(spark.range(1), "first")
    with stop_before_marker("second"):
        table.commit(spark.range(5), "second")
    assert not table.commit(spark.range(9), "first")
    assert rows_of(table.read()) == [(0,)]
    table.commit(spark.range(2), "second")
    assert rows_of(table.read()) == [(0,), (1,)]


def test_single_key_batch_reads_one_bucket_without_shuffling_stored_rows(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], bucket_rows=100)
    table.commit(spark.range(999).selectExpr("id", "1 AS edition"), "first")
    table.commit(spark.range(300).selectExpr("id", "1 AS edition"), "again")
    batch_df = spark.range(7, 8).selectExpr("id", "2 AS edition")
    files = list(tmp_path.glob("*/key_bucket=*/*.parquet"))
    assert len({file.parent for file in files}) == 16 + 4
    # All other buckets are corrupted on purpose, so reading any of them would fail.
    for file in files:
        if 7 not in pq.ParquetFile(file).read()["id"].to_pylist():
            file.write_bytes(b"unreadable")

    assert "Exchange hashpartitioning" not in physical_plan(table.versions_of(batch_df))
    assert rows_of(table.look_up(batch_df)) == [(7, 1)]
    table.commit(table.newer_rows(batch_df, ["edition"]), "second")
    assert rows_of(table.look_up(batch_df)) == [(7, 2)]
    assert rows_of(table.newer_rows(batch_df, ["edition"])) == []


def test_stored_table_is_replaced_only_after_write_completes(spark, tmp_path):
    store(spark.range(1), str(tmp_path))
    with stop_before_marker("_COMPLETE"):
        store(spark.range(5), str(tmp_path))
    assert read_stored(spark, str(tmp_path)).count() == 1
    store(spark.range(2), str(tmp_path))
    assert read_stored(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize(
    ("master", "folder"),
    [("local[2]", "file:/scratch"), ("yarn", "hdfs://store/warehouse")],
)
def test_shared_dir_falls_back_to_local_or_warehouse_dir(master, folder):
    spark_context = Mock(
        master=master, **{"getCheckpointDir.side_effect": [None, "chosen"]}
    )
    settings = {
        "spark.local.dir": "/scratch,/more",
        "spark.sql.warehouse.dir": "hdfs://store/warehouse",
    }
    folders.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf=settings))
    spark_context.setCheckpointDir.assert_called_once_with(f"{folder}/nightledger")


def test_output_dir_defaults_to_unique_path_under_shared_dir(spark):
    first_dir, second_dir = (
        folders.resolve_output_dir(spark, None, "job") for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(
            SimpleNamespace(
                sparkContext=spark_context,
                conf={"spark.sql.warehouse.dir": "file:/data"},
            )
        )
