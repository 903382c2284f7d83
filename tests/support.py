"""Helpers shared by the tests."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger import folders
from nightledger.sources.schemas import SCHEMAS


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to Arrow using the input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given input tables, and empty ones for all the others."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a statement in DuckDB over the input tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a tolerance as summation order varies."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    if isinstance(expected, list):
        assert all(set(row) == set(actual.column_names) for row in expected[:1])
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def auc(labels: pd.Series, predictions: pd.Series) -> float:
    """Compute the area under the ROC curve using the rank-sum formula."""
    n_occupied = labels.sum()
    return (predictions.rank()[labels == 1].mean() - (n_occupied + 1) / 2) / (
        len(labels) - n_occupied
    )


def log_loss(predictions: pd.DataFrame) -> float:
    """Compute the mean cross-entropy from the ``occupied`` and ``prob`` columns."""
    return -np.log(
        np.where(predictions.occupied, predictions.prob, 1 - predictions.prob)
    ).mean()


def baseline_auc(train: pd.DataFrame, test: pd.DataFrame) -> float:
    """Compute the AUC of a baseline that predicts the training mean for each season and day type."""
    means = (
        train.groupby(["season", "weekend"], dropna=False)
        .occupied.mean()
        .rename("guess")
        .reset_index()
    )
    predictions = test.merge(means, how="left").fillna({"guess": train.occupied.mean()})
    return auc(predictions.occupied, predictions.guess)


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed or written as Parquet inside the block."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    parquet = DataFrameWriter.parquet

    def record_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return checkpoint(df)

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(physical_plan(writer._df))
        parquet(writer, *args, **kwargs)

    with patch.object(df_class, "checkpoint", record_checkpoint), patch.object(
        DataFrameWriter, "parquet", record_write
    ):
        yield plans


def count_scans(plans: Iterable[str], column: str) -> int:
    """Count the Parquet scans in the plans that read the given column."""
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", "".join(plans)))


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_input_pandas(data_dir: str, table: str) -> pd.DataFrame:
    """Read an input table into pandas, with dates as timestamps."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas(date_as_object=False)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, with dates as timestamps."""
    return df.toArrow().to_pandas(date_as_object=False)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under a directory, to detect rewrites on a rerun."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_marker(matching: str) -> Iterator[None]:
    """Simulate a crash between writing data and creating its commit marker, for paths containing ``matching``."""
    create_marker = folders.create_marker

    def crash_or_create_marker(spark: SparkSession, path: str, note: str = "") -> None:
        if matching in path:
            raise SimulatedCrash(f"simulated stop at {path}")
        create_marker(spark, path, note)

    with patch.object(folders, "create_marker", crash_or_create_marker), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def run_concurrently(tasks: Mapping[str, Callable[[], object]]) -> dict[str, Future]:
    """Run independent jobs concurrently and return completed futures, so each test gets its own result or error."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}
