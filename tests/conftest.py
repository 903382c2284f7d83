"""Shared fixtures for the Spark session and input tables."""

import pytest

from nightledger.session import build_session
from nightledger.sources.schemas import SCHEMAS
from tests.odd_rows import make_edge_case_tables
from tests.support import read_input_rows, sample_dir, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, so the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory of the smallest sample dataset."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def messy(sample, tmp_path_factory):
    """Write a copy of the sample dataset extended with schema-valid edge-case rows."""
    edge_cases = make_edge_case_tables()
    tables = {
        table: read_input_rows(sample, table) + edge_cases.get(table, [])
        for table in SCHEMAS
    }
    return write_inputs(tmp_path_factory.mktemp("messy"), **tables)
