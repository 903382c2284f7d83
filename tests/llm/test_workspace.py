"""Tests for shuffle file cleanup when intermediate tables are materialized."""

import time
from pathlib import Path

from nightledger.llm.workspace import written


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for local_dir in disk_manager.localDirsString()
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_materializing_a_table_removes_its_shuffle_files(spark):
    initial_files = list_shuffle_files(spark)
    retained_df = spark.range(100).repartition(3)
    retained_df.collect()
    baseline_files = list_shuffle_files(spark)
    assert baseline_files - initial_files

    materialized_df = written(
        spark.range(100).selectExpr("int(id % 4) AS task").repartitionById(4, "task")
    )

    deadline = time.monotonic() + 3
    while list_shuffle_files(spark) - baseline_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - baseline_files
    assert materialized_df.count() == 100
