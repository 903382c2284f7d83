"""Helpers for reading input tables as streams and processing all available micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from nightledger import folders
from nightledger.scaling import materialize
from nightledger.sources.keyed_table import KeyedTable
from nightledger.sources.schemas import SCHEMAS
from nightledger.sources.tables import input_path

FILES_PER_BATCH = 1000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_input_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    path = input_path(data_dir, table)
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = input_path(data_dir, f"{{{table}}}")
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def first_sightings(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row only in the batch where it first appears.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an aggregation combines copies before
    the shuffle. The aggregation emits a row in every batch that contains it, so a row counts as new only if all its
    occurrences are in the same batch.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    timestamped = stream.withColumn("batch_time", current_timestamp())
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store unless a provider is configured; state that never expires would exhaust the heap."""
    is_unset = spark.conf.get(_STATE_STORE_SETTING, None) is None
    if is_unset:
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_STATE_STORE_SETTING)


def process_available_batches(
    stream: DataFrame, job_dir: str, handler: Callable[[DataFrame, str], None]
) -> None:
    """Call ``handler`` with each available micro-batch and its label, blocking until all are processed.

    After a restart the last batch may be replayed with the same label, so ``handler`` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: handler(batch_df, f"batch_{batch_id}"))
        .option("checkpointLocation", f"{job_dir}/progress")
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def add_to_totals(totals: KeyedTable, entries: DataFrame, label: str) -> None:
    """Add the deltas in ``entries`` to a table of running totals, rewriting only the affected keys.

    ``entries`` is evaluated even if the batch is already committed, because Spark persists streaming state only
    when the batch's rows are consumed.
    """
    measures = (field for field in totals.schema if field.name not in totals.keys)
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]
    deltas = materialize(entries.groupBy(totals.keys).agg(*sum_exprs))
    if (existing := totals.look_up(deltas)).isEmpty():
        totals.commit(deltas, label, deltas.count())
    else:
        totals.commit(
            deltas.unionByName(existing).groupBy(totals.keys).agg(*sum_exprs), label
        )


def append_batch_idempotent(df: DataFrame, path: str, label: str) -> None:
    """Write a batch to an append-only table. A replayed batch overwrites its own directory."""
    df.write.parquet(f"{path}/{label}", "overwrite")


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the batches written by :func:`append_batch_idempotent`, or return an empty DataFrame if there are none."""
    paths = [path] if folders.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
