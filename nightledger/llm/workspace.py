"""Run Python functions over size-bounded Arrow batches, and materialize intermediate tables in the shared folder."""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from nightledger import folders
from nightledger.shipping import ship_library

# Bytes of text that a task processes at a time. Its working arrays use about 50 times as much memory.
SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_holders: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()

# Writes an intermediate table and reads it back: either :func:`written` or :meth:`ScratchDir.table`.
MaterializeFn = Callable[[DataFrame], DataFrame]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and set the Arrow batch size to ``SLICE_BYTES`` unless already configured.

    A default-sized batch is copied several times outside the JVM heap, and that memory is not released.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def slice_bounds(
    sizes: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterable[tuple[int, int]]:
    """Return the (start, end) bounds of consecutive slices that exceed ``target_size`` by less than one item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return each value's size in bytes: exact for strings, estimated for lists, and 0 for nulls."""
    if not pa.types.is_list(values.type):
        return pc.binary_length(values).fill_null(0).to_numpy()
    lengths = values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lengths * (values.nbytes // max(lengths.sum(), 1))


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices holding about ``SLICE_BYTES`` of the ``sized_by`` column. Rows are never split."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(value_sizes(batch[sized_by])):
                yield func(batch[start:end])

    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(process_batches, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to its text arguments in slices of about ``SLICE_BYTES``."""

    def apply_in_slices(*columns):
        bounds = slice_bounds(sum(map(value_sizes, columns)))
        return pa.concat_arrays(
            [func(*(column[start:end] for column in columns)) for start, end in bounds]
        )

    prepare_workers(spark)
    return arrow_udf(apply_in_slices, return_type)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. The setting is session-wide, so the last thread to exit restores it."""
    with _cleanup_lock:
        holders = _cleanup_holders.setdefault(spark, [])
        holders.append(holders[0] if holders else spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            original_value = holders.pop()
            if not holders:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
                del _cleanup_holders[spark]


def written(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows as a new Parquet table, by default in the shared folder, and read them back.

    The table survives executor loss, so the upstream shuffle files are deleted immediately. A job's peak disk
    usage is then that of its largest step rather than the sum of all steps.
    """
    spark = rows.sparkSession
    path = folders.resolve_output_dir(spark, path, "table")
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


class ScratchDir:
    """A temporary subfolder of the shared folder for large tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = folders.resolve_output_dir(spark, None, "scratch")
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        file_system, hadoop_path = folders.resolve_hadoop_path(
            self._spark, self._folder
        )
        file_system.delete(hadoop_path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows as a table that exists until the ``with`` block exits."""
        return written(rows, f"{self._folder}/{next(self._numbers)}")
