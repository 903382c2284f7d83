"""Split CSV files of any size into chunks that can be read in parallel, even if fields contain line breaks.

A task that starts in the middle of a file cannot tell whether it is inside a quoted field: that depends on the parity
of the preceding quotes. Large files are therefore read in two passes over byte ranges.

1. Scan each range for its quote parity and its record count under both possible initial quote states.
2. Compute running sums over a file's ranges to resolve each range's quote state and record offset.
3. Reread each range from its first record up to the first record of a later range, and prepend the header.

Tasks open large files through Arrow, so these must be on a mounted file system, HDFS or an object store. A large
file stored in a table column is not seekable. The task that fetches it only splits its bytes into ranges, and the
same three steps then run on the resulting rows.
"""

import codecs
import re
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    isnull,
    lead,
    lit,
    octet_length,
    raise_error,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from nightledger.scaling import broadcast_if_small, materialize, disable_broadcast
from nightledger.shipping import ship_library

CHUNK_BYTES = 4 << 20

# A record ends at the first unquoted line break. A file's leading byte-order mark is not part of any record.
RECORD_PATTERN = r'(?!\A\x{FEFF})((?:[^"\r\n]+|"[^"]*")++)'

_MOST_TASKS = 1 << 17
_BYTES_PER_TASK = 16 << 20
_RANGE_STATS_SCHEMA = "path string, length long, start long, parity long, n_records array<long>, firsts array<array<long>>"
_CHUNK_SCHEMA = "path string, records_before long, is_last boolean, content binary"

Batches = Iterator[pa.RecordBatch]


def as_chunks(files_df: DataFrame) -> DataFrame:
    """Mark each file as a single chunk, unless the input is already chunked."""
    chunk_columns = {"records_before": lit(0).cast("long"), "is_last": lit(True)}
    return (
        files_df
        if "is_last" in files_df.columns
        else files_df.withColumns(chunk_columns)
    )


def _n_tasks(ranges: DataFrame, n_ranges: int, piece_bytes: int) -> int:
    """Choose the task count. Each task adds driver overhead, so small ranges share one once all cores are busy."""
    n_cores = ranges.sparkSession.sparkContext.defaultParallelism
    return min(
        n_ranges,
        max(n_cores, ceil(n_ranges * piece_bytes / _BYTES_PER_TASK)),
        _MOST_TASKS,
    )


def _open(path: str) -> pa.NativeFile:
    file_system, fs_path = fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", unquote(path)), safe=":/@")
    )
    return file_system.open_input_file(fs_path)


def _scan_file_range(path: str, start: int, n_bytes: int) -> dict:
    with _open(path) as file:
        file_prefix = file.read_at(len(codecs.BOM_UTF8), 0)
        prev_byte = file.read_at(1, max(start - 1, 0))
        return _scan_record_boundaries(
            path, start, file_prefix, prev_byte, file.read_at(n_bytes, start)
        )


def _scan_record_boundaries(
    _path: str, start: int, opening: bytes, before: bytes, content: bytes
) -> dict:
    """Return a range's quote parity, the number of records that start in it, and the offsets of the first two.

    Counts and offsets are computed for both initial states: outside quotes and inside quotes.
    """
    bom_length = len(opening) * (opening == codecs.BOM_UTF8)
    data = np.frombuffer(before + content, np.uint8)
    is_newline = (data == ord("\n")) | (data == ord("\r"))
    is_newline[: max(bom_length + 1 - start, 0)] = True
    line_starts = np.flatnonzero(is_newline[:-1] & ~is_newline[1:])
    quotes = np.flatnonzero(data[1:] == ord('"'))
    offsets = [
        start + line_starts[quotes.searchsorted(line_starts) % 2 == state]
        for state in (0, 1)
    ]
    return {
        "parity": len(quotes) % 2,
        "n_records": list(map(len, offsets)),
        "firsts": [arr[:2] for arr in offsets],
    }


def _scan_ranges(survey: Callable[..., dict], ranges: Batches) -> Batches:
    for batch in filter(len, ranges):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "path": path,
                    "length": length,
                    "start": start,
                    **survey(path, start, *scan_args),
                }
                for path, length, start, *scan_args in zip(*batch.to_pydict().values())
            ]
        )


def _read_chunks(pieces: Batches) -> Batches:
    for batch in pieces:
        for index, chunk in enumerate(batch.to_pylist()):
            with _open(chunk["path"]) as file:
                header = file.read_at(min(chunk["header_end"], chunk["first_byte"]), 0)
                content = header + file.read_at(
                    chunk["end"] - chunk["first_byte"], chunk["first_byte"]
                )
            yield batch[index : index + 1].select([0, 1, 2]).append_column(
                "content", pa.array([content], pa.binary())
            )


def _resolve_chunk_bounds(stats_df: DataFrame) -> DataFrame:
    """Resolve each range's quote state and derive chunk bounds. A window partition has one row per range of a file."""
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("start")
    quotes_balanced = F.sum("parity").over(file_window) % 2 == 0
    quote_state = when(
        quotes_balanced, (F.sum("parity").over(ordered_window) - col("parity")) % 2
    ).otherwise(raise_error(concat(lit("A quote is never closed in "), "path")))
    ranges_df = stats_df.withColumns(
        {name: get(name, quote_state.cast("int")) for name in ("n_records", "firsts")}
    )
    ranges_df = ranges_df.withColumn(
        "n_before", F.sum("n_records").over(ordered_window) - col("n_records")
    )
    next_chunk_start = lead(get("firsts", 0)).over(ordered_window)
    second_record_start = F.max(
        when(col("n_before") < 2, get("firsts", (1 - col("n_before")).cast("int")))
    )
    bounds_df = ranges_df.filter("n_records > 0 OR start = 0").select(
        "path",
        "n_records",
        greatest(col("n_before") - 1, lit(0)).alias("records_before"),
        next_chunk_start.isNull().alias("is_last"),
        when(col("n_before") > 0, get("firsts", 0)).otherwise(0).alias("first_byte"),
        coalesce(next_chunk_start, "length").alias("end"),
        coalesce(second_record_start.over(file_window), "length").alias("header_end"),
    )
    return bounds_df.filter("n_records > 0 OR is_last").drop("n_records")


def split_into_chunks(files_df: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each large file from Spark's ``binaryFile`` source into chunks whose ``content`` is a valid CSV file.

    Adds ``records_before`` (the record count of the file's earlier chunks, excluding the header and blank lines) and
    ``is_last``. A chunk exceeds ``piece_bytes`` by at most the header plus one record. Smaller files are not split. A
    large file with unbalanced quotes raises an error.
    """
    large_files_df = files_df.filter(col("length") > piece_bytes).drop("content")
    n_files, n_ranges = large_files_df.agg(
        count("*"), F.sum(F.ceil(col("length") / piece_bytes))
    ).first()
    small_files_df = as_chunks(files_df.filter(col("length") <= piece_bytes))
    if not n_files:
        return small_files_df
    ship_library(files_df.sparkSession)
    starts = explode(
        sequence(lit(0).cast("long"), col("length") - 1, lit(piece_bytes))
    ).alias("start")
    ranges_df = large_files_df.select(
        "path", "length", starts, lit(piece_bytes).alias("n_bytes")
    )
    n_tasks = _n_tasks(ranges_df, n_ranges, piece_bytes)
    stats_df = materialize(
        ranges_df.repartition(n_tasks).mapInArrow(
            partial(_scan_ranges, _scan_file_range), _RANGE_STATS_SCHEMA
        )
    )
    chunks_df = (
        _resolve_chunk_bounds(stats_df)
        .repartition(n_tasks)
        .mapInArrow(_read_chunks, _CHUNK_SCHEMA)
    )
    return small_files_df.unionByName(
        chunks_df.join(broadcast_if_small(large_files_df, n_files), "path")
    )


def split_large_content(files_df: DataFrame, piece_bytes: int) -> DataFrame:
    """Explode each large file into one row per byte ``range``, with null ``content``; see :func:`assemble_chunks`.

    Other rows have a null ``range``. A file with unbalanced quotes has no safe split point and is left intact.
    """
    content = col("content")
    length = F.length("content")
    n_quotes = length - octet_length(replace(content.cast("string"), lit('"')))
    is_whole_file = col("is_last") & (col("records_before") == 0)

    def build_range(start: Column) -> Column:
        return struct(
            length.cast("long").alias("length"),
            start.cast("long").alias("start"),
            content.substr(1, len(codecs.BOM_UTF8)).alias("opening"),
            content.substr(start, lit(1)).alias("before"),
            content.substr(start + 1, lit(piece_bytes)).alias("bytes"),
        )

    should_split = when(
        is_whole_file & (length > piece_bytes), n_quotes % 2 == 0
    ).otherwise(False)
    ranges = transform(sequence(lit(0), length - 1, lit(piece_bytes)), build_range)
    split_df = as_chunks(files_df).withColumn("range", when(should_split, ranges))
    split_df = split_df.withColumn("content", when(isnull("range"), content))
    return split_df.withColumn("range", explode_outer("range"))


def assemble_chunks(
    ranges: DataFrame, file_key: str, piece_bytes: int, n_ranges: int
) -> DataFrame:
    """Assemble the materialized output of :func:`split_large_content` into chunks, as in :func:`split_into_chunks`.

    The ``file_key`` column identifies a file. Columns other than ``range`` are file metadata, copied to each chunk.
    """
    ship_library(ranges.sparkSession)
    n_tasks = _n_tasks(ranges, n_ranges, piece_bytes)
    file_cols = ranges.drop("range").columns
    ranges = ranges.select(
        struct(*file_cols).alias("file"),
        col(file_key).cast("string").alias("path"),
        "range.*",
    )
    ranges = ranges.repartition(n_tasks, "path", "start")
    bounds_df = _resolve_chunk_bounds(
        ranges.drop("file").mapInArrow(
            partial(_scan_ranges, _scan_record_boundaries), _RANGE_STATS_SCHEMA
        )
    )
    header_and_body = (
        "stack(2, 0L, least(header_end, first_byte), first_byte, end) AS (low, high)"
    )
    spans_df = bounds_df.selectExpr("*", header_and_body).filter("low < high")
    low = col("low")
    high = col("high")
    start = col("start")
    spans_df = spans_df.withColumn(
        "start", explode(sequence(low - low % piece_bytes, high - 1, lit(piece_bytes)))
    )
    slice_start = greatest(low, start)
    slice_bytes = col("bytes").substr(
        (slice_start - start + 1).cast("int"), (high - slice_start).cast("int")
    )
    chunk_keys = ["path", "first_byte", "file", "records_before", "is_last"]
    slices_df = spans_df.join(disable_broadcast(ranges), ["path", "start"])
    slices_df = slices_df.select(
        *chunk_keys, struct(slice_start, slice_bytes.alias("bytes")).alias("stretch")
    )
    content = aggregate(
        sort_array(collect_list("stretch"))["bytes"],
        lit(b""),
        lambda acc, x: concat(acc, x),
    )
    chunks_df = (
        slices_df.repartition(n_tasks, "path", "first_byte")
        .groupBy(*chunk_keys)
        .agg(content.alias("content"))
    )
    return chunks_df.select("file.*", "content", "records_before", "is_last")
