"""Write pages to WARC archives, and read archives of any size in parallel.

A task that starts in the middle of a file cannot distinguish a record from a payload that looks like one. Each task
therefore only emits candidate records and their end offsets. The real records form a linked chain from the start
of the file, and pointer jumping finds them in a logarithmic number of steps: first within each split, then across
splits using joins.

Tasks open the files through Arrow, so the folder must be on a mounted file system, HDFS or an object store.
"""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    least,
    length,
    lit,
    map_from_entries,
    raise_error,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger import folders
from nightledger.llm.rows import deduplicate_by_id
from nightledger.llm.warc_records import (
    WarcRecord,
    FileSplit,
    resolve_arrow_filesystem,
    serialize,
)
from nightledger.llm.workspace import MaterializeFn, prepare_workers, written
from nightledger.scaling import broadcast_if_small, join_lookup, materialize

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 4 << 20
UNREADABLE = "unreadable"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MOST_TASKS = 1 << 17
_ROW_BATCH_SIZE = 64
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

Batches = Iterator[pa.RecordBatch]


def _record_id(page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _serialize_page_record(page: dict, date: str, compressed: bool) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    digest = hashlib.sha256(payload).hexdigest()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], digest)
    return serialize(
        fields,
        _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload),
        compressed,
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _write_file(folder: str, date: str, compressed: bool, batches: Batches) -> Batches:
    """Write a partition to a hidden temporary file and rename it, so a failed attempt leaves no partial archive."""
    pages = _iter_rows(batches)
    if not (first_page := next(pages, None)):
        return
    task_context, (file_system, path) = TaskContext.get(), resolve_arrow_filesystem(
        folder
    )
    file_name = (
        f"part-{task_context.partitionId():06}.warc{'.gz' if compressed else ''}"
    )
    temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        n_records = sum(
            stream.write(_serialize_page_record(page, date, compressed)) > 0
            for page in chain([first_page], pages)
        )
        n_bytes = stream.tell()
    file_system.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch(
        {
            "path": [f"{folder}/{file_name}"],
            "n_bytes": [n_bytes],
            "n_records": [n_records],
        }
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    compressed: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page into a new folder, and return each file's ``path``, ``n_bytes`` and ``n_records``.

    The payload is ``html`` encoded as UTF-8; it can be any length and is empty if null. Among pages with identical
    payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as a response record and the
    rest as revisit records that refer to it. The ``WARC-Page-ID`` field holds ``page_id``. A null ``url`` is written
    as ``about:blank``, and characters that are invalid in a URI are percent-encoded. Rows with a null id are dropped,
    duplicate ids keep the row with the greatest ``html``, other columns are ignored, and empty input writes no files.
    """
    spark = pages.sparkSession
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{folder} already exists")
    file_system.mkdirs(hadoop_path)
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )

    meets_min_size = length("payload") >= min_revisit_bytes
    digests = materialize(
        pages.where(meets_min_size).select(
            "page_id", unhex(sha2("payload", 256)).alias("digest")
        )
    )
    canonical_pages = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("n_pages")
    )
    revisits = join_lookup(
        digests,
        canonical_pages.where("n_pages > 1"),
        ["digest"],
        "inner",
        salt_by=["page_id"],
    )
    revisits = materialize(
        revisits.where("page_id <> refers_to").select("page_id", "refers_to")
    )
    pages = pages.join(
        broadcast_if_small(revisits, revisits.count()), "page_id", "left"
    )

    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_file, folders.qualify_path(spark, folder), date, compressed
    )
    prepare_workers(spark)
    return written(
        pages.mapInArrow(write_partition, "path string, n_bytes long, n_records long")
    )


def _find_candidates(splits: Batches) -> Batches:
    """Yield each candidate with its successor and the ``exit`` offset where its chain leaves the split's candidates."""
    for split in _iter_rows(splits):
        with FileSplit(split["path"], split["start"], split["end"]) as reader:
            # Offset 0 is always a node, so that a file that does not start with a valid record is still reported.
            links = ({0: reader.file_size} if split["start"] == 0 else {}) | dict(
                reader.candidates()
            )
        if links:
            offsets, successors = np.array(list(links.items())).T.copy()
            successor_indices = offsets.searchsorted(successors).clip(
                max=len(links) - 1
            )
            pointers = np.where(
                offsets[successor_indices] == successors,
                successor_indices,
                np.arange(len(links)),
            )
            for _ in range(len(links).bit_length()):
                pointers = pointers[pointers]
            split_columns = {
                name: pa.repeat(value, len(links)) for name, value in split.items()
            }
            yield pa.record_batch(
                {
                    **split_columns,
                    "offset": offsets,
                    "successor": successors,
                    "exit": successors[pointers],
                }
            )


def _entries(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Find the offset where each file's record chain enters each split. Each iteration doubles the jump length."""
    join_keys = ["path", "offset"]
    jump_targets = candidates.select(
        "path", explode(array(lit(0), "exit")).alias("offset")
    ).distinct()
    jumps = candidates.join(jump_targets, join_keys, "left_semi").select(
        *join_keys, "exit", (col("offset") == 0).alias("reached")
    )
    for _ in range((max_splits - 1).bit_length()):
        jumps = materialize(jumps)
        reachable = jumps.where("reached").select(
            "path", col("exit").alias("offset"), lit(True).alias("arrived")
        )
        next_jumps = jumps.select(*join_keys, "exit").toDF("path", "exit", "next_exit")
        jumps = jumps.join(reachable, join_keys, "left").join(
            next_jumps, ["path", "exit"], "left"
        )
        jumps = jumps.select(
            *join_keys,
            col("next_exit").alias("exit"),
            coalesce("arrived", "reached").alias("reached"),
        )
    return materialize(jumps.where("reached").select(*join_keys, "reached"))


def _read_chains(splits: Batches) -> Batches:
    """Read the records on each split's chain, adding an ``unreadable`` row if the chain breaks before end of file."""
    for split in _iter_rows(splits):
        offset, successors, records = split["entry"], dict(split["links"]), []
        with FileSplit(split["path"], split["start"], split["end"]) as reader:
            while (parsed := reader.record_at(offset)) and offset in successors:
                records.append((offset, successors[offset], parsed[0]))
                offset = successors[offset]
            if not parsed and offset < reader.file_size:
                records.append(
                    (
                        offset,
                        reader.file_size,
                        WarcRecord({"warc-type": UNREADABLE}, b""),
                    )
                )
        rows = [
            (
                split["path"],
                start,
                end - start,
                record.fields.get("warc-type"),
                record.fields,
                record.payload,
            )
            for start, end, record in records
        ]
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_RECORD_SCHEMA)


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    keep: MaterializeFn = written,
) -> DataFrame:
    """Recursively read all records from the ``.warc`` and ``.warc.gz`` files in a folder.

    Returns ``path``, ``offset``, ``length``, ``record_type``, the header ``fields`` keyed by lower-case name, and the
    ``payload``. Compressed files must have one gzip member per record. In a truncated or corrupt file, a single row of
    type ``unreadable`` covers everything after the last valid record. An empty folder or file produces no rows.
    ``keep`` materializes the intermediate candidates table; pass ``ScratchDir.table`` to have it cleaned up.
    """
    prepare_workers(spark)
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    split_starts = explode(
        sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    )
    splits = files.where("length > 0").select(
        "path", "length", split_starts.alias("start")
    )
    n_splits, max_start = splits.agg(count("*"), F.max("start")).first()
    splits = splits.select(
        "path", "start", least(col("start") + split_bytes, "length").alias("end")
    )
    n_tasks = min(max(n_splits, 1), _MOST_TASKS)

    schema = "path string, start long, end long, offset long, successor long, exit long"
    candidates = keep(splits.repartition(n_tasks).mapInArrow(_find_candidates, schema))
    flagged_candidates = candidates.join(
        _entries(candidates, (max_start or 0) // split_bytes + 1),
        ["path", "offset"],
        "left",
    )
    chains = flagged_candidates.groupBy("path", "start", "end").agg(
        F.max(when(col("reached"), col("offset"))).alias("entry"),
        map_from_entries(collect_list(struct("offset", "successor"))).alias("links"),
    )
    return (
        chains.where("entry IS NOT NULL")
        .repartition(n_tasks)
        .mapInArrow(_read_chains, from_arrow_schema(_RECORD_SCHEMA))
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Build an index of archived pages, resolving each revisit record to its response record.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (computed from the response's payload as read),
    ``record_type``, ``refers_to`` (for a revisit, the response's page id), and the record's ``path`` and ``offset``.
    An ``unreadable`` row fails the job with its file and byte range, because the index would be incomplete. To index
    the readable part of a corrupt archive, filter those rows out first.
    """
    fields = col("fields")
    is_response = col("record_type") == "response"
    unreadable_error = raise_error(
        format_string(
            "%s has %d unreadable bytes from offset %d", "path", "length", "offset"
        )
    )
    is_page = col("record_type").isin("response", "revisit")
    pages = records.where(
        when(col("record_type") == UNREADABLE, unreadable_error).otherwise(is_page)
    ).select(
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        "record_type",
        "path",
        "offset",
        when(is_response, fields["warc-record-id"])
        .otherwise(fields["warc-refers-to"])
        .alias("response_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    pages = materialize(pages)
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = pages.where(is_response)
    revisits = pages.where(~is_response).drop(*payload_cols)
    referenced_responses = responses.join(
        revisits.select("response_id").distinct(), "response_id", "left_semi"
    )
    referenced_responses = referenced_responses.select(
        "response_id", *payload_cols, col("page_id").alias("refers_to")
    ).distinct()
    resolved_revisits = join_lookup(
        revisits, referenced_responses, ["response_id"], "left", salt_by=["page_id"]
    )
    index = resolved_revisits.unionByName(responses, allowMissingColumns=True)
    return index.select(
        "page_id", *payload_cols, "record_type", "refers_to", "path", "offset"
    )
