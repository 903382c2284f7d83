"""Binary storage for a tokenized corpus that training jobs can memory-map.

A store is a directory of shards ordered by ``doc_id``::

    manifest/     Parquet: each shard's name, doc_id range, size and ``start`` token offset in the corpus
    NAME.ids      concatenated token ids, little-endian, 2 or 4 bytes each, with no header or padding
    NAME.index    a header, two Elias-Fano sequences (document boundaries, and doc ids relative to the first),
                  and a CRC-32 per page of NAME.ids, so that single-document reads can also detect corruption

The index uses about ``2 + log2(mean length)`` bits per boundary, compared with 64 for a plain offset table.

Each task attempt writes to unique file names, and only shards listed in the manifest belong to the store. Spark
commits the manifest last, so a lost executor or cancelled job never leaves a partially valid store. Tasks open files
through Arrow, so the directory must be on a mounted file system, HDFS or an object store.
"""

import io
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger import folders
from nightledger.llm.arrays import to_binary_array, lengths_to_offsets
from nightledger.llm.elias_fano import EliasFano
from nightledger.llm.token_ids import encoder_for
from nightledger.llm.warc_records import resolve_arrow_filesystem
from nightledger.llm.workspace import (
    SLICE_BYTES,
    ScratchDir,
    prepare_workers,
    slice_bounds,
    value_sizes,
)
from nightledger.operators.rows import running_totals

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SHARD_TOKENS = 1 << 26

_MAX_DOCS_PER_SHARD = 1 << 19
_DOC_BATCH_SIZE = 1 << 13
_MOST_TASKS = 1 << 17
_LEAST_ID = -(1 << 63)
_GREATEST_ID = (1 << 63) - 1

_MAGIC = b"NLTOKEN2"
_PAGE_BYTES = 1 << 16
# Magic number, bytes per token id, first doc_id and CRC-32 of the rest of the file.
_INDEX_HEADER = struct.Struct("<8sBqI")
_SHARD_STATS_FIELDS = (
    "part",
    "number",
    "first_doc_id",
    "last_doc_id",
    "n_docs",
    "n_tokens",
    "index_bytes",
)
_MANIFEST_SCHEMA = pa.schema(
    {"name": pa.string(), **dict.fromkeys(_SHARD_STATS_FIELDS, pa.int64())}
)

Batches = Iterator[pa.RecordBatch]
# Doc ids, concatenated token ids and per-document token counts for a run of consecutive documents.
EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


class DamagedShardError(RuntimeError):
    """Raised when a shard's files fail an integrity check."""


@dataclass(frozen=True)
class ShardIndex:
    """Document offsets within a shard. Document i spans tokens ``boundaries[i]`` to ``boundaries[i + 1]``."""

    id_bytes: int
    first_doc_id: int
    boundaries: EliasFano
    id_gaps: EliasFano
    page_checksums: np.ndarray

    @classmethod
    def of(
        cls,
        doc_ids: np.ndarray,
        lengths: np.ndarray,
        id_bytes: int,
        page_checksums: list[int],
    ) -> Self:
        """Build an index for documents sorted by ascending id."""
        relative_ids = (doc_ids - doc_ids[0]).view(np.uint64)
        sequences = EliasFano.encode(lengths_to_offsets(lengths)), EliasFano.encode(
            relative_ids
        )
        return cls(
            id_bytes, int(doc_ids[0]), *sequences, np.array(page_checksums, "<u4")
        )

    def to_bytes(self) -> bytes:
        """Serialize to the index file format."""
        body = (
            self.boundaries.to_bytes()
            + self.id_gaps.to_bytes()
            + self.page_checksums.tobytes()
        )
        return (
            _INDEX_HEADER.pack(
                _MAGIC, self.id_bytes, self.first_doc_id, zlib.crc32(body)
            )
            + body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialize an index file. The sequences stay Elias-Fano encoded in memory."""
        stream = io.BytesIO(content.ljust(_INDEX_HEADER.size))
        magic, id_bytes, first_doc_id, checksum = _INDEX_HEADER.unpack(
            stream.read(_INDEX_HEADER.size)
        )
        if magic != _MAGIC or checksum != zlib.crc32(content[_INDEX_HEADER.size :]):
            raise DamagedShardError(
                "The index of a shard is damaged, or of another version of the format"
            )
        sequences = EliasFano.read(stream), EliasFano.read(stream)
        return cls(
            id_bytes, first_doc_id, *sequences, np.frombuffer(stream.read(), "<u4")
        )

    def ranks_between(self, min_id: int, max_id: int) -> range:
        """Return the ranks (positions within the shard) of the documents in an inclusive id range."""
        return range(
            *(
                self.id_gaps.count_below(bound - self.first_doc_id)
                for bound in (min_id, max_id + 1)
            )
        )

    def doc_ids(self, ranks: np.ndarray) -> np.ndarray:
        """Return the ids of the documents at the given ranks."""
        return self.id_gaps.take(ranks).view(np.int64) + self.first_doc_id


def _encode(
    definition: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Iterator[EncodedBatch]:
    for batch in batches:
        for start, end in slice_bounds(
            value_sizes(batch["text"]) + 1, min(SLICE_BYTES, shard_tokens)
        ):
            docs = batch[start:end]
            yield docs["doc_id"].to_numpy(), *encoder_for(definition.value).encode(
                docs["text"], end_id
            )


def _update_checksums(
    checksums: list[int], file_offset: int, content: np.ndarray
) -> None:
    """Update page checksums in place for bytes appended to a file, whose last page may be partially filled."""
    n_free = -file_offset % _PAGE_BYTES
    if n_free:
        checksums[-1] = zlib.crc32(content[:n_free], checksums[-1])
    checksums += (
        zlib.crc32(content[start : start + _PAGE_BYTES])
        for start in range(n_free, len(content), _PAGE_BYTES)
    )


def _read_verified_range(
    stream: pa.NativeFile, name: str, checksums: np.ndarray, start: int, end: int
) -> memoryview:
    """Read the bytes from ``start`` to ``end``, verifying the checksum of every page they overlap."""
    pages = range(start // _PAGE_BYTES, -(-end // _PAGE_BYTES))
    content = memoryview(
        stream.read_at(len(pages) * _PAGE_BYTES, pages.start * _PAGE_BYTES)
    )
    for i, page in enumerate(pages):
        if zlib.crc32(content[i * _PAGE_BYTES :][:_PAGE_BYTES]) != checksums[page]:
            raise DamagedShardError(
                f"{name} is damaged in the page that begins at byte {page * _PAGE_BYTES}"
            )
    return content[start % _PAGE_BYTES :][: end - start]


def _write_shard(
    path_prefix: str, shard_tokens: int, encoded_batches: Iterator[EncodedBatch]
) -> dict[str, int]:
    """Write batches until the shard is full and return its stats.

    Tokens are streamed to the file; only each document's id and length are kept in memory.
    """
    file_system, path = resolve_arrow_filesystem(path_prefix)
    doc_ids = []
    lengths = []
    checksums = []
    n_docs = 0
    n_tokens = 0
    with file_system.open_output_stream(f"{path}.ids") as stream:
        for batch_doc_ids, tokens, batch_lengths in encoded_batches:
            stream.write(tokens)
            _update_checksums(
                checksums, n_tokens * tokens.itemsize, tokens.view(np.uint8)
            )
            doc_ids.append(batch_doc_ids.copy())
            lengths.append(batch_lengths)
            n_docs, n_tokens = n_docs + len(batch_doc_ids), n_tokens + len(tokens)
            if n_tokens >= shard_tokens or n_docs >= _MAX_DOCS_PER_SHARD:
                break
    index = ShardIndex.of(
        np.concatenate(doc_ids), np.concatenate(lengths), tokens.itemsize, checksums
    )
    with file_system.open_output_stream(f"{path}.index") as stream:
        index_bytes = stream.write(index.to_bytes())
    id_bounds = {
        "first_doc_id": index.first_doc_id,
        "last_doc_id": int(doc_ids[-1][-1]),
    }
    return id_bounds | {
        "n_docs": n_docs,
        "n_tokens": n_tokens,
        "index_bytes": index_bytes,
    }


def _write_shards(
    folder: str, definition: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    encoded_batches = _encode(definition, end_id, shard_tokens, batches)
    for number, first_batch in zip(count(), encoded_batches):
        name = f"shard-{partition_id:06}-{number:04}-{uuid.uuid4().hex[:8]}"
        stats = _write_shard(
            f"{folder}/{name}", shard_tokens, chain([first_batch], encoded_batches)
        )
        yield pa.RecordBatch.from_pylist(
            [{"name": name, "part": partition_id, "number": number, **stats}],
            _MANIFEST_SCHEMA,
        )


def _read_shard(
    path_prefix: str, shard_start: int, id_range: tuple[int, int], packed: bool
) -> Batches:
    file_system, path = resolve_arrow_filesystem(path_prefix)
    with file_system.open_input_stream(f"{path}.index") as stream:
        index = ShardIndex.from_bytes(stream.read())
    rank_range = index.ranks_between(*id_range)
    id_bytes = index.id_bytes
    with file_system.open_input_file(f"{path}.ids") as stream:
        if stream.size() != index.boundaries[len(index.id_gaps)] * id_bytes:
            raise DamagedShardError(
                f"{path_prefix}.ids does not have the size that its index states"
            )
        for first_rank in rank_range[::_DOC_BATCH_SIZE]:
            ranks = np.arange(
                first_rank, min(first_rank + _DOC_BATCH_SIZE, rank_range.stop) + 1
            )
            boundaries = index.boundaries.take(ranks).astype(np.int64)
            for low, high in slice_bounds(np.diff(boundaries) * 4):
                offsets = boundaries[low : high + 1] - boundaries[low]
                byte_range = (boundaries[[low, high]] * id_bytes).tolist()
                content = _read_verified_range(
                    stream, f"{path_prefix}.ids", index.page_checksums, *byte_range
                )
                ids = np.frombuffer(content, f"<u{id_bytes}").astype("<i4")
                if packed:
                    token_ids = to_binary_array(ids.view(np.uint8), offsets * 4).cast(
                        pa.binary()
                    )
                else:
                    token_ids = pa.ListArray.from_arrays(offsets, ids)
                columns = [
                    index.doc_ids(ranks[low:high]),
                    shard_start + boundaries[low:high],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )


def _read_shards(
    folder: str, id_range: tuple[int, int], packed: bool, shards: Batches
) -> Batches:
    for batch in shards:
        for shard in batch.to_pylist():
            yield from _read_shard(
                f"{folder}/{shard['name']}", shard["start"], id_range, packed
            )


class TokenStore:
    """A committed token store. ``manifest`` has one row per shard."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folders.qualify_path(spark, str(folder))
        self.manifest = spark.read.parquet(f"{self._folder}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        end_id: int,
        tokenizer_file: str | None = None,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Tokenize each ``text``, append ``end_id``, and write the tokens to a new directory in ``doc_id`` order.

        Null or empty text is stored as just ``end_id``. Documents are never truncated or split across shards, so a
        shard may exceed ``shard_tokens``. Rows with a null id are dropped. Rows with duplicate ids are all stored,
        ordered by a hash of their text. Other columns are ignored, and empty input produces a store with no shards.
        By default, the tokenizer is loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
        """
        spark = docs.sparkSession
        definition = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        if (
            not 0
            <= end_id
            <= min(
                np.iinfo(encoder_for(definition).id_type).max, np.iinfo(np.int32).max
            )
        ):
            raise ValueError(
                f"The end id {end_id} does not fit the width of this tokenizer's ids"
            )
        file_system, output_path = folders.resolve_hadoop_path(spark, str(folder))
        if file_system.exists(output_path):
            raise FileExistsError(f"{folder} already exists")
        file_system.mkdirs(output_path)

        docs = docs.select(col("doc_id").cast("long"), "text").where(
            "doc_id IS NOT NULL"
        )
        n_partitions = max(
            docs.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        )
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_docs = docs.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        prepare_workers(spark)
        definition_bc = spark.sparkContext.broadcast(definition)
        write_partition = partial(
            _write_shards,
            folders.qualify_path(spark, str(folder)),
            definition_bc,
            end_id,
            shard_tokens,
        )
        with ScratchDir(spark) as scratch:
            shards = scratch.table(
                sorted_docs.mapInArrow(
                    write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
                )
            )
            with_offsets = running_totals(
                shards, [], ["part", "number"], {"end": col("n_tokens")}
            )
            start = (col("end") - col("n_tokens")).alias("start")
            with_offsets.select("name", *_SHARD_STATS_FIELDS[2:], start).write.parquet(
                f"{folder}/manifest"
            )
        return cls(spark, folder)

    def documents(
        self, min_id: int = _LEAST_ID, max_id: int = _GREATEST_ID, packed: bool = False
    ) -> DataFrame:
        """Read the documents in an inclusive id range (all by default), fetching only the pages that contain them.

        Returns ``doc_id``, ``start`` (the document's token offset in the store), ``n_tokens`` and ``token_ids``: an
        array or, if ``packed``, binary little-endian 32-bit integers. Raises :class:`DamagedShardError` if a shard's
        index is corrupt, its token file is truncated, or a fetched page fails its checksum.
        """
        shards = self.manifest.where(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
        n_tasks = min(max(shards.count(), 1), _MOST_TASKS)
        schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        prepare_workers(shards.sparkSession)
        read_partition = partial(_read_shards, self._folder, (min_id, max_id), packed)
        return (
            shards.select("name", "start")
            .repartitionByRange(n_tasks, "start")
            .mapInArrow(read_partition, schema)
        )
