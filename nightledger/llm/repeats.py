"""Find the repeated word n-grams in a corpus and the first occurrence of each.

A corpus has as many n-grams as words, so one Spark row per n-gram would be several times the size of the text.
N-grams are instead shuffled in compressed blocks, at about ten bytes per n-gram, and only repeats become rows.

N-grams are hash-partitioned into buckets, whose number grows with the corpus. To keep blocks large, each sender
writes to at most ``FAN_OUT`` destinations (the ``stop`` column), so above roughly 70 GB of text an intermediate
shuffle stage is added. Each sender deduplicates its n-grams before forwarding them, so a passage shared by all
documents does not cause skew.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger.functions.arrays import mix64, run_start_mask
from nightledger.llm.workspace import ScratchDir, map_slices
from nightledger.scaling import disable_broadcast

FAN_OUT = 8192

# Target amount of input text per bucket, which yields roughly a million n-grams.
_BUCKET_TEXT_BYTES = 8 << 20
_MOST_TASKS = 1 << 17

_ENTRY_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("position", "<i4"), ("bucket", "<i4")]
)
_REPEAT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("source_id", "<i8"),
        ("source_position", "<i4"),
    ]
)
_BLOCK_SCHEMA = pa.schema(
    {"stop": pa.int64(), "are_repeats": pa.bool_(), "block": pa.binary()}
)


class NGramBatch(NamedTuple):
    """The n-grams of a batch of texts. Equal n-grams have equal ``keys`` and equal ``routes``.

    The route is the partitioning hash that selects the bucket. Bucket size does not grow with the corpus, so a route
    that is independent of the key keeps the collision probability per n-gram at about 1 in 10**13 at any scale.
    """

    rows: np.ndarray
    positions: np.ndarray
    keys: np.ndarray
    routes: np.ndarray


def _compress_records(records: np.ndarray) -> bytes:
    byte_planes = records.view(np.uint8).reshape(len(records), records.itemsize).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_records(block: bytes, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return byte_planes.T.copy().view(dtype).ravel()


def _deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each key's first occurrence, and repeat records linking each duplicate to that occurrence.

    ``entries`` must be in corpus order.
    """
    key_order = np.argsort(entries["key"])
    group_starts = np.flatnonzero(run_start_mask(entries["key"][key_order]))
    first_index = np.empty(len(entries), np.int64)
    first_index[key_order] = np.repeat(
        np.minimum.reduceat(key_order, group_starts),
        np.diff(group_starts, append=len(entries)),
    )
    is_first = first_index == np.arange(len(entries))
    duplicates = entries.compress(~is_first)
    sources = entries.take(first_index[~is_first])
    columns = [
        duplicates["doc_id"],
        duplicates["position"],
        sources["doc_id"],
        sources["position"],
    ]
    return is_first, np.asarray(np.rec.fromarrays(columns, _REPEAT_DTYPE))


def _route_entries(entries: np.ndarray, span: int, sender_id: int) -> pa.RecordBatch:
    """Route each n-gram's first occurrence towards its bucket, and emit the duplicates as repeat records.

    Buckets are grouped into ranges of size ``span``. Each range has ``span`` destinations, and a given sender always
    uses the same one.
    """
    is_first, repeats = _deduplicate_entries(entries)
    range_ids = entries["bucket"][is_first] // span
    order = np.argsort((range_ids % FAN_OUT).astype(np.uint16), kind="stable")
    entries, range_ids = entries.take(np.flatnonzero(is_first)[order]), range_ids[order]
    bounds = pairwise([*np.flatnonzero(run_start_mask(range_ids)), len(range_ids)])
    blocks = [
        (
            int(range_ids[start]) * span + sender_id % span,
            False,
            _compress_records(entries[start:end]),
        )
        for start, end in bounds
    ]
    return _blocks_to_batch([*blocks, (sender_id, True, _compress_records(repeats))])


def _blocks_to_batch(blocks: list[tuple[int, bool, bytes]]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*blocks))), schema=_BLOCK_SCHEMA)


def _repeats_to_batch(repeats: np.ndarray, provisional: bool) -> pa.RecordBatch:
    columns = {
        name: np.ascontiguousarray(repeats[name]) for name in _REPEAT_DTYPE.names
    }
    return pa.record_batch(
        {**columns, "provisional": np.full(len(repeats), provisional)}
    )


def _group_shuffled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, Iterator[bytes]]]:
    """Group a partition's sorted blocks by ``stop`` and ``are_repeats``."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    return (
        (*group_key, map(itemgetter(2), blocks))
        for group_key, blocks in groupby(rows, itemgetter(0, 1))
    )


def _merge_in_corpus_order(blocks: Iterator[bytes]) -> np.ndarray:
    entries = np.concatenate(
        [_decompress_records(block, _ENTRY_DTYPE) for block in blocks]
    )
    return entries.take(np.argsort(entries["doc_id"], kind="stable"))


def _map_ngrams(
    grams_of: Callable[[pa.Array], NGramBatch],
    n_buckets: int,
    span: int,
    docs: pa.RecordBatch,
) -> pa.RecordBatch:
    ngrams = grams_of(docs["text"])
    doc_ids = docs["doc_id"].to_numpy()
    columns = [
        ngrams.keys,
        doc_ids[ngrams.rows],
        ngrams.positions,
        (ngrams.routes >> 16) % n_buckets,
    ]
    sender_id = mix64(doc_ids[:1].view(np.uint64)).item() % n_buckets
    return _route_entries(
        np.asarray(np.rec.fromarrays(columns, _ENTRY_DTYPE)), span, sender_id
    )


def _combine_ngrams(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for destination, are_repeats, blocks in _group_shuffled_blocks(batches):
        if are_repeats:
            yield from (
                _blocks_to_batch([(destination, True, block)]) for block in blocks
            )
        else:
            yield _route_entries(_merge_in_corpus_order(blocks), span, destination)


def _reduce_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit the repeats as rows. A source is provisional if an earlier stage chose it from a subset of occurrences."""
    for _, are_repeats, blocks in _group_shuffled_blocks(batches):
        if are_repeats:
            yield from (
                _repeats_to_batch(
                    _decompress_records(block, _REPEAT_DTYPE), provisional=True
                )
                for block in blocks
            )
        else:
            yield _repeats_to_batch(
                _deduplicate_entries(_merge_in_corpus_order(blocks))[1],
                provisional=False,
            )


def _shuffle_blocks(blocks: DataFrame, n_buckets: int) -> DataFrame:
    n_partitions = min(n_buckets, _MOST_TASKS)
    partition_id = (col("stop") % n_partitions).cast("int")
    return blocks.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "stop", "are_repeats"
    )


def _resolve_provisional_sources(
    provisional_df: DataFrame, repeats_df: DataFrame
) -> DataFrame:
    """Replace each provisional source that is itself a repeat with that repeat's source."""
    lookup_df = repeats_df.toDF(
        "source_id", "source_position", "next_id", "next_position", "provisional"
    )
    joined_df = provisional_df.drop("provisional").join(
        disable_broadcast(lookup_df), ["source_id", "source_position"], "left"
    )
    return joined_df.select(
        "doc_id",
        "position",
        coalesce("next_id", "source_id").alias("source_id"),
        coalesce("next_position", "source_position").alias("source_position"),
        coalesce("provisional", lit(False)).alias("provisional"),
    )


def find_repeated_ngrams(
    docs: DataFrame, grams_of: Callable[[pa.Array], NGramBatch], scratch: ScratchDir
) -> DataFrame:
    """Return one row for every occurrence of an n-gram after its first.

    The output columns are ``doc_id``, ``position``, ``source_id`` and ``source_position``. The source is the first
    occurrence, ordered by document id and then position. ``docs`` must have a unique ``doc_id`` and a ``text`` column.
    """
    n_buckets = (
        1
        + (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BUCKET_TEXT_BYTES
    )
    span = 1
    while span * FAN_OUT < n_buckets:
        span *= FAN_OUT
    # Sort the input so that a retried task sees identical batches.
    sorted_df = docs.select(col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id"
    )
    blocks = map_slices(
        sorted_df,
        partial(_map_ngrams, grams_of, n_buckets, span),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    while span := span // FAN_OUT:
        blocks = _shuffle_blocks(blocks, n_buckets).mapInArrow(
            partial(_combine_ngrams, span), blocks.schema
        )
    schema = "doc_id long, position int, source_id long, source_position int, provisional boolean"
    repeats_df = scratch.table(
        _shuffle_blocks(blocks, n_buckets).mapInArrow(_reduce_ngrams, schema)
    )
    resolved_df = repeats_df.where("NOT provisional")
    provisional_df = repeats_df.where("provisional")
    while not provisional_df.isEmpty():
        updated_df = scratch.table(
            _resolve_provisional_sources(
                provisional_df, resolved_df.union(provisional_df)
            )
        )
        resolved_df = resolved_df.union(updated_df.where("NOT provisional"))
        provisional_df = updated_df.where("provisional")
    return resolved_df.drop("provisional")
