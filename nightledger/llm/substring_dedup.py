"""Substring deduplication: remove passages that occur in an earlier document, using De Bruijn graph compaction.

Each k-word n-gram is an edge from its first k - 1 words to its last k - 1, and each document is a walk. An edge is
identified by its source coordinate (the document and position of its first occurrence), so the edges of a
non-branching path have consecutive positions and need no list ranking. The algorithm is:

1. Keep the edges that are repeated in a later document.
2. Join each repeat to the next one in its walk. A node where any walk has no match is a branch.
3. Compact the edges between two branches into one path, which every walk that enters it follows to the end.
4. Read each path's words at its source coordinate, and remove it from a document only if the words there match.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lead, lit, struct
from pyspark.sql.types import StructType

from nightledger.llm.arrays import (
    to_binary_array,
    expand_ranges,
    flatten_to_bytes,
    lengths_to_offsets,
)
from nightledger.llm.repeats import NGramBatch, find_repeated_ngrams
from nightledger.llm.rows import deduplicate_by_id
from nightledger.llm.words import TokenizedBatch, rolling_hashes
from nightledger.llm.workspace import ScratchDir, map_slices
from nightledger.scaling import broadcast_if_small, materialize, disable_broadcast

WINDOW_WORDS = 13

_DEDUP_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<first_word long, n_words long>>"


def _build_ngram_edges(window_words: int, texts: pa.Array) -> NGramBatch:
    words = TokenizedBatch.of(texts)
    hashes = words.hashes()
    n_edges = np.maximum(words.counts - window_words + 1, 0)
    starts = expand_ranges(words.first[:-1], n_edges)
    rows = np.repeat(np.arange(len(texts)), n_edges)
    prefix_sums = np.cumsum(np.insert(hashes, 0, 0))
    routing_keys = prefix_sums[starts + window_words] - prefix_sums[starts]
    return NGramBatch(
        rows,
        starts - words.first[rows],
        rolling_hashes(hashes, window_words)[starts],
        routing_keys,
    )


def compact_paths(repeats: DataFrame, window_words: int) -> DataFrame:
    """Compact repeated edges into maximal paths that no walk enters or leaves midway.

    ``repeats`` has one row per occurrence of an edge first seen in an earlier document. The result has ``source_id``,
    ``source_position`` and ``n_words``. The join key includes the repeating document and position, so frequent edges
    do not cause skew. The number of branches per source document is bounded by its word count.
    """
    join_keys = ["doc_id", "position", "source_id", "source_position"]
    outgoing = repeats.withColumn("leaves", lit(1))
    incoming = repeats.withColumns(
        {
            "position": col("position") + 1,
            "source_position": col("source_position") + 1,
            "arrives": lit(-1),
        }
    )
    unmatched = outgoing.join(incoming, join_keys, "full").filter(
        "leaves IS NULL OR arrives IS NULL"
    )
    branches = unmatched.groupBy("source_id", "source_position").agg(
        F.sum(coalesce("leaves", "arrives")).alias("walks_gained")
    )
    source_window = Window.partitionBy("source_id").orderBy("source_position")
    n_edges = lead("source_position").over(source_window) - col("source_position")
    segments = branches.withColumns(
        {
            "n_words": n_edges + (window_words - 1),
            "n_walks": F.sum("walks_gained").over(source_window),
        }
    )
    return segments.filter("n_walks > 0").select(
        "source_id", "source_position", "n_words"
    )


def _locate_spans(
    words: TokenizedBatch, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row and its start and exclusive end, as word indices into the whole batch."""
    rows = pc.list_parent_indices(spans).to_numpy()
    flat_spans = spans.flatten()
    starts = words.first[rows] + flat_spans.field("position").to_numpy()
    return rows, starts, starts + flat_spans.field("n_words").to_numpy()


def _compute_span_digests(
    words: TokenizedBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash the whitespace-normalized text of each span, independently of the hashes that identify edges."""
    data = words.data.tobytes()
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    digests = [
        xxhash.xxh3_64_intdigest(b" ".join(data[start:end].split()))
        for start, end in byte_ranges
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _digest_source_spans(sources: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedBatch.of(sources["text"])
    paths = sources["spans"].flatten()
    rows, starts, ends = _locate_spans(words, sources["spans"])
    return pa.record_batch(
        {
            "source_id": sources["doc_id"].take(rows),
            "source_position": paths.field("position"),
            "n_words": paths.field("n_words"),
            "digest": _compute_span_digests(words, starts, ends),
        }
    )


def _with_digests(paths: DataFrame, docs: DataFrame) -> DataFrame:
    span = struct(col("source_position").alias("position"), "n_words")
    spans_by_source = paths.groupBy(col("source_id").alias("doc_id")).agg(
        collect_list(span).alias("spans")
    )
    sources = docs.join(disable_broadcast(spans_by_source), "doc_id")
    return map_slices(
        sources,
        _digest_source_spans,
        "source_id long, source_position int, n_words int, digest long",
    )


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row."""
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(rows), bool)
    is_group_start[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    return (
        rows[is_group_start],
        starts[is_group_start],
        max_ends[np.roll(is_group_start, -1)],
    )


def _remove_spans(
    texts: pa.Array,
    words: TokenizedBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove disjoint spans along with their trailing whitespace, or leading whitespace at the end of a text."""
    data, offsets = flatten_to_bytes(texts)
    is_prefix = starts == words.first[rows]
    is_suffix = ends == words.first[rows + 1]
    whitespace_starts = np.where(is_prefix, offsets[rows], words.ends[starts - 1])
    byte_starts = np.where(is_suffix, whitespace_starts, words.starts[starts])
    byte_ends = np.where(
        is_suffix, offsets[rows + 1], words.starts.take(ends, mode="clip")
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_removed = np.bincount(rows, byte_ends - byte_starts, len(texts)).astype(np.int64)
    result = (
        to_binary_array(data[keep_mask], offsets - lengths_to_offsets(n_removed))
        .cast(pa.binary())
        .view(pa.string())
    )
    return pc.if_else(texts.is_valid(), result, None)


def _verify_and_remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedBatch.of(docs["text"])
    rows, starts, ends = _locate_spans(words, docs["spans"])
    is_match = (
        _compute_span_digests(words, starts, ends)
        == docs["spans"].flatten().field("digest").to_numpy()
    )
    rows, starts, ends = _merge_spans(rows[is_match], starts[is_match], ends[is_match])
    removed = pa.StructArray.from_arrays(
        [starts - words.first[rows], ends - starts], ["first_word", "n_words"]
    )
    return pa.record_batch(
        {
            "text": _remove_spans(docs["text"], words, rows, starts, ends),
            "n_words": words.counts,
            "n_removed": np.bincount(rows, ends - starts, len(docs)).astype(np.int64),
            "removed": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows, minlength=len(docs))), removed
            ),
            "others": docs["others"],
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every run of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Returns the documents with their remaining ``text``, the original ``n_words``, ``n_removed`` and the ``removed``
    spans (zero-based ``first_word``, ``n_words``). Words must match exactly, but the whitespace between them is
    ignored, and matching is always against the original input. The remaining text keeps its whitespace, so a
    document without duplicates is unchanged.

    Null text stays null and has zero words. Texts shorter than the window are unchanged, and repetition within a
    single document is ignored. Long texts are not truncated. Rows with a null id are dropped, and duplicate ids keep
    the greatest text. Other columns pass through unless an output column has the same name. Empty input gives empty
    output.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    docs = deduplicate_by_id(docs, "doc_id", "text")
    texts = docs.select(col("doc_id").cast("long"), "text")
    with ScratchDir(docs.sparkSession) as scratch:
        repeats = find_repeated_ngrams(
            texts, partial(_build_ngram_edges, window_words), scratch
        ).filter("doc_id > source_id")
        paths = scratch.table(compact_paths(repeats, window_words))
        paths = scratch.table(_with_digests(paths, texts))
        # Both sides are plain tables, so AQE can split the skewed partition of a frequently repeated path.
        matches = repeats.join(
            broadcast_if_small(paths, paths.count()), ["source_id", "source_position"]
        )
        span = struct("position", "n_words", "digest")
        spans = materialize(
            matches.groupBy("doc_id").agg(collect_list(span).alias("spans"))
        )
    schema = StructType.fromDDL(_DEDUP_SCHEMA)
    docs = docs.select(
        "doc_id", "text", struct("*").dropFields(*schema.names).alias("others")
    )
    docs_with_spans = docs.join(disable_broadcast(spans), "doc_id", "left")
    deduplicated = map_slices(
        docs_with_spans,
        _verify_and_remove_spans,
        StructType([*schema, docs.schema["others"]]),
    )
    return deduplicated.select("others.*", *schema.names)
