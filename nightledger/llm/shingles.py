"""Shingle sets for batches of texts, and exact pairwise Jaccard similarity within a block."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nightledger.functions.arrays import run_start_mask
from nightledger.llm.arrays import (
    to_binary_array,
    expand_ranges,
    flatten_to_bytes,
    lengths_to_offsets,
)
from nightledger.llm.repeats import NGramBatch
from nightledger.llm.words import TokenizedBatch, rolling_hashes

_MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(shingle_words: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, plus the per-text offsets."""
    words = TokenizedBatch.of(pc.ascii_lower(texts))
    word_counts = words.counts
    # Pad short texts to the length of one shingle.
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    n_shingles = np.where(
        word_counts > 0, np.diff(padded_offsets) - shingle_words + 1, 0
    )
    shingles = rolling_hashes(padded, shingle_words)[
        expand_ranges(padded_offsets[:-1], n_shingles)
    ]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][word_counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def shingle_grams(shingle_words: int, texts: pa.Array) -> NGramBatch:
    """Return each text's distinct shingles as n-grams, using the index within the set as the position."""
    shingles, offsets = shingle_sets(shingle_words, texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return NGramBatch(
        rows, np.arange(len(shingles)) - offsets[rows], shingles, shingles
    )


def describe_sets(shingle_words: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Return the size and 128-bit digest of each document's shingle set."""
    shingles, offsets = shingle_sets(shingle_words, docs["text"])
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {"doc_id": docs["doc_id"], "n_shingles": np.diff(offsets), "digest": digests}
    )


def with_sets(shingle_words: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the ``text`` column with ``shingles``, the shingle set packed as binary."""
    shingles, offsets = shingle_sets(shingle_words, docs["text"])
    packed = to_binary_array(shingles.view(np.uint8), offsets * shingles.itemsize)
    return docs.drop_columns("text").append_column("shingles", packed.cast(pa.binary()))


def _intersection_and_union_sizes(
    packed_sets: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise intersection and union sizes by multiplying incidence matrices."""
    data, offsets = flatten_to_bytes(packed_sets)
    shingles = data.view(np.uint64)
    n_sets = len(packed_sets)
    sizes = np.diff(offsets) // shingles.itemsize
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(n_sets), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    n_columns = int(is_first[is_shared].sum())
    chunk_size = _MAX_MATRIX_CELLS // n_sets
    intersection = np.zeros((n_sets, n_sets), np.int64)
    for chunk_start in range(0, n_columns, chunk_size):
        start, end = np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
        incidence = np.zeros(
            (n_sets, min(chunk_size, n_columns - chunk_start)), np.float32
        )
        incidence[rows[start:end], columns[start:end] - chunk_start] = 1
        intersection += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersection, sizes)
    return intersection, sizes[:, None] + sizes - intersection


def _compare(block: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard similarities and a mask of pairs that meet the threshold, using integer comparison."""
    intersection, union = _intersection_and_union_sizes(
        block["shingles"].combine_chunks()
    )
    min_ratio = Fraction(threshold).limit_denominator()
    return (
        intersection / union,
        intersection * min_ratio.denominator >= union * min_ratio.numerator,
    )


def _spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's parent and root in a breadth-first spanning forest. A root is its own parent."""
    parents = np.arange(len(adjacency))
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            reached = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            parents[reached] = np.take(
                frontier, adjacency[np.ix_(frontier, reached)].argmax(axis=0)
            )
            roots[reached] = root
            frontier = reached
    return parents, roots


def spanning_links(block: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest of a block's links, plus the members that are disconnected from the main anchor.

    Two rows whose ``role`` is ``target`` are never linked directly. If the block has anchors, members with no path
    to the main anchor are flagged ``is_loose``. The main anchor is the one with the most links to other anchors, and
    is the same document in every block of the region.
    """
    block = block.sort_by("doc_id")
    doc_ids = block["doc_id"].to_numpy()
    roles = block["role"].to_numpy()
    similarities, adjacency = _compare(block, threshold)
    adjacency &= ~np.outer(roles == "target", roles == "target")
    np.fill_diagonal(adjacency, False)
    parents, roots = _spanning_forest(adjacency)
    is_disconnected = np.zeros(len(block), bool)
    if len(anchors := np.flatnonzero(roles == "anchor")):
        main_anchor = anchors[adjacency[np.ix_(anchors, anchors)].sum(axis=1).argmax()]
        is_disconnected = (roles == "member") & (roots != roots[main_anchor])
    rows = np.arange(len(block))
    is_root = doc_ids[parents] == doc_ids
    columns = {
        "region": block["region"],
        "doc_id": doc_ids,
        "other_id": pa.array(doc_ids[parents], mask=is_root),
        "similarity": similarities[rows, parents],
        "is_loose": is_disconnected,
    }
    return pa.table(columns).filter(is_disconnected | ~is_root)


def all_links(block: pa.Table, threshold: float) -> pa.Table:
    """Return every link from a row whose ``role`` is ``probe`` to a ``target`` with a smaller id."""
    doc_ids = block["doc_id"].to_numpy()
    roles = block["role"].to_numpy()
    similarities, adjacency = _compare(block, threshold)
    rows, targets = np.nonzero(
        adjacency
        & np.outer(roles == "probe", roles == "target")
        & (doc_ids[:, None] > doc_ids)
    )
    columns = {
        "doc_id": doc_ids[rows],
        "other_id": doc_ids[targets],
        "similarity": similarities[rows, targets],
    }
    return pa.table(
        {
            "region": block["region"].take(rows),
            **columns,
            "is_loose": np.zeros(len(rows), bool),
        }
    )
