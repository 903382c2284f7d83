"""Segment a batch of text into vocabulary pieces using a suffix array and a lattice."""

from functools import lru_cache
from itertools import pairwise

import numpy as np

from nightledger.functions.arrays import run_start_mask
from nightledger.llm.arrays import expand_ranges, overlapping_view
from nightledger.llm.piece_vocabulary import Vocabulary

# Edge relaxation is vectorised across lattice segments up to this length; the few longer ones finish edge by edge.
_LOCKSTEP_BYTES = 1024
_PAIR_CACHE_SIZE = 1_048_573


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of ``data``, sorted by the first ``depth`` bytes of each suffix.

    The first pass sorts by eight bytes. Each later pass compares four more and only re-sorts the remaining ties.
    """
    keys = overlapping_view(data, ">u8").astype(np.uint64)
    uint32_windows = overlapping_view(data, ">u4", margin=depth + 8)
    suffixes = np.arange(len(data), dtype=np.int32)
    tied = np.arange(len(data))
    for n_sorted in range(8, max(depth, 8) + 4, 4):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied][order]
        is_run_start = run_start_mask(keys[order])
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[is_tied]
        keys = (
            np.cumsum(is_run_start[is_tied], dtype=np.uint64) << 32
            | uint32_windows[suffixes[tied] + n_sorted]
        )
    return suffixes


def _bisect(
    prefixes: np.ndarray, suffixes: np.ndarray, bounds: np.ndarray, is_before: np.ufunc
) -> np.ndarray:
    """Count the suffixes that sort before each bound, using a vectorised binary search."""
    counts = np.zeros(len(bounds), np.int64)
    for bit in reversed(range(len(suffixes).bit_length())):
        candidates = np.minimum(counts + (1 << bit), len(suffixes))
        counts = np.where(
            is_before(prefixes[suffixes[candidates - 1]], bounds), candidates, counts
        )
    return counts


class Segmenter:
    """Computes the BPE segmentation of a text without applying merges.

    Every occurrence of a piece is an edge in the lattice. A sequence of pieces is the BPE encoding of its text if
    and only if every adjacent pair is the encoding of that pair's text. Of the edges ending at a position, only one
    can therefore follow the piece chosen at its start, and relaxing the edges in position order finds it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1, np.int64)

    def segment(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids for ``data`` and the end offset of each piece."""
        starts, piece_ids = self.edges(data)
        ends = starts + self._vocabulary.lengths[piece_ids]
        max_ends = np.arange(1, len(data) + 1, dtype=np.int32)
        np.maximum.at(max_ends, starts, ends)
        is_boundary = np.append(
            True, np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
        )
        last_piece = np.append(np.int32(0), self._vocabulary.byte_pieces[data])
        self._relax(last_piece, is_boundary, starts, ends, piece_ids)

        is_end = is_boundary.copy()
        positions = np.flatnonzero(is_boundary)[1:]
        while len(positions):
            positions = positions - self._vocabulary.lengths[last_piece[positions]]
            positions = positions[~is_boundary[positions]]
            is_end[positions] = True
        piece_ends = np.flatnonzero(is_end)[1:]
        return last_piece[piece_ends], piece_ends

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece occurrence, found by suffix array range search."""
        vocabulary = self._vocabulary
        suffixes = suffix_array(data, vocabulary.lowest.itemsize)
        prefixes = overlapping_view(data, vocabulary.lowest.dtype.str)
        range_starts = _bisect(prefixes, suffixes, vocabulary.lowest, np.less)
        counts = (
            _bisect(prefixes, suffixes, vocabulary.highest, np.less_equal)
            - range_starts
        )
        return suffixes[expand_ranges(range_starts, counts)], np.repeat(
            vocabulary.searched, counts
        )

    def _relax(
        self,
        last_piece: np.ndarray,
        is_boundary: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        piece_ids: np.ndarray,
    ) -> None:
        """Update ``last_piece`` in place with the piece that ends at each position.

        No edge crosses a segment boundary, so edges are ordered by their end offset from the preceding boundary.
        """
        boundaries = np.flatnonzero(is_boundary)
        depths = np.append(
            0,
            expand_ranges(np.ones(len(boundaries) - 1, np.int64), np.diff(boundaries)),
        )
        depths = depths.astype(np.min_scalar_type(depths.max()))[ends]
        order = np.argsort(depths, kind="stable")
        batch_offsets = np.cumsum(
            np.bincount(depths, minlength=1)[: _LOCKSTEP_BYTES + 1]
        )
        for edge_batch in (order[start:end] for start, end in pairwise(batch_offsets)):
            is_valid = is_boundary[starts[edge_batch]]
            inner_edges = edge_batch[~is_valid]
            is_valid[~is_valid] = self._can_follow(
                last_piece[starts[inner_edges]], piece_ids[inner_edges]
            )
            last_piece[ends[edge_batch[is_valid]]] = piece_ids[edge_batch[is_valid]]

        can_follow = lru_cache(None)(
            lambda left, right: self._can_follow(np.array([left]), np.array([right]))[0]
        )
        for edge in order[batch_offsets[-1] :]:
            if can_follow(last_piece.item(starts.item(edge)), piece_ids.item(edge)):
                last_piece[ends[edge]] = piece_ids[edge]

    def _can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Call :meth:`Vocabulary.can_follow` through a fixed-size, direct-mapped cache of recent pairs."""
        vocab_size = len(self._vocabulary.lengths)
        pair_keys = left.astype(np.int64) * vocab_size + right
        entries = self._verdicts[pair_keys % _PAIR_CACHE_SIZE]
        is_miss = entries >> 1 != pair_keys
        missed_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
        new_entries = missed_keys << 1 | self._vocabulary.can_follow(
            *np.divmod(missed_keys, vocab_size)
        )
        self._verdicts[missed_keys % _PAIR_CACHE_SIZE] = new_entries
        entries[is_miss] = new_entries[inverse]
        return (entries & 1).astype(bool)
