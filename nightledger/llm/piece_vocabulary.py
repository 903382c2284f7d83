"""Lookup tables for a SentencePiece BPE vocabulary, and a check for which pieces can be adjacent."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece

SPACE_MARK = "▁"
# This byte never occurs in UTF-8, so it can delimit words and sorts after any continuation of a piece.
SEPARATOR_BYTE = b"\xff"

_NO_MERGE_RANK = np.iinfo(np.int32).max
_STAGE = np.dtype([("next_rank", "<i4"), ("first_part", "<i4"), ("last_part", "<i4")])


class UnsupportedModelError(ValueError):
    """Raised when a model is not a BPE model with byte fallback over unnormalised text."""


def _get_surface_bytes(
    model: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    if model.is_byte(piece_id):
        return bytes.fromhex(model.id_to_piece(piece_id)[3:5])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()


def _compute_merge_history(
    piece: str, ids: dict[str, int], ranks: dict[str, int]
) -> list[tuple[int, int, int]]:
    """Apply BPE merges to a piece's characters and return (next merge rank, first id, last id) for each stage."""
    parts, stages = list(piece), []
    while True:
        merges = (
            (ranks.get(left + right, _NO_MERGE_RANK), index)
            for index, (left, right) in enumerate(pairwise(parts))
        )
        rank, index = min(merges, default=(_NO_MERGE_RANK, 0))
        stages.append((rank, ids[parts[0]], ids[parts[-1]]))
        if rank == _NO_MERGE_RANK:
            return stages
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE model. They take a few megabytes, and their size depends only on the model.

    Attributes:
        unknown_id: the id of the unknown (out-of-vocabulary) piece.
        surfaces, lengths: the bytes that each id decodes to, and their length.
        byte_pieces: the byte fallback id for each byte value.
        searched: the ids reachable through merges, sorted by their bytes.
        lowest, highest: for each id in ``searched``, the smallest and largest fixed-width strings with it as a prefix.
        inner_pairs: whether each byte bigram, indexed as a little-endian integer, occurs within any piece.
        histories: for each id and merge stage, the rank of the next merge and the ids of the first and last parts.
        merge_keys, merge_ranks: the sorted keys of the mergeable id pairs, and the rank of each merge.
    """

    unknown_id: int
    surfaces: pa.Array
    lengths: np.ndarray
    byte_pieces: np.ndarray
    searched: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    inner_pairs: np.ndarray
    histories: np.ndarray
    merge_keys: np.ndarray
    merge_ranks: np.ndarray

    @classmethod
    def of(cls, model: sentencepiece.SentencePieceProcessor) -> Self:
        """Build the lookup tables from a model's pieces and scores."""
        vocab_size = model.get_piece_size()
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        ids = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in range(vocab_size)
            if not any(check(piece_id) for check in special_checks)
        }
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        if model.unk_id() in byte_pieces or not set("".join(ids)) <= ids.keys():
            raise UnsupportedModelError(
                "The model needs byte fallback, and a piece for every character of its pieces"
            )

        rank_by_id = np.unique(
            [-model.get_score(piece_id) for piece_id in range(vocab_size)],
            return_inverse=True,
        )[1].tolist()
        ranks = {piece: rank_by_id[piece_id] for piece, piece_id in ids.items()}
        surfaces = [
            _get_surface_bytes(model, piece_id) for piece_id in range(vocab_size)
        ]
        histories = np.zeros((vocab_size, max(map(len, ids))), _STAGE)
        reachable_ids = []
        merges = []
        for piece, piece_id in ids.items():
            stages = _compute_merge_history(piece, ids, ranks)
            histories[piece_id, : len(stages)] = stages
            if stages[-1][1] == piece_id:
                reachable_ids.append(piece_id)
            splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            merges += [
                (ids[a] * vocab_size + ids[b], ranks[piece])
                for a, b in splits
                if a in ids and b in ids
            ]
        reachable_ids.sort(key=surfaces.__getitem__)
        lower_bounds = np.array([surfaces[piece_id] for piece_id in reachable_ids])
        upper_bounds = np.array(
            [
                surfaces[piece_id].ljust(lower_bounds.itemsize, SEPARATOR_BYTE)
                for piece_id in reachable_ids
            ]
        )
        lengths = np.array(list(map(len, surfaces)), np.int32)
        merge_keys, merge_ranks = np.array(sorted(merges)).T.copy()
        inner_pairs = np.zeros(1 << 16, bool)
        inner_pairs[
            [
                first | second << 8
                for piece_id in reachable_ids
                for first, second in pairwise(surfaces[piece_id])
            ]
        ] = True
        return cls(
            unknown_id=model.unk_id(),
            surfaces=pa.array(surfaces, pa.large_binary()),
            lengths=lengths,
            byte_pieces=byte_pieces,
            searched=np.int32(reachable_ids),
            lowest=lower_bounds,
            highest=upper_bounds,
            inner_pairs=inner_pairs,
            histories=histories,
            merge_keys=merge_keys,
            merge_ranks=merge_ranks,
        )

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the concatenated text of each pair of pieces encodes back to the same pair.

        Both merge histories are replayed in rank order. A pair is invalid if a merge across the boundary between
        the pieces ever takes priority. Ties go to the leftmost merge.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        stages = self.histories.ravel()
        left = left * self.histories.shape[1]
        right = right * self.histories.shape[1]
        while len(pending):
            left_stage = stages.take(left)
            right_stage = stages.take(right)
            boundary_key = (
                left_stage["last_part"].astype(np.int64) * len(self.lengths)
                + right_stage["first_part"]
            )
            index = self.merge_keys.searchsorted(boundary_key).clip(
                max=len(self.merge_keys) - 1
            )
            boundary_rank = np.where(
                self.merge_keys[index] == boundary_key,
                self.merge_ranks[index],
                _NO_MERGE_RANK,
            )
            merges_across = (boundary_rank < left_stage["next_rank"]) & (
                boundary_rank <= right_stage["next_rank"]
            )
            is_valid[pending[merges_across]] = False
            is_pending = ~merges_across & (
                np.minimum(left_stage["next_rank"], right_stage["next_rank"])
                < _NO_MERGE_RANK
            )
            left_is_next = left_stage["next_rank"] <= right_stage["next_rank"]
            left = (left + left_is_next)[is_pending]
            right = (right + ~left_is_next)[is_pending]
            pending = pending[is_pending]
        return is_valid
