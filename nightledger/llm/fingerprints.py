"""Document fingerprints based on content-defined chunking (Xia et al., FastCDC, 2016).

A rolling gear hash of the last few bytes determines chunk boundaries, so an insertion only shifts nearby boundaries.
Normalized chunking uses a stricter cut condition below the target size and a looser one above it, which reduces size
variance. A fingerprint is the set of a text's chunk digests, each weighted by the number of bytes it covers.
"""

from base64 import b64decode, b64encode
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession

from nightledger.functions.arrays import mix64, run_start_mask
from nightledger.llm.arrays import flatten_to_bytes
from nightledger.llm.workspace import make_text_udf

_GEAR_BITS = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_CHUNK_DTYPE = np.dtype([("digest", "<u8"), ("weight", "<u4")])


def gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, resetting at the start of each text.

    A byte is shifted out of the hash after 16 steps, so four vectorized doubling passes replace the rolling loop.
    """
    hashes = GEAR_TABLE.take(data)
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    has_preceding_bytes = offsets[:-1] > 0
    starts = offsets[:-1][has_preceding_bytes]
    ends = offsets[1:][has_preceding_bytes]
    carryover = hashes[starts - 1]
    for step in range(_GEAR_BITS - 1):
        in_bounds = starts + step < ends
        hashes[starts[in_bounds] + step] -= carryover[in_bounds] << (step + 1)
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits texts into content-defined chunks and computes their fingerprints.

    A null text is treated as empty, and its fingerprint is the empty string. Texts are never truncated; a fingerprint
    is about a third the length of its text. Identical texts have identical fingerprints. Rows are processed
    independently, so duplicate rows are preserved and other columns have no effect. Empty input produces empty output.

    Attributes:
        least_bytes: the minimum chunk size; only the last chunk of a text can be shorter.
        normal_bytes: the target chunk size.
        most_bytes: the maximum chunk size, at which a cut is forced if no boundary is found.
    """

    least_bytes: int = 12
    normal_bytes: int = 32
    most_bytes: int = 256

    def __post_init__(self):
        if (
            not 1 <= self.least_bytes <= self.normal_bytes <= self.most_bytes
            or not 4 <= self.normal_bytes <= 1 << 14
        ):
            raise ValueError(
                "Chunk sizes must be in order, with a normal size from 4 to 16,384 bytes"
            )

    def fingerprint(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the Base64-encoded fingerprint of a text column."""
        return make_text_udf(spark, self.fingerprint_texts, "string")(text)

    def with_fingerprints(self, docs_df: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column computed from ``text``, replacing any existing column of that name."""
        return docs_df.withColumn(
            "fingerprint", self.fingerprint(docs_df.sparkSession, "text")
        )

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of all chunks in a batch. Vectorized across texts, advancing one chunk per iteration."""
        hashes = gear_hashes(data, offsets)
        base_threshold = (1 << _GEAR_BITS) // self.normal_bytes
        loose_cuts = np.flatnonzero(hashes < base_threshold * 2)
        strict_cuts = loose_cuts[hashes[loose_cuts] < base_threshold // 2]
        loose_cuts, strict_cuts = (
            np.append(cuts + 1, len(data) + self.most_bytes)
            for cuts in (loose_cuts, strict_cuts)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        starts, ends = offsets[:-1], offsets[1:]
        while len(starts):
            is_boundary[starts] = True
            target_end = starts + self.normal_bytes
            strict_end = strict_cuts[
                strict_cuts.searchsorted(starts + self.least_bytes)
            ]
            loose_end = np.minimum(
                loose_cuts[loose_cuts.searchsorted(target_end)],
                starts + self.most_bytes,
            )
            starts = np.where(strict_end < target_end, strict_end, loose_end)
            has_more = starts < ends
            starts, ends = starts[has_more], ends[has_more]
        return np.flatnonzero(is_boundary)

    def fingerprint_texts(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprints for a batch of texts."""
        data, offsets = flatten_to_bytes(texts)
        chunk_offsets = self.boundaries(data, offsets)
        content = data.tobytes()
        digests = [
            xxhash.xxh3_64_intdigest(content[start:end])
            for start, end in pairwise(chunk_offsets.tolist())
        ]
        digests = np.array(digests, np.uint64)
        row_ids = np.arange(len(texts), dtype=np.min_scalar_type(len(texts))).repeat(
            np.diff(chunk_offsets.searchsorted(offsets))
        )
        order = np.argsort(digests)
        order = order[np.argsort(row_ids[order], kind="stable")]
        run_starts = np.flatnonzero(
            run_start_mask(digests[order]) | run_start_mask(row_ids)
        )
        weights = np.add.reduceat(np.diff(chunk_offsets)[order], run_starts)
        packed = np.rec.fromarrays(
            [digests[order[run_starts]], weights], _CHUNK_DTYPE
        ).tobytes()
        packed_offsets = (
            row_ids[run_starts].searchsorted(np.arange(len(texts) + 1))
            * _CHUNK_DTYPE.itemsize
        )
        return pa.array(
            [
                b64encode(packed[start:end])
                for start, end in pairwise(packed_offsets.tolist())
            ],
            pa.string(),
        )


def contained_share(fingerprint: str | None, other: str | None) -> float:
    """Return the fraction of the first text's bytes in chunks that also occur in the other text.

    An empty text is contained only in another empty text. A null is treated as the empty fingerprint.
    """
    if not fingerprint or not other:
        return float(not fingerprint and not other)
    chunks, other_chunks = (
        np.frombuffer(b64decode(encoded), _CHUNK_DTYPE)
        for encoded in (fingerprint, other)
    )
    candidates = other_chunks.take(
        other_chunks["digest"].searchsorted(chunks["digest"]), mode="clip"
    )
    shared_weights = np.minimum(chunks["weight"], candidates["weight"])[
        candidates["digest"] == chunks["digest"]
    ]
    return float(shared_weights.sum() / chunks["weight"].sum())


def containment(
    spark: SparkSession, fingerprint: Column | str, other: Column | str
) -> Column:
    """Apply :func:`contained_share` to two fingerprint columns, returning a score from 0 to 1."""

    def compute_containment(
        fingerprints: pa.Array, other_fingerprints: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                contained_share,
                fingerprints.to_pylist(),
                other_fingerprints.to_pylist(),
            ),
            pa.float64(),
        )

    return make_text_udf(spark, compute_containment, "double")(fingerprint, other)
