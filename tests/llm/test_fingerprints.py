"""Tests for content-defined chunking and containment scores, checked against a byte-by-byte reference chunker."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm.arrays import flatten_to_bytes
from nightledger.llm.fingerprints import (
    GEAR_TABLE,
    Chunker,
    contained_share,
    containment,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import rows_of


def rolling_boundaries(chunker, texts):
    boundaries = [0]
    base_limit = 2**16 // chunker.normal_bytes
    for text in (text.encode() for text in texts):
        gear_hash = size = 0
        for offset, byte in enumerate(text, 1):
            gear_hash = (2 * gear_hash + int(GEAR_TABLE[byte])) % 2**16
            size = size + 1
            limit = (
                0
                if size < chunker.least_bytes
                else base_limit // 2 if size < chunker.normal_bytes else base_limit * 2
            )
            if gear_hash < limit or size == chunker.most_bytes or offset == len(text):
                boundaries.append(boundaries[-1] + size)
                size = 0
    return boundaries


def share(text, other):
    return contained_share(
        *Chunker().fingerprint_texts(pa.array([text, other], pa.string())).to_pylist()
    )


@settings(deadline=None)
@given(st.lists(st.text(max_size=200) | st.text("a", max_size=60), min_size=1))
def test_batch_chunking_matches_per_text_chunking(texts):
    chunker = Chunker(least_bytes=3, normal_bytes=8, most_bytes=14)
    assert chunker.boundaries(
        *flatten_to_bytes(pa.array(texts))
    ).tolist() == rolling_boundaries(chunker, texts)


def test_containment_reflects_overlap_length_regardless_of_offset():
    text, other = (
        " ".join(random_words(random.Random(seed), 20_000)) for seed in (1, 2)
    )
    assert share(text, "shifted " + text) > 0.999
    # At most three chunks at each end of a substring fail to match.
    assert share(text[500:5000], text) > 1 - 6 * Chunker().normal_bytes / 4500
    assert share(text, other[:70_001] + text[len(text) // 2 :]) == pytest.approx(
        0.5, abs=0.01
    )
    assert share(text, other) == 0
    assert share("ab" * 40_000, "ab" * 10_000) == pytest.approx(0.25, abs=0.01)
    assert (share("", None), share("", text), share(text, "")) == (1, 0, 0)


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    docs = Chunker().with_fingerprints(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    actual = rows_of(
        docs.select(
            "text", "fingerprint", containment(spark, "fingerprint", "fingerprint")
        )
    )
    assert actual[::2] == actual[1::2] and {row[2] for row in actual} == {1}
    assert len({row[1] for row in actual}) == len(
        {text or "" for text in EDGE_CASE_TEXTS}
    )
    assert Chunker().with_fingerprints(documents(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_containment_equals_fraction_of_bytes_in_shared_chunks(seed):
    rng = random.Random(seed)
    lines = [" ".join(random_words(rng, 25, "abcdé")) for _ in range(6)]
    texts = ["\n".join(rng.choices(lines, k=8)) for _ in range(2)]
    chunks, other_chunks = (
        Counter(
            text.encode()[start:end]
            for start, end in pairwise(rolling_boundaries(Chunker(), [text]))
        )
        for text in texts
    )
    assert share(*texts) == pytest.approx(
        sum(map(len, (chunks & other_chunks).elements())) / len(texts[0].encode())
    )
