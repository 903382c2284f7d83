"""Tests for the lattice encoder, using the SentencePiece library as the reference."""

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm.piece_lattice import suffix_array
from nightledger.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_ids,
    encode_texts,
    load_vocabulary,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import read_input_rows, rows_of, sample_dir

MODEL_FILE = str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


@cache
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL_FILE)


def assert_encoding_matches_reference(texts):
    ids = encode_texts(load_vocabulary(MODEL_FILE), pa.array(texts, pa.string()))
    assert ids.to_pylist() == library().encode(texts)
    assert decode_ids(load_vocabulary(MODEL_FILE), ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=300), st.integers(1, 30))
def test_suffix_array_is_sorted_up_to_depth(text, depth):
    prefixes = [
        text[start : start + depth]
        for start in suffix_array(np.frombuffer(text.encode(), np.uint8), depth)
    ]
    assert prefixes == sorted(text[start : start + depth] for start in range(len(text)))


@settings(deadline=None, max_examples=25)
@given(st.lists(st.text() | st.text("aeinrst  ▁-=\r\n", max_size=80), min_size=1))
def test_encoding_matches_reference_for_arbitrary_text(texts):
    assert_encoding_matches_reference(texts)


def test_encoding_matches_reference_for_documents_concatenated_pieces_and_long_words():
    rng = random.Random(0)
    texts = [row["text"] for row in read_input_rows(sample_dir("sf0.001"), "documents")]
    texts += [
        "".join(library().id_to_piece(rng.choices(range(259, 32_000), k=50)))
        for _ in range(600)
    ]
    texts += ["a" * 20_001, " " * 3001, "".join(rng.choices("acgt", k=9000)), "<s></s>"]
    assert_encoding_matches_reference(texts)


def test_invalid_ids_decode_to_placeholders():
    ids = pa.array(
        [
            [1, *library().encode("ok"), 2],
            [-5, None, 10**6],
            [library().piece_to_id("<0xFF>")],
        ]
    )
    assert decode_ids(load_vocabulary(MODEL_FILE), ids).to_pylist() == [
        "ok",
        "⁇  ⁇  ⁇ ",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_all_rows_round_trip_in_spark(spark):
    codec = PieceCodec(spark)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "two")]
    tokenized_df = codec.with_ids(documents(spark, rows)).withColumn(
        "decoded", codec.decode(codec.encode("text"))
    )
    actual = rows_of(
        tokenized_df, "text", "decoded", "token_ids", "n_tokens", "round_trip"
    )
    assert len(actual) == len(rows) and actual[0] == (None, None, None, 0, True)
    for text, *rest in actual[1:]:
        assert rest == [text, library().encode(text), len(library().encode(text)), True]
    assert codec.with_ids(documents(spark, [])).collect() == []
