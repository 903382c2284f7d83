"""Tests for lossless token ID storage in binary shards and for the compact offset index."""

import io
import math
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nightledger.llm import jobs
from nightledger.llm.elias_fano import EliasFano
from nightledger.llm.token_ids import TokenEncoder
from nightledger.llm.token_store import (
    _PAGE_BYTES,
    DEFAULT_TOKENIZER,
    TokenStore,
    _update_checksums,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import read_input_rows, rows_of

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
WORD_TOKENIZER = Tokenizer.from_file(str(TOKENIZERS / DEFAULT_TOKENIZER))
WORD_ENCODER = TokenEncoder(WORD_TOKENIZER.to_str())


def reference_token_ids(
    text: str | None, tokenizer: Tokenizer = WORD_TOKENIZER
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)).map(sorted),
    st.integers(-1, 60),
)
def test_elias_fano_round_trip_supports_random_access_and_rank(values, bound):
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    assert encoded.count_below(bound) == sum(value < bound for value in values)


def test_elias_fano_select_handles_long_runs_of_empty_and_full_blocks():
    values = np.cumsum([0] * 3000 + [10**7] + [1] * 3000 + [10**7, 5])
    assert (
        EliasFano.encode(values).take(np.arange(len(values))).tolist()
        == values.tolist()
    )


def test_elias_fano_size_is_within_one_bit_per_value_of_optimal():
    values = np.cumsum(np.random.default_rng(1).geometric(1 / 700, 50_000))
    min_bits = math.log2(math.comb(int(values[-1]), len(values))) / len(values)
    assert (
        8 * len(EliasFano.encode(values).to_bytes()) / len(values) < min_bits + 1 < 12
    )


def test_elias_fano_rejects_decreasing_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).take(np.array([2]))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.characters(codec="utf-8")
            | st.sampled_from([*" \t\n\x1c\x85'sΣé", "<|endoftext|>"])
        )
    )
)
def test_wordwise_encoding_matches_full_text_encoding(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    ids, lengths = WORD_ENCODER.encode(pa.array(texts, pa.string()), 1)
    assert WORD_ENCODER.is_wordwise
    assert ids.tolist() == [
        token for text in texts for token in reference_token_ids(text)
    ]
    assert lengths.tolist() == [len(reference_token_ids(text)) for text in texts]


def test_cache_collisions_and_overflow_do_not_change_token_ids():
    rng = random.Random(8)
    encoder = TokenEncoder(WORD_TOKENIZER.to_str(), cached_words=32)
    words = random_words(rng, 60)
    for n_words in [0, 300, *rng.choices(range(12), k=100)]:
        text = " ".join(rng.choices(words, k=n_words))
        assert encoder.encode(pa.array([text]), 1)[0].tolist() == reference_token_ids(
            text
        )


@settings(deadline=None)
@given(
    st.lists(st.text("abZ.,!?'sé7", min_size=1, max_size=9), min_size=100, max_size=300)
)
def test_batching_plain_words_into_lines_does_not_change_token_ids(words):
    text = " ".join(words)
    assert WORD_ENCODER._ends_piece is not None
    assert WORD_ENCODER.encode(pa.array([text]), 1)[0].tolist() == reference_token_ids(
        text
    )


def test_line_with_unexpected_pretokens_falls_back_to_wordwise_encoding():
    words = ["plain", "three-piece", "word."]
    actual = WORD_ENCODER._in_lines(pa.array(words)).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in actual] == [
        reference_token_ids(word)[:-1] for word in words
    ]


def test_added_token_inside_plain_words_matches_reference_tokenizer():
    tokenizer = Tokenizer.from_str(WORD_TOKENIZER.to_str())
    tokenizer.add_tokens(["qqx"])
    text = "qqx aqqxb other."
    assert TokenEncoder(tokenizer.to_str()).encode(pa.array([text]), 1)[
        0
    ].tolist() == reference_token_ids(text, tokenizer)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> Isn't it?",
        *(" ".join(random_words(rng, rng.randint(1, 90))) for _ in range(300)),
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 5000), len(texts) - 2)]
    return dict(zip(ids, texts))


@pytest.fixture(scope="module")
def stored(spark, corpus, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    docs_df = documents(spark, [*corpus.items(), (None, "no id")])
    return store_dir, TokenStore.write(docs_df, store_dir, end_id=1, shard_tokens=2000)


def expected_rows(corpus: dict, tokenizer: Tokenizer = WORD_TOKENIZER) -> list[tuple]:
    ids_by_doc = {
        doc_id: reference_token_ids(corpus[doc_id], tokenizer)
        for doc_id in sorted(corpus)
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]


def test_stored_documents_match_reference_tokenizer(corpus, stored):
    assert rows_of(stored[1].documents()) == expected_rows(corpus)


def test_concatenated_shards_equal_tokenized_corpus(corpus, stored):
    store_dir, store = stored
    shards = rows_of(store.manifest, "start", "name")
    ids = np.concatenate(
        [np.fromfile(store_dir / f"{name}.ids", "<u2") for _, name in shards]
    )
    assert len(shards) > 15
    assert ids.tolist() == [token for row in expected_rows(corpus) for token in row[3]]


def test_reads_only_requested_doc_id_range(spark, corpus, stored):
    expected = expected_rows(corpus)[100:131]
    assert (
        rows_of(TokenStore(spark, stored[0]).documents(expected[0][0], expected[-1][0]))
        == expected
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark, corpus, tmp_path):
    tokenizer_path = str(TOKENIZERS / "byte_bpe_50k.json")
    store = TokenStore.write(
        documents(spark, corpus.items()), tmp_path / "store", 1, tokenizer_path
    )
    assert rows_of(store.documents()) == expected_rows(
        corpus, Tokenizer.from_file(tokenizer_path)
    )


def test_large_vocabulary_uses_ids_wider_than_16_bits():
    tokenizer = Tokenizer.from_str(WORD_TOKENIZER.to_str())
    tokenizer.add_special_tokens([f"<extra{i}>" for i in range(17_000)])
    ids, _ = TokenEncoder(tokenizer.to_str()).encode(pa.array(["a <extra16999>"]), 1)
    assert ids.tolist() == reference_token_ids("a <extra16999>", tokenizer)
    assert ids.max() > 2**16


def test_duplicate_doc_ids_are_all_stored_in_deterministic_order(spark, tmp_path):
    rows = [(2, "b"), (2, "a a"), (2, "b"), (1, "c"), (2, None)]
    results = [
        rows_of(
            TokenStore.write(
                documents(spark, input_rows), tmp_path / name, 1
            ).documents()
        )
        for name, input_rows in [("forward", rows), ("backward", rows[::-1])]
    ]
    assert results[0] == results[1]
    assert sorted(row[3] for row in results[0]) == sorted(
        reference_token_ids(text) for _, text in rows
    )
    assert [row[1] for row in results[0]] == list(
        accumulate((row[2] for row in results[0][:-1]), initial=0)
    )


def test_write_accepts_empty_input_and_rejects_overwrite_or_invalid_end_id(
    spark, tmp_path
):
    assert (
        TokenStore.write(documents(spark, []), tmp_path / "store", 1)
        .documents()
        .count()
        == 0
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, []), tmp_path / "store", 1)
    with pytest.raises(ValueError, match="end id"):
        TokenStore.write(documents(spark, []), tmp_path / "other", 2**16)


def test_ignores_failed_attempt_files_and_detects_truncated_shards(spark, tmp_path):
    store = TokenStore.write(
        documents(spark, [(1, "one two three")]), tmp_path / "store", 1
    )
    files = sorted((tmp_path / "store").glob("shard-*"))
    # Simulate an orphaned file from a failed task attempt, then truncate each shard file.
    (tmp_path / "store" / "shard-000000-0000-lost.ids").write_bytes(b"half")
    assert store.documents().count() == 1
    for file in files:
        content = file.read_bytes()
        file.write_bytes(content[:-1])
        with pytest.raises(Exception, match="DamagedShardError"):
            store.documents().collect()
        file.write_bytes(content)


def test_bit_flip_only_fails_reads_of_the_corrupted_page(spark, tmp_path):
    rng = random.Random(5)
    corpus = {
        doc_id: " ".join(rng.choices("abcdefgh", k=25_000)) for doc_id in range(48)
    }
    store = TokenStore.write(documents(spark, corpus.items()), tmp_path / "store", 1)
    shard = max(store.manifest.collect(), key=lambda row: row.n_docs)
    # Simulate corruption by flipping one bit in the first page.
    ids = np.memmap(tmp_path / "store" / f"{shard.name}.ids", "<u2")
    ids[0] ^= 1
    ids.flush()
    with pytest.raises(
        Exception,
        match=f"{shard.name}.ids is damaged in the page that begins at byte 0",
    ):
        store.documents(shard.first_doc_id, shard.first_doc_id).collect()
    intact_doc_id = shard.first_doc_id + 2
    assert rows_of(store.documents(intact_doc_id, intact_doc_id), "token_ids") == [
        (reference_token_ids(corpus[intact_doc_id]),)
    ]


@given(
    st.lists(
        st.sampled_from([1, 7, _PAGE_BYTES - 8, _PAGE_BYTES, 2 * _PAGE_BYTES + 1]),
        max_size=6,
    )
)
def test_page_checksums_are_independent_of_chunk_sizes(chunk_sizes):
    content = np.random.default_rng(2).integers(0, 256, sum(chunk_sizes), np.uint8)
    checksums = []
    for start, size in zip(accumulate(chunk_sizes, initial=0), chunk_sizes):
        _update_checksums(checksums, start, content[start : start + size])
    assert checksums == [
        zlib.crc32(content[start:][:_PAGE_BYTES])
        for start in range(0, len(content), _PAGE_BYTES)
    ]


def test_stored_tokens_job_returns_document_checksums(spark, sample):
    corpus = {
        row["doc_id"]: row["text"] for row in read_input_rows(sample, "documents")
    }
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in expected_rows(corpus)
    ]
    assert rows_of(jobs.stored_tokens(spark, sample)) == expected
