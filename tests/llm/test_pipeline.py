"""Tests for the pipeline on a synthetic corpus with injected duplicate documents and passages."""

import random

import pandas as pd
import pytest

import corpus_pipeline
from nightledger.llm.sentence_pieces import PieceCodec
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, mutate_words, random_words
from tests.support import get_file_mtimes, rows_of, stop_before_marker


def test_applies_all_stages_and_resumes_after_interruption(spark, tmp_path):
    rng = random.Random(0)
    output_dir = tmp_path / "out"
    clean_docs = {
        n: random_words(rng, 200, "abcdefg" if n % 2 else "stuvwxy") for n in range(30)
    }
    unique_passage = random_words(rng, 100, "abcdefg")
    injected_docs = {
        30: clean_docs[0],
        31: mutate_words(rng, clean_docs[1], 2),
        32: unique_passage + clean_docs[3][:60],
        33: clean_docs[5][:50],
        34: ["404"],
    }
    rows = [
        (n, " ".join(words), "ab"[n % 2], f"s{n % 4}")
        for n, words in (clean_docs | injected_docs).items()
    ]
    documents(spark, [*rows, rows[0], (35, None), (None, "abc")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with stop_before_marker("/source_mix/"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    mtimes_before = get_file_mtimes(output_dir / "substring_dedup")

    result_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    assert get_file_mtimes(output_dir / "substring_dedup") == mtimes_before
    identified, doc_deduped, substring_deduped, mixed = (
        pd.read_parquet(output_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(stage.columns) == corpus_pipeline.COLUMNS
        for stage in (identified, doc_deduped, substring_deduped, mixed)
    )
    assert set(identified.doc_id.dropna()) == set(range(34))
    assert sorted(doc_deduped.doc_id) == [*clean_docs, 32, 33]
    assert dict(
        zip(substring_deduped.doc_id, substring_deduped.text.str.split())
    ) == clean_docs | {32: unique_passage}
    assert (substring_deduped.n_chars == substring_deduped.text.str.len()).all()
    assert mixed.n_chars.sum() == pytest.approx(
        1.5 * substring_deduped.n_chars.sum(), rel=0.1
    )
    decoded_df = result_df.select("doc_id", PieceCodec(spark).decode("token_ids"))
    assert rows_of(decoded_df) == sorted(zip(mixed.doc_id, mixed.text))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rows = [
        (n, text, "xx" if n % 2 else None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    output_ids = {
        doc_id
        for (doc_id,) in rows_of(
            stage(spark, documents(spark, rows + rows), "unused"), "doc_id"
        )
    }
    assert output_ids == ({3, 5, 6} if name == "language_id" else set(range(len(rows))))
    assert stage(spark, documents(spark, []), "unused").collect() == []


def test_unlabelled_corpus_raises_value_error(spark):
    with pytest.raises(ValueError, match="label"):
        corpus_pipeline.keep_identified_languages(
            spark, documents(spark, [(1, "some text")]), "unused"
        )


def test_config_change_reruns_completed_stage(spark, tmp_path, monkeypatch):
    documents(spark, [(1, "a b c d"), (2, "a b c e")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2:3])
    for n_words, expected_text in [(13, "a b c e"), (3, "e")]:
        monkeypatch.setattr(corpus_pipeline, "PASSAGE_WORDS", n_words)
        assert (
            corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out")
            .where("doc_id = 2")
            .first()
            .text
            == expected_text
        )
