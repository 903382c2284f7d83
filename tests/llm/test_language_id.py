"""Tests for language identification: gradients, held-out accuracy and edge-case inputs."""

import random
import zlib
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import jobs
from nightledger.llm.byte_cnn import WINDOW_BYTES, ByteNetwork, split_into_windows
from nightledger.llm.language_id import LanguageModel, sample_training_data
from tests.llm.corpus import documents, random_words
from tests.support import read_input_pandas, rows_of, sample_dir, to_pandas

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcde", "bb": "vwxyz", "cc": "αβγδε"}


def generate_text(language, n_words, seed=0):
    return " ".join(random_words(random.Random(seed), n_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"]
    return documents(
        spark,
        [
            (n, generate_text(language, 40, n), language)
            for n, language in enumerate(languages)
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.3, shape) for shape in [(256, 8), (24, 5), 5, (5, 3), 3]]
    windows = rng.integers(0, 256, (6, WINDOW_BYTES), np.uint8)
    labels = rng.integers(0, 3, 6)
    for i, gradient in enumerate(
        astuple(ByteNetwork(*weights).gradients(windows, labels))
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        perturbed = (
            ByteNetwork(*weights[:i], weights[i] + delta, *weights[i + 1 :])
            for delta in (step, -step)
        )
        loss_plus, loss_minus = (
            -np.log(network.predict(windows)[range(6), labels]).mean()
            for network in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )


def test_windows_cover_every_byte_of_source_text():
    windows, row_indices, weights = split_into_windows(
        pa.array(["a" * (WINDOW_BYTES + 1), None, "", "é1"])
    )
    assert (row_indices.tolist(), weights.tolist()) == ([0, 0, 3], [WINDOW_BYTES, 1, 2])
    assert [window.tobytes().strip() for window in windows[1:]] == [b"a", "é1".encode()]


def test_accuracy_on_held_out_documents(spark):
    input_dir = sample_dir("sf0.01")
    predictions = to_pandas(jobs.document_languages(spark, input_dir)).merge(
        read_input_pandas(input_dir, "documents")
    )
    assert (
        predictions.held_out
        == predictions.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2)
    ).all()
    assert predictions.score.between(0, 1).all()
    eval_set = predictions[predictions.held_out & (predictions.lang_pred != "und")]
    assert (eval_set.lang_pred == eval_set.lang).mean() > 0.95


def test_training_sample_is_bounded_and_covers_all_languages(labelled):
    sample = to_pandas(
        sample_training_data(labelled, max_documents=30, excerpt_chars=50, seed=0)
    )
    assert len(sample) <= 30 and sample.text.str.len().max() == 50
    assert set(sample.lang) == set(ALPHABETS)


def test_classifies_full_text_and_marks_text_without_letters_undetermined(spark, model):
    long_text = generate_text("aa", 3000) + " " + generate_text("bb", 30_000)
    rows = [
        (1, long_text, "aa"),
        (2, None),
        (3, ""),
        (4, "12 + 3 — ½"),
        (5, "αβγ δε"),
        (5, "αβγ δε"),
        (None, "abba"),
    ]
    actual = rows_of(
        model.identify(documents(spark, rows)), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in actual] == ["aa", "bb", "und", "und", "und", "cc", "cc"]
    assert [row[2] for row in actual[1:5]] == pytest.approx([0.91, 0, 0, 0], abs=0.02)


def test_filters_out_mixed_language_documents(spark, model):
    rows = [
        (
            1,
            " ".join(
                [
                    generate_text("aa", 400),
                    generate_text("bb", 400),
                    generate_text("cc", 200),
                ]
            ),
        ),
        (2, generate_text("bb", 9)),
        (3, "404"),
    ]
    assert rows_of(
        model.keep_identified(documents(spark, rows)), "doc_id", "score"
    ) == [(2, "extra")]


def test_handles_unlabelled_training_data_and_empty_input(spark, model):
    unlabelled_df = documents(spark, [(1, "text")])
    assert rows_of(
        LanguageModel.fit(unlabelled_df).identify(unlabelled_df), "lang_pred", "score"
    ) == [("und", 0)]
    assert model.identify(documents(spark, [])).collect() == []


def test_network_matches_naive_convolution_and_ties_resolve_to_first_language():
    rng = np.random.default_rng(4)
    weights = [
        rng.normal(0, 0.3, shape).astype(np.float32)
        for shape in [(256, 8), (3 * 8, 5), 5, (5, 2), 2]
    ]
    embedding, filters, filter_bias, output_weights, output_bias = weights
    windows, _, _ = split_into_windows(pa.array([generate_text("cc", 30)]))
    for window, actual in zip(windows, ByteNetwork(*weights).predict(windows)):
        padded = [*window, *b"  "]
        conv_outputs = [
            embedding[padded[start : start + 3]].ravel() @ filters
            for start in range(WINDOW_BYTES)
        ]
        exp_logits = np.exp(
            (np.max(conv_outputs, axis=0) + filter_bias).clip(min=0) @ output_weights
            + output_bias
        )
        np.testing.assert_allclose(actual, exp_logits / exp_logits.sum(), rtol=1e-4)
    zero_weight_model = LanguageModel(
        ("aa", "bb"), ByteNetwork(*map(np.zeros_like, weights))
    )
    assert zero_weight_model._classify(pa.array(["text"])).to_pylist() == [
        {"lang_pred": "aa", "score": 0.5}
    ]
