"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from nightledger.llm import repeats
from nightledger.llm.substring_dedup import compact_paths, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    random_words,
    table,
    words_of,
)
from tests.support import rows_of


def reference_dedup_words(texts, width):
    seen, deduped_words = set(), {}
    for doc_id, words in sorted(
        (doc_id, words_of(text)) for doc_id, text in texts.items()
    ):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        deduped_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        seen.update(windows)
    return deduped_words


@pytest.mark.parametrize(("width", "fan_out"), [(3, 2), (13, repeats.FAN_OUT)])
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, monkeypatch, width, fan_out
):
    monkeypatch.setattr(repeats, "_BUCKET_TEXT_BYTES", 70_000)
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    rng = random.Random(width)
    passage = random_words(rng, 60)
    long_doc = random_words(rng, 20_000)
    bodies = [
        random_words(rng, 20)
        + mutate_words(rng, passage, rng.randint(0, 3))
        + random_words(rng, 5)
        for _ in range(40)
    ]
    bodies += [rng.choices("ab", k=rng.randint(0, 90)) for _ in range(40)]
    bodies += [
        long_doc,
        mutate_words(rng, long_doc, 9),
        passage,
        passage,
        ["la"] * 500,
        ["la"] * 30,
        random_words(rng, 20) * 2,
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(body) for body in bodies
    ] + EDGE_CASE_TEXTS
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))

    actual = remove_repeated_passages(documents(spark, texts.items()), width).collect()

    assert {row.doc_id: words_of(row.text) for row in actual} == reference_dedup_words(
        texts, width
    )
    for row in actual:
        assert (
            row.n_words
            == len(words_of(texts[row.doc_id]))
            == row.n_removed + len(words_of(row.text))
        )
        assert row.n_removed == sum(span.n_words for span in row.removed)
        assert row.n_removed or row.text == texts[row.doc_id]


def test_preserves_whitespace_and_extra_columns_and_duplicate_rows_do_not_self_match(
    spark,
):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta  b c\ny\n\nb c "),
        (3, " a b "),
        (None, "x a"),
    ]
    assert rows_of(
        remove_repeated_passages(documents(spark, rows), 2),
        "doc_id",
        "text",
        "removed",
        "spans",
    ) == [
        (1, "a b c", [], "extra"),
        (2, " x\ty", [(1, 3), (5, 2)], "extra"),
        (3, "", [(0, 2)], "extra"),
    ]


def test_compact_paths_splits_at_walk_boundaries(spark):
    walks = {2: range(0, 10), 3: range(4, 7), 4: range(20, 22)}
    steps = [
        (doc_id, edge + 100, 1, edge)
        for doc_id, edges in walks.items()
        for edge in edges
    ]
    steps = table(
        spark, "doc_id long, position int, source_id long, source_position int", steps
    )
    assert rows_of(compact_paths(steps.select(steps.columns[:4]), 3)) == [
        (1, 0, 6),
        (1, 4, 5),
        (1, 7, 5),
        (1, 20, 4),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
