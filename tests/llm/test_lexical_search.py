"""Tests that dual-tree search matches brute-force rankings exactly while scoring far fewer pairs."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from nightledger.llm import dual_tree
from nightledger.llm.dual_tree import MaxWeightTree, TopKRankings
from nightledger.llm.lexical_search import LexicalSearch, _CorpusStats
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, table
from tests.support import rows_of


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def brute_force_search(
    search: LexicalSearch, items: list[tuple], docs: list[tuple]
) -> list[tuple]:
    term_freqs_by_doc = {
        doc_id: Counter(terms(text)) for doc_id, text in docs if terms(text)
    }
    n_docs = len(term_freqs_by_doc)
    n_terms = sum(term_freqs.total() for term_freqs in term_freqs_by_doc.values())
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )

    def bm25_score(query_terms: set[str], term_freqs: Counter) -> int:
        length_norm = (
            100
            - search.b_percent
            + search.b_percent * term_freqs.total() * n_docs // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + search.k1_tenths * length_norm)
            )
            for term in query_terms & term_freqs.keys()
        )

    rankings = []
    for item_id, text in sorted(items):
        query_terms = set(terms(text))
        top_k = sorted(
            (-bm25_score(query_terms, term_freqs), doc_id)
            for doc_id, term_freqs in term_freqs_by_doc.items()
        )[: search.k]
        rankings += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rankings


def make_items_df(spark, rows):
    return table(spark, "item_id long, text string", rows)


def build_maxima_tree(matrix: np.ndarray) -> MaxWeightTree:
    rows, columns = matrix.nonzero()
    return MaxWeightTree.of(
        np.bincount(rows, minlength=len(matrix)), columns, matrix[rows, columns]
    )


def make_topic_vectors(
    rng: np.random.Generator, n_vectors: int, n_topics: int = 30
) -> np.ndarray:
    """Generate sparse vectors that are nonzero in dimension 0 and in about half of one topic's 20 dimensions."""
    matrix = rng.integers(1, 6, (n_vectors, 20 * n_topics)) * (
        rng.random((n_vectors, 20 * n_topics)) < 0.5
    )
    matrix *= np.arange(20 * n_topics) // 20 == rng.integers(
        0, n_topics, (n_vectors, 1)
    )
    matrix[:, 0] = 1
    return matrix


def test_each_node_stores_max_weights_of_its_vectors():
    matrix = make_topic_vectors(np.random.default_rng(1), 70, n_topics=3)
    tree = build_maxima_tree(matrix)
    for height, level in enumerate(tree.levels):
        maxima = np.maximum.reduceat(
            matrix[tree.vectors], np.arange(0, len(matrix), dual_tree.FAN_OUT**height)
        )
        assert maxima[level.nodes, level.terms].tolist() == level.maxima.tolist()
        assert np.count_nonzero(maxima) == len(level.maxima)


@pytest.mark.parametrize("matches_at_once", [300, 1 << 18])
def test_bounds_prune_most_pairs_without_changing_top_k(monkeypatch, matches_at_once):
    monkeypatch.setattr(dual_tree, "_MATCHES_AT_ONCE", matches_at_once)
    rng = np.random.default_rng(2)
    items = make_topic_vectors(rng, 90)
    docs = make_topic_vectors(rng, 3000)
    ids = rng.permutation(3000)
    rankings = TopKRankings(build_maxima_tree(items), 5, np.ones(len(items), np.int64))
    for batch in np.split(np.arange(len(docs)), 10):
        rankings.search(build_maxima_tree(docs[batch]), ids[batch])
    expected = [
        ids[np.lexsort((ids, -scores))[:5]].tolist() for scores in items @ docs.T
    ]
    assert rankings.doc_ids.reshape(-1, 5).tolist() == expected
    assert rankings.n_scored < len(items) * len(docs) / 5


@pytest.mark.parametrize(
    "search",
    [LexicalSearch(), LexicalSearch(k=3, k1_tenths=12, b_percent=75, block_bytes=1500)],
    ids=str,
)
def test_rankings_match_brute_force(spark, search):
    rng = random.Random(5)
    words = [*random_words(rng, 400), "Élan", "élan", "ÉLAN", "a_b", "x-1", "it's"]
    zipf_weights = [1 / rank for rank in range(len(words), 0, -1)]
    texts = [
        " ".join(rng.choices(words, zipf_weights, k=rng.randint(1, 120)))
        for _ in range(500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "?!",
        *[texts[0]] * 200,
        " ".join(rng.choices(words, k=60_000)),
    ]
    docs = list(zip(rng.sample(range(-2000, 2000), len(texts)), texts))
    queries = [" ".join(rng.choices(words, k=8)) for _ in range(25)]
    items = list(
        enumerate(
            [*queries, texts[0], "unheard", "ONE one, One", "élan", *EDGE_CASE_TEXTS]
        )
    )

    actual_df = search.rank(make_items_df(spark, items), documents(spark, docs))

    assert actual_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert rows_of(actual_df) == brute_force_search(search, items, docs)


def test_deduplicates_ids_and_drops_null_ids(spark):
    docs = [(1, "red fox"), (2, "red hen"), (3, "owl")]
    items = [(7, "red owl")]
    edge_case_docs = [(1, "red fox"), (2, "ant"), (None, "owl")]
    edge_case_items = [(7, "hen"), (None, "owl")]
    actual_df = LexicalSearch().rank(
        make_items_df(spark, items + edge_case_items),
        documents(spark, docs + edge_case_docs),
    )
    assert rows_of(actual_df) == brute_force_search(LexicalSearch(), items, docs)


@pytest.mark.parametrize(
    ("items", "docs"),
    [
        ([], [(1, "owl")]),
        ([(1, "owl")], []),
        ([(1, "?"), (2, None)], [(1, "owl"), (2, None)]),
    ],
)
def test_empty_queries_or_corpus_return_no_rows(spark, items, docs):
    assert (
        LexicalSearch()
        .rank(make_items_df(spark, items), documents(spark, docs))
        .count()
        == 0
    )


def test_relative_length_does_not_overflow_for_long_document_in_large_corpus():
    stats = _CorpusStats(n_docs=50 * 10**9, n_terms=20 * 10**12)
    assert stats.relative_lengths(np.array([400, 8_000_000, 7, 400]), 50).tolist() == [
        50,
        1_000_000,
        0,
        50,
    ]
