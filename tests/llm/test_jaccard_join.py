"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from math import comb

import pytest

from nightledger.llm.jaccard_join import JaccardJoin
from nightledger.operators.rows import union_all
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    random_words,
    connected_components,
    words_of,
)
from tests.support import rows_of


def shingle_set(text, width):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def similarity(left, right):
    return Fraction(len(left & right), len(left | right) or 1)


def make_adversarial_corpus(rng):
    """Build a near-threshold cluster, a chain, pairs sharing a template, and line combinations far from any pivot."""
    base = random_words(rng, 100)
    template = random_words(rng, 60)
    long_doc = random_words(rng, 15_000)
    lines = [random_words(rng, 25) for _ in range(30)]
    bodies = [mutate_words(rng, base, rng.randint(0, 4)) for _ in range(70)]
    bodies += [long_doc[start : start + 80] for start in range(0, 60, 4)] + [
        long_doc,
        mutate_words(rng, long_doc, 30),
    ]
    for body in [template + random_words(rng, 45) for _ in range(15)] + [
        sum(rng.sample(lines, 9), []) for _ in range(15)
    ]:
        bodies += [
            body,
            mutate_words(rng, body, rng.randint(0, 3)),
            body[rng.randint(1, 25) :],
        ]
    rng.shuffle(bodies)
    texts = [" ".join(body) for body in lines + bodies]
    return dict(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE",
                "Éa b",
                "éa B",
                "a b",
                "A\n b",
                "b a",
            ],
            -50,
        )
    )


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(4, 0.85, block_weight=20_000), JaccardJoin()],
    ids=["divided", "whole"],
)
def test_groups_match_brute_force(spark, join):
    texts = make_adversarial_corpus(random.Random(7))
    shingle_sets = {
        doc_id: shingle_set(text, join.shingle_words) for doc_id, text in texts.items()
    }
    threshold = Fraction(str(join.threshold))
    links = [
        pair
        for pair in combinations(shingle_sets, 2)
        if similarity(*map(shingle_sets.get, pair)) >= threshold
    ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in connected_components(shingle_sets, links).items()
    ]
    assert rows_of(join.groups(documents(spark, texts.items()))) == expected


def test_finds_all_links_between_distinct_shingle_sets(spark):
    texts = make_adversarial_corpus(random.Random(8))
    shingle_sets = {
        doc_id: frozenset(shingle_set(text, 5))
        for doc_id, text in texts.items()
        if words_of(text)
    }
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    pairs = [
        *combinations(sorted(canonical_ids.values(), reverse=True), 2),
        *((n, canonical_ids[shingle_sets[n]]) for n in shingle_sets),
    ]
    scored_pairs = (
        (left, right, similarity(shingle_sets[left], shingle_sets[right]))
        for left, right in pairs
        if left != right
    )
    expected = sorted(
        (left, right, float(score))
        for left, right, score in scored_pairs
        if score >= Fraction(4, 5)
    )
    assert (
        rows_of(
            JaccardJoin(block_weight=30_000, every_link=True).links(
                documents(spark, texts.items())
            )
        )
        == expected
    )


def test_templated_pages_are_compared_to_template_but_not_each_other(
    spark, monkeypatch
):
    rng = random.Random(9)
    original_compare_all = JaccardJoin._compare_all
    pair_counts = []

    def count_pairs(join, probes, targets):
        pair_counts.append(targets.join(probes.select("region"), "region").count())
        return original_compare_all(join, probes, targets)

    monkeypatch.setattr(JaccardJoin, "_compare_all", count_pairs)
    template = random_words(rng, 100)
    bodies = [template + random_words(rng, 20 if i % 2 else 30) for i in range(300)] + [
        template
    ]
    groups_df = JaccardJoin(block_weight=30_000).groups(
        documents(spark, enumerate(map(" ".join, bodies)))
    )
    assert rows_of(groups_df, "doc_id", "component_id") == [
        (n, 1 if n % 2 or n == 300 else n) for n in range(301)
    ]
    assert 0 < sum(pair_counts) <= 2 * len(bodies)


@pytest.mark.parametrize("every_link", [False, True])
def test_partitions_documents_with_common_lines_by_rarest_shingles(
    spark, monkeypatch, every_link
):
    rng = random.Random(10)
    original_compare = JaccardJoin._compare
    pair_counts = []

    def count_pairs(join, *sides):
        blocks_df = union_all(
            side.select("region", "block", "doc_id") for side in sides
        ).distinct()
        pair_counts.extend(
            comb(size, 2)
            for *_, size in blocks_df.groupBy("region", "block").count().collect()
        )
        return original_compare(join, *sides)

    monkeypatch.setattr(JaccardJoin, "_compare", count_pairs)
    lines = [random_words(rng, 20) for _ in range(200)]
    docs = [rng.sample(lines, 12) for _ in range(1200)]
    # Add near-threshold variants by dropping a line, replacing a line, or reversing the first few lines.
    docs += [
        variant for base in docs[:20] for variant in (base[1:], [lines[0], *base[1:]])
    ]
    docs += [
        base[n_moved::-1] + base[n_moved + 1 :]
        for base in docs[500:510]
        for n_moved in (4, 5, 6, 7)
    ]
    texts = dict(enumerate(" ".join(sum(doc_lines, [])) for doc_lines in docs))
    shingle_sets = {
        doc_id: set(map(hash, shingle_set(text, 4))) for doc_id, text in texts.items()
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    expected = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= 85 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]

    join = JaccardJoin(4, 0.85, block_weight=200_000, every_link=every_link)
    actual = rows_of(join.links(documents(spark, texts.items())), "other_id", "doc_id")

    assert connected_components(shingle_sets, actual) == connected_components(
        shingle_sets, expected
    )
    assert actual == expected or not every_link
    assert 60 < len(expected) < sum(pair_counts) < comb(len(texts), 2) / 50


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    docs_df = documents(spark, enumerate(map(" ".join, [words, words[:17], words[4:]])))
    assert rows_of(JaccardJoin(1, 0.85).links(docs_df)) == [(1, 0, 0.85)]


def test_deduplicate_keeps_one_full_row_per_group(spark):
    rows = [
        (3, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (5, None),
        (6, None),
        (None, "a b c"),
    ]
    deduped_df = JaccardJoin().deduplicate(documents(spark, rows))
    assert rows_of(deduped_df, "doc_id", "text", "region") == [
        (2, "A B C", "extra"),
        (5, None, "extra"),
        (6, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(documents(spark, [])).count() == 0
