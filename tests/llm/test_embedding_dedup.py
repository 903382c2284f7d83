"""Tests for near-duplicate detection on synthetic vectors, checked against all-pairs cosine similarity."""

import numpy as np
import pytest

from nightledger.llm.embedding_dedup import EmbeddingDedup
from nightledger.llm.hnsw import HnswGraph
from nightledger.llm.shard_search import Shard, find_links_between
from tests.llm.corpus import connected_components, table
from tests.support import rows_of

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("n_shards", [1, EmbeddingDedup.least_shards, 7])
def test_links_and_components_match_brute_force(spark, n_shards):
    rng = np.random.default_rng(3)
    originals = rng.standard_normal((900, 32))
    near_duplicates = originals[:300] + rng.normal(0, 0.32, (300, 32))
    dense_cluster = originals[0] + rng.normal(0, 0.2, (400, 32))
    vectors = rng.permutation(
        np.vstack(
            [originals, near_duplicates, dense_cluster, np.tile(originals[1], (200, 1))]
        )
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    actual = rows_of(
        EmbeddingDedup(least_shards=n_shards).groups(
            table(spark, SCHEMA, enumerate(vectors.tolist()))
        )
    )

    assert [row[:4] for row in actual] == [
        (i, adjacency[i].sum(), root, i == root) for i, root in components.items()
    ]
    assert min(row[4] for row in actual) >= 0.95


def test_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [2.0]),
    ]
    actual = EmbeddingDedup().groups(
        table(spark, SCHEMA, [*enumerate(invalid), *valid, (None, [1.0, 0.0])])
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), 22, 23]
    ]
    assert [row[:4] for row in rows_of(actual)] == sorted(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert EmbeddingDedup().groups(table(spark, SCHEMA, [])).count() == 0


def test_audit_widens_beam_on_low_recall_graph_until_unseen_queries_match():
    rng = np.random.default_rng(5)
    vectors = l2_normalize(rng.standard_normal((3000, 48)))
    shard = Shard(vectors, HnswGraph.build(vectors, degree=10, beam=12), threshold=0.95)
    queries = l2_normalize(vectors + rng.normal(0, 0.045, vectors.shape))
    queries = queries[(queries * vectors).sum(axis=1) >= 0.95]

    audit = shard.audit(
        l2_normalize(rng.standard_normal((50, 48))),
        beam=8,
        n_probes=200,
        least_recall=0.95,
    )

    assert len(shard.graph.layers) > 2
    assert 8 < audit.beam <= 512
    assert (
        len(shard.search(queries, 8)[0])
        < 0.9 * len(queries)
        <= len(shard.search(queries, audit.beam)[0])
    )


@pytest.mark.parametrize(("n_groups", "size"), [(300, 10), (3, 1000)])
def test_graph_traversal_finds_dense_clusters_without_full_scan(
    monkeypatch, n_groups, size
):
    rng = np.random.default_rng(6)
    clustered = rng.standard_normal((n_groups, 48)).repeat(size, axis=0) + rng.normal(
        0, 0.2, (n_groups * size, 48)
    )
    vectors = l2_normalize(rng.permutation(clustered))
    shard = Shard(vectors, HnswGraph.build(vectors, degree=32, beam=32), threshold=0.95)
    audit = shard.audit(vectors, beam=32, n_probes=100, least_recall=0.95)
    monkeypatch.delattr(Shard, "scan")

    link_counts = np.zeros((len(vectors), len(vectors)), int)
    for links in find_links_between(shard, shard, audit.beam, audit.beam):
        np.add.at(link_counts, links, 1)

    expected_links = vectors @ vectors.T >= 0.95
    assert (link_counts <= expected_links).all()
    assert min(audit.recall, link_counts.sum() / expected_links.sum()) >= 0.95


def test_recall_is_null_without_probes_and_threshold_is_inclusive(spark):
    vectors = table(
        spark, SCHEMA, [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0, 1.0])]
    )
    actual = EmbeddingDedup(threshold=0.5, audit_probes=0).groups(vectors)
    assert rows_of(actual, "vec_id", "component_id", "audited_recall") == [
        (1, 1, None),
        (2, 1, None),
    ]
