"""Tests for helpers shared by the corpus operators."""

import random
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from nightledger.llm.components import with_components
from nightledger.llm.rows import deduplicate_by_id, with_global_rank
from nightledger.llm.words import TokenizedBatch
from nightledger.llm.workspace import ScratchDir
from tests.llm.corpus import documents, connected_components, table, words_of
from tests.support import rows_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \t\n\x00\x1f\x85é", max_size=90)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    batch = TokenizedBatch.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = list(map(words_of, texts))
    assert batch.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = batch.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
        (200, 100),
    ]
    nodes = [*chain, *range(100, 150), 200, 300, 301]
    edges_df = table(spark, "one long, other long", edges).select("one", "other")
    actual = with_components(
        table(spark, "id long", zip(nodes)).select("id"), "id", edges_df
    )
    assert dict(rows_of(actual)) == connected_components(nodes, edges)


def test_global_rank_is_contiguous_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert rows_of(with_global_rank(spark.range(500), desc("id"))) == [
            (i, 499 - i) for i in range(500)
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_deduplicate_by_id_keeps_max_content(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert rows_of(deduplicate_by_id(docs, "doc_id", "text"), "doc_id", "text") == [
        (1, "b"),
        (2, None),
    ]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchDir(spark) as scratch:
        files = [
            Path.from_uri(file) for file in scratch.table(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
