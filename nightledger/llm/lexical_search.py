"""Top-k BM25 search of a corpus for a set of query items, such as benchmark questions, in exact integer arithmetic.

Items are processed in blocks of bounded size. For each block:

1. A single scan reduces every document to its length and its term frequencies over the block's vocabulary, which
   Spark aggregates into corpus statistics. Neither text nor posting lists are shuffled, so frequent terms cause
   no skew.
2. The block is indexed as a tree and broadcast. Each task builds trees over its own documents and runs a dual-tree
   traversal against the item tree; see :mod:`nightledger.llm.dual_tree`.
3. Documents are searched in rounds of increasing size. The k-th best scores so far become the pruning thresholds of
   the next round, so most of the corpus is searched with near-final thresholds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from nightledger.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets
from nightledger.llm.dual_tree import MaxWeightTree, TopKRankings
from nightledger.llm.rows import deduplicate_by_id
from nightledger.llm.words import TokenizedBatch
from nightledger.llm.workspace import ScratchDir, map_slices
from nightledger.operators.rows import running_totals, union_all
from nightledger.scaling import materialize
from nightledger.sources.tables import create_summary_df

# Byte lookup table that lowercases ASCII letters and maps non-alphanumeric ASCII to a space.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower(),
    np.uint8,
)

# Documents are hashed into buckets. Each round searches the buckets between two consecutive bounds.
_SEARCH_ROUND_BOUNDS = (0, 1, 8, 64)
# Target number of coordinates (nonzero vector entries) per document tree.
_COORDINATES_PER_TREE = 1 << 20
# Bytes that each top-k slot adds to an item's size, on top of its text, when assigning items to blocks.
_BYTES_PER_SLOT = 4

_TERM_COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
_HITS_SCHEMA = "item int, doc_id long, score long"
_RANKINGS_SCHEMA = "item_id long, rank int, doc_id long, score long"

Batches = Iterator[pa.RecordBatch]


def tokenize_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of all texts as one flat array, and the number of terms per text."""
    data, offsets = flatten_to_bytes(texts)
    normalized = _NORMALIZATION_TABLE.take(data)
    words = TokenizedBatch.of(to_binary_array(normalized, offsets))
    return (
        to_binary_array(
            normalized[normalized != 0x20],
            lengths_to_offsets(words.ends - words.starts),
        ),
        words.counts,
    )


def _count_terms(
    vocabulary: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each text's total term count, the ids of its in-vocabulary terms, and their frequencies."""
    terms, n_terms = tokenize_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    keys = np.repeat(np.arange(len(texts)) << 32, n_terms) | term_ids
    keys, counts = np.unique(keys[term_ids >= 0], return_counts=True)
    offsets = (keys >> 32).searchsorted(np.arange(len(texts) + 1))
    return n_terms, *(
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (keys, counts)
    )


def _vectorize_documents(vocabulary: Broadcast, docs: pa.RecordBatch) -> pa.RecordBatch:
    columns = [docs["doc_id"], *_count_terms(vocabulary.value, docs["text"])]
    return pa.record_batch(columns, ["doc_id", "n_terms", "terms", "counts"])


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate consecutive batches until they have enough coordinates for one tree."""
    buffered, n_coordinates = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_coordinates += len(batch["terms"].flatten())
        if n_coordinates >= _COORDINATES_PER_TREE:
            yield pa.concat_batches(buffered)
            buffered, n_coordinates = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


@dataclass(frozen=True)
class _CorpusStats:
    """The number of documents with at least one term, and their total number of term occurrences."""

    n_docs: int
    n_terms: int

    def weight(self, doc_freq: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * doc_freq + 1)))

    def relative_lengths(self, n_terms: np.ndarray, scale: int) -> np.ndarray:
        """Return ``floor(scale * length / mean length)`` per document. The intermediate product may exceed 64 bits."""
        lengths, inverse = np.unique(n_terms, return_inverse=True)
        return (lengths.astype(object) * scale * self.n_docs // self.n_terms).astype(
            np.int64
        )[inverse]


@dataclass(frozen=True)
class LexicalSearch:
    """Exact top-k BM25 search.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A document's
    score is the sum, over the item's distinct terms, of the term's weight times ``tf / (tf + k1 * relative length)``
    in millionths, rounded down.

    Attributes:
        k: maximum number of documents returned per item.
        k1_tenths: BM25's term frequency saturation parameter k1, in tenths.
        b_percent: BM25's length normalization parameter b, in percent.
        block_bytes: size of the item text searched at once, which bounds the data collected and broadcast.
    """

    k: int = 50
    k1_tenths: int = 20
    b_percent: int = 50
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if self.k < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k must be positive, k1_tenths not negative, and b_percent from 0 to 100"
            )

    def rank(self, items: DataFrame, docs: DataFrame) -> DataFrame:
        """Return each item's top k documents that score above 0: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

        Ties are broken by ascending ``doc_id``, so duplicate texts rank consecutively. Texts are never truncated.
        Null texts and texts without terms match nothing and are excluded from the corpus statistics.
        In both inputs, rows with a null id are dropped, duplicate ids keep the row with the greatest text, and
        other columns are ignored. If either input is empty, the result is empty.
        """
        docs = deduplicate_by_id(
            docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
        )
        items = deduplicate_by_id(
            items.select(col("item_id").cast("long"), "text"), "item_id", "text"
        )
        size = octet_length("text") + _BYTES_PER_SLOT * self.k
        items = running_totals(
            items.filter("text IS NOT NULL"), [], ["item_id"], {"end": size}
        )
        items = materialize(
            items.select(
                "item_id", "text", floor((col("end") - size) / self.block_bytes)
            )
        )
        items = items.toDF("item_id", "text", "block")
        rankings = [
            self._rank_block(items.filter(col("block") == block).toArrow(), docs)
            for (block,) in items.select("block").distinct().collect()
        ]
        return union_all(
            [create_summary_df(docs.sparkSession, [], _RANKINGS_SCHEMA), *rankings]
        )

    def _rank_block(self, items: pa.Table, docs: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        texts = items["text"].combine_chunks()
        vocabulary = tokenize_terms(texts)[0].unique()
        with ScratchDir(spark) as scratch:
            vectorize = partial(
                _vectorize_documents, spark.sparkContext.broadcast(vocabulary)
            )
            vectors = scratch.table(
                map_slices(docs, vectorize, _TERM_COUNTS_SCHEMA).filter("n_terms > 0")
            )
            stats = _CorpusStats(*vectors.agg(count("*"), F.sum("n_terms")).first())
            doc_freqs = (
                vectors.select(explode("terms").alias("term"))
                .groupBy("term")
                .count()
                .toArrow()
            )
            weights = np.zeros(len(vocabulary), np.int64)
            weights[doc_freqs["term"].to_numpy()] = list(
                map(stats.weight, doc_freqs["count"].to_pylist())
            )
            _, item_terms, _ = _count_terms(vocabulary, texts)
            term_ids = item_terms.flatten().to_numpy()
            tree = MaxWeightTree.of(
                item_terms.value_lengths().to_numpy(), term_ids, weights[term_ids]
            )
            top_k = self._search_in_waves(
                spark.sparkContext.broadcast(tree),
                stats,
                vectors.filter("size(terms) > 0"),
            )
        ids = pa.table(
            {"item": np.arange(len(items), dtype=np.int32), "item_id": items["item_id"]}
        )
        return top_k.join(broadcast(spark.createDataFrame(ids)), "item").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _search_in_waves(
        self, item_tree: Broadcast, stats: _CorpusStats, vectors: DataFrame
    ) -> DataFrame:
        bucket = pmod(xxhash64("doc_id"), lit(_SEARCH_ROUND_BOUNDS[-1]))
        rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("score"), "doc_id")
        )
        top_k = create_summary_df(vectors.sparkSession, [], _HITS_SCHEMA)
        thresholds = np.ones(len(item_tree.value.vectors), np.int64)
        for start_bucket, end_bucket in pairwise(_SEARCH_ROUND_BOUNDS):
            search = partial(
                self._search_partition, item_tree, stats, thresholds.copy()
            )
            hits = vectors.filter(
                bucket.between(start_bucket, end_bucket - 1)
            ).mapInArrow(search, _HITS_SCHEMA)
            top_k = hits.unionByName(top_k.drop("rank")).withColumn("rank", rank)
            top_k = materialize(top_k.filter(col("rank") <= self.k))
            kth_hits = top_k.filter(col("rank") == self.k).toArrow()
            thresholds[kth_hits["item"].to_numpy()] = kth_hits["score"].to_numpy()
        return top_k

    def _search_partition(
        self,
        item_tree: Broadcast,
        stats: _CorpusStats,
        thresholds: np.ndarray,
        batches: Batches,
    ) -> Batches:
        rankings = TopKRankings(item_tree.value, self.k, thresholds)
        for docs in _coalesce_batches(batches):
            lengths = docs["terms"].value_lengths().to_numpy()
            counts = docs["counts"].flatten().to_numpy()
            relative_lengths = stats.relative_lengths(
                docs["n_terms"].to_numpy(), self.b_percent
            )
            length_norms = np.repeat(
                self.k1_tenths * (100 - self.b_percent + relative_lengths), lengths
            )
            impacts = (
                np.int64(10**9) * counts // (np.int64(1000) * counts + length_norms)
            )
            doc_tree = MaxWeightTree.of(
                lengths, docs["terms"].flatten().to_numpy(), impacts
            )
            rankings.search(doc_tree, docs["doc_id"].to_numpy())
        columns = [
            rankings.item_numbers.astype(np.int32),
            rankings.doc_ids,
            rankings.scores,
        ]
        yield pa.record_batch(columns, ["item", "doc_id", "score"])
