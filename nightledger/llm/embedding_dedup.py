"""Near-duplicate detection for embeddings, using one HNSW graph per shard."""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sha2,
    size,
    unhex,
    xxhash64,
)

from nightledger.llm.arrays import lengths_to_offsets
from nightledger.llm.components import with_components
from nightledger.llm.hnsw import HnswGraph
from nightledger.llm.rows import deduplicate_by_id
from nightledger.llm.shard_search import (
    RecallAudit,
    Shard,
    find_links_between,
    l2_normalize,
    union_sets,
)
from nightledger.llm.workspace import ScratchDir, prepare_workers
from nightledger.operators.rows import union_all
from nightledger.scaling import join_lookup, materialize, disable_broadcast

# Search results per vector: link count, a representative of its component, and the audited recall and beam width.
_RESULT_COLUMN_TYPES = {
    "n_links": "long",
    "root_id": "long",
    "recall": "double",
    "beam": "long",
}


@dataclass(frozen=True)
class EmbeddingDedup:
    """Clusters vectors whose cosine similarity meets a threshold.

    Exact duplicates are indexed once, with a count. Distinct vectors are hash-partitioned into shards, which also
    splits up dense clusters of near duplicates, and each shard gets an HNSW graph. Every vector then queries every
    shard, with a beam that is widened until a recall audit against brute force passes. Each link is verified in double
    precision. A query that hits a dense cluster follows graph edges until it has covered the cluster. Tasks return
    only counts and a spanning forest, never all pairs in a cluster. Cost scales with the number of vectors times the
    number of shards, so shards should be as large as task memory allows. Shard pairs are compared in multiple passes,
    so the shuffle never holds more than two copies of the index.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, get no links. Vectors of
    different dimensions are never linked. Rows with a null id are dropped, duplicate ids keep the greatest vector,
    and extra columns are ignored. Empty input produces empty output.

    Attributes:
        threshold: the minimum cosine similarity for a link.
        least_recall: the minimum recall per audit, measured in one direction on links just above the threshold.
        audit_probes: the number of sampled queries per audit; the same number of synthetic queries is added.
        degree: the maximum number of neighbours per node in each layer.
        beam: the beam width used to build a graph, and the initial width for an audit.
        shard_values: the target number of vector elements and neighbour ids per shard. A task needs ~40 bytes each.
        least_shards: the minimum number of shards, so that a small table is still indexed in parallel.
    """

    threshold: float = 0.95
    least_recall: float = 0.95
    audit_probes: int = 256
    degree: int = 32
    beam: int = 32
    shard_values: int = 8_000_000
    least_shards: int = 4

    def __post_init__(self):
        if not -1 < self.threshold < 1 or self.least_recall > 1 or self.degree < 2:
            raise ValueError(
                "The threshold must lie between -1 and 1, the recall be at most 1, the degree at least 2"
            )

    def groups(self, embeddings_df: DataFrame) -> DataFrame:
        """Return one row per vector with ``vec_id``, ``n_links``, ``component_id``, ``kept`` and search metrics.

        ``audited_recall`` is the minimum recall across the audits involving the vector's shard, or null if none of
        them produced a measurement. ``beam`` is the maximum beam width those audits required.
        """
        prepare_workers(embeddings_df.sparkSession)
        vectors_df = deduplicate_by_id(
            embeddings_df.select(col("vec_id").cast("long"), "embedding"),
            "vec_id",
            "embedding",
        )
        is_valid = forall("embedding", lambda x: F.abs(x) < float("inf")) & exists(
            "embedding", lambda x: x != 0
        )
        digest = unhex(sha2(col("embedding").cast("string"), 256))
        with ScratchDir(embeddings_df.sparkSession) as scratch:
            valid_df = scratch.table(
                vectors_df.filter(is_valid).withColumn("digest", digest)
            )
            exact_groups_df = valid_df.groupBy("digest").agg(
                F.min("vec_id").alias("first_id"), count("*").alias("n_equal")
            )
            valid_df = join_lookup(
                valid_df, exact_groups_df, ["digest"], "inner", salt_by=["vec_id"]
            )
            results_df = self._search(
                valid_df.filter("vec_id = first_id"), scratch
            ).withColumnRenamed("vec_id", "first_id")
            components_df = with_components(
                _totals(results_df),
                "first_id",
                results_df.select("first_id", "root_id"),
            )
            members_df = valid_df.select("vec_id", "first_id", "n_equal")
            labelled_df = materialize(
                join_lookup(
                    members_df, components_df, ["first_id"], "inner", salt_by=["vec_id"]
                )
            )
        component_id = coalesce("component_id", "vec_id")
        return vectors_df.join(disable_broadcast(labelled_df), "vec_id", "left").select(
            "vec_id",
            coalesce(col("n_links") + col("n_equal") - 1, lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
            "audited_recall",
            "beam",
        )

    def _search(self, distinct_df: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Build and persist the per-shard graphs, then search every pair of shards in both directions."""
        n_values = (
            distinct_df.agg(F.sum(size("embedding") + self.degree)).first()[0] or 0
        )
        n_shards = max(self.least_shards, ceil(n_values / self.shard_values))
        shard_id = pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
        sharded_df = distinct_df.select(
            "vec_id",
            "n_equal",
            "embedding",
            shard_id.alias("shard"),
            size("embedding").alias("length"),
        )
        shards = sharded_df.repartitionById(n_shards, "shard").groupBy(
            "shard", "length"
        )
        result_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
        )
        schema = f"{sharded_df.schema.toNullable().toDDL()}, node int, neighbours array<array<int>>, {result_ddl}"
        index_df = scratch.table(
            shards.applyInArrow(lambda table: self._index(table), schema)
        )

        result_dfs = [index_df.select("shard", "vec_id", *_RESULT_COLUMN_TYPES)]
        for offset in range(1, n_shards // 2 + 1):
            shard_pairs = _group_shard_pairs(
                index_df.drop("n_links", "recall", "beam"), n_shards, offset
            )
            pair_results_df = shard_pairs.applyInArrow(
                lambda table: self._meet(table), f"shard int, vec_id long, {result_ddl}"
            )
            result_dfs.append(scratch.table(pair_results_df))
        return union_all(result_dfs)

    def _index(self, table: pa.Table) -> pa.Table:
        """Build a shard's graph, count the links within the shard and merge linked vectors with union-find."""
        table = table.sort_by("vec_id").take(
            np.random.default_rng(0).permutation(len(table))
        )
        vectors = l2_normalize(table["embedding"])
        duplicate_counts = table["n_equal"].to_numpy()
        shard = Shard(
            vectors, HnswGraph.build(vectors, self.degree, self.beam), self.threshold
        )
        audit = shard.audit(vectors, self.beam, self.audit_probes, self.least_recall)
        n_links = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for src, dst in find_links_between(shard, shard, audit.beam, audit.beam):
            _add_links(n_links, roots, duplicate_counts, src[src < dst], dst[src < dst])
        new_columns = {
            "node": np.arange(len(table), dtype=np.int32),
            "neighbours": _neighbour_lists(shard.graph),
            **_build_result_columns(
                n_links, table["vec_id"].to_numpy()[roots], [audit]
            ),
        }
        return pa.table(dict(zip(table.column_names, table.columns)) | new_columns)

    def _meet(self, table: pa.Table) -> pa.Table:
        """Count the links between two shards and merge the linked components.

        Components within each shard are already known, so only their roots are linked to other components. Vectors
        with no new results are omitted, except for the first node of each shard, which carries the audit metrics.
        """
        table = table.sort_by([("shard", "ascending"), ("node", "ascending")])
        shard_ids, vec_ids, duplicate_counts = (
            table[name].to_numpy() for name in ("shard", "vec_id", "n_equal")
        )
        local_roots = (
            pc.index_in(table["root_id"], table["vec_id"]).to_numpy().astype(np.int64)
        )
        n_left = int((shard_ids == shard_ids[0]).sum())
        n_links = np.zeros(len(table), np.int64)
        roots = local_roots.copy()
        audits = []
        if n_left < len(table):
            left = Shard.read(table[:n_left], self.threshold)
            right = Shard.read(table[n_left:], self.threshold)
            audits = [
                target_shard.audit(
                    query_shard.vectors, self.beam, self.audit_probes, self.least_recall
                )
                for target_shard, query_shard in ((left, right), (right, left))
            ]
            for src, dst in find_links_between(
                left, right, audits[0].beam, audits[1].beam
            ):
                _add_links(n_links, roots, duplicate_counts, src, dst + n_left)
        root_ids = np.where(
            local_roots == np.arange(len(table)), vec_ids[roots], vec_ids
        )
        results = pa.table(
            {
                "shard": shard_ids,
                "vec_id": vec_ids,
                **_build_result_columns(n_links, root_ids, audits),
            }
        )
        return results.filter(
            (n_links > 0) | (root_ids != vec_ids) | (table["node"].to_numpy() == 0)
        )


def _group_shard_pairs(index_df: DataFrame, n_shards: int, offset: int) -> GroupedData:
    """Pair shard i with shard ``(i + offset) % n_shards``. Shards exactly ``n_shards / 2`` apart are paired once."""
    n_pairs = offset if 2 * offset == n_shards else n_shards
    pair_ids = array(
        *(pmod(col("shard") - shift, lit(n_pairs)) for shift in (0, offset))
    )
    paired_df = index_df.withColumn("meeting", explode(array_distinct(pair_ids)))
    return paired_df.repartitionById(n_pairs, "meeting").groupBy("meeting", "length")


def _totals(results_df: DataFrame) -> DataFrame:
    """Sum each vector's links across all searches and add its shard's minimum recall and maximum beam width."""
    link_counts_df = results_df.groupBy("shard", "first_id").agg(
        F.sum("n_links").alias("n_links")
    )
    audits_df = results_df.groupBy("shard").agg(
        F.min("recall").alias("audited_recall"), F.max("beam").alias("beam")
    )
    return join_lookup(
        link_counts_df, audits_df, ["shard"], "inner", salt_by=["first_id"]
    )


def _neighbour_lists(graph: HnswGraph) -> pa.Array:
    """Return each node's adjacency lists, one for every layer that contains the node."""
    node_ids = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
    adjacency = np.vstack(graph.layers)[np.argsort(node_ids, kind="stable")]
    adjacency = pa.ListArray.from_arrays(
        np.arange(len(adjacency) + 1) * adjacency.shape[1], adjacency.ravel()
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(node_ids)), adjacency
    )


def _add_links(
    n_links: np.ndarray,
    roots: np.ndarray,
    duplicate_counts: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
) -> None:
    np.add.at(n_links, src, duplicate_counts[dst])
    np.add.at(n_links, dst, duplicate_counts[src])
    union_sets(roots, src, dst)


def _build_result_columns(
    n_links: np.ndarray, root_ids: np.ndarray, audits: list[RecallAudit]
) -> dict[str, np.ndarray | pa.Array]:
    min_recall = min(
        (audit.recall for audit in audits if audit.recall is not None), default=None
    )
    return {
        "n_links": n_links,
        "root_id": root_ids,
        "recall": pa.repeat(pa.scalar(min_recall, pa.float64()), len(n_links)),
        "beam": np.full(len(n_links), max((audit.beam for audit in audits), default=0)),
    }
