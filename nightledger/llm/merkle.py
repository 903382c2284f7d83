"""Merkle manifest of a corpus: a root digest that commits to every row, and a short inclusion proof for each row.

Each source has its own tree, whose leaves are its rows ordered by ``doc_id``. The roots of these trees, the
*subroots*, are ordered by source and form the leaves of the top tree. In every tree, each group of ``fan_out``
consecutive nodes has the SHA-256 of their hex digests as its parent, up to a single root. A source can therefore be
verified or replaced independently.

Proofs are computed by pointer jumping. Each node starts with its parent and one *segment*: its left and right
siblings. A self-join then points every node at its ancestor's ancestor and appends the ancestor's segments, doubling
the distance covered, so a tree of depth d takes log2(d) joins. Leaves make up most of the nodes and are never
ancestors, so they are joined just once at the end, and complete proofs are never shuffled.

Only built-in Spark functions are used. Rows within a source are numbered using range partitioning, and no group has
more than ``fan_out`` rows.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    nullif,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from nightledger import folders
from nightledger.llm.workspace import written
from nightledger.operators.rows import running_totals, union_all
from nightledger.scaling import join_lookup, materialize, disable_broadcast

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16

# Name of the top tree. Source trees are named ":<source>", or "" for the null source, so names cannot collide.
_TOP_TREE = "top"
# Sentinel level in the key of a top-tree leaf. Each such leaf is the parent of a subroot and has the same digest.
_LEAF_POSITION_LEVEL = -1
_NODES_PER_TASK = 20_000
_SEGMENTS_TYPE = "array<struct<left: string, right: string>>"


def _sha256(text: Column) -> Column:
    return sha2(text, 256)


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the digest of a row. Each field is encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return _sha256(concat(*(coalesce(field, lit("-")) for field in length_prefixed)))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root digest from a leaf and its proof. This is all a consumer needs to verify a single row."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: _sha256(concat(step["left"], digest, step["right"])),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return _sha256(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        )
    )


def _node_key(level: Column, position: Column) -> Column:
    return struct(
        col("tree"),
        level.cast("int").alias("level"),
        position.cast("long").alias("place"),
    )


def _partition_by_node_count(df: DataFrame, n_nodes: int) -> DataFrame:
    """Coalesce in proportion to ``n_nodes``. Each level is a fraction of the one below, so it needs fewer tasks."""
    return df.coalesce(n_nodes // _NODES_PER_TASK + 1)


def _with_tree_positions(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``place``, each row's 0-based position within its ``tree``, and ``last_place``, that tree's last position."""
    numbered = _partition_by_node_count(
        running_totals(df, ["tree"], order_by, {"n": lit(1)}), df.count()
    )
    return materialize(
        numbered.selectExpr(*df.columns, "n - 1 AS place", "n_total - 1 AS last_place")
    )


def _levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """Build all tree levels bottom-up from the numbered leaves, adding ``node`` and ``parent`` keys to each node."""
    levels, (n_nodes, max_position) = [leaves], leaves.agg(
        count("*"), F.max("last_place")
    ).first()
    parent_position_cols = [
        expr(f"{name} div {fan_out}").alias(name) for name in ("place", "last_place")
    ]
    while max_position:
        children = sort_array(collect_list(struct("place", "digest")))["digest"].alias(
            "children"
        )
        parents = (
            levels[-1]
            .filter("last_place > 0")
            .groupBy("tree", *parent_position_cols)
            .agg(children)
        )
        parents = parents.withColumn("digest", _sha256(array_join("children", "")))
        levels.append(materialize(_partition_by_node_count(parents, n_nodes)))
        n_nodes = levels[-1].count()
        max_position = max_position // fan_out
    level = col("level")
    is_root = col("last_place") == 0
    parent = when(is_root, _node_key(lit(_LEAF_POSITION_LEVEL), lit(0))).otherwise(
        _node_key(level + 1, parent_position_cols[0])
    )
    key_cols = {"node": _node_key(level, col("place")), "parent": parent}
    return [
        nodes.withColumn("level", lit(index)).withColumns(key_cols)
        for index, nodes in enumerate(levels)
    ]


def _proof_segments(siblings: Column, index: Column) -> Column:
    """Return a one-segment array for the node at ``index`` in ``siblings``, or an empty array for a tree's root."""
    index = index.cast("int")
    left = F.slice(siblings, 1, index)
    right = F.slice(siblings, index + 2, size(siblings))
    segment = struct(
        array_join(left, "").alias("left"), array_join(right, "").alias("right")
    )
    return when(col("last_place") > 0, array(segment)).otherwise(
        array().cast(_SEGMENTS_TYPE)
    )


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest.

    Attributes:
        root: root digest of the whole corpus, or None if the corpus is empty.
        depth: maximum number of steps from an inner node to the root.
        leaves: the ``doc_id``, ``digest`` and tree position of each corpus row.
        nodes: the inner nodes. A node's ``height`` is an upper bound on its distance from any inner descendant.
    """

    root: str | None
    fields: Sequence[str]
    fan_out: int
    depth: int
    leaves: DataFrame
    nodes: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        fan_out: int = FAN_OUT,
    ) -> Self:
        """Hash the ``fields`` of every row and write the trees as a new version at ``path``. No text is shuffled.

        Every row becomes a leaf regardless of text length, and duplicate rows become duplicate leaves. Null ids sort
        first, and rows with the same id are ordered by digest. Null and empty fields hash differently. The null
        source has its own tree and sorts first. Other columns are ignored. Empty input gives a manifest with no root.
        """
        if fan_out < 2:
            raise ValueError(
                f"A node needs room for at least two children, not {fan_out}"
            )
        spark = docs.sparkSession
        tree = coalesce(concat(lit(":"), col("source").cast("string")), lit("")).alias(
            "tree"
        )
        digests = materialize(
            docs.select(tree, "doc_id", leaf_digest(fields).alias("digest"))
        )
        leaves, *source_levels = _levels(
            _with_tree_positions(digests, "doc_id", "digest"), fan_out
        )

        subroots = union_all([leaves, *source_levels]).filter("last_place = 0")
        subroots = subroots.selectExpr(
            f"'{_TOP_TREE}' AS tree", "tree AS source", "parent AS seat", "digest"
        )
        top_leaves, *top_levels = _levels(
            _with_tree_positions(subroots, "source"), fan_out
        )
        top_leaves = top_leaves.withColumns(
            {"node": col("seat"), "subroot": col("digest")}
        )
        inner_levels = [
            level.withColumn("height", lit(height))
            for height, level in enumerate([*source_levels, top_leaves, *top_levels])
        ]
        null_children = lit(None).cast("array<string>")
        nodes = union_all(
            [*inner_levels, top_leaves.limit(0).withColumn("children", null_children)]
        )
        is_root = (col("tree") == _TOP_TREE) & (col("last_place") == 0)
        nodes = nodes.withColumn(
            "parent", when(is_root, col("node")).otherwise(col("parent"))
        )

        common_cols = ["digest", "parent", "place", "last_place"]
        with folders.new_version(spark, str(path)) as folder:
            written(leaves.select("doc_id", *common_cols), f"{folder}/leaves")
            nodes = written(
                nodes.select("node", *common_cols, "height", "subroot", "children"),
                f"{folder}/nodes",
            )
            root = nodes.filter("node = parent").agg(F.max("digest")).first()[0]
            metadata = {
                "root": root,
                "fields": list(fields),
                "fan_out": fan_out,
                "depth": len(inner_levels) - 1,
            }
            folders.write_text(
                spark, f"{folder}/manifest.json", json.dumps(metadata, indent=2)
            )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest version written by :meth:`build`."""
        folder = folders.get_latest_version_path(spark, str(path))
        tables = {
            name: spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "nodes")
        }
        return cls(
            **json.loads(folders.read_text(spark, f"{folder}/manifest.json")), **tables
        )

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` per leaf; see :func:`compute_root_from_proof`."""
        return self._with_proofs(self.leaves)

    def audit(self, replica: DataFrame) -> DataFrame:
        """Verify a replica of the corpus. Return :meth:`proofs` plus the recomputed ``folded_root`` and ``verified``.

        Each leaf is checked against an identical replica row if there is one, and otherwise against the row with the
        same id and the smallest digest. If the id is missing, ``folded_root`` is null. For rows that exist only in
        the replica, see :meth:`foreign_rows`.
        """
        join_key = coalesce(col("doc_id").cast("string"), lit("")).alias("key")
        digests = materialize(
            replica.select(join_key, leaf_digest(self.fields).alias("digest"))
        )
        digests = materialize(
            _partition_by_node_count(digests.distinct(), n_digests := digests.count())
        )
        by_id = digests.groupBy("key").agg(
            F.min("digest").alias("least"), count("*").alias("n_versions")
        )
        by_id = materialize(_partition_by_node_count(by_id, n_digests))
        leaves = join_lookup(
            self.leaves.select("*", join_key),
            by_id.drop("n_versions"),
            ["key"],
            "left",
            ["place"],
        )
        conflicts = join_lookup(
            digests,
            by_id.filter("n_versions > 1"),
            ["key"],
            "inner",
            salt_by=["digest"],
        )
        leaves = join_lookup(
            leaves,
            conflicts.selectExpr("digest", "digest AS equal"),
            ["digest"],
            "left",
            ["place"],
        )
        proofs = self._with_proofs(
            leaves.withColumn("found", coalesce("equal", "least")), "found"
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof("found", "proof")
        ).drop("found")
        return recomputed.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def foreign_rows(self, replica: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``digest`` of each distinct replica row that is not in the manifest."""
        digests = replica.select(
            "doc_id", leaf_digest(self.fields).alias("digest")
        ).distinct()
        return digests.join(
            self.leaves.select("digest").distinct(), "digest", "left_anti"
        ).select(digests.columns)

    def changes_since(self, previous: Self) -> DataFrame:
        """Diff against a previous manifest without reading any text. Return ``source``, ``doc_id`` and ``change``.

        ``change`` is ``added``, ``removed`` or ``changed``. A row that moved between sources is removed from the old
        one and added to the new one. Rows with the same id, including null, are grouped and reported as changed if
        some were added and others removed. Sources with the same subroot in both manifests are skipped.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError(
                f"The manifests digest different fields: {self.fields} and {previous.fields}"
            )

        def diff_row_counts(new: DataFrame, old: DataFrame) -> DataFrame:
            signed = new.withColumn("n", lit(1)).union(old.withColumn("n", lit(-1)))
            return (
                signed.groupBy(new.columns).agg(F.sum("n").alias("n")).filter("n != 0")
            )

        subroots = (
            manifest.nodes.filter("subroot IS NOT NULL").select("node.tree", "subroot")
            for manifest in (self, previous)
        )
        changed_trees = diff_row_counts(*subroots).select("tree").distinct()
        leaves = (
            manifest.leaves.select("parent.tree", "doc_id", "digest")
            for manifest in (self, previous)
        )
        leaf_diff = diff_row_counts(
            *(
                join_lookup(df, changed_trees, ["tree"], "left_semi", ["digest"])
                for df in leaves
            )
        )
        change = (
            when(F.min("n") > 0, "added")
            .when(F.max("n") < 0, "removed")
            .otherwise("changed")
        )
        source = substr(nullif("tree", lit("")), lit(2)).alias("source")
        return leaf_diff.groupBy(source, "doc_id").agg(change.alias("change"))

    def _paths(self) -> DataFrame:
        """Return each inner node's proof ``segments`` up to the root, and the ``subroot`` on that path."""
        window = Window.partitionBy("parent", col("node") == col("parent")).orderBy(
            "place"
        )
        siblings = collect_list("digest").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        segments = _proof_segments(col("siblings"), col("place") % self.fan_out).alias(
            "segments"
        )
        paths = _partition_by_node_count(
            self.nodes.withColumn("siblings", siblings), self.nodes.count()
        )
        paths = paths.select(
            "node", "height", col("parent").alias("ancestor"), segments, "subroot"
        )
        distance = 1
        while distance <= self.depth:
            paths = materialize(paths)
            ancestor_paths = paths.filter(
                col("height") >= min(distance, self.depth)
            ).drop("height")
            ancestor_paths = ancestor_paths.toDF("ancestor", "further", "rest", "above")
            paths = join_lookup(
                paths, ancestor_paths, ["ancestor"], "inner", salt_by=["node"]
            ).selectExpr(
                "node",
                "height",
                "further AS ancestor",
                "concat(segments, rest) AS segments",
                "coalesce(subroot, above) AS subroot",
            )
            distance *= 2
        return paths.select("node", "segments", "subroot")

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        """Join leaves to their parents' paths. A parent has at most ``fan_out`` leaves, so no salting is needed."""
        parents = self._paths().join(
            disable_broadcast(self.nodes.select("node", "children")), "node"
        )
        leaf_segments = _proof_segments(col("children"), col("place") % self.fan_out)
        return leaves.join(
            disable_broadcast(parents.withColumnRenamed("node", "parent")), "parent"
        ).select(
            "doc_id",
            col("digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            concat(leaf_segments, "segments").alias("proof"),
            *extra_cols,
        )
