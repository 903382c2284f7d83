"""Exact Jaccard self-join of word shingle sets, using recursive Voronoi partitioning of the metric space.

Unrelated documents are all at distance 1, so a small sample of pivots would not separate them. Instead, every
document defines a pivot: the shingles that first occur in it. The Jaccard distance from a set to the nearest subset
of a pivot is 1 minus the fraction of its shingles in that pivot. Pivots are disjoint, so one pass over the shingles
computes the distance from every document to every pivot.

By the triangle inequality, the distances from two matching documents to a pivot differ by at most the radius
(1 minus the threshold). Each document is assigned to the region of its nearest pivot (its home region) and
replicated to the window of every pivot at most two radii further away, so it is present in the home region of each
of its matches. A region too large for one task is partitioned recursively on the remaining pivots. Documents that
are not near any pivot share an outer region.

Documents assembled from common lines overlap slightly with many pivots, none of which separates them. Their regions
are repartitioned on new pivots, each consisting of one of the members' rarest shingles.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from nightledger.llm.components import with_components
from nightledger.llm.repeats import find_repeated_ngrams
from nightledger.llm.rows import deduplicate_by_id
from nightledger.llm.shingles import (
    all_links,
    describe_sets,
    shingle_grams,
    spanning_links,
    with_sets,
)
from nightledger.llm.workspace import ScratchDir, map_slices
from nightledger.operators.rows import union_all
from nightledger.scaling import (
    broadcast_if_small,
    join_lookup,
    materialize,
    disable_broadcast,
)

# Pivots with at most this share of a document's shingles are dropped, which bounds its replication factor.
_MIN_SHARE = 0.05
# Widens every window so that floating-point rounding never excludes a match.
_ROUNDING_TOLERANCE = 1e-9
# Per-document overhead, added to the shingle count to account for its row in a block's similarity matrix.
_DOCUMENT_WEIGHT = 1000
_NUM_ANCHORS = 16
# The outer region is joined recursively with new pivots if it holds at most this fraction of the documents.
_REPIVOT_THRESHOLD = 0.9
# A large region is diffuse if the pivots that define it cover less than this share of a member on average.
_MIN_COVERAGE = 0.5
_LINK_COLUMNS = ["doc_id", "other_id", "similarity"]


@dataclass(frozen=True)
class JaccardJoin:
    """Finds near-duplicate documents by the Jaccard similarity of their word shingle sets.

    Only ASCII letters are lowercased. A text shorter than one shingle uses its full word sequence as its only
    shingle; null or blank text has no shingles and matches nothing. Long texts are never truncated, and shingles are
    compared by 64-bit hash. Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum
    text. Other columns do not affect matching, and empty input yields empty output.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity (inclusive) for two documents to be linked.
        block_weight: Number of shingles a task compares at once. Does not affect the resulting groups.
        every_link: Whether to find all links between distinct sets, or only enough to connect each group. The groups
            are the same either way, but the number of links is quadratic in the size of a near-duplicate cluster.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_weight: int = 1_000_000
    every_link: bool = False

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def _radius(self) -> float:
        return 1 - self.threshold + _ROUNDING_TOLERANCE

    def links(self, docs: DataFrame) -> DataFrame:
        """Return matching pairs as ``doc_id``, ``other_id`` and ``similarity``.

        Documents with identical shingle sets are represented by the smallest id, and the rest are paired only with it.
        """
        docs = _prepare_documents(docs)
        return self._links(docs, self._sets(docs))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component."""
        docs = _prepare_documents(docs)
        sets = self._sets(docs)
        return with_components(
            sets.drop("digest"), "doc_id", self._links(docs, sets).drop("similarity")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each group, preserving all columns."""
        docs = deduplicate_by_id(docs, "doc_id", "text")
        duplicate_ids = materialize(
            self.groups(docs).filter("doc_id <> component_id").select("doc_id")
        )
        return docs.join(
            broadcast_if_small(duplicate_ids, duplicate_ids.count()),
            "doc_id",
            "left_anti",
        )

    def _sets(self, docs: DataFrame) -> DataFrame:
        describe = partial(describe_sets, self.shingle_words)
        return materialize(
            map_slices(docs, describe, "doc_id long, n_shingles long, digest binary")
        )

    def _links(self, docs: DataFrame, sets: DataFrame) -> DataFrame:
        """Link identical sets to one representative, then run the similarity join on the distinct sets only."""
        sets = sets.filter("n_shingles > 0")
        representatives = sets.groupBy("digest").agg(
            F.min("doc_id").alias("other_id"), count("*").alias("n_copies")
        )
        sets = join_lookup(
            sets,
            representatives.filter("n_copies > 1"),
            ["digest"],
            "left",
            salt_by=["doc_id"],
        )
        exact_links = (
            sets.filter("doc_id <> other_id")
            .withColumn("similarity", lit(1.0))
            .select(_LINK_COLUMNS)
        )
        distinct_sets = sets.filter("other_id IS NULL OR doc_id = other_id").select(
            "doc_id", "n_shingles"
        )
        with ScratchDir(docs.sparkSession) as scratch:
            return materialize(
                exact_links.union(self._join(docs, distinct_sets, scratch).distinct())
            )

    def _join(self, docs: DataFrame, sets: DataFrame, scratch: ScratchDir) -> DataFrame:
        repeats = find_repeated_ngrams(
            docs, partial(shingle_grams, self.shingle_words), scratch
        )
        members = scratch.table(
            self._divide(scratch.table(self._pivot_shares(sets, repeats)))
        )
        links = []
        is_large_outer = col("is_outer") & (col("n_blocks") > 1)
        outer_sets = members.filter(is_large_outer).select("doc_id", "n_shingles")
        if 0 < (n_outer := outer_sets.count()) <= _REPIVOT_THRESHOLD * sets.count():
            outer_docs = scratch.table(
                docs.join(
                    broadcast_if_small(outer_sets, n_outer), "doc_id", "left_semi"
                )
            )
            links.append(self._join(outer_docs, outer_sets, scratch))
            members = members.filter(~is_large_outer)
        needs_split = ~col("is_outer") & (col("n_blocks") > 1)
        leaves = members.filter(~needs_split)
        while not members.filter(needs_split).isEmpty():
            members = scratch.table(self._divide(members.filter(needs_split)))
            leaves = leaves.union(members.filter(~needs_split))
        leaves = self._redivide_diffuse(leaves, repeats, scratch)
        return union_all([*links, self._join_leaves(docs, leaves, repeats, scratch)])

    def _pivot_shares(self, sets: DataFrame, repeats: DataFrame) -> DataFrame:
        """Assign all documents to a single root region and list each one's ``pivots``, nearest first.

        A pair is found in the home region of its later document. If the share of a document in its own pivot exceeds
        the radius, it cannot match any earlier document, so it needs no home region and appears only as a replica.
        """
        pivot_counts = repeats.groupBy(
            "doc_id", col("source_id").alias("pivot")
        ).count()
        overlaps = pivot_counts.groupBy("doc_id").agg(
            F.sum("count").alias("n_borrowed"),
            collect_list(struct("count", "pivot")).alias("held"),
        )
        size = col("n_shingles")
        n_own = size - coalesce("n_borrowed", lit(0))
        own_pivot = array(struct(n_own.alias("count"), col("doc_id").alias("pivot")))
        shares = transform(
            coalesce(concat("held", own_pivot), own_pivot),
            lambda overlap: struct(
                (overlap["count"] / size).alias("share"),
                overlap["pivot"].alias("pivot"),
            ),
        )
        pivots = sort_array(
            F.filter(shares, lambda pivot: pivot["share"] > _MIN_SHARE), asc=False
        )
        return sets.join(disable_broadcast(overlaps), "doc_id", "left").select(
            lit(0).alias("region"),
            "doc_id",
            "n_shingles",
            pivots.alias("pivots"),
            (n_own / size <= self._radius).alias("at_home"),
            lit(0.0).alias("cover"),
        )

    def _n_blocks(self, condition: Column | bool = True) -> Column:
        """Return an aggregate for the number of blocks needed by rows matching ``condition`` (null if none match)."""
        return ceil(
            F.sum(when(lit(condition), col("n_shingles") + _DOCUMENT_WEIGHT))
            / self.block_weight
        )

    def _divide(self, members: DataFrame) -> DataFrame:
        """Split each region into Voronoi regions with their windows, keeping those that contain a candidate pair.

        A null pivot denotes the outer region. It is the home region of any document so far from every pivot that a
        matching document may have dropped the nearest one under ``_MIN_SHARE``.
        """
        nearest = get("pivots", 0)
        best_share = coalesce(nearest["share"], lit(0.0))
        home_pivot = when(best_share > self._radius + _MIN_SHARE, nearest["pivot"])
        windows = F.filter(
            "pivots", lambda pivot: pivot["share"] >= best_share - 2 * self._radius
        )["pivot"]
        in_outer_window = best_share <= 2 * self._radius + _MIN_SHARE
        windows = when(
            in_outer_window, array_append(windows, lit(None).cast("long"))
        ).otherwise(windows)
        chosen_share = get(
            F.filter("pivots", lambda pivot: pivot["pivot"] == col("chosen")), 0
        )["share"]
        partitioned = members.withColumn("chosen", explode(windows)).select(
            xxhash64("region", "chosen").alias("region"),
            "doc_id",
            "n_shingles",
            F.filter("pivots", lambda pivot: pivot["pivot"] != col("chosen")).alias(
                "pivots"
            ),
            (col("at_home") & home_pivot.eqNullSafe(col("chosen"))).alias("at_home"),
            (col("cover") + zeroifnull(chosen_share)).alias("cover"),
            col("chosen").isNull().alias("is_outer"),
        )
        regions = partitioned.groupBy("region").agg(
            self._n_blocks().alias("n_blocks"),
            (bool_or("at_home") & (count("*") > 1)).alias("has_pair"),
        )
        return join_lookup(
            partitioned,
            regions.filter("has_pair").drop("has_pair"),
            ["region"],
            "inner",
            ["doc_id"],
        )

    def _redivide_diffuse(
        self, leaves: DataFrame, repeats: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        """Pool diffuse regions with the regions that mostly overlap them, and repartition the pool on rare shingles.

        The original regions are kept if this does not reduce the number of candidate pairs, for example when the pool
        is a single cluster of near-duplicates.
        """
        coverage = (
            leaves.filter("n_blocks > 1")
            .groupBy("region")
            .agg(avg("cover").alias("mean_cover"))
        )
        if (
            diffuse_regions := coverage.filter(col("mean_cover") < _MIN_COVERAGE)
        ).isEmpty():
            return leaves
        diffuse_docs = join_lookup(
            leaves, diffuse_regions, ["region"], "inner", salt_by=["doc_id"]
        )
        diffuse_docs = diffuse_docs.selectExpr(
            "doc_id", "true AS is_scattered"
        ).distinct()
        regions = leaves.join(
            disable_broadcast(diffuse_docs), "doc_id", "left"
        ).groupBy("region")
        regions = regions.agg(
            (2 * count("is_scattered") >= count("*")).alias("is_pooled")
        )
        leaves = scratch.table(
            join_lookup(leaves, regions, ["region"], "inner", salt_by=["doc_id"])
        )
        pool = scratch.table(
            leaves.filter("is_pooled").select("doc_id", "n_shingles").distinct()
        )
        repartitioned = scratch.table(self._rare_regions(pool, repeats, scratch))
        if _count_candidate_pairs(repartitioned) >= _count_candidate_pairs(
            leaves.filter("is_pooled")
        ):
            return leaves
        return union_all([leaves.filter("NOT is_pooled"), repartitioned])

    def _rare_regions(
        self, pool: DataFrame, repeats: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        """Build single-shingle regions by prefix filtering, so that every matching pair in the pool shares a region.

        Each set is ordered rarest shingle first. Every shingle before the first one that two documents share adds to
        their distance. For a matching pair, that shingle is therefore within one radius of the start of both sets,
        which defines the window, and within about half a radius in the smaller set, which defines its home region.
        Shingles with identical members are merged into one region.
        """
        doc_ids = explode(array("doc_id", "source_id")).alias("doc_id")
        postings = repeats.select(
            doc_ids, struct("source_id", "source_position").alias("shingle")
        )
        postings = scratch.table(
            join_lookup(
                postings, pool, ["doc_id"], "inner", salt_by=["shingle"]
            ).distinct()
        )
        shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
        postings = join_lookup(
            postings, shared_shingles, ["shingle"], "inner", salt_by=["doc_id"]
        )
        suffix_length = row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
        )
        prefixes = postings.withColumn("skipped", 1 - suffix_length / col("n_shingles"))
        prefixes = scratch.table(prefixes.filter(col("skipped") <= self._radius))
        regions = prefixes.groupBy("shingle").agg(
            bit_xor(xxhash64("doc_id")).alias("region"),
            self._n_blocks().alias("n_blocks"),
            (
                (count("*") > 1)
                & (F.min("skipped") <= self._radius / (2 - self._radius))
            ).alias("has_pair"),
        )
        regions = (
            regions.filter("has_pair")
            .groupBy("region", "n_blocks")
            .agg(F.min("shingle").alias("shingle"))
        )
        members = join_lookup(
            prefixes, regions, ["shingle"], "inner", salt_by=["doc_id"]
        )
        return members.select("region", "doc_id", "n_shingles", "n_blocks")

    def _join_leaves(
        self,
        docs: DataFrame,
        leaves: DataFrame,
        repeats: DataFrame,
        scratch: ScratchDir,
    ) -> DataFrame:
        """Compare the sets within each leaf region. Most regions fit in a single block.

        A region that no pivot can split is a cluster of near-duplicates. It is hashed into blocks, and the same few
        anchor documents are replicated to every block. Documents connected to the anchors are known to form one group
        and need no further comparison with each other. Only the unanchored documents (``is_loose``) are compared
        across blocks.
        """
        leaves = leaves.select("region", "doc_id", "n_shingles", "n_blocks")
        candidate_docs = docs.join(broadcast_if_small(leaves, leaves.count()), "doc_id")
        schema = (
            "doc_id long, region long, n_shingles long, n_blocks long, shingles binary"
        )
        members = scratch.table(
            map_slices(candidate_docs, partial(with_sets, self.shingle_words), schema)
        )
        if self.every_link:
            return self._compare_all(members, members).select(_LINK_COLUMNS)
        sample_rank = row_number().over(
            Window.partitionBy("region").orderBy(xxhash64("doc_id"), "doc_id")
        )
        anchors = (
            members.filter("n_blocks > 1")
            .withColumn("draw", sample_rank)
            .filter(col("draw") <= _NUM_ANCHORS)
        )
        results = self._compare(
            members.withColumns(
                {"block": _hash_salt("n_blocks"), "role": lit("member")}
            ),
            anchors.withColumn("block", _explode_salts("n_blocks")).withColumn(
                "role", lit("anchor")
            ),
        )
        results = scratch.table(results)
        unanchored = results.filter("is_loose").select("region", "doc_id", "is_loose")
        if not unanchored.isEmpty():
            results = results.union(
                self._compare_loose(members.filter("n_blocks > 1"), unanchored, repeats)
            )
        return results.filter("other_id IS NOT NULL").select(_LINK_COLUMNS)

    def _compare_loose(
        self, clusters: DataFrame, unanchored: DataFrame, repeats: DataFrame
    ) -> DataFrame:
        """Compare unanchored documents with the members of their cluster that could be within the radius.

        Shingles unique to a document add to its distance from every other member. If their share exceeds the radius,
        the document has no match. In any matching pair, at least one document is central, meaning it could match a
        peer with just as many unique shingles. This prunes pages that fill the same template with different words
        without comparing them.
        """
        member_ids = broadcast_if_small(
            clusters.select("doc_id"), n_members := clusters.count()
        )
        positions = stack(
            lit(2), "doc_id", "position", "source_id", "source_position"
        ).alias("doc_id", "position")
        shared_counts = (
            repeats.join(member_ids, "doc_id", "left_semi")
            .select(positions)
            .distinct()
            .groupBy("doc_id")
            .count()
        )
        size = col("n_shingles")
        n_shared = col("count")
        min_similarity = 1 - self._radius
        candidates = clusters.select("region", "doc_id", "n_shingles").join(
            disable_broadcast(shared_counts), "doc_id"
        )
        candidates = candidates.filter(n_shared >= min_similarity * size).join(
            disable_broadcast(unanchored), ["region", "doc_id"], "left"
        )
        is_central = (n_shared >= min_similarity * (2 * size - n_shared)).alias(
            "is_central"
        )
        candidates = materialize(
            candidates.select("region", "doc_id", "is_loose", is_central)
        )
        clusters = clusters.join(
            broadcast_if_small(candidates, n_members), ["region", "doc_id"]
        )
        probes = clusters.filter("is_loose").withColumn(
            "meets_central", explode(lit([True, False]))
        )
        return self._compare_all(
            probes.filter("meets_central OR is_central").withColumn(
                "region", xxhash64("region", "meets_central")
            ),
            clusters.withColumn("region", xxhash64("region", "is_central")),
        )

    def _compare_all(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Salt both sides of each region into block-sized buckets and compare every probe and target bucket pair."""
        rows = probes.withColumn("role", lit("probe")), targets.withColumn(
            "role", lit("target")
        )
        rows = union_all(rows)
        is_probe = col("role") == "probe"
        grid_sizes = rows.groupBy("region").agg(
            self._n_blocks(is_probe).alias("n_rows"),
            self._n_blocks(~is_probe).alias("n_columns"),
        )
        rows = join_lookup(
            rows, grid_sizes.dropna(), ["region"], "inner", salt_by=["doc_id"]
        )
        probes = (
            rows.filter(is_probe)
            .withColumn("row", _hash_salt("n_rows"))
            .withColumn("column", _explode_salts("n_columns"))
        )
        targets = (
            rows.filter(~is_probe)
            .withColumn("row", _explode_salts("n_rows"))
            .withColumn("column", _hash_salt("n_columns"))
        )
        block = col("row") * col("n_columns") + col("column")
        return self._compare(
            probes.withColumn("block", block), targets.withColumn("block", block)
        )

    def _compare(self, *sides: DataFrame) -> DataFrame:
        rows = union_all(
            side.select("region", "block", "role", "doc_id", "shingles")
            for side in sides
        )
        join_block = partial(
            all_links if self.every_link else spanning_links, threshold=self.threshold
        )
        return rows.groupBy("region", "block").applyInArrow(
            lambda block: join_block(block),
            "region long, doc_id long, other_id long, similarity double, is_loose boolean",
        )


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )


def _count_candidate_pairs(members: DataFrame) -> float:
    return (
        members.groupBy("region")
        .count()
        .selectExpr("sum(count / 2 * (count - 1))")
        .first()[0]
        or 0
    )


def _hash_salt(n_salts_col: str) -> Column:
    return pmod(xxhash64("doc_id", lit(n_salts_col)), n_salts_col)


def _explode_salts(n_salts_col: str) -> Column:
    return explode(sequence(lit(0), col(n_salts_col) - 1))
