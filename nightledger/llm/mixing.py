"""Mixing sources to target weights by systematic sampling, with built-in functions only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from nightledger.llm.rows import deduplicate_by_id, with_global_rank
from nightledger.llm.words import WORD_PATTERN
from nightledger.scaling import broadcast_if_small, join_lookup, materialize

# Offsets lie on a grid this fine, so that adding one to a whole number of copies never rounds.
_OFFSET_STEPS = 1 << 16


@dataclass(frozen=True)
class Mixture:
    """How many words to take from each source, and which documents supply them.

    The documents of a source stand in a line, ordered by size. Their expected copies are summed along it, one
    random offset is added, and a document is emitted once for every integer that the sum crosses on its stretch.
    Thanks to the order, a source misses its target by less than the size of its largest document.

    A null or blank text has size 0, a source without words has target 0 and is not emitted, and the null source is
    a source like any other. Texts of any length are counted whole. Documents of equal size are ordered by a hash of
    their ids, so reruns agree however the input is partitioned. Rows without an id are left out, a repeated id
    counts once with its greatest text, other columns play no part, and no rows give no rows.

    Attributes:
        weights: a weight for each named source, 0 for the others; or a cycle of weights that is dealt to the
            sources in code point order, null last.
        budget: the words of the mix, as a multiple of all words.
        max_repeats: the greatest target, as a multiple of the source's words. What a source cannot supply is
            shared among the others by weight.
        seed: chooses the offsets and breaks the ties.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A mixture needs weights, and neither they, its budget nor its repeats may be negative"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Per document: ``size``, ``source_size``, its source's ``target``, the words ``taken`` and ``copies``."""
        return self._plan(
            deduplicate_by_id(docs.select("doc_id", "source", "text"), "doc_id", "text")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mix itself: every document, with all its columns, as often as the plan takes it."""
        docs = deduplicate_by_id(docs, "doc_id", "text")
        taken = self._plan(docs).select(
            explode(array_repeat("doc_id", col("copies"))).alias("doc_id")
        )
        taken = materialize(taken)
        return docs.join(broadcast_if_small(taken, taken.count()), "doc_id")

    def _plan(self, docs: DataFrame) -> DataFrame:
        size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
        # As a struct, the null source sorts last and matches itself in a join.
        origin = struct(
            col("source").isNull().alias("is_unnamed"), col("source").alias("name")
        )
        sized = materialize(
            docs.select("doc_id", origin.alias("origin"), size.alias("size"))
        )
        line = with_global_rank(
            sized, "origin", "size", xxhash64("doc_id", lit(self.seed)), "doc_id"
        )
        sources = line.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.min("rank").alias("first_rank")
        )
        placed = join_lookup(
            line, self._with_targets(sources), ["origin"], "inner", salt_by=["doc_id"]
        )

        # All documents of a source expect as many copies, so their prefix sum is a product and gathers no error.
        expected = coalesce(try_divide("target", "source_size"), lit(0.0))
        offset = (
            pmod(xxhash64("origin", lit(self.seed)), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
        )
        n_before = col("rank") - col("first_rank")
        copies = floor((n_before + 1) * expected + offset) - floor(
            n_before * expected + offset
        )
        return placed.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            copies.cast("int").alias("copies"),
            col("origin.name").alias("source"),
        )

    def _weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            matches = (
                when(col("origin.name").eqNullSafe(name), weight)
                for name, weight in self.weights.items()
            )
            return coalesce(*matches, lit(0.0))
        cycle = lit([float(weight) for weight in self.weights])
        return get(cycle, (col("rank") % len(self.weights)).cast("int"))

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Raise the words per unit of weight until the budget is spent or every source is used up."""
        weighted = materialize(
            with_global_rank(sources, "origin")
            .withColumn("weight", self._weight())
            .drop("rank")
        )
        weight = col("weight")
        supply = col("source_size") * float(self.max_repeats)
        level = 0.0
        while True:
            is_used_up = weight * level >= supply
            unspent = F.sum("source_size") * self.budget - F.sum(
                when(is_used_up, supply).otherwise(0)
            )
            raised = weighted.agg(
                try_divide(unspent, F.sum(when(~is_used_up, weight)))
            ).first()[0]
            if raised is None or raised <= level:
                return weighted.withColumn("target", least(weight * level, supply))
            level = raised
