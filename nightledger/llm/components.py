"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from nightledger.scaling import join_lookup, materialize, disable_broadcast


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.select(
        stack(lit(2), "node", lit(1), "parent", lit(0)).alias("node", "is_child")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees_df.filter("is_child = 1 AND degree > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "smallest")
    )
    joined_df = join_lookup(
        edges_df, min_parents_df, ["parent"], "left", salt_by=["node"]
    )
    return joined_df.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined_df = join_lookup(
        edges_df, min_parents_df, ["node"], "inner", salt_by=["parent"]
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def with_components(
    nodes_df: DataFrame, id_column: str, links_df: DataFrame
) -> DataFrame:
    """Add ``component_id``: the smallest id reachable through ``links_df``, including the node's own.

    ``links_df`` has two id columns. Neighbours are only aggregated to a minimum, so a high-degree node's edges are
    never collected in one task. A chain of n nodes converges in about log n iterations, each of them checkpointed.
    """
    pairs_df = links_df.toDF("one", "other").filter("one <> other")
    edges_df = pairs_df.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    labelled_df = nodes_df.join(
        disable_broadcast(edges_df.toDF(id_column, "component_id")), id_column, "left"
    )
    return labelled_df.withColumn("component_id", coalesce("component_id", id_column))
