"""General-purpose DataFrame operations that are robust to key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from nightledger.scaling import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order_by`` order.

    Spark plans this as a partial group limit: every map task keeps one row per key before the shuffle, so a
    hot key reaches its reducer as one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add cumulative sums within groups of any size. Summing a literal 1 yields row numbers.

    A window over a whole group would run in one task. Instead, rows are range-partitioned, summed within each
    partition, and offset by the totals of the preceding partitions. The partitioned data is materialized because
    the range bounds are sampled and must not change between the two passes or on a retry.

    Args:
        df: input rows; ``order_by`` must have no ties within a group.
        group_cols: columns that define the groups; they must not be null.
        order_by: the sort order for the cumulative sums.
        totals: maps each output column name to the value to sum up to and including the current row. A second
            column, ``<name>_total``, holds the sum over the whole group.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = ["_range", *group_cols]
    partition_window = Window.partitionBy(*partition_keys)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    if partitioned.rdd.getNumPartitions() <= 1:
        group_totals = {
            f"{name}_total": F.sum(value).over(partition_window)
            for name, value in totals.items()
        }
        return local_sums.withColumns(group_totals).drop("_range")
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = partition_totals.select(
        *partition_keys,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"_{name}")
            for name in totals
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in totals),
    )
    return local_sums.join(offsets, partition_keys).select(
        *df.columns,
        *((col(name) + col(f"_{name}")).alias(name) for name in totals),
        *(f"{name}_total" for name in totals),
    )
