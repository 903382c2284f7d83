"""Giving rows a unique id and a place in a total order, with built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from nightledger.scaling import materialize

# ``monotonically_increasing_id`` holds the partition above this many bits and the row's place in it below.
_ROW_INDEX_BITS = 33


def deduplicate_by_id(rows: DataFrame, id_column: str, content: str) -> DataFrame:
    """Leave out rows without an id, and let the row with the greatest ``content`` stand for a repeated id.

    Only the ids are shuffled unless some repeat.
    """
    identified = rows.filter(col(id_column).isNotNull())
    if identified.groupBy(id_column).count().filter("count > 1").isEmpty():
        return identified
    whole_row = struct("*")
    preference = struct(content, xxhash64(whole_row.cast("string")))
    chosen = identified.groupBy(id_column).agg(
        max_by(whole_row, preference).alias("chosen")
    )
    return materialize(chosen.select("chosen.*"))


def with_global_rank(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``rank``, each row's place from 0 in the given order, without passing the rows through one task.

    Ranges of the order are numbered on their own; only one count per range is gathered and broadcast.
    """
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(in_order.withColumn("rank", monotonically_increasing_id()))
    placed = placed.withColumn("_range", shiftright("rank", _ROW_INDEX_BITS))
    rows_before = F.sum("count").over(Window.orderBy("_range")) - col("count")
    ranges = (
        placed.groupBy("_range")
        .count()
        .select("_range", rows_before.alias("_rows_before"))
    )
    rank = col("_rows_before") + col("rank") % (1 << _ROW_INDEX_BITS)
    return (
        placed.join(broadcast(ranges), "_range")
        .withColumn("rank", rank)
        .drop("_range", "_rows_before")
    )
