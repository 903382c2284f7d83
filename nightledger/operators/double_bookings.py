"""Detect and resolve overlapping stays at the same property.

``stays`` has one row per ``reservation_id``, with ``property_code``, ``first_day`` and ``last_day``.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    unix_date,
    when,
)

from nightledger.operators.ranges import compute_overlap_depth
from nightledger.scaling import join_lookup, materialize

_RANGE_KEYS = ["property_code", "first_day", "last_day"]


def find_double_booked_spans(stays: DataFrame) -> DataFrame:
    """Find the maximal runs of days on which a property has two or more stays.

    A run's stay count is the number in progress on its first day plus later arrivals within the run, which avoids a
    join back to ``stays``.
    """
    window = Window.partitionBy("property_code").orderBy("first_day")
    return (
        compute_overlap_depth(stays)
        .withColumn("opens_run", lag("depth", default=0).over(window) < 2)
        .filter("depth >= 2")
        .withColumn("run", count_if("opens_run").over(window))
        .groupBy("property_code", "run")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max("depth").alias("peak_stays"),
            F.sum(
                when(col("opens_run"), col("depth")).otherwise(col("n_opened"))
            ).alias("n_stays"),
        )
        .drop("run")
    )


def assign_overlap_islands(ranges: DataFrame) -> DataFrame:
    """Assign an ``island`` ID to each group of transitively overlapping ranges per property (gaps and islands).

    ``is_lone`` flags ranges that overlap no other range.
    """
    window = Window.partitionBy("property_code").orderBy("first_day", "last_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = col("opens_island")
    island_cols = {
        "island": count_if(is_start).over(window),
        "is_lone": is_start & lead(is_start, 1, True).over(window),
    }
    flagged_df = ranges.withColumn(
        "opens_island", coalesce(col("first_day") > prev_max_end, lit(True))
    )
    return flagged_df.withColumns(island_cols).drop("opens_island")


def _find_blocking_bookings(ranges: DataFrame) -> DataFrame:
    """Return, as ``holder``, the lowest accepted reservation ID that covers any night of each date range.

    A range with no overlaps is its own holder. Within an island each decision depends on earlier ones, so ranges are
    streamed in reservation ID order. Spark does the sorting; a task's only state is the holder of each night in the
    current island.
    """

    def assign_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_island, holder_by_night = None, {}
        for batch in batches:
            holders = []
            for code, start, end, reservation_id, island in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if (code, island) != current_island:
                    current_island, holder_by_night = (code, island), {}
                nights = range(start, end + 1)
                holder = min(
                    (
                        holder_by_night[night]
                        for night in nights
                        if night in holder_by_night
                    ),
                    default=reservation_id,
                )
                if holder == reservation_id:
                    holder_by_night.update(dict.fromkeys(nights, reservation_id))
                holders.append(holder)
            yield batch.select(_RANGE_KEYS).append_column(
                "holder", pa.array(holders, pa.int64())
            )

    islands = materialize(assign_overlap_islands(ranges))
    return (
        islands.filter("NOT is_lone")
        .select(*_RANGE_KEYS, "reservation_id", "island")
        .repartition("property_code", "island")
        .sortWithinPartitions("property_code", "island", "reservation_id")
        .mapInArrow(
            assign_holders,
            "property_code string, first_day int, last_day int, holder bigint",
        )
        .union(islands.filter("is_lone").select(*_RANGE_KEYS, "reservation_id"))
    )


def resolve_booking_conflicts(stays: DataFrame) -> DataFrame:
    """Accept each stay that does not overlap an accepted stay with a lower ID, and set ``blocked_by`` for the rest.

    Among a property's stays with identical dates, only the lowest ID can be accepted, and the rejected ones share the
    same blocker. Conflicts are therefore resolved over distinct date ranges and joined back to the stays. The calendar
    bounds the number of distinct ranges, even when the data is heavily skewed toward one property.
    """
    epoch_day_cols = (unix_date(name).alias(name) for name in ("first_day", "last_day"))
    stays = materialize(
        stays.select("reservation_id", "property_code", *epoch_day_cols)
    )
    ranges = stays.groupBy(*_RANGE_KEYS).agg(
        F.min("reservation_id").alias("reservation_id")
    )
    is_accepted = col("holder") == col("reservation_id")
    return join_lookup(
        stays, _find_blocking_bookings(ranges), _RANGE_KEYS, "inner", ["reservation_id"]
    ).select(
        "reservation_id",
        "property_code",
        is_accepted.alias("accepted"),
        when(~is_accepted, col("holder")).alias("blocked_by"),
    )
