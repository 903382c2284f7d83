"""Analyses of the daily table. It has one row per property and day, which bounds the size of each window partition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from nightledger.functions.dates import date_parts
from nightledger.operators.homes import normalize_amenities
from nightledger.scaling import repartition_for_sort, estimate_sort_partitions


def _property_day_window() -> WindowSpec:
    return Window.partitionBy("property_code").orderBy("day")


def _repartition_by_property(daily_df: DataFrame) -> DataFrame:
    return repartition_for_sort(
        daily_df, estimate_sort_partitions(daily_df), "property_code"
    )


def summarize_missing_days(daily_df: DataFrame, start_date: date) -> DataFrame:
    """Summarize each property's date range, missing days, gaps and years of history before ``start_date``."""
    gap_days = coalesce(datediff("day", "previous") - 1, lit(0))
    is_new_year = ~year("day").eqNullSafe(year("previous"))
    return (
        _repartition_by_property(daily_df)
        .withColumn("previous", lag("day").over(_property_day_window()))
        .groupBy("property_code")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("n_days"),
            F.sum(gap_days).alias("n_missing_days"),
            count_if(gap_days > 0).alias("n_gaps"),
            F.max(gap_days).alias("longest_gap"),
            (count_if(is_new_year & (col("day") < start_date)) - 1)
            .cast("int")
            .alias("num_years"),
        )
    )


def trailing_occupancy(daily_df: DataFrame, window_lengths: Sequence[int]) -> DataFrame:
    """Compute the trailing row count and occupancy for each row and each window length, in calendar days.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums gives the same result at a cost
    that is independent of the window length.
    """
    window = Window.partitionBy("property_code").orderBy("day_no")

    def trailing_sum(value: Column, length: int) -> Column:
        cumulative_sum = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        )
        sum_before_window = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, -length)
        )
        return cumulative_sum - coalesce(sum_before_window, lit(0))

    metrics = []
    for length in window_lengths:
        n_days = trailing_sum(lit(1), length)
        occupancy = trailing_sum(col("occupied"), length) / n_days
        metrics += [
            n_days.alias(f"n_days_{length}"),
            occupancy.alias(f"occupancy_{length}"),
        ]
    return (
        _repartition_by_property(daily_df)
        .withColumn("day_no", unix_date("day"))
        .select("property_code", "day", *metrics)
    )


def find_vacant_runs(daily_df: DataFrame) -> DataFrame:
    """Find maximal runs of vacant days. ``is_orphan`` flags runs between two stays shorter than the minimum stay."""

    def get_adjacent_occupancy(offset: int) -> Column:
        """Return ``occupied`` for the adjacent calendar day, or -1 if that day is missing."""
        is_adjacent = lead("day", offset).over(_property_day_window()) == date_add(
            "day", offset
        )
        return when(
            is_adjacent, lead("occupied", offset).over(_property_day_window())
        ).otherwise(-1)

    boundaries = (
        _repartition_by_property(daily_df)
        .withColumns(
            {"before": get_adjacent_occupancy(-1), "after": get_adjacent_occupancy(1)}
        )
        .filter("occupied = 0 AND (before != 0 OR after != 0)")
    )
    run_end = struct("day", "after")
    runs = boundaries.withColumn(
        "end",
        when(col("after") != 0, run_end).otherwise(
            lead(run_end).over(_property_day_window())
        ),
    )
    n_days = (datediff("end.day", "day") + 1).cast("bigint")
    is_between_stays = (col("before") == 1) & (col("end.after") == 1)
    return runs.filter("before != 0").select(
        "property_code",
        col("day").alias("first_day"),
        col("end.day").alias("last_day"),
        n_days.alias("n_days"),
        "min_nights",
        (is_between_stays & (n_days < col("min_nights"))).alias("is_orphan"),
    )


def revenue_rollup(daily_df: DataFrame) -> DataFrame:
    """Roll up occupancy and revenue by year, month and city, with subtotals.

    Days are pre-aggregated per property and month to limit the row expansion from the rollup and its distinct count.
    """
    grains = lit(["city", "month", "year", "total"])
    sum_cols = ("n_days", "n_occupied", "revenue")
    return (
        daily_df.withColumns(date_parts("day"))
        .groupBy("year", "month", "property_city", "property_code")
        .agg(
            count("*").alias("n_days"),
            F.sum("occupied").alias("n_occupied"),
            F.sum("daily_rental_rate").alias("revenue"),
        )
        .rollup("year", "month", "property_city")
        .agg(
            get(grains, bit_count(grouping_id())).alias("grain"),
            count_distinct("property_code").alias("n_properties"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .select("grain", "year", "month", "property_city", "n_properties", *sum_cols)
        .withColumns(
            {
                "occupancy": col("n_occupied") / col("n_days"),
                "avg_daily_rate": try_divide("revenue", "n_occupied"),
                "revenue_per_day": col("revenue") / col("n_days"),
            }
        )
    )


def occupancy_by_amenity(daily_df: DataFrame, details: DataFrame) -> DataFrame:
    """Compute the pooled occupancy of properties with and without each amenity.

    Totals without an amenity are derived by subtracting from the portfolio totals, which avoids a cross join of
    properties and amenities.
    """
    totals = [F.sum("n_days").alias("n_days"), F.sum("n_occupied").alias("n_occupied")]
    properties = (
        daily_df.groupBy("property_code")
        .agg(count("*").alias("n_days"), F.sum("occupied").alias("n_occupied"))
        .join(details, "property_code")
    )
    return (
        properties.withColumn("amenity", explode(normalize_amenities("amenities")))
        .groupBy("amenity")
        .agg(count("*").alias("n_properties"), *totals)
        .withColumn("everyone", properties.agg(struct(*totals)).scalar())
        .selectExpr(
            "amenity",
            "n_properties",
            "n_occupied / n_days AS occupancy_with",
            "try_divide(everyone.n_occupied - n_occupied, everyone.n_days - n_days) AS occupancy_without",
        )
    )
