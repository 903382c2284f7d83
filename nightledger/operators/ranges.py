"""Operations on inclusive date ranges stored in ``first_day`` and ``last_day``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    explode_outer,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    month,
    sequence,
    struct,
    trunc,
    year,
)

from nightledger.functions.dates import explode_date_range
from nightledger.functions.day_masks import range_mask, run_length
from nightledger.operators.rows import first_per_key
from nightledger.scaling import repartition_for_sort

DayRange = tuple[date | None, date | None]


def get_day_range(
    df: DataFrame, start_col: str = "day", end_col: str = "day"
) -> DayRange:
    """Return the earliest and latest day in a DataFrame, or ``(None, None)`` if it is empty."""
    return tuple(df.agg(F.min(start_col), F.max(end_col)).first())


def date_spine(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``day``, keeping its other columns."""
    return ranges.withColumn("day", explode_date_range("first_day", "last_day")).drop(
        "first_day", "last_day"
    )


def split_by_month(ranges: DataFrame) -> DataFrame:
    """Split each range at month boundaries.

    Each segment has its own ``first_day``, ``last_day``, ``month_start`` and ``day_mask``.
    """
    months_crossed = (
        (year("last_day") - year("first_day")) * 12
        + month("last_day")
        - month("first_day")
    )
    return (
        ranges.withColumn("_step", explode(sequence(lit(0), months_crossed)))
        .withColumn("month_start", add_months(trunc("first_day", "month"), "_step"))
        .withColumns(
            {
                "first_day": greatest("first_day", "month_start"),
                "last_day": least("last_day", last_day("month_start")),
            }
        )
        .withColumn("day_mask", range_mask("first_day", "last_day"))
        .drop("_step")
    )


def resolve_overlaps(
    ranges: DataFrame, precedence: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Assign each day of a property to the covering range that sorts first by ``precedence``.

    Segments that cover the same days of a month are deduplicated before the shuffle, which leaves at most 496 per
    property and month regardless of the number of ranges. Each segment then keeps the days not covered by a
    higher-precedence segment.

    Returns:
        The segments from :func:`split_by_month` that keep at least one day, with those days in the bitmask
        ``won_days``, partitioned by property into ``num_partitions`` partitions.
    """
    month_keys = ["month_start", "property_code"]
    preceding_window = (
        Window.partitionBy(*month_keys)
        .orderBy(*precedence)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assigned_mask = coalesce(bit_or("day_mask").over(preceding_window), lit(0))
    segments = first_per_key(
        split_by_month(ranges.dropna(subset="property_code")),
        ["day_mask", *month_keys],
        precedence,
    )
    return (
        repartition_for_sort(segments, num_partitions, "property_code")
        .withColumn("won_days", col("day_mask").bitwiseAND(bitwise_not(assigned_mask)))
        .filter("won_days != 0")
    )


def day_masks_to_periods(segments: DataFrame) -> DataFrame:
    """Convert the output of :func:`resolve_overlaps` to date ranges that do not overlap within a property."""
    n_days = run_length(col("won_days"), datediff("day", "month_start"))
    return (
        date_spine(segments)
        .filter(n_days > 0)
        .withColumns({"first_day": col("day"), "last_day": date_add("day", n_days - 1)})
        .drop("day", "month_start", "day_mask", "won_days")
    )


def collapse_days_to_periods(
    days: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Merge consecutive days within a month that match on all other columns into ranges, partitioned by property.

    Each group of days is shuffled as a single bitmask. A row with a null ``day`` yields a range with null bounds.
    """
    monthly_masks = days.groupBy(
        *days.drop("day").columns, trunc("day", "month").alias("month_start")
    ).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        bit_or(range_mask("day", "day")).alias("mask"),
    )
    n_days = run_length(col("mask"), datediff("first_day", "month_start"))
    return (
        repartition_for_sort(monthly_masks, num_partitions, "property_code")
        .withColumn("first_day", explode_outer(sequence("first_day", "last_day")))
        .filter(~n_days.eqNullSafe(0))
        .withColumn("last_day", date_add("first_day", n_days - 1))
        .drop("month_start", "mask")
    )


def compute_overlap_depth(ranges: DataFrame) -> DataFrame:
    """Split each property's timeline into intervals with a constant set of open ranges, using a sweep line.

    Ranges become +1 and -1 events that are aggregated per day before the shuffle, so the window processes at most
    one row per calendar day, regardless of how many ranges the property has.

    Returns:
        ``property_code``, ``first_day``, ``last_day``, ``depth`` (open ranges, possibly 0) and ``n_opened``
        (ranges that begin on ``first_day``).
    """
    boundaries = array(
        struct(col("first_day").alias("day"), lit(1).alias("step")),
        struct(date_add("last_day", 1).alias("day"), lit(-1).alias("step")),
    )
    events = (
        ranges.select("property_code", inline(boundaries))
        .groupBy("property_code", "day")
        .agg(F.sum("step").alias("step"), count_if(col("step") == 1).alias("n_opened"))
    )
    property_window = Window.partitionBy("property_code").orderBy("day")
    return events.select(
        "property_code",
        col("day").alias("first_day"),
        date_sub(lead("day").over(property_window), 1).alias("last_day"),
        F.sum("step").over(property_window).alias("depth"),
        "n_opened",
    ).filter(col("last_day").isNotNull())
