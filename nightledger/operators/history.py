"""Build the daily history table: one row per property and day, whether occupied or vacant.

Overlapping bookings are resolved before partitioning by property. After that, each property has at most one row per
calendar day, so windows and joins on ``property_code`` cannot be skewed. Periods are exploded into days as the last
step, so the dense table is never shuffled or joined.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    last,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from nightledger.functions.dates import date_parts, in_month_range, weekend_flag
from nightledger.functions.day_masks import mask_has_day
from nightledger.operators.homes import DETAIL_COLUMNS, build_property_attributes
from nightledger.operators.ranges import date_spine, split_by_month
from nightledger.operators.rate_cards import SEASON_DEFAULTS
from nightledger.operators.rows import first_per_key, union_all
from nightledger.operators.stays import resolve_booking_overlaps, with_stay_range
from nightledger.settings import ATTRIBUTE_DEFAULTS

# Attributes that come from the bookings and can change over time.
BOOKED_ATTRIBUTES = ("property_city", "property_zip", "series")

# Default values for days with no booking.
VACANT_DEFAULTS = {"reservation_type": None, "daily_rental_rate": 0.0, "occupied": 0}

HISTORY_COLUMNS = (
    "property_code",
    "day",
    *BOOKED_ATTRIBUTES,
    *DETAIL_COLUMNS,
    "year",
    "month",
    "weekend",
    *VACANT_DEFAULTS,
)


def get_date_spans(days: DataFrame) -> DataFrame:
    """Return each property's earliest and latest ``day`` as ``first_day`` and ``last_day``."""
    return days.groupBy("property_code").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def attach_attributes(periods: DataFrame, properties: DataFrame) -> DataFrame:
    """Join each property's static attributes and apply its ``city_override``. Unmatched periods are dropped."""
    joined = periods.join(properties, "property_code")
    return joined.withColumn(
        "property_city", coalesce("city_override", "property_city")
    ).drop("city_override")


def fill_defaults(
    periods: DataFrame, defaults: Mapping[str, str] = ATTRIBUTE_DEFAULTS
) -> DataFrame:
    """Fill null attributes with their defaults and null rental rates with 0."""
    return periods.fillna({**defaults, "daily_rental_rate": 0.0})


def merge_timelines(**timelines: DataFrame) -> DataFrame:
    """As-of join tables that have at most one row per property and day, using a single shuffle.

    Returns:
        One row per property and ``day`` present in any input, with the following such day in ``next_day``. Each
        input becomes a struct column, named after its keyword, holding its latest row as of that day, or null if
        there is none yet.
    """
    struct_dfs = (
        df.select(
            "property_code", "day", struct(df.drop("property_code").columns).alias(name)
        )
        for name, df in timelines.items()
    )
    day_window = Window.partitionBy("property_code").orderBy("day")
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    latest = {
        name: last(name, ignorenulls=True).over(running_window) for name in timelines
    }
    merged = union_all(struct_dfs).withColumns(
        {**latest, "next_day": lead("day").over(day_window)}
    )
    return merged.filter("next_day IS DISTINCT FROM day")


def reset_expired_values(
    days: DataFrame, end_column: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Reset columns to their ``defaults`` where ``day`` is after ``end_column`` or ``end_column`` is null."""
    is_active = col("day") <= col(end_column)
    return days.withColumns(
        {
            name: when(is_active, col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    )


def forward_fill(stays: DataFrame) -> DataFrame:
    """Extend each period to the day before the property's next one, carrying all its values across the gap."""
    next_start = lead("first_day").over(
        Window.partitionBy("property_code").orderBy("first_day")
    )
    return stays.withColumn("last_day", coalesce(date_sub(next_start, 1), "last_day"))


def _forward_fill_by_season(stays: DataFrame, seasons: DataFrame) -> DataFrame:
    """Like :func:`forward_fill`, but split periods at each season start and add the season and ``season_end``."""
    timelines = {
        "stay": stays.withColumnRenamed("first_day", "day"),
        "line": seasons.withColumnsRenamed(
            {"first_day": "day", "last_day": "season_end"}
        ),
    }
    last_night = F.max("stay.last_day").over(Window.partitionBy("property_code"))
    return (
        merge_timelines(**timelines)
        .withColumns(
            {
                "first_day": col("day"),
                "last_day": least(date_sub("next_day", 1), last_night),
            }
        )
        .filter("stay IS NOT NULL AND first_day <= last_day")
        .select(
            "property_code",
            "first_day",
            "last_day",
            *(
                f"stay.{name}"
                for name in (*BOOKED_ATTRIBUTES, *VACANT_DEFAULTS, "stay_end")
            ),
            *(f"line.{name}" for name in (*SEASON_DEFAULTS, "season_end")),
        )
    )


def build_daily_history(
    booked_periods: DataFrame,
    properties: DataFrame,
    seasons: DataFrame | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda periods: periods,
) -> DataFrame:
    """Build the gap-free daily history from each property's first booked night to its last.

    Args:
        booked_periods: occupied periods, ``first_day`` to ``last_day``, that do not overlap within a property.
        properties: one row per property to include, with its details and ``city_override``.
        seasons: non-overlapping season periods. If given, each day gets ``season`` and ``min_nights``.
        arrange: repartitions the periods just before they are exploded into days, to control output partitioning.
    """
    stays = fill_defaults(booked_periods.withColumn("occupied", lit(1))).select(
        "property_code",
        "first_day",
        "last_day",
        col("last_day").alias("stay_end"),
        *BOOKED_ATTRIBUTES,
        *VACANT_DEFAULTS,
    )
    filled_periods = (
        forward_fill(stays)
        if seasons is None
        else _forward_fill_by_season(stays, seasons)
    )
    days = reset_expired_values(
        date_spine(arrange(attach_attributes(filled_periods, properties))),
        "stay_end",
        VACANT_DEFAULTS,
    )
    days = days.withColumns({**date_parts("day"), "weekend": weekend_flag("day")})
    if seasons is None:
        return days.select(*HISTORY_COLUMNS)
    return reset_expired_values(days, "season_end", SEASON_DEFAULTS).select(
        *HISTORY_COLUMNS, *SEASON_DEFAULTS
    )


def build_history_from_nights(
    nights: DataFrame,
    details: DataFrame,
    rules: DataFrame,
    seasons: DataFrame | None = None,
) -> DataFrame:
    """Build the daily history from exported nights and scraped details, using each property's lowest-URL page."""
    properties = build_property_attributes(
        first_per_key(details, ["property_code"], ["url"]), rules
    )
    single_nights = nights.withColumns(
        {"first_day": col("day"), "last_day": col("day")}
    ).drop("day")
    return build_daily_history(
        resolve_booking_overlaps(single_nights, newest_by=["file_id", "record_no"]),
        properties,
        seasons,
    )


def daily_totals_from_stays(stays: DataFrame, property_codes: DataFrame) -> DataFrame:
    """Count the properties that have history (``n_days``) and that are booked (``n_occupied``) on each ``day``.

    Equivalent to aggregating the daily history, but shuffles only one day bitmask per property and booked month.
    Each of those rows then expands to its own month's days and those of any vacant months that follow it.
    """
    month_window = Window.partitionBy("property_code").orderBy("month_start")
    is_first_month = row_number().over(month_window) == 1
    periods = (
        split_by_month(with_stay_range(stays))
        .groupBy("property_code", "month_start")
        .agg(
            bit_or("day_mask").alias("day_mask"),
            F.min("first_day").alias("first"),
            F.max("last_day").alias("last"),
        )
        .join(property_codes, "property_code")
        .select(
            "month_start",
            "day_mask",
            when(is_first_month, col("first"))
            .otherwise(col("month_start"))
            .alias("first_day"),
            coalesce(date_sub(lead("month_start").over(month_window), 1), "last").alias(
                "last_day"
            ),
        )
    )
    n_occupied = count_if(mask_has_day("day_mask", "month_start", "day"))
    return (
        date_spine(periods)
        .groupBy("day")
        .agg(count("*").alias("n_days"), n_occupied.alias("n_occupied"))
    )


def slice_days(
    days: DataFrame,
    property_code: str | None = None,
    start: date | Column | None = None,
    before: date | Column | None = None,
    months: tuple[int, int] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return the rows that match all given filters. Every filter except ``months`` is pushed down to the scan.

    Args:
        days: any table with a ``day`` column, plus ``property_code`` when filtering by property.
        property_code: the exact property code to match.
        start: the inclusive start date.
        before: the exclusive end date.
        months: an inclusive range of calendar months.
        year: a calendar year. Enables partition pruning if the table is partitioned by the ``year`` of ``day``.
    """
    day = col("day")
    if property_code is not None:
        days = days.filter(col("property_code") == property_code)
    if start is not None:
        days = days.filter(day >= start)
    if before is not None:
        days = days.filter(day < before)
    if months is not None:
        days = days.filter(in_month_range(day, months))
    if year is not None:
        days = days.filter(day.between(date(year, 1, 1), date(year, 12, 31)))
        days = days.filter(col("year") == year) if "year" in days.columns else days
    return days


def get_latest_attributes(days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns from each property's latest row, including nulls.

    Attributes rarely change, so a hash aggregate first reduces each property to a few distinct value combinations.
    """
    versions = days.groupBy("property_code", *columns).agg(
        F.max("day").alias("last_seen")
    )
    return first_per_key(versions, ["property_code"], [desc("last_seen")]).drop(
        "last_seen"
    )
