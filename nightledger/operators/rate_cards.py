"""Rate card operations: resolve the effective rate line and nightly rate for each day."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofweek,
    desc,
    get,
    greatest,
    isnull,
    least,
    lit,
    size,
    struct,
    trunc,
    try_divide,
    when,
)

from nightledger import scaling
from nightledger.functions.dates import explode_date_range, in_month_range
from nightledger.functions.day_masks import mask_has_day
from nightledger.operators.homes import distinct_properties
from nightledger.operators.ranges import (
    DayRange,
    date_spine,
    compute_overlap_depth,
    resolve_overlaps,
    split_by_month,
    day_masks_to_periods,
)
from nightledger.operators.stays import stay_length
from nightledger.scaling import (
    broadcast_if_small,
    join_lookup,
    materialize,
    estimate_sort_partitions,
)

WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")

# Defaults for days with no effective rate line.
SEASON_DEFAULTS = {"season": None, "min_nights": 1}


def posted_rate(day: Column | str) -> Column:
    """Select the rate for the day's weekday from the columns ``sun`` to ``sat``."""
    return get(array(*WEEKDAYS), dayofweek(day) - 1)


def clip_rate_lines(lines: DataFrame, day_range: DayRange) -> DataFrame:
    """Return the lines that overlap ``day_range``, with their dates clipped to it as ``first_day`` and ``last_day``."""
    earliest, latest = (lit(bound).cast("date") for bound in day_range)
    start = col("start_date")
    end = col("end_date")
    overlapping = lines.filter((start <= end) & (start <= latest) & (end >= earliest))
    return overlapping.withColumns(
        {"first_day": greatest(start, earliest), "last_day": least(end, latest)}
    )


def resolve_effective_rates(
    rates: DataFrame,
    day_range: DayRange,
    newest_first: Sequence[Column] | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Resolve overlapping rate lines per property and month.

    When several lines cover a day, precedence goes to the latest start date, then the lowest season name, then the
    newest line.

    Args:
        rates: rate lines. Lines with a null property code, a null date or reversed dates are ignored.
        day_range: the date range to resolve; open-ended lines are clipped to it.
        newest_first: sort order for the final tie-break; defaults to descending ``row_no``.
        n_tasks: number of partitions to distribute properties across; defaults to the session's setting.
    """
    precedence = [
        desc("start_date"),
        asc("season"),
        *(newest_first or [desc("row_no")]),
    ]
    return resolve_overlaps(clip_rate_lines(rates, day_range), precedence, n_tasks)


def _build_monthly_lookup(
    rates: DataFrame, day_range: DayRange, *columns: str
) -> DataFrame:
    return resolve_effective_rates(rates, day_range).select(
        "property_code", "month_start", "won_days", *columns
    )


def attach_effective_rates(days: DataFrame, lines: DataFrame) -> DataFrame:
    """Left-join effective rate lines to a table with one row per property and day, preserving its row count."""
    lines = materialize(lines.withColumnRenamed("property_code", "line_code"))
    join_condition = (
        (col("property_code") == col("line_code"))
        & (trunc("day", "month") == col("month_start"))
        & mask_has_day("won_days", "month_start", "day")
    )
    n_lines = lines.count()
    if n_lines > scaling.BROADCAST_ROW_LIMIT and (
        num_partitions := estimate_sort_partitions(days)
    ):
        days = days.repartition(num_partitions, "property_code", trunc("day", "month"))
        lines = lines.repartition(num_partitions, "line_code", "month_start")
    joined = days.join(broadcast_if_small(lines, n_lines), join_condition, "left")
    return joined.drop("line_code", "month_start", "won_days")


def build_season_periods(
    rates: DataFrame,
    day_range: DayRange,
    newest_first: Sequence[Column] | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return the effective ``season`` and ``min_nights`` as non-overlapping ``first_day`` to ``last_day`` periods."""
    periods = day_masks_to_periods(
        resolve_effective_rates(rates, day_range, newest_first, n_tasks)
    )
    return periods.select("property_code", "first_day", "last_day", *SEASON_DEFAULTS)


def attach_season(days: DataFrame, rates: DataFrame, day_range: DayRange) -> DataFrame:
    """Add each day's ``season`` and ``min_nights``. ``day_range`` must cover all input days."""
    lines = _build_monthly_lookup(rates, day_range, *SEASON_DEFAULTS)
    return attach_effective_rates(days, lines).fillna(
        {"min_nights": SEASON_DEFAULTS["min_nights"]}
    )


def attach_posted_rate(
    days: DataFrame, rates: DataFrame, day_range: DayRange
) -> DataFrame:
    """Add each day's ``season`` and ``posted_rate``; both are null if no rate line applies."""
    lines = _build_monthly_lookup(rates, day_range, "season", *WEEKDAYS)
    return (
        attach_effective_rates(days, lines)
        .withColumn("posted_rate", posted_rate("day"))
        .drop(*WEEKDAYS)
    )


def mean_posted_rates(
    rates: DataFrame, year: int, months: tuple[int, int]
) -> DataFrame:
    """Compute each property's mean ``posted_rate`` over the given months of a year, ignoring days without a rate."""
    lines = resolve_effective_rates(
        rates, (date(year, 1, 1), date(year, 12, 31))
    ).filter(in_month_range("month_start", months))
    days = date_spine(lines).filter(mask_has_day("won_days", "month_start", "day"))
    return days.groupBy("property_code").agg(
        avg(posted_rate("day")).alias("posted_rate")
    )


def price_stays(stays: DataFrame, rates: DataFrame, day_range: DayRange) -> DataFrame:
    """Price each stay night by night from the rate card and check it against the minimum stay.

    Args:
        stays: one row per ``reservation_id``, with ``first_day`` and ``last_day``.
        rates: rate lines.
        day_range: a date range that covers all nights of the stays.
    """
    segments = split_by_month(stays.withColumn("n_nights", stay_length()))
    lines = _build_monthly_lookup(rates, day_range, "min_nights", *WEEKDAYS)
    nights = join_lookup(
        segments, lines, ["property_code", "month_start"], "left", ["reservation_id"]
    ).withColumn("day", explode_date_range("first_day", "last_day"))
    is_effective = mask_has_day("won_days", "month_start", "day")
    rate = when(is_effective, posted_rate("day"))
    is_too_short = (
        is_effective
        & (col("day") == col("arrival_date"))
        & (col("n_nights") < col("min_nights"))
    )
    return nights.groupBy("reservation_id", "property_code", "n_nights").agg(
        count(rate).alias("n_priced_nights"),
        F.sum(rate).alias("posted_total"),
        F.max("rental_rate").alias("rental_rate"),
        (count_if(is_too_short) > 0).alias("below_min_nights"),
    )


def check_rate_card_coverage(
    listings: DataFrame, rates: DataFrame, start: date, n_days: int
) -> DataFrame:
    """Count each listed property's invalid rate lines, and its gap and overlap days within ``n_days`` of ``start``."""
    first_day = lit(start)
    last_day = lit(start + timedelta(days=n_days - 1))
    is_valid = coalesce(col("start_date") <= col("end_date"), lit(False))
    line_counts = rates.groupBy("property_code").agg(
        count("*").alias("n_lines"), count_if(~is_valid).alias("n_bad_lines")
    )
    properties = distinct_properties(listings)
    clipped_lines = rates.filter(
        is_valid & (col("start_date") <= last_day) & (col("end_date") >= first_day)
    ).select(
        "property_code",
        greatest("start_date", first_day).alias("first_day"),
        least("end_date", last_day).alias("last_day"),
    )
    # Add a sentinel range spanning the whole period so that gaps appear as intervals of depth 1.
    intervals = compute_overlap_depth(
        clipped_lines.unionByName(
            properties.withColumns({"first_day": first_day, "last_day": last_day})
        )
    )
    length = datediff("last_day", "first_day") + 1
    n_covering = col("depth") - 1
    day_counts = intervals.groupBy("property_code").agg(
        F.sum(when(n_covering == 0, length).otherwise(0)).alias("n_uncovered_days"),
        F.sum(when(n_covering > 1, length).otherwise(0)).alias("n_overlap_days"),
        F.min(when(n_covering == 0, col("first_day"))).alias("first_uncovered_day"),
    )
    return (
        properties.join(line_counts, "property_code", "left")
        .fillna(0)
        .join(day_counts, "property_code")
    )


def diff_rate_cards(lines: DataFrame) -> DataFrame:
    """Compare two snapshots of each page's rate card, distinguished by the boolean ``is_new``.

    Lines are keyed by season and dates; if a page contains duplicate keys, the last line is used.
    """
    terms = struct(
        "line_no", struct(array(*WEEKDAYS).alias("rates"), "min_nights").alias("terms")
    )
    paired = (
        lines.dropna(subset=["start_date", "end_date"])
        .groupBy("url", "season", "start_date", "end_date")
        .agg(
            F.max(when(~col("is_new"), terms))["terms"].alias("old"),
            F.max(when(col("is_new"), terms))["terms"].alias("new"),
        )
    )

    def mean_rate(snapshot: str) -> Column:
        non_null_rates = array_compact(f"{snapshot}.rates")
        return try_divide(
            aggregate(non_null_rates, lit(0.0), lambda acc, rate: acc + rate),
            size(non_null_rates),
        )

    return paired.filter(~col("old").eqNullSafe(col("new"))).select(
        "url",
        "season",
        "start_date",
        "end_date",
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("changed")
        .alias("change"),
        mean_rate("old").alias("old_rate"),
        mean_rate("new").alias("new_rate"),
        col("old.min_nights").alias("old_min_nights"),
        col("new.min_nights").alias("new_min_nights"),
    )
