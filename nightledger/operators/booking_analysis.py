"""Reservation analyses: booking pace, reconciliation, data quality and property attribute history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lower,
    month,
    regexp_replace,
    struct,
    trim,
    when,
    year,
    zeroifnull,
)

from nightledger.operators.history import BOOKED_ATTRIBUTES
from nightledger.operators.homes import distinct_properties
from nightledger.operators.ranges import split_by_month
from nightledger.operators.rows import first_per_key
from nightledger.operators.stays import (
    build_booked_periods,
    get_active_stays,
    stay_length,
    with_stay_range,
)


def compute_booking_pace_by_city(
    stays: DataFrame, lead_days: Sequence[int]
) -> DataFrame:
    """Compute, per city, month and lead time, the share of nights booked at least that far in advance.

    A stay's qualifying nights form a contiguous date range, so they are counted without exploding to one row per night.
    """

    def count_booked_nights(lead_time: int) -> Column:
        first_eligible_day = greatest("first_day", date_add("date_booked", lead_time))
        n_booked = F.sum(greatest(datediff("last_day", first_eligible_day) + 1, lit(0)))
        return struct(lit(lead_time).alias("lead_days"), n_booked.alias("n_booked"))

    key_cols = [
        "property_city",
        year("month_start").alias("year"),
        month("month_start").alias("month"),
    ]
    return (
        split_by_month(stays.dropna(subset="date_booked"))
        .groupBy("property_city", "month_start")
        .agg(
            F.sum(datediff("last_day", "first_day") + 1).alias("n_nights"),
            array(*map(count_booked_nights, lead_days)).alias("leads"),
        )
        .select("*", inline("leads"))
        .select(*key_cols, "lead_days", "n_nights", "n_booked")
        .withColumn("booked_share", col("n_booked") / col("n_nights"))
    )


def count_overstated_days(reservations: DataFrame) -> DataFrame:
    """Compare the days covered by any reservation row with those covered by active stays, per property and year."""
    stay_cols = ["property_code", "first_day", "last_day"]
    all_stays = with_stay_range(reservations.dropna(subset="property_code")).select(
        *stay_cols, lit(0).alias("live")
    )
    active_stays = get_active_stays(reservations).select(
        *stay_cols, lit(1).alias("live")
    )
    return (
        split_by_month(all_stays.union(active_stays))
        .groupBy("property_code", "month_start")
        .agg(
            bit_or("day_mask").alias("counted"),
            bit_or(col("day_mask") * col("live")).alias("live"),
        )
        .groupBy("property_code", year("month_start").alias("year"))
        .agg(
            F.sum(bit_count("counted")).alias("n_days_counted"),
            F.sum(bit_count("live")).alias("n_days_live"),
        )
        .withColumn(
            "overstated_share", expr("(n_days_counted - n_days_live) / n_days_counted")
        )
    )


def reconcile_nights(
    reservations: DataFrame, listings: DataFrame, details: DataFrame, rules: DataFrame
) -> DataFrame:
    """Attribute every exported night and its revenue to the daily history or to the rule that drops it.

    Nights are aggregated per property code before the lookup joins. Nights lost to overlaps are computed as a
    property's nights with an arrival date minus those retained after overlap resolution.
    """
    revenue = coalesce("rental_rate", lit(0.0))
    has_arrival_date = isnotnull("arrival_date")
    exported_df = reservations.select(
        "property_code",
        when(has_arrival_date, "overlap").otherwise("no_arrival").alias("fate"),
        stay_length().alias("n_nights"),
        revenue.alias("revenue"),
    )
    retained_df = (
        build_booked_periods(reservations)
        .withColumn("n", datediff("last_day", "first_day") + 1)
        .groupBy("property_code")
        .agg(
            F.sum("n").alias("n"),
            F.sum(col("n") * zeroifnull("daily_rental_rate")).alias("rent"),
        )
        .selectExpr(
            "property_code", "stack(2, 'in_history', n, rent, 'overlap', -n, -rent)"
        )
    )
    totals = [F.sum("n_nights").alias("n_nights"), F.sum("revenue").alias("revenue")]
    outcome = (
        when(isnull("is_listed"), "unlisted")
        .when(col("is_excluded"), "excluded")
        .when(isnull("has_details"), "no_details")
        .otherwise(col("fate"))
    )
    return (
        exported_df.union(retained_df)
        .groupBy("property_code", "fate")
        .agg(*totals)
        .join(
            distinct_properties(listings).withColumn("is_listed", lit(True)),
            "property_code",
            "left",
        )
        .join(
            distinct_properties(details).withColumn("has_details", lit(True)),
            "property_code",
            "left",
        )
        .join(rules, "property_code", "left")
        .groupBy(outcome.alias("fate"))
        .agg(*totals)
        .filter("n_nights > 0")
    )


def find_misspelled_codes(stays: DataFrame, listings: DataFrame) -> DataFrame:
    """Find unlisted property codes that match exactly one listed code after normalizing case and whitespace.

    Stays are aggregated per code first, then joined on the normalized code to avoid pairwise comparisons.
    """
    normalized_code = lower(trim(regexp_replace("property_code", r"\s+", " "))).alias(
        "tidied"
    )
    listed_codes = distinct_properties(listings)
    unambiguous_codes = (
        listed_codes.groupBy(normalized_code)
        .agg(F.min("property_code").alias("listed_code"), count("*").alias("n"))
        .filter("n = 1")
    )
    return (
        stays.groupBy("property_code")
        .agg(
            count("*").alias("n_stays"),
            F.sum(stay_length()).alias("n_nights"),
            F.sum(zeroifnull("rental_rate")).alias("revenue"),
        )
        .join(listed_codes, "property_code", "left_anti")
        .select("*", normalized_code)
        .join(unambiguous_codes, "tidied")
        .select("property_code", "listed_code", "n_stays", "n_nights", "revenue")
    )


def build_attribute_periods(reservations: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each property's city, zip and series, based on arrival dates."""
    arrivals = first_per_key(
        reservations.dropna(subset=["property_code", "arrival_date"]),
        ["arrival_date", "property_code"],
        ["reservation_id", desc("exported_at")],
    )
    arrival_window = Window.partitionBy("property_code").orderBy("arrival_date")
    attributes = struct(*BOOKED_ATTRIBUTES)
    periods = (
        arrivals.withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(arrival_window))
        )
        .withColumn(
            "valid_from",
            F.max(when(col("changed"), col("arrival_date"))).over(arrival_window),
        )
        .groupBy("property_code", "valid_from", *BOOKED_ATTRIBUTES)
        .agg(count("*").alias("n_arrivals"))
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("property_code").orderBy("valid_from")
    )
    valid_to = date_sub(next_start, 1).alias("valid_to")
    return periods.select(
        "property_code", "valid_from", valid_to, *BOOKED_ATTRIBUTES, "n_arrivals"
    )
