"""Transform booking rows into stays and nights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    col,
    date_add,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from nightledger.functions.dates import explode_date_range
from nightledger.operators.ranges import resolve_overlaps, day_masks_to_periods
from nightledger.operators.rows import first_per_key
from nightledger.scaling import join_lookup, estimate_sort_partitions

# Approximate days of history per booking row, including vacant days. Used only to size partitions.
_DAYS_PER_BOOKING = 8


def stay_length() -> Column:
    """Return the number of nights in a booking. A null, zero or negative count is treated as one night."""
    return greatest("num_nights", lit(1))


def with_stay_range(stays: DataFrame) -> DataFrame:
    """Add ``first_day`` and ``last_day``, the first and last night. Stays with a null arrival date are dropped."""
    return stays.filter(col("arrival_date").isNotNull()).withColumns(
        {
            "first_day": col("arrival_date"),
            "last_day": date_add("arrival_date", stay_length() - 1),
        }
    )


def prorate_rent(stays: DataFrame) -> DataFrame:
    """Add ``daily_rental_rate``: the stay's rent spread evenly over its nights, unrounded."""
    return stays.withColumn("daily_rental_rate", col("rental_rate") / stay_length())


def expand_stays(stays: DataFrame) -> DataFrame:
    """Explode each stay into one row per occupied ``day``, excluding the departure day.

    The arrival date, length and total rent are replaced by ``day``, ``daily_rental_rate`` and ``occupied``.
    """
    passthrough_cols = [
        name
        for name in stays.columns
        if name not in ("arrival_date", "num_nights", "rental_rate")
    ]
    return prorate_rent(with_stay_range(stays)).select(
        *passthrough_cols,
        explode_date_range("first_day", "last_day").alias("day"),
        "daily_rental_rate",
        lit(1).alias("occupied")
    )


def estimate_history_partitions(reservations: DataFrame) -> int | None:
    """Estimate the number of partitions needed to build the daily history from these bookings."""
    return estimate_sort_partitions(reservations, _DAYS_PER_BOOKING)


def resolve_booking_overlaps(
    ranges: DataFrame, newest_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Trim overlapping bookings, assigning each night to the lowest ``reservation_id`` in its latest state."""
    return day_masks_to_periods(
        resolve_overlaps(
            ranges,
            [asc_nulls_last("reservation_id"), *map(desc, newest_by)],
            num_partitions,
        )
    )


def build_booked_periods(
    reservations: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the nights assigned to each booking row, cancelled or not, as ranges with ``daily_rental_rate``."""
    return resolve_booking_overlaps(
        prorate_rent(with_stay_range(reservations)), ["exported_at"], num_partitions
    )


def get_latest_booking_states(reservations: DataFrame) -> DataFrame:
    """Return the most recently exported row for each booking."""
    return first_per_key(reservations, ["reservation_id"], [desc("exported_at")])


def is_active_booking() -> Column:
    """Return whether a booking row has a property code and an arrival date and is not cancelled."""
    return (
        isnotnull("property_code")
        & isnotnull("arrival_date")
        & isnull("cancellation_date")
    )


def get_active_stays(reservations: DataFrame) -> DataFrame:
    """Return the bookings whose latest state is active, with ``first_day`` and ``last_day``."""
    return with_stay_range(
        get_latest_booking_states(reservations).filter(is_active_booking())
    )


def flag_quality_issues(reservations: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``problems``, an array of the data quality checks that each row fails. It is empty for valid rows."""
    listed_codes = listings.select(
        "property_code", lit(True).alias("is_listed")
    ).distinct()
    checks = {
        "no_code": isnull("property_code"),
        "unlisted_code": isnotnull("property_code") & isnull("is_listed"),
        "no_arrival": isnull("arrival_date"),
        "bad_nights": isnull("num_nights") | (col("num_nights") < 1),
        "bad_rate": isnull("rental_rate") | (col("rental_rate") < 0),
    }
    check_results = array(
        *(when(failed, name).otherwise("") for name, failed in checks.items())
    )
    joined = join_lookup(
        reservations,
        listed_codes,
        ["property_code"],
        "left",
        ["reservation_id", "exported_at"],
    )
    return joined.select(
        *reservations.columns, array_remove(check_results, "").alias("problems")
    )
