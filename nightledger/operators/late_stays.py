"""Compute upserts to the stored daily history from late-arriving bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    greatest,
    isnull,
    lit,
    when,
)

from nightledger.functions.dates import weekend_flag
from nightledger.operators.history import (
    BOOKED_ATTRIBUTES,
    VACANT_DEFAULTS,
    fill_defaults,
    merge_timelines,
    reset_expired_values,
)
from nightledger.operators.homes import (
    DETAIL_COLUMNS,
    distinct_properties,
    filter_managed_stays,
)
from nightledger.operators.ranges import collapse_days_to_periods, date_spine
from nightledger.operators.rate_cards import SEASON_DEFAULTS
from nightledger.operators.rows import union_all
from nightledger.operators.stays import (
    build_booked_periods,
    estimate_history_partitions,
)
from nightledger.scaling import (
    broadcast_if_small,
    materialize,
    estimate_sort_partitions,
)

_ATTRIBUTES = (*BOOKED_ATTRIBUTES, *DETAIL_COLUMNS)


def build_late_stay_upserts(history: DataFrame, reservations: DataFrame) -> DataFrame:
    """Return the rows to upsert into the daily history, with ``action`` marking each as updated or inserted.

    Bookings for unknown properties are ignored, and occupied days are never overwritten. Gaps in a property's date
    range are inserted as vacant days. An inserted day takes its attributes from the latest stored day before it and
    has no season. Stored and booked days are compared as ranges, and only ranges that can change are exploded.
    """
    has_gaps = count("*") <= datediff(F.max("day"), F.min("day"))
    properties = materialize(
        history.groupBy("property_code").agg(has_gaps.alias("has_gaps"))
    )
    stays = filter_managed_stays(reservations, properties)
    affected_codes = materialize(
        distinct_properties(
            union_all([properties.filter("has_gaps"), stays.select("property_code")])
        )
    )
    affected_days = history.join(
        broadcast_if_small(affected_codes, affected_codes.count()),
        "property_code",
        "left_semi",
    )
    n_partitions = max(
        estimate_sort_partitions(history) or 0,
        estimate_history_partitions(reservations) or 0,
    )
    periods = collapse_days_to_periods(
        affected_days.select(
            "property_code", "day", *_ATTRIBUTES, *SEASON_DEFAULTS, "occupied"
        ),
        n_partitions,
    )
    return _build_changed_rows(periods, build_booked_periods(stays, n_partitions))


def _build_changed_rows(
    stored_periods: DataFrame, booked_periods: DataFrame
) -> DataFrame:
    stays = fill_defaults(booked_periods).withColumn("occupied", lit(1))
    merged = merge_timelines(
        old=stored_periods.withColumnRenamed("first_day", "day"),
        new=stays.select(
            "property_code", col("first_day").alias("day"), "last_day", *VACANT_DEFAULTS
        ),
    )
    periods = merged.select(
        "property_code",
        col("day").alias("first_day"),
        coalesce(
            date_sub("next_day", 1), greatest("old.last_day", "new.last_day")
        ).alias("last_day"),
        col("old.last_day").alias("stored_end"),
        col("new.last_day").alias("stay_end"),
        (col("old.occupied") == 0).alias("was_vacant"),
        *(f"old.{name}" for name in (*_ATTRIBUTES, *SEASON_DEFAULTS)),
        *(f"new.{name}" for name in VACANT_DEFAULTS),
    )

    def classify_change(start_column: str, end_column: str) -> Column:
        is_missing = isnull("stored_end") | (col(end_column) > col("stored_end"))
        return when(is_missing, "inserted").when(
            col("was_vacant") & (col(start_column) <= col("stay_end")), "updated"
        )

    days = date_spine(
        periods.filter(classify_change("first_day", "last_day").isNotNull())
    )
    days = reset_expired_values(
        reset_expired_values(days, "stay_end", VACANT_DEFAULTS),
        "stored_end",
        SEASON_DEFAULTS,
    )
    days = days.withColumns(
        {"weekend": weekend_flag("day"), "action": classify_change("day", "day")}
    ).dropna(subset="action")
    return days.select(
        "property_code",
        "day",
        *_ATTRIBUTES,
        "weekend",
        *SEASON_DEFAULTS,
        *VACANT_DEFAULTS,
        "action",
    )
