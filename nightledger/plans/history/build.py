"""Jobs that build the daily history, training and scoring tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger import settings
from nightledger.folders import resolve_output_dir
from nightledger.operators.history import build_daily_history
from nightledger.operators.homes import get_managed_properties
from nightledger.operators.horizon import build_horizon_features
from nightledger.operators.ranges import get_day_range
from nightledger.operators.rate_cards import build_season_periods
from nightledger.operators.stays import (
    build_booked_periods,
    estimate_history_partitions,
    with_stay_range,
)
from nightledger.sources.catalog import YEAR_PROPERTY_LAYOUT, TableLayout, publish_table
from nightledger.sources.schemas import PROPERTY_TABLES
from nightledger.sources.tables import read_input, read_inputs, store


def build_training_rows(
    reservations: DataFrame, properties: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build the properties' daily history, enriched with each day's season and minimum stay."""
    day_range = get_day_range(with_stay_range(reservations), "first_day", "last_day")
    n_partitions = estimate_history_partitions(reservations)
    return build_daily_history(
        build_booked_periods(reservations, n_partitions),
        properties,
        build_season_periods(rates, day_range, n_tasks=n_partitions),
    )


def build_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str | None = None,
    layout: TableLayout = YEAR_PROPERTY_LAYOUT,
) -> DataFrame:
    """Write ``history``: one row per managed property and day, from its first booked night to its last.

    Cancelled bookings are included. Overlapping bookings are resolved per night in favour of the earliest booking.
    Property attributes are forward-filled over vacant days. The output is partitioned by year. If ``table`` is
    given, the history is published to that catalog table instead, using ``layout``.
    """
    properties = get_managed_properties(*read_inputs(spark, data_dir, *PROPERTY_TABLES))
    reservations = read_input(spark, data_dir, "reservations")
    history = build_daily_history(
        build_booked_periods(reservations, estimate_history_partitions(reservations)),
        properties,
    )
    if table:
        return publish_table(
            history, table, out_dir and f"{out_dir}/{table}.loads", layout
        )
    return store(
        history,
        f"{resolve_output_dir(spark, out_dir, 'build_history')}/history",
        "year",
    )


def build_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str | None = None,
    layout: TableLayout = TableLayout(),
) -> DataFrame:
    """Write ``training``: the daily history with each day's season and minimum stay from the rate card.

    If ``table`` is given, publish to that catalog table instead. Training jobs accept it as ``training_table``.
    """
    reservations, rates = read_inputs(spark, data_dir, "reservations", "season_rates")
    training = build_training_rows(
        reservations,
        get_managed_properties(*read_inputs(spark, data_dir, *PROPERTY_TABLES)),
        rates,
    )
    if table:
        return publish_table(
            training, table, out_dir and f"{out_dir}/{table}.loads", layout
        )
    return store(
        training,
        f"{resolve_output_dir(spark, out_dir, 'build_training_table')}/training",
    )


def build_scoring_horizon(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = settings.FORECAST_START,
    n_days: int = settings.HORIZON_DAYS,
) -> DataFrame:
    """Write ``horizon``: model features for every known property on each day of the forecast horizon."""
    horizon = build_horizon_features(
        *read_inputs(spark, data_dir, "property_days", "season_rates"), start, n_days
    )
    return store(
        horizon,
        f"{resolve_output_dir(spark, out_dir, 'build_scoring_horizon')}/horizon",
    )
