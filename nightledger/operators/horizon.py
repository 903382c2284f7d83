"""Generate the dates and model features for the forecast horizon."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, month

from nightledger.functions.dates import explode_date_range, weekend_flag
from nightledger.operators.history import (
    BOOKED_ATTRIBUTES,
    get_latest_attributes,
    slice_days,
)
from nightledger.operators.homes import DETAIL_COLUMNS
from nightledger.operators.rate_cards import attach_season
from nightledger.scaling import repartition_if_needed

_CARRY_FORWARD_COLUMNS = (
    *BOOKED_ATTRIBUTES,
    *(name for name in DETAIL_COLUMNS if name != "property_size"),
)


def _horizon_end_date(start: date, n_days: int) -> date:
    if n_days < 1:
        raise ValueError(f"A horizon needs at least one day, not {n_days}")
    return start + timedelta(days=n_days - 1)


def explode_horizon_days(df: DataFrame, start: date, n_days: int) -> DataFrame:
    """Explode each row into one row per ``day`` of the horizon."""
    return df.withColumn(
        "day", explode_date_range(lit(start), lit(_horizon_end_date(start, n_days)))
    )


def horizon_days(spark: SparkSession, start: date, n_days: int) -> DataFrame:
    """Return one row per ``day`` of the horizon."""
    return explode_horizon_days(spark.range(1, numPartitions=1), start, n_days).select(
        "day"
    )


def build_horizon_features(
    history: DataFrame, rates: DataFrame, start: date, n_days: int
) -> DataFrame:
    """Build ``n_days`` days of model features for every property with history before ``start``.

    Attributes are carried forward from the property's last day before ``start``; seasons come from its rate card.
    """
    properties = get_latest_attributes(
        slice_days(history, before=start), _CARRY_FORWARD_COLUMNS
    )
    days = explode_horizon_days(
        repartition_if_needed(properties), start, n_days
    ).select(
        "property_code",
        "day",
        month("day").alias("month"),
        *_CARRY_FORWARD_COLUMNS,
        weekend_flag("day").alias("weekend"),
    )
    return attach_season(days, rates, (start, _horizon_end_date(start, n_days)))
