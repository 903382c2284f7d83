"""Jobs that expand bookings into nights, measure demand over time and maintain a table of current booking states."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from nightledger.folders import resolve_output_dir
from nightledger.functions.dates import date_parts
from nightledger.operators import booking_analysis, stays
from nightledger.sources.keyed_table import KeyedTable
from nightledger.sources.tables import read_input

LEAD_DAYS = (0, 7, 30, 60, 90, 180)

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_PRECISION = 14


def expand_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every booking row, regardless of state, into one row per night with prorated rent."""
    reservations = read_input(spark, data_dir, "reservations")
    return stays.expand_stays(
        reservations.drop("date_booked", "cancellation_date", "transaction_notes")
    )


def booking_pace(
    spark: SparkSession, data_dir: str, *, lead_days: tuple[int, ...] = LEAD_DAYS
) -> DataFrame:
    """Compute the share of nights already booked at each lead time, per city and month."""
    return booking_analysis.compute_booking_pace_by_city(
        stays.get_active_stays(read_input(spark, data_dir, "reservations")), lead_days
    )


def attribute_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the validity periods of each property's city, zip and series from the bookings."""
    return booking_analysis.build_attribute_periods(
        read_input(spark, data_dir, "reservations")
    )


def approx_distinct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bookings and properties per arrival month, per year and overall.

    HyperLogLog sketches are built once per month; the yearly and overall estimates union the monthly sketches.
    """
    code_hash = when(isnotnull("property_code"), xxhash64("property_code"))
    sketch_inputs = {"n_reservations": col("reservation_id"), "n_properties": code_hash}
    return (
        read_input(spark, data_dir, "reservations")
        .dropna(subset="arrival_date")
        .withColumns(date_parts("arrival_date"))
        .groupBy("year", "month")
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(value, _SKETCH_PRECISION).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .rollup("year", "month")
        .agg(
            get(lit(["month", "year", "total"]), bit_count(grouping_id())).alias(
                "grain"
            ),
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
        .select("grain", "year", "month", "n_rows", *sketch_inputs)
    )


def upsert_reservations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the exports into the ``bookings`` table of current states, one calendar year per batch.

    Each batch is labeled with a checksum of its keys. A rerun skips batches that are already merged and processes
    those that are new or have grown.
    """
    reservations = read_input(spark, data_dir, "reservations")
    output_dir = resolve_output_dir(spark, out_dir, "upsert_reservations")
    table = KeyedTable(
        spark, f"{output_dir}/bookings", ["reservation_id"], reservations.schema
    )
    checksum_expr = F.sum(
        F.abs(F.hash("reservation_id", "exported_at").cast("decimal(20)"))
    )
    for year, checksum in sorted(
        reservations.groupBy(F.year("exported_at")).agg(checksum_expr).collect()
    ):
        exported_at = col("exported_at")
        batch = reservations.filter(
            (exported_at >= date(year, 1, 1)) & (exported_at < date(year + 1, 1, 1))
        )
        if (label := f"{year}-{checksum}") not in table.labels():
            table.commit(table.newer_rows(batch, ["exported_at"]), label)
    return table.read()
