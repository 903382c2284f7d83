"""Data quality checks on bookings: invalid rows, conflicts, and rows excluded from the daily history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, size

from nightledger.concurrency import run_concurrently
from nightledger.folders import resolve_output_dir
from nightledger.operators import booking_analysis, double_bookings
from nightledger.operators.homes import compute_source_coverage
from nightledger.operators.stays import flag_quality_issues, get_active_stays
from nightledger.sources.tables import (
    check_input_schema,
    read_input,
    read_inputs,
    store,
)


def validate_reservations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split booking rows into the ``clean`` and ``quarantine`` tables, and return each invalid row's failed checks."""
    check_input_schema(spark, data_dir, "reservations")
    output_dir = resolve_output_dir(spark, out_dir, "validate_reservations")
    flagged = flag_quality_issues(
        *read_inputs(spark, data_dir, "reservations", "listings")
    )
    is_valid = size("problems") == 0
    _, quarantine = run_concurrently(
        spark,
        lambda: store(flagged.filter(is_valid).drop("problems"), f"{output_dir}/clean"),
        lambda: store(flagged.filter(~is_valid), f"{output_dir}/quarantine"),
    )
    return (
        quarantine.withColumn("problem", explode("problems"))
        .groupBy("reservation_id", "exported_at", "problem")
        .agg(count("*").alias("n_copies"))
    )


def property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each property code, and whether the property is valid for the analysis."""
    tables = (
        "reservations",
        "listings",
        "property_details",
        "property_rules",
        "season_rates",
    )
    return compute_source_coverage(*read_inputs(spark, data_dir, *tables))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the exported nights and rent by outcome: included in the daily history, or dropped by a specific rule."""
    tables = ("reservations", "listings", "property_details", "property_rules")
    return booking_analysis.reconcile_nights(*read_inputs(spark, data_dir, *tables))


def misspelt_home_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled property codes in bookings to listed properties, with the active nights and rent affected."""
    reservations, listings = read_inputs(spark, data_dir, "reservations", "listings")
    return booking_analysis.find_misspelled_codes(
        get_active_stays(reservations), listings
    )


def cancellation_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occupied days per property and year that come only from cancelled or superseded rows."""
    return booking_analysis.count_overstated_days(
        read_input(spark, data_dir, "reservations")
    )


def double_booked_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a property has multiple active stays, which the daily table cannot represent."""
    return double_bookings.find_double_booked_spans(
        get_active_stays(read_input(spark, data_dir, "reservations"))
    )


def resolve_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each active stay in full on a first-come, first-served basis."""
    return double_bookings.resolve_booking_conflicts(
        get_active_stays(read_input(spark, data_dir, "reservations"))
    )
