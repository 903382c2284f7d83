"""Incremental updates to a stored daily table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct, to_json, xxhash64

from nightledger.folders import resolve_output_dir
from nightledger.operators.history import VACANT_DEFAULTS, build_daily_history
from nightledger.operators.homes import filter_managed_stays, get_managed_properties
from nightledger.operators.late_stays import build_late_stay_upserts
from nightledger.operators.rows import union_all
from nightledger.operators.stays import (
    build_booked_periods,
    estimate_history_partitions,
    with_stay_range,
)
from nightledger.scaling import materialize
from nightledger.sources.keyed_table import KeyedTable
from nightledger.sources.schemas import PROPERTY_TABLES
from nightledger.sources.stages import fingerprint
from nightledger.sources.tables import input_path, read_input, read_inputs

FIRST_LOAD_END = date(2019, 1, 1)

_PROPERTY_COL = "property_code"


def _compute_input_digests(reservations: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute a ``digest`` of the history inputs of each managed property that has bookings."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20)").alias("hash")
    booking_inputs = reservations.drop(
        "date_booked", "cancellation_date", "transaction_notes"
    )
    booking_hashes = (
        booking_inputs.select(_PROPERTY_COL, row_hash)
        .groupBy(_PROPERTY_COL)
        .agg(F.sum("hash").alias("bookings"))
    )
    input_hashes = booking_hashes.join(
        properties.select(_PROPERTY_COL, row_hash), _PROPERTY_COL
    )
    return input_hashes.select(
        _PROPERTY_COL, xxhash64("bookings", "hash").alias("digest")
    )


def _count_history_rows(stays: DataFrame, properties: DataFrame) -> int:
    """Return the row count of these properties' daily history without building it."""
    n_days = (datediff(F.max("last_day"), F.min("first_day")) + 1).alias("n_days")
    day_counts = (
        with_stay_range(stays)
        .groupBy(_PROPERTY_COL)
        .agg(n_days)
        .join(properties, _PROPERTY_COL, "left_semi")
    )
    return day_counts.agg(F.sum("n_days")).first()[0] or 0


def refresh_history_incrementally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_end: date = FIRST_LOAD_END,
) -> DataFrame:
    """Refresh the stored ``history`` by rebuilding only the properties whose inputs have changed.

    Each property has one extra row, with a null ``day``, holding a digest of its loaded bookings and attributes.
    A property is rebuilt when its digest changes, so change detection is independent of export time and source
    file, and also picks up updates and deletes.

    If the table is empty, an initial load of the exports before ``first_load_end`` runs first. ``rebuilt`` flags
    the rows replaced or inserted by a refresh since that load.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'refresh_history_incrementally')}/history",
        [_PROPERTY_COL],
    )
    reservations = read_input(spark, data_dir, "reservations")
    properties = materialize(
        get_managed_properties(*read_inputs(spark, data_dir, *PROPERTY_TABLES))
    )

    def upsert_history(stays: DataFrame, digests: DataFrame, rebuilt: bool) -> None:
        n_rows = _count_history_rows(stays, properties)
        arrange = partial(table.arrange, n_rows=n_rows)
        history = build_daily_history(
            build_booked_periods(stays, estimate_history_partitions(stays)),
            properties,
            arrange=arrange,
        )
        upserts = union_all(
            [history.withColumn("rebuilt", lit(rebuilt)), arrange(digests)]
        )
        table.commit(upserts, f"load-{len(table.labels())}", n_rows, is_arranged=True)

    if not table.labels():
        initial_exports = reservations.filter(col("exported_at") < first_load_end)
        upsert_history(
            initial_exports,
            _compute_input_digests(initial_exports, properties),
            rebuilt=False,
        )
    stored_digests = (
        table.read()
        .filter("day IS NULL")
        .select(_PROPERTY_COL, col("digest").alias("loaded"))
    )
    joined_digests = _compute_input_digests(reservations, properties).join(
        stored_digests, _PROPERTY_COL, "full"
    )
    changed_digests = materialize(
        joined_digests.filter("digest IS DISTINCT FROM loaded").drop("loaded")
    )
    if not changed_digests.isEmpty():
        upsert_history(
            filter_managed_stays(reservations, changed_digests),
            changed_digests,
            rebuilt=True,
        )
    return table.read().filter("day IS NOT NULL").drop("digest")


def merge_late_stays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving bookings into ``daily``, a stored copy of the daily table, writing only changed days.

    ``action`` records whether each row was kept from the copy, updated from vacant, or inserted.
    """
    output_dir = resolve_output_dir(spark, out_dir, "merge_late_stays")
    table = KeyedTable(
        spark, f"{output_dir}/daily", [_PROPERTY_COL, "day"], bucket_by=[_PROPERTY_COL]
    )
    days, reservations = read_inputs(spark, data_dir, "property_days", "reservations")
    table.commit(days.withColumn("action", lit("kept")), "copy", days.count())
    commit_label = (
        f"bookings-{fingerprint(spark, [input_path(data_dir, 'reservations')])}"
    )
    if commit_label not in table.labels():
        table.commit(build_late_stay_upserts(table.read(), reservations), commit_label)
    return table.read().select(
        "property_code", "day", "property_city", "series", *VACANT_DEFAULTS, "action"
    )
