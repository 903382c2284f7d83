"""Streaming jobs over exported booking records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    dayofweek,
    isnotnull,
    lit,
    to_date,
    when,
)

from nightledger import settings
from nightledger.folders import resolve_output_dir
from nightledger.functions.dates import explode_date_range
from nightledger.operators.ranges import date_spine, get_day_range
from nightledger.operators.reports import get_model_scores
from nightledger.operators.stays import (
    estimate_history_partitions,
    is_active_booking,
    prorate_rent,
    stay_length,
    with_stay_range,
)
from nightledger.scaling import (
    broadcast_if_small,
    join_lookup,
    materialize,
    repartition_for_sort,
)
from nightledger.sources.keyed_table import KeyedTable
from nightledger.sources.tables import read_input
from nightledger.streaming import runner
from nightledger.streaming.runner import FILES_PER_BATCH

_STATE_KEY = ["reservation_id", "exported_at"]
_STAY_COLUMNS = [
    "property_code",
    "arrival_date",
    "num_nights",
    "rental_rate",
    "cancellation_date",
]
_NIGHT_KEY = ["property_code", "day"]
_DATE_RANGE_KEY = ["property_code", "first_day", "last_day"]

# Store rent as a fixed-point decimal so that retracting a stay subtracts exactly what it added.
_MONEY_TYPE = "decimal(36, 12)"
_NIGHT_TOTALS_SCHEMA = (
    f"property_code string, day date, n_stays bigint, revenue {_MONEY_TYPE}"
)
_WEEKLY_TOTALS_SCHEMA = "week_start date, property_city string, n_updates bigint, n_cancellations bigint, n_nights bigint"
_FORECAST_CHECKS_SCHEMA = """
    reservation_id bigint, exported_at timestamp_ntz, property_code string, n_scored_nights bigint,
    mean_prob double, n_unlikely_nights bigint"""


def _compute_night_deltas(upserts: DataFrame, retractions: DataFrame) -> DataFrame:
    """Return signed per-night stay and revenue deltas for active booking states, partitioned by property.

    Stays with the same date range are pre-aggregated so that a heavily booked property does not become a hot key.
    Per-night rows are never shuffled.
    """
    states = upserts.withColumn("sign", lit(1)).unionByName(
        retractions.withColumn("sign", lit(-1))
    )
    signed_rent = (coalesce("daily_rental_rate", lit(0.0)) * col("sign")).cast(
        _MONEY_TYPE
    )
    stays = prorate_rent(with_stay_range(states.filter(is_active_booking())))
    ranges = stays.groupBy(_DATE_RANGE_KEY).agg(
        F.sum("sign").alias("n_stays"), F.sum(signed_rent).alias("revenue")
    )
    return date_spine(
        repartition_for_sort(
            ranges, estimate_history_partitions(states), "property_code"
        )
    )


def stream_nights_on_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain active stay counts and revenue per property and night as bookings are created, changed or cancelled.

    ``bookings`` stores the latest state of each booking and ``nights`` stores the totals. A newer state retracts
    the previous state's nights and adds its own, so each batch rewrites only the affected nights.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream_nights_on_books")
    stream = runner.read_input_stream(
        spark, data_dir, "reservations", files_per_batch
    ).select(*_STATE_KEY, *_STAY_COLUMNS)
    bookings = KeyedTable(
        spark, f"{job_dir}/bookings", ["reservation_id"], stream.schema
    )
    nights = KeyedTable(
        spark,
        f"{job_dir}/nights",
        _NIGHT_KEY,
        _NIGHT_TOTALS_SCHEMA,
        bucket_by=["property_code"],
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        upserts = materialize(bookings.newer_rows(batch_df, ["exported_at"]))
        retractions = bookings.look_up(upserts)
        # Commit the totals first so that a batch replayed after that commit can still look up the states it replaces.
        runner.add_to_totals(nights, _compute_night_deltas(upserts, retractions), label)
        bookings.commit(upserts, label, upserts.count())

    runner.process_available_batches(stream, job_dir, upsert_batch)
    return (
        nights.read()
        .filter("n_stays > 0")
        .withColumn("revenue", col("revenue").cast("double"))
    )


def stream_weekly_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``weekly`` booking activity counts per city, deduplicating rows no matter how late they arrive."""
    job_dir = resolve_output_dir(spark, out_dir, "stream_weekly_bookings")
    weekly = KeyedTable(
        spark,
        f"{job_dir}/weekly",
        ["week_start", "property_city"],
        _WEEKLY_TOTALS_SCHEMA,
    )
    stream = runner.read_input_stream(spark, data_dir, "reservations", files_per_batch)
    states = runner.first_sightings(
        stream.select(*_STATE_KEY, "property_city", "num_nights", "cancellation_date")
    )
    is_cancelled = isnotnull("cancellation_date")
    deltas = states.select(
        date_sub(to_date("exported_at"), dayofweek("exported_at") - 1).alias(
            "week_start"
        ),
        "property_city",
        lit(1).alias("n_updates"),
        is_cancelled.cast("int").alias("n_cancellations"),
        when(is_cancelled, 0).otherwise(stay_length()).alias("n_nights"),
    )
    runner.process_available_batches(
        deltas, job_dir, partial(runner.add_to_totals, weekly)
    )
    return weekly.read()


def check_against_forecast(
    states: DataFrame, scores: DataFrame, unlikely_up_to: float
) -> DataFrame:
    """Add scored-night counts and mean forecast probability to booking states, dropping those with no scored nights.

    Each distinct property and date range is scored once, so the cost of a skewed property is bounded by the number
    of possible date ranges. Scores are filtered to the properties in ``states`` before the join.
    """
    ranges = materialize(states.select(_DATE_RANGE_KEY).distinct())
    properties = broadcast_if_small(
        ranges.select("property_code").distinct(), ranges.count()
    )
    nights = ranges.withColumn("day", explode_date_range("first_day", "last_day"))
    scored = join_lookup(
        nights,
        scores.join(properties, "property_code", "left_semi"),
        _NIGHT_KEY,
        "inner",
        _DATE_RANGE_KEY,
    )
    range_stats = scored.groupBy(_DATE_RANGE_KEY).agg(
        count("*").alias("n_scored_nights"),
        avg("prob").alias("mean_prob"),
        count_if(col("prob") <= unlikely_up_to).alias("n_unlikely_nights"),
    )
    return join_lookup(states, range_stats, _DATE_RANGE_KEY, "inner", _STATE_KEY).drop(
        "first_day", "last_day"
    )


def stream_bookings_vs_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    model: str = settings.PRODUCTION_MODEL,
    unlikely_up_to: float = settings.REVIEW_THRESHOLDS[0],
) -> DataFrame:
    """Append forecast probability statistics for the booked nights to ``checks``, once per active booking state."""
    job_dir = resolve_output_dir(spark, out_dir, "stream_bookings_vs_forecast")
    scores = materialize(
        get_model_scores(read_input(spark, data_dir, "forecast_scores"), model)
    )
    first_day, last_day = (lit(day).cast("date") for day in get_day_range(scores))
    # Stays outside the forecast window can never match, so filter them out before they reach the state store.
    stream = (
        with_stay_range(
            runner.read_input_stream(spark, data_dir, "reservations", files_per_batch)
        )
        .filter(
            is_active_booking()
            & (col("first_day") <= last_day)
            & (col("last_day") >= first_day)
        )
        .select(*_STATE_KEY, "property_code", "first_day", "last_day")
        .transform(runner.first_sightings)
    )

    def check_batch(batch_df: DataFrame, label: str) -> None:
        checks = check_against_forecast(materialize(batch_df), scores, unlikely_up_to)
        runner.append_batch_idempotent(checks, f"{job_dir}/checks", label)

    runner.process_available_batches(stream, job_dir, check_batch)
    return runner.read_appended(spark, f"{job_dir}/checks", _FORECAST_CHECKS_SCHEMA)
