"""Jobs for rate reviews, expected revenue and rate recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from nightledger import folders, settings
from nightledger.functions.dates import date_parts, in_month_range
from nightledger.models import pricing
from nightledger.operators.history import get_latest_attributes, slice_days
from nightledger.operators.price_tests import (
    best_change_in_range,
    adjusted_booking_prob,
    get_price_test_nights,
)
from nightledger.operators.ranges import date_spine, get_day_range
from nightledger.operators.rate_cards import (
    attach_posted_rate,
    check_rate_card_coverage,
    price_stays,
)
from nightledger.operators.reports import horizon_start, get_model_scores
from nightledger.operators.stays import get_active_stays, with_stay_range
from nightledger.plans.pricing.price_test import price_sensitivity
from nightledger.scaling import join_lookup, materialize, disable_broadcast
from nightledger.settings import PEAK_SEASON, PRODUCTION_MODEL, PeakSeason
from nightledger.sources.tables import input_path, read_inputs

# A slope must be below this value to indicate that higher rates reduce demand.
_MAX_DEMAND_SLOPE = -0.000001


def _load_scores_with_rates(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    forecasts, rates = read_inputs(spark, data_dir, "forecast_scores", "season_rates")
    return attach_posted_rate(
        get_model_scores(forecasts, model), rates, get_day_range(forecasts)
    )


def rate_review_days(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: tuple[float, ...] = settings.REVIEW_THRESHOLDS,
    peak: PeakSeason = PEAK_SEASON,
    model: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Return forecast days with the posted rate and an ``above_<percent>`` flag for each probability threshold."""
    flags = (
        (col("prob") > threshold).alias(f"above_{threshold * 100:g}".replace(".", "_"))
        for threshold in thresholds
    )
    is_peak = in_month_range("day", peak.months).alias("is_peak")
    return _load_scores_with_rates(spark, data_dir, model).select(
        "property_code", "day", "prob", *flags, is_peak, "season", "posted_rate"
    )


def expected_revenue(
    spark: SparkSession, data_dir: str, *, model: str = PRODUCTION_MODEL
) -> DataFrame:
    """Compute expected nights and revenue per property and month from the forecast and posted rates."""
    return (
        _load_scores_with_rates(spark, data_dir, model)
        .withColumns(date_parts("day"))
        .groupBy("property_code", "year", "month")
        .agg(
            count("*").alias("n_days"),
            count_if(isnull("posted_rate")).alias("n_unpriced_days"),
            F.sum("prob").alias("expected_nights"),
            coalesce(F.sum(col("prob") * col("posted_rate")), lit(0.0)).alias(
                "expected_revenue"
            ),
        )
    )


def posted_vs_paid_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active stay's rate card price with the rent paid, and flag stays below the minimum length."""
    reservations, rates = read_inputs(spark, data_dir, "reservations", "season_rates")
    day_range = get_day_range(with_stay_range(reservations), "first_day", "last_day")
    return price_stays(get_active_stays(reservations), rates, day_range)


def season_rate_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = settings.FORECAST_START,
    n_days: int = settings.HORIZON_DAYS,
) -> DataFrame:
    """Check each listed property's rate card for season gaps and overlaps within the horizon."""
    return check_rate_card_coverage(
        *read_inputs(spark, data_dir, "listings", "season_rates"), start, n_days
    )


def _load_peak_nights(
    spark: SparkSession, data_dir: str, peak: PeakSeason, model: str
) -> DataFrame:
    """Load peak-season scores with posted rates, setting ``is_booked`` from the daily table and active stays."""
    days, reservations, forecasts = read_inputs(
        spark, data_dir, "property_days", "reservations", "forecast_scores"
    )
    join_keys = ["property_code", "day"]
    first_day = horizon_start(forecasts)
    stay_nights = date_spine(
        get_active_stays(reservations).filter(col("last_day") >= first_day)
    )
    booked = (
        slice_days(days, start=first_day)
        .filter("occupied = 1")
        .select(join_keys)
        .union(stay_nights.select(join_keys))
    )
    booked = (
        slice_days(booked, months=peak.months)
        .distinct()
        .withColumn("is_booked", lit(True))
    )
    nights = slice_days(
        _load_scores_with_rates(spark, data_dir, model), months=peak.months
    )
    return nights.join(disable_broadcast(booked), join_keys, "left").fillna(
        {"is_booked": False}
    )


def recommend_daily_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = settings.FORECAST_START,
    peak: PeakSeason = PEAK_SEASON,
    model: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Recommend the rate that maximises expected rent per property and peak day, within the price test's range.

    Demand is modelled with the test's peak-season ``slope`` for the property's latest series, falling back to the
    portfolio slope if the series has no negative slope. The recommendation is null without a negative slope or a
    positive posted rate. Nights that are already booked are flagged but still get a recommendation.
    """
    slopes = price_sensitivity(spark, data_dir, before=start, peak=peak)
    slopes = materialize(
        slopes.filter(col("is_peak") & (col("slope") < _MAX_DEMAND_SLOPE))
    )
    properties = get_latest_attributes(
        slice_days(*read_inputs(spark, data_dir, "property_days"), before=start),
        ["series"],
    )
    properties = join_lookup(
        properties,
        slopes.filter("NOT is_portfolio"),
        ["series"],
        "inner",
        salt_by=["property_code"],
    )
    nights = _load_peak_nights(spark, data_dir, peak, model)
    nights = nights.join(
        disable_broadcast(properties.select("property_code", "slope")),
        "property_code",
        "left",
    )
    nights = nights.withColumn(
        "slope",
        coalesce("slope", slopes.filter("is_portfolio").agg(F.max("slope")).scalar()),
    )
    prob = col("prob")
    slope = col("slope")
    change_pct = col("change_pct")
    can_recommend = slope.isNotNull() & (col("posted_rate") > 0)
    recommended_rate = col("posted_rate") * (1 + change_pct / 100)
    return nights.withColumn(
        "change_pct", when(can_recommend, best_change_in_range(prob, slope))
    ).select(
        "property_code",
        "day",
        "prob",
        "posted_rate",
        "slope",
        "change_pct",
        recommended_rate.alias("recommended_rate"),
        (recommended_rate * adjusted_booking_prob(change_pct, prob, slope)).alias(
            "expected_rent"
        ),
        "is_booked",
    )


def rates_within_paid_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = settings.FORECAST_START,
    peak: PeakSeason = PEAK_SEASON,
    assumed_sensitivity: float = pricing.ASSUMED_SENSITIVITY,
    min_paid_nights: int = pricing.MIN_PAID_NIGHTS,
    model: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Recommend peak rates bounded by each property's historical paid prices rather than by the tested range.

    Price sensitivity and each property's price band are estimated from past peak seasons; see
    :mod:`nightledger.models.pricing`. Sensitivity comes from ``price_tests`` if that table exists, and otherwise
    from the posted rates. Nights that are already booked are included but not repriced.
    """
    days, rates = read_inputs(spark, data_dir, "property_days", "season_rates")
    history = slice_days(days, before=start, months=peak.months).select(
        "property_code", "day", "series", "weekend", "occupied", "daily_rental_rate"
    )
    priced_history = materialize(
        attach_posted_rate(history, rates, get_day_range(history))
    )
    peak_nights = _load_peak_nights(spark, data_dir, peak, model)
    if folders.exists(spark, input_path(data_dir, "price_tests")):
        test_nights = get_price_test_nights(
            priced_history, *read_inputs(spark, data_dir, "price_tests")
        )
        sensitivity = pricing.estimate_sensitivity_from_test(
            test_nights, assumed_sensitivity
        )
    else:
        sensitivity = pricing.estimate_sensitivity(priced_history, assumed_sensitivity)
    return pricing.recommend_rates(
        peak_nights,
        pricing.compute_price_bands(priced_history, min_paid_nights),
        sensitivity,
    )
