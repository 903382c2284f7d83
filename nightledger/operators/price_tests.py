"""Demand estimation and pricing policy evaluation from a randomized price test."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from nightledger.operators.ranges import get_day_range, resolve_overlaps
from nightledger.operators.rate_cards import attach_effective_rates, clip_rate_lines
from nightledger.scaling import join_lookup, materialize

# Percentage changes to the posted rate that the test assigned at random.
TESTED_CHANGE_PCTS = (-20, -10, 0, 10, 20)


def get_price_test_nights(days: DataFrame, price_tests: DataFrame) -> DataFrame:
    """Return the days covered by a price test line, with the ``change_pct`` of the latest matching line."""
    lines = clip_rate_lines(
        price_tests.dropna(subset="change_pct"), get_day_range(days)
    )
    lines = resolve_overlaps(lines, [desc("row_no")]).select(
        "property_code", "month_start", "won_days", "change_pct"
    )
    return attach_effective_rates(days, lines).dropna(subset="change_pct")


def estimate_demand_slopes(nights: DataFrame, *group_cols: str) -> DataFrame:
    """Estimate each group's ``slope`` of occupancy on the relative rate change, with property fixed effects.

    ``std_error`` is clustered by property. The slope requires one property whose rate change varies, and the standard
    error requires two; otherwise they are null. Nights are first aggregated to a few integer sums per property.
    """
    change_pct = col("change_pct").cast("long")

    def centered_product_sum(other: Column) -> Column:
        return (
            count("*") * F.sum(change_pct * other) - F.sum(change_pct) * F.sum(other)
        ) / count("*")

    property_stats = nights.groupBy(
        struct(*group_cols).alias("group"), "property_code"
    ).agg(
        count("*").alias("n_nights"),
        (centered_product_sum(change_pct) / 100**2).alias("xx"),
        (centered_product_sum(col("occupied")) / 100).alias("xy"),
    )
    property_stats = materialize(property_stats)
    slopes = property_stats.groupBy("group").agg(
        try_divide(F.sum("xy"), F.sum("xx")).alias("slope")
    )
    residual = col("xy") - col("slope") * col("xx")
    return (
        join_lookup(property_stats, slopes, ["group"], "inner", ["property_code"])
        .groupBy("group", "slope")
        .agg(
            F.sum("n_nights").alias("n_nights"),
            count("*").alias("n_properties"),
            when(
                count_if(col("xx") > 0) >= 2, sqrt(F.sum(residual**2)) / F.sum("xx")
            ).alias("std_error"),
        )
        .select("group.*", "n_nights", "n_properties", "slope", "std_error")
    )


def adjusted_booking_prob(
    change_pct: Column | int, prob: Column, slope: Column | float
) -> Column:
    """Adjust the booking probability linearly by ``slope`` for a percentage rate change, clamped to [0, 1]."""
    return greatest(least(prob + slope * change_pct / 100, lit(1.0)), lit(0.0))


def best_change_in_range(prob: Column, slope: Column) -> Column:
    """Return the integer percentage in the tested range that maximizes expected rent, breaking ties toward 0."""

    def build_candidate(change_pct: Column) -> Column:
        scaled_rent = floor(
            (100 + change_pct) * adjusted_booking_prob(change_pct, prob, slope) * 1e6
            + 0.5
        )
        return struct(
            (-scaled_rent).alias("loss"),
            F.abs(change_pct).alias("distance"),
            change_pct.alias("change"),
        )

    change_pcts = sequence(lit(min(TESTED_CHANGE_PCTS)), lit(max(TESTED_CHANGE_PCTS)))
    return array_min(transform(change_pcts, build_candidate))["change"]


def best_tested_change(prob: Column, slope: float) -> Column:
    """Return the tested rate change that maximizes expected rent for the given demand ``slope``."""

    def build_candidate(change_pct: int) -> Column:
        adjusted_prob = adjusted_booking_prob(change_pct, prob, slope)
        return struct(
            (-F.round((100 + change_pct) * adjusted_prob, 6)).alias("loss"),
            lit(change_pct).alias("change"),
        )

    return least(*map(build_candidate, TESTED_CHANGE_PCTS))["change"]


def replay_policies(nights: DataFrame, policies: Mapping[str, Column]) -> DataFrame:
    """Evaluate each policy offline on the nights whose assigned rate change matches the policy's choice.

    Assignment is random, so the matched nights are an unbiased sample of all nights.
    """
    rent = col("occupied") * col("posted_rate") * (1 + col("change_pct") / 100)

    def evaluate_policy(name: str, chosen_change: Column) -> Column:
        is_match = col("change_pct") == chosen_change
        return struct(
            lit(name).alias("policy"),
            count("*").alias("n_nights"),
            count_if(is_match).alias("n_matched"),
            avg(when(is_match, col("occupied"))).alias("occupancy"),
            avg(when(is_match, rent)).alias("rent_per_night"),
        )

    outcomes = array(
        *(
            evaluate_policy(name, chosen_change)
            for name, chosen_change in policies.items()
        )
    )
    return nights.agg(outcomes.alias("outcomes")).select(inline("outcomes"))
