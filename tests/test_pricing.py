"""Tests for rate recommendations, using a simulated market with known price sensitivity."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, exp, lit, log, year

from nightledger.functions.draws import uniform_draw
from nightledger.models import pricing
from nightledger.plans.pricing import rates
from tests.support import to_pandas


def simulate_market(spark, sensitivity):
    """Simulate 60 properties over five years, with occupancy responding to a random yearly markup per property."""
    property_code = col("id") % 60
    day = date_add(lit(date(2012, 1, 1)), (col("id") / 60).cast("int"))
    markup = (uniform_draw(1, property_code, year(day)) - 0.5) * 0.6
    log_odds = uniform_draw(2, property_code) - 0.5 - sensitivity * markup
    return spark.range(60 * 5 * 365).select(
        property_code.alias("property_code"),
        day.alias("day"),
        *(lit("same").alias(name) for name in ("series", "season", "weekend")),
        ((100 + 10 * property_code) * exp(markup)).alias("posted_rate"),
        (uniform_draw(3, "id") < 1 / (1 + exp(-log_odds)))
        .cast("int")
        .alias("occupied"),
    )


def test_estimate_recovers_true_price_sensitivity(spark):
    estimate = pricing.estimate_sensitivity(simulate_market(spark, 3.0))
    assert (estimate.value, estimate.source) == (
        pytest.approx(3.0, rel=0.1),
        "measured",
    )


@pytest.mark.parametrize(
    ("sensitivity", "expected"), [(3.0, (3.0, "price_test")), (0.0, (2.0, "assumed"))]
)
def test_price_test_recovers_sensitivity_or_falls_back_to_default(
    spark, sensitivity, expected
):
    markup = log(col("posted_rate") / (100 + 10 * col("property_code")))
    estimate = pricing.estimate_sensitivity_from_test(
        simulate_market(spark, sensitivity).withColumn(
            "change_pct", F.round(100 * markup)
        )
    )
    assert (estimate.value, estimate.source) == (
        pytest.approx(expected[0], rel=0.15),
        expected[1],
    )


@pytest.mark.parametrize("sensitivity", [0.0, -2.0])
def test_non_positive_sensitivity_falls_back_to_assumed_value(spark, sensitivity):
    assert pricing.estimate_sensitivity(
        simulate_market(spark, sensitivity), 1.5
    ) == pricing.PriceSensitivity(1.5, "assumed")


@pytest.mark.parametrize("sensitivity", [0.8, 2.5])
def test_recommended_rate_maximizes_expected_revenue_within_band(spark, sensitivity):
    days_df = spark.range(21).selectExpr(
        "'Hut' property_code", "id / 20 prob", "200D posted_rate", "false is_booked"
    )
    band_df = spark.sql(
        "SELECT 'Hut' AS property_code, 0.7D AS lowest, 1.3D AS highest"
    )
    factors = np.linspace(0.7, 1.3, 6001)
    for row in pricing.recommend_rates(
        days_df, band_df, pricing.PriceSensitivity(sensitivity, "assumed")
    ).collect():
        scaled = row.prob * factors**-sensitivity
        assert row.recommended_rent == pytest.approx(
            (200 * factors * scaled / (scaled + 1 - row.prob)).max()
        )
        assert 140 <= row.recommended_rate <= 260


def test_review_columns_are_named_after_thresholds(spark, sample):
    days_pdf = to_pandas(rates.rate_review_days(spark, sample, thresholds=(0.3, 0.625)))
    assert (days_pdf.above_30 == (days_pdf.prob > 0.3)).all()
    assert (days_pdf.above_62_5 == (days_pdf.prob > 0.625)).all()
