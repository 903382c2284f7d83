"""Test the column expression helpers."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import array, avg, col, lit, transform, variance

from nightledger.functions import parsing
from nightledger.functions.dates import in_month_range, weekend_flag
from nightledger.functions.draws import poisson_count, uniform_draw
from nightledger.functions.scores import pearson, predicted_class
from nightledger.operators.baselines import retail_calendar


def evaluate(spark, function, values):
    return (
        spark.range(1)
        .select(transform(array(*map(lit, values)), lambda value: function(value)))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            parsing.parse_integer,
            {"7": 7, "-1": -1, "007": 7},
            ["", " 7", "7\n", "7.0", "two", "3000000000"],
        ),
        (
            parsing.parse_decimal,
            {"1.5": 1.5, "-20": -20.0},
            ["", "$5", "1e3", "NaN", "1,250.00", "5d", "."],
        ),
        (parsing.parse_price, {"$1,250.00": 1250.0, "90": 90.0}, ["N/A", "$"]),
        (
            parsing.parse_date,
            {
                "1/5/2017": date(2017, 1, 5),
                "01/05/2017": date(2017, 1, 5),
                "2/29/2016": date(2016, 2, 29),
            },
            [
                "2/30/2017",
                "1/5/17",
                "2017-01-05",
                "13/1/2017",
                "1/5/2017 ",
                "Total",
                "1/1/0000",
            ],
        ),
        (parsing.yes_no_flag, {"Yes": 1, "No": 0}, ["yes", "Ask", None]),
        (
            parsing.normalize_name,
            {"# Nights": "num_nights", "Fee (Rent)": "fee_rent", "A - B/C": "a___b_c"},
            [],
        ),
    ],
)
def test_parsers_convert_valid_input_and_return_null_otherwise(
    spark, function, readable, unreadable
):
    assert evaluate(spark, function, [*readable, *unreadable]) == [
        *readable.values(),
        *[None] * len(unreadable),
    ]


def test_weekend_flag_covers_friday_to_sunday(spark):
    thursday_to_monday = [date(2016, 3, day) for day in range(3, 8)]
    assert evaluate(spark, weekend_flag, thursday_to_monday) == [
        0.0,
        1.0,
        1.0,
        1.0,
        0.0,
    ]


def test_month_range_wraps_across_year_boundary(spark):
    days = [date(2017, month, 1) for month in (10, 11, 1, 2, 3)]
    assert evaluate(spark, lambda day: in_month_range(day, (11, 2)), days) == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_probability_at_threshold_is_predicted_vacant(spark):
    assert evaluate(spark, predicted_class, [0.5, 0.500001]) == [0, 1]


def test_resample_counts_follow_poisson_distribution(spark):
    counts_df = spark.range(100_000).select(
        poisson_count(uniform_draw(3, "id")).alias("n")
    )
    moments = counts_df.agg(
        avg("n"), variance("n"), avg((col("n") == 0).cast("int"))
    ).first()
    assert tuple(moments) == pytest.approx((1, 1, math.exp(-1)), abs=0.02)


def test_correlation_skips_incomplete_pairs_and_is_null_for_constant_column(spark):
    df = spark.sql(
        "VALUES (1D, 2D, 0.3D), (2D, 4D, 0.1D + 0.2D), (90D, NULL, 0.3D)"
    ).toDF("x", "y", "flat")
    linear_corr, constant_corr = df.agg(
        pearson(col("x"), col("y")), pearson(col("x"), col("flat"))
    ).first()
    assert linear_corr == pytest.approx(1.0)
    assert constant_corr is None
