"""Tests for analysis jobs on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

from pytest import approx

from nightledger.plans.bookings import quality, stays
from nightledger.plans.evaluation import scores
from nightledger.plans.history import analysis, build
from nightledger.plans.pricing import price_test, rates
from nightledger.plans.reports import baselines, charts
from tests.support import rows_of, write_inputs

# Saturdays in the same week of their respective retail years.
SATURDAYS = {
    2015: date(2015, 7, 4),
    2016: date(2016, 7, 2),
    2017: date(2017, 7, 1),
    2018: date(2018, 7, 7),
}


def july_date(year, n_days=0):
    return SATURDAYS[year] + timedelta(n_days)


def days(property_code, year, occupied, **overrides):
    """Build consecutive ``property_days`` rows from ``SATURDAYS[year]``, skipping days whose flag is None."""
    defaults = {
        "property_zip": "1",
        "series": "Moderate",
        "weekend": 1.0,
        "min_nights": 1,
        "daily_rental_rate": 0.0,
    }
    daily_rows = (
        {"day": july_date(year, n), "occupied": flag}
        for n, flag in enumerate(occupied)
        if flag is not None
    )
    return [
        defaults | {"property_code": property_code} | row | overrides
        for row in daily_rows
    ]


def make_forecast_scores(property_code, year, probs, model="gbt", **overrides):
    defaults = {
        "property_code": property_code,
        "model": model,
        "fold": 0,
        "occupied": 0,
    }
    return [
        defaults | {"day": july_date(year, n), "prob": prob} | overrides
        for n, prob in enumerate(probs)
    ]


def lines(*rows):
    """Build numbered ``season_rates`` or ``price_tests`` rows."""
    return [
        {
            "row_no": row_no,
            "property_code": code,
            "start_date": july_date(year, start),
            "end_date": july_date(year, end),
            **fields,
        }
        for row_no, (code, year, start, end, fields) in enumerate(rows)
    ]


def make_reservation(
    reservation_id, property_code, arrival_date, n_nights, rental_rate=0.0, **overrides
):
    stay = {
        "arrival_date": arrival_date,
        "num_nights": n_nights,
        "rental_rate": rental_rate,
    }
    return (
        {
            "reservation_id": reservation_id,
            "exported_at": datetime(2017, 1, 1),
            "property_code": property_code,
        }
        | stay
        | overrides
    )


def make_property_tables(listing_codes, detail_codes):
    return {
        "listings": [
            {"row_no": row_no, "property_code": code, "url": "/"}
            for row_no, code in enumerate(listing_codes)
        ],
        "property_details": [
            {"row_no": row_no, "property_code": code}
            for row_no, code in enumerate(detail_codes)
        ],
    }


FLAT_RATE_100 = {"season": "Summer", "min_nights": 1} | dict.fromkeys(
    "sun mon tue wed thu fri sat".split(), 100.0
)
# After demeaning by property, sum(x * y) is -0.2 for each property; sum(x * x) is 0.04 for Hut and 0.08 for Barn.
PRICE_TEST_DAYS = days("Hut", 2016, [1, 1, 0, 0, 1]) + days("Barn", 2016, [1, 0])
PRICE_TEST_2016 = [
    (code, 2016, start, end, {"change_pct": change})
    for code, start, end, change in [
        ("Hut", 0, 3, -10),
        ("Hut", 2, 3, 10),
        ("Barn", 0, 0, -20),
        ("Barn", 1, 1, 20),
    ]
]
EXPECTED_SLOPE = -0.4 / 0.12


def test_price_sensitivity_uses_property_fixed_effects(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, property_days=PRICE_TEST_DAYS, price_tests=lines(*PRICE_TEST_2016)
    )
    expected_stats = (True, 6, 2, approx(EXPECTED_SLOPE), approx(2**0.5 / 15 / 0.12))
    actual = rows_of(price_test.price_sensitivity(spark, data_dir))
    assert actual == [
        (False, "Moderate", *expected_stats),
        (True, None, *expected_stats),
    ]


def test_rate_policy_backtest_uses_nights_where_assignment_matches_policy(
    spark, tmp_path
):
    assignments = [
        ("Hut", 2017, n, n, {"change_pct": change})
        for n, change in enumerate([10, -10, 0, -20])
    ]
    data_dir = write_inputs(
        tmp_path,
        property_days=PRICE_TEST_DAYS + days("Hut", 2017, [1, 1, 0, 1]),
        price_tests=lines(*PRICE_TEST_2016, *assignments),
        validation_scores=make_forecast_scores("Hut", 2017, [0.7, 0.7, 0.2, 0.2]),
        season_rates=lines(("Hut", 2017, 0, 3, FLAT_RATE_100)),
    )
    assert rows_of(price_test.rate_policy_backtest(spark, data_dir)) == [
        ("demand_model", 4, 2, 1.0, approx((90 + 80) / 2)),
        ("posted", 4, 1, 0.0, 0.0),
        ("threshold", 4, 2, 0.5, approx(110 / 2)),
    ]


def test_discount_is_capped_by_full_occupancy_or_tested_range(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        property_days=PRICE_TEST_DAYS,
        price_tests=lines(*PRICE_TEST_2016),
        forecast_scores=make_forecast_scores("New", 2018, [0.7, 0.2, 0.5]),
        season_rates=lines(("New", 2018, 0, 1, FLAT_RATE_100)),
        reservations=[make_reservation(1, "New", july_date(2018), 1)],
    )
    assert rows_of(
        rates.recommend_daily_rates(spark, data_dir).drop(
            "property_code", "prob", "posted_rate"
        )
    ) == [
        (july_date(2018), approx(EXPECTED_SLOPE), -9, approx(91), approx(91), True),
        (
            july_date(2018, 1),
            approx(EXPECTED_SLOPE),
            -20,
            approx(80),
            approx(80 * (0.2 - EXPECTED_SLOPE / 5)),
            False,
        ),
        (july_date(2018, 2), approx(EXPECTED_SLOPE), None, None, None, False),
    ]


def test_overlapping_seasons_resolve_by_latest_start_then_sort_order(spark, tmp_path):
    rate_card = [
        (0, 3, "Summer", 3),
        (1, 1, "Event", 7),
        (1, 2, "Holiday", 5),
        (4, 0, "Reversed", 9),
    ]
    data_dir = write_inputs(
        tmp_path,
        reservations=[
            make_reservation(1, "Hut", july_date(2017), 2, 200.0),
            make_reservation(2, "Hut", july_date(2017, 4), 0, 70.0),
        ],
        season_rates=lines(
            *(
                ("Hut", 2017, start, end, {"season": name, "min_nights": n})
                for start, end, name, n in rate_card
            )
        ),
        **make_property_tables(["Hut"], ["Hut"]),
    )
    actual = rows_of(
        build.build_training_table(spark, data_dir),
        "day",
        "daily_rental_rate",
        "season",
        "min_nights",
    )
    expected = [
        (100, "Summer", 3),
        (100, "Event", 7),
        (0, "Holiday", 5),
        (0, "Summer", 3),
        (70, None, 1),
    ]
    assert actual == [(july_date(2017, n), *row) for n, row in enumerate(expected)]


def test_model_comparison_and_correlation_against_baseline(spark, tmp_path):
    forecasts = make_forecast_scores(
        "Hut", 2018, [0.9, 0.5, 0.1]
    ) * 2 + make_forecast_scores("Hut", 2018, [0.5] * 3, "rf")
    history = days("Hut", 2017, [1, 0, 0]) + days("Barn", 2017, [0])
    data_dir = write_inputs(
        tmp_path,
        property_days=history,
        forecast_scores=forecasts + make_forecast_scores("Barn", 2018, [0.3]),
    )
    assert [
        row[:2] + row[3:]
        for row in rows_of(charts.model_comparison(spark, data_dir))
        if row[2] == july_date(2018)
    ] == [
        (False, "Barn", 0.0, 0.3, None, None),
        (False, "Hut", 1.0, 0.9, 0.5, None),
        (True, "All Properties", 0.5, approx(0.6), 0.5, None),
    ]
    actual = rows_of(
        charts.model_correlation(spark, data_dir).filter("choice = 'Hut'"),
        "model",
        "n_days",
        "correlation",
    )
    assert actual == [("gbt", 3, approx(3**0.5 / 2)), ("lr", 0, None), ("rf", 3, None)]


def test_baseline_falls_back_from_property_to_city_to_portfolio(spark, tmp_path):
    history = days("Old", 2017, [1], property_city="Ashby") + days(
        "Far", 2017, [0, 1], property_city="Birch"
    )
    history += days("Nowhere", 2017, [0, 0]) + days(
        "Young", 2017, [None, None, 0], property_city="Ashby"
    )
    data_dir = write_inputs(
        tmp_path,
        property_days=history,
        forecast_scores=make_forecast_scores("Young", 2018, [0.5] * 4),
    )
    actual = [
        row[2:] for row in rows_of(baselines.baseline_with_fallback(spark, data_dir))
    ]
    assert actual == [
        ("city", 1, 1.0),
        ("portfolio", 2, 0.5),
        ("property", 1, 0.0),
        ("none", 0, None),
    ]


def test_revenue_reconciliation_assigns_each_night_to_one_category(spark, tmp_path):
    reservations = [make_reservation(1, "Hut", july_date(2017), 2, 200.0)] * 2 + [
        make_reservation(2, "Hut", july_date(2017, 1), 3, 30.0)
    ]
    reservations += [
        make_reservation(3, "Hut", None, 4, 4.0),
        make_reservation(4, "hut", july_date(2017), None, 5.0),
    ]
    reservations += [
        make_reservation(5, "Banned", None, 2, 6.0),
        make_reservation(6, "Bare", july_date(2017), -3, None),
    ]
    rules = [{"property_code": "Banned", "is_excluded": True}]
    property_tables = make_property_tables(["Hut", "Banned", "Bare"], ["Hut"])
    data_dir = write_inputs(
        tmp_path, reservations=reservations, property_rules=rules, **property_tables
    )
    assert rows_of(quality.revenue_reconciliation(spark, data_dir)) == [
        ("excluded", 2, 6),
        ("in_history", 4, 220),
        ("no_arrival", 4, 4),
        ("no_details", 1, 0),
        ("overlap", 3, 210),
        ("unlisted", 1, 5),
    ]


def test_booking_pace_computes_lead_time_per_night(spark, tmp_path):
    reservations = [
        make_reservation(1, "Hut", july_date(2017), 3, date_booked=july_date(2017, -6)),
        make_reservation(2, "Hut", july_date(2017), 2, date_booked=july_date(2017, 1)),
        make_reservation(
            3, "Hut", july_date(2017), 1, date_booked=july_date(2017, -90)
        ),
        make_reservation(
            4,
            "Hut",
            july_date(2017),
            9,
            date_booked=july_date(2016),
            cancellation_date=july_date(2016),
        ),
    ]
    pace_df = stays.booking_pace(
        spark, write_inputs(tmp_path, reservations=reservations)
    )
    expected = {0: 5, 7: 3, 30: 1, 60: 1, 90: 1, 180: 0}
    assert rows_of(pace_df) == [
        (None, 2017, 7, lead_days, 6, n, approx(n / 6))
        for lead_days, n in expected.items()
    ]


def test_only_short_gaps_between_booked_nights_are_orphan_gaps(spark, tmp_path):
    history = days("Hut", 2017, [0, 1, 0, 1, 0, 0, 1, 0, None, 0, 1], min_nights=2)
    actual = rows_of(
        analysis.vacancy_gaps(spark, write_inputs(tmp_path, property_days=history))
    )
    gaps = [(0, 0, False), (2, 2, True), (4, 5, False), (7, 7, False), (9, 9, False)]
    assert actual == [
        ("Hut", july_date(2017, a), july_date(2017, b), b - a + 1, 2, is_orphan)
        for a, b, is_orphan in gaps
    ]


def test_backtest_compares_model_and_baselines_on_common_days(spark, tmp_path):
    history = days("Hut", 2015, [1, 1]) + days("Hut", 2016, [0])
    holdout = make_forecast_scores("Hut", 2017, [0.8, 0.1], occupied=1)
    data_dir = write_inputs(tmp_path, property_days=history, validation_scores=holdout)
    assert rows_of(scores.last_year_rule_backtest(spark, data_dir)) == [
        ("last_year", True, 1, 1.0, 0.0),
        ("model", True, 1, approx(0.04), 1.0),
        ("slot_mean", True, 1, 0.25, 0.0),
    ]
