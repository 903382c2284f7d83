"""Tests for the reports, checked against hand-calculated examples."""

from datetime import date, timedelta

import pytest

from nightledger.plans.reports import charts
from tests.support import rows_of, write_inputs

# Saturdays in the same week of their respective retail years.
JULY_2015 = date(2015, 7, 4)
JULY_2016 = date(2016, 7, 2)
JULY_2017 = date(2017, 7, 1)
JULY_2018 = date(2018, 7, 7)


def write_report_inputs(data_dir, history, scores=()):
    placeholders = {
        "property_zip": "1",
        "series": "Moderate",
        "weekend": 1.0,
        "min_nights": 1,
        "daily_rental_rate": 0.0,
    }
    return write_inputs(
        data_dir,
        property_days=[
            dict(zip(("property_code", "day", "occupied"), row), **placeholders)
            for row in history
        ],
        forecast_scores=[
            dict(zip(("property_code", "day", "prob"), row), model="gbt")
            for row in scores
        ],
    )


@pytest.fixture(scope="module")
def three_homes(tmp_path_factory):
    history = [
        ("Old", JULY_2015, 1),
        ("Old", JULY_2016, 1),
        ("Old", JULY_2017, 1),
        ("Young", JULY_2017, 0),
    ]
    scores = [
        ("Old", JULY_2018, 0.9),
        ("Young", JULY_2018, 0.5),
        ("New", JULY_2018, 0.1),
    ]
    return write_report_inputs(tmp_path_factory.mktemp("three_homes"), history, scores)


def test_portfolio_occupancy_averages_over_days_not_properties(spark, three_homes):
    assert rows_of(charts.portfolio_year_report(spark, three_homes)) == [
        (JULY_2018, 0.75, pytest.approx(0.5), 2)
    ]


def test_num_years_is_history_year_count_minus_one(spark, three_homes):
    assert rows_of(
        charts.property_year_report(spark, three_homes),
        "property_code",
        "occupied",
        "num_years",
    ) == [
        ("New", None, -1),
        ("Old", 1.0, 2),
        ("Young", 0.0, 0),
    ]


def test_peak_reports_scale_down_baseline_but_not_forecast(spark, three_homes):
    assert rows_of(charts.portfolio_peak_report(spark, three_homes), "occupied") == [
        (0.5 / 2.5,)
    ]
    property_report_df = charts.occupancy_report(
        spark, three_homes, choice="Old", period="peak"
    )
    assert rows_of(property_report_df) == [(JULY_2018, 0.4, 0.9, 2)]


def test_baseline_covers_366_days_for_property_and_365_for_portfolio(spark, tmp_path):
    start = date(2018, 2, 4)
    history = [("Hut", start - timedelta(offset), 1) for offset in range(1, 372)]
    data_dir = write_report_inputs(
        tmp_path,
        history,
        [("Hut", start + timedelta(offset), 0.5) for offset in range(400)],
    )
    for report, n_baseline_days in (
        (charts.property_year_report, 366),
        (charts.portfolio_year_report, 365),
    ):
        baseline = [
            occupied
            for _, occupied in rows_of(report(spark, data_dir), "day", "occupied")
        ]
        assert baseline == [1.0] * n_baseline_days + [None] * (400 - n_baseline_days)


def test_property_options_require_history_older_than_732_days(spark, tmp_path):
    today = date(2018, 2, 1)
    data_dir = write_report_inputs(
        tmp_path,
        [(f"{age} days", today - timedelta(age), 0) for age in (731, 732, 733)],
    )
    assert rows_of(charts.property_options(spark, data_dir, as_of=today)) == [
        (0, "All Properties"),
        (1, "733 days"),
    ]


def test_property_code_does_not_collide_with_portfolio_label(spark, tmp_path):
    data_dir = write_report_inputs(
        tmp_path, [], [("All Properties", JULY_2018, 0.25), ("Hut", JULY_2018, 0.75)]
    )
    assert rows_of(
        charts.occupancy_report(spark, data_dir, choice="All Properties"), "prob"
    ) == [(0.25,)]
    assert rows_of(charts.occupancy_report(spark, data_dir), "prob") == [(0.5,)]
