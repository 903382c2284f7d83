"""Test building and updating the daily history table."""

from datetime import date, datetime

import pyarrow.parquet as pq

from nightledger.plans.history import analysis, build, updates
from nightledger.sources.keyed_table import KeyedTable
from nightledger.sources.tables import read_stored
from tests.odd_rows import PROPERTY_CODES
from tests.support import (
    assert_same_rows,
    read_input_rows,
    rows_of,
    stop_before_marker,
    write_inputs,
)


def stay(
    reservation_id,
    arrival_date,
    num_nights,
    rental_rate,
    series=None,
    property_code="Hut",
    exported_at=datetime(2017, 1, 1),
):
    return {
        "reservation_id": reservation_id,
        "exported_at": exported_at,
        "property_code": property_code,
        "arrival_date": arrival_date,
        "num_nights": num_nights,
        "rental_rate": rental_rate,
        "series": series,
    }


def write_history_inputs(data_dir, stays):
    properties = [
        {"row_no": row_no, "property_code": code, "url": "/"}
        for row_no, code in enumerate(["Hut", "Inn", "New"])
    ]
    return write_inputs(
        data_dir, reservations=stays, listings=properties, property_details=properties
    )


def test_build_history_returns_expected_rows_and_is_idempotent(spark, tmp_path):
    stays = [
        stay(1, date(2016, 2, 27), 3, 300.0, "Luxury"),
        stay(2, date(2016, 2, 29), 1, 999.0, "Luxury"),
        stay(3, date(2016, 3, 2), 1, 80.0),
        stay(4, date(2016, 3, 4), 0, 50.0, "Economy"),
    ]
    input_dir = write_history_inputs(tmp_path / "in", stays)
    build.build_history(spark, input_dir, tmp_path / "out")
    history_df = build.build_history(
        spark, input_dir, tmp_path / "out", table="worked_history"
    )
    assert (
        spark.table("worked_history").count()
        == read_stored(spark, f"{tmp_path}/out/history").count()
        == 7
    )
    assert {path.name for path in tmp_path.glob("out/history/*/year=*")} == {
        "year=2016"
    }
    assert rows_of(
        history_df, "day", "series", "occupied", "daily_rental_rate", "weekend"
    ) == [
        (date(2016, 2, 27), "Luxury", 1, 100.0, 1.0),
        (date(2016, 2, 28), "Luxury", 1, 100.0, 1.0),
        (date(2016, 2, 29), "Luxury", 1, 100.0, 0.0),
        (date(2016, 3, 1), "Luxury", 0, 0.0, 0.0),
        (date(2016, 3, 2), "Moderate", 1, 80.0, 0.0),
        (date(2016, 3, 3), "Moderate", 0, 0.0, 0.0),
        (date(2016, 3, 4), "Economy", 1, 50.0, 1.0),
    ]


def test_merge_leaves_table_readable_when_interrupted_and_is_idempotent(
    spark, messy, tmp_path
):
    output_dir = tmp_path / "out"
    days = read_input_rows(messy, "property_days")
    reservations = read_input_rows(messy, "reservations")
    with stop_before_marker("-changes-"):
        updates.merge_late_stays(spark, messy, output_dir)
    assert_same_rows(
        KeyedTable(spark, f"{output_dir}/daily", ["property_code", "day"])
        .read()
        .drop("action"),
        days,
    )
    merged = updates.merge_late_stays(spark, messy, output_dir).toArrow()

    redelivered_dir = write_inputs(
        tmp_path / "again", property_days=days, reservations=reservations[::-1]
    )

    assert_same_rows(
        updates.merge_late_stays(spark, redelivered_dir, output_dir), merged
    )
    assert pq.read_table(max(output_dir.glob("daily/*"))).num_rows == 0


def test_slice_days_treats_property_code_with_quotes_as_literal(spark, messy):
    start, end = date(2016, 3, 1), date(2016, 4, 1)
    actual_df = analysis.slice_days(
        spark,
        messy,
        property_code=PROPERTY_CODES[1],
        start=start,
        before=end,
        months=None,
        year=None,
    )
    days = [
        (row["property_code"], row["day"])
        for row in read_input_rows(messy, "property_days")
    ]
    expected = sorted(
        (code, day)
        for code, day in days
        if code == PROPERTY_CODES[1] and start <= day < end
    )
    assert expected and rows_of(actual_df, "property_code", "day") == expected
