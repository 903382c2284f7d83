"""Tests for booking jobs: stored outputs, crash recovery and logic that cannot be expressed in SQL."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightledger.plans.bookings import quality, stays
from nightledger.sources.keyed_table import KeyedTable
from nightledger.sources.tables import SchemaMismatchError
from nightledger.sources.tables import read_stored
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    rows_of,
    stop_before_marker,
    write_inputs,
)


def test_resolves_double_bookings_first_come_first_served(spark, messy, tmp_path):
    overlapping_reservations = [
        {
            "reservation_id": 1000 + offset,
            "exported_at": datetime(2017, 1, 1),
            "property_code": "Chain",
            "arrival_date": date(2012, 1, 1) + timedelta(days=offset),
            "num_nights": 2,
        }
        for offset in range(1500)
    ]
    data_dir = write_inputs(
        tmp_path,
        reservations=read_input_rows(messy, "reservations") + overlapping_reservations,
    )
    expected = brute_force.first_come_first_served(
        read_input_rows(data_dir, "reservations")
    )
    assert [row["accepted"] for row in expected if row["property_code"] == "Chain"] == [
        True,
        False,
    ] * 750
    assert_same_rows(quality.resolve_double_bookings(spark, data_dir), expected)


def test_union_of_clean_and_quarantined_rows_equals_input(spark, messy, tmp_path):
    quality.validate_reservations(spark, messy, tmp_path)
    clean_df, quarantine_df = (
        read_stored(spark, f"{tmp_path}/{name}") for name in ("clean", "quarantine")
    )
    assert quarantine_df.filter("size(problems) = 0").isEmpty()
    assert_same_rows(
        clean_df.union(quarantine_df.drop("problems")),
        read_input_rows(messy, "reservations"),
    )


def test_validation_rejects_schema_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"reservation_id": ["7"]}), tmp_path / "reservations.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="reservation_id should be bigint but is string.*is missing",
    ):
        quality.validate_reservations(spark, str(tmp_path))


def test_validation_rejects_null_reservation_ids(spark, sample, tmp_path):
    bookings = pq.read_table(f"{sample}/reservations.parquet")
    null_id_bookings = bookings.set_column(
        0, "reservation_id", pa.nulls(bookings.num_rows, pa.int64())
    )
    pq.write_table(null_id_bookings, tmp_path / "reservations.parquet")
    with pytest.raises(SchemaMismatchError, match="must never be null"):
        quality.validate_reservations(spark, str(tmp_path))


def test_upsert_resumes_after_crash_and_handles_out_of_order_batches(spark, tmp_path):
    def make_version(reservation_id, year, series):
        return {
            "reservation_id": reservation_id,
            "exported_at": datetime(year, 12, 31, 23),
            "series": series,
        }

    out_dir = tmp_path / "out"
    versions = [
        make_version(1, 2015, "Economy"),
        make_version(2, 2015, "Luxury"),
        make_version(1, 2016, None),
    ]
    with stop_before_marker("-2016-"):
        stays.upsert_reservations(
            spark, write_inputs(tmp_path / "first", reservations=versions), out_dir
        )
    bookings_table = KeyedTable(spark, f"{out_dir}/bookings", ["reservation_id"])
    assert rows_of(bookings_table.read(), "reservation_id", "series") == [
        (1, "Economy"),
        (2, "Luxury"),
    ]
    committed_mtimes = get_file_mtimes(next(out_dir.glob("bookings/*-2015-*")))

    late_versions = [
        make_version(2, 2014, "Outdated"),
        make_version(3, 2014, "Premium"),
    ]
    result_df = stays.upsert_reservations(
        spark,
        write_inputs(tmp_path / "second", reservations=versions + late_versions),
        out_dir,
    )

    assert rows_of(result_df, "reservation_id", "series") == [
        (1, None),
        (2, "Luxury"),
        (3, "Premium"),
    ]
    assert committed_mtimes.items() <= get_file_mtimes(out_dir).items()
    assert [label[:4] for label in bookings_table.labels()] == ["2015", "2014", "2016"]
