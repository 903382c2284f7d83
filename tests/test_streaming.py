"""Tests that streaming results match batch results regardless of arrival order, batch size and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from nightledger.streaming import ingest
from tests import brute_force
from tests.raw_inputs import (
    PROPERTY_FACTS,
    HEADER,
    make_detail_page,
    make_export_row,
    make_export_text,
    make_page_row,
)
from tests.support import to_arrow_table, assert_same_rows, rows_of


def write_stream_files(data_dir: Path, table: str, *batches: list[dict]) -> str:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for rows in batches:
        pq.write_table(
            to_arrow_table(table, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def shuffle_into_three_batches(rows: list[dict]) -> list[list[dict]]:
    rows = random.Random(1).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


def test_only_newer_valid_export_replaces_rows_for_office_and_year(spark, tmp_path):
    def make_stays_csv(*reservation_ids):
        return make_export_text(
            *(
                f"{reservation_id},Hut,,,,,1/5/2016,2,10"
                for reservation_id in reservation_ids
            )
        )

    retained = make_export_row(2, make_stays_csv(20, 20), office=2, day=5)
    replacement = make_export_row(5, make_stays_csv(11), office=1, day=5)
    other_year = make_export_row(6, make_stays_csv(11), year=2017)
    first_batch = [
        make_export_row(1, make_stays_csv(10, 11, 12), office=1, day=5),
        retained,
        make_export_row(3, make_stays_csv(30), office=3),
    ]
    stale = make_export_row(7, make_stays_csv(21), office=2, day=4)
    rejected = make_export_row(8, "wrong,header\n1,2\n", office=2, day=9)
    second_batch = [
        replacement,
        other_year,
        stale,
        rejected,
        make_export_row(9, HEADER, office=3, day=2),
    ]
    ingest.stream_export_ingest(
        spark,
        write_stream_files(tmp_path / "in", "export_files", first_batch),
        tmp_path / "out",
    )

    result_df = ingest.stream_export_ingest(
        spark,
        write_stream_files(tmp_path / "in", "export_files", second_batch),
        tmp_path / "out",
    )

    expected = [
        {"office_id": file["office_id"], "export_year": file["export_year"], **stay}
        for file in (retained, replacement, other_year)
        for stay in brute_force.parse_export_stays([file])
    ]
    assert_same_rows(result_df, expected)
    (quarantined,) = pq.read_table(tmp_path / "out" / "quarantine").to_pylist()
    assert quarantined["file_id"] == 8
    assert "arrival_date" in quarantined["missing_columns"]


def test_csv_files_are_ingested_from_exports_dir(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "bookings_16.csv").write_text(make_export_text("7,Hut"))
    result_df = ingest.stream_export_ingest(
        spark, "unused", tmp_path / "out", exports_dir=tmp_path / "inbox"
    )
    assert rows_of(result_df, "export_year", "reservation_id", "property_code") == [
        (2016, 7, "Hut")
    ]


def test_failed_and_late_arriving_fetches_do_not_overwrite_details(spark, tmp_path):
    def make_html(num_guests):
        return make_detail_page([("Guests", num_guests), *PROPERTY_FACTS[1:]])

    first_batch = [
        make_page_row(page_id, "detail", url, make_html("2"), hour=5)
        for page_id, url in enumerate(["/a", "/b", "/c"])
    ]
    second_batch = [
        make_page_row(10, "detail", "/a", None, hour=9),
        make_page_row(11, "detail", "/a", "<h1>Back soon</h1>", hour=9),
        make_page_row(12, "results", "/a", make_html("9"), hour=9),
        make_page_row(13, "detail", "/b", make_html("9"), hour=4),
        make_page_row(14, "detail", "/c", make_html("many"), hour=5),
        make_page_row(15, "detail", "/d", make_html("4"), hour=1),
    ]
    ingest.stream_page_details(
        spark,
        write_stream_files(tmp_path / "in", "site_pages", first_batch),
        tmp_path / "out",
    )
    result_df = ingest.stream_page_details(
        spark,
        write_stream_files(tmp_path / "in", "site_pages", second_batch),
        tmp_path / "out",
    )
    assert rows_of(result_df, "url", "page_id", "num_guests") == [
        ("/a", 0, 2),
        ("/b", 1, 2),
        ("/c", 14, None),
        ("/d", 15, 4),
    ]
