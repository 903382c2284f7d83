"""Test the export ingestion jobs against the standard library's CSV reader."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from nightledger.operators.exports import (
    STAY_COLUMNS,
    summarize_header_drift,
    read_exports,
)
from nightledger.plans.ingest import exports
from nightledger.plans.ingest.yearly_files import combine_yearly_files
from nightledger.sources.export_folder import read_export_files
from nightledger.sources.tables import SchemaMismatchError, read_stored
from tests import brute_force
from tests.raw_inputs import (
    HEADER,
    make_result_card,
    make_export_row,
    make_export_text,
    make_page_row,
    make_results_page,
)
from tests.support import assert_same_rows, read_input_rows, rows_of, write_inputs

# Synthetic records, most of them deliberately malformed. The email address is fake.
CAFE_RECORD = "1,Café,Ashby,00100,Luxury,Online,1/5/2017,3,100,guest@example.com"
EDGE_CASE_RECORDS = [
    CAFE_RECORD,
    CAFE_RECORD,
    '2,"O""Neil, \r\nHut", padded ,"",,,02/30/2017,two,"$1,250.00","'
    + 'a ""long"" note\n' * 5000
    + '"',
    "",
    "3,Café",
    '""',
    "4,Café,,,,,12/31/2017,-1,-5.5,,surplus,fields",
    "99999999999999999999,Excluded,,,,,1/1/2017,,",
]
EDGE_CASE_FILES = [
    make_export_row(1, make_export_text(*EDGE_CASE_RECORDS)),
    make_export_row(
        2,
        make_export_text(*EDGE_CASE_RECORDS).replace("\n", "\r\n").rstrip(),
        year=2017,
    ),
    make_export_row(
        3,
        "\N{BYTE ORDER MARK}"
        + make_export_text(CAFE_RECORD).replace("Reservation ID", '"RESERVATION-ID"'),
    ),
    make_export_row(4, ""),
    make_export_row(5, "\N{BYTE ORDER MARK}"),
    make_export_row(6, HEADER),
    make_export_row(7, "\n\n" + make_export_text() + "\n\n"),
    make_export_row(
        8, make_export_text(CAFE_RECORD).replace("Series", "Line"), year=2018
    ),
    make_export_row(9, make_export_text(CAFE_RECORD).replace("Email", "NUM-NIGHTS")),
]


@pytest.fixture(scope="module")
def files(sample):
    return EDGE_CASE_FILES + read_input_rows(sample, "export_files")


@pytest.fixture(scope="module")
def inputs(files, tmp_path_factory):
    listed_codes = [
        "Café",
        "Café",
        "Excluded",
        brute_force.parse_export_stays(files)[-1]["property_code"],
    ]
    return write_inputs(
        tmp_path_factory.mktemp("exports"),
        export_files=files,
        site_pages=[
            make_page_row(
                1,
                "results",
                "/",
                make_results_page(
                    *(make_result_card(code, "/home") for code in listed_codes)
                ),
            )
        ],
        property_rules=[{"property_code": "Excluded", "is_excluded": True}],
    )


def test_loads_stays_and_records_rejection_reasons(spark, inputs, files, tmp_path):
    assert_same_rows(
        exports.load_yearly_exports(spark, inputs, tmp_path),
        brute_force.parse_export_stays(files),
    )
    rejected_df = read_stored(spark, f"{tmp_path}/rejected_files")
    assert "content" not in rejected_df.columns
    assert rows_of(
        rejected_df.filter("file_id < 10"),
        "file_id",
        "missing_columns",
        "repeated_columns",
    ) == [
        (4, list(STAY_COLUMNS), []),
        (5, list(STAY_COLUMNS), []),
        (8, ["series"], []),
        (9, [], ["num_nights"]),
    ]


def test_large_files_yield_same_stays_when_split_across_tasks(
    spark, inputs, files, monkeypatch
):
    monkeypatch.setattr("nightledger.operators.exports.LARGE_FILE_BYTES", 1000)
    monkeypatch.setattr("nightledger.sources.csv_pieces._MOST_TASKS", 8)
    assert_same_rows(
        read_exports(read_export_files(spark, inputs)).stays,
        brute_force.parse_export_stays(files),
    )


def test_large_content_is_read_in_parallel_with_same_row_numbers_and_audit(
    spark, tmp_path, monkeypatch
):
    large_file = EDGE_CASE_FILES[0] | {
        "file_id": -1,
        "export_year": 2016,
        "content": make_export_text(*EDGE_CASE_RECORDS[3:] * 300).encode(),
    }
    files_df = read_export_files(
        spark, write_inputs(tmp_path, export_files=[*EDGE_CASE_FILES, large_file])
    )
    unchunked_result = read_exports(files_df)
    monkeypatch.setattr("nightledger.operators.exports.LARGE_FILE_BYTES", 97)
    monkeypatch.setattr("nightledger.sources.csv_pieces._MOST_TASKS", 6)
    chunked_result = read_exports(files_df)
    assert_same_rows(
        chunked_result.stays,
        brute_force.parse_export_stays([*EDGE_CASE_FILES, large_file]),
    )
    assert_same_rows(chunked_result.audit(), unchunked_result.audit())
    assert (
        chunked_result.stays.filter("file_id = -1")
        .select(spark_partition_id())
        .distinct()
        .count()
        == 6
    )


def test_chunked_file_reads_yield_same_stays_audit_and_header_drift(spark, tmp_path):
    for file in EDGE_CASE_FILES:
        (tmp_path / f"{file['export_year']} {file['file_id']}.csv").write_bytes(
            file["content"]
        )
    (tmp_path / "2016 long.csv").write_text(
        make_export_text(*EDGE_CASE_RECORDS[3:] * 300), encoding="utf-8"
    )
    whole_files_df, chunks_df = (
        read_export_files(spark, "unused", tmp_path, chunk_bytes)
        for chunk_bytes in (1 << 20, 9000)
    )
    chunked_result = read_exports(chunks_df)
    assert chunks_df.count() >= whole_files_df.count() + 5
    assert_same_rows(
        chunked_result.stays,
        brute_force.parse_export_stays(whole_files_df.toArrow().to_pylist()),
    )
    assert_same_rows(chunked_result.audit(), read_exports(whole_files_df).audit())
    assert_same_rows(
        summarize_header_drift(chunks_df, 2017),
        summarize_header_drift(whole_files_df, 2017),
    )


def test_audit_reports_counts_for_every_file(spark, inputs, files):
    def build_audit_row(file):
        header, *records = brute_force.parse_csv_records(file) or [[]]
        column_names = list(map(brute_force.column_name, header))
        stays = brute_force.parse_export_stays([file])
        n_columns = sum(column_names.count(name) == 1 for name in STAY_COLUMNS)
        n_bad_dates = sum(stay["arrival_date"] is None for stay in stays)
        return (
            file["file_id"],
            file["export_year"],
            n_columns,
            n_columns == 9,
            len(records),
            len(stays),
            n_bad_dates,
        )

    assert rows_of(exports.ingest_audit(spark, inputs)) == sorted(
        map(build_audit_row, files)
    )


def test_header_drift_lists_every_column_for_every_year(spark, inputs, files):
    headers = [
        (file["export_year"], header)
        for file in files
        for header in brute_force.parse_csv_records(file)[:1]
    ]

    def get_spellings(year, name):
        year_headers = (
            header for header_year, header in headers if header_year == year
        )
        return [
            {raw for raw in header if brute_force.column_name(raw) == name}
            for header in year_headers
        ]

    def build_drift_row(year, name):
        spellings = get_spellings(year, name)
        n_files = sum(map(bool, spellings))
        return (
            year,
            name,
            n_files,
            len(spellings) - n_files,
            len(set().union(*spellings)),
            any(get_spellings(2017, name)),
        )

    column_names = {
        brute_force.column_name(raw) for _, header in headers for raw in header
    }
    expected = sorted(
        build_drift_row(year, name) for year in dict(headers) for name in column_names
    )
    assert rows_of(exports.export_header_drift(spark, inputs)) == expected


def test_builds_nights_for_listed_non_excluded_properties(
    spark, inputs, files, tmp_path
):
    stays = brute_force.parse_export_stays(files)
    expected = [
        {
            name: value
            for name, value in stay.items()
            if name not in ("arrival_date", "num_nights", "rental_rate")
        }
        | {
            "day": day,
            "occupied": 1,
            "daily_rental_rate": stay["rental_rate"]
            and stay["rental_rate"] / len(days),
        }
        for stay in stays
        if stay["property_code"] in ("Café", stays[-1]["property_code"])
        and (days := brute_force.stay_dates(stay))
        for day in days
    ]
    assert_same_rows(exports.build_nights(spark, inputs, tmp_path), expected)
    assert spark.read.csv(f"{tmp_path}/nights/*", header=True).count() == len(expected)
    stays_read = dict(rows_of(read_stored(spark, f"{tmp_path}/stays_read")))
    assert (stays_read[None], stays_read[1]) == (len(stays), 7)


def test_reads_exports_from_csv_directory(spark, tmp_path):
    partition_dir = tmp_path / "office_id=12" / "export_year=2015"
    partition_dir.mkdir(parents=True)
    (partition_dir / "late + amended 99.csv").write_text(
        make_export_text(CAFE_RECORD), encoding="utf-8"
    )
    (tmp_path / "17sales.CSV").write_text(
        make_export_text(CAFE_RECORD), encoding="latin-1"
    )
    (tmp_path / "notes.txt").write_text("not an export")
    actual = rows_of(
        read_export_files(spark, "unused", tmp_path),
        "office_id",
        "export_year",
        "file_name",
    )
    assert actual == [(0, 2017, "17sales.CSV"), (12, 2015, "late + amended 99.csv")]
    stays_df = exports.load_yearly_exports(spark, "unused", exports_dir=tmp_path)
    assert (
        rows_of(stays_df, "property_code", "arrival_date")
        == [("Café", date(2017, 1, 5))] * 2
    )


def test_unions_yearly_files_using_base_schema(spark, tmp_path):
    (tmp_path / "2017.csv").mkdir()
    for name in ("a", "b"):
        text = make_export_text(CAFE_RECORD + ',"two\nlines"').replace(
            "Email", "Email,Check-In (Time)"
        )
        (tmp_path / "2017.csv" / f"{name}.csv").write_text(text, encoding="latin-1")
    (tmp_path / "2016.csv").write_text(
        f"Check-In Time,Linen,{HEADER}\n4 PM,2,{CAFE_RECORD}\nTotal\n", encoding="utf-8"
    )
    stays_df = combine_yearly_files(
        spark, tmp_path, file_name="{year}.csv", years=(2016, 2017)
    )
    assert stays_df.columns == [*STAY_COLUMNS, "check_in_time"]
    stay = (1, "Café", "Ashby", "00100", "Luxury", "Online", date(2017, 1, 5), 3, 100.0)
    assert rows_of(stays_df) == [
        (*stay, "4 PM"),
        (*stay, "two\nlines"),
        (*stay, "two\nlines"),
    ]


@pytest.mark.parametrize(
    ("renamed", "fault"),
    [("Line", "missing: series"), ("NUM-NIGHTS", "twice: num_nights")],
)
def test_rejects_yearly_file_with_schema_mismatch(spark, tmp_path, renamed, fault):
    (tmp_path / "bookings_17.csv").write_text(make_export_text())
    (tmp_path / "bookings_16.csv").write_text(
        make_export_text().replace("Series", renamed)
    )
    with pytest.raises(SchemaMismatchError, match=fault):
        combine_yearly_files(spark, tmp_path, years=(2016, 2017))
