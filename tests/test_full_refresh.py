"""Test the full refresh end to end with synthetic site pages and exports."""

from datetime import date

from nightledger.plans.history.staged import NIGHTS_SCHEMA, history_from_staged_files
from nightledger.plans.ingest.full_refresh import full_refresh_from_raw
from nightledger.sources.staged_csv import read_staged_csv, write_csv
from tests.raw_inputs import (
    PROPERTY_FACTS,
    make_result_card,
    make_detail_page,
    make_export_row,
    make_export_text,
    make_page_row,
    make_results_page,
)
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    rows_of,
    stop_before_marker,
    write_inputs,
)

RATES = "$1 $1 $1 $1 $1 $1 $1"


def write_raw_inputs(data_dir):
    min_url_rates = [f"Thaw 2/28/2016 3/1/2016 {RATES} {n}" for n in (2, 3)] + [
        f"Leap 2/29/2016 2/29/2016 {RATES} 5"
    ]
    pages = [
        make_page_row(
            1,
            "results",
            "/",
            make_results_page(
                make_result_card("Hut", "/b"),
                make_result_card("Hut", "/a"),
                make_result_card("Bare", "/bare"),
            ),
        ),
        make_page_row(2, "detail", "/a", make_detail_page(rates=min_url_rates)),
        make_page_row(
            3,
            "detail",
            "/b",
            make_detail_page(
                [("Guests", "9"), *PROPERTY_FACTS[1:]],
                rates=[min_url_rates[0][:-1] + "9"] * 3,
            ),
        ),
    ]
    initial_export = make_export_text(
        "1,Hut,Ashby,,Luxury,Online,2/27/2016,3,300",
        ",Hut,Ashby,,Economy,Phone,2/29/2016,1,999",
        "3,Hut,Ashby,00100,Economy,Phone,3/2/2016,1,1",
        "5,Bare,Ashby,,,Phone,3/2/2016,1,1",
    )
    redelivered_export = make_export_text(
        "3,Hut,Ashby,00100,Economy,Phone,3/2/2016,1,2",
        "3,Hut,Ashby,00100,,Phone,3/2/2016,1,80",
        ",Hut,Ashby,00100,Economy,Owner,3/4/2016,0,",
    )
    return write_inputs(
        data_dir,
        site_pages=pages,
        export_files=[
            make_export_row(1, initial_export),
            make_export_row(2, redelivered_export),
            make_export_row(3, "no,usable,header\n"),
        ],
        property_rules=[
            {"property_code": "Hut", "is_excluded": False, "city_override": "Lakeside"}
        ],
    )


def test_interrupted_refresh_resumes_and_builds_training_table(spark, tmp_path):
    input_dir = write_raw_inputs(tmp_path / "in")
    output_dir = tmp_path / "out"
    with stop_before_marker("/nights/"):
        full_refresh_from_raw(spark, input_dir, output_dir)
    committed_mtimes = get_file_mtimes(output_dir / "listings")
    uncommitted_mtimes = get_file_mtimes(output_dir / "nights")

    training_df = full_refresh_from_raw(spark, input_dir, output_dir)

    assert (
        committed_mtimes
        and get_file_mtimes(output_dir / "listings") == committed_mtimes
    )
    assert (
        not uncommitted_mtimes.items() & get_file_mtimes(output_dir / "nights").items()
    )
    columns = (
        "day",
        "property_zip",
        "series",
        "occupied",
        "daily_rental_rate",
        "season",
        "min_nights",
    )
    assert rows_of(training_df, *columns) == [
        (date(2016, 2, 27), "55615", "Luxury", 1, 100.0, None, 1),
        (date(2016, 2, 28), "55615", "Luxury", 1, 100.0, "Thaw", 3),
        (date(2016, 2, 29), "55615", "Luxury", 1, 100.0, "Leap", 5),
        (date(2016, 3, 1), "55615", "Luxury", 0, 0.0, "Thaw", 3),
        (date(2016, 3, 2), "00100", "Moderate", 1, 80.0, None, 1),
        (date(2016, 3, 3), "00100", "Moderate", 0, 0.0, None, 1),
        (date(2016, 3, 4), "00100", "Economy", 1, 0.0, None, 1),
    ]
    properties = set(
        rows_of(
            training_df, "property_code", "property_city", "num_guests", "allows_pets"
        )
    )
    assert properties == {("Hut", "Lakeside", 6, 1)}
    row_counts = dict(rows_of(spark.read.parquet(f"{output_dir}/row_counts")))
    assert (
        row_counts.items()
        >= {
            "listings": 3,
            "details": 2,
            "rates": 6,
            "rejected_files": 1,
            "nights": 9,
        }.items()
    )


def test_history_from_staged_files_matches_full_refresh(spark, tmp_path):
    input_dir = write_raw_inputs(tmp_path / "in")
    output_dir = tmp_path / "out"
    expected = (
        full_refresh_from_raw(spark, input_dir).drop("season", "min_nights").toArrow()
    )
    assert_same_rows(
        history_from_staged_files(spark, input_dir, output_dir, table="staged_history"),
        expected,
    )

    write_csv(
        read_staged_csv(spark, f"{output_dir}/nights", NIGHTS_SCHEMA),
        f"{output_dir}/indexed",
        index=True,
    )
    rules_only_dir = write_inputs(
        tmp_path / "rules", property_rules=read_input_rows(input_dir, "property_rules")
    )
    staging_dirs = {
        "nights_dir": f"{output_dir}/indexed",
        "details_dir": f"{output_dir}/details",
    }
    history_from_staged_files(
        spark, rules_only_dir, table="staged_history", **staging_dirs
    )
    assert_same_rows(spark.table("staged_history"), expected)
