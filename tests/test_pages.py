"""Tests that the page jobs recover the data used to render a small synthetic site."""

from datetime import date

import pytest

from nightledger.operators.pages import extract_listings, get_listed_pages
from nightledger.plans.ingest import pages
from nightledger.sources.staged_csv import read_staged_csv
from nightledger.sources.tables import read_input
from tests.raw_inputs import (
    PROPERTY_FACTS,
    make_result_card,
    make_detail_page,
    make_page_row,
    make_results_page,
)
from tests.support import rows_of, write_inputs

SUMMER_RATE_ROW = (
    "Peak&nbsp;Summer 6/1/2018 10/31/2018 $200 $200 $200 $200 $200 $1,250.50 N/A 3"
)
WINTER_RATE_ROW = "Winter 1/1/2018 3/31/2018 $90 $90 $90 $90 $90 $120 $120"
SHIFTED_RATE_ROW = "Late Fall 11/1/2018 12/31/2018 90 90 90 90 90 120 120"
UNNAMED_RATE_ROW = "4/1/2018 4/30/2018 $70 $70 $70 $70 $70 $70 $70 2"
NON_NUMERIC_FACTS = [
    ("Guests", "six"),
    ("Bedrooms", "Studio"),
    ("Bathrooms", ""),
    ("Allows Pets", ""),
]


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    listings = [
        ("A", "/a"),
        ("A", "/a"),
        ("A too", "/a"),
        ("B", "/b"),
        ("Short", "/short"),
        ("Lost", "/lost"),
    ]
    previous_rates = [
        SUMMER_RATE_ROW,
        WINTER_RATE_ROW.replace("$90", "$1"),
        WINTER_RATE_ROW + " 2",
        UNNAMED_RATE_ROW.replace("4/", "5/"),
    ]
    latest_html = make_detail_page(
        amenities=[["Wifi"], ["Deck", "Wifi"]],
        rates=[
            SUMMER_RATE_ROW,
            "No tax",
            WINTER_RATE_ROW,
            SHIFTED_RATE_ROW,
            UNNAMED_RATE_ROW,
        ],
    )
    fetches = [
        make_page_row(
            1,
            "results",
            "/list",
            make_results_page(*(make_result_card(*listing) for listing in listings)),
            hour=2,
        ),
        make_page_row(
            2,
            "results",
            "/list",
            make_results_page(make_result_card("Retired", "/retired")),
            hour=1,
        ),
        make_page_row(3, "results", "/list", None, hour=3),
        make_page_row(
            10, "detail", "/a", make_detail_page(rates=previous_rates), hour=5
        ),
        make_page_row(11, "detail", "/a", latest_html, hour=5),
        make_page_row(12, "detail", "/a", None, hour=6),
        make_page_row(13, "detail", "/a", make_detail_page(), hour=1),
        make_page_row(
            20, "detail", "/b", make_detail_page(NON_NUMERIC_FACTS, scores=(None, "4"))
        ),
        make_page_row(
            30,
            "detail",
            "/short",
            make_detail_page(PROPERTY_FACTS[:3], rates=[WINTER_RATE_ROW]),
        ),
        make_page_row(40, "detail", "/retired", make_detail_page(amenities=[["Moat"]])),
        make_page_row(50, "detail", "/failed", None),
    ]
    return write_inputs(tmp_path_factory.mktemp("site"), site_pages=fetches)


def test_listings_use_latest_page_and_overwrite_previous_output(spark, site, tmp_path):
    (tmp_path / "listings").mkdir()
    (tmp_path / "listings" / "earlier.csv").write_text(
        "page_id,card_no,property_code,url\n9,9,Old,/old\n"
    )
    listings = rows_of(pages.scrape_listings(spark, site, tmp_path))
    assert [row[:3] for row in listings] == [
        (1, card_no, code)
        for card_no, code in enumerate(
            ["A", "A", "A too", "B", "Short", "Lost"], start=1
        )
    ]
    schema = "page_id bigint, card_no int, property_code string, url string"
    assert rows_of(read_staged_csv(spark, f"{tmp_path}/listings", schema)) == listings


def test_details_are_typed_and_all_three_outputs_are_written(spark, site, tmp_path):
    assert rows_of(pages.scrape_property_details(spark, site, tmp_path)) == [
        ("A", "/a", 6, 2, 1.5, "Yes", "900", 4.5, 4.0),
        ("A too", "/a", 6, 2, 1.5, "Yes", "900", 4.5, 4.0),
        ("B", "/b", None, None, None, "", "", 0.0, 0.0),
    ]
    schema = "property_code string, url string, amenities array<string>"
    amenities_df = read_staged_csv(spark, f"{tmp_path}/amenities", schema)
    assert rows_of(amenities_df) == [
        (code, "/a", ["Wifi", "Deck", "Wifi"]) for code in ("A", "A too")
    ]
    assert [
        spark.read.csv(f"{tmp_path}/{name}/*", header=True).count()
        for name in ("details", "rates")
    ] == [3, 9]


def test_only_latest_pages_of_listed_properties_are_selected(spark, site):
    fetches_df = read_input(spark, site, "site_pages")
    assert rows_of(
        get_listed_pages(fetches_df, extract_listings(fetches_df)), "page_id"
    ) == [(11,), (20,), (30,)]


def test_amenities_are_numbered_consecutively_across_both_lists(spark, site):
    assert rows_of(pages.extract_amenities(spark, site)) == [
        (code, "/a", *item)
        for code in ("A", "A too")
        for item in [(1, "Wifi"), (2, "Deck"), (3, "Wifi")]
    ]


def test_rate_lines_are_parsed_right_to_left(spark, site):
    winter_rates = (
        "Winter",
        date(2018, 1, 1),
        date(2018, 3, 31),
        *[90.0] * 5,
        120.0,
        120.0,
        1,
    )
    assert rows_of(
        pages.extract_season_rates(spark, site)
        .filter("property_code != 'A too'")
        .drop("url")
    ) == [
        (
            "A",
            1,
            "Peak Summer",
            date(2018, 6, 1),
            date(2018, 10, 31),
            *[200.0] * 5,
            1250.5,
            None,
            3,
        ),
        ("A", 3, *winter_rates),
        ("A", 4, "Late", None, date(2018, 11, 1), None, *[90.0] * 5, 120.0, 120),
        ("A", 5, "", date(2018, 4, 1), date(2018, 4, 30), *[70.0] * 7, 2),
        ("Short", 1, *winter_rates),
    ]


def test_audit_covers_listed_and_fetched_urls(spark, site):
    assert rows_of(pages.page_block_audit(spark, site)) == [
        ("/a", True, 4, 1, 11, True, 3, 4, 1),
        ("/b", True, 1, 0, 20, True, 0, 0, 0),
        ("/failed", False, 1, 1, None, False, 0, 0, 0),
        ("/lost", True, 0, 0, None, False, 0, 0, 0),
        ("/retired", False, 1, 0, 40, True, 1, 0, 0),
        ("/short", True, 1, 0, 30, False, 0, 1, 0),
    ]


def test_rate_card_changes_compare_only_last_two_fetches(spark, site):
    assert rows_of(pages.rate_card_changes(spark, site)) == [
        ("/a", "", date(2018, 4, 1), date(2018, 4, 30), "added", None, 70.0, None, 2),
        ("/a", "", date(2018, 5, 1), date(2018, 5, 30), "removed", 70.0, None, 2, None),
        (
            "/a",
            "Winter",
            date(2018, 1, 1),
            date(2018, 3, 31),
            "changed",
            690 / 7,
            690 / 7,
            2,
            1,
        ),
    ]
