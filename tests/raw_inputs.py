"""Builders for synthetic web pages and export files."""

from collections.abc import Sequence
from datetime import datetime

PROPERTY_FACTS = (
    ("Guests", "6"),
    ("Bedrooms", "2"),
    ("Bathrooms", "1.5"),
    ("Allows Pets", "Yes"),
    ("Property Size", "900"),
)
HEADER = (
    "Reservation ID,Property Code,Property City,Property Zip,Series,Reservation Type,Arrival Date,# Nights,"
    "Rental Rate,Email"
)


def make_result_card(property_code: str, url: str) -> str:
    """Build the HTML for a search result card."""
    return (
        f'<div class="row-same-height row-full-height"><a href="{url}"><img src=x></a><ul><li>Deal <strong>5%</strong>'
        f'<li class="property-list-item property-list-code">Code: <strong>{property_code}</strong></ul></div>'
    )


def make_results_page(*cards: str) -> str:
    """Build a search results page whose sidebar has a featured card with the same markup as a result."""
    return f'<div id="content2Left">{make_result_card("Featured", "/featured")}</div><div id="content2Right">{"".join(cards)}</div>'


def _render_table_rows(rows: Sequence[Sequence[str]]) -> str:
    return "".join("<TR>" + "".join(f"<TD>\n {cell} " for cell in row) for row in rows)


def make_detail_page(
    facts: Sequence[Sequence[str]] = PROPERTY_FACTS,
    scores: tuple[str | None, str | None] = ("4.5", "4"),
    amenities: Sequence[Sequence[str]] = (),
    rates: Sequence[str] = (),
) -> str:
    """Build a property detail page with uppercase and unclosed tags. A score of None omits its rating panel."""
    panels = "".join(
        f'<div class="lr-info-block-property-rating-{panel}"><input name=votes value=9>'
        f'<input value="{score}" name="score"></div>'
        for panel, score in zip(("panel", "property-panel"), scores)
        if score is not None
    )
    amenity_lists = "".join(
        "<ul>" + "".join(f"<LI><i></i>{name}" for name in names) + "</ul>"
        for names in amenities
    )
    rate_rows = _render_table_rows([["Season"], *(line.split(" ") for line in rates)])
    return (
        '<div id="content2Right"><h1>Home</h1><img src=x><!-- <div></div> --><p>About'
        f'<div class="table-responsive"><table class="table-bordered table-striped">{_render_table_rows(facts)}</table></div>'
        f"<div>{panels}</div><h3>Amenities</h3><div><div>{amenity_lists}</div></div>"
        f'<table class="table responsive-rate-table">{rate_rows}</table></div>'
    )


def make_page_row(
    page_id: int, page_kind: str, url: str, html: str | None, hour: int = 0
) -> dict:
    """Build a ``site_pages`` row."""
    return {
        "page_id": page_id,
        "page_kind": page_kind,
        "url": url,
        "fetched_at": datetime(2018, 1, 1, hour),
        "html": html,
    }


def make_export_row(
    file_id: int, text: str, year: int = 2016, office: int = 1, day: int = 1
) -> dict:
    """Build an ``export_files`` row, encoded as UTF-8 before 2017 and Latin-1 from 2017 onward."""
    return {
        "file_id": file_id,
        "office_id": office,
        "export_year": year,
        "file_name": f"bookings_{year % 100}.csv",
        "received_at": datetime(2019, 1, day),
        "content": text.encode("latin-1" if year >= 2017 else "utf-8"),
    }


def make_export_text(*records: str) -> str:
    """Build CSV text with the standard header, the given records and a totals row."""
    return "\n".join([HEADER, *records, "Total"]) + "\n"
