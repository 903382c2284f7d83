"""Tests for extracting blocks from individual pages. All markup is synthetic, and much is deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.functions.page_blocks import read_detail_page, read_results_page
from tests.raw_inputs import make_result_card, make_detail_page, make_results_page


def codes(html):
    return [card["property_code"] for card in read_results_page(html)["cards"]]


def test_property_code_preserves_whitespace_and_strips_tags():
    cards = read_results_page(
        make_results_page(
            make_result_card(" Caf&eacute;  <em>&amp; Co</em>", "/h?a=1&amp;b=2")
        )
    )["cards"]
    assert cards == [{"property_code": " Café  & Co", "url": "/h?a=1&b=2"}]


@pytest.mark.parametrize(
    "wrapper",
    ["<!-- {} -->", "<script>var x = '{}'</script>", "<template>{}</template>"],
)
def test_cards_in_inert_markup_are_ignored(wrapper):
    assert codes(
        make_results_page(
            wrapper.format(make_result_card("Hidden", "/0")),
            make_result_card("Shown", "/1"),
        )
    ) == ["Shown"]


@pytest.mark.parametrize(
    ("last_digits", "character"), [("65", "A"), ("", "\ufffd"), ("9" * 9, "\ufffd")]
)
def test_decodes_numeric_character_references_of_any_length(last_digits, character):
    reference = f"&#{'0' * 5000}{last_digits};"
    cards = read_results_page(
        make_results_page(make_result_card(reference, f"/{reference}"))
    )["cards"]
    assert cards == [{"property_code": character, "url": f"/{character}"}]


def test_cards_without_code_or_link_are_skipped():
    no_link = make_result_card("A", "/a").replace('href="/a"', "name=top")
    no_code = make_result_card("B", "/b").replace("property-list-code", "")
    assert codes(
        make_results_page(
            no_link, no_code, make_result_card("C", "/c"), make_result_card("C", "/c")
        )
    ) == ["C", "C"]


def test_page_without_results_container_has_no_cards():
    assert codes(make_result_card("A", "/a")) == []


def test_all_blocks_are_found_despite_omitted_end_tags():
    html = make_detail_page(
        amenities=[["Hot&nbsp; Tub", " "], ["Wifi", "Wifi"], ["Third list"]],
        rates=["a b", "c"],
    )
    assert read_detail_page(html) == {
        "fact_lines": [
            "Guests 6",
            "Bedrooms 2",
            "Bathrooms 1.5",
            "Allows Pets Yes",
            "Property Size 900",
        ],
        "is_rated": True,
        "manager_score": "4.5",
        "property_score": "4",
        "amenities": ["Hot Tub", "Wifi", "Wifi"],
        "rate_lines": ["a b", "c"],
    }


def test_facts_table_must_be_direct_child_of_wrapper():
    html = make_detail_page().replace(
        '<div class="table-responsive">', '<div class="table-responsive"><span>'
    )
    assert read_detail_page(html)["fact_lines"] == []


@pytest.mark.parametrize("extra_child", ["<hr>", "</p>"])
def test_amenities_are_extracted_only_from_seventh_child(extra_child):
    html = make_detail_page(amenities=[["Wifi"]]).replace("<h3>", f"{extra_child}<h3>")
    assert read_detail_page(html)["amenities"] == []


@pytest.mark.parametrize(
    "rows",
    [
        "<thead><tr><th>h<tbody><tr><td>a<td>b<tfoot><tr><th>c",
        "<td>h</tr><td><b>a</td><td><p>b</tr><tr><td></div></li>c",
        "<tr><td>h<tr><td><table><tr><td>a</table><td>b<tr><td>c<script>document.write('<td>x')</script>",
    ],
)
def test_table_row_boundaries_match_browser_parsing(rows):
    assert read_detail_page(f"<div><table class=responsive-rate-table>{rows}</table>d")[
        "rate_lines"
    ] == ["a b", "c"]


def test_finds_block_after_long_deeply_nested_markup():
    assert (
        read_detail_page("<div>text " * 20_000 + make_detail_page())["manager_score"]
        == "4.5"
    )


HTML_FRAGMENTS = "< > </ <! <![ <!-- --> <? & &# &#x = \" ' <div <table <tr <td <li <ul <p <a <script </table> </div> x"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(), " ", " id=content2Right", " class", " href", "\0"]
        )
    )
)
def test_parsers_do_not_raise_on_arbitrary_markup(fragments):
    html = "".join(fragments)
    assert read_results_page(html) == {"cards": []}
    assert read_detail_page(html)["fact_lines"] == []


@pytest.mark.parametrize(
    "icon", ["<svg><title/></svg>", "<svg><style/><path d='M0'/></svg>", "<svg/>"]
)
def test_finds_cards_after_svg_with_self_closing_tags(icon):
    assert codes(
        make_results_page(
            icon, make_result_card("A", "/a"), make_result_card("B", "/b")
        )
    ) == ["A", "B"]


def test_cell_outside_table_does_not_keep_container_open():
    assert codes(
        make_results_page(make_result_card("A", "/a"), "<td>")
        + make_result_card("Outside", "/o")
    ) == ["A"]


def test_outer_form_end_tag_does_not_close_container():
    assert codes(
        "<form>"
        + make_results_page(
            make_result_card("A", "/a"), "</form>", make_result_card("B", "/b")
        )
        + make_result_card("No", "/n")
    ) == ["A", "B"]
