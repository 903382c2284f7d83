"""Extract the raw text of the relevant blocks from a stored HTML page. Type casting is left to Spark expressions.

Spark's ``xpath`` rejects ordinary HTML, so this step runs in Python. The parser follows the browser rules for implied
end tags where they affect the contents of a list item, table cell or block.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape

from nightledger.functions.markup import shorten_char_refs

# Selectors for each block on the rental site.
CONTENT_ID = "content2Right"
CARD_CLASSES = "row-same-height row-full-height"
CARD_CODE_CLASS = "property-list-code"
FACTS_WRAPPER_CLASS = "table-responsive"
FACTS_TABLE_CLASSES = "table-striped table-bordered"
MANAGER_PANEL_CLASS = "lr-info-block-property-rating-panel"
PROPERTY_PANEL_CLASS = "lr-info-block-property-rating-property-panel"
AMENITIES_CHILD_POSITION = 7
RATE_TABLE_CLASS = "responsive-rate-table"

_TOKEN_PATTERN_TEMPLATE = r"""
    <({inert})(?=[\s/>]).*?(?:</\1[^>]*>|\Z)                                   # element whose content is no markup
  | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?      # tag and attributes
  | <!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?/][^>]*>?                                # comment
  | (.[^<]*)                                                                   # text
"""
_FLAGS = re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII
_TOKEN = re.compile(
    _TOKEN_PATTERN_TEMPLATE.format(
        inert="script|style|title|textarea|template|noscript|iframe"
    ),
    _FLAGS,
)
# SVG and MathML have no raw text elements, and any tag inside them may be self-closing.
_FOREIGN_TOKEN = re.compile(_TOKEN_PATTERN_TEMPLATE.format(inert="(?!)"), _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# In a URL such as ?id=1&copy=2, the ampersand does not start an entity.
_BARE_AMPERSAND = re.compile(r"&(?!#|\w+;)")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELL_TAGS = frozenset({"td", "th"})
_TABLE_SECTION_TAGS = frozenset({"thead", "tbody", "tfoot"})
_ROW_PARENT_TAGS = _TABLE_SECTION_TAGS | {"table"}
_TABLE_TAGS = _CELL_TAGS | _ROW_PARENT_TAGS | {"tr", "caption"}
_CONTAINER_TAGS = """
    address article aside blockquote center dd details div dl dt fieldset figure footer form header hr li main menu
    nav ol p pre section ul"""
_BLOCK_TAGS = _HEADING_TAGS | _TABLE_TAGS | frozenset(_CONTAINER_TAGS.split())
_FOREIGN_TAGS = frozenset({"svg", "math"})
_NEVER_CLOSED_TAGS = frozenset({"html", "body"})
_LIST_ITEM_SCOPE = _BLOCK_TAGS - {"address", "div", "p"}

# Maps a start tag to the open tags it implicitly closes and the scope boundary tags that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE),
    "tr": ({"tr", "caption"}, {"table"}),
    "table": ({"table"}, _CELL_TAGS | {"caption"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE)),
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _BLOCK_TAGS)),
    **dict.fromkeys(_CELL_TAGS, (_CELL_TAGS, {"tr", "table"})),
    **dict.fromkeys(_TABLE_SECTION_TAGS, ({"tr", "caption"}, {"table"})),
}

# Maps an end tag to the scope boundary tags it cannot implicitly close. An inline end tag never closes a block.
_END_TAG_SCOPES = {
    **dict.fromkeys(_BLOCK_TAGS, _TABLE_TAGS),
    **dict.fromkeys(_TABLE_TAGS, {"table"}),
    "li": _LIST_ITEM_SCOPE,
}


class _Element:
    """An HTML element whose descendants are the slice ``nodes[start:end]`` of the page's flat node list."""

    __slots__ = ("tag", "attrs", "parent", "nodes", "start", "end")

    def __init__(
        self, tag: str, attrs: dict[str, str], parent: "_Element | None", nodes: list
    ):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.nodes = nodes
        self.start = len(nodes) + 1
        self.end = None
        nodes.append(self)

    def has(self, classes: str = "", **attrs: str) -> bool:
        return attrs.items() <= self.attrs.items() and {*classes.split()} <= {
            *self.attrs.get("class", "").split()
        }

    def find_all(
        self, tag: str | None = None, classes: str = "", **attrs: str
    ) -> Iterator["_Element"]:
        elements = (
            n
            for n in self.nodes[self.start : self.end]
            if type(n) is _Element and tag in (None, n.tag)
        )
        return (
            (n for n in elements if n.attrs and n.has(classes, **attrs))
            if classes or attrs
            else elements
        )

    def find(
        self, tag: str | None = None, classes: str = "", **attrs: str
    ) -> "_Element":
        return next(self.find_all(tag, classes, **attrs), _MISSING_ELEMENT)

    def outermost(self, tag: str | None = None) -> list["_Element"]:
        matches = []
        for element in self.find_all(tag):
            if not matches or element.start > matches[-1].end:
                matches.append(element)
        return matches

    def text(self) -> str:
        return "".join(
            [node for node in self.nodes[self.start : self.end] if type(node) is str]
        )


_MISSING_ELEMENT = _Element("", {}, None, [])


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(raw_attrs))
    return {
        name.lower(): unescape(_BARE_AMPERSAND.sub("&amp;", "".join(value)))
        for name, *value in matches
    }


def _parse_html(html: str) -> _Element:
    nodes = []
    open_elements = [_Element("", {}, None, nodes)]
    open_counts = defaultdict(int, {"": 1})

    def close_element(
        tags: Collection[str], boundary_tags: Collection[str] = ()
    ) -> bool:
        """Close the innermost open element in ``tags``, unless one of ``boundary_tags`` is open inside it."""
        for element in reversed(
            open_elements if any(map(open_counts.get, tags)) else ()
        ):
            if element.tag in tags:
                while element.end is None:
                    open_counts[open_elements[-1].tag] -= 1
                    open_elements.pop().end = len(nodes)
                return True
            if element.tag in boundary_tags:
                break
        return False

    def open_element(tag: str, attrs: str = "", is_empty: bool = False) -> None:
        if tag in _IMPLIED_END_TAGS:
            close_element(*_IMPLIED_END_TAGS[tag])
        if tag in _CELL_TAGS and open_elements[-1].tag in _ROW_PARENT_TAGS:
            open_element("tr")
        elif tag in _BLOCK_TAGS and tag not in _CELL_TAGS:
            close_element(("p",), _BLOCK_TAGS)
        open_elements.append(
            _Element(
                tag, _parse_attributes(attrs) if attrs else {}, open_elements[-1], nodes
            )
        )
        open_counts[tag] += 1
        if is_empty:
            close_element((tag,))

    def close_form() -> None:
        """Close the form and any trailing paragraphs or list items, leaving its other descendants open."""
        while open_counts["form"] and open_elements[-1].tag in ("p", "li", "dd", "dt"):
            close_element((open_elements[-1].tag,))
        if open_counts["form"]:
            open_counts["form"] -= 1
            form = next(
                element for element in reversed(open_elements) if element.tag == "form"
            )
            open_elements.remove(form)
            form.end = len(nodes)

    html = shorten_char_refs(html).replace("\r\n", "\n").replace("\r", "\n")
    position = 0
    while position < len(html):
        is_foreign = open_counts["svg"] or open_counts["math"]
        token = (_FOREIGN_TOKEN if is_foreign else _TOKEN).match(html, position)
        (raw_text_tag, end_slash, name, attrs, text), position = (
            token.groups(""),
            token.end(),
        )
        tag = (name or raw_text_tag).lower()
        if text:
            nodes.append(unescape(text))
        elif tag in _TABLE_TAGS and tag != "table" and not open_counts["table"]:
            continue
        elif end_slash and tag == "form":
            close_form()
        elif end_slash and tag not in _NEVER_CLOSED_TAGS:
            if (
                not close_element(
                    _HEADING_TAGS if tag in _HEADING_TAGS else (tag,),
                    _END_TAG_SCOPES.get(tag, _BLOCK_TAGS),
                )
                and tag == "p"
            ):
                open_element("p", is_empty=True)
        elif tag and not end_slash:
            if is_foreign and tag in _BLOCK_TAGS and not open_counts["foreignobject"]:
                close_element(_FOREIGN_TAGS)
            is_self_closing = attrs.endswith("/") and (
                is_foreign or tag in _FOREIGN_TAGS
            )
            open_element(
                tag,
                attrs,
                is_empty=bool(raw_text_tag or is_self_closing) or tag in _VOID_TAGS,
            )
    close_element(("",))
    return nodes[0]


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def _extract_table_rows(table: _Element) -> list[str]:
    rows = table.outermost("tr")
    return [
        _normalize_whitespace(
            " ".join(
                [cell.text() for cell in row.outermost() if cell.tag in _CELL_TAGS]
            )
        )
        for row in rows
    ]


def read_results_page(html: str) -> dict:
    """Extract the property code and URL of each search result card that has both, in document order."""
    cards = []
    for card in (
        _parse_html(html).find("div", id=CONTENT_ID).find_all("div", CARD_CLASSES)
    ):
        code = card.find("li", CARD_CODE_CLASS).find("strong")
        link = next(
            (a for a in card.find_all("a") if "href" in a.attrs), _MISSING_ELEMENT
        )
        if code is not _MISSING_ELEMENT and link is not _MISSING_ELEMENT:
            cards.append({"property_code": code.text(), "url": link.attrs["href"]})
    return {"cards": cards}


def read_detail_page(html: str) -> dict:
    """Extract the fact lines, rating scores, amenities and rate lines of a property page. Missing blocks are empty."""
    page = _parse_html(html)
    tables = page.find_all("table", FACTS_TABLE_CLASSES)
    facts_tables = (
        table
        for table in tables
        if table.parent.tag == "div" and table.parent.has(FACTS_WRAPPER_CLASS)
    )
    manager_panel = page.find("div", MANAGER_PANEL_CLASS)
    amenity_blocks = page.find(id=CONTENT_ID).outermost()[
        AMENITIES_CHILD_POSITION - 1 : AMENITIES_CHILD_POSITION
    ]
    amenity_lists = [
        ul
        for block in amenity_blocks
        if block.tag == "div"
        for ul in block.find_all("ul")
    ]
    amenities = (
        _normalize_whitespace(item.text())
        for ul in amenity_lists[:2]
        for item in ul.outermost("li")
    )
    return {
        "fact_lines": _extract_table_rows(next(facts_tables, _MISSING_ELEMENT)),
        "is_rated": manager_panel is not _MISSING_ELEMENT,
        "manager_score": manager_panel.find(name="score").attrs.get("value"),
        "property_score": page.find("div", PROPERTY_PANEL_CLASS)
        .find(name="score")
        .attrs.get("value"),
        "amenities": [name for name in amenities if name],
        "rate_lines": _extract_table_rows(page.find(classes=RATE_TABLE_CLASS))[1:],
    }
