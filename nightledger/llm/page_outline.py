"""Parse a web page into its text blocks and the roles of their enclosing elements.

An element's role is its DOM path from the root, made of tags and class names. Elements with the same role, within a
page or across pages, come from the same position in a template.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

from nightledger.functions.markup import shorten_char_refs

ROOT_TOKEN_ID = 0

# Tags grouped by their HTML semantics.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_GROUP_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CODE_TAGS = frozenset({"code", "pre"})
_PROSE_TAGS = _HEADING_TAGS | {"p", "blockquote", "pre"}
_LIST_TAGS = frozenset(
    "address caption dd dl dt figcaption figure hgroup li ol summary table td th tr ul".split()
)
_BLOCK_TAGS = _GROUP_TAGS | _PROSE_TAGS | _LIST_TAGS
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate indicators: tags, ARIA roles, and words in class names and ids.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad adsense adslot advert advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """banner breadcrumb comment commentlist consent cookie cookiebar copyright footer gdpr login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup related replies reply respond share sharing sidebar
    signup subscribe toolbar topbar widget""".split()
)
# Ambiguous words refer to boilerplate as often as to a topic. Container words only describe position or layout.
_AMBIGUOUS_WORDS = frozenset("discussion foot side social".split())
_CONTAINER_WORDS = frozenset(
    """area article author bar block body bottom box button col column container content form global icon inline inner
    item left link list main media meta outer page panel post primary reader right secondary section site slot stories
    text thread title top unit user wrap wrapper""".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_VISIBILITY_ATTRIBUTES = frozenset({"hidden", "style"})
_RELEVANT_ATTRIBUTES = _VISIBILITY_ATTRIBUTES | {"class", "id", "role"}

# Comments with a malformed terminator that browsers accept but HTMLParser would read past.
_MALFORMED_COMMENT = re.compile(r"<!--(?:-?>|[^<>]*--!>)")


class TokenKind(IntEnum):
    """The classification of a token.

    ``FURNITURE`` is boilerplate. A ``SUSPECT`` element's whole name indicates boilerplate, so it is treated as such
    unless it wraps the page. A ``DOUBTFUL`` element's name only hints at boilerplate, so its content decides.
    """

    TEXT = 0
    PROSE = 1
    HEADING = 2
    HEADLINE = 3
    ITEM = 4
    GROUP = 5
    CELL = 6
    SECTION = 7
    ARTICLE = 8
    MAIN = 9
    HEADER = 10
    DOUBTFUL = 11
    SUSPECT = 12
    FURNITURE = 13


_TAG_TO_KIND = {
    **dict.fromkeys(_PROSE_TAGS, TokenKind.PROSE),
    **dict.fromkeys(_HEADING_TAGS, TokenKind.HEADING),
    **dict.fromkeys(_GROUP_TAGS, TokenKind.GROUP),
    **{
        "h1": TokenKind.HEADLINE,
        "td": TokenKind.CELL,
        "section": TokenKind.SECTION,
        "header": TokenKind.HEADER,
    },
}


@dataclass(slots=True)
class Token:
    """A role, or a text within a role, with its occurrence count on the page and the length of its direct text."""

    token: int
    parent: int
    kind: int
    count: int = 0
    n_chars: int = 0
    n_link_chars: int = 0


class Outline(NamedTuple):
    """A page's tokens in order of first occurrence, and its text blocks as (token id, text) pairs."""

    tokens: dict[int, Token]
    blocks: list[tuple[int, str]]


class _OpenElement(NamedTuple):
    tag: str
    role: int
    is_unseen: bool


def _token_id(parent: int, name: str) -> int:
    return xxhash.xxh3_64_intdigest(name.encode(), parent) >> 1


def _split_name_words(name: str) -> set[str]:
    """Split a class name or id into words, singularizing those whose singular is a known word."""
    known_words = _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS | _CONTAINER_WORDS
    words = re.sub(r"[\W\d_]+|(?<=[a-z])(?=[A-Z])", " ", name).lower().split()
    return {
        word[:-1] if word.endswith("s") and word[:-1] in known_words else word
        for word in words
    }


def has_boilerplate_word(text: str) -> bool:
    """Return whether a short text contains a boilerplate word such as "Advertisement"."""
    return bool(_split_name_words(text) & _BOILERPLATE_WORDS)


def _classify_name(tag: str, words: set[str]) -> TokenKind:
    """What one name says: ``comment-list`` is suspect, ``comments-open`` doubtful and ``side-effects`` neither."""
    boilerplate_matches = words & _BOILERPLATE_WORDS
    may_be_layout = "sidebar" in words and len(words) > 1
    if (
        may_be_layout
        or words - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS - _CONTAINER_WORDS
    ):
        return TokenKind.DOUBTFUL if boilerplate_matches else TokenKind.GROUP
    if (
        boilerplate_matches
        or words & _AMBIGUOUS_WORDS
        and len(words) > 1
        and tag != "section"
    ):
        return TokenKind.SUSPECT
    return (
        TokenKind.DOUBTFUL
        if words & _AMBIGUOUS_WORDS and tag != "section"
        else TokenKind.GROUP
    )


@lru_cache(maxsize=1 << 14)
def _classify_element(
    tag: str, attributes: tuple[tuple[str, str | None], ...], in_sentence: bool
) -> tuple[str, TokenKind, bool]:
    """Return an element's name within its parent, its kind, and whether its content is excluded from the text.

    Inside a sentence, only adverts are excluded based on their name.
    """
    get_attr = {name: value or "" for name, value in reversed(attributes)}.get
    classes = get_attr("class", "").split()
    aria_role = get_attr("role", "").lower()
    word_sets = [
        _split_name_words(name)
        for name in [*classes, get_attr("id", "")]
        if not re.match("(tag|category|has|with|no)-", name)
    ]
    name_kind = max(
        (_classify_name(tag, words) for words in word_sets), default=TokenKind.GROUP
    )
    if tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        kind = TokenKind.FURNITURE
    elif tag == "main" or aria_role == "main":
        kind = TokenKind.MAIN
    elif tag == "form" or name_kind == TokenKind.SUSPECT:
        kind = TokenKind.SUSPECT
    elif tag == "article" or aria_role == "article":
        kind = TokenKind.ARTICLE
    elif name_kind == TokenKind.DOUBTFUL and tag in _GROUP_TAGS | {"ul"}:
        kind = TokenKind.DOUBTFUL
    elif tag in _GROUP_TAGS and any("header" in words for words in word_sets):
        kind = TokenKind.HEADER
    else:
        kind = _TAG_TO_KIND.get(tag, TokenKind.ITEM)
    is_hidden = get_attr("hidden") is not None or bool(
        _HIDDEN_STYLE.search(get_attr("style", ""))
    )
    is_advert = any(words & _ADVERT_WORDS for words in word_sets)
    is_inline_boilerplate = (
        tag not in _BLOCK_TAGS
        and kind >= TokenKind.SUSPECT
        and (is_advert or not in_sentence)
    )
    # Strip numbers from names such as post-123: they identify pages or records, not template positions.
    label = (
        re.sub(r"[-_]\d+", "", classes[0])
        if classes
        else re.sub(r"\d+", "", get_attr("id", ""))
    )
    return (
        f"<{tag} {label} {kind}",
        kind,
        tag in _NON_TEXT_TAGS or is_hidden or is_inline_boilerplate,
    )


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.outline = Outline(
            {ROOT_TOKEN_ID: Token(ROOT_TOKEN_ID, ROOT_TOKEN_ID, TokenKind.GROUP, 1)}, []
        )
        self._open = [_OpenElement("", ROOT_TOKEN_ID, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._n_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr") and not self._open[-1].is_unseen:
                self.end_block()
            return
        if tag in _BLOCK_TAGS:
            self._close({"p"}, _NON_TEXT_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        relevant_attrs = self._telling(tag, attrs)
        name, kind, is_excluded = _classify_element(
            tag, relevant_attrs, bool(relevant_attrs) and self._is_in_sentence()
        )
        role = self._open[-1].role
        is_excluded = is_excluded or self._open[-1].is_unseen
        if tag in _BLOCK_TAGS and not is_excluded:
            self.end_block()
            role = self._count(name, kind).token
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, role, is_excluded))

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p") and not self._depths[tag]:
            self.handle_starttag("br", [])
        self._close(
            {tag},
            (
                ()
                if tag in _BLOCK_TAGS
                or tag in _NON_TEXT_TAGS
                or self._open[-1].is_unseen
                else _BLOCK_TAGS
            ),
        )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._n_link_chars += len(data) if self._depths["a"] else 0

    def end_block(self) -> None:
        """Flush the buffered text as one block."""
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            text_token = self._count(f">{text}", TokenKind.TEXT)
            for token in (text_token, self.outline.tokens[text_token.parent]):
                token.n_chars += len(text)
                token.n_link_chars += min(self._n_link_chars, len(text))
            self.outline.blocks.append((text_token.token, text))
        self._pieces, self._n_link_chars = [], 0

    def _count(self, name: str, kind: TokenKind) -> Token:
        parent = self._open[-1].role
        token_id = _token_id(parent, name)
        token = self.outline.tokens.setdefault(token_id, Token(token_id, parent, kind))
        token.count += 1
        return token

    def _telling(
        self, tag: str, attrs: list[tuple[str, str | None]]
    ) -> tuple[tuple[str, str | None], ...]:
        """Return the attributes relevant to classifying an element.

        Heading ids only repeat the heading text, and classes in code blocks only highlight syntax, so both are ignored.
        """
        relevant_attrs = tuple(
            attr for attr in attrs if attr[0] in _RELEVANT_ATTRIBUTES
        )
        if relevant_attrs and self._innermost(_CODE_TAGS):
            return tuple(
                attr for attr in relevant_attrs if attr[0] in _VISIBILITY_ATTRIBUTES
            )
        if relevant_attrs and (
            tag in _HEADING_TAGS
            or tag not in _BLOCK_TAGS
            and self._innermost(_HEADING_TAGS)
        ):
            return tuple(attr for attr in relevant_attrs if attr[0] != "id")
        return relevant_attrs

    def _is_in_sentence(self) -> bool:
        return bool(
            self._innermost(_PROSE_TAGS) or self._pieces and self._pieces[-1].strip()
        )

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0. The cost is independent of nesting depth."""
        return max(
            [0, *[depths[-1] for tag in tags if (depths := self._depths.get(tag))]]
        )

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless a scope boundary comes first."""
        depth = len(self._open) - 1
        if self._open[depth].tag not in tags:
            depth = self._innermost(tags)
            if not depth or self._innermost(boundary_tags) > depth:
                return
        if self._open[depth - 1].role != self._open[-1].role:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def outline_of(html: str | None) -> Outline:
    """Parse a page into an outline. Omitted end tags are implied, and a line break ends a block.

    As in a browser, an unmatched ``</p>`` or ``</br>`` acts as a line break, other unmatched end tags are ignored,
    and a tag or comment truncated by the end of the page produces no text.
    """
    html = _MALFORMED_COMMENT.sub(
        "<!---->", shorten_char_refs(html or "").removeprefix("\ufeff")
    )
    parser = _OutlineParser()
    # HTML has no marked sections: browsers treat them as comments, while HTMLParser would reject unknown ones.
    # The trailing tag flushes pending text. Calling close() would emit truncated markup as text, in quadratic time.
    parser.feed(html.replace("<![", "<! [") + "<br>")
    parser.end_block()
    return parser.outline
