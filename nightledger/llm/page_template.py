"""Build a host's page template from nested equivalence classes, and extract article text from its data slots."""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import takewhile
from typing import NamedTuple

from nightledger.llm.page_outline import (
    ROOT_TOKEN_ID,
    TokenKind,
    Outline,
    Token,
    has_boilerplate_word,
)

# A slot whose link density exceeds this threshold is treated as a navigation menu.
_MENU_LINK_DENSITY = 0.8
# Text between the headline and the body is included if they share an ancestor at most this many levels above the body.
_HEADLINE_LEVELS = 2
# Labels and bylines are shorter than this.
_MAX_LABEL_CHARS = 40
_MAIN_CONTENT_KINDS = frozenset({TokenKind.ARTICLE, TokenKind.MAIN})
_CONTENT_CONTAINER_KINDS = _MAIN_CONTENT_KINDS | {TokenKind.ITEM}
# Words that templates typically render next to each user comment or teaser.
_USER_COMMENT_WORDS = frozenset(
    "anonymous comment commented guest like more permalink posted reader replied reply report said says wrote".split()
)


class TemplateMember(NamedTuple):
    """A token in a large, frequent, ordered equivalence class, with statistics averaged over pages containing it."""

    token: int
    parent: int
    kind: int
    class_id: int
    count: float
    n_chars: float
    n_link_chars: float


def _iter_ancestors(
    tokens: Mapping[int, Token | TemplateMember], token_id: int
) -> Iterator[int]:
    """Yield a token's id and its ancestors' ids, up to the root or until one is missing from ``tokens``."""
    while token_id in tokens:
        yield token_id
        token_id = None if token_id == ROOT_TOKEN_ID else tokens[token_id].parent


def _is_link_dense(token: Token | TemplateMember) -> bool:
    return token.n_link_chars > _MENU_LINK_DENSITY * token.n_chars


class Template:
    """A host's page template, made of its properly nested equivalence classes.

    A class is retained only if the parents of all its tokens belong to retained classes, up to the root.

    Attributes:
        members: the tokens of the retained classes.
        fixed: static text tokens, which occur exactly when one of their ancestors does. All other text is variable
            and fills a slot.
        records: repeated elements, such as comments or recipe steps, mapped to their static text tokens.
    """

    def __init__(self, members: Iterable[TemplateMember] = ()):
        self.members = {member.token: member for member in members}
        while orphan_classes := {
            member.class_id
            for member in self.members.values()
            if member.parent not in self.members
        }:
            self.members = {
                token_id: member
                for token_id, member in self.members.items()
                if member.class_id not in orphan_classes
            }
        self.fixed, self.records = set(), defaultdict(set)
        for text in (
            member for member in self.members.values() if member.kind == TokenKind.TEXT
        ):
            ancestors = _iter_ancestors(self.members, text.parent)
            if same_class_ids := [
                token_id
                for token_id in ancestors
                if self.members[token_id].class_id == text.class_id
            ]:
                self.fixed.add(text.token)
                for record_id in same_class_ids if text.count > 1 else ():
                    self.records[record_id].add(text.token)

    def article(self, page: Outline) -> list[str]:
        """Extract the text blocks of a page's article."""
        return _PageSlots(self, page).article()


class _PageSlots:
    """The data slots of one page, weighted by the template's averages, falling back to the page's own statistics."""

    def __init__(self, template: Template, page: Outline):
        self._fixed = template.fixed
        self._blocks = page.blocks
        self._tokens = page.tokens
        self._usual = {
            token_id: template.members.get(token_id, token)
            for token_id, token in page.tokens.items()
        }
        self._elements = [
            token for token in page.tokens.values() if token.kind != TokenKind.TEXT
        ]
        self._fixed_chars = Counter()
        for token_id in template.fixed & page.tokens.keys():
            self._fixed_chars[page.tokens[token_id].parent] += self._usual[
                token_id
            ].n_chars
        self._wording = {
            token_id: text
            for token_id, text in page.blocks
            if token_id in template.fixed
        }
        self._sum_up_elements()
        self._roles = self._content_roles()
        self._sort_records(
            {
                record_id: text_ids
                for record_id, text_ids in template.records.items()
                if record_id in page.tokens
            }
        )

    def article(self) -> list[str]:
        blocks = [
            (token_id, text)
            for token_id, text in self._blocks
            if self._is_prose(self._tokens[token_id])
        ]
        if not blocks:
            return []
        texts = [self._tokens[token_id] for token_id, _ in blocks]
        slots = {text.parent for text in texts}
        body_id = self._body(
            {
                slot: self._usual[slot].n_chars - self._fixed_chars[slot]
                for slot in sorted(slots)
            }
        )
        # A mostly static body means the host's pages are duplicates of one article, so fall back to an empty template.
        if (
            sum(
                self._usual[slot].n_chars - 2 * self._fixed_chars[slot]
                for slot in slots & self._inside(body_id)
            )
            < 0
        ):
            return Template().article(Outline(self._tokens, self._blocks))
        indices = self._story(texts, body_id)
        if indices and not any(
            self._tokens[texts[i].parent].kind == TokenKind.HEADLINE for i in indices
        ):
            indices = self._lead_in(texts[: indices[0]], body_id) + indices
        return [blocks[i][1] for i in indices]

    def _sum_up_elements(self) -> None:
        """Aggregate statistics over each element's subtree. Variable text counts exclude obvious boilerplate."""
        self._n_chars = {token.token: token.n_chars for token in self._elements}
        self._n_link_chars = {
            token.token: token.n_link_chars for token in self._elements
        }
        self._kinds = {token.token: set() for token in self._elements}
        self._varying, self._paragraphs = Counter(), Counter()
        for token in self._elements[::-1]:
            token_id = token.token
            stats = self._usual[token.token]
            self._varying[token_id] += max(
                stats.n_chars - stats.n_link_chars - self._fixed_chars[token_id], 0
            )
            self._paragraphs[token_id] = (
                self._varying[token_id]
                if token.kind == TokenKind.PROSE
                else self._paragraphs[token_id]
            )
            if token_id != ROOT_TOKEN_ID:
                self._kinds[token.parent] |= self._kinds[token_id] | {token.kind}
                content_totals = (
                    (self._varying, self._paragraphs)
                    if token.kind < TokenKind.SUSPECT
                    else ()
                )
                for totals in (self._n_chars, self._n_link_chars, *content_totals):
                    totals[token.parent] += totals[token_id]

    def _is_within(self, token_id: int, kinds: Collection[int]) -> bool:
        return any(
            self._tokens[ancestor].kind in kinds
            for ancestor in _iter_ancestors(self._tokens, token_id)
        )

    def _is_furniture(self, token: Token) -> bool:
        """Return whether an element is boilerplate.

        A hint in the element's name is overridden if it holds the page's main content or is an article section with
        a heading and paragraphs.
        """
        token_id = token.token
        descendant_kinds = self._kinds[token.token]
        wraps_page = (
            TokenKind.MAIN in descendant_kinds
            or TokenKind.HEADLINE in descendant_kinds
            and 2 * self._n_chars[token_id] > self._n_chars[ROOT_TOKEN_ID]
        )
        if token.kind != TokenKind.DOUBTFUL or wraps_page:
            return (
                token.kind == TokenKind.FURNITURE
                or token.kind == TokenKind.SUSPECT
                and not wraps_page
            )
        scope_id = next(
            (
                a
                for a in _iter_ancestors(self._tokens, token_id)
                if self._tokens[a].kind == TokenKind.ARTICLE
            ),
            ROOT_TOKEN_ID,
        )
        is_section = (
            scope_id != ROOT_TOKEN_ID
            and TokenKind.HEADING in descendant_kinds
            and self._paragraphs[token_id] >= 1
        )
        return not is_section and 2 * self._varying[token_id] <= self._varying[scope_id]

    def _content_roles(self) -> set[int]:
        """Return the ids of elements outside boilerplate. In non-top-level headers, only titles and leads are kept."""
        content_ids, header_ids = {ROOT_TOKEN_ID}, set()
        for token in self._elements[1:]:
            if (
                token.parent not in content_ids
                and token.parent not in header_ids
                or self._is_furniture(token)
            ):
                continue
            is_header = (
                token.kind == TokenKind.HEADER
                and not self._kinds[token.token] & _MAIN_CONTENT_KINDS
            )
            if (
                token.parent in header_ids
                or is_header
                and token.parent != ROOT_TOKEN_ID
            ):
                (content_ids if self._opens_text(token) else header_ids).add(
                    token.token
                )
            elif not is_header:
                content_ids.add(token.token)
        return content_ids

    def _opens_text(self, token: Token) -> bool:
        if token.kind not in (TokenKind.PROSE, TokenKind.HEADING):
            return token.kind == TokenKind.HEADLINE
        is_lead = token.n_chars >= _MAX_LABEL_CHARS * token.count
        return is_lead or self._is_within(
            token.token, _MAIN_CONTENT_KINDS | {TokenKind.SECTION}
        )

    def _is_prose(self, text: Token) -> bool:
        """Return whether a text token is content rather than boilerplate or navigation.

        Link density is measured over a whole list or table, and line by line in any other group.
        """
        slot = self._usual[text.parent]
        if slot.kind == TokenKind.CELL:
            is_menu = (
                self._n_link_chars[slot.parent]
                > _MENU_LINK_DENSITY * self._n_chars[slot.parent]
            )
            is_menu = is_menu and not self._is_within(slot.token, {TokenKind.ARTICLE})
        else:
            is_menu = (
                slot.kind >= TokenKind.ITEM
                and _is_link_dense(slot)
                or slot.kind >= TokenKind.GROUP
                and _is_link_dense(text)
            )
        return text.parent in self._roles and not is_menu

    def _sort_records(self, records: Mapping[int, set[int]]) -> None:
        """Classify records as user comments, labelled article sections or other non-article records.

        A user comment has a link or a comment keyword in its static text. A section starts with static text, its
        label. Inside a main content element or a list, it only needs to end with variable text.
        """
        self._reactions, self._labels = set(), set()
        for record_id, static_ids in records.items():
            subtree = self._inside(record_id)
            text_ids = [token_id for token_id, _ in self._blocks if token_id in subtree]
            if any(map(self._marks_reaction, static_ids)):
                self._reactions.add(record_id)
            elif (
                text_ids[0] in static_ids
                or text_ids[-1] not in static_ids
                and self._is_within(record_id, _CONTENT_CONTAINER_KINDS)
            ):
                self._labels |= static_ids
        self._records = {
            record_id
            for record_id, static_ids in records.items()
            if record_id in self._reactions or static_ids - self._labels
        }

    def _marks_reaction(self, text_id: int) -> bool:
        words = (
            re.findall(r"\w+", self._wording[text_id].lower())
            if len(self._wording[text_id]) < _MAX_LABEL_CHARS
            else ()
        )
        return _is_link_dense(
            self._tokens[text_id]
        ) or not _USER_COMMENT_WORDS.isdisjoint(words)

    def _story(self, texts: list[Token], body_id: int) -> list[int]:
        """Return the indices of the body's variable text blocks and of any template text between them.

        A body that is not marked up as main content is extended to siblings that contain their own paragraphs.
        """
        variable_indices = [
            i for i, text in enumerate(texts) if text.token not in self._fixed
        ]
        scope_id = (
            body_id
            if self._tokens[body_id].kind in _MAIN_CONTENT_KINDS
            else self._tokens[body_id].parent
        )
        non_record_ids = self._inside(scope_id, self._records)
        content_ids = {body_id}
        for slot in (
            {texts[i].parent for i in variable_indices} & non_record_ids
            if scope_id != body_id
            else ()
        ):
            if self._tokens[slot].kind == TokenKind.PROSE:
                content_ids.update(
                    takewhile(scope_id.__ne__, _iter_ancestors(self._tokens, slot))
                )
        for token in self._elements[1:]:
            if token.parent in content_ids and token.token in non_record_ids:
                content_ids.add(token.token)
        if not (
            content_indices := [
                i for i in variable_indices if texts[i].parent in content_ids
            ]
        ):
            return []
        non_comment_ids = self._inside(scope_id, self._reactions)
        return [
            i
            for i, text in enumerate(texts[: content_indices[-1] + 1])
            if text.token in non_comment_ids
            and (
                i >= content_indices[0]
                or text.parent in content_ids
                and self._is_caption(text)
            )
            and not self._is_insert(text)
        ]

    def _is_caption(self, text: Token) -> bool:
        return (
            text.token in self._labels
            or self._tokens[text.parent].kind == TokenKind.HEADING
        )

    def _is_insert(self, text: Token) -> bool:
        """Return whether a token is static, non-label text in a container with no variable text, such as a notice."""
        if text.token not in self._fixed or self._is_caption(text):
            return False
        container_id = next(
            a
            for a in _iter_ancestors(self._tokens, text.parent)
            if self._tokens[a].kind >= TokenKind.GROUP
        )
        content = self._wording[text.token]
        is_label = (
            len(content) < _MAX_LABEL_CHARS
            and content[-1] not in ".!?"
            and not has_boilerplate_word(content)
        )
        return (
            not is_label
            and self._tokens[container_id].kind == TokenKind.GROUP
            and self._varying[container_id] < 1
        )

    def _body(self, weights: Mapping[int, float]) -> int:
        """Return the container with the most variable text outside records, or its enclosing main content element."""
        containers = {ROOT_TOKEN_ID: ROOT_TOKEN_ID}
        in_record_ids = set()
        for token in list(self._tokens.values())[1:]:
            parent_container = containers[token.parent]
            is_single_group = (
                token.kind >= TokenKind.GROUP and self._usual[token.token].count <= 1
            )
            is_container = self._tokens[
                parent_container
            ].kind != TokenKind.ARTICLE and (
                is_single_group or token.kind == TokenKind.ARTICLE
            )
            containers[token.token] = token.token if is_container else parent_container
            if token.parent in in_record_ids or token.token in self._records:
                in_record_ids.add(token.token)
        scores = Counter()
        for slot, weight in weights.items():
            scores[containers[slot]] += 0 if slot in in_record_ids else weight + 1
        max_score = max(scores.values())
        article_ids = [
            token_id
            for token_id in scores
            if self._tokens[token_id].kind == TokenKind.ARTICLE
            and 4 * scores[token_id] >= max_score
        ]
        body_id = max(article_ids or scores, key=scores.get)
        main_content_ids = (
            a
            for a in _iter_ancestors(self._tokens, body_id)
            if self._tokens[a].kind in _MAIN_CONTENT_KINDS
        )
        return next(main_content_ids, body_id)

    def _inside(self, element_id: int, excluded_ids: Collection[int] = ()) -> set[int]:
        """Return the token ids in an element's subtree, pruning ``excluded_ids`` and an article's nested articles."""
        subtree = {element_id}
        is_article = self._tokens[element_id].kind == TokenKind.ARTICLE
        for token in self._tokens.values():
            is_excluded = (
                token.token in excluded_ids
                or is_article
                and token.kind == TokenKind.ARTICLE
            )
            if token.parent in subtree and not is_excluded:
                subtree.add(token.token)
        return subtree

    def _lead_in(self, texts: list[Token], body_id: int) -> list[int]:
        """Return the indices of the last headline before the body and, if it is nearby, of the text following it."""
        slot_by_index = {
            i: text.parent
            for i, text in enumerate(texts)
            if text.token not in self._fixed
        }
        headline_indices = [
            i
            for i, slot in slot_by_index.items()
            if self._tokens[slot].kind == TokenKind.HEADLINE
        ]
        ancestors = [
            a for a in _iter_ancestors(self._tokens, body_id) if a != ROOT_TOKEN_ID
        ][: _HEADLINE_LEVELS + 1]
        nearby_ids = (
            self._inside(ancestors[-1], self._records)
            if headline_indices and ancestors
            else set()
        )
        if (
            not headline_indices
            or slot_by_index[headline_indices[-1]] not in nearby_ids
        ):
            return headline_indices[-1:]
        return [
            i
            for i, slot in slot_by_index.items()
            if i >= headline_indices[-1] and slot in nearby_ids
        ]
