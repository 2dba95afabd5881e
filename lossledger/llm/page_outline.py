"""Parse a web page into block elements, text blocks, and tokens that can be compared across pages.

An element's *role* is a hash of its path: the tag name and first class of the element and its block ancestors. The
same tag therefore yields different tokens in different contexts. Parsing takes linear time, even on malformed markup.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# A token's two lowest bits encode its kind. An element's role is its start token.
START, END, TEXT = range(3)
NUM_TOKEN_KINDS = 4

# HTML tag names, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre summary tfoot th "
        "thead ul".split()
    )
)
_INSET_TAGS = frozenset("blockquote details figure".split())
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "annotation audio button canvas datalist label object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Open elements that each start tag implicitly closes. Every block tag also closes open paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords that identify boilerplate in classes, ids and ARIA roles.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "related replies respond share sharing sidebar social subscribe".split()
)
# Ids are often generated from headings, as in "related-work", so an id is used only if all its words are in this set.
_LAYOUT_WORDS = _BOILERPLATE_WORDS | frozenset(
    "area bar block bottom box container left links list main page right section site slot thread top wrap "
    "wrapper".split()
)
# Keywords that identify a header as the article header, which contains its title.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# A title inside an element with one of these marks is treated as the site name.
_SITE_HEADER_WORDS = frozenset("banner header masthead".split())
# Classes with these prefixes or suffixes describe a state or topic rather than the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    "^(?:has|with|no|tag|category)-|-(?:open|closed|enabled|disabled)$"
)

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# In SVG and XHTML, a tag such as <title/> is self-closing and has no content.
_OPEN_TAG_REST = rf"""(?=[\s/>])(?!/>){_TAG_REST}(?<![\s"']/)"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|({_RAW_TEXT_TAGS}){_OPEN_TAG_REST}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_TAG_REST})>?|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
_OVERLONG_ENTITY_PATTERN = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``marked`` is set if its tag name or attributes label it as something other than an article."""

    name: str
    role: int
    parent: Element | None
    marked: str | None = None
    has_title: bool = False
    has_head_cell: bool = False

    @property
    def is_inset(self) -> bool:
        """Whether this is embedded content, such as a quotation, figure or data table, rather than page layout."""
        return (
            self.name in _INSET_TAGS or self.name == "table" and self.has_head_cell
        ) and not self.has_title


class Block(NamedTuple):
    """A run of text between block tags. ``prose`` counts non-link characters, and is at least 1 in an ``<article>``."""

    element: Element
    token: int
    text: str
    prose: int


class PageOutline:
    """A parsed page: its ``elements`` (in pre-order, starting with the root), text ``blocks`` and ``tokens``."""

    def __init__(self, html: str) -> None:
        self._element = Element("", START, None)
        self.elements = [self._element]
        self.blocks = []
        self.tokens = [START]
        # Stack of open tags, as (name, whether the tag hides its content).
        self._open: list[tuple[str, bool]] = []
        self._open_names: Counter[str] = Counter()
        self._runs = []
        self._prose = 0
        self._hiding = 0
        self._in_link = False

        pos = int(html.startswith("\N{BYTE ORDER MARK}"))
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[pos : match.start()])
            pos = match.end()
            _, closing, name, attributes = match.groups()
            if name and closing and name.lower() != "br":
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
        self._add_text(html[pos:])
        while self._open:
            self._close_last()
        self._end_block()
        self.tokens.append(END)

    @cached_property
    def titled_article(self) -> Element | None:
        """The ``<article>`` that contains every ``<h1>`` except the site name, or None if there is none."""
        owner_by_element = {None: None}
        for element in self.elements:
            can_own_title = (
                element.name == "article" or element.marked in _SITE_HEADER_WORDS
            )
            owner_by_element[element] = owner_by_element[element.parent] or (
                element if can_own_title else None
            )
        title_owners = {
            owner_by_element[element]
            for element in self.elements
            if element.name == "h1"
        }
        candidates = [
            element
            for element in title_owners
            if element is None or element.name == "article"
        ]
        return candidates[0] if len(candidates) == 1 else None

    def _add_text(self, text: str) -> None:
        if text and not self._hiding:
            text = unescape(
                _OVERLONG_ENTITY_PATTERN.sub(r"\1", text) if "&#" in text else text
            )
            self._runs.append(text)
            self._prose += 0 if self._in_link else len(text.strip())

    def _start(self, name: str, attributes: str) -> None:
        if name in _VOID_TAGS:
            if name == "hr":
                self._end_block()
            self._add_text(" " if name == "br" else "")
            return
        is_block = name in _BLOCK_TAGS
        self._in_link |= name == "a" and "href" in attributes.lower()
        if not is_block and attributes.endswith("/") and name != "a":
            return
        role_name, words, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", set(), False)
        )
        if is_block:
            while (
                (open_tag := self._element.name) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in _IMPLIED_END_TAGS.get(name, ())
            ):
                self._end(open_tag)
            self._end_block()
            mark = (
                name
                if name in _BOILERPLATE_TAGS or name == "form"
                else min(words & _BOILERPLATE_WORDS, default=None)
            )
            if mark == "header" and "site" in words:
                mark = "masthead"
            elif mark == "header" and (words & _ARTICLE_WORDS or name in HEADING_TAGS):
                mark = "title"
            role = _hash_token(f"{name}.{role_name}", self._element)
            self._element = Element(
                name, role, self._element, mark, has_title=name == "h1"
            )
            self.elements.append(self._element)
            self.tokens.append(role)
        hides_content = (
            is_hidden
            or name in _NON_CONTENT_TAGS
            or not (is_block or words.isdisjoint(_ADVERT_WORDS))
        )
        self._open.append((name, hides_content))
        self._open_names[name] += 1
        self._hiding += hides_content

    def _end(self, name: str) -> None:
        self._in_link &= name != "a"
        if name in HEADING_TAGS and self._element.name in HEADING_TAGS:
            name = self._element.name
        if not self._open_names[name]:
            if name == "p":
                self._end_block()
            return
        # An inline end tag does not close block elements that were opened inside it.
        while (
            name in _BLOCK_TAGS or self._open[-1][0] not in _BLOCK_TAGS
        ) and self._close_last() != name:
            pass

    def _close_last(self) -> str:
        name, hides_content = self._open.pop()
        self._open_names[name] -= 1
        self._hiding -= hides_content
        if name in _BLOCK_TAGS:
            self._end_block()
            self.tokens.append(self._element.role + END)
            closed, self._element = self._element, self._element.parent
            self._element.has_title |= closed.has_title
            self._element.has_head_cell |= (
                name == "th" or closed.has_head_cell and name != "table"
            )
        return name

    def _end_block(self) -> None:
        if text := " ".join("".join(self._runs).split()):
            self.tokens.append(_hash_token(text, self._element) + TEXT)
            prose = min(len(text), max(self._prose, self._open_names["article"]))
            self.blocks.append(Block(self._element, self.tokens[-1], text, prose))
            # Reset so that an unclosed link does not make the rest of the page count as link text.
            self._in_link = False
        self._runs, self._prose = [], 0


def _hash_token(value: str, parent: Element) -> int:
    return (
        xxh64_intdigest(value.encode(errors="replace"), parent.role) >> 3
    ) * NUM_TOKEN_KINDS


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's first class, id or ARIA role (without digits), its keywords, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }
    classes, ids, roles = (
        values.get(name, "").split() for name in ("class", "id", "role")
    )
    names = classes + ids + roles
    id_words = _tokenize_names(ids)
    words = _tokenize_names(classes + roles) | (
        id_words if id_words <= _LAYOUT_WORDS else set()
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        "-".join(_NAME_WORD_PATTERN.findall(names[0])) if names else "",
        words,
        is_hidden,
    )


def _tokenize_names(names: list[str]) -> set[str]:
    return {
        word.lower()
        for name in names
        if not _MODIFIER_CLASS_PATTERN.search(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    }
