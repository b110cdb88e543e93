"""Tokenize a web page into tags and text, with the context needed to weight each token.

Malformed markup is common, so the parser never fails on it and runs in time linear in page size.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

# Token kinds other than tag names.
TEXT, LINK_TEXT, FURNITURE, INSET = "#text", "#link", "#furniture", "#inset"


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements, grouped by behaviour.
INLINE_TAGS = _name_set(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt "
    "u var wbr"
)
PARAGRAPH_TAGS = _name_set("p br h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption")
LIST_TAGS = _name_set("ul ol li dl dt dd table caption thead tbody tfoot tr th td")
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_CLOSED_BY_SIBLING = _name_set("a li dt dd tr th td option")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in ("script", "style", "title", "textarea", "noscript", "iframe")
}

# Boilerplate ("furniture") is anything the page itself declares as outside its article, by tag,
# by ARIA role, or by a keyword in a class or id.
_BOILERPLATE_TAGS = _name_set(
    "nav menu header footer aside form button select dialog template svg"
)
_BOILERPLATE_ROLES = _name_set(
    "navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert adverts advertisement advertising banner promo sponsor sponsored nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar footer foot "
    "sidebar side aside widget related recommended share sharing social newsletter subscribe "
    "signup login cookie cookies consent notice alert popup modal copyright comment comments "
    "replies discussion"
)
# Classes like "has-sidebar" or "tag-social" are modifiers and don't identify an element's role.
_MODIFIER_WORDS = _name_set("has with without no not tag category topic layout")

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
        | [!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """A tag, text node or collapsed boilerplate element. ``count`` is a text's word count, else 1."""

    kind: str
    count: int = 1
    text: str = ""
    ends_block: bool = False


class Page(NamedTuple):
    """A page's tokens, its content marker ranges (``marks``) and the primary one (``article``)."""

    tokens: list[Token]
    marks: list[range]
    article: range | None


class _Element:
    """An element's token range and the role declared by its tag and attributes."""

    def __init__(self, name: str, start: int, attributes: str):
        self.name = name
        self.start = start
        self.end = start + 1
        self.is_furniture = name in _BOILERPLATE_TAGS
        self.is_article = name == "article"
        self.is_main = name == "main"
        if attributes and name not in ("html", "body"):
            self._read(
                {
                    key.lower(): v.strip("\"'")
                    for key, v in _ATTRIBUTE.findall(attributes)
                }
            )
        self.has_headline, self.has_content = name == "h1", self.is_main

    def _read(self, attributes: dict[str, str]) -> None:
        role = attributes.get("role", "").lower()
        self.is_main |= role == "main"
        self.is_article |= (
            role == "article" or attributes.get("itemprop") == "articleBody"
        )
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if (
            is_hidden
            or role in _BOILERPLATE_ROLES
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            self.is_furniture = True
        # Ignore heading and paragraph ids, which are usually generated from their text.
        element_id = "" if self.name in PARAGRAPH_TAGS else attributes.get("id", "")
        for label in f"{attributes.get('class', '')} {element_id}".split():
            words = {word.lower() for word in _NAME_PART.findall(label)}
            if words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS:
                self.is_furniture = True


class _PageParser:
    """Tracks the stack of open elements, implicitly closing those with optional end tags."""

    def __init__(self):
        self.tokens: list[Token] = []
        self.declared: list[_Element] = []
        self._open: list[_Element] = []
        self._depths: dict[str, int] = defaultdict(int)

    def text(self, text: str) -> None:
        if text:
            kind = LINK_TEXT if self._depths["a"] else TEXT
            self.tokens.append(Token(kind, len(text.split()), text))

    def start_tag(self, name: str, attributes: str) -> None:
        if self._depths["p"] and name not in INLINE_TAGS and name != "br":
            self.close("p")
        if name in _CLOSED_BY_SIBLING and self._open and self._open[-1].name == name:
            self.close(name)
        element = _Element(name, len(self.tokens), attributes)
        self.tokens.append(Token(name, ends_block=name not in INLINE_TAGS))
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._open.append(element)
            self._depths[name] += 1
            if element.is_furniture or element.is_article or element.is_main:
                self.declared.append(element)

    def end_tag(self, name: str) -> None:
        self.tokens.append(Token(name, ends_block=name not in INLINE_TAGS))
        if self._depths[name]:
            self.close(name)

    def close(self, name: str | None) -> None:
        while self._open:
            element = self._open.pop()
            element.end = len(self.tokens)
            element.has_content |= element.is_article and element.has_headline
            self._depths[element.name] -= 1
            if self._open:
                self._open[-1].has_headline |= element.has_headline
                self._open[-1].has_content |= element.has_content
            if element.name == name:
                return


def parse_page(html: str) -> Page:
    """Tokenize HTML, skipping comments, scripts and styles and collapsing boilerplate elements."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP.search(html, pos):
        parser.text(html[pos : markup.start()])
        pos, (closing, name, attributes) = markup.end(), markup.groups("")
        name = name.lower()
        if closing:
            parser.end_tag(name)
        elif name in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
        elif name:
            parser.start_tag(name, attributes)
    parser.text(html[pos:])
    parser.close(None)
    return _collapse_boilerplate(parser.tokens, parser.declared)


def find_bare_text_indices(tokens: list[Token]) -> Iterator[int]:
    """Yield indices of text tokens in blocks not bounded by a paragraph, line break or list tag."""
    block_indices, in_prose = [], False
    for i, (kind, count, _, ends_block) in enumerate(tokens):
        if ends_block:
            in_prose = kind in PARAGRAPH_TAGS or kind in LIST_TAGS
            if not in_prose:
                yield from block_indices
            block_indices = []
        elif kind == TEXT and count and not in_prose:
            block_indices.append(i)
    yield from block_indices


def _collapse_boilerplate(tokens: list[Token], elements: list[_Element]) -> Page:
    containers, collapsed_until = [], 0
    for element in elements:
        if element.start < collapsed_until:
            continue
        # Keep elements that contain the content: some sites wrap the whole page in a form, or in
        # a container named after its sidebar.
        if element.is_furniture and not element.has_content:
            start = element.start
            collapsed_until = element.end
            in_text = _borders_text(tokens, start - 1, -1) and _borders_text(
                tokens, element.end, 1
            )
            placeholder = Token(
                INSET if in_text else FURNITURE,
                ends_block=element.name not in INLINE_TAGS,
            )
            tokens[start : element.end] = [
                placeholder,
                *[Token(TEXT, 0)] * (element.end - start - 1),
            ]
        elif element.is_article or element.is_main:
            containers.append(element)
    markers = [range(element.start, element.end) for element in containers]
    return Page(tokens, markers, _select_main_container(tokens, containers))


def _borders_text(tokens: list[Token], index: int, step: int) -> bool:
    if 0 <= index < len(tokens) and not tokens[index].count:
        index += step
    return 0 <= index < len(tokens) and (
        tokens[index].kind in PARAGRAPH_TAGS or bool(tokens[index].text)
    )


def _select_main_container(
    tokens: list[Token], containers: list[_Element]
) -> range | None:
    """Return the range of the container with the most words, counting an article's words double."""
    if not containers:
        return None
    words_before = [0]
    for token in tokens:
        words_before.append(
            words_before[-1] + (token.count if token.kind == TEXT else 0)
        )

    def score_container(element: _Element) -> int:
        return (words_before[element.end] - words_before[element.start]) * (
            1 + element.is_article
        )

    best = max(containers, key=score_container)
    return range(best.start, best.end)
