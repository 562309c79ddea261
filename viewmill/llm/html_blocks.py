"""Linear-time extraction of visible text blocks from HTML, including malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from enum import Enum
from functools import lru_cache
from html import unescape
from itertools import count
from typing import NamedTuple


class Zone(Enum):
    """The type of a page region, inferred from its markup. `FURNITURE` is boilerplate."""

    UNMARKED = "unmarked"
    ARTICLE = "article"
    FORM = "form"
    FURNITURE = "furniture"


class Block(NamedTuple):
    """The decoded text between two block tags. Blocks of sibling elements share their `parent`."""

    text: str
    element: str
    parent: int
    zone: Zone
    only_links: bool


class _OpenElement(NamedTuple):
    """An open tag, with the name and number of its nearest block element (possibly itself)."""

    tag: str
    zone: Zone
    element: str
    number: int
    parent: int


# Inline elements do not break a line, void elements have no end tag, and raw text has no markup.
_INLINE_ELEMENTS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ELEMENTS = "script|style|title|textarea|noscript|iframe|noembed|noframes"

# Elements, and words in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    """aside audio button canvas dialog footer header menu nav object select svg template
    video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply search
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Full class names, ids and roles that identify the article, and prefixes that describe layout.
_ARTICLE_NAME = re.compile(
    r"main|article|(article|entry|main|post|story)[-_]*(body|content|text)"
)
_LAYOUT_WORDS = frozenset("category has is layout no tag with without".split())

_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>{_RAW_TEXT_ELEMENTS})(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
      | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*+(\d{1,8})\d*")
_CLOSED_BY_SIBLING_ELEMENTS = frozenset("li dt dd td th tr option".split())


def extract_text_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, excluding scripts, styles and comments."""
    parser = _ParserState()
    position = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        if name := markup["name"]:
            if markup["end"]:
                parser.close(name.lower())
            else:
                parser.open(name.lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Tracks the stack of open elements and the current text block."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", Zone.UNMARKED, "body", 0, 0)]
        self._numbers = count(1)
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._only_links = True

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self._parts.append(text)
        if self._only_links and not self._depths["a"]:
            self._only_links = not any(map(str.isalnum, text))

    def open(self, name: str, attributes: str) -> None:
        if (
            self._open[-1].element == "p"
            and name not in _INLINE_ELEMENTS
            and name not in _VOID_ELEMENTS
        ):
            self.close("p")
        if name in _CLOSED_BY_SIBLING_ELEMENTS and self._open[-1].element == name:
            self.close(name)
        parent = self._open[-1]
        zone = _classify_zone(name, attributes, parent.zone)
        if name in _INLINE_ELEMENTS and zone is parent.zone:
            element = _OpenElement(
                name, zone, parent.element, parent.number, parent.parent
            )
        else:
            self.end_block()
            element = _OpenElement(name, zone, name, next(self._numbers), parent.number)
        if (
            name not in _VOID_ELEMENTS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._open.append(element)
            self._depths[name] += 1

    def close(self, name: str) -> None:
        if name not in _INLINE_ELEMENTS:
            self.end_block()
        closed_tag = None
        while self._depths[name] and closed_tag != name:
            if name in _INLINE_ELEMENTS and self._open[-1].tag not in _INLINE_ELEMENTS:
                return
            if self._open[-1].zone is not self._open[-2].zone:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1

    def end_block(self) -> None:
        if not self._parts:
            return
        text = "".join(self._parts).strip()
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            only_links = self._only_links and any(map(str.isalnum, text))
            current = self._open[-1]
            self.blocks.append(
                Block(text, current.element, current.parent, current.zone, only_links)
            )
        self._parts, self._only_links = [], True


def _classify_zone(name: str, attributes: str, parent_zone: Zone) -> Zone:
    """Return an element's zone. A form may wrap a whole page; only `main` overrides boilerplate."""
    if name == "main":
        return Zone.ARTICLE
    if parent_zone is Zone.FURNITURE or name in ("html", "body"):
        return parent_zone
    hints, has_article_name = (
        _parse_attribute_hints(attributes) if attributes else (frozenset(), False)
    )
    if name in _BOILERPLATE_ELEMENTS:
        hints |= {name}
    # A header inside an article holds its title, so it is not boilerplate.
    if hints - {"header"} or hints and parent_zone is not Zone.ARTICLE:
        return Zone.FURNITURE
    if name == "form":
        return Zone.FORM
    return Zone.ARTICLE if name == "article" or has_article_name else parent_zone


@lru_cache(maxsize=1024)
def _parse_attribute_hints(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the boilerplate hints in `attributes`, and whether any value identifies an article."""
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    hints = set()
    for name in names:
        words = re.findall("[a-z]+", name)
        if _LAYOUT_WORDS.isdisjoint(words):
            hints.update(_BOILERPLATE_WORDS.intersection(words))
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        hints.add("hidden")
    return frozenset(hints), any(map(_ARTICLE_NAME.fullmatch, names))
