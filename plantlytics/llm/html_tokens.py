"""Tokenize an HTML page into block-element start tokens, end tokens and text blocks.

A token is identified by its role, a hash of its element path from the root. Unclosed and unmatched
tags are repaired as a browser would in the common cases, so start and end tokens always nest.
"""

import re
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section select summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements (no content), and the subset that ends a text block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A header inside these elements is content rather than site boilerplate.
_SECTION_TAGS = ("article", "main", "section")
# Maps an unclosed element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe""".split()
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none")


@dataclass(eq=False)
class Element:
    """A block element spanning token positions ``first`` through ``last``."""

    tag: str
    role: int
    parent: "Element | None"
    first: int
    last: int = 0
    is_named: bool = False
    is_furniture: bool = False
    article: "Element | None" = None


@dataclass
class TextBlock:
    """A block of text. ``prose`` is the number of characters outside links."""

    text: str
    prose: int
    element: Element
    position: int


@dataclass
class Page:
    """A page's token hashes, with the corresponding elements and text blocks."""

    tokens: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Tokenize an HTML page, skipping scripts, styles, comments and the title."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, slash, tag, attributes = markup.groups()
        if slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.close_down_to(0)
    return parser.page


def _hash_token(role: int, content: str) -> int:
    return xxh3_64_intdigest(content.encode(errors="replace"), seed=role) >> 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's normalized class/id/role name and whether it is hidden or boilerplate.

    Digits are dropped because they are usually page or record numbers.
    """
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = [word.lower() for word in _NAME_WORD.findall(names)]
    # Ignore names like "has-sidebar" or "tag-cookies", which describe the page, not the element.
    keywords = [
        word
        for prev, word in zip(["", *words], words)
        if prev not in ("has", "with", "no", "tag")
    ]
    is_hidden = "hidden" in values or bool(
        _DISPLAY_NONE.search(values.get("style", ""))
    )
    return " ".join(words), is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)


class _PageParser:
    def __init__(self):
        self.page = Page([0], [Element("", 0, None, 0)])
        self._open = self.page.elements[:]
        self._depths: dict[str, list[int]] = {"": [0]}
        self._text: list[str] = []
        self._linked = 0
        self._in_link = False
        self._skipped_tag = None

    def add_text(self, text: str) -> None:
        if not self._skipped_tag:
            self._text.append(text := unescape(text))
            self._linked += len(text) * self._in_link

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_element(tag, attributes)
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = True
        elif attributes and tag not in _VOID_TAGS and tag not in ("html", "body"):
            self._skipped_tag = self._skipped_tag or (
                tag if _parse_attributes(attributes)[1] else None
            )

    def end_tag(self, tag: str) -> None:
        if self._depths.get(tag):
            self.close_down_to(self._depths[tag][-1])
        elif tag in _BLOCK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = False
        elif tag == self._skipped_tag:
            self._skipped_tag = None

    def close_down_to(self, depth: int) -> None:
        self._end_block()
        self._in_link, self._skipped_tag = False, None
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            element.last = len(self.page.tokens)
            self.page.tokens.append(~element.role)

    def _start_element(self, tag: str, attributes: str) -> None:
        self._end_block()
        while (
            open_tag := self._open[-1].tag
        ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
            self.close_down_to(len(self._open) - 1)
        parent = self._open[-1]
        name, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        element = Element(
            tag,
            _hash_token(parent.role, f"<{tag} {name}"),
            parent,
            len(self.page.tokens),
        )
        is_content_header = tag == "header" and any(
            map(self._depths.get, _SECTION_TAGS)
        )
        element.is_named = bool(name) or tag in _SECTION_TAGS
        element.is_furniture = is_boilerplate or (
            tag in _BOILERPLATE_TAGS and not is_content_header
        )
        element.article = element if tag == "article" else parent.article
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        self.page.elements.append(element)
        self.page.tokens.append(element.role)

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            element, tokens = self._open[-1], self.page.tokens
            non_link_chars = max(len(text) - self._linked, 0)
            self.page.blocks.append(
                TextBlock(text, non_link_chars, element, len(tokens))
            )
            tokens.append(_hash_token(element.role, f" {text}"))
        self._text, self._linked = [], 0
