"""Parse an HTML page into text blocks, each linked to its enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# Elements that start a new block. All others are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not rendered as page text.
NON_TEXT_TAGS = (
    "audio canvas iframe noframes noscript object script select style svg template textarea title"
    " video".split()
)
# Non-text elements that can be nested inside an element with the same tag.
_NESTING_TAGS = ("object", "svg", "template")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Limit the nesting depth, as browsers do.
_MAX_DEPTH = 256

# Every alternative can match up to the end of input, so unterminated markup is scanned only once.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<unseen>{"|".join(NON_TEXT_TAGS)})(?=[\s>]){_ATTRIBUTES}
        (?:(?<=/)>|>?.*?(?:</(?P=unseen)\s*>|\Z))
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NESTING_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s>]){_ATTRIBUTES}>?", re.IGNORECASE)
    for tag in _NESTING_TAGS
}
_FRAGMENT_LINK = re.compile(r"""href\s*=\s*["']?#[^\s"']""", re.IGNORECASE)
_NAME_ATTRIBUTES = re.compile(
    r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|display:\s*none""", re.IGNORECASE
)
_ADVERT = re.compile(
    r"""\sclass\s*=\s*(?:["'](?:[^"']*\s)?)?(?:ads?|advert\w*|sponsor(?:ed)?)\b""",
    re.IGNORECASE,
)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")
# Matches a name without its numeric suffix, e.g. "post" in "post-17".
_NAME = re.compile(r"[A-Za-z][A-Za-z0-9]*(?:[_-]+[0-9]*[A-Za-z][A-Za-z0-9]*)*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element with its ``classes`` (or id as a fallback) and all class, id and role ``names``.

    The id of a heading or section is stored separately as ``anchor``, as it is usually a title slug.
    """

    tag: str
    classes: tuple[str, ...] = ()
    names: tuple[str, ...] = ()
    parent: Element | None = None
    depth: int = 0
    anchor: str = ""

    def upwards(self) -> Iterator[Element]:
        """Yield this element and then its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(frozen=True, slots=True)
class Block:
    element: Element
    text: str
    linked_share: float


def parse_text_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(html, position):
        if position < markup.start():
            parser.add_text(html[position : markup.start()])
        if tag := markup["tag"]:
            parser.add_tag(tag.lower(), bool(markup["slash"]), markup["attributes"])
        tag_pattern = _NESTING_TAG_PATTERNS.get((markup["unseen"] or "").lower())
        position = (
            _find_nested_element_end(html, markup.start(), tag_pattern)
            if tag_pattern
            else markup.end()
        )
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


def _find_nested_element_end(html: str, start: int, tag_pattern: re.Pattern) -> int:
    depth = 0
    for tag in tag_pattern.finditer(html, start):
        depth += -1 if tag[1] else not tag[0].endswith("/>")
        if not depth:
            return tag.end()
    return len(html)


def _unescape_html(raw: str) -> str:
    """Decode character references, truncating overlong numeric ones to eight significant digits.

    Python refuses to parse integers with thousands of digits, and eight already exceed any code point.
    """
    return unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw)
    )


@dataclass(slots=True)
class _SkippedElement:
    """An inline element whose text is skipped until it or its enclosing block (``within``) closes."""

    tag: str
    within: Element
    unclosed: int = 1


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._element = Element("body")
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._skipped: _SkippedElement | None = None

    def add_text(self, raw: str) -> None:
        if self._skipped:
            return
        self._parts.append(text := _unescape_html(raw))
        self._after_break &= text.isspace()
        # A headline often links to its own page, so don't count it as link text.
        if self._in_link and self._element.tag != "h1":
            self._linked += len(" ".join(text.split()))

    def add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if is_closing:
                self._in_link = False
                while self._open[tag] and self._leave() != tag:
                    pass
            else:
                self._enter(tag, attributes)
        elif tag not in VOID_TAGS:
            self._add_inline_tag(tag, is_closing, attributes)
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._element, text, min(self._linked / len(text), 1.0))
            )
        self._parts, self._linked = [], 0

    def _add_inline_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            is_anchor = self._element.tag in HEADING_TAGS and _FRAGMENT_LINK.search(
                attributes
            )
            self._in_link = (
                not is_closing and not is_anchor and "href" in attributes.lower()
            )
        # Never skip <html> or <body>: scripts often hide the whole page until it has loaded.
        if attributes.endswith("/") or tag in ("html", "body"):
            return
        if not self._skipped:
            if not is_closing and (
                _HIDDEN.search(attributes) or _ADVERT.search(attributes)
            ):
                self._skipped = _SkippedElement(tag, self._element)
        elif tag == self._skipped.tag:
            self._skipped.unclosed += -1 if is_closing else 1
            if not self._skipped.unclosed:
                self._skipped = None

    def _enter(self, tag: str, attributes: str) -> None:
        tags_to_close = _IMPLICITLY_CLOSED_TAGS.get(tag, ())
        while (open_tag := self._element.tag) == "p" or open_tag in tags_to_close:
            self._leave()
        if self._element.depth == _MAX_DEPTH:
            self._leave()
        names_by_attr = {
            key.lower(): _NAME.findall(value)
            for key, value in _NAME_ATTRIBUTES.findall(attributes)
        }
        anchor = (
            " ".join(names_by_attr.pop("id", ()))
            if tag == "section" or tag in HEADING_TAGS
            else ""
        )
        names = [name for attr_names in names_by_attr.values() for name in attr_names]
        if _HIDDEN.search(attributes):
            names.append("hidden")
        classes = tuple(names_by_attr.get("class", names_by_attr.get("id", ())))
        parent = self._element
        self._element = Element(
            tag, classes, tuple(names), parent, parent.depth + 1, anchor
        )
        self._open[tag] += 1

    def _leave(self) -> str:
        closed_element, self._element = self._element, self._element.parent
        self._open[closed_element.tag] -= 1
        if self._skipped and self._skipped.within is closed_element:
            self._skipped = None
        return closed_element.tag
