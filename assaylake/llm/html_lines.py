"""Parse HTML into one text line per block, classified by its markup as article, boilerplate or unmarked."""

from __future__ import annotations

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr "
    "ul".split()
)
_PROSE_TAGS = set(
    "article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_SIBLING_CLOSED_TAGS = set("dd dt li td th tr".split())

# Keywords in role, class and id attributes that indicate boilerplate.
_BOILERPLATE_NAMES = (
    "ad|ads|advert|adverts|advertisement|alert|banner|breadcrumb|breadcrumbs|comment|comments|complementary|consent|"
    "contentinfo|cookie|cookies|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|"
    "sidebar|sponsor|sponsored"
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    rf"(?!(?:has|with|no|tag|category)[-_])(?:.*[-_])?(?:{_BOILERPLATE_NAMES})(?:[-_\d]|$)"
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


class Zone(IntEnum):
    UNMARKED = 0
    ARTICLE = 1
    FURNITURE = 2


class Line(NamedTuple):
    text: str
    zone: Zone


class _Element(NamedTuple):
    tag: str
    is_block: bool
    zone: Zone


def extract_page_lines(page: str) -> list[Line]:
    """Extract visible blocks in document order, decoding entities and collapsing whitespace. Accepts malformed HTML."""
    parser, position = _LineParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("", True, Zone.UNMARKED)]
        self._open_tags: Counter[str] = Counter()
        self._blocks = [self._open[0]]
        self._pieces: list[str] = []

    def add_text(self, text: str) -> None:
        """Append text to the current line, skipping inline boilerplate such as buttons."""
        if (
            self._open[-1].zone != Zone.FURNITURE
            or self._blocks[-1].zone == Zone.FURNITURE
        ):
            self._pieces.append(html.unescape(text))

    def end_line(self) -> None:
        """Flush the current line. Within an article, only text in prose elements is classified as article content."""
        if text := " ".join("".join(self._pieces).split()):
            tag, _, zone = self._blocks[-1]
            self.lines.append(
                Line(
                    text,
                    (
                        Zone.UNMARKED
                        if zone == Zone.ARTICLE and tag not in _PROSE_TAGS
                        else zone
                    ),
                )
            )
        self._pieces.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block_tag = self._blocks[-1].tag
            if (block_tag == "p" and tag != "br") or (
                block_tag == tag and tag in _SIBLING_CLOSED_TAGS
            ):
                self.close(block_tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag not in _BLOCK_TAGS):
            return
        element = _Element(
            tag,
            tag in _BLOCK_TAGS,
            _classify_zone(tag, attributes, self._open[-1].zone),
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if element.is_block:
            self._blocks.append(element)

    def close(self, tag: str) -> None:
        """Close the element and any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, is_block, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if is_block:
                self.end_line()
                self._blocks.pop()


def _classify_zone(tag: str, attributes: str, parent_zone: Zone) -> Zone:
    if tag in ("html", "body", "main"):
        return parent_zone if parent_zone == Zone.ARTICLE else Zone.UNMARKED
    if (
        parent_zone == Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and parent_zone != Zone.ARTICLE)
    ):
        return Zone.FURNITURE
    attr_values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    attr_tokens = (
        " ".join(attr_values.get(name, "") for name in ("class", "id", "role")).split()
        if attr_values
        else ()
    )
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    if is_hidden or any(map(_BOILERPLATE_NAME_PATTERN.match, attr_tokens)):
        return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if tag == "article" or attr_values.get("itemprop") == "articlebody"
        else parent_zone
    )
