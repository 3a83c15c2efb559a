"""Parse an HTML page into visible text blocks, each with its preceding tags and page zone."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their effect on text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())

# Elements, ARIA roles and class/id keywords that identify boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = (
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu nav navbar navigation newsletter notice promo related share sidebar sponsor sponsored subscribe"
).split()

_KEYWORD_PATTERN = "|".join(BOILERPLATE_KEYWORDS)
# Match class names and ids that start or end with a keyword, excluding page modifiers such as "has-sidebar".
_BOILERPLATE_NAME_RE = re.compile(
    r"(?<!\S)(?!(?:has|is|no|with|tag|category)[-_])"
    rf"(?:(?:{_KEYWORD_PATTERN})[-_]\S*|(?:\S+[-_])?(?:{_KEYWORD_PATTERN})|(?:site[-_])?header)(?!\S)"
)
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none")


class Zone(IntEnum):
    """Page region inferred from the markup, ordered from least to most likely to be main content."""

    UNSEEN = 0
    CHROME = 1
    BODY = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    tags: str
    text: str
    zone: int


def parse_page_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Some versions of HTMLParser reject marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open: list[tuple[str, Zone]] = [("", Zone.BODY)]
        self._open_counts: Counter[str] = Counter()
        self._tags: list[str] = []
        self._text: list[str] = []
        self._text_zone = Zone.UNSEEN
        self._only_links = True

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close("p")
            if tag in CLOSED_BY_SIBLING and self._open[-1][0] == tag:
                self._close(tag)
        elif tag == "br":
            self._text.append(" ")
        self._tags.append(f"<{tag}>")
        if tag not in VOID_TAGS:
            self._open.append((tag, _classify_zone(tag, attrs, self._open[-1][1])))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag):
        self._tags.append(f"</{tag}>")
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data):
        zone = self._open[-1][1]
        if zone != Zone.UNSEEN:
            self._text.append(data)
            self._text_zone = max(self._text_zone, zone)
            if self._only_links and not self._open_counts["a"]:
                self._only_links = not any(map(str.isalnum, data))

    def end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            is_menu = (
                self._only_links
                and self._text_zone == Zone.BODY
                and "<a>" in self._tags
            )
            self.blocks.append(
                Block(
                    " ".join(self._tags),
                    text,
                    Zone.CHROME if is_menu else self._text_zone,
                )
            )
            self._tags = []
        self._text, self._text_zone, self._only_links = [], Zone.UNSEEN, True

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1


def _classify_zone(
    tag: str, attrs: list[tuple[str, str | None]], parent_zone: Zone
) -> Zone:
    if parent_zone == Zone.UNSEEN or tag in NON_CONTENT_TAGS:
        return Zone.UNSEEN
    is_boilerplate = tag in BOILERPLATE_TAGS and not (
        tag == "header" and parent_zone == Zone.ARTICLE
    )
    role = tag
    for name, value in attrs:
        if name == "hidden" or name == "style" and _DISPLAY_NONE_RE.search(value or ""):
            return Zone.UNSEEN
        if name == "role":
            role = value
            is_boilerplate = is_boilerplate or value in BOILERPLATE_ROLES
        elif name in ("class", "id") and tag not in ("html", "body"):
            is_boilerplate = is_boilerplate or bool(
                _BOILERPLATE_NAME_RE.search((value or "").lower())
            )
    if "main" in (tag, role):
        return max(parent_zone, Zone.MAIN)
    if is_boilerplate:
        return Zone.CHROME if tag in BLOCK_TAGS else Zone.UNSEEN
    return (
        Zone.ARTICLE
        if "article" in (tag, role) and parent_zone != Zone.CHROME
        else parent_zone
    )
