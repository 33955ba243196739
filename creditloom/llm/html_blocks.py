"""Parse a web page into leaf blocks: runs of visible text between block-level tags, with their ancestor context."""

from __future__ import annotations

import re
from collections import Counter
from enum import StrEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Elements by their role in HTML.
IGNORED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
# Open elements that each start tag implicitly closes when end tags are omitted. Any block-level tag closes a paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}, "body": {"head"}}
# Tag names and class, id and role tokens that identify main content and boilerplate.
MAIN_CONTENT_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs button comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer form header legal masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Maximum number of ancestor names in a block's context. Further names are dropped.
MAX_CONTEXT_NAMES = 64


class Zone(StrEnum):
    """The page region of a block, inferred from the landmarks among its ancestors."""

    UNMARKED = "unmarked"
    MAIN = "main"
    SIDE = "side"


class AncestorContext(NamedTuple):
    """The context that text inherits from its enclosing elements."""

    block_tag: str = "body"
    context: frozenset[str] = frozenset()
    zone: Zone = Zone.UNMARKED
    in_link: bool = False
    is_unseen: bool = False


class Block(NamedTuple):
    """A leaf block: its text, with character references decoded and whitespace collapsed, and its link density."""

    text: str
    link_share: float
    ancestry: AncestorContext


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return a page's leaf blocks in order. Missing and unmatched end tags are tolerated, as in a browser."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=1 << 12)
def _inside(
    outer: AncestorContext, tag: str, labels: str, is_hidden: bool
) -> AncestorContext:
    """Derive the context for an element's children from its tag and its class, id and role attributes."""
    is_invisible = outer.is_unseen or is_hidden or tag in IGNORED_TAGS
    in_link = outer.in_link or tag == "a"
    if tag in INLINE_TAGS or tag in ("html", "body"):
        return outer._replace(in_link=in_link, is_unseen=is_invisible)
    # Ignore classes such as "has-sidebar", which describe a wrapper's layout rather than its role.
    tokens = re.findall("[a-z]+", re.sub(r"\b(has|with|no)[-_]\S+", "", labels.lower()))
    landmarks = {tag, *tokens} - ({"header"} if "<article>" in outer.context else set())
    zone = outer.zone
    if landmarks & BOILERPLATE_NAMES and tag != "main":
        zone = Zone.SIDE
    elif tag == "main" or (landmarks & MAIN_CONTENT_NAMES and zone != Zone.SIDE):
        zone = Zone.MAIN
    new_names = [f"<{tag}>", *tokens][: max(MAX_CONTEXT_NAMES - len(outer.context), 0)]
    return AncestorContext(
        tag, outer.context.union(new_names), zone, in_link, is_invisible
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open: list[tuple[str, AncestorContext]] = [("", AncestorContext())]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked = 0

    @property
    def _ancestry(self) -> AncestorContext:
        return self._open[-1][1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        labels, is_hidden = "", False
        for name, value in attrs:
            if name in ("class", "id", "role"):
                labels += f" {value or ''}"
            is_hidden |= name == "hidden" or (
                name == "style" and "display:none" in (value or "").replace(" ", "")
            )
        if tag == "br":
            self.handle_data(" ")
        elif self._breaks_text(tag):
            self.end_block()
            while (
                self._ancestry.block_tag == "p"
                or self._ancestry.block_tag in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close(self._ancestry.block_tag)
        if tag not in VOID_TAGS:
            self._open.append((tag, _inside(self._ancestry, tag, labels, is_hidden)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            if self._breaks_text(tag):
                self.end_block()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._ancestry.is_unseen:
            self._texts.append(data)
            self._linked += len(data.strip()) if self._ancestry.in_link else 0

    def end_block(self) -> None:
        """Flush the buffered text into a new block, unless it is blank."""
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1.0), self._ancestry)
            )
        self._texts, self._linked = [], 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as HTML specifies. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def _breaks_text(self, tag: str) -> bool:
        return not (
            tag in INLINE_TAGS or tag in IGNORED_TAGS or self._ancestry.is_unseen
        )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
