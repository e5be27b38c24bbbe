"""HTML pages cut into leaf blocks: the text between two block-level tags, with its ancestors.

The time grows in proportion to the page, however deep its elements lie.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass

from pitchside.functions.html import PageParser

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript title svg".split())
# An opening tag of the first column ends an open element of the second.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",), "body": ("head",)}
# Tags that shape text inside a section of the page rather than make one.
TEXT_TAGS = frozenset("p li ul ol dl dt dd h1 h2 h3 h4 h5 h6 table tbody tr td th blockquote pre figure figcaption".split())
_NAME = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Element:
    """``around`` has the tags and names of the element and all its ancestors, ``section`` those
    of the innermost section once more, ``main`` the label given to its text."""

    tag: str
    around: frozenset[str]
    section: frozenset[str]
    main: bool | None


PAGE = Element("", frozenset(), frozenset(["section "]), None)


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    link_share: float


class BlockParser(PageParser):
    """Collects ``blocks``; closes what a page leaves open. ``data-main`` labels an element's text.

    Elements keep only those features that ``known`` contains, or all without it.
    """

    def __init__(self, known: Container[str] | None = None) -> None:
        super().__init__()
        self.known = known
        self.blocks: list[Block] = []
        self.stack: list[Element] = []
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            element = self.stack[-1] if self.stack else PAGE
            self.blocks.append(Block(text, element, min(self.linked / len(text), 1.0)))
        self.parts, self.linked = [], 0

    def push(self, tag: str, names: list[str], main: bool | None) -> None:
        above = self.stack[-1] if self.stack else PAGE
        own = self.features([f"tag {tag}", *(f"name {n}" for n in names)])
        section = above.section
        if tag not in TEXT_TAGS and (names or tag != "div"):
            section = self.features([f"section {n}" for n in (tag, *names)])
        around = above.around if own <= above.around else above.around | own
        self.stack.append(Element(tag, around, section, above.main if main is None else main))
        self.open[tag] += 1

    def features(self, names: list[str]) -> frozenset[str]:
        return frozenset(names if self.known is None else [n for n in names if n in self.known])

    def pop(self, count: int = 1) -> None:
        for element in self.stack[-count:]:
            self.open[element.tag] -= 1
            self.hidden -= element.tag in HIDDEN
        del self.stack[-count:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag in INLINE:
            self.links += tag == "a"
            return
        self.flush()
        if tag in VOID:
            return
        if self.stack and self.stack[-1].tag == "p":
            self.pop()
        if tag in ENDS and self.stack and self.stack[-1].tag in ENDS[tag]:
            self.pop()
        given = dict(attrs)
        names = _NAME.findall(f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower())
        label = {"1": True, "0": False}.get(given.get("data-main") or "")
        self.push(tag, names, label)
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(self.links - (tag == "a"), 0)
            return
        self.flush()
        if self.open[tag]:
            self.pop(next(n for n, e in enumerate(reversed(self.stack), 1) if e.tag == tag))
            self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0


def leaf_blocks(html: str | None, known: Container[str] | None = None) -> list[Block]:
    """The non-empty text blocks of a page in order, without scripts, styles and the title."""
    parser = BlockParser(known)
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks
