"""Cut an HTML page into its blocks of text, each with the path of elements around it."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements whose text is never shown as part of the page.  A head is not among them: all that may stand in it is, and any
#: other text or element ends it, with or without an end tag.
SILENT_TAGS = frozenset(
    "script style template title noscript noframes iframe object svg annotation annotation-xml textarea datalist audio video canvas".split()
)
#: Silent elements that may hold others of their kind; the rest hold only text.
NESTING = frozenset("object svg template audio video canvas foreignobject".split())
#: Places to which the names of open elements are hashed.
PATH_SIZE = 160
#: A new element of these kinds ends one of the same kind that was left open.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
NAMING = ("class", "id", "role")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=1 << 16)
def bucket(word: str, size: int) -> int:
    return crc32(word.encode("utf-8", "replace")) % size


@dataclass
class Block:
    path: bytes  # a 1 for each place that a name on the path of open elements is hashed to
    last: str  # the last name on that path
    text: str
    link_chars: int


class _Path:
    """The open elements with their names; any end tag finds its element at once."""

    def __init__(self) -> None:
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.counts, self.flags = [0] * PATH_SIZE, bytearray(PATH_SIZE)

    def push(self, tag: str, names: tuple[str, ...]) -> None:
        self.places[tag].append(len(self.open))
        self.open.append((tag, names))
        for name in names:
            place = bucket(name, PATH_SIZE)
            self.counts[place] += 1
            self.flags[place] = 1

    def pop(self) -> None:
        tag, names = self.open.pop()
        self.places[tag].pop()
        for name in names:
            place = bucket(name, PATH_SIZE)
            self.counts[place] -= 1
            self.flags[place] = self.counts[place] > 0

    def close(self, tag: str) -> None:
        """Close the innermost element of a kind and all that it holds, if one is open."""
        if places := self.places.get(tag):
            at = places[-1]
            while len(self.open) > at:
                self.pop()

    def last(self) -> str:
        return self.open[-1][1][-1] if self.open else ""


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.path = _Path()
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.link_chars, self.in_link = 0, False
        self.silent: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(bytes(self.path.flags), self.path.last(), text, self.link_chars))
        self.parts, self.link_chars, self.in_link = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # a drawing ends where an element begins that can't stand in one
        if tag == "body" or self.silent[-1:] == ["svg"] and tag in BLOCK_TAGS:
            self.silent = []
        if self.silent:
            if tag in NESTING:
                self.silent.append(tag)
        elif tag in SILENT_TAGS:
            self.silent = [tag]
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in BLOCK_TAGS:
            self.end_block()
            if self.path.open and self.path.open[-1][0] in SELF_CLOSING.get(tag, {"p"}):
                self.path.pop()
            if tag != "hr":
                names = [word.lower() for key, value in attrs if key in NAMING and value for word in NAME_WORD.findall(value)]
                self.path.push(tag, (f"<{tag}>", *names))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT_TAGS and tag not in NESTING:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == "head":
                self.silent = []
            elif tag in self.silent:
                while self.silent.pop() != tag:
                    pass
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            self.path.close(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.link_chars += len(data) if self.in_link else 0


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order; text outside any element is a block too."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks
