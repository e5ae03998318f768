"""Web pages as sequences of text blocks with the tags around them."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose tags end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html iframe label legend li main menu nav ol optgroup option p pre section select summary "
    "table tbody td textarea tfoot th thead title tr ul video".split()
)
#: Elements that an opening tag of the same kind ends.
ENDED_BY_NEXT = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that end an open paragraph.
ENDS_P = BLOCK - {"button", "label", "option", "select"}

#: Elements whose content is no text of the page. Without an end tag, only the first two reach to the end of the page.
HIDDEN = ("script", "style", "noscript", "template", "svg")
#: Tags that can stand in a head; any other, or text, ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())

_NAME = re.compile(r"/?([a-z][a-z0-9:-]*)", re.IGNORECASE)
_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in (*HIDDEN, "title")}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # the different tags around it and words of their class, id and role
    linked: int  # characters that are links


class _Finder:
    """Finds the next place of a text, each stretch of the page being searched once."""

    def __init__(self, html: str):
        self.html, self.known = html, {}

    def __call__(self, text: str, start: int) -> int:
        """The next place from ``start`` on, or the page's end. ``start`` never falls far behind for one ``text``."""
        place = self.known.get(text, -1)
        if place < start:
            place = self.html.find(text, start)
            self.known[text] = place = len(self.html) if place < 0 else place
        return place

    def tag_end(self, start: int) -> int:
        """The place of the ``>`` that ends a tag whose attributes start at ``start``.

        A quoted value may contain ``>``. A quote that isn't closed before the next
        attribute or the tag's end is taken for a slip, and the tag ends at the first ``>``.
        """
        if self.html.startswith(">", start):
            return start
        end = self(">", start)
        while True:
            double, single = self('"', start), self("'", start)
            opened, quote = (double, '"') if double < single else (single, "'")
            if opened >= end:
                return end
            closed = self.html.find(quote, opened + 1, end)
            if closed < 0:
                closed = self(quote, opened + 1)
                after = self.html[closed + 1 : closed + 2]
                if not after or not (after.isspace() or after in "/>"):
                    return end
                end = self(">", closed + 1)
            start = closed + 1


class _Open:
    """The open elements, and the different names they have."""

    def __init__(self) -> None:
        self.elements: list[tuple[str, tuple[str, ...]]] = []
        self.tags: Counter[str] = Counter()
        self.names: dict[str, int] = {}
        self.path: tuple[str, ...] | None = ()

    def push(self, tag: str, names: tuple[str, ...]) -> None:
        self.elements.append((tag, names))
        self.tags[tag] += 1
        for name in names:
            if name not in self.names:
                self.path = None
            self.names[name] = self.names.get(name, 0) + 1

    def pop(self) -> str:
        tag, names = self.elements.pop()
        self.tags[tag] -= 1
        for name in names:
            self.names[name] -= 1
            if not self.names[name]:
                del self.names[name]
                self.path = None
        return tag

    def close(self, tag: str) -> None:
        while self.tags[tag] and self.pop() != tag:
            pass

    def around(self) -> tuple[str, ...]:
        if self.path is None:
            self.path = tuple(self.names)
        return self.path


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in order: references decoded, white space in a block made one space, markup left out."""
    blocks: list[Block] = []
    opened, find = _Open(), _Finder(html)
    parts: list[str] = []
    link, linked, at = False, 0, 0
    in_head, endless = False, set()  # names of elements that no end tag follows any more

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append(Block(text, opened.around(), min(linked, len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked, in_head
        parts.append(text)
        linked += link * len(text)
        in_head = in_head and text.isspace()

    def after(name: str, start: int) -> int:
        """The place after the end tag of an element whose content starts at ``start``."""
        end = None if name in endless else _END[name].search(html, start)
        if end:
            return end.end()
        endless.add(name)
        return len(html) if name in ("script", "style") else start

    while at < len(html):
        start = find("<", at)
        if start > at:
            add(html[at:start])
        if html.startswith("<!--", start):
            at = find("-->", start + 4) + 3
            continue
        named = _NAME.match(html, start + 1)
        if not named and html[start + 1 : start + 2] not in ("!", "?"):
            if start < len(html):
                add("<")
            at = start + 1
            continue
        end = find.tag_end(named.end()) if named else find(">", start)
        if end == len(html):  # not a tag: nothing ends it
            add(html[start:])
            break
        at = end + 1
        if not named:
            continue
        name, closes = named[1].lower(), html[start + 1] == "/"
        if name in HIDDEN and not closes:
            in_head = in_head and name in IN_HEAD
            if name != "svg" or html[end - 1] != "/":
                at = after(name, at)
            continue
        if name == "head":
            in_head = not closes
            continue
        in_head = in_head and name in IN_HEAD
        if in_head and name == "title" and not closes:
            at = after(name, at)
            continue
        if name == "a":
            link = not closes
        if name not in BLOCK:
            parts.append(" " * (name == "br"))
            continue
        end_block()
        if closes:
            opened.close(name)
        elif name not in VOID:
            link = False
            innermost = opened.elements[-1][0] if opened.elements else ""
            if innermost == "p" and name in ENDS_P or innermost in ENDED_BY_NEXT.get(name, ()):
                opened.pop()
            given = " ".join(map("".join, _NAMES.findall(html, named.end(), end))) if end > named.end() else ""
            opened.push(name, (f"<{name}>", *_PART.findall(given.lower())))
    end_block()
    return blocks
