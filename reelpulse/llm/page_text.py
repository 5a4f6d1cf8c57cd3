"""The visible text of web pages, laid out as it is read.

A tree builder closes elements whose end tags HTML lets authors leave out, and
drops what a browser doesn't show. Blocks are set apart by line breaks, list
items get their mark and indent, and table cells stand in aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title object iframe datalist audio video canvas".split())
#: Elements in drawings and formulas that hold definitions and descriptions.
HIDDEN_FOREIGN = frozenset("defs symbol clippath mask marker pattern desc metadata annotation annotation-xml".split())
#: Drawings and formulas, and the elements in them that hold HTML again.
FOREIGN = frozenset(["svg", "math"])
HTML_AGAIN = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
#: Start tags that end an open drawing or formula.
ENDS_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span "
    "strong strike sub sup table tt u ul var".split()
)
#: Elements that may stand in a head; any other start tag ends it, as text does.
IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
#: Elements with a blank line around them, and those that only start a new line.
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
LINES = APART | frozenset(
    "html body div section article aside nav header footer main address form fieldset figcaption li dt dd tr caption hr details summary center option optgroup".split()
)
#: Which open elements a start tag ends, and the elements that such a search doesn't leave.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"tbody", "thead", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tr", "td", "th", "caption"}, {"table"}),
    "body": ({"head"}, set()),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
}
#: Parts of tables, whose end tags end an open cell; other end tags don't reach beyond their cell.
TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
CELLS = frozenset("td th caption table".split())
CLOSES_P = LINES - {"html", "body", "tr", "caption", "li", "dt", "dd", "option", "optgroup"}
NOT_SHOWN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
WIDEST_COLUMN = 40


class Lines:
    """Text of one flow: the page, or a table cell."""

    def __init__(self):
        self.parts: list[str] = []
        self.line: list[str] = []
        self.gap, self.space, self.indent = 0, False, 0

    def text(self, data: str, kept: bool) -> None:
        if kept:
            for i, piece in enumerate(data.split("\n")):
                if i:
                    self.end(1, always=True)
                if piece:
                    self._add(piece)
            return
        words = data.split()
        if words:
            if self.line and (self.space or data[0].isspace()):
                self.line.append(" ")
            self._add(" ".join(words))
        self.space = data[-1:].isspace() or (self.space and not words)

    def _add(self, text: str) -> None:
        if not self.line:
            self.parts.append("\n" * self.gap if self.parts else "")
            self.line.append("  " * self.indent)
            self.gap = 0
        self.line.append(text)

    def end(self, gap: int, always: bool = False) -> None:
        """End the line, leaving ``gap`` line breaks before the next text."""
        if self.line:
            self.parts.append("".join(self.line).rstrip())
            self.line, self.gap = [], 0
            self.gap = gap
        else:
            self.gap = self.gap + gap if always else max(self.gap, gap)
        self.space = False

    def done(self) -> str:
        self.end(0)
        return "".join(self.parts)


class Renderer(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        #: Where in ``open`` the elements of each tag stand, so that no search goes through all of it.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.flows, self.tables, self.lists = [Lines()], [], []
        self.hidden_from: int | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1:] == ["head"] and tag not in IN_HEAD:
            self._close()
        while tag in ENDS_FOREIGN and self._foreign():
            self._close()
        foreign = self._foreign()
        inner, outer = ENDS.get(tag, ((), ()))
        self._end_implied(inner, outer)
        if tag in CLOSES_P:
            self._end_implied({"p"}, {"td", "th", "li", "div", "table", "button"})
        flow = self.flows[-1]
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(tag)
            if self.hidden_from is None:
                found = dict(attrs)
                if tag in HIDDEN or (foreign and tag in HIDDEN_FOREIGN) or "hidden" in found or found.get("aria-hidden") == "true" or NOT_SHOWN.search(found.get("style") or ""):
                    self.hidden_from = len(self.open)
        if self.hidden_from is not None:
            return
        if tag == "br":
            flow.end(1, always=not flow.line)
        elif tag in LINES:
            flow.end(2 if tag in APART and not self.lists else 1)
        if tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
            flow.indent = max(0, len(self.lists) - 1)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None:
                self.lists[-1] = number + 1
            flow.text("-" if number is None else f"{number + 1}.", False)
            flow.space = True
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(Lines())
        elif tag == "img":
            flow.text(dict(attrs).get("alt") or "", False)
        elif tag == "optgroup":
            flow.text(dict(attrs).get("label") or "", False)
            flow.end(1)
        elif tag == "text" and foreign:
            flow.space = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """A slash makes an empty element in drawings and formulas only; HTML ignores it."""
        if tag in ENDS_FOREIGN or not (tag in FOREIGN or self._foreign()):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        place = self._place([tag])
        if place >= self._place(["table"] if tag in TABLE_PARTS else CELLS) and place >= 0:
            self._close_to(place)

    def handle_data(self, data: str) -> None:
        if self.open[-1:] == ["head"] and data.strip(" \t\n\f\r"):
            self._close()
        # A drawing shows only what stands in its text elements.
        if self.hidden_from is None and (not self.places["svg"] or self._last(("svg", "text", "foreignobject")) != "svg"):
            self.flows[-1].text(data, bool(self.places["pre"] or self.places["textarea"]))

    def _place(self, tags) -> int:
        """Where the innermost open element among some stands; -1 if none is open."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def _last(self, tags) -> str | None:
        """The innermost open element among some."""
        place = self._place(tags)
        return self.open[place] if place >= 0 else None

    def _foreign(self) -> bool:
        """Whether the next tag belongs to a drawing or formula."""
        return bool(self.places["svg"] or self.places["math"]) and self._last(FOREIGN | HTML_AGAIN) in FOREIGN

    def _end_implied(self, inner, outer) -> None:
        while (place := self._place(inner)) > self._place(outer):
            self._close_to(place)

    def _close_to(self, place: int) -> None:
        """Close the element at a place and all in it."""
        while len(self.open) > place:
            self._close()

    def _close(self) -> None:
        tag = self.open.pop()
        self.places[tag].pop()
        if self.hidden_from is not None:
            if len(self.open) < self.hidden_from:
                self.hidden_from = None
            return
        if tag in ("td", "th") and len(self.flows) > 1:
            cell = self.flows.pop().done()
            self.tables[-1][-1].append(cell)
        elif tag == "table" and self.tables:
            self._table(self.tables.pop())
        if tag in ("ul", "ol") and self.lists:
            self.lists.pop()
            self.flows[-1].indent = max(0, len(self.lists) - 1)
        if tag in LINES:
            self.flows[-1].end(2 if tag in APART and not self.lists else 1)
        elif tag == "text" and self.places["svg"]:
            self.flows[-1].space = True

    def _table(self, rows: list[list[str]]) -> None:
        """Rows line by line, all cells of a column starting at the same place.

        A column is as wide as its widest cell, within a limit that keeps padding
        small. After a cell beyond the limit, its row goes on in a new line.
        """
        flow, widths = self.flows[-1], {}
        for row in rows:
            for i, cell in enumerate(row):
                for line in cell.split("\n"):
                    widths[i] = max(widths.get(i, 0), min(len(line), WIDEST_COLUMN))
        for row in rows:
            cells = [cell.split("\n") for cell in row]
            for k in range(max(map(len, cells), default=0)):
                line, start = "", 0
                for i, c in enumerate(cells):
                    if k < len(c) and c[k]:
                        if line and len(line) > start - 2:
                            flow.text(line, True)
                            flow.end(1)
                            line = ""
                        line = line.ljust(start) + c[k]
                    start += widths[i] + 2
                flow.text(line, True)
                flow.end(1)

    def done(self) -> str:
        self.close()
        while self.open:
            self._close()
        return self.flows[0].done()


def render(html: str) -> str:
    page = Renderer()
    page.feed(html)
    return page.done()


def visible_text(html):
    """Column of the visible text of whole pages; null or empty pages give an empty text."""

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([render(p.as_py() or "") for p in pages], pa.string())

    return F.arrow_udf(texts, "string")(html)
