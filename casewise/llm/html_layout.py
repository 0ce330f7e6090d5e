"""Text of HTML pages as a browser would lay it out.

A page is read into a tree as browsers read it: elements that may be left open
are closed by what follows them, and stray end tags are ignored. The tree is
then rendered: what is hidden is left out, blocks go on lines of their own,
paragraphs and headings are set apart by an empty line, list items get bullets
or numbers and are indented, and the cells of a table's column are aligned.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm import words as W

#: A quote opens a value only right after an equals sign. Nothing is tried twice, so that broken markup takes no longer.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>"
    r"|([^<]++|<(?![a-zA-Z!?]|/[a-zA-Z]))", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_HIDDEN_STYLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

#: Elements nested deeper stay empty, and what they hold follows them unless they are hidden.
MAX_DEPTH = 180

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to the end tag.
_RAW = frozenset("script style textarea title xmp iframe noembed noframes noscript".split())
_HIDDEN = frozenset("head script style template noscript iframe noembed noframes title object datalist audio video canvas annotation annotation-xml".split())
#: Not drawn where they stand in an image.
_HIDDEN_IN_SVG = frozenset("defs desc metadata symbol".split())
_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot"
    " th thead tr ul caption option optgroup text foreignobject".split())
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote figure pre ul ol dl table".split())
#: Start tag: open elements that it closes, and elements beyond which none is closed.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"optgroup"}, {"select", "datalist"}),
} | {x: ({"tr", "thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}) for x in ("thead", "tbody", "tfoot")}
#: Start tags that end an open paragraph.
_ENDS_PARAGRAPH = _BLOCK - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body", "html", "legend", "summary", "option", "optgroup", "text", "foreignobject"}
#: What may stand in a head; anything else ends it.
_IN_HEAD = frozenset("head base basefont bgsound link meta title noscript noframes style script template".split())
_TABLE_PARTS = frozenset("table tr tbody thead tfoot".split())
#: An end tag inside these does not reach elements outside.
_SCOPES = frozenset("table td th caption".split())


class Element:
    """A node of the tree; ``children`` are elements and texts in order."""

    __slots__ = ("attributes", "children", "name")

    def __init__(self, name: str, attributes: str = ""):
        self.name = name
        self.attributes = attributes
        self.children: list[Element | str] = []

    def attribute(self, name: str) -> str | None:
        """Its value, empty if it has none; None if it is not there."""
        for m in _ATTRIBUTE.finditer(self.attributes):
            if m[1].lower() == name:
                return html.unescape(m[2] or m[3] or m[4] or "")
        return None

    @property
    def hidden(self) -> bool:
        if self.name in _HIDDEN:
            return True
        if not self.attributes or self.attributes.isspace():
            return False
        if "hidden" in self.attributes.lower() and self.attribute("hidden") is not None:
            return True
        return "style" in self.attributes.lower() and bool(_HIDDEN_STYLE.search(self.attribute("style") or ""))


def _close(stack: list[Element], names: set[str] | frozenset[str], limits: set[str] | frozenset[str]) -> bool:
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].name in names:
            del stack[i:]
            return True
        if stack[i].name in limits:
            return False
    return False


def parse(page: str) -> Element:
    """The tree of a page. Nothing is an error; a tag that never ends is the end of the page."""
    root = Element("")
    stack = [root]
    deeper: list[str] = []  # elements open beyond the deepest level, the first hidden one of them, and their numbers by name
    hidden: int | None = None
    named: Counter[str] = Counter()
    at = 0
    while m := _TOKEN.match(page, at):
        at = m.end()
        if stack[-1].name == "head" and (not m[4].isspace() if m[4] else m[2] and (
                m[2].lower() == "br" if m[1] else m[2].lower() not in _IN_HEAD)):
            stack.pop()
        if m[4]:
            if hidden is None:
                stack[-1].children.append(html.unescape(m[4]) if "&" in m[4] else m[4])
        elif m[2]:
            name = m[2].lower()
            if m[1]:
                if named[name]:
                    while (last := deeper.pop()) != name:
                        named[last] -= 1
                    named[name] -= 1
                    hidden = None if hidden is None or hidden >= len(deeper) else hidden
                    continue
                limits = {"table"} if name in _TABLE_PARTS else _SCOPES
                if _close(stack, {name}, limits - {name}):
                    deeper, hidden, named = [], None, Counter()
                elif name == "br" and hidden is None:
                    stack[-1].children.append(Element("br"))
                continue
            if name in _CLOSES and not deeper:
                _close(stack, *_CLOSES[name])
            if name in _ENDS_PARAGRAPH and not deeper:
                _close(stack, {"p"}, _SCOPES)
            made = Element(name, m[3])
            if hidden is None:
                stack[-1].children.append(made)
            if (m[3].endswith("/") or name in _HIDDEN_IN_SVG) and (outer := {x.name for x in stack} & {"svg", "math"} or {name} & {"svg", "math"}):
                if m[3].endswith("/"):  # has no end tag in images and formulas
                    continue
                if "svg" in outer:
                    made.attributes = "hidden"
            if name in _RAW:
                end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
                made.children.append(html.unescape(page[at : end.start() if end else len(page)]))
                at = page.find(">", end.end()) + 1 if end else 0
                if not at:
                    break
            elif name in _VOID:
                continue
            elif len(stack) < MAX_DEPTH:
                stack.append(made)
            else:
                if hidden is None and made.hidden:
                    hidden = len(deeper)
                deeper.append(name)
                named[name] += 1
    return root


def _width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class _Page:
    """Lines of text under way. ``gap`` counts the empty lines due before the next text."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.now: list[str] = []
        self.space = False  # white space seen since the last text of this line
        self.gap = 0

    def text(self, value: str) -> None:
        value = _SPACE.sub(" ", value)
        if not value:
            return
        if value == " ":
            self.space = True
            return
        if value[0] == " ":
            self.space, value = True, value[1:]
        if self.space and self.now:
            self.now.append(" ")
        self.space = value.endswith(" ")
        self.now.append(value.rstrip(" "))

    def end_line(self, gap: int = 0) -> None:
        if self.now:
            self.add(["".join(self.now)])
            self.now = []
        self.space = False
        self.gap = max(self.gap, gap)

    def add(self, lines: list[str]) -> None:
        if self.lines:
            self.lines += [""] * self.gap
        self.gap = 0
        self.lines += lines


def _inside(element: Element) -> list[str]:
    page = _Page()
    _render(element, page)
    page.end_line()
    return page.lines


def _has_cells(element: Element) -> bool:
    return any(isinstance(c, Element) and (c.name in ("td", "th", "tr") or c.name != "table" and _has_cells(c)) for c in element.children)


def _sort_out(part: Element, rows: list[list[Element]], outside: list[Element | str], row: list[Element] | None = None) -> None:
    """The cells of each row of a table, also those below other elements such as forms, and what stands outside cells."""
    for child in part.children:
        if isinstance(child, str):
            outside.append(child)
        elif child.hidden:
            continue
        elif child.name in ("td", "th"):
            if row is None:
                rows.append(row := [])
            row.append(child)
        elif child.name == "tr":
            rows.append([])
            outside.append(Element("div"))  # what stands in different rows goes on different lines
            _sort_out(child, rows, outside, rows[-1])
            outside.append(Element("div"))
            row = None
        elif child.name != "table" and _has_cells(child):
            _sort_out(child, rows, outside, row)
        else:
            outside.append(child)


def _table(element: Element, page: _Page) -> None:
    """Rows of cells side by side, each column as wide as its widest cell.
    A table of a single column, and whatever stands outside cells, is laid out as blocks."""
    rows: list[list[Element]] = []
    outside: list[Element | str] = []
    _sort_out(element, rows, outside)
    if max(map(len, rows), default=0) < 2:
        _children(element, page)
        return
    for child in outside:
        _node(child, page)
    page.end_line()
    cells = [[_inside(c) for c in row] for row in rows]
    widths = [max((_width(line) for row in cells if len(row) > i + 1 for line in row[i]), default=0) for i in range(max(map(len, cells)))]
    lines = []
    for row in cells:
        for n in range(max(map(len, row), default=0)):
            parts = [cell[n] if n < len(cell) else "" for cell in row]
            lines.append("  ".join(p + " " * (widths[i] - _width(p)) for i, p in enumerate(parts)).rstrip())
    if lines:
        page.add(lines)


def _children(element: Element, page: _Page) -> None:
    number = 0
    for child in element.children:
        if isinstance(child, Element) and child.name == "li" and not child.hidden:
            number += 1
            mark = f"{number}. " if element.name == "ol" else "- "
            page.end_line()
            if lines := _inside(child):
                page.add([mark + lines[0], *(" " * len(mark) + x if x else x for x in lines[1:])])
        else:
            _node(child, page)


def _node(child: Element | str, page: _Page) -> None:
    if isinstance(child, str):
        page.text(child)
    elif not child.hidden:
        _render(child, page)


def _preformatted(element: Element) -> str:
    return "".join(
        c if isinstance(c, str) else "" if c.hidden else "\n" if c.name == "br" else _preformatted(c) for c in element.children)


def _render(element: Element, page: _Page) -> None:
    name = element.name
    if name == "br":
        if page.now:
            page.end_line()
        elif page.lines:
            page.gap = max(page.gap, 1)
        return
    if name == "img":
        if alt := element.attribute("alt"):
            page.text(alt)
        return
    block, gap = name in _BLOCK, int(name in _SPACED)
    if block:
        page.end_line(gap)
    if name == "optgroup" and (label := element.attribute("label")):
        page.text(label)
        page.end_line()
    if name == "pre":
        lines = [x.rstrip() for x in _preformatted(element).strip("\n").split("\n")]
        if any(lines):
            page.add(lines)
    elif name == "table":
        _table(element, page)
    else:
        _children(element, page)
    if block:
        page.end_line(gap)


def render(page: str | None) -> str:
    """The visible text of a page; empty for a missing or empty page."""
    return "\n".join(_inside(parse(page))) if page else ""


def extract_text(pages: DataFrame, markup: str = "html") -> DataFrame:
    """``pages`` with the page's visible text as ``text`` in place of the markup.

    Repeated rows each get their text; a column named ``text`` is replaced. A missing
    or empty page has an empty text, and a long one takes time in proportion."""
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (markup, "text")]
    rows = pages.select(*kept, F.col(f"`{markup}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            texts = [render(x) for x in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=part.schema.names)

    return rows.mapInArrow(run, rows.schema)
