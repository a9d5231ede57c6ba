"""Visible text of web pages, laid out as a reader sees it.

A tree builder supplies the end tags that authors leave out, hidden elements are dropped, and the rest is written with
paragraphs apart, list items marked and the cells of a table in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.words import slabs

# A name and perhaps its value. Only where a value begins does a quote open a string.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)?+"""
# A comment, a declaration, or a tag with its attributes; each may run to the end of the page.
_TAG = re.compile(rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([A-Za-z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)(?:>|\Z))", re.S)
_HIDDEN_BY = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|visibility\s*:\s*hidden""", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNPARSED = frozenset("script style textarea title xmp iframe noembed noframes".split())
INVISIBLE = frozenset("head script style template title noscript iframe noembed noframes datalist object svg math".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr menu".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header html legend li "
    "main nav option section summary tr caption thead tbody tfoot".split())
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("thead", "tbody", "tfoot"))
#: A start tag ends these open elements, unless one of the second set stands in between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), **{group: (ROW_GROUPS | {"tr"}, {"table"}) for group in ROW_GROUPS}, "body": ({"head"}, {"html"}),
}
_P_SCOPE = CELLS | {"table", "caption", "button", "object"}


class Element:
    __slots__ = ("tag", "visible", "children")

    def __init__(self, tag: str, visible: bool = True) -> None:
        self.tag, self.visible, self.children = tag, visible, []


def build_tree(html: str) -> Element:
    """The page's elements and texts. Unknown end tags are ignored; open elements end with their parent."""
    root = Element("html")
    stack = [root]
    opened = Counter()  # spares a look through a deep stack for what isn't there

    def end(tags: set[str] | frozenset[str], scope: set[str] | frozenset[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                opened.subtract(element.tag for element in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in scope:
                return

    at = 0
    while match := _TAG.search(html, at):
        if match.start() > at:
            stack[-1].children.append(unescape(html[at : match.start()]))
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1] and tag != "br":
            end({tag}, {"table"} if tag not in ("table", "html", "body") else set())
            continue
        if tag in IMPLIED_ENDS:
            end(*IMPLIED_ENDS[tag])
        if tag in BLOCKS and tag not in CELLS:
            end({"p"}, _P_SCOPE)
        element = Element(tag, tag not in INVISIBLE and not (match[3] and _HIDDEN_BY.search(match[3])))
        stack[-1].children.append(element)
        if tag in UNPARSED:
            close = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
            element.children.append(unescape(html[at : close.start() if close else len(html)]))
            at = close.start() if close else len(html)
        if tag not in VOID:
            stack.append(element)
            opened[tag] += 1
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    return root


class Layout:
    """Collects lines; blanks collapse, and the largest spacing asked for between two blocks counts."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank, self.spacing = False, 0

    def text(self, text: str) -> None:
        words = _SPACE.sub(" ", text)
        if words.strip(" "):
            joined = (" " if (self.blank or words[0] == " ") and self.line else "") + words.strip(" ")
            self._open()
            self.line.append(joined)
            self.blank = words[-1] == " "
        elif words:
            self.blank = True

    def literal(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self._close()
            elif line:
                self._open()
            if line:
                self.line.append(line)

    def _open(self) -> None:
        if not self.line:
            if self.spacing > 1 and self.lines:
                self.lines.append("")
            self.spacing = 0

    def _close(self) -> None:
        self.lines.append("".join(self.line))
        self.line = []

    def end_line(self, spacing: int = 1) -> None:
        if self.line:
            self._close()
        self.blank, self.spacing = False, max(self.spacing, spacing)

    def rows(self, lines: list[str], spacing: int) -> None:
        self.end_line(spacing)
        for line in lines:
            self._open()
            self.lines.append(line)

    def done(self) -> list[str]:
        self.end_line()
        return self.lines


def _finished(step: Generator) -> list[str]:
    """The result of a step that yields the steps it waits for; pages may nest deeper than Python calls can."""
    waiting, result = [step], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as end:
            waiting.pop()
            result = end.value
    return result


def _rendered(element: Element) -> Generator:
    layout = Layout()
    yield _write(element, layout, False)
    return layout.done()


def _together(children: list[Element | str]) -> Element:
    block = Element("div")
    block.children = children
    return block


def _table_rows(table: Element) -> Iterator[Element]:
    for child in table.children:
        if isinstance(child, Element) and child.visible:
            if child.tag in ROW_GROUPS:
                yield from _table_rows(child)
            else:
                yield child
        elif isinstance(child, str) and table.tag in ROW_GROUPS and child.strip():
            yield _together([child])


def _table(table: Element) -> Generator:
    """Cells side by side in columns as wide as their longest line; anything else keeps its place between rows, or follows its row."""
    rows = []
    for row in _table_rows(table):
        cells = [c for c in row.children if isinstance(c, Element) and c.visible and c.tag in CELLS] if row.tag == "tr" else []
        written = []
        for cell in cells or [row]:
            written.append((yield _rendered(cell)))
        rows.append(written)
        if cells and (beside := (yield _rendered(_together([c for c in row.children if isinstance(c, str) or c.tag not in CELLS])))):
            rows.append([beside])
    loose = [child for child in table.children if isinstance(child, str) and child.strip()]
    columns = max((len(row) for row in rows), default=0)
    widths = [max((len(line) for row in rows if len(row) > 1 and i < len(row) for line in row[i]), default=0) for i in range(columns)]
    lines = [_SPACE.sub(" ", text).strip() for text in loose]
    for row in rows:
        for i in range(max(map(len, row), default=0)):
            lines.append("  ".join((cell[i] if i < len(cell) else "").ljust(width) for cell, width in zip(row, widths)).rstrip())
    return lines


def _write(element: Element, layout: Layout, literal: bool) -> Generator:
    number = 0
    for child in element.children:
        if isinstance(child, str):
            layout.literal(child) if literal else layout.text(child)
        elif not child.visible:
            continue
        elif child.tag == "br":
            layout.end_line() if layout.line else layout.end_line(2)
        elif child.tag == "table":
            layout.rows((yield _table(child)), 2)
            layout.end_line(2)
        elif child.tag == "li":
            number += 1
            mark = f"{number}. " if element.tag == "ol" else "- "
            lines = yield _rendered(child)
            layout.rows([(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(lines)], 1)
        elif child.tag in BLOCKS:
            spacing = 2 if child.tag in PARAGRAPHS and element.tag != "li" else 1
            layout.end_line(spacing)
            yield _write(child, layout, literal or child.tag == "pre")
            layout.end_line(spacing)
        else:
            if child.tag in CELLS:
                layout.text(" ")
            yield _write(child, layout, literal)


def visible_text(html: str) -> str:
    """The page's visible text; paragraphs are a blank line apart."""
    return "\n".join(_finished(_rendered(build_tree(html)))).strip("\n")


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, text`` for each row of ``pages(page_id, html)``; other columns are ignored.

    A null or empty page has an empty text; repeated rows stay repeated, and the time for a page grows with its length. Broken markup never fails: what can't be read as a tag is text.
    """
    kind = pages.schema["page_id"].dataType.simpleString()

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "html"):
            texts = [visible_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select("page_id", F.col("html")).mapInArrow(render, f"page_id {kind}, text string")
