"""Renders the visible text of HTML pages as a plain-text layout.

A small tree builder closes elements that HTML lets authors leave open; visibility rules drop what a
browser would not show; the renderer puts blocks on lines of their own, marks list items and aligns
the cells of a table.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object audio video canvas svg "
                   "math datalist".split())
# What may stand in a head; anything else ends it, as does text.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt "
                   "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li "
                   "main menu nav ol p pre section summary table tbody tfoot thead tr td th ul caption".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure article section".split())
# A start tag of the first kind ends open elements of the second, up to the nearest of the third.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **{part: ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
    "option": ({"option"}, {"select"}),
}
FENCES = frozenset({"td", "th", "table", "caption"})
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th caption colgroup".split())
HIDDEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
MAX_DEPTH = 200
# Spaces between the columns of a table, and the most columns that HTML lets one cell take.
GAP, MAX_COLUMNS = 2, 1000


class Node:
    __slots__ = ("children", "given", "hidden", "tag")

    def __init__(self, tag: str, hidden: bool = False, given: dict | None = None):
        self.tag, self.hidden, self.given, self.children = tag, hidden, given or {}, []

    def number(self, name: str, most: int, default: int = 1) -> int:
        """Value of an attribute that holds a whole number."""
        value = self.given.get(name) or ""
        return min(most, int(value)) if value.isascii() and value.isdigit() and len(value) < 10 else default


class TreeBuilder(HTMLParser):
    """Builds a tree of :class:`Node` and strings.

    What visible elements deeper than ``MAX_DEPTH`` hold goes to the element at that depth; hidden ones
    keep their content to themselves at every depth.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.counts = Counter()

    def _find(self, tags, fences) -> int:
        """Place of the innermost open element of ``tags`` inside the nearest of ``fences``; 0 for none."""
        if any(self.counts[tag] for tag in tags):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in tags:
                    return at
                if self.open[at].tag in fences:
                    break
        return 0

    def _end(self, tags, fences) -> None:
        if at := self._find(tags, fences):
            self.counts.subtract(node.tag for node in self.open[at:])
            del self.open[at:]

    def _start(self, node: Node) -> None:
        parent = self.open[-1]
        parent.children.append(node)
        if node.tag in VOID:
            return
        if len(self.open) >= MAX_DEPTH and not node.hidden:
            node = Node(node.tag, given=node.given)
            node.children = parent.children
        self.open.append(node)
        self.counts[node.tag] += 1

    def _leave_head(self) -> None:
        if self.open[-1].tag == "head":
            self._end({"head"}, ())

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag not in HEAD_PARTS:
            self._leave_head()
        if tag in BLOCKS:
            self._end({"p"}, FENCES | {"button"})
        if tag in ROW_GROUPS:
            self._end({"tr"}, {"table"})
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag in ("td", "th") and self._find({"table"}, ()) and not self._find({"tr"}, {"table"}):
            self._start(Node("tr"))
        given = dict(attrs)
        hidden = (tag in UNSEEN or "hidden" in given or bool(HIDDEN_STYLE.search(given.get("style") or ""))
                  or tag == "dialog" and "open" not in given)
        self._start(Node(tag, hidden, given))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._end({tag}, {"table"} - {tag} if tag in TABLE_PARTS else FENCES)

    def handle_data(self, data):
        if data.strip(" \t\n\r\f"):
            self._leave_head()
        self.open[-1].children.append(data)


class Layout:
    """Collects inline text into lines; asks for at most one empty line between blocks."""

    def __init__(self):
        self.lines, self.line, self.gap = [], "", False

    def text(self, value: str) -> None:
        value = SPACE.sub(" ", value)
        if not self.line or self.line.endswith(" "):
            value = value.removeprefix(" ")
        self.line += value

    def finish(self, spaced: bool = False) -> None:
        if self.line.strip(" "):
            self.put([self.line.rstrip(" ")])
        self.line = ""
        self.gap |= spaced

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


def _width(text: str) -> int:
    return len(text) if text.isascii() else sum(1 + (east_asian_width(c) in "WF") for c in text)


def _plain(node) -> str:
    if isinstance(node, str):
        return node
    return "" if node.hidden else "\n" if node.tag == "br" else "".join(map(_plain, node.children))


def _has_cells(node: Node) -> bool:
    return any(isinstance(c, Node) and not c.hidden and c.tag != "table" and (c.tag in ("tr", "td", "th") or _has_cells(c))
               for c in node.children)


def _sort_out(node: Node, rows: list[list[Node]], outside: list) -> None:
    """Adds the rows of cells under ``node`` to ``rows`` and all else that shows to ``outside``.

    Elements that do not belong in a table, such as a form around cells, are looked through.
    """
    for child in node.children:
        if isinstance(child, str):
            outside.append(child)
        elif child.hidden or child.tag == "col":
            continue
        elif child.tag in ("td", "th"):
            rows[-1].append(child)
        elif child.tag == "tr":
            rows.append([])
            _sort_out(child, rows, outside)
        elif child.tag in ROW_GROUPS or child.tag == "colgroup" or child.tag != "table" and _has_cells(child):
            _sort_out(child, rows, outside)
        else:
            outside.append(child)


def _table(node: Node, out: Layout) -> None:
    """Cells of a column start at the same place; what stands outside cells comes before the rows."""
    found, outside = [], []
    _sort_out(node, found, outside)
    for child in outside:
        _render(child, out)
    out.finish()
    rows = [[(start, span, _lines(cell) or [""]) for start, span, cell in row] for row in _placed(found)]
    widths = _column_widths(rows)
    for row in rows:
        for at in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for start, _, lines in row:
                if at < len(lines):
                    line += " " * (sum(widths[:start]) + GAP * start - _width(line)) + lines[at]
            if line := line.rstrip(" "):
                out.put([line])


def _placed(rows: list[list[Node]]) -> list[list[tuple[int, int, Node]]]:
    """Every cell with its first column and number of columns; cells from rows above keep their places."""
    busy, placed = Counter(), []
    for row in rows:
        at, cells = 0, []
        for cell in row:
            while busy[at]:
                at += 1
            span = max(1, cell.number("colspan", MAX_COLUMNS))
            cells.append((at, span, cell))
            at += span
        busy = Counter({column: left - 1 for column, left in busy.items() if left > 1})
        for start, span, cell in cells:
            if (down := cell.number("rowspan", len(rows))) > 1:
                busy.update({column: down - 1 for column in range(start, start + span)})
        placed.append(cells)
    return placed


def _column_widths(rows: list[list[tuple[int, int, list[str]]]]) -> list[int]:
    """Widths that fit all cells; what a cell over several columns needs beyond them goes to its last one."""
    cells = sorted(((span, start, max(map(_width, lines))) for row in rows for start, span, lines in row))
    widths = [0] * max((start + span for span, start, _ in cells), default=0)
    for span, start, width in cells:
        more = width - sum(widths[start:start + span]) - GAP * (span - 1)
        widths[start + span - 1] += max(0, more)
    return widths


def _choice(node: Node) -> str:
    """What a select element shows: the chosen option or the first one, or all of a list."""
    def options(parent):
        for child in parent.children:
            if isinstance(child, Node) and not child.hidden:
                yield from [child] if child.tag == "option" else options(child)

    shown = list(options(node))
    if "multiple" not in node.given and node.number("size", 100) <= 1:
        shown = [o for o in shown if "selected" in o.given][-1:] or shown[:1]
    return " ".join(_plain(o).strip() for o in shown)


def _list(node: Node, out: Layout) -> None:
    number = node.number("start", 10 ** 9)
    for child in node.children:
        if isinstance(child, Node) and child.tag == "li":
            if not child.hidden:
                mark = f"{number}. " if node.tag == "ol" else "- "
                number += 1
                first, *rest = _lines(child) or [""]
                out.finish()
                out.put([(mark + first).rstrip(" "), *((" " * len(mark) + line).rstrip(" ") for line in rest)])
        else:
            _render(child, out)
    out.finish()


def _render(node, out: Layout) -> None:
    if isinstance(node, str):
        out.text(node)
    elif node.hidden:
        return
    elif node.tag == "br":
        if out.line:
            out.put([out.line.rstrip(" ")])
            out.line = ""
    elif node.tag == "select":
        out.text(_choice(node))
    elif node.tag not in BLOCKS:
        for child in node.children:
            _render(child, out)
    else:
        spaced = node.tag in SPACED
        out.finish(spaced)
        if node.tag == "table":
            _table(node, out)
        elif node.tag in ("ul", "ol", "menu", "dir"):
            _list(node, out)
        elif node.tag == "pre":
            lines = _plain(node).strip("\n").split("\n")
            if any(line.strip() for line in lines):
                out.put([line.rstrip() for line in lines])
        else:
            for child in node.children:
                _render(child, out)
        out.finish(spaced)


def _lines(node: Node) -> list[str]:
    out = Layout()
    for child in node.children:
        _render(child, out)
    out.finish()
    return out.lines


def visible_text(html: str) -> str:
    """All text a browser would show, as lines; an empty page gives an empty text."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_lines(builder.root))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(page_id, text, n_lines)`` of every row; a null page is an empty one, repeated rows repeat."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html"))

    def run(batches):
        for batch in batches:
            texts = [visible_text(page.as_py() or "") for page in batch.column(1)]
            counts = [t.count("\n") + 1 if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                ["page_id", "text", "n_lines"])

    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, text string, n_lines long")
