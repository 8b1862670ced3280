"""Stored web pages -> links and table cells, parsed on the executors.

Pages arrive as a DataFrame with ``page_id`` and ``html``. A standard
library HTML parser runs inside ``mapInArrow`` on each partition's Arrow
batches; it only reports structure (links, header names, row classes and
raw cell text). Cleaning, filtering and naming happen afterwards in Spark
expressions. Like a browser, the parser decodes entities, ignores
comments and closes cells and rows that are left open.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from ..batches import small_batches

LINK_SCHEMA = "page_id bigint, position int, href string"
TABLE_SCHEMA = (
    "page_id bigint, table_found boolean, row_index int, headers array<string>, "
    "row_classes array<string>, cells array<string>"
)

_SECTIONS = {"thead", "tbody", "tfoot"}
_HANDED_ON = 1 << 20  # characters of pages whose rows are held at once

# A tag in its common form and the text up to the next one, or else the "<" of any other markup.
# The contents of the excluded elements are no markup.
_COMMON = re.compile(
    r"""<(?:/([a-z][a-z0-9]*)
          |(?!script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)
           ([a-z][a-z0-9]*)((?:[ \n]+[a-z-]+="[^"<>]*")*)
        )>([^<]*)(?=<)
        |<""",
    re.VERBOSE,
)
_ATTRIBUTE = re.compile(r'([a-z-]+)="([^"]*)"')


class _LinkReader(HTMLParser):
    """Collects hrefs of ``a`` elements inside a cell with a given attribute value.

    Keeps the open cell of each open table. A table within a cell has cells of
    its own and leaves the outer one open. Cells outside of tables are no cells.
    """

    def __init__(self, cell_tag: str, attr: str, value: str):
        super().__init__(convert_charrefs=True)
        self.cell_tag, self.attr, self.value = cell_tag, attr, value
        self.tables: list[bool] = []  # open tables: does the open cell match?
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(False)
        elif self.tables and (tag in ("td", "th", "tr") or tag in _SECTIONS):  # closes the open cell
            self.tables[-1] = tag == self.cell_tag and dict(reversed(attrs)).get(self.attr) == self.value
        elif tag == "a" and any(self.tables):
            attributes = dict(reversed(attrs))  # the first of equal names counts
            if "href" in attributes:
                self.hrefs.append(attributes["href"] or "")

    def handle_endtag(self, tag):
        if tag == "table" and self.tables:
            self.tables.pop()
        elif self.tables and (tag in ("td", "th", "tr") or tag in _SECTIONS):
            self.tables[-1] = False


class _TableReader(HTMLParser):
    """Header names and body rows of the first element with a given id.

    Tags in their common form are read in one go, which takes a third of the
    time; the standard parser reads all other markup. What follows the element
    is skipped.
    """

    def __init__(self, element_id: str):
        super().__init__(convert_charrefs=True)
        self.element_id = element_id
        self.found = False
        self.done = False
        self.depth = 0  # nesting of tables inside the target
        self.section = None
        self.headers: list[str] = []
        self.rows: list[tuple[list[str], list[str]]] = []
        self.row: tuple[list[str], list[str]] | None = None
        self.cell: list[str] | None = None
        self.cell_is_header = False
        self.cell_stat: str | None = None

    def parse_starttag(self, i):
        """Read the common tags from ``i`` on, with their text; return where they end."""
        page, end = self.rawdata, i
        for match in _COMMON.finditer(page, i):
            closed, opened, attributes, text = match.groups()
            if self.done:
                return len(page)
            if text is None:
                break
            if closed:
                self.handle_endtag(closed)
            elif self.section == "tbody" and opened != "tr":  # its attributes say nothing about the table
                self.handle_starttag(opened, ())
            else:
                self.handle_starttag(opened, [(k, unescape(v)) for k, v in _ATTRIBUTE.findall(attributes)])
            if text:
                self.handle_data(unescape(text))
            end = match.end()
        return end if end > i else super().parse_starttag(i)

    def _close_cell(self):
        if self.cell is None:
            return
        text = "".join(self.cell)
        if self.section == "thead":
            if self.cell_is_header:
                self.headers.append(self.cell_stat if self.cell_stat else text.strip())
        elif self.row is not None:
            self.row[1].append(text)
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None and self.section in (None, "tbody"):
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        a = dict(attrs)
        if not self.found:
            if a.get("id") == self.element_id:
                self.found = True
                self.depth = 1 if tag == "table" else 0
                self.target_tag = tag
            return
        if tag == "table":
            self.depth += 1
            return
        if self.depth > 1:
            return
        if tag in _SECTIONS:
            self._close_row()
            self.section = tag
        elif tag == "tr":
            self._close_row()
            if self.section is None:
                self.section = "tbody"  # rows directly in a table get an implied body
            self.row = ((a.get("class") or "").split(), [])
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None and self.section != "thead":
                self.row = ([], [])
            self.cell = []
            self.cell_is_header = tag == "th"
            self.cell_stat = a.get("data-stat")

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth <= 0:
                self._close_row()
                self.done = True
            return
        if self.depth > 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in _SECTIONS:
            self._close_row()
            self.section = None

    def handle_data(self, data):
        if self.found and not self.done and self.cell is not None:
            self.cell.append(data)


def _page_groups(batches):
    """Ids and texts of a few pages at a time, so that memory doesn't grow with the batch."""
    for batch in batches:
        group, size = [], 0
        for pid, html in zip(batch.column("page_id"), batch.column("html")):
            group.append((pid.as_py(), html.as_py() or ""))
            size += len(group[-1][1])
            if size >= _HANDED_ON:
                yield group
                group, size = [], 0
        if group:
            yield group


def _links(batches, cell_tag, attr, value):
    for group in _page_groups(batches):
        out_id, out_pos, out_href = [], [], []
        for pid, html in group:
            reader = _LinkReader(cell_tag, attr, value)
            reader.feed(html)
            reader.close()
            for i, h in enumerate(reader.hrefs):
                out_id.append(pid)
                out_pos.append(i + 1)
                out_href.append(h)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out_id, pa.int64()), pa.array(out_pos, pa.int32()), pa.array(out_href, pa.string())],
            names=["page_id", "position", "href"],
        )


def _tables(batches, element_id):
    strs = pa.list_(pa.string())
    for group in _page_groups(batches):
        headers = []  # of each page
        cols = {k: [] for k in ("page_id", "table_found", "row_index", "page", "row_classes", "cells")}
        for page, (pid, html) in enumerate(group):
            reader = _TableReader(element_id)
            reader.feed(html)
            reader.close()
            headers.append(reader.headers if reader.found else None)
            if reader.found and not reader.done:
                reader._close_row()
            rows = reader.rows if reader.found else []
            if not rows:
                for k, v in zip(cols, (pid, reader.found, None, page, None, None)):
                    cols[k].append(v)
            for i, (classes, cells) in enumerate(rows):
                for k, v in zip(cols, (pid, True, i + 1, page, classes, cells)):
                    cols[k].append(v)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(cols["page_id"], pa.int64()),
                pa.array(cols["table_found"], pa.bool_()),
                pa.array(cols["row_index"], pa.int32()),
                pa.array(headers, strs).take(pa.array(cols["page"], pa.int32())),
                pa.array(cols["row_classes"], strs),
                pa.array(cols["cells"], strs),
            ],
            names=["page_id", "table_found", "row_index", "headers", "row_classes", "cells"],
        )


def extract_links(pages: DataFrame, cell_tag: str = "td", attr: str = "data-stat", value: str = "player") -> DataFrame:
    """(page_id, position, href) of links inside matching cells, in document order."""
    small_batches(pages.sparkSession)
    src = pages.select("page_id", "html")
    return src.mapInArrow(lambda it: _links(it, cell_tag, attr, value), LINK_SCHEMA)


def extract_tables(pages: DataFrame, element_id: str = "matchlogs_all") -> DataFrame:
    """Per body row of the element with ``element_id``: headers, classes, cells.

    Every page also yields one marker row with ``row_index`` NULL when it has
    no body row, so pages without the table (``table_found`` false) or with
    an empty one are still visible to page-level checks.
    """
    small_batches(pages.sparkSession)
    src = pages.select("page_id", "html")
    return src.mapInArrow(lambda it: _tables(it, element_id), TABLE_SCHEMA)
