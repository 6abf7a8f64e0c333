"""Data tables of web pages, extracted in parallel over a table of pages.

Pages arrive as rows ``(page_id, url, html)``.  Each Spark task parses its
pages with the standard library's streaming HTML parser inside
``mapInArrow`` and emits one row per table data row:
``(page_id, table_idx, row_idx, cells ARRAY<STRING>)``.  Everything after that
(choosing a table, picking columns, parsing numbers) is ordinary Spark.

Rules, per table:

* Only shown tables count: anything inside ``<style>`` or inside an element
  whose inline style says ``display:none`` is skipped, and ``table_idx`` is the
  0-based position among the remaining tables in document order.
* Header rows are the ``<thead>`` rows, or else the leading rows made only of
  ``<th>`` cells; they produce no output.
* ``row_idx`` numbers the remaining rows from 0: body rows first, then
  ``<tfoot>`` rows.
* A cell's text is its text content with tags removed, entities decoded,
  ``<br>`` read as a space and outer whitespace stripped.
* A ``colspan``/``rowspan`` cell is copied into every slot it covers (within
  its section); short rows are padded with nulls to the table's width.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from epipanel.session import ship_by_value

ship_by_value(__name__)

TABLE_ROW_SCHEMA = "page_id bigint, table_idx int, row_idx int, cells array<string>"

_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_SPACE = re.compile(r"^\s+|\s+$")


def _span(value: str | None) -> int:
    try:
        return max(1, int(str(value).strip()))
    except (TypeError, ValueError):
        return 1


class _Table:
    def __init__(self) -> None:
        self.rows: list[tuple[str, list[tuple[str, bool, int, int]]]] = []
        self.section = "body"
        self.row: list[tuple[str, bool, int, int]] | None = None
        self.cell: list[str] | None = None
        self.cell_is_th = False
        self.cell_span = (1, 1)

    def close_cell(self) -> None:
        if self.cell is not None and self.row is not None:
            text = _SPACE.sub("", "".join(self.cell))
            self.row.append((text, self.cell_is_th, *self.cell_span))
        self.cell = None

    def close_row(self) -> None:
        self.close_cell()
        if self.row is not None:
            self.rows.append((self.section, self.row))
        self.row = None


def _expand(rows: list[list[tuple[str, bool, int, int]]]) -> list[list[str | None]]:
    """Copy colspan/rowspan cells into every slot they cover."""
    out: list[list[str | None]] = []
    pending: dict[int, tuple[str, int]] = {}  # column -> (text, rows still to fill)
    for cells in rows:
        covered, pending = pending, {c: (text, left - 1) for c, (text, left) in pending.items() if left > 1}
        line: list[str | None] = []
        for text, _, colspan, rowspan in cells:
            while len(line) in covered:
                line.append(covered[len(line)][0])
            for _ in range(colspan):
                if rowspan > 1:
                    pending[len(line)] = (text, rowspan - 1)
                line.append(text)
        for col in range(len(line), max(covered, default=-1) + 1):
            line.append(covered[col][0] if col in covered else None)
        out.append(line)
    return out


def _finish(table: _Table) -> list[list[str | None]]:
    """Data rows (body then footer) of a finished table, padded to its width."""
    head = [r for s, r in table.rows if s == "head"]
    body = [r for s, r in table.rows if s == "body"]
    foot = [r for s, r in table.rows if s == "foot"]
    if not head:
        while body and body[0] and all(is_th for _, is_th, _, _ in body[0]):
            head.append(body.pop(0))
    parts = [_expand(head), _expand(body), _expand(foot)]
    width = max((len(r) for p in parts for r in p), default=0)
    data = parts[1] + parts[2]
    return [r + [None] * (width - len(r)) for r in data]


class _TableParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Table] = []
        self.done: list[tuple[int, list[list[str | None]]]] = []
        self.order = 0
        self.skip_tag: str | None = None
        self.skip_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skip_tag is not None:
            if tag == self.skip_tag:
                self.skip_depth += 1
            return
        a = dict(attrs)
        if tag not in _VOID and (tag == "style" or _HIDDEN.search(a.get("style") or "")):
            self.skip_tag, self.skip_depth = tag, 1
            return
        if tag == "table":
            self.stack.append(_Table())
            self.stack[-1].order = self.order
            self.order += 1
            return
        if not self.stack:
            return
        t = self.stack[-1]
        if tag in ("thead", "tbody", "tfoot"):
            t.close_row()
            t.section = {"thead": "head", "tbody": "body", "tfoot": "foot"}[tag]
        elif tag == "tr":
            t.close_row()
            t.row = []
        elif tag in ("td", "th"):
            t.close_cell()
            if t.row is None:
                t.row = []
            t.cell = []
            t.cell_is_th = tag == "th"
            t.cell_span = (_span(a.get("colspan")), _span(a.get("rowspan")))
        elif tag == "br" and t.cell is not None:
            t.cell.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and self.skip_tag is None and self.stack and self.stack[-1].cell is not None:
            self.stack[-1].cell.append(" ")
        elif tag not in _VOID:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skip_tag is not None:
            if tag == self.skip_tag:
                self.skip_depth -= 1
                if self.skip_depth == 0:
                    self.skip_tag = None
            return
        if not self.stack:
            return
        t = self.stack[-1]
        if tag == "table":
            t.close_row()
            self.stack.pop()
            self.done.append((t.order, _finish(t)))
        elif tag in ("td", "th"):
            t.close_cell()
        elif tag == "tr":
            t.close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            t.close_row()
            t.section = "body"

    def handle_data(self, data: str) -> None:
        if self.skip_tag is None:
            for table in self.stack:  # text of a nested table also belongs to the cells around it
                if table.cell is not None:
                    table.cell.append(data)


def parse_tables(html: str | None) -> list[list[list[str | None]]]:
    """All shown tables of one page, in document order, as lists of data rows."""
    if not html:
        return []
    p = _TableParser()
    p.feed(html)
    p.close()
    while p.stack:  # unclosed tables at the end of the page
        t = p.stack.pop()
        t.close_row()
        p.done.append((t.order, _finish(t)))
    return [rows for _, rows in sorted(p.done, key=lambda x: x[0])]


def _table_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        out_page, out_table, out_row, out_cells = [], [], [], []
        for page_id, html in zip(ids, pages):
            for t_idx, rows in enumerate(parse_tables(html)):
                for r_idx, cells in enumerate(rows):
                    out_page.append(page_id)
                    out_table.append(t_idx)
                    out_row.append(r_idx)
                    out_cells.append(cells)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(out_page, pa.int64()),
                pa.array(out_table, pa.int32()),
                pa.array(out_row, pa.int32()),
                pa.array(out_cells, pa.list_(pa.string())),
            ],
            names=["page_id", "table_idx", "row_idx", "cells"],
        )


def html_table_rows(pages: DataFrame) -> DataFrame:
    """One row per data row of every shown table of every page.

    ``pages`` needs ``page_id`` and ``html``; a page without tables gives no rows.
    """
    return pages.select("page_id", "html").mapInArrow(_table_batches, TABLE_ROW_SCHEMA)
