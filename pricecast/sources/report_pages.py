"""Extract quote rows from landed report pages (HTML).

Only the per-page tokenising is Python: ``mapInArrow`` runs the standard
library's ``html.parser`` over each Arrow batch of pages and emits, per
table row, its cell texts and the header texts.  Everything after that
(dropping blank and summary rows, numbering, filling down the market,
mapping headers to quote fields) is built-in Spark expressions and one
window per page.  Pages are independent, so the work spreads over
partitions of the page table and no page meets another in one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The tokeniser runs in Python workers; ship its code with the task so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTE_FIELDS = {
    "Date": "date", "Market": "market", "District": "district", "Variety": "variety", "Grade": "grade",
    "Arrivals": "arrivals", "Unit": "unit", "Min": "min_price", "Max": "max_price", "Modal": "modal",
}
EXTRACT_COLUMNS = ["page_id", "row_pos", "date", "market", "district", "variety", "grade", "arrivals",
                   "min_price", "max_price", "modal", "unit", "query_market", "query_month", "query_year"]
ROWS_TYPE = "array<struct<tr_pos: int, headers: array<string>, cells: array<string>>>"
_ROWS = pa.list_(pa.struct([("tr_pos", pa.int32()), ("headers", pa.list_(pa.string())), ("cells", pa.list_(pa.string()))]))

#: Pages whose rows a task holds as Python objects at one time; an Arrow batch has thousands.
PAGES_AT_ONCE = 64


class _GridParser(HTMLParser):
    """Collects header and data-cell texts of the first table with a given id."""

    def __init__(self, table_id: str):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.state = "before"  # before -> inside -> done
        self.depth = 0
        self.rows: list[tuple[list[str], list[str]]] = []  # (th texts, td texts) per <tr>
        self.cell: list[str] | None = None
        self.cell_kind = None

    def handle_starttag(self, tag, attrs):
        if self.state == "before":
            if tag == "table" and dict(attrs).get("id") == self.table_id:
                self.state, self.depth = "inside", 1
            return
        if self.state != "inside":
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self._close_cell()
            self.rows.append(([], []))
        elif self.depth == 1 and tag in ("td", "th") and self.rows:
            self._close_cell()
            self.cell, self.cell_kind = [], tag

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_cell()
                self.state = "done"
        elif self.depth == 1 and tag in ("td", "th", "tr"):
            self._close_cell()

    def handle_data(self, data):
        if self.state == "inside" and self.cell is not None:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is not None and self.rows:
            text = "".join(self.cell).strip()
            th, td = self.rows[-1]
            (th if self.cell_kind == "th" else td).append(text)
        self.cell = None


def table_rows(html: str, table_id: str) -> list[tuple[int, list[str], list[str]]]:
    """``(position, headers, cells)`` for each data row; empty if no table or header."""
    parser = _GridParser(table_id)
    parser.feed(html or "")
    parser.close()
    parser._close_cell()
    if not parser.rows:
        return []
    headers = parser.rows[0][0]
    if not headers:
        return []
    return [(i, headers, td) for i, (_, td) in enumerate(parser.rows[1:], start=1)]


def _tokenise(table_id: str):
    """Adds the table rows of each page; its other columns pass through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(first, PAGES_AT_ONCE)
                rows = [[{"tr_pos": pos, "headers": headers, "cells": cells} for pos, headers, cells in table_rows(html, table_id)]
                        for html in batch.column(0).to_pylist()]
                yield pa.record_batch([*batch.columns[1:], pa.array(rows, _ROWS)], names=[*batch.schema.names[1:], "rows"])
    return run


def _field(header: str):
    pos = F.array_position("headers", header)
    value = F.when((pos > 0) & (pos <= F.size("cells")), F.try_element_at("cells", pos.cast("int")))
    return value


def report_page_extract(pages: DataFrame, table_id: str = "report_grid", summary_word: str = "total", carry: tuple[str, ...] = ()) -> DataFrame:
    """Quote rows from the price table of each page, keyed by ``(page_id, row_pos)``; ``carry`` names more page columns to keep."""
    meta = pages.select("page_id", "query_market", "query_month", "query_year", *carry)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in meta.schema)
    tokens = pages.select("html", *meta.columns).mapInArrow(_tokenise(table_id), f"{schema}, rows {ROWS_TYPE}") \
        .select(*meta.columns, F.inline("rows"))
    kept = tokens.where(
        F.exists("cells", lambda c: F.length(c) > 0)
        & ~F.lower(F.array_join("cells", " ")).contains(summary_word)
    )
    # Only the quote fields go through the shuffle: every row repeats the headers of its table.
    fields = {col: F.coalesce(_field(h), F.lit("")) for h, col in QUOTE_FIELDS.items()} | {"market": F.nullif(_field("Market"), F.lit(""))}
    rows = kept.select(*meta.columns, "tr_pos", *[v.alias(k) for k, v in fields.items()])
    page = Window.partitionBy("page_id").orderBy("tr_pos").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({"row_pos": F.row_number().over(page).cast("int"), "market": F.last("market", ignorenulls=True).over(page)}) \
        .select(*EXTRACT_COLUMNS, *carry)


def as_landed_quotes(extracted: DataFrame, batch: int) -> DataFrame:
    """Extracted rows shaped as a landed quote batch; ``seq`` orders page then row.

    ``seq`` numbers the sorted partitions one after the other, so it is
    unique for any page ids and page lengths.  ``page_id`` and ``row_pos``
    are kept as lineage of each landed row.
    """
    ordered = extracted.repartitionByRange("page_id", "row_pos").sortWithinPartitions("page_id", "row_pos")
    return ordered.select(
        F.lit(batch).cast("long").alias("batch"), F.monotonically_increasing_id().alias("seq"),
        "date", "market", "district", "variety", "grade", "arrivals", "min_price", "max_price", "modal",
        "unit", "query_market", "query_month", "query_year", "page_id", "row_pos",
    )
