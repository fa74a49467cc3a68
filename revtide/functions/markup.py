"""Decode raw HTML pages and parse their tables into cells.

Spark has no lenient Big5 decoder and no HTML tokenizer, so these two steps run in Python as Arrow UDFs. They
contain no filing-specific logic: headers, columns and figures are extracted downstream by Spark expressions.
"""

import re
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from html import unescape
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from revtide.functions.text import ColumnOrName

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header of the company code column, present in every listing.
CODE_LABEL = "公司代號"

TABLES_TYPE = "array<array<struct<row_idx int, is_header boolean, cells array<string>, ends array<bigint>>>>"

# Flush results to Spark after this many input bytes, since the output is several times larger than the input.
PARSE_CHUNK_BYTES = 1 << 20

# Fast path: most rows have only plain-text cells without spans. Matching such a row as one token halves parse time.
_PLAIN_ATTRIBUTES = (
    r"""(?:\s++(?!colspan|rowspan)[\w-]++(?:=(?:"[^<>"]*+"|'[^<>']*+'|[\w%]++))?)*+"""
)
_PLAIN_CELLS = rf"(?:\s*+<t[dh]{_PLAIN_ATTRIBUTES}>[^<]*+(?:</t[dh]>)?)++"

# Matches a plain row, a comment, a script or style element, a declaration, or any other tag.
_TOKEN = re.compile(
    rf"""<(?: tr{_PLAIN_ATTRIBUTES}> (?P<plain_row>{_PLAIN_CELLS}) \s*+ (?:</tr>|(?=<tr[\s>]))
            | !--.*?(?:-->|\Z)
            | (?:script|style)\b.*?(?:</(?:script|style)\s*>|\Z)
            | [!?][^>]*>?
            | (?P<tag>/?[a-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Match quoted values first, so that a colspan or rowspan inside another attribute's value is skipped.
_SPAN = re.compile(
    r""""[^"]*"|'[^']*'|\s(colspan|rowspan)\s*=\s*["']?\s*([0-9]+)[^\s"']*["']?"""
)

_PLAIN_TEXT = re.compile("<[tT][^>]*>([^<]*)")
_TD = re.compile("<td", re.IGNORECASE)
_SPACE = re.compile(r"\s")
_LONG_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAX_BIGINT_POSITION = 2**63 - 2
_SECTION_TAGS = {"thead", "/thead", "tbody", "/tbody", "tfoot", "/tfoot"}


def decode_page(content: ColumnOrName) -> Column:
    """Decode a page into a struct of its ``encoding`` and ``html``."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _map_page_batches(
            batches, decode, pa.struct({"encoding": pa.string(), "html": pa.string()})
        )

    return arrow_udf(decode_batches, "encoding string, html string")(content)


def parse_page_tables(content: ColumnOrName) -> Column:
    """Parse a page's tables in start-tag order, each as an array of rows in the ``split_tables`` format."""

    def split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cell_fields = {"cells": pa.list_(pa.string()), "ends": pa.list_(pa.int64())}
        tables_type = pa.list_(
            pa.list_(
                pa.struct(
                    {"row_idx": pa.int32(), "is_header": pa.bool_(), **cell_fields}
                )
            )
        )
        return _map_page_batches(
            batches, lambda page: split_tables(decode(page)[1]), tables_type
        )

    return arrow_udf(split_batches, TABLES_TYPE)(content)


def decode(content: bytes) -> tuple[str, str]:
    """Decode as Big5 if the result contains ``CODE_LABEL``, else as UTF-8. Declared charsets are often wrong."""
    if CODE_LABEL.encode("big5") in content:
        html = content.decode("big5", "replace")
        if CODE_LABEL in html:
            return "big5", html
    return "utf-8", content.decode("utf-8", "replace")


def split_tables(html: str) -> list[list[tuple]]:
    """Split a document into tables of ``(row_idx, is_header, cells, ends)``. Markup belongs to the innermost table.

    A cell appears once in each row it spans, regardless of its colspan. ``ends`` holds each cell's exclusive end
    column, and is None for a row without spans, where every cell is one column wide. Gaps between cells have text None.
    """
    tables, open_tables = [], []
    tokens = _TOKEN.split(html)
    for plain_row, tag, attributes, text in batched(tokens[1:], 4):
        tag = tag and tag.lower()
        if tag == "table":
            tables.append(_TableBuilder())
            open_tables.append(tables[-1])
        elif open_tables and tag == "/table":
            open_tables.pop()
        elif open_tables and plain_row:
            open_tables[-1].add_plain_row(plain_row)
        elif open_tables:
            open_tables[-1].add_tag(tag, attributes)
        if open_tables and text:
            open_tables[-1].add_text(text)
    return [list(table.laid_out()) for table in tables]


def _map_page_batches(
    batches: Iterator[pa.Array], parse_fn: Callable[[bytes], object], kind: pa.DataType
) -> Iterator[pa.Array]:
    """Apply ``parse_fn`` to each page in order, yielding an array per roughly ``PARSE_CHUNK_BYTES`` of whole pages."""
    for batch in batches:
        results, chunk_bytes = [], 0
        for page_number, page in enumerate(batch, start=1):
            content = page.as_py() or b""
            results.append(parse_fn(content))
            chunk_bytes += len(content)
            if chunk_bytes >= PARSE_CHUNK_BYTES or page_number == len(batch):
                yield pa.array(results, kind)
                results, chunk_bytes = [], 0


@dataclass(slots=True)
class _Row:
    in_head: bool
    texts: list[str]
    spans: dict[int, dict[str, int]]
    has_td: bool = False


class _TableBuilder:
    """Accumulates a table's rows. End tags are optional: a new cell, row or section closes the previous one."""

    def __init__(self):
        self.rows = []
        self.in_head = self.in_row = self.in_cell = False

    def add_plain_row(self, markup: str) -> None:
        texts = _PLAIN_TEXT.findall(markup)
        if "&" in markup:
            texts = list(map(_unescape, texts))
        self.rows.append(_Row(self.in_head, texts, {}, has_td=bool(_TD.search(markup))))
        self.in_row = self.in_cell = False

    def add_tag(self, tag: str | None, attributes: str | None) -> None:
        if tag in ("td", "th"):
            self._open_cell(tag, attributes)
        elif tag in ("/td", "/th"):
            self.in_cell = False
        elif tag == "tr":
            self.rows.append(_Row(self.in_head, [], {}))
            self.in_row, self.in_cell = True, False
        elif tag == "/tr":
            self.in_row = self.in_cell = False
        elif tag in _SECTION_TAGS:
            self.in_head, self.in_row, self.in_cell = tag == "thead", False, False
        elif tag == "br":
            self.add_text(" ")

    def add_text(self, text: str) -> None:
        if self.in_cell:
            self.rows[-1].texts[-1] += _unescape(text)

    def laid_out(self) -> Iterator[tuple]:
        """Yield the rows with spans resolved to grid positions. A rowspan never extends past its table."""
        active_rowspans, in_leading_header = [], True
        for row_idx, row in enumerate(self.rows):
            cells, ends = row.texts, None
            if _SPACE.search("".join(cells)):
                cells = [" ".join(text.split()) for text in cells]
            if row.spans or active_rowspans:
                placed_cells = _place_cells(cells, row.spans, active_rowspans)
                cells, ends = _resolve_cell_overlaps(placed_cells)
                active_rowspans = [
                    (start, end, text, rows_left - 1)
                    for start, end, text, rows_left in placed_cells
                    if rows_left > 1
                ]
            in_leading_header = in_leading_header and not row.has_td
            if cells:
                yield row_idx, row.in_head or in_leading_header, cells, ends

    def _open_cell(self, tag: str, attributes: str) -> None:
        if not self.in_row:
            self.add_tag("tr", "")
        row = self.rows[-1]
        if spans := _SPAN.findall(attributes.lower()):
            row.spans[len(row.texts)] = {
                name: int(Decimal(count)) or 1 for name, count in spans if name
            }
        row.texts.append("")
        row.has_td |= tag == "td"
        self.in_cell = True


def _place_cells(
    texts: list[str], spans: dict, active_rowspans: list[tuple]
) -> list[tuple]:
    """Return ``(start, end, text, rows_left)`` per cell: ``active_rowspans`` from earlier rows, then the row's own."""
    placed_cells = list(active_rowspans)
    column = 0
    pending_rowspans = sorted(active_rowspans, reverse=True)
    for cell_idx, text in enumerate(texts):
        while pending_rowspans and pending_rowspans[-1][0] <= column:
            column = max(column, pending_rowspans.pop()[1])
        span = spans.get(cell_idx, {})
        start = column
        column = column + span.get("colspan", 1)
        placed_cells.append((start, column, text, span.get("rowspan", 1)))
    return placed_cells


def _resolve_cell_overlaps(placed_cells: list[tuple]) -> tuple[list, list[int]]:
    """Return the text and end column of each row segment. Where cells overlap, the later one takes precedence."""
    boundaries = sorted(
        {0, *(boundary for cell in placed_cells for boundary in cell[:2])}
    )
    texts = [None] * (len(boundaries) - 1)
    for start, end, text, _ in placed_cells:
        for segment_idx in range(
            bisect_left(boundaries, start), bisect_left(boundaries, end)
        ):
            texts[segment_idx] = text
    return texts, [min(end, _MAX_BIGINT_POSITION) for end in boundaries[1:]]


def _unescape(text: str) -> str:
    """Decode HTML entities.

    Python rejects very long integers, so numeric entities are truncated to eight significant digits, which is
    already outside the Unicode range.
    """
    return unescape(_LONG_ENTITY.sub(r"&#\1", text)) if "&" in text else text
