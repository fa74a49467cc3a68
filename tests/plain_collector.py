"""Naive Python reference implementation of extraction and collection, used to verify the Spark jobs."""

import math
import re
from collections import defaultdict
from functools import cached_property
from html.parser import HTMLParser

from revtide.operators.pages import COLUMN_LABELS
from revtide.plans.extraction_sql import API_REVENUE_SQL
from revtide.schemas import FACT_COLUMNS
from tests.support import add_months, load, run_sql

LISTING_URL_PATTERN = re.compile(
    r"https://(filings|mirror)\.example/nas/t21/(sii|otc)/t21sc03_(\d+)_(\d+)_([01])\.html"
)


class HtmlTableParser(HTMLParser):
    """Parse HTML tables with the standard library tokenizer, which the code under test does not use."""

    def __init__(self, html):
        super().__init__()
        self.tables, self.open = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append({"rows": [], "row": None, "cell": None, "section": None})
            self.open.append(self.tables[-1])
        elif tag == "br":
            self.handle_data(" ")
        elif self.open and tag in ("thead", "tbody", "tfoot"):
            self.open[-1].update(section=tag, row=None, cell=None)
        elif self.open and tag in ("tr", "td", "th"):
            current = self.open[-1]
            if tag == "tr" or current["row"] is None:
                current.update(
                    row={"head": current["section"] == "thead", "cells": []}, cell=None
                )
                current["rows"].append(current["row"])
            if tag != "tr":
                spans = {
                    name: int(value)
                    for name, value in attrs
                    if re.fullmatch("[1-9][0-9]*", value or "")
                }
                current["cell"] = {
                    "colspan": 1,
                    "rowspan": 1,
                    **spans,
                    "tag": tag,
                    "text": "",
                }
                current["row"]["cells"].append(current["cell"])

    def handle_endtag(self, tag):
        if self.open and tag == "table":
            self.open.pop()
        elif self.open and tag in ("thead", "tbody", "tfoot"):
            self.open[-1].update(section=None, row=None, cell=None)
        elif self.open and tag == "tr":
            self.open[-1].update(row=None, cell=None)
        elif self.open and tag in ("td", "th"):
            self.open[-1].update(cell=None)

    def handle_data(self, data):
        if self.open and self.open[-1]["cell"]:
            self.open[-1]["cell"]["text"] += data


def parse_html_tables(html):
    """Yield a list of ``(row_idx, is_header, {col_idx: text})`` per table, skipping rows without cells."""
    for table in HtmlTableParser(html).tables:
        rows, grid = table["rows"], defaultdict(dict)
        for r, row in enumerate(rows):
            c = 0
            for cell in row["cells"]:
                while c in grid[r]:
                    c += 1
                for row_offset in range(cell["rowspan"]):
                    for col_offset in range(cell["colspan"]):
                        grid[r + row_offset][c + col_offset] = re.sub(
                            r"\s+", " ", cell["text"]
                        ).strip()
                c += cell["colspan"]
        td_row_indices = [
            r
            for r, row in enumerate(rows)
            if any(cell["tag"] == "td" for cell in row["cells"])
        ]
        yield [
            (r, row["head"] or r < min(td_row_indices, default=len(rows)), grid[r])
            for r, row in enumerate(rows)
            if grid[r]
        ]


def number(text):
    text = (text or "").replace(",", "")
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def is_code(text):
    return bool(re.fullmatch("[0-9]{4,6}", text or ""))


def select_fields(row, *names):
    return {name: row[name] for name in names}


def due_month(run):
    return add_months(
        run["started_at"].strftime("%Y-%m"), -1 if run["started_at"].day >= 10 else -2
    )


def iter_target_months(run):
    month = run["backfill_from"] or "2019-01"
    while month <= due_month(run):
        yield month
        month = add_months(month, 1)


class ReferenceCollector:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.runs = sorted(
            load(data_dir, "collector_runs"), key=lambda run: run["run_id"]
        )
        self.history = load(data_dir, "revenue_history")
        entries = sorted(
            load(data_dir, "watchlist"), key=lambda entry: entry["entry_no"]
        )
        self.watched = {entry["code"]: entry for entry in entries}
        self.pages = []
        self.cells = []
        self.headers = []
        self.filings = []
        self.rejects = []
        for page in load(data_dir, "raw_pages"):
            if reason := self._read_page(page):
                self._reject(page, -1, -1, reason, {})

    def _reject(self, page, table_idx, row_idx, reason, raw_values):
        location = {
            **select_fields(page, "page_id", "run_id"),
            "table_idx": table_idx,
            "row_idx": row_idx,
        }
        self.rejects.append(
            {
                **location,
                "reason": reason,
                "code_text": raw_values.get("code"),
                "revenue_text": raw_values.get("revenue"),
            }
        )

    def _read_page(self, page):
        if page["status"] != 200:
            return "bad_status"
        if len(page["content"] or b"") < 500:
            return "too_short"
        encoding = (
            "big5"
            if "公司代號" in page["content"].decode("big5", "replace")
            else "utf-8"
        )
        html = page["content"].decode(encoding, "replace")
        host, market, year, month, suffix = LISTING_URL_PATTERN.fullmatch(
            page["url"]
        ).groups()
        metadata = select_fields(page, "page_id", "run_id") | {
            "date": f"{int(year) + 1911}-{int(month):02d}",
            "market": market,
        }
        metadata |= {"suffix": suffix, "host_rank": int(host == "mirror")}
        self.pages.append({**metadata, "encoding": encoding, "html": html})
        accepted = [
            self._read_table(metadata, table_idx, rows)
            for table_idx, rows in enumerate(parse_html_tables(html))
        ]
        return None if any(accepted) else "no_filing_table"

    def _read_table(self, metadata, table_idx, rows):
        for row_idx, is_header, cells in rows:
            location = {
                "page_id": metadata["page_id"],
                "table_idx": table_idx,
                "row_idx": row_idx,
                "is_header": is_header,
            }
            self.cells += [
                {**location, "col_idx": col_idx, "cell_text": text}
                for col_idx, text in cells.items()
            ]
        header_candidates = [
            row
            for row in [row for row in rows if row[1]][-1:]
            if "公司代號" in row[2].values()
        ]
        header_candidates += [
            row for row in rows if not row[1] and row[2].get(0) == "公司代號"
        ]
        if not header_candidates or "當月營收" not in header_candidates[0][2].values():
            return False
        header_idx, _, header = header_candidates[0]
        col_idx_by_label = {
            label: col_idx for col_idx, label in sorted(header.items(), reverse=True)
        }
        body = [(row_idx, cells) for row_idx, _, cells in rows if row_idx > header_idx]
        self.headers.append(
            (
                metadata["run_id"],
                [header.get(c, "") for c in range(max(header) + 1)],
                len(body),
            )
        )
        for row_idx, cells in body:
            raw_values = {
                name: cells.get(col_idx_by_label.get(label)) or None
                for name, label in COLUMN_LABELS.items()
            }
            values = {
                name: number(text) for name, text in raw_values.items()
            } | select_fields(raw_values, "code", "name_zh", "note")
            if not is_code(values["code"]):
                self._reject(metadata, table_idx, row_idx, "bad_code", raw_values)
            elif values["revenue"] is None:
                self._reject(metadata, table_idx, row_idx, "bad_revenue", raw_values)
            else:
                self.filings.append(
                    {**metadata, "table_idx": table_idx, "row_idx": row_idx, **values}
                )
        return True

    @cached_property
    def page_figures(self):
        best_host_ranks, first_by_key = {}, {}
        sort_columns = ("host_rank", "suffix", "page_id", "table_idx", "row_idx")
        for row in sorted(
            self.filings, key=lambda row: [row[name] for name in sort_columns]
        ):
            listing_key = (row["run_id"], row["date"], row["market"])
            if (
                best_host_ranks.setdefault(
                    (listing_key, row["suffix"]), row["host_rank"]
                )
                == row["host_rank"]
            ):
                first_by_key.setdefault((listing_key, row["code"]), row)
        columns = (
            "run_id",
            "date",
            "market",
            "code",
            "name_zh",
            "revenue",
            "host_rank",
            "suffix",
            "page_id",
        )
        return [select_fields(row, *columns) for row in first_by_key.values()]

    @cached_property
    def api_figures(self):
        return run_sql(
            self.data_dir, f"{API_REVENUE_SQL} ORDER BY response_id, pos"
        ).to_pylist()

    def batch(
        self, run, stored_months, source=None, all_companies=False, by_month=True
    ):
        """Return the rows one run adds to a store that already contains ``stored_months``."""
        source = source or run["source_mode"] or "auto"
        is_in_scope = is_code if all_companies else self.watched.__contains__
        target_months = [
            month for month in iter_target_months(run) if month not in stored_months
        ]
        if by_month and not target_months:
            return []
        page_rows = [
            row
            for row in self.page_figures
            if row["run_id"] == run["run_id"] and row["date"] in target_months
        ]
        is_blocked = (
            by_month
            and len(target_months) >= 3
            and not any(row["date"] in target_months[:3] for row in page_rows)
        )
        uses_pages = source != "api" and not is_blocked
        candidates = [
            {**row, "origin": "pages"}
            for row in page_rows
            if uses_pages and is_in_scope(row["code"])
        ]
        candidates.sort(key=lambda row: row["market"] == "otc")
        if not candidates and source != "pages":
            api_rows = (
                row
                for row in self.api_figures
                if row["run_id"] == run["run_id"] and is_in_scope(row["code"])
            )
            eligible_rows = (
                row
                for row in api_rows
                if row["date"] not in stored_months and row["date"] <= due_month(run)
            )
            candidates = [
                {**row, **self._entry(row, "name_zh", "market"), "origin": "api"}
                for row in eligible_rows
            ]
        deduplicated = {
            (row["date"], row["code"]): row | self._entry(row, "name_ko", "sector")
            for row in candidates
        }
        return [
            select_fields(row, "run_id", *FACT_COLUMNS, "origin")
            for row in deduplicated.values()
        ]

    def _entry(self, row, *names):
        return {name: self.watched.get(row["code"], {}).get(name) for name in names}

    def collected(self, history=None, **options):
        """Return the store after all runs, with each run appending only months that are not yet stored."""
        store = list(self.history if history is None else history)
        for run in self.runs:
            store += [
                select_fields(row, *FACT_COLUMNS)
                for row in self.batch(run, {row["date"] for row in store}, **options)
            ]
        return store

    def collected_by_company(self, replacing):
        """Return the store after merging all runs by month and code: upsert if ``replacing``, else insert only."""
        store = {(row["date"], row["code"]): row for row in self.history}
        for run in self.runs:
            for row in self.batch(run, set(), by_month=False):
                if replacing or (row["date"], row["code"]) not in store:
                    store[row["date"], row["code"]] = select_fields(row, *FACT_COLUMNS)
        return list(store.values())
