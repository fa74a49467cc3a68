"""Test data builders for raw pages, API responses, runs and updates. All companies and figures are synthetic."""

import json
from datetime import datetime

HEADER = ("公司代號", "公司名稱", "當月營收")


def html_row(cells, tag="td"):
    return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"


def make_listing_html(*rows, header=HEADER):
    return (
        "<table>" + html_row(header, "th") + "".join(map(html_row, rows)) + "</table>"
    )


def page(
    run_id,
    month,
    html,
    market="sii",
    suffix="0",
    host="filings",
    encoding="utf-8",
    status=200,
):
    """Build a raw page row, padded to pass the minimum content length check."""
    url = f"https://{host}.example/nas/t21/{market}/t21sc03_{int(month[:4]) - 1911}_{int(month[5:])}_{suffix}.html"
    content = html if isinstance(html, bytes) else html.encode(encoding)
    return {
        "run_id": run_id,
        "url": url,
        "status": status,
        "content": content.rjust(500),
    }


def make_api_record(code, month, revenue):
    return {
        "stock_id": code,
        "revenue_year": int(month[:4]),
        "revenue_month": int(month[5:]),
        "revenue": revenue,
    }


def answer(run_id, *records, status=200):
    return {
        "run_id": run_id,
        "code": "1001",
        "body": json.dumps({"msg": "ok", "status": status, "data": records}),
    }


def run(run_id, run_date, backfill_from=None, source_mode=None):
    started_at = datetime.fromisoformat(run_date)
    return {
        "run_id": run_id,
        "started_at": started_at,
        "backfill_from": backfill_from,
        "source_mode": source_mode,
    }


def update(update_id, fetched_at, code, date, revenue, origin="pages"):
    metadata = {
        "update_id": update_id,
        "fetched_at": datetime.fromisoformat(fetched_at),
        "origin": origin,
    }
    return {**metadata, "date": date, "code": code, "revenue": revenue}


def make_watchlist(*codes):
    entries = (
        {"code": code, "market": "sii", "name_zh": "名單", "name_ko": f"회사 {code}"}
        for code in codes
    )
    return with_sequential_ids("entry_no", entries)


def with_sequential_ids(id_col, rows):
    """Assign sequential IDs to the rows in input order, starting at 1."""
    return [{id_col: row_id, **row} for row_id, row in enumerate(rows, start=1)]
