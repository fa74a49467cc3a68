"""Schemas of the input tables.

Months are ``YYYY-MM`` strings. Company codes are strings, so leading zeros are significant.
Amounts are in thousands of NTD. Timestamps are in UTC and stored without a time zone.
"""

FACT_SCHEMA = "date string, code string, name_zh string, market string, revenue double, name_ko string, sector string"
FACT_COLUMNS = ("date", "code", "name_zh", "market", "revenue", "name_ko", "sector")

# Primary key: one row per company and month. The code comes first because it is the more selective sort key.
FACT_KEY = ("code", "date")

# Source modes: the two revenue sources, plus AUTO, which tries PAGES and falls back to API.
PAGES, API, AUTO = "pages", "api", "auto"

INPUT_SCHEMAS = {
    "collector_runs": "run_id bigint, started_at timestamp_ntz, backfill_from string, source_mode string",
    "raw_pages": "page_id bigint, run_id bigint, url string, status int, content binary",
    "raw_api": "response_id bigint, run_id bigint, code string, body string",
    "watchlist": "entry_no bigint, code string, market string, name_zh string, name_ko string, sector string",
    "watchlist_files": "file_id bigint, body string",
    "revenue_history": FACT_SCHEMA,
    "revenue_updates": (
        "update_id bigint, fetched_at timestamp_ntz, origin string, date string, code string, "
        "name_zh string, market string, revenue double"
    ),
    "favorites": "viewer_id bigint, code string",
    "view_requests": (
        "request_id bigint, viewer_id bigint, requested_at timestamp_ntz, code string, unit string, start_month string"
    ),
    "backfill_requests": "backfill_id bigint, requested_on date, code string, start_month string",
}
