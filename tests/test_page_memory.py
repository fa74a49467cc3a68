"""Test that Python worker memory does not grow with the number of pages per task, using synthetic padded listings."""

import pyarrow as pa
import pytest

from revtide.functions import markup
from revtide.plans import audits, collection, extraction
from tests.landed import (
    HEADER,
    make_listing_html,
    with_sequential_ids,
    page,
    run,
    make_watchlist,
)
from tests.support import column, make_revenue_series, write_tables

PAGES_PER_TASK = 300
MAX_RETAINED_BYTES = 5_000_000
LISTING = make_listing_html(
    ("1001", "甲", 9, 4, "x" * 32_000), header=(*HEADER, "上月營收", "備註")
)


@pytest.fixture(scope="module")
def n_pages(spark):
    return PAGES_PER_TASK * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def many_pages(tmp_path_factory, n_pages):
    return write_tables(
        tmp_path_factory.mktemp("pages"),
        raw_pages=with_sequential_ids(
            "page_id", [page(1, "2026-02", LISTING)] * n_pages
        ),
        collector_runs=[run(1, "2026-03-10", backfill_from="2026-01")],
        revenue_history=make_revenue_series("1001", "2026-01", [7]),
        watchlist=make_watchlist("1001"),
    )


def test_page_decoding_uses_bounded_memory(spark, many_pages, n_pages, monkeypatch):
    class TrackedText(str):
        held = 0

        def __del__(self):
            type(self).held -= len(self)

    def decode_with_memory_check(content):
        text = TrackedText(content.decode())
        TrackedText.held += len(text)
        if TrackedText.held > MAX_RETAINED_BYTES:
            raise MemoryError(f"{TrackedText.held} decoded characters are held at once")
        return "utf-8", text

    monkeypatch.setattr(markup, "decode", decode_with_memory_check)
    assert extraction.page_decode(spark, many_pages).groupBy(
        "html"
    ).count().collect() == [(LISTING, n_pages)]


@pytest.mark.parametrize(
    ("query", "name", "expected"),
    [
        (collection.store_repair, "revenue", [4]),
        (extraction.mirror_usage, "n_ignored", [0]),
        (audits.restated_months, "restated", [4]),
        (collection.collect_from_pages, "revenue", [7, 9]),
        (audits.source_reconciliation, "page_value", [9]),
    ],
)
def test_page_parsing_uses_bounded_memory(
    spark, many_pages, monkeypatch, query, name, expected
):
    original_split_tables = markup.split_tables
    allocated_bytes = []

    def split_with_memory_check(html):
        allocated_bytes.append(pa.total_allocated_bytes())
        if (
            retained_bytes := allocated_bytes[-1] - min(allocated_bytes)
        ) > MAX_RETAINED_BYTES:
            raise MemoryError(
                f"{retained_bytes} bytes of parsed pages are held at once"
            )
        return original_split_tables(html)

    monkeypatch.setattr(markup, "split_tables", split_with_memory_check)
    assert column(query(spark, many_pages), name, "date") == expected
