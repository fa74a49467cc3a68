"""Check that queries over raw pages match the pure-Python reference collector."""

from collections import Counter, defaultdict

import pytest

from revtide.operators.pages import COLUMN_LABELS
from revtide.plans import audits, collection, extraction, planning, streams
from revtide.plans.audits_sql import UNIT_ERROR_AUDIT_SQL
from revtide.plans.market_sql import YOY_RANKING_SQL
from tests.plain_collector import ReferenceCollector, select_fields, iter_target_months
from tests.support import (
    add_months,
    assert_same_rows,
    run_sql,
    running_ahead,
    write_tables,
)

QUERIES = (
    extraction.page_decode,
    extraction.html_table_cells,
    extraction.listing_layouts,
    extraction.filing_rows,
    extraction.filing_rejects,
    extraction.mirror_usage,
    extraction.page_revenue,
    planning.source_outage,
    planning.run_batches,
    planning.run_decisions,
    collection.collect_revenue,
    collection.collect_first_load,
    collection.collect_from_pages,
    collection.collect_from_api,
    collection.collect_all_companies,
    streams.stream_collect,
    collection.collect_late_filers,
    collection.collect_corrections,
    collection.refresh_and_report,
    audits.reported_growth_audit,
    audits.source_reconciliation,
    audits.restated_months,
    collection.store_repair,
)


@pytest.fixture(scope="module")
def result_of(spark, any_dir):
    with running_ahead(spark, any_dir, QUERIES) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def plain(any_dir):
    return ReferenceCollector(any_dir)


def test_page_decode(result_of, plain):
    assert_same_rows(result_of(extraction.page_decode), plain.pages)


def test_html_table_cells(result_of, plain):
    assert_same_rows(result_of(extraction.html_table_cells), plain.cells)


def test_listing_layouts(result_of, plain):
    tables_by_header = defaultdict(list)
    for run_id, header, n_rows in plain.headers:
        tables_by_header[tuple(header)].append((run_id, n_rows))
    expected = [
        {
            "header": "|".join(header),
            "missing_columns": ",".join(
                name for name, label in COLUMN_LABELS.items() if label not in header
            ),
            "n_tables": len(tables),
            "n_rows": sum(n_rows for _, n_rows in tables),
            "first_run_id": min(tables)[0],
            "last_run_id": max(tables)[0],
        }
        for header, tables in tables_by_header.items()
    ]
    assert_same_rows(result_of(extraction.listing_layouts), expected)


def test_filing_rows(result_of, plain):
    columns = (
        "page_id",
        "table_idx",
        "row_idx",
        "run_id",
        "date",
        "market",
        *COLUMN_LABELS,
    )
    assert_same_rows(
        result_of(extraction.filing_rows),
        [select_fields(row, *columns) for row in plain.filings],
    )


def test_filing_rejects(result_of, plain):
    assert_same_rows(result_of(extraction.filing_rejects), plain.rejects)


def test_mirror_usage(result_of, plain):
    ranks_by_listing = defaultdict(list)
    for row in plain.filings:
        ranks_by_listing[
            tuple(select_fields(row, "run_id", "date", "market", "suffix").items())
        ].append(row["host_rank"])
    expected = []
    for listing, ranks in ranks_by_listing.items():
        n_used = ranks.count(min(ranks))
        expected.append(
            {
                **dict(listing),
                "host_rank": min(ranks),
                "n_rows": n_used,
                "n_ignored": len(ranks) - n_used,
            }
        )
    assert_same_rows(result_of(extraction.mirror_usage), expected)


def test_page_revenue(result_of, plain):
    assert_same_rows(result_of(extraction.page_revenue), plain.page_figures)


def test_source_outage(result_of, plain):
    stored_months = {row["date"] for row in plain.history}
    counts = Counter((row["run_id"], row["date"]) for row in plain.page_figures)
    expected = []
    for run in (run for run in plain.runs if run["source_mode"] != "api"):
        month_counts = {
            month: counts[run["run_id"], month]
            for month in iter_target_months(run)
            if month not in stored_months
        }
        run_fields = {
            "run_id": run["run_id"],
            "blocked": list(month_counts.values())[:3] == [0, 0, 0],
        }
        streak = 0
        for month, n_rows in month_counts.items():
            streak = 0 if n_rows else streak + 1
            expected.append(
                {**run_fields, "date": month, "n_rows": n_rows, "empty_streak": streak}
            )
    assert_same_rows(result_of(planning.source_outage), expected)


def test_run_batches(result_of, plain):
    stored_months = {row["date"] for row in plain.history}
    expected = [row for run in plain.runs for row in plain.batch(run, stored_months)]
    assert {row["origin"] for row in expected} == (
        {"pages", "api"} if plain.runs else set()
    )
    assert_same_rows(result_of(planning.run_batches), expected)


def test_run_decisions(result_of, plain):
    stored_months, expected = {row["date"] for row in plain.history}, []
    for run in plain.runs:
        targets = [
            month for month in iter_target_months(run) if month not in stored_months
        ]
        page_months = {
            row["date"] for row in plain.page_figures if row["run_id"] == run["run_id"]
        }
        batch = plain.batch(run, stored_months)
        months = {row["date"] for row in batch}
        stored_months |= months
        expected.append(
            {
                "run_id": run["run_id"],
                "n_targets": len(targets),
                "blocked": run["source_mode"] != "api"
                and len(targets) >= 3
                and page_months.isdisjoint(targets[:3]),
                "origin": batch[0]["origin"] if batch else None,
                "n_months": len(months),
                "first_month": min(months, default=None),
                "last_month": max(months, default=None),
            }
        )
    assert_same_rows(result_of(planning.run_decisions), expected)


@pytest.mark.parametrize(
    ("query", "options"),
    [
        (collection.collect_revenue, {}),
        (collection.collect_first_load, {"history": []}),
        (collection.collect_from_pages, {"source": "pages"}),
        (collection.collect_from_api, {"source": "api"}),
        (collection.collect_all_companies, {"all_companies": True}),
        (streams.stream_collect, {}),
    ],
)
def test_collect_new_months(result_of, plain, query, options):
    assert_same_rows(result_of(query), plain.collected(**options))


def test_collect_late_filers(result_of, plain):
    assert_same_rows(
        result_of(collection.collect_late_filers),
        plain.collected_by_company(replacing=False),
    )


def test_collect_corrections(result_of, plain):
    assert_same_rows(
        result_of(collection.collect_corrections),
        plain.collected_by_company(replacing=True),
    )


def test_refresh_and_report(result_of, plain, tmp_path):
    expected = run_sql(
        write_tables(tmp_path, revenue_history=plain.collected()), YOY_RANKING_SQL
    )
    assert_same_rows(result_of(collection.refresh_and_report), expected)


def test_reported_growth_audit(result_of, plain):
    expected = []
    for row in plain.filings:
        for measure, value, base in (
            ("mom", row["revenue"], row["rev_prev_month"]),
            ("yoy", row["revenue"], row["rev_last_year"]),
            ("cum_yoy", row["cum_revenue"], row["cum_last_year"]),
        ):
            reported = row[f"{measure}_pct"]
            if (
                None not in (reported, value)
                and base
                and abs(reported - (value / base - 1) * 100) > 0.01
            ):
                mismatch = {
                    "measure": measure,
                    "reported": reported,
                    "recomputed": (value / base - 1) * 100,
                }
                expected.append(
                    select_fields(
                        row, "page_id", "table_idx", "row_idx", "date", "code"
                    )
                    | mismatch
                )
    assert_same_rows(result_of(audits.reported_growth_audit), expected)


def test_source_reconciliation(result_of, plain):
    def get_latest_revenue(rows, sort_key):
        return {
            (row["date"], row["code"]): row["revenue"]
            for row in sorted(rows, key=sort_key)
        }

    def classify_match(page_value, api_value):
        if None in (page_value, api_value):
            return "api_only" if page_value is None else "pages_only"
        if abs(api_value - page_value) < 1:
            return "match"
        return "unit_slip" if abs(api_value / 1000 - page_value) < 1 else "differ"

    pages = get_latest_revenue(
        plain.page_figures, lambda row: (row["run_id"], row["market"] == "otc")
    )
    api = get_latest_revenue(
        plain.api_figures, lambda row: (row["run_id"], row["response_id"], row["pos"])
    )
    values = {
        key: {"page_value": pages.get(key), "api_value": api.get(key)}
        for key in pages | api
    }
    expected = [
        {"date": key[0], "code": key[1], **pair, "verdict": classify_match(**pair)}
        for key, pair in values.items()
    ]
    assert_same_rows(result_of(audits.source_reconciliation), expected)


def get_expected_restatements(reference):
    def precedence_key(row):
        return (
            row["date"],
            row["run_id"],
            -row["page_id"],
            -row["table_idx"],
            -row["row_idx"],
        )

    restatements = {
        (add_months(row["date"], -lag_months), row["code"]): {
            "restated": row[name],
            "filing_month": row["date"],
        }
        for row in sorted(reference.filings, key=precedence_key)
        for name, lag_months in (("rev_prev_month", 1), ("rev_last_year", 12))
        if row[name] is not None
    }
    return [
        {**select_fields(row, "date", "code"), "stored": row["revenue"], **latest}
        for row in reference.history
        if (latest := restatements.get((row["date"], row["code"])))
        and abs(latest["restated"] - row["revenue"]) >= 1
    ]


def test_restated_months(result_of, plain):
    assert_same_rows(
        result_of(audits.restated_months), get_expected_restatements(plain)
    )


def test_store_repair(result_of, plain, any_dir):
    unit_errors = run_sql(any_dir, UNIT_ERROR_AUDIT_SQL).to_pylist()
    changes = {
        (row["code"], row["date"]): (row["suggested"], "unit_error")
        for row in unit_errors
    }
    changes |= {
        (row["code"], row["date"]): (row["restated"], "restated")
        for row in get_expected_restatements(plain)
    }
    expected = []
    for row in plain.history:
        revenue, repair = changes.get(
            (row["code"], row["date"]), (row["revenue"], None)
        )
        expected.append(
            row
            | {
                "revenue": revenue,
                "old_revenue": repair and row["revenue"],
                "repair": repair,
            }
        )
    assert_same_rows(result_of(collection.store_repair), expected)
