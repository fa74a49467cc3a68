"""Test the collector's merge rules, with one small scenario each, and its recovery from failures."""

import random
from dataclasses import replace
from unittest.mock import patch

import pytest

from revtide.jobs.collector import CollectOptions, collect, merge_runs, read_landing
from revtide.operators.batches import Landing
from revtide.sources.editions import Export
from revtide.sources.exports import read_csv
from revtide.sources.inputs import read_history
from revtide.sources.tables import RevenueStore
from tests.landed import (
    answer,
    make_api_record,
    make_listing_html,
    with_sequential_ids,
    page,
    run,
    make_watchlist,
)
from tests.plain_collector import ReferenceCollector
from tests.support import (
    SimulatedJobFailure,
    add_months,
    assert_same_rows,
    get_revenue_by_key,
    make_revenue_series,
    fail_before_publishing,
    table,
    write_tables,
)


def make_landing(spark, runs, pages=(), answers=()):
    return Landing(
        runs=table(spark, "collector_runs", runs),
        raw_pages=table(spark, "raw_pages", with_sequential_ids("page_id", pages)),
        raw_api=table(spark, "raw_api", with_sequential_ids("response_id", answers)),
        watchlist=table(spark, "watchlist", make_watchlist("1001", "1002", "1003")),
    )


@pytest.fixture
def collected(spark, tmp_path):
    """Return a function that merges landing data into a per-test store and returns the stored revenue by key."""

    def merge(landing, history=(), **options):
        store = RevenueStore(
            spark, str(tmp_path), table(spark, "revenue_history", history)
        )
        merge_runs(store, landing, CollectOptions(**options))
        return get_revenue_by_key(store.facts())

    return merge


def filed(run_id, month, revenues, **url_parts):
    return page(
        run_id,
        month,
        make_listing_html(
            *((code, "甲", revenue) for code, revenue in revenues.items())
        ),
        **url_parts,
    )


def test_deduplicates_page_rows_by_precedence(spark, collected):
    pages = [
        filed(1, "2026-01", {"1001": 1, "1002": 2, "1003": 3}, host="mirror"),
        filed(1, "2026-01", {"1001": 4}, suffix="1"),
        filed(1, "2026-01", {"1001": 5}, suffix="1"),
        filed(1, "2026-01", {"1002": 6}, market="otc"),
        filed(1, "2026-01", {"1003": 7}, market="otc", host="mirror"),
    ]
    actual = collected(make_landing(spark, [run(1, "2026-02-10", "2026-01")], pages))
    assert actual == {
        ("1001", "2026-01"): 4,
        ("1002", "2026-01"): 6,
        ("1003", "2026-01"): 3,
    }


@pytest.mark.parametrize(
    ("on_page", "options", "stored"),
    [
        ("1001", {}, "1001"),
        ("7777", {}, "1002"),
        ("7777", {"all_companies": True}, "7777"),
        ("1001", {"source": "api"}, "1002"),
    ],
)
def test_single_accepted_page_row_prevents_api_fallback(
    spark, collected, on_page, options, stored
):
    pages = [filed(1, "2026-01", {on_page: 1})]
    responses = [answer(1, make_api_record("1002", "2026-01", 1))]
    landing = make_landing(spark, [run(1, "2026-02-10")], pages, responses)
    assert collected(landing, backfill_from="2026-01", **options) == {
        (stored, "2026-01"): 1
    }


@pytest.mark.parametrize(
    ("answered", "is_blocked"),
    [("2026-01", False), ("2026-03", False), ("2026-04", True)],
)
def test_three_leading_empty_months_block_page_source(
    spark, collected, answered, is_blocked
):
    actual = collected(
        make_landing(
            spark, [run(1, "2026-05-10", "2026-01")], [filed(1, answered, {"1001": 1})]
        )
    )
    assert actual == ({} if is_blocked else {("1001", answered): 1})


def test_earlier_run_can_unblock_later_run(spark, collected):
    runs = [run(1, "2026-02-10", "2026-01"), run(2, "2026-05-10", "2026-01")]
    actual = collected(
        make_landing(
            spark,
            runs,
            [filed(1, "2026-01", {"1001": 1}), filed(2, "2026-04", {"1001": 2})],
        )
    )
    assert actual == {("1001", "2026-01"): 1, ("1001", "2026-04"): 2}


@pytest.mark.parametrize(
    ("largest", "plain_ntd", "stored"),
    [(1e10, None, 5000), (1e10 + 1, None, 5), (1, True, 5)],
)
def test_api_unit_is_inferred_per_run_unless_specified(
    spark, collected, largest, plain_ntd, stored
):
    responses = [
        answer(1, make_api_record("1001", "2026-01", 5000)),
        answer(1, make_api_record("7777", "2030-01", largest)),
    ]
    landing = replace(
        make_landing(spark, [run(1, "2026-02-10")], answers=responses),
        api_in_plain_ntd=plain_ntd,
    )
    assert collected(landing) == {("1001", "2026-01"): stored}


@pytest.mark.parametrize(
    ("admit", "expected"),
    [
        ("new-months", {"1001": 1}),
        ("late-filers", {"1001": 1, "1002": 2}),
        ("corrections", {"1001": 3, "1002": 3}),
    ],
)
def test_admit_mode_controls_merge_into_existing_month(
    spark, collected, admit, expected
):
    runs = [run(run_id, "2026-02-10", "2026-01") for run_id in (2, 3)]
    pages = [
        filed(run_id, "2026-01", {"1001": run_id, "1002": run_id}) for run_id in (2, 3)
    ]
    actual = collected(
        make_landing(spark, runs, pages),
        make_revenue_series("1001", "2026-01", [1]),
        admit=admit,
        runs_per_commit=1,
    )
    assert actual == {(code, "2026-01"): revenue for code, revenue in expected.items()}


def test_applied_runs_are_reprocessed_only_on_request(spark, collected):
    landing = make_landing(
        spark, [run(1, "2026-02-10", "2026-01")], [filed(1, "2026-01", {"1002": 2})]
    )
    assert len(collected(landing, make_revenue_series("1001", "2026-01", [1]))) == 1
    assert len(collected(landing, admit="late-filers")) == 1
    assert len(collected(landing, admit="late-filers", from_run=1)) == 2


def test_empty_initial_load_can_be_retried(spark, collected):
    landing = make_landing(
        spark, [run(1, "2026-02-10", "2026-01")], [filed(1, "2026-01", {"7777": 2})]
    )
    assert collected(landing) == {}
    assert collected(landing, all_companies=True) == {("7777", "2026-01"): 2}


def test_large_random_backlog_matches_sequential_merge(spark, tmp_path):
    rng = random.Random(11)
    runs = []
    pages = []
    responses = []
    codes = ["1001", "1002", "7777"]
    for run_id in range(150):
        months = [add_months("2010-01", run_id // 2 + offset) for offset in range(6)]
        run_date = f"{months[-1]}-{rng.choice(['09', '10'])}"
        runs.append(
            run(
                run_id,
                run_date,
                rng.choice(months),
                rng.choice([None, "auto", "pages", "api"]),
            )
        )
        for month in rng.choices(months, k=rng.randrange(4)):
            url_parts = {
                "market": rng.choice(["sii", "otc"]),
                "host": rng.choice(["filings", "mirror"]),
            }
            pages.append(
                filed(run_id, month, {rng.choice(codes): len(pages)}, **url_parts)
            )
        for month in rng.choices(months, k=rng.randrange(3)):
            record = make_api_record(rng.choice(codes), month, -len(responses))
            responses.append(
                answer(run_id, record, status=rng.choice([200, 200, 200, 402]))
            )
    data_dir = write_tables(
        tmp_path / "data",
        collector_runs=runs,
        raw_pages=with_sequential_ids("page_id", pages),
        raw_api=with_sequential_ids("response_id", responses),
        watchlist=make_watchlist(*codes[:2]),
    )
    store = RevenueStore(spark, str(tmp_path / "store"))
    merge_runs(store, read_landing(spark, data_dir))
    assert store.version == 2 and store.read().count() > 40
    assert_same_rows(store.facts(), ReferenceCollector(data_dir).collected())


def test_collect_resumes_after_failure_and_is_idempotent(spark, odd_dir, tmp_path):
    csv_path = str(tmp_path / "csv")
    options = CollectOptions(runs_per_commit=4)

    def run_collector():
        store = RevenueStore(
            spark, str(tmp_path / "store"), read_history(spark, odd_dir)
        )
        return store, collect(
            store, read_landing(spark, odd_dir), Export(spark, csv_path), options
        )

    for injected_failure in (
        fail_before_publishing("store", 2),
        patch.object(Export, "move", side_effect=SimulatedJobFailure),
    ):
        with injected_failure, pytest.raises(SimulatedJobFailure):
            run_collector()
    store, summary = run_collector()
    expected = ReferenceCollector(odd_dir).collected()
    assert_same_rows(store.facts(), expected)
    assert get_revenue_by_key(
        read_csv(spark, f"{csv_path}/current")
    ) == get_revenue_by_key(expected)
    assert (store.version, summary["n_rows"], summary["last_month"]) == (
        3,
        len(expected),
        "2026-06",
    )

    exported_files = sorted(tmp_path.glob("csv/current/*"))
    assert run_collector()[0].version == 3
    assert sorted(tmp_path.glob("csv/current/*")) == exported_files


@pytest.mark.parametrize(
    "options",
    [
        {"backfill_from": "2026-1"},
        {"source": "web"},
        {"admit": "all"},
        {"runs_per_commit": 0},
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        CollectOptions(**options)
