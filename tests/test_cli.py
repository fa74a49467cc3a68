import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from revtide.cli import main
from revtide.jobs.upkeep import (
    open_filing_quarantine,
    open_repair_log,
    open_metrics_table,
)
from revtide.sources.exports import read_series
from revtide.sources.inputs import read_store, read_table
from revtide.streaming import feed
from revtide.streaming.responses import write_responses
from tests.landed import (
    answer,
    make_api_record,
    make_listing_html,
    with_sequential_ids,
    page,
    run,
    update,
    make_watchlist,
)
from tests.support import (
    make_arrow_table,
    column,
    get_revenue_by_key,
    make_revenue_series,
    write_tables,
)

UPDATES = [
    update(1, "2026-04-10", "1001", "2026-03", 30.0),
    update(2, "2026-04-10", "x", "2026-03", 1.0),
]
LISTING = make_listing_html(("1001", "甲", 20), ("1002", "乙", 5), ("合計", "", 25))
STORE_ARGS = "--data @/data --store @/store"


@pytest.fixture
def revtide(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory with small input tables under ``data``."""
    write_tables(
        tmp_path / "data",
        collector_runs=[run(1, "2026-03-10", "2026-01")],
        raw_pages=with_sequential_ids("page_id", [page(1, "2026-02", LISTING)]),
        raw_api=with_sequential_ids(
            "response_id", [answer(1, make_api_record("1001", "2026-02", 21_000))]
        ),
        watchlist=make_watchlist("1001"),
        revenue_history=make_revenue_series("1001", "2026-01", [10])
        + make_revenue_series("9999", "2026-01", [1]),
        revenue_updates=UPDATES,
        favorites=[{"viewer_id": 7, "code": "1001"}],
        backfill_requests=[
            {"backfill_id": 1, "requested_on": date(2026, 4, 10), "code": "1001"}
        ],
    )
    (tmp_path / "feed").mkdir()
    pq.write_table(
        make_arrow_table("revenue_updates", UPDATES), tmp_path / "feed/1.parquet"
    )
    return lambda command: main(command.replace("@", str(tmp_path)).split(), spark)


@pytest.fixture
def added(spark, tmp_path):
    """Return a function that reads the stored revenue for months after the seed month."""
    return lambda: get_revenue_by_key(
        read_store(spark, f"{tmp_path}/store").filter("date > '2026-01'")
    )


def test_collect_then_analyze_then_report(revtide, spark, tmp_path, capsys):
    assert revtide(f"collect {STORE_ARGS} --csv @/csv") == 0
    assert revtide("analyze --store @/store --out @/json --at 2026-03-10T12:00") == 0
    assert revtide("report --store @/store") == 0
    stdout = capsys.readouterr().out
    assert "3 rows, 2 companies, 2026-01 to 2026-02: merged" in stdout
    assert "2 companies, latest month 2026-02" in stdout
    assert "회사 1001(1001)" in stdout
    assert (
        read_series(spark, f"{tmp_path}/json/current")[1].first()["generated_at"]
        == "2026-03-10 21:00 KST"
    )


def test_refresh_from_api_with_explicit_unit(revtide, added, spark, tmp_path):
    assert (
        revtide(
            f"refresh {STORE_ARGS} --csv @/csv --out @/json --source api --api-unit ntd --save @/ranking"
        )
        == 0
    )
    assert added() == {("1001", "2026-02"): 21}
    assert spark.read.parquet(f"{tmp_path}/ranking").select(
        "code", "rank"
    ).collect() == [("1001", 1)]


def test_collect_with_watchlist_file(revtide, added, tmp_path):
    (tmp_path / "list.json").write_text(
        json.dumps({"companies": [{"code": "1002"}]}, indent=2)
    )
    assert revtide(f"collect {STORE_ARGS} --csv @/csv --watchlist @/list.json") == 0
    assert added() == {("1002", "2026-02"): 5}


def test_empty_initial_load_fails_without_creating_store(
    revtide, spark, tmp_path, capsys
):
    assert revtide("publish --store @/data/revenue_history.parquet --out @/out") == 0
    write_tables(tmp_path / "nothing", collector_runs=[run(1, "2026-03-10")])
    assert revtide("collect --data @/nothing --store @/new --csv @/csv") == 1
    assert "no run gave any rows" in capsys.readouterr().err
    assert not (tmp_path / "csv").exists()
    for command in ("analyze --out @/out", "publish --out @/out", "report"):
        assert revtide(f"{command} --store @/new") == 1
    assert spark.read.json(f"{tmp_path}/out/current/companies").count() == 2


@pytest.mark.parametrize(
    ("options", "outcome"),
    [
        ("--backfill 2027-01", "up to date"),
        ("--backfill 2025-01 --source pages", "no source gave data"),
        ("--admit corrections", "merged"),
    ],
)
def test_collect_distinguishes_noop_from_outage(revtide, capsys, options, outcome):
    assert revtide(f"collect {STORE_ARGS} --csv @/csv {options}") == 0
    assert capsys.readouterr().out.endswith(f": {outcome}\n")


def test_report_lists_all_companies(revtide, tmp_path, capsys):
    write_tables(
        tmp_path / "many",
        revenue_history=[
            make_revenue_series(f"{n}", "2026-01", [1])[0] for n in range(1000, 1040)
        ],
    )
    assert revtide("report --store @/many/revenue_history.parquet") == 0
    assert "(1039)" in capsys.readouterr().out


def test_sidebar_for_given_viewer(revtide, spark, tmp_path):
    for viewer_id, codes in ((7, ["1001", "1001", "9999"]), (8, ["1001", "9999"])):
        command = f"sidebar --data @/data --store @/data/revenue_history.parquet --viewer {viewer_id} --save @/{viewer_id}"
        assert revtide(command) == 0
        assert (
            column(spark.read.parquet(f"{tmp_path}/{viewer_id}"), "code", "position")
            == codes
        )


def test_backfill_and_repair_commands(revtide, added, spark, tmp_path, capsys):
    for outcome in ("loaded", "no_data"):
        assert revtide(f"backfill {STORE_ARGS}") == 0
        assert f"{outcome}|" in capsys.readouterr().out.splitlines()[3]
        assert added() == {("1001", "2026-03"): 30}
    assert revtide(f"repair {STORE_ARGS} --log @/log") == 0
    assert not open_repair_log(spark, f"{tmp_path}/log").version


def test_collect_creates_store_without_pending_runs(revtide, spark, tmp_path):
    write_tables(
        tmp_path / "quiet", revenue_history=make_revenue_series("1001", "2026-01", [10])
    )
    assert revtide("collect --data @/quiet --store @/store --csv @/csv") == 0
    assert read_store(spark, f"{tmp_path}/store").count() == 1


def test_malformed_watchlist_file_aborts_sync(revtide, tmp_path):
    (tmp_path / "list.json").write_text('{"companies": [{"code": "1001"},]}')
    with pytest.raises(SystemExit, match="names no companies"):
        revtide(f"sync-watchlist {STORE_ARGS} --watchlist @/list.json")
    assert not (tmp_path / "store").exists()


def test_analyze_fails_without_store(revtide, capsys):
    assert revtide("analyze --store @/absent --out @/json") == 1
    assert "There is no revenue store" in capsys.readouterr().err


def test_malformed_month_is_usage_error(revtide):
    with pytest.raises(SystemExit, match="2"):
        revtide(f"collect {STORE_ARGS} --csv @/csv --backfill 2026-1")


def test_maintenance_commands(revtide, added, spark, tmp_path, capsys):
    assert (
        revtide(f"merge-updates {STORE_ARGS} --quarantine @/bad --metrics @/metrics")
        == 0
    )
    assert added() == {("1001", "2026-03"): 30}
    assert open_metrics_table(spark, f"{tmp_path}/metrics").read().count() == 3
    assert revtide(f"sync-watchlist {STORE_ARGS}") == 0
    assert {
        code for code, _ in get_revenue_by_key(read_store(spark, f"{tmp_path}/store"))
    } == {"1001"}
    assert revtide("unused @/store") == 0
    assert "/store/v00000001-" in capsys.readouterr().out
    assert revtide("quarantine-pages --data @/data --quarantine @/rejects") == 0
    assert (
        open_filing_quarantine(spark, f"{tmp_path}/rejects").read().first()["code_text"]
        == "合計"
    )


def test_streams_runs_and_updates_into_store(revtide, added, spark, tmp_path):
    raw_pages, raw_api = (
        read_table(spark, f"{tmp_path}/data", name) for name in ("raw_pages", "raw_api")
    )
    write_responses(raw_pages, raw_api, f"{tmp_path}/runs")
    assert revtide(f"follow-runs {STORE_ARGS} --landing @/runs --checkpoint @/c1") == 0
    assert (
        revtide(
            f"follow-updates {STORE_ARGS} --landing @/feed --checkpoint @/c2 --quarantine @/bad"
        )
        == 0
    )
    assert added() == {("1001", "2026-02"): 20, ("1001", "2026-03"): 30}


@pytest.mark.parametrize(
    ("command", "kept_table"),
    [
        ("follow-first-filings", feed.first_filings_table),
        ("follow-progress --readings @/readings", feed.progress_table),
        (
            "follow-alerts --data @/data --store @/data/revenue_history.parquet --records @/records",
            feed.alerts_table,
        ),
    ],
)
def test_streams_feed_into_output_table(revtide, spark, tmp_path, command, kept_table):
    assert revtide(f"{command} --landing @/feed --checkpoint @/c --out @/out") == 0
    assert kept_table(spark, f"{tmp_path}/out").read().select("date").collect() == [
        ("2026-03",)
    ]


def test_lists_and_runs_named_queries(revtide, capsys):
    assert revtide("queries") == 0
    assert "yoy_ranking" in capsys.readouterr().out
    assert revtide("query missing_months --data @/data") == 0
    assert "2026-02" in capsys.readouterr().out
