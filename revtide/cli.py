"""Command-line interface: ``python -m revtide COMMAND``, or ``spark-submit revtide/__main__.py COMMAND``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from revtide.functions.months import checked_month
from revtide.functions.site import DEFAULT_SITE, Site
from revtide.jobs import analyzer, collector, upkeep
from revtide.operators.batches import Landing
from revtide.operators.dashboard import build_viewer_sidebar
from revtide.operators.rankings import yoy_ranking
from revtide.operators.watchlist import files_to_watchlist
from revtide.plans.catalog import discover_queries
from revtide.session import build_session
from revtide.sources.editions import Export
from revtide.sources.inputs import (
    MissingStoreError,
    read_history,
    read_store,
    read_table,
    read_watchlist_files,
)
from revtide.sources.tables import RevenueStore
from revtide.sources.versions import VersionedFolder
from revtide.streaming import feed, responses

PREVIEW_ROWS = 30

API_UNIT_TO_PLAIN_NTD = {"guess": None, "ntd": True, "thousands": False}

OPTIONS = {
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of the names that `queries` lists",
    },
    "folder": {"help": "a store, stored table or export"},
    "--data": {"required": True, "help": "folder of input tables, each NAME.parquet"},
    "--store": {"required": True, "help": "folder of the revenue store"},
    "--watchlist": {
        "help": "JSON watchlist file or folder to use instead of the watchlist table"
    },
    "--backfill": {
        "type": checked_month,
        "metavar": "YYYY-MM",
        "help": "first month wanted, overriding each run's",
    },
    "--source": {
        "choices": collector.SOURCES,
        "help": "source to use, overriding each run's own",
    },
    "--admit": {
        "choices": collector.ADMISSIONS,
        "default": collector.NEW_MONTHS,
        "help": "what may enter the store",
    },
    "--all-companies": {
        "action": "store_true",
        "help": "collect unwatched companies too",
    },
    "--from-run": {
        "type": int,
        "metavar": "ID",
        "help": "start at this run even if it has been applied",
    },
    "--abandon": {
        "type": int,
        "nargs": "+",
        "default": (),
        "metavar": "ID",
        "help": "unlisted runs to pass over",
    },
    "--api-unit": {
        "choices": API_UNIT_TO_PLAIN_NTD,
        "default": "guess",
        "help": "unit of the API's figures",
    },
    "--hosts": {
        "nargs": "+",
        "default": DEFAULT_SITE.hosts,
        "help": "hosts of the listings, preferred first",
    },
    "--markets": {
        "nargs": "+",
        "default": DEFAULT_SITE.markets,
        "help": "markets; the last wins a shared code",
    },
    "--csv": {"required": True, "help": "folder of the CSV export"},
    "--out": {"required": True, "help": "folder of the result"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "time to stamp on the export, UTC unless stated; default now",
    },
    "--show": {
        "type": int,
        "metavar": "N",
        "help": f"rows to print; default every company, or {PREVIEW_ROWS} rows",
    },
    "--viewer": {
        "type": int,
        "required": True,
        "metavar": "ID",
        "help": "the viewer whose stars to show",
    },
    "--save": {
        "help": "new folder to write the whole result to as Parquet, instead of printing"
    },
    "--quarantine": {"required": True, "help": "folder of the table of rejected input"},
    "--metrics": {"help": "folder of a metrics table to keep level with the store"},
    "--readings": {
        "required": True,
        "help": "folder of the table of updates already counted",
    },
    "--records": {
        "required": True,
        "help": "folder of the table of records already announced",
    },
    "--log": {"required": True, "help": "folder of the table of repairs"},
    "--landing": {"required": True, "help": "folder in which new Parquet files arrive"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream remembers what it has read",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for new files this often, e.g. '5 minutes'",
    },
    "--files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "default: all new files in one batch",
    },
}
STORE_OPTIONS = "--data --store --watchlist"
RUN_OPTIONS = f"{STORE_OPTIONS} --backfill --source --admit --all-companies --api-unit --hosts --markets"
FEED_OPTIONS = "--landing --checkpoint --every --files-per-batch"


def collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the landed runs into the store and export it as CSV."""
    csv_export = Export(spark, args.csv)
    summary = collector.collect(
        _open_store(spark, args),
        _load_landing(spark, args),
        csv_export,
        _build_collect_options(args),
    )
    print(
        "{n_rows} rows, {n_companies} companies, {first_month} to {last_month}: {outcome}".format(
            **summary.asDict()
        )
    )


def analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard's JSON from the store."""
    header = analyzer.analyze(
        read_store(spark, args.store),
        Export(spark, args.out),
        args.at or datetime.now(UTC),
    )
    print(
        "{n_companies} companies, latest month {latest_month}".format(**header.asDict())
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the store as Parquet, CSV and dashboard JSON in one atomic export."""
    header = analyzer.publish(
        read_store(spark, args.store),
        Export(spark, args.out),
        args.at or datetime.now(UTC),
    )
    print(
        "{n_companies} companies, latest month {latest_month}".format(**header.asDict())
    )


def sidebar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one viewer's sidebar."""
    facts = read_store(spark, args.store)
    favorites = read_table(spark, args.data, "favorites")
    _save_or_show(
        build_viewer_sidebar(facts, favorites, args.viewer).orderBy("position"), args
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the latest month's ranking by year-over-year growth."""
    _save_or_show(yoy_ranking(read_store(spark, args.store)).orderBy("rank"), args)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run collect, analyze and report in sequence."""
    store = _open_store(spark, args)
    generated_at = args.at or datetime.now(UTC)
    csv_export = Export(spark, args.csv)
    dashboard_export = Export(spark, args.out)
    ranking = analyzer.refresh(
        store,
        _load_landing(spark, args),
        csv_export,
        dashboard_export,
        generated_at,
        _build_collect_options(args),
    )
    _save_or_show(ranking.orderBy("rank"), args)


def merge_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the update feed into the store."""
    store = _open_store(spark, args)
    quarantine = upkeep.open_update_quarantine(spark, args.quarantine)
    metrics = upkeep.open_metrics_table(spark, args.metrics) if args.metrics else None
    updates = read_table(spark, args.data, "revenue_updates")
    upkeep.merge_updates(
        store, quarantine, updates, _load_watchlist(spark, args), metrics
    )


def sync_watchlist(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop unwatched companies from the store and refresh names and sectors."""
    upkeep.sync_watchlist(_open_store(spark, args), _load_watchlist(spark, args))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the requested months from the update feed and report the outcome of each request."""
    requests, updates = (
        read_table(spark, args.data, name)
        for name in ("backfill_requests", "revenue_updates")
    )
    outcomes = upkeep.backfill(
        _open_store(spark, args), requests, updates, _load_watchlist(spark, args)
    )
    _save_or_show(outcomes.orderBy("backfill_id"), args, PREVIEW_ROWS)


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct restated and inflated figures in the store, and log every change."""
    repair_log = upkeep.open_repair_log(spark, args.log)
    upkeep.repair_store(
        _open_store(spark, args), repair_log, read_table(spark, args.data, "raw_pages")
    )


def quarantine_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the pages and rows rejected during extraction."""
    quarantine = upkeep.open_filing_quarantine(spark, args.quarantine)
    upkeep.quarantine_rejects(quarantine, read_table(spark, args.data, "raw_pages"))


def follow_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream newly landed runs into the store."""
    response_stream = responses.read_responses(spark, args.landing)
    store = _open_store(spark, args)
    base_landing = Landing(
        read_table(spark, args.data, "collector_runs"),
        None,
        None,
        _load_watchlist(spark, args),
    )
    landing = _apply_landing_options(base_landing, args)
    options = _build_collect_options(args)
    responses.follow_runs(
        response_stream, landing, store, args.checkpoint, options, args.abandon
    )


def follow_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream newly landed updates into the store."""
    store = _open_store(spark, args)
    quarantine = upkeep.open_update_quarantine(spark, args.quarantine)
    metrics = upkeep.open_metrics_table(spark, args.metrics) if args.metrics else None
    watchlist = _load_watchlist(spark, args)
    feed.stream_to_store(
        _read_feed_stream(spark, args),
        watchlist,
        store,
        quarantine,
        args.checkpoint,
        metrics,
        args.every,
    )


def follow_first_filings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a table of when each figure was first seen."""
    first_filings = feed.first_filings_table(spark, args.out)
    feed.follow_first_filings(
        _read_feed_stream(spark, args), first_filings, args.checkpoint, args.every
    )


def follow_progress(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain daily counts of figures and companies."""
    seen_updates = feed.open_updates_table(spark, args.readings)
    progress = feed.progress_table(spark, args.out)
    feed.follow_progress(
        _read_feed_stream(spark, args),
        seen_updates,
        progress,
        args.checkpoint,
        args.every,
    )


def follow_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append alerts when favorite companies report record-high revenue."""
    facts = read_store(spark, args.store)
    favorites = read_table(spark, args.data, "favorites")
    record_highs = feed.open_record_highs_table(spark, args.records)
    alerts = feed.alerts_table(spark, args.out)
    feed.follow_record_alerts(
        _read_feed_stream(spark, args),
        facts,
        favorites,
        record_highs,
        alerts,
        args.checkpoint,
        args.every,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _save_or_show(discover_queries()[args.name](spark, args.data), args, PREVIEW_ROWS)


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the superseded subfolders of a table or export that are eligible for cleanup."""
    for path in (
        VersionedFolder(spark, args.folder).unused_subfolders()
        + Export(spark, args.folder).unused_editions()
    ):
        print(path)


COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], str] = {
    collect: f"{RUN_OPTIONS} --from-run --csv",
    analyze: "--store --out --at",
    publish: "--store --out --at",
    sidebar: "--data --store --viewer --show --save",
    report: "--store --show --save",
    refresh: f"{RUN_OPTIONS} --from-run --csv --out --at --show --save",
    merge_updates: f"{STORE_OPTIONS} --quarantine --metrics",
    sync_watchlist: STORE_OPTIONS,
    backfill: f"{STORE_OPTIONS} --show --save",
    repair: "--data --store --log",
    quarantine_pages: "--data --quarantine",
    follow_runs: f"{RUN_OPTIONS} --landing --checkpoint --abandon",
    follow_updates: f"{FEED_OPTIONS} {STORE_OPTIONS} --quarantine --metrics",
    follow_first_filings: f"{FEED_OPTIONS} --out",
    follow_progress: f"{FEED_OPTIONS} --readings --out",
    follow_alerts: f"{FEED_OPTIONS} --data --store --records --out",
    query: "name --data --show --save",
    unused: "folder",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if the store is missing, and 2 for an invalid option."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in discover_queries().items():
            print(f"{name:24}  {query_fn.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("revtide").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(args.master, dict(args.setting)), args)
    except MissingStoreError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="revtide", description="Monthly company revenue on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--setting",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler, from_run=None)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _open_store(spark: SparkSession, args: argparse.Namespace) -> RevenueStore:
    """Open the store for writing. A new store is seeded from the input folder's ``revenue_history``, if present."""
    return RevenueStore(
        spark, args.store, initial=read_history(spark, args.data, missing_ok=True)
    )


def _load_watchlist(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.watchlist:
        return read_table(spark, args.data, "watchlist")
    watchlist = files_to_watchlist(read_watchlist_files(spark, args.watchlist))
    if watchlist.isEmpty():
        # A single typo makes a JSON file unparseable, and syncing with an empty watchlist would drop every company.
        raise SystemExit(
            f"{args.watchlist} names no companies. Is it well-formed JSON?"
        )
    return watchlist


def _load_landing(spark: SparkSession, args: argparse.Namespace) -> Landing:
    return _apply_landing_options(
        collector.read_landing(
            spark, args.data, args.source, _load_watchlist(spark, args)
        ),
        args,
    )


def _apply_landing_options(landing: Landing, args: argparse.Namespace) -> Landing:
    site = Site(tuple(args.hosts), tuple(args.markets))
    return replace(
        landing, site=site, api_in_plain_ntd=API_UNIT_TO_PLAIN_NTD[args.api_unit]
    )


def _build_collect_options(args: argparse.Namespace) -> collector.CollectOptions:
    return collector.CollectOptions(
        backfill_from=args.backfill,
        source=args.source,
        admit=args.admit,
        all_companies=args.all_companies,
        from_run=args.from_run,
        require_rows=True,
    )


def _read_feed_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return feed.read_feed(spark, args.landing, args.files_per_batch)


def _save_or_show(
    df: DataFrame, args: argparse.Namespace, preview_rows: int | None = None
) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show or preview_rows or df.count(), truncate=60)
