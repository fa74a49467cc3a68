"""Merge landed collector runs into the revenue store.

The store commits the last applied run ID together with that run's rows. An interrupted job can therefore be
restarted safely: it resumes from the next run and never applies a run twice.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from revtide.functions.months import checked_month
from revtide.operators.batches import (
    Landing,
    select_decided_revenue,
    decide_runs_sequentially,
    build_candidates,
    select_preferred_revenue,
    with_available_periods,
    deduplicate_across_runs,
)
from revtide.operators.companies import summarize_store
from revtide.operators.planning import plan_runs, filter_runs_with_targets
from revtide.operators.skew import keep_greatest, keep_least
from revtide.schemas import API, AUTO, FACT_SCHEMA, PAGES
from revtide.session import run_concurrently
from revtide.sources.editions import Export
from revtide.sources.exports import write_csv
from revtide.sources.inputs import MissingStoreError, read_table
from revtide.sources.tables import RevenueStore, empty_table
from revtide.sources.workspace import materialize

log = logging.getLogger(__name__)

SOURCES = (AUTO, PAGES, API)
NEW_MONTHS, LATE_FILERS, CORRECTIONS = ADMISSIONS = (
    "new-months",
    "late-filers",
    "corrections",
)

# Outcomes of the pending runs: no target months, no data for the target months, or revenue rows merged.
UP_TO_DATE, NO_DATA, MERGED = OUTCOMES = ("up to date", "no source gave data", "merged")


@dataclass(frozen=True)
class CollectOptions:
    """Options for merging collector runs.

    ``backfill_from`` and ``source`` override the per-run settings. ``admit`` controls what is written to the store:
    only months with no stored rows, also companies missing from stored months, or also corrections to existing
    rows. ``all_companies`` accepts every valid code, not just those on the watchlist. ``from_run`` starts at that run
    regardless of the checkpoint, to reprocess old runs with different options. With ``require_rows``, a store that
    is still empty after the merge raises an error before any export is replaced.
    """

    backfill_from: str | None = None
    source: str | None = None
    admit: str = NEW_MONTHS
    all_companies: bool = False
    from_run: int | None = None
    require_rows: bool = False
    runs_per_commit: int = 100

    def __post_init__(self):
        if self.backfill_from is not None:
            checked_month(self.backfill_from)
        if self.source not in (None, *SOURCES):
            raise ValueError(f"source must be one of {SOURCES}, not {self.source!r}")
        if self.admit not in ADMISSIONS:
            raise ValueError(f"admit must be one of {ADMISSIONS}, not {self.admit!r}")
        if self.runs_per_commit < 1:
            raise ValueError("runs_per_commit must be at least 1")


def read_landing(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    watchlist: DataFrame | None = None,
) -> Landing:
    """Read the landing tables from ``data_dir``. If ``source`` forces one source, the other's table need not exist."""
    return Landing(
        runs=read_table(spark, data_dir, "collector_runs"),
        raw_pages=None if source == API else read_table(spark, data_dir, "raw_pages"),
        raw_api=None if source == PAGES else read_table(spark, data_dir, "raw_api"),
        watchlist=(
            read_table(spark, data_dir, "watchlist") if watchlist is None else watchlist
        ),
    )


def collect(
    store: RevenueStore,
    landing: Landing,
    csv_export: Export,
    options: CollectOptions = CollectOptions(),
) -> Row:
    """Merge the pending runs, export the store as CSV, and return its summary with the merge ``outcome``.

    The store is only created once it has rows, so a failed initial load leaves nothing that looks like a valid store.
    """
    outcome = merge_runs(store, landing, options)
    if not store.version:
        store.replace(store.read())
    if options.require_rows and not store.parts:
        raise MissingStoreError("There is no store yet, and no run gave any rows.")
    facts = store.facts()

    def export_if_stale() -> None:
        if not csv_export.shows(store.state):
            with csv_export.new_edition(store.state) as output_dir:
                write_csv(facts, output_dir)

    _, summary = run_concurrently(
        store.spark,
        export_if_stale,
        summarize_store(facts).withColumn("outcome", lit(outcome)).first,
    )
    level = logging.WARNING if outcome == NO_DATA else logging.INFO
    log.log(
        level, "The store holds %s rows of %s companies, from %s to %s: %s.", *summary
    )
    return summary


def merge_runs(
    store: RevenueStore, landing: Landing, options: CollectOptions = CollectOptions()
) -> str:
    """Apply the runs after the store's checkpoint in order, and return one of ``OUTCOMES``."""
    overrides = {"backfill_from": options.backfill_from, "source_mode": options.source}
    runs = landing.runs.withColumns(
        {name: lit(value) for name, value in overrides.items() if value}
    )
    is_pending = _is_pending_run(store, options)
    outcome = UP_TO_DATE
    while (
        run_ids := runs.filter(is_pending)
        .select("run_id")
        .orderBy("run_id")
        .take(options.runs_per_commit)
    ):
        (first_id,), (last_id,) = run_ids[0], run_ids[-1]
        batch = replace(landing, runs=runs).of_runs(
            col("run_id").between(first_id, last_id)
        )
        outcome = max(
            outcome,
            _apply_runs(store, batch, options, last_run_id=last_id),
            key=OUTCOMES.index,
        )
        log.info("Applied runs %s to %s.", first_id, last_id)
        is_pending = (col("run_id") > last_id) & (
            len(run_ids) == options.runs_per_commit
        )
    return outcome


def _is_pending_run(store: RevenueStore, options: CollectOptions) -> Column:
    """Return the predicate for pending runs. An empty initial load leaves every run pending, so it can be retried."""
    if options.from_run is not None:
        return col("run_id") >= options.from_run
    if store.parts and "last_run_id" in store.progress:
        return col("run_id") > store.progress["last_run_id"]
    return lit(True)


def _apply_runs(
    store: RevenueStore, landing: Landing, options: CollectOptions, **progress
) -> str:
    if options.admit == NEW_MONTHS:
        return _add_new_months(store, landing, options.all_companies, **progress)
    plans = materialize(plan_runs(landing.runs, empty_table(store.spark, FACT_SCHEMA)))
    revenue = select_preferred_revenue(
        build_candidates(landing, plans, options.all_companies)
    )
    if options.admit == LATE_FILERS:
        store.insert_unseen(deduplicate_across_runs(revenue, keep_least), **progress)
    else:
        store.upsert(deduplicate_across_runs(revenue, keep_greatest), **progress)
    return NO_DATA if revenue.isEmpty() else MERGED


def _add_new_months(
    store: RevenueStore, landing: Landing, all_companies: bool, **progress
) -> str:
    plans = materialize(plan_runs(landing.runs, store.months()))
    candidates = build_candidates(
        landing, filter_runs_with_targets(plans), all_companies
    )
    # Small enough to collect to the driver: one row per run in this commit.
    decisions = decide_runs_sequentially(
        with_available_periods(plans, candidates)
    ).toArrow()
    store.append(
        select_decided_revenue(candidates, store.spark.createDataFrame(decisions)),
        **progress,
    )
    if any(decisions["origin"].to_pylist()):
        return MERGED
    return NO_DATA if any(decisions["n_targets"].to_pylist()) else UP_TO_DATE
