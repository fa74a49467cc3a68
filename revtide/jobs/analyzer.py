"""Jobs that publish dashboard data from the store, including the scheduled end-to-end refresh."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Row

from revtide.jobs.collector import CollectOptions, collect
from revtide.operators.batches import Landing
from revtide.operators.dashboard import build_company_series
from revtide.operators.rankings import yoy_ranking
from revtide.schemas import FACT_COLUMNS
from revtide.session import run_concurrently
from revtide.sources.editions import Export
from revtide.sources.exports import read_series, write_csv, write_series
from revtide.sources.tables import RevenueStore

log = logging.getLogger(__name__)


def analyze(facts: DataFrame, export: Export, generated_at: datetime) -> Row:
    """Publish every company's series and metrics as JSON, and return the export's header."""
    with export.new_edition() as folder:
        write_series(build_company_series(facts), folder, generated_at)
    return _get_published_header(export)


def publish(facts: DataFrame, export: Export, generated_at: datetime) -> Row:
    """Publish all outputs in one atomic export, so that they are always consistent, and return its header.

    The export contains the facts as Parquet in ``store`` and CSV in ``csv``, and JSON in ``companies`` and ``header``.
    """
    with export.new_edition() as folder:
        run_concurrently(
            export.spark,
            lambda: facts.select(*FACT_COLUMNS).write.parquet(f"{folder}/store"),
            lambda: write_csv(facts, f"{folder}/csv"),
            lambda: write_series(build_company_series(facts), folder, generated_at),
        )
    return _get_published_header(export)


def refresh(
    store: RevenueStore,
    landing: Landing,
    csv_export: Export,
    dashboard_export: Export,
    generated_at: datetime,
    options: CollectOptions = CollectOptions(),
) -> DataFrame:
    """Ingest the landed runs, republish both exports, and return the latest month's year-over-year growth ranking."""
    collect(store, landing, csv_export, options)
    facts = store.facts()
    analyze(facts, dashboard_export, generated_at)
    return yoy_ranking(facts)


def _get_published_header(export: Export) -> Row:
    header = read_series(export.spark, export.current)[1].first()
    log.info(
        "Exported %s companies up to %s.", header["n_companies"], header["latest_month"]
    )
    return header
