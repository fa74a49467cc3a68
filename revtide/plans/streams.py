"""Queries that replay landed tables through a streaming job in micro-batches and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from revtide.jobs.collector import CollectOptions, read_landing
from revtide.jobs.upkeep import open_metrics_table, open_update_quarantine
from revtide.sources.inputs import read_history, read_table
from revtide.sources.tables import RevenueStore, StoredTable
from revtide.sources.workspace import make_temp_path
from revtide.streaming import feed, responses
from revtide.streaming.replay import replay_feed, replay_runs


def stream_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest collector runs into the store as they land, resuming the stream from its checkpoint for each batch."""
    folder = make_temp_path(spark, "stream")
    landing = read_landing(spark, data_dir)
    store = _create_temp_store(spark, data_dir, folder)
    for landed_runs in replay_runs(landing, folder, CollectOptions.runs_per_commit):
        responses.follow_runs(landed_runs, landing, store, f"{folder}/checkpoint")
    return store.facts()


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously upsert the update feed into the store. Late or duplicate updates never overwrite newer ones."""
    return _stream_feed_to_store(
        spark, data_dir, make_temp_path(spark, "stream")
    ).facts()


def stream_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored metrics table as updates arrive, keeping it consistent with a full recomputation."""
    folder = make_temp_path(spark, "stream")
    metrics = open_metrics_table(spark, f"{folder}/metrics")
    _stream_feed_to_store(spark, data_dir, folder, metrics)
    return metrics.read()


def stream_first_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the first-seen timestamp and initially reported revenue per company and month."""
    folder = make_temp_path(spark, "stream")
    first_filings = feed.first_filings_table(spark, f"{folder}/first_filings")
    feed.follow_first_filings(
        _replay_updates(spark, data_dir, folder), first_filings, f"{folder}/checkpoint"
    )
    return first_filings.read()


def stream_filing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track filing progress by counting updates and distinct companies per fetch day and revenue month."""
    folder = make_temp_path(spark, "stream")
    updates_table = feed.open_updates_table(spark, f"{folder}/readings")
    progress = feed.progress_table(spark, f"{folder}/progress")
    feed.follow_progress(
        _replay_updates(spark, data_dir, folder),
        updates_table,
        progress,
        f"{folder}/checkpoint",
    )
    return progress.read()


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert viewers once when a favorited company reports a new month at or above its stored record high."""
    folder = make_temp_path(spark, "stream")
    record_highs = feed.open_record_highs_table(spark, f"{folder}/records")
    alerts = feed.alerts_table(spark, f"{folder}/alerts")
    updates = _replay_updates(spark, data_dir, folder)
    favorites = read_table(spark, data_dir, "favorites")
    facts = read_history(spark, data_dir)
    feed.follow_record_alerts(
        updates, facts, favorites, record_highs, alerts, f"{folder}/checkpoint"
    )
    return alerts.read()


def _replay_updates(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return replay_feed(
        read_table(spark, data_dir, "revenue_updates"), f"{folder}/landed"
    )


def _create_temp_store(spark: SparkSession, data_dir: str, folder: str) -> RevenueStore:
    return RevenueStore(
        spark, f"{folder}/store", initial=read_history(spark, data_dir, missing_ok=True)
    )


def _stream_feed_to_store(
    spark: SparkSession, data_dir: str, folder: str, metrics: StoredTable | None = None
) -> RevenueStore:
    store = _create_temp_store(spark, data_dir, folder)
    quarantine = open_update_quarantine(spark, f"{folder}/quarantine")
    updates = _replay_updates(spark, data_dir, folder)
    watchlist = read_table(spark, data_dir, "watchlist")
    feed.stream_to_store(
        updates, watchlist, store, quarantine, f"{folder}/checkpoint", metrics
    )
    return store
