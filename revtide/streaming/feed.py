"""Streaming jobs that maintain tables from the update feed.

Updates can be months late, out of order or duplicated, and none may be dropped, so there is no watermark. State that
never expires is kept in the stored tables, where each micro-batch reads and rewrites only the affected partitions.

The progress and alert jobs first append new rows to one table, tagged with the commit's ``change_no``, and then apply
them to a second table, which records the last ``change_no`` processed. A failure between the two writes therefore
causes neither data loss nor duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from revtide.jobs.upkeep import merge_updates, refresh_metrics
from revtide.operators.companies import get_stored_highs
from revtide.operators.merging import filter_new_or_earlier
from revtide.operators.skew import find_hot_keys, salted_join_with_hot_keys
from revtide.operators.updates import (
    accumulate_daily_progress,
    get_daily_updates,
    get_first_updates,
    find_new_record_highs,
)
from revtide.schemas import FACT_KEY, INPUT_SCHEMAS
from revtide.sources.tables import RevenueStore, StoredTable
from revtide.sources.workspace import materialize
from revtide.streaming.running import read_parquet_stream, run_stream

FETCH_MONTH_EXPR = "trunc(fetch_day, 'month')"


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    return read_parquet_stream(
        spark, path, INPUT_SCHEMAS["revenue_updates"], files_per_batch
    )


def first_filings_table(spark: SparkSession, path: str) -> StoredTable:
    schema = "date string, code string, first_seen_at timestamp_ntz, update_id bigint, origin string, revenue double"
    return StoredTable(spark, path, schema, key=FACT_KEY, part="date")


def open_updates_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of deduplicated valid updates. Duplicates share a fetch time, so a lookup reads only one day."""
    schema = "fetch_day date, update_id bigint, date string, code string, origin string, change_no bigint"
    return StoredTable(
        spark, path, schema, key=["fetch_day", "update_id"], part=FETCH_MONTH_EXPR
    )


def progress_table(spark: SparkSession, path: str) -> StoredTable:
    schema = "fetch_day date, date string, n_updates bigint, n_api bigint, n_companies bigint"
    return StoredTable(
        spark, path, schema, key=["fetch_day", "date"], part=FETCH_MONTH_EXPR
    )


def open_record_highs_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table with one row per record high, regardless of how many viewers are alerted."""
    schema = "code string, date string, stored_high double, change_no bigint"
    return StoredTable(spark, path, schema, key=FACT_KEY, part="date")


def alerts_table(spark: SparkSession, path: str) -> StoredTable:
    schema = "viewer_id bigint, code string, date string, stored_high double"
    return StoredTable(spark, path, schema, key=["viewer_id", *FACT_KEY], part="date")


def stream_to_store(
    feed_df: DataFrame,
    watchlist_df: DataFrame,
    store: RevenueStore,
    quarantine: StoredTable,
    checkpoint_dir: str,
    metrics: StoredTable | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge the feed into the store and keep the optional ``metrics`` table consistent with a full recomputation."""

    def process_batch(updates_df: DataFrame) -> None:
        merge_updates(store, quarantine, updates_df, watchlist_df, metrics)

    query = run_stream(feed_df, process_batch, checkpoint_dir, trigger_interval)
    if metrics:
        refresh_metrics(metrics, store)
    return query


def follow_first_filings(
    feed_df: DataFrame,
    first_filings: StoredTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep the earliest update per company and month. An earlier update that arrives late replaces the stored row."""

    def process_batch(updates_df: DataFrame) -> None:
        earliest_df = materialize(get_first_updates(updates_df))
        first_filings.upsert(
            filter_new_or_earlier(
                earliest_df, first_filings.read(first_filings.parts_of(earliest_df))
            )
        )

    return run_stream(feed_df, process_batch, checkpoint_dir, trigger_interval)


def follow_progress(
    feed_df: DataFrame,
    seen_updates: StoredTable,
    progress: StoredTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact daily counts of updates and companies by incrementally adding each batch's new updates."""

    def process_batch(updates_df: DataFrame) -> None:
        incoming_df = materialize(get_daily_updates(updates_df))
        days = [day for (day,) in incoming_df.select("fetch_day").distinct().collect()]
        if not days:
            return
        months = {str(day.replace(day=1)) for day in days}
        day_filter = f"fetch_day IN ({', '.join(f'DATE {str(day)!r}' for day in days)})"
        _append_new_rows(
            seen_updates, incoming_df, seen_updates.read(months).filter(day_filter)
        )
        if seen_updates.version > _get_last_processed_change(progress):
            seen_df = seen_updates.read(months).filter(day_filter)
            is_pending = col("change_no") > _get_last_processed_change(progress)
            totals_df = accumulate_daily_progress(
                seen_df.filter(is_pending),
                seen_df.filter(~is_pending),
                progress.read(months),
            )
            progress.replace(totals_df, months, change_no=seen_updates.version)

    return run_stream(feed_df, process_batch, checkpoint_dir, trigger_interval)


def follow_record_alerts(
    feed_df: DataFrame,
    facts_df: DataFrame,
    favorites_df: DataFrame,
    record_highs: StoredTable,
    alerts: StoredTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Alert each viewer once when a favorite company reports a new month at or above its stored record high.

    The feed reports the same record high many times. Only the first batch that contains it fans it out to viewers.
    """
    stored_highs_df = materialize(get_stored_highs(facts_df))
    subscriptions_df = materialize(
        favorites_df.select("viewer_id", "code").dropna().distinct()
    )
    hot_keys = find_hot_keys(subscriptions_df, ["code"])

    def process_batch(updates_df: DataFrame) -> None:
        incoming_df = materialize(find_new_record_highs(updates_df, stored_highs_df))
        if months := record_highs.parts_of(incoming_df):
            _append_new_rows(record_highs, incoming_df, record_highs.read(months))
        if record_highs.version > _get_last_processed_change(alerts):
            pending_df = record_highs.read(months).filter(
                col("change_no") > _get_last_processed_change(alerts)
            )
            alerts.append(
                salted_join_with_hot_keys(
                    subscriptions_df, pending_df, ["code"], "viewer_id", hot_keys
                ),
                change_no=record_highs.version,
            )

    return run_stream(feed_df, process_batch, checkpoint_dir, trigger_interval)


def _append_new_rows(
    table: StoredTable, incoming_df: DataFrame, existing_df: DataFrame
) -> None:
    table.append(
        incoming_df.join(existing_df, table.key, "left_anti").withColumn(
            "change_no", lit(table.version + 1)
        )
    )


def _get_last_processed_change(table: StoredTable) -> int:
    return table.progress.get("change_no", 0)
