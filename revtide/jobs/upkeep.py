"""Maintenance jobs that modify stored tables outside collector runs.

Every job here is idempotent: what it writes depends only on the data, so rerunning it with the same input is a no-op.
That also makes them safe as streaming batch handlers, where a micro-batch may be redelivered after a restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from revtide.operators.audits import compute_repairs
from revtide.operators.backfill import (
    build_backfill_report,
    validate_requests,
    filter_requested_revenue,
)
from revtide.operators.merging import filter_new_or_later
from revtide.operators.metrics import build_metrics_table
from revtide.operators.pages import (
    ROW_POSITION,
    filing_rejects,
    extract_filing_rows,
    filter_usable_pages,
)
from revtide.operators.updates import (
    updates_to_facts,
    get_latest_facts,
    validate_and_deduplicate,
)
from revtide.operators.watchlist import sync_facts
from revtide.schemas import FACT_KEY, INPUT_SCHEMAS
from revtide.session import run_concurrently
from revtide.sources.tables import RevenueStore, StoredTable
from revtide.sources.workspace import materialize

# A company's metrics depend on its full history, so the table is bucketed by company. Increase for a larger store.
METRICS_BUCKETS = 32

METRICS_SCHEMA = (
    "code string, date string, revenue double, mom double, yoy double, ma3 double, ttm double, ttm_yoy double, "
    "cum double, cum_yoy double, record boolean"
)
REJECTS_SCHEMA = "page_id bigint, table_idx int, row_idx int, run_id bigint, reason string, code_text string, revenue_text string"


def open_update_quarantine(spark: SparkSession, path: str) -> StoredTable:
    """Open the quarantine table of invalid updates, each with its rejection ``reason``."""
    schema = f"{INPUT_SCHEMAS['revenue_updates']}, reason string"
    return StoredTable(
        spark, path, schema, key=["update_id"], part="trunc(fetched_at, 'month')"
    )


def open_filing_quarantine(spark: SparkSession, path: str) -> StoredTable:
    """Open the quarantine table of pages and table rows rejected during extraction."""
    return StoredTable(spark, path, REJECTS_SCHEMA, key=ROW_POSITION, part="reason")


def open_metrics_table(
    spark: SparkSession, path: str, num_buckets: int = METRICS_BUCKETS
) -> StoredTable:
    """Open the table of growth metrics, which has one row per row of the store."""
    return StoredTable(
        spark,
        path,
        METRICS_SCHEMA,
        key=FACT_KEY,
        part=f"pmod(xxhash64(code), {num_buckets:d})",
    )


def open_repair_log(spark: SparkSession, path: str) -> StoredTable:
    """Open the audit log of repaired rows, each with its old and new revenue and the ``repair`` type."""
    schema = "date string, code string, old_revenue double, new_revenue double, repair string"
    return StoredTable(spark, path, schema, key=FACT_KEY, part="left(date, 4)")


def quarantine_rejects(quarantine: StoredTable, raw_pages: DataFrame) -> None:
    quarantine.insert_unseen(filing_rejects(raw_pages))


def merge_updates(
    store: RevenueStore,
    quarantine: StoredTable,
    updates: DataFrame,
    watchlist: DataFrame,
    metrics: StoredTable | None = None,
) -> None:
    """Quarantine invalid updates, and upsert the latest valid update for each watchlist company and month.

    A ``metrics`` table that was up to date with the store is refreshed incrementally. A stale one, e.g. after a
    failure between the two writes, is fully rebuilt.
    """
    was_up_to_date = metrics and _is_up_to_date(metrics, store)
    validated = materialize(validate_and_deduplicate(updates))
    valid = validated.filter(col("reason").isNull())
    _, changed = run_concurrently(
        store.spark,
        lambda: quarantine.insert_unseen(validated.dropna(subset="reason")),
        lambda: store.upsert(
            filter_new_or_later(
                updates_to_facts(valid, watchlist), store.read(store.parts_of(valid))
            )
        ),
    )
    if was_up_to_date:
        _refresh_changed_buckets(metrics, store, changed)
    elif metrics:
        refresh_metrics(metrics, store)


def sync_watchlist(store: RevenueStore, watchlist: DataFrame) -> None:
    """Rewrite the store with only the watchlist companies, using their current display names and sectors."""
    store.replace(sync_facts(store.read(), watchlist))


def backfill(
    store: RevenueStore, requests: DataFrame, updates: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Insert missing requested months from the update feed, and report the result of each request.

    Existing rows are never modified. The report compares the store before and after this call.
    """
    validated_requests = materialize(validate_requests(requests, watchlist))
    facts_before = store.facts()
    store.insert_unseen(
        filter_requested_revenue(
            get_latest_facts(updates, watchlist), validated_requests
        )
    )
    return build_backfill_report(validated_requests, facts_before, store.facts())


def repair_store(
    store: RevenueStore, repair_log: StoredTable, raw_pages: DataFrame
) -> None:
    """Repair revenue restated by later filings or inflated by failed unit detection, and log every change.

    The log is written ahead of the store. Repairs are computed against the original values, with logged changes
    reverted, so one repair never triggers or suppresses another, and no value is changed twice.
    """

    def join_repair_log(revenue_col: str) -> DataFrame:
        joined = store.read().join(repair_log.read(), list(FACT_KEY), "left")
        return joined.withColumn("is_logged", col("revenue") == col(revenue_col))

    original_revenue = when(col("is_logged"), col("old_revenue")).otherwise(
        col("revenue")
    )
    unrepaired = join_repair_log("new_revenue").select(
        *FACT_KEY, original_revenue.alias("revenue")
    )
    repair_log.insert_unseen(
        compute_repairs(extract_filing_rows(filter_usable_pages(raw_pages)), unrepaired)
    )
    store.upsert(
        join_repair_log("old_revenue")
        .filter("is_logged")
        .withColumn("revenue", col("new_revenue"))
    )


def refresh_metrics(metrics: StoredTable, store: RevenueStore) -> None:
    """Rebuild the metrics table unless it is already up to date with the store."""
    if not _is_up_to_date(metrics, store):
        metrics.replace(build_metrics_table(store.facts()), store_state=store.state)


def _is_up_to_date(metrics: StoredTable, store: RevenueStore) -> bool:
    return (
        store.state is not None and metrics.progress.get("store_state") == store.state
    )


def _refresh_changed_buckets(
    metrics: StoredTable, store: RevenueStore, changed: DataFrame
) -> None:
    """Recompute the buckets with changed rows. Each holds its companies' full history, so the store isn't read."""
    if _is_up_to_date(metrics, store):
        return
    buckets = metrics.parts_of(changed)
    columns = (*FACT_KEY, "revenue")
    unchanged = (
        metrics.read(buckets)
        .select(*columns)
        .join(changed, list(FACT_KEY), "left_anti")
    )
    metrics.replace(
        build_metrics_table(unchanged.unionByName(changed.select(*columns))),
        buckets,
        store_state=store.state,
    )
