"""Queries that run a batch job end to end on a copy of the store and read back its output."""

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from revtide.functions.text import null_to_empty
from revtide.jobs.analyzer import analyze, publish, refresh
from revtide.jobs.collector import (
    CORRECTIONS,
    LATE_FILERS,
    CollectOptions,
    collect,
    merge_runs,
    read_landing,
)
from revtide.jobs.upkeep import (
    backfill,
    merge_updates,
    open_repair_log,
    repair_store,
    sync_watchlist,
    open_update_quarantine,
)
from revtide.operators.dashboard import explode_series
from revtide.operators.watchlist import sync_facts
from revtide.schemas import API, FACT_COLUMNS, FACT_KEY, FACT_SCHEMA, PAGES
from revtide.sources.editions import Export
from revtide.sources.exports import read_csv, read_series, write_csv
from revtide.sources.inputs import read_history, read_table
from revtide.sources.tables import RevenueStore
from revtide.sources.workspace import make_temp_path

# Default export timestamp, fixed so that query results are reproducible.
REPORT_TIME = datetime(2026, 7, 13, 12, 0, tzinfo=UTC)


def collect_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store's missing months for watched companies from the listing pages, falling back to the API."""
    return _run_collection(spark, data_dir, CollectOptions())


def collect_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of an empty store from the runs in the landing zone."""
    temp_dir = make_temp_path(spark, "collect")
    store = RevenueStore(spark, f"{temp_dir}/store")
    collect(store, read_landing(spark, data_dir), Export(spark, f"{temp_dir}/csv"))
    return store.facts()


def collect_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect from the listing pages only."""
    return _run_collection(spark, data_dir, CollectOptions(source=PAGES))


def collect_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect from the JSON API only, for environments where the listing pages are blocked."""
    return _run_collection(spark, data_dir, CollectOptions(source=API))


def collect_all_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all companies, including those not on the watchlist."""
    return _run_collection(spark, data_dir, CollectOptions(all_companies=True))


def collect_late_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect by company and month, so that late filings are inserted into months that are already stored."""
    _, store = _create_temp_store(spark, data_dir)
    merge_runs(store, read_landing(spark, data_dir), CollectOptions(admit=LATE_FILERS))
    return store.facts()


def collect_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect with corrections, overwriting stored values with those from the latest run."""
    _, store = _create_temp_store(spark, data_dir)
    merge_runs(store, read_landing(spark, data_dir), CollectOptions(admit=CORRECTIONS))
    return store.facts()


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid update for each watched company and month into the store."""
    temp_dir, store = _create_temp_store(spark, data_dir)
    updates = read_table(spark, data_dir, "revenue_updates")
    watchlist = read_table(spark, data_dir, "watchlist")
    merge_updates(
        store,
        open_update_quarantine(spark, f"{temp_dir}/quarantine"),
        updates,
        watchlist,
    )
    return store.facts()


def watchlist_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unwatched companies from the store and refresh the display names and sectors of the rest."""
    _, store = _create_temp_store(spark, data_dir)
    sync_watchlist(store, read_table(spark, data_dir, "watchlist"))
    return store.facts()


def backfill_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the requested months from the update feed and report the outcome of each request."""
    _, store = _create_temp_store(spark, data_dir)
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("backfill_requests", "revenue_updates", "watchlist")
    )
    return backfill(store, *inputs)


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct restatements and unit errors, and return the store with each change's old revenue and repair type."""
    temp_dir, store = _create_temp_store(spark, data_dir)
    repair_log = open_repair_log(spark, f"{temp_dir}/repairs")
    repair_store(store, repair_log, read_table(spark, data_dir, "raw_pages"))
    return (
        store.facts()
        .join(repair_log.read(), list(FACT_KEY), "left")
        .select(*FACT_COLUMNS, "old_revenue", "repair")
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as CSV for spreadsheets."""
    temp_dir = make_temp_path(spark, "csv")
    write_csv(read_history(spark, data_dir), temp_dir)
    return read_csv(spark, temp_dir)


def analyze_and_export(
    spark: SparkSession, data_dir: str, generated_at: datetime = REPORT_TIME
) -> DataFrame:
    """Publish the dashboard JSON and return it as one row per company and month, with the header fields as columns."""
    export = Export(spark, make_temp_path(spark, "dashboard"))
    header = analyze(read_history(spark, data_dir), export, generated_at)
    series, _ = read_series(spark, export.current)
    header_columns = {
        name: lit(header[name]).cast("string")
        for name in ("generated_at", "unit", "latest_month")
    }
    return explode_series(series).withColumns(header_columns)


def refresh_and_report(
    spark: SparkSession, data_dir: str, generated_at: datetime = REPORT_TIME
) -> DataFrame:
    """Run the scheduled refresh: collect, republish the exports, and rank companies by growth in the latest month."""
    temp_dir, store = _create_temp_store(spark, data_dir)
    csv_output = Export(spark, f"{temp_dir}/csv")
    dashboard_output = Export(spark, f"{temp_dir}/dashboard")
    return refresh(
        store, read_landing(spark, data_dir), csv_output, dashboard_output, generated_at
    )


def publish_outputs(
    spark: SparkSession, data_dir: str, generated_at: datetime = REPORT_TIME
) -> DataFrame:
    """Publish the store, republish it a day later synced to the current watchlist, and return each output's rows."""
    export = Export(spark, make_temp_path(spark, "outputs"))
    facts = read_history(spark, data_dir)
    publish(facts, export, generated_at)
    synced_facts = sync_facts(facts, read_table(spark, data_dir, "watchlist"))
    header = publish(synced_facts, export, generated_at + timedelta(days=1))
    outputs = {
        "parquet": spark.read.schema(FACT_SCHEMA).parquet(f"{export.current}/store"),
        "csv": read_csv(spark, f"{export.current}/csv"),
        "json": explode_series(read_series(spark, export.current)[0]),
    }
    attribute_columns = [
        null_to_empty(name).alias(name) for name in ("name_ko", "sector")
    ]
    header_columns = [
        lit(header[name]).cast("string").alias(name)
        for name in ("generated_at", "latest_month")
    ]
    columns = (
        "code",
        "date",
        col("revenue").cast("double"),
        *attribute_columns,
        *header_columns,
    )
    labeled_outputs = (
        df.select(lit(name).alias("output"), *columns) for name, df in outputs.items()
    )
    return reduce(DataFrame.union, labeled_outputs)


def _create_temp_store(spark: SparkSession, data_dir: str) -> tuple[str, RevenueStore]:
    temp_dir = make_temp_path(spark, "collect")
    return temp_dir, RevenueStore(
        spark,
        f"{temp_dir}/store",
        initial=read_history(spark, data_dir, missing_ok=True),
    )


def _run_collection(
    spark: SparkSession, data_dir: str, options: CollectOptions
) -> DataFrame:
    temp_dir, store = _create_temp_store(spark, data_dir)
    collect(
        store,
        read_landing(spark, data_dir, options.source),
        Export(spark, f"{temp_dir}/csv"),
        options,
    )
    return store.facts()
