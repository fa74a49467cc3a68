"""Queries that plan data collection and dry-run pending collector runs without modifying the store."""

from pyspark.sql import DataFrame, SparkSession

from revtide.jobs.collector import read_landing
from revtide.operators import batches, pages, planning
from revtide.sources.inputs import read_history, read_table
from revtide.sources.workspace import materialize


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run, return the months that are due but missing from the store."""
    return planning.explode_target_months(_load_run_plans(spark, data_dir))


def fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page URLs to download for each run's missing months."""
    return planning.build_fetch_manifest(_load_run_plans(spark, data_dir))


def api_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the API requests that each run would send, one per watched company."""
    return planning.plan_api_requests(
        _load_run_plans(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def source_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which missing months each run fetched pages for, and whether the page source is considered blocked."""
    plans = materialize(_load_run_plans(spark, data_dir))
    target_pages = planning.filter_target_pages(
        pages.filter_usable_pages(read_table(spark, data_dir, "raw_pages")), plans
    )
    return planning.detect_source_outage(
        plans, pages.extract_page_revenue(target_pages)
    )


def run_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each landed run independently and return the rows it would add to the store."""
    plans = materialize(_load_run_plans(spark, data_dir))
    candidates = batches.build_candidates(
        read_landing(spark, data_dir), planning.filter_runs_with_targets(plans)
    )
    return batches.select_decided_revenue(
        candidates,
        batches.decide_runs_independently(
            batches.with_available_periods(plans, candidates)
        ),
    )


def run_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all landed runs in order and return the source each would use and the months it would load."""
    plans = materialize(_load_run_plans(spark, data_dir))
    candidates = batches.build_candidates(
        read_landing(spark, data_dir), planning.filter_runs_with_targets(plans)
    )
    return batches.describe_decisions(
        batches.decide_runs_sequentially(
            batches.with_available_periods(plans, candidates)
        )
    )


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each backfill request into one row per requested month."""
    return planning.build_month_spine(read_table(spark, data_dir, "backfill_requests"))


def missing_company_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watched company, return the months that are due but missing from the store."""
    watchlist = read_table(spark, data_dir, "watchlist")
    runs = read_table(spark, data_dir, "collector_runs")
    return planning.find_missing_company_months(
        watchlist, read_history(spark, data_dir, missing_ok=True), runs
    )


def _load_run_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "collector_runs")
    return planning.plan_runs(runs, read_history(spark, data_dir, missing_ok=True))
