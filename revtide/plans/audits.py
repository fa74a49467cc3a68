"""Data quality checks on the sources and the store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revtide.operators import audits, companies
from revtide.plans import extraction
from revtide.session import run_concurrently
from revtide.sources.inputs import read_history


def reported_growth_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported growth percentages that are inconsistent with the amounts in the same filing."""
    return audits.find_growth_mismatches(extraction.filing_rows(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest revenue per company and month between the listing pages and the API."""
    source_queries = (
        partial(query, spark, data_dir)
        for query in (extraction.page_revenue, extraction.api_revenue)
    )
    return audits.reconcile_sources(*run_concurrently(spark, *source_queries))


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored revenue values that later filings restate in their comparison columns."""
    return audits.find_restated_months(
        extraction.filing_rows(spark, data_dir), read_history(spark, data_dir)
    )


def unit_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored revenue values that appear to be 1,000 times too large."""
    return audits.find_suspected_unit_errors(read_history(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months within each company's history."""
    return audits.find_series_gaps(read_history(spark, data_dir))


def stale_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that are missing from the monthly report because they have no data for the latest month."""
    return companies.find_stale_companies(read_history(spark, data_dir))


def alignment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where gaps cause growth computed with a row-based lag to use the wrong base month."""
    return audits.find_alignment_drift(read_history(spark, data_dir))
