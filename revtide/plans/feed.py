"""Queries on the update feed."""

from pyspark.sql import DataFrame, SparkSession

from revtide.operators import revisions, updates
from revtide.sources.inputs import read_history, read_table


def update_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each update by merge outcome: invalid, unwatched, not due, new, late, correction or unchanged."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return updates.classify_updates(
        _read_updates(spark, data_dir),
        watchlist,
        read_history(spark, data_dir, missing_ok=True),
    )


def late_filer_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per stored month, the late filings and corrections missed because the month was already closed."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return updates.compute_late_filer_loss(
        _read_updates(spark, data_dir), watchlist, read_history(spark, data_dir)
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each monthly revenue value with its validity interval (SCD Type 2)."""
    return revisions.build_revision_history(_read_updates(spark, data_dir))


def revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company's latest fetched revenue as of each view request's timestamp."""
    return revisions.get_revenue_as_of(
        read_table(spark, data_dir, "view_requests"), _read_updates(spark, data_dir)
    )


def filing_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and by how many days, each company's filings were first seen after the deadline."""
    return updates.compute_filing_punctuality(_read_updates(spark, data_dir))


def update_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct company count per source and month."""
    return updates.estimate_coverage(_read_updates(spark, data_dir))


def frequent_codes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the company codes that account for at least 0.5% of the feed's rows."""
    return updates.find_frequent_codes(_read_updates(spark, data_dir))


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_updates")
