"""Queries that parse raw pages, API responses and watchlist documents into tables."""

from pyspark.sql import DataFrame, SparkSession

from revtide.jobs.upkeep import open_filing_quarantine, quarantine_rejects
from revtide.operators import answers, pages, watchlist
from revtide.sources.inputs import read_table
from revtide.sources.workspace import make_temp_path


def page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the usable pages to text, with their encoding, month, market and host."""
    return pages.decode_pages(_read_usable_pages(spark, data_dir))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per HTML table cell position in the usable pages, resolving nested tables and spans."""
    return pages.extract_table_cells(_read_usable_pages(spark, data_dir))


def listing_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distinct table headers and their missing columns, to detect changes in the site's layout."""
    return pages.summarize_listing_layouts(_read_usable_pages(spark, data_dir))


def filing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the valid company rows from all pages, casting each published column to its type."""
    return pages.extract_filing_rows(_read_usable_pages(spark, data_dir)).select(
        *pages.ROW_POSITION, "run_id", "date", "market", *pages.COLUMN_LABELS
    )


def filing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the pages and rows rejected during extraction and return them with their rejection reasons."""
    quarantine = open_filing_quarantine(spark, make_temp_path(spark, "filing-rejects"))
    quarantine_rejects(quarantine, read_table(spark, data_dir, "raw_pages"))
    return quarantine.read()


def mirror_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which host served each listing in each run, to monitor how often the primary host fails."""
    return pages.summarize_mirror_usage(_read_usable_pages(spark, data_dir))


def page_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per run, month, market and company, falling back from the primary host to its mirror."""
    return pages.extract_page_revenue(_read_usable_pages(spark, data_dir))


def api_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract revenue, in thousands of NTD, from each run's API responses up to its first quota error."""
    return answers.extract_api_revenue(read_table(spark, data_dir, "raw_api"))


def api_run_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred unit of each run's API responses and the maximum revenue after rescaling."""
    return answers.summarize_run_units(api_revenue(spark, data_dir))


def api_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each API request."""
    return answers.compute_api_coverage(read_table(spark, data_dir, "raw_api"))


def watchlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse companies from the submitted watchlist documents, keeping the last entry for each code."""
    return watchlist.get_submitted_companies(
        read_table(spark, data_dir, "watchlist_files")
    )


def watchlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies added, removed or changed by the submitted watchlist."""
    current = watchlist.get_watched_companies(read_table(spark, data_dir, "watchlist"))
    return watchlist.diff_watchlists(current, watchlist_scan(spark, data_dir))


def _read_usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.filter_usable_pages(read_table(spark, data_dir, "raw_pages"))
