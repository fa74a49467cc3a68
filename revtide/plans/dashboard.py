"""Queries for the dashboard's company list, KPI cards, charts and table."""

from pyspark.sql import DataFrame, SparkSession

from revtide.operators import companies, dashboard
from revtide.sources.inputs import read_history, read_table


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's row count, company count, and first and last month."""
    return companies.summarize_store(read_history(spark, data_dir))


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies in each sector group."""
    return companies.count_companies_by_group(read_history(spark, data_dir))


def company_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List companies by sector group, largest first, with their latest growth and a freshness indicator."""
    return dashboard.build_company_listing(read_history(spark, data_dir))


def favorites_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each viewer's favorite companies, largest first."""
    return dashboard.build_favorites_listing(
        read_table(spark, data_dir, "favorites"), read_history(spark, data_dir)
    )


def grouped_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shared sidebar: all viewers' favorites, followed by each sector group, with counts."""
    return dashboard.build_grouped_listing(
        read_history(spark, data_dir), read_table(spark, data_dir, "favorites")
    )


def viewer_sidebar(
    spark: SparkSession, data_dir: str, viewer_id: int | None = None
) -> DataFrame:
    """Build one viewer's full sidebar in display order. Defaults to the viewer with the most favorites."""
    facts = read_history(spark, data_dir)
    favorites = read_table(spark, data_dir, "favorites")
    viewer_id = (
        dashboard.find_viewer_with_most_favorites(favorites, facts)
        if viewer_id is None
        else viewer_id
    )
    return dashboard.build_viewer_sidebar(facts, favorites, viewer_id)


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest metrics and their trend directions for the KPI cards."""
    return dashboard.get_latest_kpis(read_history(spark, data_dir))


def recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's last 24 reported months."""
    return dashboard.get_recent_months(read_history(spark, data_dir))


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable start years for each company."""
    return dashboard.get_available_years(read_history(spark, data_dir))


def company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the company names, ticker and sector for the heading of each view request."""
    return dashboard.lookup_companies(
        read_table(spark, data_dir, "view_requests"), read_history(spark, data_dir)
    )


def trend_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend chart for each view request, using the requested start month and unit."""
    return dashboard.build_trend_views(
        read_table(spark, data_dir, "view_requests"), read_history(spark, data_dir)
    )


def card_and_table_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI cards and the table of the last 24 reported months for each view request, in the requested unit."""
    return dashboard.build_card_and_table_views(
        read_table(spark, data_dir, "view_requests"), read_history(spark, data_dir)
    )


def seasonality_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seasonality chart for each view request: revenue by year and calendar month."""
    return dashboard.build_seasonality_views(
        read_table(spark, data_dir, "view_requests"), read_history(spark, data_dir)
    )
