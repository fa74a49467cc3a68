"""Check that every query expressible in SQL matches its reference SQL run on DuckDB."""

import pytest

from revtide.plans import (
    audits,
    audits_sql,
    collection,
    collection_sql,
    dashboard,
    dashboard_sql,
    extraction,
    extraction_sql,
    feed,
    feed_sql,
    growth,
    growth_sql,
    market,
    market_sql,
    planning,
    planning_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql, running_ahead

SQL_BY_QUERY = {
    collection.store_upsert: collection_sql.STORE_UPSERT_SQL,
    collection.watchlist_sync: collection_sql.WATCHLIST_SYNC_SQL,
    collection.csv_export: collection_sql.CSV_EXPORT_SQL,
    collection.analyze_and_export: collection_sql.EXPORTED_SERIES_SQL,
    collection.publish_outputs: collection_sql.PUBLISHED_OUTPUTS_SQL,
    collection.backfill_companies: collection_sql.BACKFILL_REPORT_SQL,
    extraction.api_revenue: extraction_sql.API_REVENUE_SQL,
    extraction.api_run_units: extraction_sql.API_RUN_UNITS_SQL,
    extraction.api_coverage: extraction_sql.API_COVERAGE_SQL,
    extraction.watchlist_scan: extraction_sql.WATCHLIST_SCAN_SQL,
    extraction.watchlist_changes: extraction_sql.WATCHLIST_CHANGES_SQL,
    planning.missing_months: planning_sql.MISSING_MONTHS_SQL,
    planning.fetch_manifest: planning_sql.FETCH_MANIFEST_SQL,
    planning.api_request_plan: planning_sql.API_REQUEST_PLAN_SQL,
    planning.month_spine: planning_sql.MONTH_SPINE_SQL,
    planning.missing_company_months: planning_sql.MISSING_COMPANY_MONTHS_SQL,
    growth.revenue_metrics: growth_sql.REVENUE_METRICS_SQL,
    growth.calendar_metrics: growth_sql.CALENDAR_METRICS_SQL,
    growth.ytd_growth: growth_sql.YTD_GROWTH_SQL,
    growth.record_highs: growth_sql.RECORD_HIGHS_SQL,
    growth.growth_streaks: growth_sql.GROWTH_STREAKS_SQL,
    growth.new_year_growth: growth_sql.NEW_YEAR_GROWTH_SQL,
    growth.period_growth: growth_sql.PERIOD_GROWTH_SQL,
    growth.seasonal_index: growth_sql.SEASONAL_INDEX_SQL,
    growth.gap_filled_series: growth_sql.GAP_FILLED_SERIES_SQL,
    growth.smoothed_revenue: growth_sql.SMOOTHED_REVENUE_SQL,
    market.yoy_ranking: market_sql.YOY_RANKING_SQL,
    market.size_ranking: market_sql.SIZE_RANKING_SQL,
    market.ranking_history: market_sql.RANKING_HISTORY_SQL,
    market.group_growth_leaders: market_sql.GROUP_GROWTH_LEADERS_SQL,
    market.group_growth: market_sql.GROUP_GROWTH_SQL,
    market.market_breadth: market_sql.MARKET_BREADTH_SQL,
    dashboard.store_summary: dashboard_sql.STORE_SUMMARY_SQL,
    dashboard.group_counts: dashboard_sql.GROUP_COUNTS_SQL,
    dashboard.company_listing: dashboard_sql.COMPANY_LISTING_SQL,
    dashboard.favorites_listing: dashboard_sql.FAVORITES_LISTING_SQL,
    dashboard.grouped_listing: dashboard_sql.GROUPED_LISTING_SQL,
    dashboard.viewer_sidebar: dashboard_sql.VIEWER_SIDEBAR_SQL,
    dashboard.card_and_table_views: dashboard_sql.CARD_AND_TABLE_VIEWS_SQL,
    dashboard.latest_kpis: dashboard_sql.LATEST_KPIS_SQL,
    dashboard.recent_months: dashboard_sql.RECENT_MONTHS_SQL,
    dashboard.available_years: dashboard_sql.AVAILABLE_YEARS_SQL,
    dashboard.company_lookup: dashboard_sql.COMPANY_LOOKUP_SQL,
    dashboard.trend_views: dashboard_sql.TREND_VIEWS_SQL,
    dashboard.seasonality_pivot: dashboard_sql.SEASONALITY_PIVOT_SQL,
    audits.unit_error_audit: audits_sql.UNIT_ERROR_AUDIT_SQL,
    audits.series_gaps: audits_sql.SERIES_GAPS_SQL,
    audits.stale_companies: audits_sql.STALE_COMPANIES_SQL,
    audits.alignment_drift: audits_sql.ALIGNMENT_DRIFT_SQL,
    feed.update_triage: feed_sql.UPDATE_TRIAGE_SQL,
    feed.late_filer_loss: feed_sql.LATE_FILER_LOSS_SQL,
    feed.revision_history: feed_sql.REVISION_HISTORY_SQL,
    feed.revenue_as_known: feed_sql.REVENUE_AS_KNOWN_SQL,
    feed.filing_punctuality: feed_sql.FILING_PUNCTUALITY_SQL,
    feed.frequent_codes_approx: feed_sql.FREQUENT_CODES_SQL,
    streams.stream_upsert: collection_sql.STORE_UPSERT_SQL,
    streams.stream_metrics_refresh: streams_sql.REFRESHED_METRICS_SQL,
    streams.stream_first_filings: streams_sql.FIRST_FILINGS_SQL,
    streams.stream_filing_progress: streams_sql.FILING_PROGRESS_SQL,
    streams.stream_record_alerts: streams_sql.RECORD_ALERTS_SQL,
}


@pytest.fixture(scope="module")
def result_of(spark, any_dir):
    with running_ahead(spark, any_dir, SQL_BY_QUERY) as get_result:
        yield get_result


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_schema_and_rows_match_reference_sql(result_of, any_dir, empty_dir, query):
    actual = result_of(query)
    expected = run_sql(any_dir, SQL_BY_QUERY[query])
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0 or any_dir == empty_dir
