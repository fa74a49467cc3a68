"""DuckDB reference queries for the output of the batch jobs that don't read listing pages."""

from revtide.plans.dashboard_sql import COMPANIES_SQL
from revtide.plans.extraction_sql import WATCHED_COMPANIES_SQL
from revtide.plans.feed_sql import LATEST_WATCHED_SQL
from revtide.plans.growth_sql import REVENUE_METRICS_SQL
from revtide.plans.market_sql import SIZE_RANKING_SQL
from revtide.plans.planning_sql import MONTH_SPINE_SQL

STORE_UPSERT_SQL = f"""
WITH latest AS ({LATEST_WATCHED_SQL})
SELECT date, code, CASE WHEN origin = 'api' THEN w.name_zh ELSE u.name_zh END AS name_zh,
       CASE WHEN origin = 'api' THEN w.market ELSE u.market END AS market, revenue, name_ko, sector
FROM latest u JOIN ({WATCHED_COMPANIES_SQL}) w USING (code)
UNION ALL
SELECT date, code, name_zh, market, revenue, name_ko, sector FROM revenue_history ANTI JOIN latest USING (date, code)
"""

WATCHLIST_SYNC_SQL = f"""
SELECT date, code, h.name_zh, h.market, revenue, w.name_ko, w.sector
FROM revenue_history h JOIN ({WATCHED_COMPANIES_SQL}) w USING (code)
"""

BACKFILL_REPORT_SQL = f"""
WITH accepted AS (
    SELECT backfill_id FROM backfill_requests SEMI JOIN watchlist USING (code)
    WHERE start_month IS NULL OR regexp_full_match(start_month, '[0-9]{{4}}-(0[1-9]|1[0-2])')
),
months AS (
    SELECT backfill_id, date, h.revenue AS stored, CASE WHEN h.revenue IS NULL THEN u.revenue END AS loaded
    FROM ({MONTH_SPINE_SQL}) JOIN accepted USING (backfill_id)
    LEFT JOIN revenue_history h USING (code, date) LEFT JOIN ({STORE_UPSERT_SQL}) u USING (code, date)
)
SELECT backfill_id, code,
       CASE WHEN backfill_id NOT IN (FROM accepted) THEN 'rejected' WHEN count(stored) = count(date) THEN 'up_to_date'
            WHEN count(loaded) = 0 THEN 'no_data' ELSE 'loaded' END AS outcome,
       count(date) AS n_wanted, count(stored) AS n_stored, count(loaded) AS n_loaded,
       n_wanted - n_stored - n_loaded AS n_missing, coalesce(sum(loaded), 0) AS loaded_revenue
FROM backfill_requests LEFT JOIN months USING (backfill_id) GROUP BY backfill_id, code
"""

PUBLISHED_OUTPUTS_SQL = f"""
SELECT output, code, date,
       CASE WHEN output = 'json' THEN CAST(printf('%.0f', revenue) AS DOUBLE) ELSE revenue END AS revenue,
       coalesce(name_ko, '') AS name_ko, coalesce(sector, '') AS sector,
       '2026-07-14 21:00 KST' AS generated_at, max(date) OVER () AS latest_month
FROM ({WATCHLIST_SYNC_SQL}), (VALUES ('parquet'), ('csv'), ('json')) outputs (output)
"""

CSV_EXPORT_SQL = """
SELECT date, code, nullif(name_zh, '') AS name_zh, nullif(market, '') AS market, revenue,
       nullif(name_ko, '') AS name_ko, nullif(sector, '') AS sector
FROM revenue_history
"""

# printf rounds half to even on a double's exact value.
EXPORTED_SERIES_SQL = f"""
SELECT code, CAST(row_number() OVER (PARTITION BY code ORDER BY m.date) - 1 AS INTEGER) AS pos, rank AS company_rank,
       coalesce(name_ko, '') AS name_ko, coalesce(name_zh, '') AS name_zh, coalesce(market, '') AS market,
       coalesce(sector, '') AS sector, m.date, CAST(printf('%.0f', m.revenue) AS BIGINT) AS revenue,
       CAST(printf('%.1f', yoy) AS DOUBLE) AS yoy, CAST(printf('%.1f', mom) AS DOUBLE) AS mom,
       CAST(printf('%.0f', ma3) AS BIGINT) AS ma3, CAST(printf('%.0f', ttm) AS BIGINT) AS ttm,
       CAST(printf('%.1f', cum_yoy) AS DOUBLE) AS cum_yoy, record,
       '2026-07-13 21:00 KST' AS generated_at, '천 NTD' AS unit, (SELECT max(date) FROM revenue_history) AS latest_month
FROM ({REVENUE_METRICS_SQL}) m JOIN ({COMPANIES_SQL}) USING (code) JOIN ({SIZE_RANKING_SQL}) USING (code)
"""
