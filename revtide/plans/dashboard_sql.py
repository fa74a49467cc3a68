"""DuckDB SQL for the dashboard queries. Expects views named after the input tables."""

from revtide.plans.growth_sql import REVENUE_METRICS_SQL

COMPANIES_SQL = """
SELECT *,
       coalesce(nullif(name_ko, ''), name_zh, '') AS display_name,
       CAST(printf('%.0f', revenue) AS BIGINT) AS size,
       CASE WHEN sector LIKE '%메모리%' AND sector NOT LIKE '%컨트롤러%' THEN 1
            WHEN regexp_matches(sector, '파운드리|화합물') THEN 2
            WHEN regexp_matches(sector, '팹리스|IP|컨트롤러') THEN 3
            WHEN regexp_matches(sector, 'OSAT') THEN 4
            WHEN regexp_matches(sector, '서버|EMS|ODM') THEN 5
            ELSE 6
       END AS group_rank,
       ['메모리', '파운드리', '팹리스(비메모리)', '후공정(OSAT)', 'AI서버 / EMS', '기타'][group_rank] AS sector_group
FROM revenue_history
QUALIFY date = max(date) OVER (PARTITION BY code)
"""

STORE_SUMMARY_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT code) AS n_companies, min(date) AS first_month, max(date) AS last_month
FROM revenue_history
"""

GROUP_COUNTS_SQL = f"SELECT sector_group, group_rank, count(*) AS n_companies FROM ({COMPANIES_SQL}) GROUP BY ALL"

COMPANY_LISTING_SQL = f"""
SELECT code, sector_group, group_rank,
       CAST(row_number() OVER (PARTITION BY group_rank ORDER BY size DESC, code) AS INTEGER) AS list_rank,
       display_name, date AS last_date, yoy, date = (SELECT max(date) FROM revenue_history) AS is_new
FROM ({COMPANIES_SQL}) JOIN ({REVENUE_METRICS_SQL}) USING (code, date)
"""

FAVORITES_LISTING_SQL = f"""
SELECT viewer_id, code,
       CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY size DESC, code) AS INTEGER) AS list_rank,
       count(*) OVER (PARTITION BY viewer_id) AS n_favorites, l.display_name, last_date, yoy, is_new
FROM (SELECT DISTINCT viewer_id, code FROM favorites)
JOIN ({COMPANY_LISTING_SQL}) l USING (code)
JOIN ({COMPANIES_SQL}) USING (code)
"""

GROUPED_LISTING_SQL = f"""
WITH entries AS (
    SELECT 0 AS group_rank, '★ 즐겨찾기' AS heading, code, size
    FROM ({COMPANIES_SQL}) WHERE code IN (SELECT code FROM favorites)
    UNION ALL
    SELECT group_rank, sector_group, code, size FROM ({COMPANIES_SQL})
)
SELECT e.group_rank, heading, count(*) OVER (PARTITION BY heading) AS n_companies,
       CAST(row_number() OVER (PARTITION BY heading ORDER BY size DESC, code) AS INTEGER) AS list_rank,
       code, display_name, last_date, yoy, is_new
FROM entries e JOIN ({COMPANY_LISTING_SQL}) USING (code)
"""

VIEWER_SIDEBAR_SQL = f"""
WITH stars AS ({FAVORITES_LISTING_SQL}), listed AS ({COMPANY_LISTING_SQL}),
viewer AS (SELECT viewer_id FROM stars GROUP BY viewer_id ORDER BY count(*) DESC, viewer_id LIMIT 1),
own AS (SELECT code, list_rank FROM stars JOIN viewer USING (viewer_id)),
entries AS (
    SELECT '★ 즐겨찾기' AS sector_group, code, 0 AS group_rank, list_rank FROM own
    UNION ALL
    SELECT sector_group, code, group_rank, list_rank FROM listed
)
SELECT (FROM viewer) AS viewer_id, e.sector_group, code,
       CAST(row_number() OVER (ORDER BY e.group_rank, e.list_rank) AS INTEGER) AS position, e.group_rank, e.list_rank,
       count(*) OVER (PARTITION BY e.group_rank) AS n_in_group, code IN (SELECT code FROM own) AS starred,
       display_name, yoy, is_new
FROM entries e JOIN listed USING (code)
"""

LATEST_KPIS_SQL = f"""
SELECT code, date, revenue, yoy, mom, cum_yoy, ttm, ttm_yoy, record,
       CASE WHEN yoy >= 0 THEN 'up' WHEN yoy < 0 THEN 'dn' ELSE '' END AS yoy_dir,
       CASE WHEN mom >= 0 THEN 'up' WHEN mom < 0 THEN 'dn' ELSE '' END AS mom_dir,
       CASE WHEN cum_yoy >= 0 THEN 'up' WHEN cum_yoy < 0 THEN 'dn' ELSE '' END AS cum_yoy_dir,
       CASE WHEN ttm_yoy >= 0 THEN 'up' WHEN ttm_yoy < 0 THEN 'dn' ELSE '' END AS ttm_yoy_dir
FROM ({REVENUE_METRICS_SQL})
QUALIFY date = max(date) OVER (PARTITION BY code)
"""

RECENT_MONTHS_SQL = f"""
SELECT code, date, CAST(row_number() OVER (PARTITION BY code ORDER BY date DESC) AS INTEGER) AS recency,
       revenue, yoy, mom, cum_yoy, ttm, record
FROM ({REVENUE_METRICS_SQL})
QUALIFY recency <= 24
"""

CARD_AND_TABLE_VIEWS_SQL = f"""
WITH units (unit, divisor, unit_label) AS (VALUES ('b', 1e6, '십억 NTD'), ('e', 1e5, '억 NTD'), ('k', 1, '천 NTD'))
SELECT request_id, date, code, CAST(row_number() OVER (PARTITION BY request_id ORDER BY date DESC) AS INT) AS recency,
       unit_label, revenue / divisor AS revenue, yoy, mom, cum_yoy, ttm / divisor AS ttm,
       CASE WHEN recency = 1 THEN ttm_yoy END AS ttm_yoy, record
FROM view_requests r JOIN units ON coalesce(r.unit, 'b') = units.unit JOIN ({REVENUE_METRICS_SQL}) USING (code)
QUALIFY recency <= 24
"""

AVAILABLE_YEARS_SQL = """
SELECT code, CAST(left(date, 4) AS INTEGER) AS year, left(date, 4) || '-01' AS start_month,
       CAST(count(*) AS INTEGER) AS n_months
FROM revenue_history GROUP BY ALL
"""

COMPANY_LOOKUP_SQL = f"""
SELECT request_id, code, display_name, coalesce(name_zh, '') AS name_zh,
       code || CASE WHEN market = 'sii' THEN '.TW' ELSE '.TWO' END AS ticker,
       coalesce(sector, '') AS sector, date AS last_date
FROM view_requests JOIN ({COMPANIES_SQL}) USING (code)
"""

TREND_VIEWS_SQL = f"""
WITH requests AS (
    SELECT *, CASE coalesce(unit, 'b') WHEN 'b' THEN 1e6 WHEN 'e' THEN 1e5 WHEN 'k' THEN 1 END AS divisor
    FROM view_requests
)
SELECT request_id, date, code, revenue / divisor AS revenue, ma3 / divisor AS ma3, yoy, record
FROM requests JOIN ({REVENUE_METRICS_SQL}) USING (code)
WHERE divisor IS NOT NULL
QUALIFY start_month IS NULL OR date >= start_month OR NOT bool_or(date >= start_month) OVER (PARTITION BY request_id)
"""

SEASONALITY_PIVOT_SQL = f"""
SELECT request_id, CAST(left(date, 4) AS INTEGER) AS year, code,
       {", ".join(f"max(revenue) FILTER (right(date, 2) = '{month:02d}') AS m{month:02d}" for month in range(1, 13))}
FROM ({TREND_VIEWS_SQL}) GROUP BY ALL
"""
