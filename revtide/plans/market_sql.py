"""DuckDB SQL for the ranking and market queries. Expects views named after the input tables."""

from revtide.plans.dashboard_sql import COMPANIES_SQL
from revtide.plans.growth_sql import REVENUE_METRICS_SQL, YEAR_AGO_BASE_SQL

YOY_RANKING_SQL = f"""
SELECT code, CAST(row_number() OVER (ORDER BY yoy DESC NULLS LAST, code) AS INTEGER) AS rank, date,
       coalesce(name_ko, '') || '(' || code || ')' AS label, yoy, mom, h.revenue / 1e6 AS revenue_billions, record
FROM ({REVENUE_METRICS_SQL}) JOIN revenue_history h USING (code, date)
WHERE date = (SELECT max(date) FROM revenue_history)
"""

SIZE_RANKING_SQL = f"""
SELECT code, CAST(row_number() OVER (ORDER BY size DESC, code) AS INTEGER) AS rank, date AS last_date, size AS revenue
FROM ({COMPANIES_SQL})
"""

RANKING_HISTORY_SQL = f"""
WITH ranked AS (
    SELECT date, code, yoy,
           CAST(row_number() OVER (PARTITION BY date ORDER BY yoy DESC NULLS LAST, code) AS INTEGER) AS rank
    FROM ({REVENUE_METRICS_SQL})
)
SELECT a.*, b.rank AS prev_rank
FROM ranked a
LEFT JOIN ranked b ON b.code = a.code AND b.date = strftime(CAST(a.date || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

GROUPED_HISTORY_SQL = f"""
SELECT h.date, h.code, h.revenue, h.base, c.sector_group
FROM ({YEAR_AGO_BASE_SQL}) h JOIN ({COMPANIES_SQL}) c USING (code)
"""

GROUP_GROWTH_LEADERS_SQL = f"""
SELECT date, sector_group,
       CAST(row_number() OVER (PARTITION BY date, sector_group ORDER BY yoy DESC, code) AS INTEGER) AS rank,
       code, revenue, yoy
FROM (SELECT *, (revenue / base - 1) * 100 AS yoy FROM ({GROUPED_HISTORY_SQL}) WHERE base > 0)
QUALIFY rank <= 5
"""

GROUP_GROWTH_SQL = f"""
WITH grouped AS ({GROUPED_HISTORY_SQL})
SELECT date, sector_group, count(*) AS n_companies, sum(revenue) AS revenue, count(base) AS n_comparable,
       (sum(revenue) FILTER (base IS NOT NULL) / nullif(sum(base), 0) - 1) * 100 AS yoy
FROM (SELECT * FROM grouped UNION ALL SELECT * REPLACE ('ALL' AS sector_group) FROM grouped)
GROUP BY date, sector_group
"""

MARKET_BREADTH_SQL = f"""
SELECT date, count(*) AS n_companies, count(*) FILTER (yoy >= 0) AS n_up, count(*) FILTER (yoy < 0) AS n_down,
       count(*) FILTER (yoy IS NULL) AS n_unknown, count(*) FILTER (record) AS n_records, median(yoy) AS median_yoy
FROM ({REVENUE_METRICS_SQL}) GROUP BY date
"""
