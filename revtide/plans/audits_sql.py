"""DuckDB reference queries for the store audits, run against views named after the input tables."""

from revtide.plans.dashboard_sql import COMPANIES_SQL
from revtide.plans.growth_sql import HISTORY_SQL, YEAR_AGO_BASE_SQL

UNIT_ERROR_AUDIT_SQL = """
WITH judged AS (
    SELECT code, date, revenue,
           median(revenue) FILTER (revenue > 0) OVER w AS baseline, count(*) FILTER (revenue > 0) OVER w AS n
    FROM revenue_history
    WINDOW w AS (PARTITION BY code ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT code, date, revenue, baseline, revenue / baseline AS ratio, revenue / 1000 AS suggested
FROM judged WHERE n >= 2 AND revenue >= 200 * baseline
"""

SERIES_GAPS_SQL = f"""
WITH neighbours AS (
    SELECT code, day AS before, lead(day) OVER (PARTITION BY code ORDER BY day) AS after FROM ({HISTORY_SQL})
),
months AS (SELECT DISTINCT day FROM ({HISTORY_SQL}))
SELECT code, strftime(before + INTERVAL 1 MONTH, '%Y-%m') AS gap_start,
       strftime(after - INTERVAL 1 MONTH, '%Y-%m') AS gap_end,
       CAST(date_diff('month', before, after) - 1 AS INTEGER) AS n_missing,
       CAST(n_missing - (SELECT count(*) FROM months WHERE day > before AND day < after) AS INTEGER) AS n_market_wide
FROM neighbours WHERE date_diff('month', before, after) > 1
"""

STALE_COMPANIES_SQL = f"""
SELECT code, display_name, date AS last_date,
       CAST(date_diff('month', CAST(date || '-01' AS DATE), (SELECT max(day) FROM ({HISTORY_SQL}))) AS INTEGER)
           AS months_behind
FROM ({COMPANIES_SQL}) WHERE date < (SELECT max(date) FROM revenue_history)
"""

ALIGNMENT_DRIFT_SQL = f"""
SELECT code, date, lag(date, 12) OVER w AS row_base, base_date AS calendar_base,
       (revenue / nullif(lag(revenue, 12) OVER w, 0) - 1) * 100 AS yoy_rows,
       (revenue / nullif(base, 0) - 1) * 100 AS yoy_calendar
FROM ({YEAR_AGO_BASE_SQL})
WINDOW w AS (PARTITION BY code ORDER BY date)
QUALIFY row_base IS DISTINCT FROM calendar_base
"""
