"""DuckDB SQL for the update feed queries. Expects views named after the input tables."""

from revtide.plans.planning_sql import DUE_MONTH_SQL

VALID_UPDATES_SQL = """
SELECT DISTINCT * FROM revenue_updates
WHERE regexp_full_match(code, '[0-9]{4,6}') AND regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])')
  AND isfinite(revenue)
"""

LATEST_WATCHED_SQL = f"""
SELECT * FROM ({VALID_UPDATES_SQL}) WHERE code IN (SELECT code FROM watchlist)
QUALIFY row_number() OVER (PARTITION BY date, code ORDER BY fetched_at DESC, update_id DESC) = 1
"""

UPDATE_TRIAGE_SQL = f"""
SELECT DISTINCT update_id, u.date, u.code,
       CASE WHEN regexp_full_match(u.code, '[0-9]{{4,6}}') IS NOT TRUE THEN 'bad_code'
            WHEN regexp_full_match(u.date, '[0-9]{{4}}-(0[1-9]|1[0-2])') IS NOT TRUE THEN 'bad_date'
            WHEN isfinite(u.revenue) IS NOT TRUE THEN 'bad_revenue'
            WHEN u.code NOT IN (SELECT code FROM watchlist WHERE code IS NOT NULL) THEN 'unwatched'
            WHEN u.date > strftime({DUE_MONTH_SQL.format(day="fetched_at")}, '%Y-%m') THEN 'not_due'
            WHEN u.date NOT IN (SELECT date FROM revenue_history) THEN 'new_month'
            WHEN h.code IS NULL THEN 'late_filer'
            WHEN h.revenue <> u.revenue THEN 'correction'
            ELSE 'unchanged'
       END AS verdict
FROM revenue_updates u LEFT JOIN revenue_history h ON h.date = u.date AND h.code = u.code
"""

LATE_FILER_LOSS_SQL = f"""
WITH stored AS (SELECT date, count(*) AS n_stored, sum(revenue) AS stored_revenue FROM revenue_history GROUP BY date),
lost AS (
    SELECT date, count(*) FILTER (h.revenue IS NULL) AS n_missed, sum(u.revenue) FILTER (h.revenue IS NULL) AS missed,
           count(*) FILTER (h.revenue <> u.revenue) AS n_corrected
    FROM ({LATEST_WATCHED_SQL}) u LEFT JOIN revenue_history h USING (date, code) GROUP BY date
)
SELECT date, n_stored, stored_revenue, coalesce(n_missed, 0) AS n_missed, coalesce(missed, 0) AS missed_revenue,
       coalesce(n_corrected, 0) AS n_corrected
FROM stored LEFT JOIN lost USING (date)
"""

REVISION_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *,
           revenue IS DISTINCT FROM lag(revenue) OVER (PARTITION BY date, code ORDER BY fetched_at, update_id) AS fresh
    FROM ({VALID_UPDATES_SQL})
),
numbered AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY date, code ORDER BY fetched_at, update_id) AS n FROM marked
)
SELECT date, code, CAST(n AS INTEGER) AS version, min(revenue) AS revenue, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY date, code ORDER BY n) AS valid_to, count(*) AS n_updates
FROM numbered GROUP BY date, code, n
"""

REVENUE_AS_KNOWN_SQL = f"""
SELECT request_id, r.code, date, revenue, update_id
FROM view_requests r LEFT JOIN ({VALID_UPDATES_SQL}) u ON u.code = r.code AND u.fetched_at <= r.requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date DESC, fetched_at DESC, update_id DESC) = 1
"""

FILING_PUNCTUALITY_SQL = f"""
WITH valid AS ({VALID_UPDATES_SQL}),
months AS (
    SELECT code,
           greatest(date_diff('day', TRY_CAST(date || '-10' AS DATE) + INTERVAL 1 MONTH, min(fetched_at)), 0) AS late
    FROM valid
    WHERE date >= (SELECT strftime(date_trunc('month', min(fetched_at)) - INTERVAL 1 MONTH, '%Y-%m') FROM valid)
    GROUP BY code, date
)
SELECT code, count(*) AS n_months, count(*) FILTER (late > 0) AS n_late, CAST(max(late) AS INTEGER) AS max_days_late
FROM months GROUP BY code
"""

FREQUENT_CODES_SQL = """
SELECT code, count(*) AS n_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM revenue_updates WHERE regexp_full_match(code, '[0-9]{4,6}') GROUP BY code
QUALIFY 200 * n_rows >= total_rows
"""
