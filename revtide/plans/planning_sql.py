"""DuckDB SQL for the planning queries that don't read raw pages. Expects views named after the input tables."""

# Start date of the latest reporting month that is due as of the given day.
DUE_MONTH_SQL = "date_trunc('month', {day}) - to_months(CASE WHEN day({day}) >= 10 THEN 1 ELSE 2 END)"

MISSING_MONTHS_SQL = f"""
WITH wanted AS (
    SELECT run_id, {DUE_MONTH_SQL.format(day="started_at")} AS due,
           unnest(generate_series(CAST(coalesce(backfill_from, '2019-01') || '-01' AS DATE), due, INTERVAL 1 MONTH))
               AS month
    FROM collector_runs
)
SELECT run_id, strftime(month, '%Y-%m') AS date,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY month) AS INTEGER) AS target_no,
       strftime(due, '%Y-%m') AS due_month
FROM wanted WHERE strftime(month, '%Y-%m') NOT IN (SELECT date FROM revenue_history)
"""

FETCH_MANIFEST_SQL = f"""
SELECT run_id,
       concat(host, '/nas/t21/', market, '/t21sc03_', CAST(left(date, 4) AS INTEGER) - 1911, '_',
              CAST(right(date, 2) AS INTEGER), '_', suffix, '.html') AS url,
       date, market, market_rank, host_rank, suffix
FROM ({MISSING_MONTHS_SQL}) JOIN collector_runs USING (run_id),
     (VALUES ('sii', 0), ('otc', 1)) markets (market, market_rank),
     (VALUES ('https://filings.example', 0), ('https://mirror.example', 1)) hosts (host, host_rank),
     (VALUES ('0'), ('1')) suffixes (suffix)
WHERE source_mode IS DISTINCT FROM 'api'
"""

API_REQUEST_PLAN_SQL = f"""
WITH starts AS (
    SELECT run_id, CAST(min(date) || '-01' AS DATE) AS start_date
    FROM ({MISSING_MONTHS_SQL}) JOIN collector_runs USING (run_id)
    WHERE source_mode IS DISTINCT FROM 'pages' GROUP BY run_id
),
codes AS (
    SELECT code, CAST(row_number() OVER (ORDER BY min(entry_no)) AS INTEGER) AS request_no
    FROM watchlist WHERE code IS NOT NULL GROUP BY code
)
SELECT run_id, code, request_no, start_date FROM starts, codes
"""

MONTH_SPINE_SQL = f"""
WITH requests AS (
    SELECT *, {DUE_MONTH_SQL.format(day="requested_on")} AS due, coalesce(start_month, '2019-01') AS start
    FROM backfill_requests
),
months AS (
    SELECT *, unnest(generate_series(TRY_CAST(start || '-01' AS DATE), due, INTERVAL 1 MONTH)) AS month
    FROM requests WHERE regexp_full_match(start, '[0-9]{{4}}-(0[1-9]|1[0-2])')
)
SELECT backfill_id, strftime(month, '%Y-%m') AS date, code,
       CAST(row_number() OVER (PARTITION BY backfill_id ORDER BY month) AS INTEGER) AS month_no,
       strftime(due, '%Y-%m') AS due_month
FROM months
"""

MISSING_COMPANY_MONTHS_SQL = f"""
WITH newest AS (SELECT {DUE_MONTH_SQL.format(day="max(started_at)")} AS due FROM collector_runs),
months AS (
    SELECT strftime(unnest(generate_series(DATE '2019-01-01', due, INTERVAL 1 MONTH)), '%Y-%m') AS date FROM newest
)
SELECT code, date, date IN (SELECT date FROM revenue_history) AS month_closed
FROM (SELECT code, date FROM watchlist, months WHERE code IS NOT NULL EXCEPT SELECT code, date FROM revenue_history)
"""
