"""DuckDB SQL for the JSON extraction queries. SQL cannot parse the HTML pages, so their tests use a plain parser."""

WATCHED_COMPANIES_SQL = """
SELECT * FROM watchlist WHERE code IS NOT NULL QUALIFY entry_no = max(entry_no) OVER (PARTITION BY code)
"""

WATCHLIST_SCAN_SQL = """
WITH documents AS (
    SELECT file_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.companies[*]') AS entries
    FROM watchlist_files
),
entries AS (SELECT file_id, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS pos FROM documents)
SELECT entry ->> 'code' AS code, entry ->> 'market' AS market, entry ->> 'name_zh' AS name_zh,
       entry ->> 'name_ko' AS name_ko, entry ->> 'sector' AS sector, file_id, CAST(pos AS INTEGER) AS pos
FROM entries WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY file_id DESC, pos DESC) = 1
"""

WATCHLIST_CHANGES_SQL = f"""
WITH a AS ({WATCHED_COMPANIES_SQL}),
b AS ({WATCHLIST_SCAN_SQL}),
compared AS (
    SELECT coalesce(a.code, b.code) AS code,
           CASE WHEN a.code IS NULL THEN 'added' WHEN b.code IS NULL THEN 'removed' ELSE 'changed' END AS change,
           concat_ws(',', CASE WHEN a.market IS DISTINCT FROM b.market THEN 'market' END,
                          CASE WHEN a.name_zh IS DISTINCT FROM b.name_zh THEN 'name_zh' END,
                          CASE WHEN a.name_ko IS DISTINCT FROM b.name_ko THEN 'name_ko' END,
                          CASE WHEN a.sector IS DISTINCT FROM b.sector THEN 'sector' END) AS fields
    FROM a FULL JOIN b ON a.code = b.code
)
SELECT code, change, CASE WHEN change = 'changed' THEN fields END AS changed_fields
FROM compared WHERE change <> 'changed' OR fields <> ''
"""

API_COVERAGE_SQL = """
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS answer FROM raw_api),
marked AS (
    SELECT *, min(response_id) FILTER (TRY_CAST(CAST(json_extract(answer, '$.status') AS VARCHAR) AS DOUBLE) = 402)
                  OVER (PARTITION BY run_id) AS quota_at
    FROM parsed
)
SELECT response_id, run_id, code,
       CASE WHEN response_id > quota_at THEN 'after_quota'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN response_id = quota_at THEN 'quota'
            WHEN json_array_length(answer, '$.data') > 0 THEN 'ok'
            ELSE 'empty'
       END AS outcome,
       CAST(CASE WHEN outcome = 'ok' THEN json_array_length(answer, '$.data') ELSE 0 END AS INTEGER) AS n_months
FROM marked
"""

API_FIGURES_SQL = f"""
WITH answers AS (
    SELECT response_id, run_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data[*]') AS data
    FROM raw_api WHERE response_id IN (SELECT response_id FROM ({API_COVERAGE_SQL}) WHERE outcome = 'ok')
),
elements AS (SELECT response_id, run_id, unnest(data) AS e, generate_subscripts(data, 1) - 1 AS pos FROM answers),
typed AS (
    SELECT *, e ->> 'stock_id' AS code, TRY_CAST(e ->> 'revenue' AS DOUBLE) AS revenue,
           TRY_CAST(e ->> 'revenue_year' AS DOUBLE) AS y, TRY_CAST(e ->> 'revenue_month' AS DOUBLE) AS m
    FROM elements
)
SELECT response_id, CAST(pos AS INTEGER) AS pos, run_id,
       printf('%04d-%02d', CAST(y AS INTEGER), CAST(m AS INTEGER)) AS date, code, revenue
FROM typed
WHERE code IS NOT NULL AND isfinite(revenue)
  AND y BETWEEN 1 AND 9999 AND y = floor(y) AND m BETWEEN 1 AND 12 AND m = floor(m)
"""

API_REVENUE_SQL = f"""
SELECT response_id, pos, run_id, date, code,
       CASE WHEN rescaled THEN revenue / 1000 ELSE revenue END AS revenue, rescaled
FROM (SELECT *, max(revenue) OVER (PARTITION BY run_id) > 1e10 AS rescaled FROM ({API_FIGURES_SQL}))
"""

API_RUN_UNITS_SQL = f"""
SELECT run_id, rescaled, count(*) AS n_figures, max(revenue) AS max_revenue FROM ({API_REVENUE_SQL}) GROUP BY ALL
"""
