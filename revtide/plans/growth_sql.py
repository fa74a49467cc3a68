"""DuckDB SQL for the growth queries. Expects views named after the input tables."""

HISTORY_SQL = "SELECT *, CAST(date || '-01' AS DATE) AS day FROM revenue_history"

YTD_GROWTH_SQL = f"""
WITH running AS (
    SELECT code, date, day, sum(revenue) OVER w AS cum, CAST(count(*) OVER w AS INTEGER) AS n_months
    FROM ({HISTORY_SQL})
    WINDOW w AS (PARTITION BY code, year(day) ORDER BY day)
)
SELECT a.code, a.date, a.cum, a.n_months, b.cum AS cum_prev, (a.cum / nullif(b.cum, 0) - 1) * 100 AS cum_yoy,
       coalesce(a.n_months = month(a.day) AND b.n_months = month(a.day), false) AS ytd_comparable
FROM running a LEFT JOIN running b ON b.code = a.code AND b.day = a.day - INTERVAL 1 YEAR
"""

REVENUE_METRICS_SQL = f"""
WITH measured AS (
    SELECT code, date, revenue,
           (revenue / nullif(lag(revenue, 1) OVER w, 0) - 1) * 100 AS mom,
           (revenue / nullif(lag(revenue, 12) OVER w, 0) - 1) * 100 AS yoy,
           CASE WHEN row_number() OVER w >= 3 THEN sum(revenue) OVER (w ROWS 2 PRECEDING) / 3 END AS ma3,
           CASE WHEN row_number() OVER w >= 12 THEN sum(revenue) OVER (w ROWS 11 PRECEDING) END AS ttm,
           revenue >= max(revenue) OVER w AS record
    FROM revenue_history
    WINDOW w AS (PARTITION BY code ORDER BY date)
)
SELECT code, date, revenue, mom, yoy, ma3, ttm,
       (ttm / nullif(lag(ttm, 12) OVER (PARTITION BY code ORDER BY date), 0) - 1) * 100 AS ttm_yoy,
       cum, cum_yoy, record
FROM measured JOIN ({YTD_GROWTH_SQL}) USING (code, date)
"""

CALENDAR_METRICS_SQL = f"""
WITH history AS ({HISTORY_SQL}),
measured AS (
    SELECT code, date, day, revenue,
           CASE WHEN count(*) OVER three = 3 THEN sum(revenue) OVER three / 3 END AS ma3,
           CASE WHEN count(*) OVER twelve = 12 THEN sum(revenue) OVER twelve END AS ttm,
           revenue >= max(revenue) OVER (PARTITION BY code ORDER BY day) AS record
    FROM history
    WINDOW three AS (PARTITION BY code ORDER BY day RANGE INTERVAL 2 MONTH PRECEDING),
           twelve AS (PARTITION BY code ORDER BY day RANGE INTERVAL 11 MONTH PRECEDING)
)
SELECT a.code, a.date, a.revenue,
       (a.revenue / nullif(m.revenue, 0) - 1) * 100 AS mom, (a.revenue / nullif(y.revenue, 0) - 1) * 100 AS yoy,
       a.ma3, a.ttm, (a.ttm / nullif(y.ttm, 0) - 1) * 100 AS ttm_yoy, c.cum, c.cum_yoy, a.record
FROM measured a
JOIN ({YTD_GROWTH_SQL}) c ON c.code = a.code AND c.date = a.date
LEFT JOIN measured m ON m.code = a.code AND m.day = a.day - INTERVAL 1 MONTH
LEFT JOIN measured y ON y.code = a.code AND y.day = a.day - INTERVAL 1 YEAR
"""

YEAR_AGO_BASE_SQL = f"""
SELECT a.*, b.revenue AS base, b.date AS base_date
FROM ({HISTORY_SQL}) a LEFT JOIN ({HISTORY_SQL}) b ON b.code = a.code AND b.day = a.day - INTERVAL 1 YEAR
"""

RECORD_HIGHS_SQL = f"""
SELECT code, date, revenue, lag(date) OVER w AS prev_date, lag(revenue) OVER w AS prev_revenue,
       CAST(date_diff('month', lag(day) OVER w, day) AS INTEGER) AS months_since
FROM ({HISTORY_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM revenue_history b WHERE b.code = a.code AND b.date < a.date AND b.revenue > a.revenue)
WINDOW w AS (PARTITION BY code ORDER BY date)
"""

GROWTH_STREAKS_SQL = f"""
WITH growing AS (
    SELECT code, date, year(day) * 12 + month(day) - row_number() OVER (PARTITION BY code ORDER BY day) AS streak
    FROM ({YEAR_AGO_BASE_SQL})
    WHERE base > 0 AND revenue > base
)
SELECT code, min(date) AS first_month, max(date) AS last_month, CAST(count(*) AS INTEGER) AS n_months,
       max(date) = (SELECT max(date) FROM revenue_history) AS ongoing
FROM growing GROUP BY code, streak
"""

NEW_YEAR_GROWTH_SQL = f"""
WITH years AS (
    SELECT code, CAST(year(day) AS INTEGER) AS year,
           max(revenue) FILTER (month(day) = 1) AS jan, max(revenue) FILTER (month(day) = 2) AS feb
    FROM ({HISTORY_SQL}) GROUP BY ALL
)
SELECT a.code, a.year, a.jan + a.feb AS revenue, ((a.jan + a.feb) / nullif(b.jan + b.feb, 0) - 1) * 100 AS yoy,
       (a.jan / nullif(b.jan, 0) - 1) * 100 AS jan_yoy, (a.feb / nullif(b.feb, 0) - 1) * 100 AS feb_yoy
FROM years a LEFT JOIN years b ON b.code = a.code AND b.year = a.year - 1
WHERE a.jan IS NOT NULL AND a.feb IS NOT NULL
"""

PERIOD_GROWTH_SQL = f"""
WITH spans AS (
    SELECT code, CAST(year(day) AS INTEGER) AS year, 'Q' || quarter(day) AS span, sum(revenue) AS revenue,
           CAST(count(*) AS INTEGER) AS n_months, count(*) = 3 AS complete
    FROM ({HISTORY_SQL}) GROUP BY ALL
    UNION ALL
    SELECT code, CAST(year(day) AS INTEGER), 'FY', sum(revenue), CAST(count(*) AS INTEGER), count(*) = 12
    FROM ({HISTORY_SQL}) GROUP BY ALL
)
SELECT a.*, CASE WHEN a.complete AND b.complete THEN (a.revenue / nullif(b.revenue, 0) - 1) * 100 END AS yoy
FROM spans a LEFT JOIN spans b ON b.code = a.code AND b.span = a.span AND b.year = a.year - 1
"""

SEASONAL_INDEX_SQL = f"""
WITH usable AS (
    SELECT code, year(day) AS year, avg(revenue) AS mean
    FROM ({HISTORY_SQL}) GROUP BY ALL HAVING count(*) = 12 AND min(revenue) > 0
)
SELECT h.code, CAST(month(day) AS INTEGER) AS month, median(revenue / mean) AS factor,
       CAST(count(*) AS INTEGER) AS n_years
FROM ({HISTORY_SQL}) h JOIN usable u ON u.code = h.code AND u.year = year(h.day)
GROUP BY ALL HAVING count(*) >= 3
"""

GAP_FILLED_SERIES_SQL = f"""
WITH history AS ({HISTORY_SQL}),
months AS (
    SELECT code, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 MONTH)) AS DATE) AS day
    FROM history GROUP BY code
)
SELECT m.code, strftime(m.day, '%Y-%m') AS date,
       CASE WHEN a.day = m.day THEN a.revenue
            ELSE a.revenue
                 + (b.revenue - a.revenue) * date_diff('month', a.day, m.day) / date_diff('month', a.day, b.day)
       END AS revenue,
       a.day <> m.day AS filled
FROM months m
ASOF JOIN history a ON a.code = m.code AND a.day <= m.day
ASOF JOIN history b ON b.code = m.code AND b.day >= m.day
"""

SMOOTHED_REVENUE_SQL = """
SELECT code, date, revenue,
       list_reduce(list(revenue) OVER (PARTITION BY code ORDER BY date), lambda line, x: 0.5 * x + 0.5 * line)
           AS smoothed
FROM revenue_history
"""
