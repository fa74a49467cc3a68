"""DuckDB SQL for the final output tables of the update feed's streaming jobs."""

from revtide.plans.collection_sql import STORE_UPSERT_SQL
from revtide.plans.feed_sql import VALID_UPDATES_SQL
from revtide.plans.growth_sql import REVENUE_METRICS_SQL

REFRESHED_METRICS_SQL = f"""
WITH merged AS MATERIALIZED ({STORE_UPSERT_SQL})
SELECT * FROM ({REVENUE_METRICS_SQL.replace("revenue_history", "merged")})
"""

FIRST_FILINGS_SQL = f"""
SELECT date, code, fetched_at AS first_seen_at, update_id, origin, revenue FROM ({VALID_UPDATES_SQL})
QUALIFY row_number() OVER (PARTITION BY date, code ORDER BY fetched_at, update_id) = 1
"""

FILING_PROGRESS_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS fetch_day, date, count(*) AS n_updates, count(*) FILTER (origin = 'api') AS n_api,
       count(DISTINCT code) AS n_companies
FROM ({VALID_UPDATES_SQL}) GROUP BY ALL
"""

RECORD_ALERTS_SQL = f"""
WITH records AS (SELECT code, max(date) AS last_date, max(revenue) AS stored_high FROM revenue_history GROUP BY code),
qualifying AS (
    SELECT DISTINCT code, date, stored_high FROM ({VALID_UPDATES_SQL}) JOIN records USING (code)
    WHERE date > last_date AND revenue >= stored_high
)
SELECT DISTINCT viewer_id, code, date, stored_high FROM qualifying JOIN favorites USING (code)
"""
