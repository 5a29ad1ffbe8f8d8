"""DuckDB queries for the final tables of the `streams` backfills that do not parse HTML."""

from partdemand.plans import demand_sql, inventory_sql
from partdemand.plans.shared_sql import OFFERS

STREAM_INVENTORY = f"SELECT * EXCLUDE (row_no) FROM ({inventory_sql.RATE_INVENTORY})"

STREAM_DEMAND_SCORES = demand_sql.SCORE_DEMAND

STREAM_CURRENT_STOCK = f"""
WITH {OFFERS}
SELECT part_id, row_no, captured_at, quantity, mfg, company, country FROM current_offers
"""

STREAM_REQUEST_WINDOWS = """
SELECT part_id, window_start, window_start + INTERVAL 7 DAY AS window_end,
       count(DISTINCT request_id) AS requests
FROM (
    SELECT *, (requested_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]))::TIMESTAMP AS window_start
    FROM watchlist
    WHERE part_id <> ''
)
GROUP BY part_id, window_start
HAVING requests >= 3
"""

STREAM_CAPTURE_SESSIONS = """
WITH captures AS (
    SELECT *, captured_at - lag(captured_at) OVER (PARTITION BY page_key ORDER BY captured_at)
                  AS silence
    FROM (SELECT DISTINCT * FROM snapshots WHERE kind = 'listing')
)
SELECT page_key AS listing_url, min(captured_at) AS first_at, max(captured_at) AS last_at,
       count(*) AS page_count, count(*) FILTER (html IS NULL OR html = '') AS blank_pages
FROM (
    SELECT *, count(*) FILTER (silence >= INTERVAL 120 SECOND)
                  OVER (PARTITION BY page_key ORDER BY captured_at) AS session_no
    FROM captures
)
GROUP BY page_key, session_no
"""

STREAM_REQUEST_FULFILMENT = """
SELECT request_id, watchlist.part_id, requested_at, min(captured_at) AS served_at
FROM watchlist
LEFT JOIN (SELECT DISTINCT part_id, captured_at FROM offers) visits
    ON visits.part_id = watchlist.part_id
    AND captured_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
WHERE watchlist.part_id <> ''
GROUP BY ALL
"""
