"""DuckDB equivalents of the `pages` queries that do not require an HTML parser."""

INGEST_SNAPSHOTS = """
SELECT DISTINCT kind, page_key, seq, captured_at,
       CASE WHEN kind NOT IN ('search', 'listing', 'offers', 'chart') THEN 'unknown_kind'
            WHEN page_key = '' THEN 'no_key'
            WHEN html IS NULL OR html = '' THEN 'no_html'
            ELSE 'stored' END AS outcome,
       strlen(html) AS html_bytes
FROM snapshots
"""

SCAN_SNAPSHOTS = """
SELECT DISTINCT kind, page_key, seq, captured_at, url, strlen(html) AS html_bytes
FROM snapshots
WHERE kind = 'listing'
"""

PAGES_FOR_KEYS = """
SELECT DISTINCT page_key, seq, captured_at, url
FROM snapshots
WHERE kind = 'listing' AND page_key IN (SELECT url FROM categories)
"""
