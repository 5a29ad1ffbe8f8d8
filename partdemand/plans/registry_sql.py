"""DuckDB equivalents of the `registry` queries that do not require an HTML parser."""

_REGISTERED = """
registered AS (SELECT DISTINCT manufacturer FROM manufacturers WHERE manufacturer <> '')"""

ADD_MANUFACTURERS = """
SELECT manufacturer, bool_and(requested) AS added
FROM (
    SELECT manufacturer, false AS requested FROM manufacturers
    UNION ALL
    SELECT manufacturer, true FROM manufacturer_edits WHERE edit = 'add'
)
WHERE manufacturer <> ''
GROUP BY manufacturer
"""

DELETE_MANUFACTURERS = f"""
WITH {_REGISTERED}
SELECT manufacturer,
       EXISTS (FROM manufacturer_edits e
               WHERE e.edit = 'delete' AND e.manufacturer = r.manufacturer) AS deleted,
       (SELECT count(DISTINCT category) FROM categories c
        WHERE c.manufacturer = r.manufacturer) AS categories_kept
FROM registered r
"""

APPLY_MANUFACTURER_EDITS = f"""
WITH {_REGISTERED},
valid AS (
    SELECT DISTINCT * FROM manufacturer_edits WHERE edit IN ('add', 'delete') AND manufacturer <> ''
),
names AS (
    SELECT manufacturer, manufacturer IN (FROM registered) AS was_registered
    FROM (FROM registered UNION SELECT manufacturer FROM valid)
),
steps AS (
    SELECT *, edit = 'add' AS member_after,
           lag(edit = 'add', 1, was_registered) OVER (
               PARTITION BY manufacturer ORDER BY requested_at, edit_id) AS member_before
    FROM names LEFT JOIN valid USING (manufacturer)
)
SELECT manufacturer, was_registered,
       coalesce(last(member_after ORDER BY requested_at, edit_id), was_registered) AS is_registered,
       count(edit_id) AS edits,
       count(*) FILTER (member_after <> member_before) AS effective_edits
FROM steps
GROUP BY manufacturer, was_registered
"""

STORED_CATEGORIES = (
    "SELECT manufacturer, category, url, num_of_products FROM categories"
)

CATEGORY_URLS = "SELECT DISTINCT url FROM categories WHERE url IS NOT NULL"

CATEGORY_COVERAGE = """
WITH listings AS (
    SELECT url, max(num_of_products) AS advertised,
           (SELECT max(loaded_at) FROM catalog_rows WHERE listing_url = url) AS last_loaded_at
    FROM categories
    WHERE url IS NOT NULL
    GROUP BY url
)
SELECT url, advertised, last_loaded_at, count(DISTINCT product_id) AS stored_products,
       advertised - stored_products AS shortfall,
       CASE WHEN advertised > 0 THEN stored_products / advertised END AS coverage
FROM listings LEFT JOIN catalog_rows ON listing_url = url AND loaded_at = last_loaded_at
GROUP BY url, advertised, last_loaded_at
"""
