"""DuckDB SQL for the `catalog` queries that have exact results and need no HTML parsing."""

from partdemand.plans.shared_sql import OFFERS, PRODUCTS, SCORES, SERIES, price

APPEND_CATALOG_LOADS = "SELECT * FROM catalog_rows"

UPSERT_CATALOG = """
SELECT DISTINCT * EXCLUDE (loaded_at), min(loaded_at) OVER product AS first_loaded_at,
       max(loaded_at) OVER product AS last_loaded_at
FROM catalog_rows
WINDOW product AS (PARTITION BY listing_url, product_id)
QUALIFY loaded_at = last_loaded_at
"""

PUBLISH_CATALOG_DOCUMENTS = f"""
SELECT DISTINCT listing_url, product_id, loaded_at, mfr_part, product_model, product_name,
       part_status, supplier, price, if(price IS NULL, price_text, NULL) AS price_text,
       loaded_at < date_trunc('month', max(loaded_at) OVER ()) AS seen_after_stop
FROM (SELECT *, {price('price_text')} AS price FROM catalog_rows)
"""

PARSE_PRICES = f"""
SELECT DISTINCT listing_url, product_id, loaded_at, price_text, {price('price_text')} AS price
FROM catalog_rows
"""

CATALOG_PRICE_HISTORY = """
WITH loads AS (
    SELECT *, row_number() OVER (PARTITION BY listing_url, product_id ORDER BY loaded_at)
            - row_number() OVER (PARTITION BY listing_url, product_id, price_text, part_status
                                 ORDER BY loaded_at) AS island
    FROM (SELECT DISTINCT * FROM catalog_rows)
)
SELECT listing_url, product_id, min(loaded_at) AS valid_from,
       lead(min(loaded_at)) OVER (
           PARTITION BY listing_url, product_id ORDER BY min(loaded_at)) AS valid_to,
       price_text, part_status, count(*) AS loads
FROM loads
GROUP BY listing_url, product_id, price_text, part_status, island
"""

CATALOG_LOAD_CHANGES = """
WITH loads AS (
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY listing_url ORDER BY loaded_at DESC) AS age
    FROM catalog_rows
    QUALIFY count(DISTINCT loaded_at) OVER (PARTITION BY listing_url) > 1
)
SELECT listing_url, product_id,
       CASE WHEN was.age IS NULL THEN 'added' WHEN now.age IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       was.product_model AS old_model, now.product_model AS new_model,
       was.price_text AS old_price_text, now.price_text AS new_price_text,
       was.part_status AS old_status, now.part_status AS new_status
FROM (FROM loads WHERE age = 2) was
FULL JOIN (FROM loads WHERE age = 1) now USING (listing_url, product_id)
WHERE change_type <> 'changed' OR old_model IS DISTINCT FROM new_model
   OR old_price_text IS DISTINCT FROM new_price_text OR old_status IS DISTINCT FROM new_status
"""

SUPPLIER_PRICE_INDEX = f"""
WITH priced AS (SELECT DISTINCT *, {price('price_text')} AS price FROM catalog_rows WHERE price > 0)
SELECT now.supplier, date_trunc('month', now.loaded_at)::DATE AS month_start, count(*) AS compared,
       count(*) FILTER (now.price > was.price) AS raised,
       count(*) FILTER (now.price < was.price) AS lowered,
       geomean(now.price / was.price) - 1 AS price_change
FROM priced now
ASOF JOIN priced was ON was.listing_url = now.listing_url AND was.product_id = now.product_id
    AND was.loaded_at < now.loaded_at
WHERE now.supplier <> ''
GROUP BY ALL
"""

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE carried AS (
    SELECT DISTINCT product_id, nullif(product_model, '') AS model
    FROM catalog_rows
    WHERE product_id <> ''
),
reachable AS (
    SELECT product_id, product_id AS reached FROM carried
    UNION
    SELECT reachable.product_id, other.product_id
    FROM reachable
    JOIN carried own ON own.product_id = reached
    JOIN carried other ON other.model = own.model
),
members AS (SELECT product_id, min(reached) AS group_id FROM reachable GROUP BY product_id)
SELECT DISTINCT product_id, group_id,
       count(DISTINCT product_id) OVER (PARTITION BY group_id) AS group_products,
       count(DISTINCT model) OVER (PARTITION BY group_id) AS group_models
FROM members JOIN carried USING (product_id)
"""

WATCHLIST_FROM_CATALOG = f"""
WITH {PRODUCTS}
SELECT product_model AS part_id, count(DISTINCT listing_url) AS listings,
       EXISTS (FROM watchlist WHERE watchlist.part_id = product_model) AS already_watched
FROM products
WHERE product_model <> ''
GROUP BY product_model
"""

RATED_CATALOG = f"""
WITH {PRODUCTS}, {SCORES}, {OFFERS},
stock AS (
    SELECT part_id, count(DISTINCT company) AS brokers, sum(units)::BIGINT AS units
    FROM current_offers
    GROUP BY part_id
)
SELECT listing_url, product_id, product_model, part_status, price, rating,
       coalesce(brokers, 0) AS brokers, coalesce(units, 0) AS units
FROM products
LEFT JOIN scores ON scores.part_id = nullif(product_model, '')
LEFT JOIN stock ON stock.part_id = nullif(product_model, '')
"""

HOTTEST_PARTS_PER_CATEGORY = f"""
WITH {PRODUCTS}, {SCORES},
members AS (
    SELECT DISTINCT manufacturer, category, part_id, rating
    FROM categories JOIN products ON listing_url = url JOIN scores ON part_id = product_model
    WHERE manufacturer IS NOT NULL AND category IS NOT NULL AND part_id <> '' AND rating > 0
)
SELECT manufacturer, category, part_id,
       row_number() OVER (PARTITION BY manufacturer, category
                          ORDER BY round(rating, 6) DESC, part_id)::INT AS place,
       rating
FROM members
QUALIFY place <= 3
"""

MANUFACTURER_DEMAND_ROLLUP = f"""
WITH {PRODUCTS}, {SCORES},
members AS (
    SELECT 'status' AS grain, supplier, part_status, product_model FROM products
    UNION SELECT 'supplier', supplier, NULL, product_model FROM products
    UNION SELECT 'total', NULL, NULL, product_model FROM products
)
SELECT grain, supplier, part_status, count(*) AS models, count(rating) AS rated_models,
       count(*) FILTER (round(rating, 6) > 1) AS hot_models, avg(rating) AS mean_rating
FROM members LEFT JOIN scores ON part_id = product_model
WHERE product_model <> ''
GROUP BY ALL
"""

RETIREMENT_DEMAND_SHIFT = f"""
WITH {SERIES},
retired AS (
    SELECT product_model AS part_id, min(loaded_at)::DATE AS retired_on
    FROM (
        SELECT * FROM (SELECT DISTINCT * FROM catalog_rows)
        WHERE product_id <> '' AND part_status <> ''
        QUALIFY part_status <> 'Active' AND 'Active' = lag(part_status) OVER (
            PARTITION BY listing_url, product_id ORDER BY loaded_at)
    )
    WHERE product_model <> ''
    GROUP BY product_model
),
market AS (
    SELECT retired_on, avg(searches) FILTER (search_date >= retired_on)
                     / nullif(avg(searches) FILTER (search_date < retired_on), 0) AS market_lift
    FROM (SELECT DISTINCT retired_on FROM retired)
    JOIN series ON search_date BETWEEN retired_on - 28 AND retired_on + 27
    GROUP BY retired_on
)
SELECT retired.part_id, retired_on,
       avg(searches) FILTER (search_date < retired_on) AS mean_before,
       avg(searches) FILTER (search_date >= retired_on) AS mean_after,
       mean_after / nullif(mean_before, 0) AS lift, market_lift
FROM retired
LEFT JOIN market USING (retired_on)
LEFT JOIN series
    ON series.part_id = retired.part_id AND search_date BETWEEN retired_on - 28 AND retired_on + 27
GROUP BY retired.part_id, retired_on, market_lift
"""
