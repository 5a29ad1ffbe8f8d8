"""DuckDB SQL for the `inventory` queries that need no HTML parsing."""

from partdemand.plans.shared_sql import OFFERS, SCORES, TODAY, build_score_query

_WATCHED_OFFERS = f"""{OFFERS},
watched_offers AS (
    SELECT * EXCLUDE (units)
    FROM current_offers
    WHERE part_id <> '' AND part_id IN (SELECT part_id FROM watchlist)
)"""

_REQUEST_PARAMS = """
settings AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(params) THEN params END AS doc FROM watchlist
)"""

_PART_NUMBERS = """
models AS (SELECT DISTINCT product_model FROM catalog_rows WHERE product_model <> ''),
numbers AS (SELECT DISTINCT part_id FROM watchlist WHERE part_id <> '')"""

PARSE_REQUEST_PARAMS = f"""
WITH {_REQUEST_PARAMS}
SELECT request_id, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       CASE (doc -> '$.duration')::VARCHAR WHEN '3' THEN 3 WHEN '5' THEN 12 END AS history_months,
       CASE WHEN json_type(doc, '$.region') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.region' AS BIGINT) END AS region_code,
       CASE WHEN json_type(doc, '$.desk.team') = 'VARCHAR' THEN doc ->> '$.desk.team' END AS team,
       CASE WHEN json_type(doc, '$.desk.tags') = 'ARRAY'
            THEN json_array_length(doc, '$.desk.tags')::INT END AS tag_count
FROM settings
"""

CHECK_REQUEST_JSON = f"""
WITH {_REQUEST_PARAMS}
SELECT request_id, doc IS NOT NULL AS is_json,
       CASE WHEN json_type(doc) = 'OBJECT'
            THEN coalesce(array_to_string(list_sort(json_keys(doc)), ','), '') END AS members
FROM settings
"""

MATCH_WATCHLIST_TO_CATALOG = f"""
WITH {_PART_NUMBERS},
matches AS (
    SELECT part_id, part_id IN (FROM models) AS known, min(product_model) AS smallest,
           count(product_model) AS candidates
    FROM numbers LEFT JOIN models
        ON upper(regexp_replace(part_id, '[^A-Za-z0-9,]', '', 'g'))
         = nullif(upper(regexp_replace(product_model, '[^A-Za-z0-9,]', '', 'g')), '')
    GROUP BY part_id
)
SELECT part_id,
       CASE WHEN known THEN 'exact' WHEN candidates > 0 THEN 'token' ELSE 'none' END AS match_type,
       CASE WHEN known THEN part_id ELSE smallest END AS product_model, candidates
FROM matches
"""

SUGGEST_PART_NUMBERS = f"""
WITH {_PART_NUMBERS},
strangers AS (FROM numbers WHERE part_id NOT IN (FROM models)),
cut_numbers AS (
    SELECT part_id, place, left(part_id, place) || substr(part_id, place + 2) AS rest
    FROM (SELECT part_id, unnest(range(length(part_id))) AS place FROM strangers)
),
cut_models AS (
    SELECT product_model, place,
           left(product_model, place) || substr(product_model, place + 2) AS rest
    FROM (SELECT product_model, unnest(range(length(product_model))) AS place FROM models)
)
SELECT part_id, product_model, 'insert' AS edit_type
FROM strangers JOIN cut_models ON rest = part_id
UNION SELECT part_id, product_model, 'delete' FROM cut_numbers JOIN models ON rest = product_model
UNION SELECT part_id, product_model, 'replace' FROM cut_numbers JOIN cut_models USING (place, rest)
"""

PLAN_NEXT_VISITS = f"""
WITH {SCORES},
requests AS (
    SELECT DISTINCT request_id, part_id, requested_at,
           (SELECT max(captured_at) FROM offers
            WHERE part_id = watchlist.part_id AND captured_at::DATE <= {TODAY}) AS last_visit_at
    FROM watchlist
    WHERE part_id <> '' AND requested_at::DATE <= {TODAY}
),
parts AS (
    SELECT part_id, last_visit_at, count(*) FILTER (is_open) AS open_requests,
           min(requested_at) FILTER (is_open) AS waiting_since
    FROM (SELECT *, last_visit_at IS NULL OR requested_at > last_visit_at AS is_open FROM requests)
    GROUP BY ALL
)
SELECT parts.*, rating,
       CASE WHEN last_visit_at IS NULL THEN 'never_visited'
            WHEN open_requests > 0 THEN 'requested_again' ELSE 'hot_and_stale' END AS reason
FROM parts LEFT JOIN scores USING (part_id)
WHERE open_requests > 0 OR (round(rating, 6) > 1 AND last_visit_at::DATE <= {TODAY} - 7)
"""

OFFERS_FOR_PARTS = f"WITH {_WATCHED_OFFERS} SELECT * FROM watched_offers"

ATTACH_RATING = f"""
WITH {OFFERS}, {SCORES}
SELECT current_offers.* EXCLUDE (units), rating FROM current_offers LEFT JOIN scores USING (part_id)
"""

RATE_INVENTORY = f"""
WITH {_WATCHED_OFFERS}, {SCORES}
SELECT quantity, mfg, company, country, rating, part_id, row_no
FROM watched_offers LEFT JOIN scores USING (part_id)
"""

APPEND_INVENTORY_CSV = f"""
WITH {_WATCHED_OFFERS}, {SCORES},
last_month AS (SELECT * REPLACE (last_day(as_of - INTERVAL 1 MONTH) AS as_of) FROM series)
SELECT quantity, mfg, company, country, rating, part_id
FROM watched_offers LEFT JOIN ({build_score_query('last_month', 'part_id')}) USING (part_id)
UNION ALL
SELECT quantity, mfg, company, country, rating, part_id
FROM watched_offers LEFT JOIN scores USING (part_id)
"""

HOT_PARTS = f"""
WITH {OFFERS}, {SCORES}
SELECT part_id, rating, EXISTS (FROM watchlist WHERE watchlist.part_id = scores.part_id) AS watched,
       (SELECT count(*) FROM current_offers WHERE part_id = scores.part_id) AS offer_count
FROM scores
WHERE round(rating, 6) > 1
"""

HOTTEST_PARTS = f"""
WITH {_WATCHED_OFFERS}, {SCORES}
SELECT part_id, row_number() OVER (ORDER BY round(rating, 6) DESC, part_id)::INT AS place, rating
FROM scores
WHERE part_id IN (SELECT part_id FROM watched_offers)
QUALIFY place <= 20
"""
