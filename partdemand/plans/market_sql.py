"""DuckDB equivalents of the `market` queries that have exact results."""

from partdemand.plans.shared_sql import OFFERS, SCORES

DEFAULT_MANUFACTURER = """
SELECT DISTINCT * REPLACE (CASE WHEN mfg = '' THEN 'N/A' ELSE mfg END AS mfg) FROM offers
"""

CLEAN_OFFERS = f"WITH {OFFERS} SELECT * FROM all_offers"

SCARCE_HOT_PARTS = f"""
WITH {OFFERS}, {SCORES},
lots AS (SELECT *, sum(units) OVER (PARTITION BY part_id, company) AS held FROM current_offers)
SELECT part_id, rating, count(DISTINCT company) AS brokers, count(DISTINCT country) AS countries,
       coalesce(sum(lots.units), 0)::BIGINT AS units,
       max(held) / nullif(sum(lots.units), 0) AS top_broker_share
FROM scores LEFT JOIN lots USING (part_id)
WHERE round(rating, 6) > 1
GROUP BY part_id, rating
HAVING brokers <= 2 OR 5 * max(held) >= 4 * nullif(sum(lots.units), 0)
"""

SUPPLY_CUBE = f"""
WITH {OFFERS}
SELECT CASE WHEN country IS NULL AND mfg IS NULL THEN 'total' WHEN mfg IS NULL THEN 'country'
            WHEN country IS NULL THEN 'mfg' ELSE 'both' END AS grain,
       country, mfg, count(*) AS offer_count, count(DISTINCT part_id) AS part_count,
       count(DISTINCT company) AS brokers, sum(units)::BIGINT AS units
FROM current_offers
GROUP BY CUBE (country, mfg)
HAVING count(*) > 0
"""

STOCK_CHANGES = f"""
WITH {OFFERS},
visits AS (
    SELECT DISTINCT part_id, captured_at,
           dense_rank() OVER (PARTITION BY part_id ORDER BY captured_at) AS visit_no
    FROM offers
),
held AS (
    SELECT part_id, visit_no, company, sum(coalesce(units, 0))::BIGINT AS units
    FROM all_offers JOIN visits USING (part_id, captured_at)
    GROUP BY ALL
)
SELECT part_id, captured_at, company, was.units AS old_units, now.units AS new_units,
       CASE WHEN was.units IS NULL THEN 'listed' WHEN now.units IS NULL THEN 'withdrawn'
            WHEN now.units > was.units THEN 'up' ELSE 'down' END AS change_type
FROM (SELECT * REPLACE (visit_no + 1 AS visit_no) FROM held) was
FULL JOIN held now USING (part_id, visit_no, company)
JOIN visits USING (part_id, visit_no)
WHERE visit_no > 1 AND was.units IS DISTINCT FROM now.units
"""

FILL_MISSING_MANUFACTURERS = f"""
WITH {OFFERS},
suppliers AS (
    SELECT product_model AS part_id, first(supplier ORDER BY loaded_at DESC, supplier) AS supplier
    FROM catalog_rows
    WHERE supplier <> ''
    GROUP BY product_model
),
favourites AS (
    SELECT part_id, mfg AS favourite
    FROM current_offers
    WHERE mfg <> 'N/A'
    GROUP BY part_id, mfg
    QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY count(DISTINCT company) DESC, mfg) = 1
)
SELECT part_id, row_no, company, coalesce(supplier, favourite) AS proposed_mfg,
       CASE WHEN supplier IS NOT NULL THEN 'catalog' WHEN favourite IS NOT NULL THEN 'offers'
            ELSE 'none' END AS basis
FROM current_offers LEFT JOIN suppliers USING (part_id) LEFT JOIN favourites USING (part_id)
WHERE mfg = 'N/A'
"""

BROKER_SCORECARD = f"""
WITH {OFFERS}, {SCORES}
SELECT company, count(*) AS offer_count, count(DISTINCT part_id) AS part_count,
       count(DISTINCT part_id) FILTER (round(rating, 6) > 1) AS hot_part_count,
       count(DISTINCT part_id) FILTER (brokers = 1) AS sole_source_parts,
       sum(units)::BIGINT AS units,
       first(country ORDER BY offers_there DESC, country) AS main_country
FROM (
    SELECT *, count(DISTINCT company) OVER (PARTITION BY part_id) AS brokers,
           count(*) OVER (PARTITION BY company, country) AS offers_there
    FROM current_offers LEFT JOIN scores USING (part_id)
)
GROUP BY company
"""

BROKER_CENTRALITY = f"""
WITH RECURSIVE {OFFERS}, {SCORES},
links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY part_id) AS brokers,
           count(*) OVER (PARTITION BY company) AS part_count
    FROM (SELECT DISTINCT company, part_id FROM current_offers)
),
weights AS MATERIALIZED (
    SELECT part_id, coalesce(greatest(rating, 0) / nullif(sum(greatest(rating, 0)) OVER (), 0),
                             1 / count(*) OVER ()) AS weight
    FROM (SELECT DISTINCT part_id FROM links) LEFT JOIN scores USING (part_id)
),
part_scores AS (
    SELECT 1 AS iteration, part_id, weight AS score FROM weights
    UNION ALL
    SELECT iteration + 1, part_id, 0.15 * weight + 0.85 * sum(centrality / part_count)
    FROM (
        SELECT iteration, company, sum(score / brokers) AS centrality
        FROM part_scores JOIN links USING (part_id)
        WHERE iteration < 10
        GROUP BY iteration, company
    ) JOIN links USING (company) JOIN weights USING (part_id)
    GROUP BY iteration, part_id, weight
)
SELECT company, part_count, sum(score / brokers) AS centrality
FROM part_scores JOIN links USING (part_id)
WHERE iteration = 10
GROUP BY company, part_count
"""

APPROX_DOMINANT_BROKERS = f"""
WITH {OFFERS}
SELECT company, count(*) AS estimated_offers, (sum(count(*)) OVER ())::BIGINT AS total_offers
FROM all_offers
GROUP BY company
QUALIFY 200 * estimated_offers >= total_offers
"""

MIRRORED_BROKERS = f"""
WITH {OFFERS},
lists AS (
    SELECT *, count(*) OVER (PARTITION BY company) AS size
    FROM (SELECT DISTINCT company, part_id FROM all_offers)
    QUALIFY size >= 5
)
SELECT a.company AS company_a, b.company AS company_b, count(*) AS shared_parts,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM lists a JOIN lists b ON a.part_id = b.part_id AND a.company < b.company
GROUP BY a.company, b.company, a.size, b.size
HAVING similarity >= 0.7
"""
