"""DuckDB SQL for the `listings` queries."""

from partdemand.plans.shared_sql import clean_text, price


def _cell_by_header(header: str) -> str:
    return f"list_reverse(cells)[list_position(list_reverse(headers), '{header}')]"


_ROWS = f"""
good_rows AS (
    SELECT DISTINCT listing_url, seq, row_no, captured_at, has_next, product_id,
           {clean_text('product_model')} AS product_model,
           {clean_text('product_name')} AS product_name,
           list_transform(headers, lambda header: {clean_text('header')}) AS headers,
           list_transform(cells, lambda cell: {clean_text('cell')}) AS cells
    FROM listing_rows
    WHERE len(headers) > 0 AND len(headers) = len(cells)
)"""

_CELLS = f"""{_ROWS},
good_cells AS (
    SELECT *
    FROM (SELECT listing_url, seq, row_no, unnest(headers) AS header, unnest(cells) AS cell,
                 generate_subscripts(headers, 1) AS place
          FROM good_rows)
    WHERE header IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY listing_url, seq, row_no, header)
)"""

_PAGES = f"""{_ROWS},
listing_pages AS (
    SELECT listing_url, seq, count(*) AS row_count, bool_or(has_next) AS has_next,
           bool_or(product_id IS NULL) AS broken, list(product_id ORDER BY product_id) AS ids,
           coalesce(string_agg(product_id, ',' ORDER BY product_id), '') AS fingerprint
    FROM good_rows
    GROUP BY listing_url, seq
),
marked AS (
    SELECT *, ids IS DISTINCT FROM lag(ids) OVER (PARTITION BY listing_url ORDER BY seq) AS accepted
    FROM listing_pages
    QUALIFY NOT bool_or(broken) OVER (PARTITION BY listing_url)
),
accepted_pages AS (
    SELECT listing_url, seq,
           min(seq) FILTER (NOT has_next) OVER (PARTITION BY listing_url) AS end_seq
    FROM marked
    WHERE accepted
)"""

_CATALOG_COLUMNS = f"""
listing_url, product_id, {_cell_by_header('Mfr Part #')} AS mfr_part, product_model, product_name,
{price(_cell_by_header('Price'))} AS price, {_cell_by_header('Price')} AS price_text,
{_cell_by_header('Part Status')} AS part_status, {_cell_by_header('Supplier')} AS supplier"""

KEEP_WELL_FORMED_ROWS = f"""
WITH {_ROWS}
SELECT listing_url, seq, row_no, product_id, len(cells)::INT AS cell_count FROM good_rows
"""

NORMALIZE_LISTING_TEXT = f"""
SELECT DISTINCT listing_url, seq, row_no,
       {clean_text('product_model')} AS product_model, {clean_text('product_name')} AS product_name,
       coalesce(len(list_filter(cells, lambda cell: {clean_text('cell')} <> cell)), 0)::INT
           AS dirty_cells
FROM listing_rows
"""

PROJECT_CATALOG = f"WITH {_ROWS} SELECT {_CATALOG_COLUMNS}, seq, row_no FROM good_rows"

PAGE_FINGERPRINTS = f"""
WITH {_PAGES}
SELECT listing_url, seq, row_count, fingerprint, has_next, broken FROM listing_pages
"""

DROP_STALE_PAGES = f"""
WITH {_PAGES}
SELECT listing_url, seq, row_count, fingerprint, accepted FROM marked
"""

KEEP_COMPLETE_LISTINGS = (
    f"WITH {_PAGES} SELECT * FROM accepted_pages WHERE seq <= end_seq"
)

LISTING_COMPLETENESS = f"""
WITH {_PAGES},
urls AS (
    SELECT listing_url FROM listing_rows UNION SELECT url FROM categories WHERE url IS NOT NULL
)
SELECT listing_url,
       CASE WHEN listing_url NOT IN (SELECT listing_url FROM listing_rows) THEN 'not_captured'
            WHEN listing_url IN (SELECT listing_url FROM listing_pages WHERE broken) THEN 'broken'
            WHEN end_seq IS NULL THEN 'incomplete'
            ELSE 'complete' END AS status,
       end_seq,
       count(seq) FILTER (end_seq IS NULL OR seq <= end_seq) AS accepted_pages
FROM urls LEFT JOIN accepted_pages USING (listing_url)
GROUP BY listing_url, end_seq
"""

LATEST_PRODUCT_ROWS = f"""
WITH {_PAGES}
SELECT {_CATALOG_COLUMNS}
FROM good_rows JOIN accepted_pages USING (listing_url, seq)
WHERE seq <= end_seq
QUALIFY row_number() OVER (PARTITION BY listing_url, product_id ORDER BY seq DESC, row_no DESC) = 1
"""

LISTING_HEADER_PROFILE = f"""
WITH {_CELLS}
SELECT header, count(DISTINCT listing_url) AS listings, count(*) AS row_count,
       count(nullif(cell, '')) AS filled_rows, count(DISTINCT nullif(cell, '')) AS distinct_values,
       first(cell ORDER BY frequency DESC, cell) FILTER (cell <> '') AS top_value
FROM (SELECT *, count(*) OVER (PARTITION BY header, cell) AS frequency FROM good_cells)
GROUP BY header
"""

CHEAPEST_EQUIVALENTS = f"""
WITH {_CELLS},
specifications AS (
    SELECT listing_url, seq, row_no, list([header, cell] ORDER BY header) AS specification
    FROM good_cells
    WHERE cell <> '' AND header NOT IN (
        '', 'Mfr Part #', 'Price', 'Part Status', 'Supplier', 'Packaging', 'Replacement')
    GROUP BY ALL
),
products AS (
    SELECT product_id, specification, {_cell_by_header('Part Status')} AS part_status,
           {price(_cell_by_header('Price'))} AS price
    FROM good_rows LEFT JOIN specifications USING (listing_url, seq, row_no)
    WHERE product_id <> ''
    QUALIFY row_number() OVER (PARTITION BY product_id
        ORDER BY captured_at DESC, listing_url DESC, seq DESC, row_no DESC) = 1
)
SELECT retired.product_id, retired.part_status, count(active.product_id) AS equivalents,
       first(active.product_id ORDER BY active.price, active.product_id) AS best_product_id,
       min(active.price) AS best_price
FROM products retired
LEFT JOIN (FROM products WHERE part_status = 'Active' AND price > 0) active USING (specification)
WHERE retired.part_status NOT IN ('', 'Active')
GROUP BY retired.product_id, retired.part_status
"""

REPLACEMENT_CHAINS = f"""
WITH RECURSIVE {_ROWS},
steps AS (
    SELECT product_model, min({_cell_by_header('Replacement')}) AS next_model
    FROM good_rows
    WHERE product_model <> '' AND {_cell_by_header('Replacement')} <> ''
    GROUP BY product_model
),
walks AS (
    SELECT product_model, next_model AS reached, [product_model] AS visited FROM steps
    UNION ALL
    SELECT walks.product_model, steps.next_model, list_append(visited, reached)
    FROM walks JOIN steps ON steps.product_model = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT product_model, next_model, reached AS final_model, len(visited) AS hops,
       reached IS NULL AS endless
FROM steps
LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT product_model FROM steps)) USING (product_model)
"""
