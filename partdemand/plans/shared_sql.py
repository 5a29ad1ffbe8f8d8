"""SQL expressions and CTEs shared by the DuckDB queries."""

from partdemand.plans.defaults import AS_OF

TODAY = f"DATE '{AS_OF}'"


def clean_text(expr: str) -> str:
    single_line = rf"regexp_replace({expr}, '[\t\r\n]', '', 'g')"
    return f"trim(regexp_replace({single_line}, ' +', ' ', 'g'), ' ')"


def price(expr: str) -> str:
    is_numeric = rf"regexp_full_match({expr}, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')"
    number = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN {is_numeric} AND isfinite({number}) THEN {number} END"


def build_score_query(relation: str, group_keys: str) -> str:
    """Build SQL to score a relation with `group_keys`, `as_of`, `search_date` and `searches`."""
    return f"""
    SELECT *, coalesce(zero_share_3m > 0.9 AND zero_share_7d > 0.71, false) AS dormant,
           CASE WHEN dormant THEN 0 ELSE level END AS rating
    FROM (
        SELECT {group_keys},
               avg((searches = 0)::DOUBLE)
                   FILTER (search_date >= as_of - INTERVAL 3 MONTH) AS zero_share_3m,
               avg((searches = 0)::DOUBLE) FILTER (search_date >= as_of - 7) AS zero_share_7d,
               list_reduce(list(searches::DOUBLE ORDER BY search_date),
                           lambda y, x: (29 * y + 2 * x) / 31) AS level
        FROM {relation}
        WHERE search_date BETWEEN as_of - INTERVAL 6 MONTH AND as_of
        GROUP BY {group_keys}
    )"""


SERIES = f"""
series AS (
    SELECT *, {TODAY} AS as_of
    FROM demand
    WHERE search_date IS NOT NULL AND searches IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY part_id, search_date ORDER BY captured_at DESC, searches DESC) = 1
)"""

SCORES = f"{SERIES}, scores AS ({build_score_query('series', 'part_id')})"

OFFERS = r"""
all_offers AS (
    SELECT DISTINCT part_id, captured_at, row_no, quantity,
           CASE WHEN mfg = '' THEN 'N/A' ELSE mfg END AS mfg, company, country,
           try_cast(regexp_extract(replace(quantity, ',', ''), '^\d{1,12}$') AS BIGINT) AS units
    FROM offers
    WHERE row_no >= 4 AND mfg IS NOT NULL AND quantity <> '' AND company <> '' AND country <> ''
),
current_offers AS (
    SELECT * REPLACE (coalesce(units, 0) AS units)
    FROM all_offers
    WHERE captured_at = (SELECT max(captured_at) FROM offers WHERE part_id = all_offers.part_id)
)"""

PRODUCTS = f"""
products AS (
    SELECT *, {price('price_text')} AS price
    FROM catalog_rows
    QUALIFY row_number() OVER (PARTITION BY listing_url, product_id ORDER BY loaded_at DESC) = 1
)"""
