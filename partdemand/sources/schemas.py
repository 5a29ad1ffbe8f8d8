"""Schemas of the input tables and the main output tables."""

# Raw pages of a capture run. `page_key` is the manufacturer of a search page, the start URL of a
# listing page, or the part number of an offers or chart page; `seq` is the capture order.
SNAPSHOTS = "kind string, page_key string, seq int, captured_at timestamp_ntz, url string, html string"

MANUFACTURERS = "manufacturer string"

MANUFACTURER_EDITS = (
    "edit_id bigint, edit string, manufacturer string, requested_at timestamp_ntz"
)

CATEGORIES = "manufacturer string, category string, url string, num_of_products bigint"

# Listing page table rows, split at capture time but not yet cleaned.
LISTING_ROWS = (
    "listing_url string, seq int, row_no int, captured_at timestamp_ntz, has_next boolean, "
    "headers array<string>, cells array<string>, product_id string, product_model string, "
    "product_name string, product_url string, specs_url string, image_url string, "
    "supplier_url string"
)

# Historical catalog loads. `product_id` is the distributor's row ID; the join key to the
# marketplace's `part_id` is `product_model`.
CATALOG_ROWS = (
    "listing_url string, product_id string, mfr_part string, product_model string, "
    "product_name string, price_text string, part_status string, supplier string, "
    "loaded_at timestamp_ntz"
)

WATCHLIST = (
    "request_id bigint, part_id string, requested_at timestamp_ntz, params string"
)

# Result rows from marketplace visits. (`part_id`, `captured_at`) identifies a visit.
OFFERS = (
    "part_id string, row_no int, quantity string, mfg string, company string, country string, "
    "captured_at timestamp_ntz"
)

# Daily search counts. (`part_id`, `captured_at`) identifies a chart.
DEMAND = "part_id string, search_date date, searches bigint, captured_at timestamp_ntz"

INPUT_TABLES = {
    "snapshots": SNAPSHOTS,
    "manufacturers": MANUFACTURERS,
    "manufacturer_edits": MANUFACTURER_EDITS,
    "categories": CATEGORIES,
    "listing_rows": LISTING_ROWS,
    "catalog_rows": CATALOG_ROWS,
    "watchlist": WATCHLIST,
    "offers": OFFERS,
    "demand": DEMAND,
}

CATALOG = (
    "listing_url string, product_id string, mfr_part string, product_model string, "
    "product_name string, price double, price_text string, part_status string, supplier string"
)

CURRENT_CATALOG = (
    "listing_url string, product_id string, mfr_part string, product_model string, "
    "product_name string, price_text string, part_status string, supplier string, "
    "first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"
)

LISTING_STATUS = "listing_url string, status string, end_seq int, parse_error string, false_end boolean"

SCORES = "part_id string, zero_share_3m double, zero_share_7d double, dormant boolean, rating double"

INVENTORY = "quantity string, mfg string, company string, country string, rating double, part_id string"
