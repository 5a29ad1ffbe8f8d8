"""Build the product catalog from listing pages and track changes across loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.extraction.listings import RowReader, catalog_fields, read_pages
from partdemand.extraction.pages import pages_for_keys
from partdemand.functions.text import is_non_empty
from partdemand.operators import pagination
from partdemand.operators.cleaning import parse_prices
from partdemand.operators.ordering import last_per_key, top_per_key

PRODUCT_KEY = ["listing_url", "product_id"]
DETAIL_COLUMNS = [
    "mfr_part",
    "product_model",
    "product_name",
    "price_text",
    "part_status",
    "supplier",
]
LOAD_KEY = ["listing_url", "loaded_at"]
CATALOG_COLUMNS = [*PRODUCT_KEY, *DETAIL_COLUMNS[:3], "price", *DETAIL_COLUMNS[3:]]

# Sort by product_id first: Spark compares a prefix of the first key, and all URLs share a prefix.
_PRODUCT_SORT_KEY = PRODUCT_KEY[::-1]


def to_catalog_schema(products: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the price and select the catalog columns in schema order."""
    return parse_prices(products).select(*CATALOG_COLUMNS, *extra_columns)


def parse_catalog_pages(
    urls: DataFrame, listing_pages: DataFrame, row_reader: RowReader = catalog_fields
) -> DataFrame:
    """Parse each page captured for the distinct `urls` into a summary, timestamp and product `rows`.

    Page validation and product selection both read the result, so deduplicate the pages and
    materialize it first.
    """
    parsed_pages = pages_for_keys(
        urls.toDF("listing_url"),
        listing_pages,
        lambda pages: read_pages(pages, row_reader),
    )
    return parsed_pages.withColumns(
        pagination.summary_columns(F.sort_array("rows.product.product_id"))
    )


def catalog_from_pages(parsed_pages: DataFrame, valid_pages: DataFrame) -> DataFrame:
    """Return the latest catalog row per listing and product from the valid pages."""
    rows = parsed_pages.select(*pagination.PAGE_KEY, F.inline("rows"))
    rows = rows.select(*pagination.PAGE_KEY, "row_no", "product.*", "values.*")
    return to_catalog_schema(pagination.get_latest_product_rows(rows, valid_pages))


def get_current_products(catalog_rows: DataFrame) -> DataFrame:
    """Return each listed product's row from the latest load that contains it."""
    return last_per_key(catalog_rows, _PRODUCT_SORT_KEY, ["loaded_at"])


def merge_catalog(current_catalog: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Upsert loads into a catalog with one row per product. Idempotent and order-independent."""
    updates = catalog_rows.selectExpr(
        *PRODUCT_KEY,
        *DETAIL_COLUMNS,
        "loaded_at AS first_loaded_at",
        "loaded_at AS last_loaded_at",
    )
    return (
        current_catalog.unionByName(updates)
        .groupBy(*_PRODUCT_SORT_KEY)
        .agg(
            F.max_by(F.struct(*DETAIL_COLUMNS), "last_loaded_at").alias("details"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        .select(*PRODUCT_KEY, "details.*", "first_loaded_at", "last_loaded_at")
    )


def build_price_history(catalog_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of price and status; `valid_to` is null for the current period.

    After deduplication a product has one row per load, so its window partition is small even in
    the largest listing.
    """
    tracked_values = F.struct("price_text", "part_status")
    product_window = Window.partitionBy(*_PRODUCT_SORT_KEY)
    ordered_window = product_window.orderBy("loaded_at")
    next_load_no = F.coalesce(
        F.lead("load_no").over(ordered_window), F.col("all_loads") + 1
    )
    return (
        catalog_rows.select(*PRODUCT_KEY, "loaded_at", "price_text", "part_status")
        .distinct()
        .withColumns(
            {
                "starts": ~tracked_values.eqNullSafe(
                    F.lag(tracked_values).over(ordered_window)
                ),
                "load_no": F.row_number().over(ordered_window),
                "all_loads": F.count("*").over(product_window),
            }
        )
        .filter("starts")
        .select(
            *PRODUCT_KEY,
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(ordered_window).alias("valid_to"),
            "price_text",
            "part_status",
            (next_load_no - F.col("load_no")).alias("loads"),
        )
    )


def diff_latest_loads(catalog_rows: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between each listing's last two loads."""
    last_two_loads = (
        top_per_key(
            catalog_rows.select(*LOAD_KEY).distinct(),
            LOAD_KEY[:1],
            [F.desc("loaded_at")],
            2,
        )
        .withColumn("loads", F.count("*").over(Window.partitionBy("listing_url")))
        .filter("loads = 2")
    )
    diff_columns = {
        "model": "product_model",
        "price_text": "price_text",
        "status": "part_status",
    }

    def get_load_values(load_rank: int) -> Column:
        return F.max(
            F.when(F.col("place") == load_rank, F.struct(*diff_columns.values()))
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        catalog_rows.join(last_two_loads, LOAD_KEY)
        .groupBy(*_PRODUCT_SORT_KEY)
        .agg(get_load_values(2).alias("old"), get_load_values(1).alias("new"))
        .filter("NOT old <=> new")
        .select(
            *PRODUCT_KEY,
            change_type.alias("change_type"),
            *(
                F.col(f"{side}.{column}").alias(f"{side}_{name}")
                for name, column in diff_columns.items()
                for side in ("old", "new")
            ),
        )
    )


def compute_price_quantiles(catalog_rows: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate each supplier's p50, p90 and p99 price, with rank error at most 1 / `accuracy`."""
    return (
        parse_prices(get_current_products(catalog_rows))
        .filter(is_non_empty("supplier"))
        .groupBy("supplier")
        .agg(
            F.count("price").alias("priced_products"),
            F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .filter("priced_products > 0")
        .selectExpr(
            "supplier",
            "priced_products",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def compute_price_index(catalog_rows: DataFrame) -> DataFrame:
    """Compute a monthly matched-product price index for each supplier.

    `price_change` is the geometric mean of the changes since each product's previous priced load,
    so added or removed products do not affect it.
    """
    product_window = Window.partitionBy(*_PRODUCT_SORT_KEY).orderBy("loaded_at")
    month_start = F.trunc(F.col("loaded_at").cast("date"), "month").alias("month_start")
    return (
        parse_prices(catalog_rows)
        .select(*PRODUCT_KEY, "loaded_at", "supplier", "price")
        .filter("price > 0")
        .distinct()
        .withColumn("previous", F.lag("price").over(product_window))
        .filter(F.isnotnull("previous") & is_non_empty("supplier"))
        .groupBy("supplier", month_start)
        .agg(
            F.count("*").alias("compared"),
            F.expr("count_if(price > previous) AS raised"),
            F.expr("count_if(price < previous) AS lowered"),
            F.expr("expm1(avg(ln(price) - ln(previous))) AS price_change"),
        )
    )
