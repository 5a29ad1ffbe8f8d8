"""Jobs that build the stored catalog and merge new loads into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.functions.urls import SHOP_URL
from partdemand.jobs.categories import category_store, discover_categories
from partdemand.operators import catalog, pagination
from partdemand.operators.categories import get_category_urls
from partdemand.operators.joins import lookup
from partdemand.operators.pagination import LISTING_KEY
from partdemand.sources import schemas, upserts
from partdemand.sources.scratch import materialize
from partdemand.sources.store import Store
from partdemand.sources.tables import Tables


def catalog_store(spark: SparkSession, output: str) -> Store:
    """Return the product store for complete listings. Each listing is written in a single batch."""
    return Store(spark, f"{output}/catalog", schemas.CATALOG)


def _listing_status_store(spark: SparkSession, output: str) -> Store:
    return Store(spark, f"{output}/listing_status", schemas.LISTING_STATUS)


def listing_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest status of each listing; see `pagination.classify_listings`.

    Listings that are not 'complete', or have a `false_end`, need to be recrawled.
    """
    return upserts.latest(
        _listing_status_store(spark, output).read_batches(), LISTING_KEY
    )


def build_catalog(
    tables: Tables,
    output: str,
    manufacturer: str | None = None,
    captured_before: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append complete listings that are not yet in the catalog, and return their rows.

    Each run writes one batch, so listings are stored atomically and later runs can skip those
    already in the store. `captured_before` is a timestamp that limits the run to pages captured
    before it. A listing whose last page is truncated is flagged in the report; if `strict` is set,
    it is also excluded from the catalog.
    """
    store = catalog_store(tables.spark, output)
    stored_urls = store.read().select(F.col("listing_url").alias("url")).distinct()
    pending_urls = get_category_urls(tables.read("categories"), manufacturer).join(
        stored_urls, "url", "left_anti"
    )
    pages = tables.pages("listing")
    if captured_before is not None:
        pages = pages.filter(
            F.col("captured_at") < F.lit(captured_before).cast("timestamp_ntz")
        )

    products, statuses = _validate_crawl(pending_urls, pages, strict)
    appended_rows = store.append(products)
    # Write statuses after the rows, so a listing is never reported complete before it is stored. If
    # a run fails between the two writes, the next run backfills the missing statuses.
    reported = listing_report(tables.spark, output).filter("status = 'complete'")
    unreported = stored_urls.toDF("listing_url").join(
        reported, "listing_url", "left_anti"
    )
    unreported = unreported.withColumn("status", F.lit("complete"))
    statuses = statuses.unionByName(unreported, allowMissingColumns=True)
    upserts.upsert(_listing_status_store(tables.spark, output), statuses, LISTING_KEY)
    return appended_rows


def append_catalog_run(
    tables: Tables, output: str, base_url: str = SHOP_URL
) -> DataFrame:
    """Add a crawl to the append-only `catalog_rows` store, as one timestamped load per listing.

    New categories are stored first so their listings are included. Each load takes the capture time
    of its end page and is skipped if already stored. Incomplete listings keep their earlier loads
    and are reported in `listing_status`. Returns all stored rows, flagging new ones as `appended`.
    """
    discover_categories(tables, output, base_url=base_url)
    urls = get_category_urls(category_store(tables, output).read())
    products, statuses = _validate_crawl(urls, tables.pages("listing"))

    store = Store(tables.spark, f"{output}/catalog_rows", schemas.CATALOG_ROWS)
    store.seed(tables.read("catalog_rows").distinct())
    capture_times = tables.read("snapshots").filter("kind = 'listing'")
    capture_times = capture_times.selectExpr(
        "page_key AS listing_url", "seq AS end_seq", "captured_at AS loaded_at"
    )
    loads = statuses.join(capture_times, ["listing_url", "end_seq"]).select(
        *catalog.LOAD_KEY
    )
    new_loads = loads.subtract(store.read().select(*catalog.LOAD_KEY).distinct())
    store.append(lookup(products, new_loads, "listing_url"))
    upserts.upsert(_listing_status_store(tables.spark, output), statuses, LISTING_KEY)
    is_appended = F.col("batch") == store.last_batch()
    return store.read_batches().withColumn("appended", is_appended).drop("batch")


def _validate_crawl(
    urls: DataFrame, pages: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the products of the complete listings in `urls`, and the status of every listing."""
    parsed_pages = catalog.parse_catalog_pages(urls, pages).dropDuplicates(
        pagination.PAGE_KEY
    )
    parsed_pages = materialize(parsed_pages, "listing-pages")
    marked_pages = materialize(
        pagination.mark_accepted(parsed_pages.drop("rows")), "accepted-pages"
    )
    statuses = pagination.classify_listings(marked_pages, strict=strict)
    valid_pages = pagination.keep_complete_listings(marked_pages, statuses)
    products = catalog.catalog_from_pages(parsed_pages, valid_pages)
    return products, pagination.with_uncaptured(statuses, urls)


def stored_listings(spark: SparkSession, output: str) -> DataFrame:
    """Return each stored listing with its run number and product counts."""
    return (
        catalog_store(spark, output)
        .read_batches()
        .groupBy("listing_url", F.expr("int(batch + 1) AS run_no"))
        .agg(F.count("*").alias("products"), F.count("price").alias("priced_products"))
    )


def _current_catalog_store(spark: SparkSession, output: str) -> Store:
    return upserts.sharded_store(
        spark, f"{output}/current_catalog", schemas.CURRENT_CATALOG
    )


def read_current_catalog(spark: SparkSession, output: str) -> DataFrame:
    return upserts.latest(
        _current_catalog_store(spark, output).read_batches(), catalog.PRODUCT_KEY
    )


def upsert_catalog(catalog_rows: DataFrame, output: str) -> DataFrame:
    """Upsert loads into `current_catalog` and return it. Only affected products are written."""
    spark = catalog_rows.sparkSession
    store = _current_catalog_store(spark, output)
    existing = upserts.read_latest_for_keys(store, catalog_rows, catalog.PRODUCT_KEY)
    upserts.upsert(
        store, catalog.merge_catalog(existing, catalog_rows), catalog.PRODUCT_KEY
    )
    return read_current_catalog(spark, output)
