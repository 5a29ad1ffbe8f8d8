"""Build the catalog and the category store incrementally from a stream of pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partdemand.extraction.listings import catalog_fields, product_fields
from partdemand.extraction.pages import pages_for_keys
from partdemand.extraction.search import extract_categories
from partdemand.functions.urls import SHOP_URL
from partdemand.jobs.catalog import catalog_store
from partdemand.operators import pagination
from partdemand.operators.catalog import catalog_from_pages
from partdemand.operators.categories import CATEGORY_KEY, new_categories
from partdemand.operators.joins import lookup, prefilter
from partdemand.operators.pagination import LISTING_KEY, PAGE_KEY, STALL_SECONDS
from partdemand.operators.registry import distinct_names
from partdemand.sources import schemas, upserts
from partdemand.sources.scratch import materialize
from partdemand.sources.store import Store
from partdemand.streaming.listings import CrawlBatch, start_listing_stream
from partdemand.streaming.runner import start

_PROGRESS_SCHEMA = (
    "listing_url string, deadline timestamp_ntz, accepted_pages bigint, products bigint, "
    "resume_url string, finished boolean"
)


def _listing_status_store(spark: SparkSession, output: str) -> Store:
    columns = f"{schemas.LISTING_STATUS}, products_batch bigint"
    return upserts.sharded_store(spark, f"{output}/listing_status", columns)


def stream_catalog(
    snapshots: DataFrame,
    categories: DataFrame,
    output: str,
    stall_seconds: int = STALL_SECONDS,
    strict: bool = False,
    max_delay: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Write each listing as soon as it is complete, unless its crawl stalled.

    A listing is rewritten only if its accepted pages have changed. Its `listing_status` row is
    committed last and points to the batch containing its products, so the listing is inserted,
    replaced or retracted atomically; see `read_catalog`.

    By default, pages may arrive arbitrarily late. With `max_delay`, an inactive listing is closed
    permanently and its pages are evicted. If it was incomplete, its status becomes 'timed_out'.
    """
    spark = snapshots.sparkSession
    product_store = catalog_store(spark, output)
    status_store = _listing_status_store(spark, output)

    def process_batch(batch: CrawlBatch) -> None:
        flagged_pages = materialize(
            pagination.mark_accepted(batch.pages.drop("rows")), "accepted-pages"
        )
        statuses = pagination.classify_listings(flagged_pages, stall_seconds, strict)
        statuses = materialize(
            _update_batch_pointers(statuses, flagged_pages, batch, status_store),
            "verdicts",
        )
        changed_listings = statuses.filter(F.col("products_batch") == batch.number)
        catalog_pages = pagination.keep_complete_listings(
            flagged_pages, changed_listings
        )
        product_store.append(
            catalog_from_pages(batch.pages, catalog_pages), batch.number
        )
        upserts.upsert(status_store, statuses, LISTING_KEY, batch.number)

    return start_listing_stream(
        snapshots,
        categories,
        catalog_fields,
        process_batch,
        status_store,
        stall_seconds,
        max_delay,
        every,
    )


def _update_batch_pointers(
    statuses: DataFrame,
    flagged_pages: DataFrame,
    batch: CrawlBatch,
    status_store: Store,
) -> DataFrame:
    """Point a listing to this batch if `end_seq` changed or a new page up to it was accepted."""
    first_new_pages = (
        flagged_pages.filter("accepted")
        .join(batch.added, PAGE_KEY, "left_semi")
        .groupBy("listing_url")
        .agg(F.min("seq").alias("first_new"))
    )
    previous = upserts.read_latest_for_keys(status_store, flagged_pages, LISTING_KEY)
    previous = previous.selectExpr(
        *LISTING_KEY, "end_seq AS earlier_end", "products_batch"
    )
    is_changed = F.expr("NOT end_seq <=> earlier_end OR first_new <= end_seq")
    products_batch = F.when(is_changed, batch.number).otherwise(F.col("products_batch"))
    return (
        statuses.join(first_new_pages, LISTING_KEY, "left")
        .join(previous, LISTING_KEY, "left")
        .join(batch.closing.withColumn("closing", F.lit(True)), LISTING_KEY, "left")
        .withColumn(
            "products_batch", F.when(F.col("status") == "complete", products_batch)
        )
        .withColumn(
            "status",
            F.expr("if(closing AND status = 'incomplete', 'timed_out', status)"),
        )
    )


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    """Read each complete listing's products from the batch that its latest status points to."""
    statuses = upserts.latest(
        _listing_status_store(spark, output).read_batches(), LISTING_KEY
    )
    batch_pointers = statuses.selectExpr("listing_url", "products_batch AS batch")
    products = catalog_store(spark, output).read_batches()
    return lookup(products, batch_pointers, batch_pointers.columns, "left_semi").drop(
        "batch"
    )


def _recrawl_queue_store(spark: SparkSession, output: str) -> Store:
    return upserts.sharded_store(
        spark, f"{output}/recrawl_queue", f"{_PROGRESS_SCHEMA}, queued boolean"
    )


def stream_listing_timeouts(
    snapshots: DataFrame,
    categories: DataFrame,
    output: str,
    stall_seconds: int = STALL_SECONDS,
    max_delay: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Queue stalled listings for a recrawl, with the URL to resume from.

    Unfinished listings are kept in state with a deadline; see `pagination.crawl_progress`. They
    move to `recrawl_queue` once the latest capture time across all page kinds reaches it. A late
    page can update or retract an entry, unless `max_delay` has closed its listing.
    """
    queue_store = _recrawl_queue_store(snapshots.sparkSession, output)
    pending_store = Store(
        snapshots.sparkSession, f"{queue_store.path}/_waiting", _PROGRESS_SCHEMA
    )

    def process_batch(batch: CrawlBatch) -> None:
        flagged_pages = materialize(
            pagination.mark_accepted(batch.pages.drop("rows")), "accepted-pages"
        )
        products = batch.pages.select(*PAGE_KEY, F.inline("rows.product"))
        affected_keys = flagged_pages.select(*LISTING_KEY).distinct()
        unchanged = pending_store.read_batch(batch.number - 1).join(
            affected_keys, LISTING_KEY, "left_anti"
        )
        progress = pagination.crawl_progress(
            flagged_pages, products, stall_seconds
        ).union(unchanged)
        is_due = ~F.col("finished") & (F.col("deadline") <= batch.now)
        progress = materialize(progress.withColumn("queued", is_due), "crawl-progress")
        pending_store.carry_over(
            progress.filter("NOT finished AND NOT queued"), batch.number
        )

        already_queued = upserts.read_latest_for_keys(
            queue_store, batch.added, LISTING_KEY
        ).filter("queued")
        retracted = progress.filter("NOT queued").join(
            already_queued, LISTING_KEY, "left_semi"
        )
        upserts.upsert(
            queue_store,
            progress.filter("queued").union(retracted),
            LISTING_KEY,
            batch.number,
        )

    timing_args = stall_seconds, max_delay, every
    return start_listing_stream(
        snapshots,
        categories,
        product_fields,
        process_batch,
        queue_store,
        *timing_args,
        keep_clock=True,
    )


def read_recrawl_queue(spark: SparkSession, output: str) -> DataFrame:
    """Read the listings queued for a recrawl, each with its count of unwritten products."""
    entries = upserts.latest(
        _recrawl_queue_store(spark, output).read_batches(), LISTING_KEY
    )
    return entries.filter("queued").selectExpr(
        "listing_url",
        "deadline AS gave_up_at",
        "accepted_pages",
        "products AS products_lost",
        "resume_url",
    )


def new_category_store(spark: SparkSession, output: str) -> Store:
    return Store(spark, f"{output}/new_categories", schemas.CATEGORIES)


def stream_new_categories(
    snapshots: DataFrame,
    manufacturers: DataFrame,
    categories: DataFrame,
    output: str,
    base_url: str = SHOP_URL,
    every: str | None = None,
) -> StreamingQuery:
    """Append each category of a registered manufacturer when it first appears on a search page.

    Categories are deduplicated in Spark's state store, so no batch rereads earlier output. The
    existing `categories` are prefiltered so that only possible duplicates are shuffled.
    A category takes its URL and size from an arbitrary link in its first batch.
    """
    store = new_category_store(snapshots.sparkSession, output)
    search_pages = snapshots.filter("kind = 'search'")
    parse = partial(extract_categories, base_url=base_url)
    category_links = pages_for_keys(distinct_names(manufacturers), search_pages, parse)
    unique_links = category_links.select(*store.schema.names).dropDuplicates(
        CATEGORY_KEY
    )

    def write_batch(links: DataFrame, batch_id: int) -> None:
        (existing_categories,) = prefilter([categories], links, CATEGORY_KEY)
        store.append(new_categories(links, existing_categories), batch_id)

    return start(unique_links, store, write_batch, every)
