"""Classification of a listing's crawl status from its page sequence.

These operators work on page summaries, one row per page: `listing_url`, `seq`, `has_next`,
`digest` and `broken`. A listing may have any number of pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.functions.common import ColumnOrName
from partdemand.operators.joins import lookup
from partdemand.operators.ordering import last_per_key, with_previous

LISTING_KEY = ["listing_url"]
PAGE_KEY = ["listing_url", "seq"]

# The crawler times out on a listing if no new page arrives within this interval.
STALL_SECONDS = 120

# `seq` is 32-bit, so this bounds both the pages per block and the blocks per listing.
_PAGES_PER_BLOCK = 4096


def summary_columns(sorted_ids: ColumnOrName) -> dict[str, Column]:
    """Build a page's summary columns from the sorted product ids of its well-formed rows.

    `digest` is a hash of the ids, or null if there are none. `broken` flags a null id, which
    comes from a row without a product cell.
    """
    digest = F.unhex(F.sha2(F.to_json(sorted_ids), 256))
    has_null_id = F.exists(sorted_ids, lambda product_id: F.isnull(product_id))
    return {
        "digest": F.when(F.array_size(sorted_ids) > 0, digest),
        "broken": F.coalesce(has_null_id, F.lit(False)),
    }


def _with_previous_page(pages: DataFrame, value: ColumnOrName) -> DataFrame:
    block = F.expr(f"seq DIV {_PAGES_PER_BLOCK}")
    return with_previous(pages, ["listing_url"], ["seq"], block, value)


def mark_accepted(summaries: DataFrame) -> DataFrame:
    """Add `accepted`: the page is non-empty and not a duplicate of the previous non-empty page."""
    is_accepted = F.expr("digest IS NOT NULL AND NOT digest <=> previous AS accepted")
    return _with_previous_page(summaries, "digest").select(
        *summaries.columns, is_accepted
    )


def _with_stalls(marked_pages: DataFrame, stall_seconds: int | None) -> DataFrame:
    """Add `stalls`: true for accepted pages at least `stall_seconds` after the previous one."""
    if stall_seconds is None:
        return marked_pages.withColumn("stalls", F.lit(False))
    with_previous_time = _with_previous_page(
        marked_pages, F.expr("if(accepted, captured_at, NULL)")
    )
    is_stalled = F.expr(
        f"accepted AND captured_at - previous >= INTERVAL {stall_seconds} SECONDS"
    )
    return with_previous_time.withColumn("stalls", is_stalled)


def classify_listings(
    marked_pages: DataFrame, stall_seconds: int | None = None, strict: bool = False
) -> DataFrame:
    """Return each listing's `status` and, if it is 'complete', its last page as `end_seq`.

    A listing is 'broken' if any of its pages is. It ends at its first accepted page without a Next
    button, and is 'incomplete' if there is no such page. With `stall_seconds`, which requires
    `captured_at`, a listing is 'stalled' if a gap between accepted pages reaches that timeout
    before the listing ends.

    Pages parsed from HTML have an `ends_inside` column, which adds two outputs. `parse_error` is
    its value for the first truncated page. `false_end` flags a truncated last page, which may have
    lost its Next button. If `strict`, such a listing is 'cut_off' instead of 'complete'.
    """
    is_last_page = "accepted AND NOT has_next"
    truncation_aggs = [
        F.expr(
            "min_by(ends_inside, seq) FILTER (WHERE ends_inside IS NOT NULL) AS parse_error"
        ),
        F.expr(
            f"min_by(ends_inside, seq) FILTER (WHERE {is_last_page}) IS NOT NULL AS false_end"
        ),
    ]
    status = (
        F.when(F.col("broken"), "broken")
        .when(F.expr("stall_seq <= coalesce(end_seq, stall_seq)"), "stalled")
        .when(F.isnull("end_seq"), "incomplete")
        .when(F.col("false_end") if strict else F.lit(False), "cut_off")
        .otherwise("complete")
    )
    listing_stats = (
        _with_stalls(marked_pages, stall_seconds)
        .groupBy("listing_url")
        .agg(
            F.bool_or("broken").alias("broken"),
            F.expr("min(seq) FILTER (WHERE stalls) AS stall_seq"),
            F.expr(f"min(seq) FILTER (WHERE {is_last_page}) AS end_seq"),
            *(truncation_aggs if "ends_inside" in marked_pages.columns else []),
        )
    )
    verdicts = listing_stats.select(
        "listing_url", status.alias("status"), *listing_stats.columns[3:]
    )
    return verdicts.withColumn(
        "end_seq", F.expr("if(status = 'complete', end_seq, NULL)")
    )


def crawl_progress(
    marked_pages: DataFrame, products: DataFrame, stall_seconds: int = STALL_SECONDS
) -> DataFrame:
    """Compute each listing's crawl progress, given a timeout of `stall_seconds` per new page.

    The crawler follows accepted pages and stops before the first broken or stalled page. A listing
    is `finished` if a crawled page has no Next button. Otherwise it times out at `deadline`:
    `stall_seconds` after the last crawled page, or after the listing's first capture if there is
    none. `resume_url` is the last crawled page's URL, falling back to the listing URL.

    `marked_pages` requires `captured_at` and `url`. `products` holds each page's `product_id`s.
    """
    listings = (
        _with_stalls(marked_pages, stall_seconds)
        .groupBy("listing_url")
        .agg(
            F.min("captured_at").alias("first_at"),
            F.expr("min(seq) FILTER (WHERE broken OR stalls) AS stop_seq"),
        )
    )
    crawled_pages = lookup(marked_pages.filter("accepted"), listings, LISTING_KEY)
    crawled_pages = crawled_pages.filter("stop_seq IS NULL OR seq < stop_seq")
    progress = crawled_pages.groupBy("listing_url").agg(
        F.expr("count(*) AS accepted_pages"),
        F.expr("bool_or(NOT has_next) AS finished"),
        F.expr("max_by(struct(captured_at, url), seq) AS last"),
    )
    product_counts = (
        products.join(crawled_pages.select(*PAGE_KEY), PAGE_KEY)
        .groupBy("listing_url")
        .agg(F.count_distinct("product_id").alias("products"))
    )
    return (
        listings.join(progress, LISTING_KEY, "left")
        .join(product_counts, LISTING_KEY, "left")
        .selectExpr(
            "listing_url",
            f"coalesce(last.captured_at, first_at) + INTERVAL {stall_seconds} SECONDS AS deadline",
            "coalesce(accepted_pages, 0) AS accepted_pages",
            "coalesce(products, 0) AS products",
            "coalesce(last.url, listing_url) AS resume_url",
            "coalesce(finished, false) AS finished",
        )
    )


def keep_complete_listings(marked_pages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the accepted pages of complete listings, up to and including `end_seq`."""
    end_seqs = verdicts.filter("status = 'complete'").select("listing_url", "end_seq")
    return lookup(marked_pages.filter("accepted"), end_seqs, "listing_url").filter(
        "seq <= end_seq"
    )


def get_latest_product_rows(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each product's latest row on `pages`. A product in two listings is kept in both."""
    matched_rows = rows.join(pages.select(*PAGE_KEY), PAGE_KEY, "left_semi")
    return last_per_key(matched_rows, ["product_id", "listing_url"], ["seq", "row_no"])


def with_uncaptured(verdicts: DataFrame, urls: DataFrame) -> DataFrame:
    """Add a 'not_captured' row for each URL missing from `verdicts`. `urls` must be distinct."""
    listings = urls.toDF("listing_url").join(verdicts, "listing_url", "full")
    return listings.fillna({"status": "not_captured"})
