"""Track each listing's crawl state as its pages arrive, and evict it on timeout.

Page numbers have gaps, so a late page can change a listing at any time. Each page is therefore
parsed once into `buffered_page_store`, and a batch receives all pages of the listings it affects.
The buffer is a table because in Spark's state store a large listing would be one row in one task.

When lateness is bounded, the state store holds only an event-time timer per listing. Once it fires,
no further page can be accepted, so the listing is closed and its pages are evicted.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from partdemand.extraction.listings import RowReader
from partdemand.operators.catalog import parse_catalog_pages
from partdemand.operators.categories import get_category_urls
from partdemand.operators.joins import lookup
from partdemand.operators.pagination import LISTING_KEY, PAGE_KEY
from partdemand.sources import upserts
from partdemand.sources.scratch import materialize
from partdemand.sources.store import Store
from partdemand.streaming.runner import start, with_event_time

# Eviction rewrites the buffer, so defer it until closed listings exceed this fraction of its pages.
FREED_SHARE = 0.05


@dataclass(frozen=True)
class CrawlBatch:
    """The changes in one micro-batch.

    `pages` has all buffered pages, including the `added` ones, of listings that received a page or
    are `closing`. `now` is the stream's latest capture time, if the job tracks event time.
    """

    number: int
    added: DataFrame
    closing: DataFrame
    pages: DataFrame
    now: Column | None


def start_listing_stream(
    snapshots: DataFrame,
    categories: DataFrame,
    read_row: RowReader,
    process_batch: Callable[[CrawlBatch], None],
    sink: Store,
    stall_seconds: int,
    max_delay: str | None = None,
    every: str | None = None,
    keep_clock: bool = False,
) -> StreamingQuery:
    """Call `process_batch` for each micro-batch. It must commit to `sink` last.

    With `max_delay`, such as "1 hour", a page is dropped if the stream is already that far past
    its capture time, or if its listing has been inactive for `max_delay` plus `stall_seconds`.
    """
    spark, keep_clock = snapshots.sparkSession, keep_clock or max_delay is not None
    urls = materialize(get_category_urls(categories), "listing-urls")
    parsed_pages = parse_catalog_pages(
        urls, snapshots.where("kind = 'listing'"), read_row
    )
    page_store = buffered_page_store(
        spark, sink.path, parsed_pages.schema.toNullable().toDDL()
    )
    closed_store = upserts.sharded_store(
        spark, f"{sink.path}/_closed", "listing_url string"
    )
    event_time_store = Store(spark, f"{sink.path}/_clock", "captured_at timestamp_ntz")

    def write_batch(events: DataFrame, batch_id: int) -> None:
        previous_time, current_time = (
            _advance_event_time(event_time_store, events, batch_id)
            if keep_clock
            else (None, None)
        )
        closing = events.select(*LISTING_KEY).limit(0)
        if max_delay is not None:
            is_late = F.col("captured_at") <= previous_time - F.expr(
                f"INTERVAL '{max_delay}'"
            )
            on_time = events.where(~is_late.eqNullSafe(True))
            events = lookup(
                on_time,
                _read_prior_state(closed_store, events, batch_id),
                LISTING_KEY,
                "left_anti",
            )
            closing = upserts.extend(
                closed_store, events.where("event = 'timeout'"), LISTING_KEY, batch_id
            )

        existing_pages = _read_prior_state(page_store, events, batch_id)
        new_pages = (
            events.where("event = 'page'")
            .dropDuplicates(PAGE_KEY)
            .join(existing_pages, PAGE_KEY, "left_anti")
        )
        added = upserts.extend(page_store, new_pages, LISTING_KEY, batch_id)
        process_batch(
            CrawlBatch(
                batch_id,
                added,
                closing,
                added.unionByName(existing_pages),
                current_time,
            )
        )
        if max_delay is not None:
            _free(page_store, closed_store)

    sources = {"page": parsed_pages}
    if keep_clock:
        sources["capture"] = snapshots.select("captured_at")
    if max_delay is not None:
        sources["timeout"] = _detect_stalled_listings(
            snapshots, stall_seconds, max_delay
        )
    events, *other_streams = (
        df.withColumn("event", F.lit(name)) for name, df in sources.items()
    )
    for df in other_streams:
        events = events.unionByName(df, allowMissingColumns=True)
    return start(events, sink, write_batch, every)


def buffered_page_store(spark: SparkSession, verdicts_path: str, columns: str) -> Store:
    return upserts.sharded_store(spark, f"{verdicts_path}/_held_pages", columns)


def _read_prior_state(store: Store, events: DataFrame, batch_id: int) -> DataFrame:
    """Read the rows stored for the events' listings before this batch, even on a retry."""
    prior_state = store.read_batches().where(F.col("batch") < batch_id).drop("batch")
    return upserts.filter_by_keys(prior_state, events, LISTING_KEY)


def _detect_stalled_listings(
    snapshots: DataFrame, seconds: int, max_delay: str
) -> DataFrame:
    """Emit each `listing_url` once the watermark is `seconds` past its latest capture."""

    def update_state(
        key: tuple, captures: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        capture_times_ms = [int(pdf.millis.max()) for pdf in captures if len(pdf)]
        latest_ms = max([*capture_times_ms, *(state.getOption or ())])
        if (
            state.hasTimedOut
            or latest_ms + 1000 * seconds < state.getCurrentWatermarkMs()
        ):
            state.remove()
            yield pd.DataFrame({"listing_url": list(key)})
        else:
            state.update((latest_ms,))
            state.setTimeoutTimestamp(latest_ms + 1000 * seconds)

    # All page kinds must advance the watermark. Spark pushes filters below it, but not generators.
    listing_url = "explode(if(kind = 'listing', array(page_key), NULL)) AS listing_url"
    return (
        with_event_time(
            snapshots.select("kind", "page_key", "captured_at"), "captured_at"
        )
        .withWatermark("event_time", max_delay)
        .selectExpr(listing_url, "event_time", "unix_millis(event_time) AS millis")
        .groupBy("listing_url")
        .applyInPandasWithState(
            update_state,
            "listing_url string",
            "latest long",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def _advance_event_time(
    store: Store, events: DataFrame, batch_id: int
) -> tuple[Column, Column]:
    """Persist the max capture time; return its values before and after the batch (null if none)."""

    def collect_max_time(df: DataFrame) -> Column:
        return F.lit(df.selectExpr("string(max(captured_at))").first()[0]).cast(
            "timestamp_ntz"
        )

    previous = store.read_batch(batch_id - 1)
    latest = events.select("captured_at").union(previous).agg(F.max("captured_at"))
    return collect_max_time(previous), collect_max_time(
        store.carry_over(latest.toDF("captured_at"), batch_id)
    )


def _free(page_store: Store, closed_store: Store) -> None:
    """Evict pages of listings closed since the last rewrite, once they exceed `FREED_SHARE`."""
    recently_closed = closed_store.read_batches().where(
        F.col("batch") >= min(page_store.batches())
    )
    pages = lookup(
        page_store.read(),
        recently_closed.selectExpr(*LISTING_KEY, "true AS closed"),
        LISTING_KEY,
        "left",
    )
    num_closed, num_buffered = pages.agg(F.count("closed"), F.count("*")).first()
    if num_closed > FREED_SHARE * num_buffered:
        upserts.rewrite(page_store, pages.where("closed IS NULL"), LISTING_KEY)
        page_store.free_superseded()
