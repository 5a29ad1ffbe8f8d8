"""Streaming jobs that monitor requests and crawl activity.

`max_delay` bounds the size of Spark's state; see `runner.deduplicate_stream`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partdemand.functions.dates import to_utc_ntz
from partdemand.functions.text import is_non_empty
from partdemand.operators import fulfilment, sessions
from partdemand.operators.pagination import LISTING_KEY, STALL_SECONDS
from partdemand.sources import upserts
from partdemand.sources.scratch import materialize
from partdemand.sources.store import Store
from partdemand.streaming.runner import deduplicate_stream, start

REQUEST_WINDOWS_SCHEMA = "part_id string, window_start timestamp_ntz, window_end timestamp_ntz, requests bigint"
SESSIONS_SCHEMA = (
    "listing_url string, first_at timestamp_ntz, last_at timestamp_ntz, page_count bigint, "
    "blank_pages bigint"
)
FULFILMENT_SCHEMA = "request_id bigint, part_id string, requested_at timestamp_ntz, served_at timestamp_ntz"
_WINDOW = ["part_id", "window_start"]
_REQUEST = ["request_id"]


def _select_valid_requests(watchlist: DataFrame) -> DataFrame:
    return watchlist.filter(is_non_empty("part_id")).select(
        "request_id", "part_id", "requested_at"
    )


def _window_store(spark: SparkSession, output: str) -> Store:
    return Store(spark, f"{output}/request_windows", REQUEST_WINDOWS_SCHEMA)


def stream_request_windows(
    watchlist: DataFrame,
    output: str,
    days: int = 7,
    max_delay: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Count requests per part in sliding windows that start daily at midnight."""
    store = _window_store(watchlist.sparkSession, output)
    counts = (
        deduplicate_stream(
            _select_valid_requests(watchlist), ["request_id"], "requested_at", max_delay
        )
        .groupBy("part_id", F.window("event_time", f"{days} days", "1 day"))
        .agg(F.count("*").alias("requests"))
        .withColumn("window_start", to_utc_ntz("window.start"))
        .withColumn("window_end", to_utc_ntz("window.end"))
        .drop("window")
    )

    def write_batch(updated_counts: DataFrame, batch_id: int) -> None:
        upserts.upsert(store, updated_counts, _WINDOW, batch_id)

    return start(counts, store, write_batch, every)


def read_request_windows(
    spark: SparkSession, output: str, min_requests: int = 3
) -> DataFrame:
    """Read the windows with at least `min_requests` requests for a part, including open ones."""
    windows = upserts.latest(_window_store(spark, output).read_batches(), _WINDOW)
    return windows.filter(F.col("requests") >= min_requests)


def _session_store(spark: SparkSession, output: str) -> Store:
    return upserts.sharded_store(spark, f"{output}/capture_sessions", SESSIONS_SCHEMA)


def read_capture_sessions(spark: SparkSession, output: str) -> DataFrame:
    return upserts.latest(_session_store(spark, output).read_batches(), LISTING_KEY)


def stream_capture_sessions(
    snapshots: DataFrame,
    output: str,
    gap_seconds: int = STALL_SECONDS,
    max_delay: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each listing's captures with an inactivity gap of `gap_seconds`.

    Spark's session windows emit a session only after the watermark closes it. Merging into the
    stored sessions also exposes open ones, and lets a late page merge two sessions.
    """
    store = _session_store(snapshots.sparkSession, output)
    captures = snapshots.filter("kind = 'listing'").selectExpr(
        "page_key AS listing_url",
        "seq",
        "captured_at",
        "coalesce(html, '') = '' AS blank",
    )

    def write_batch(pages: DataFrame, batch_id: int) -> None:
        existing_sessions = upserts.read_latest_for_keys(store, pages, LISTING_KEY)
        spans = sessions.build_capture_spans(pages, gap_seconds).unionByName(
            existing_sessions
        )
        upserts.upsert(
            store, sessions.merge_spans(spans, gap_seconds), LISTING_KEY, batch_id
        )

    unique_captures = deduplicate_stream(
        captures, ["listing_url", "seq"], "captured_at", max_delay
    )
    return start(unique_captures, store, write_batch, every)


def _truncate_to_week(time_expr: str) -> Column:
    return F.expr(f"trunc(date({time_expr}), 'week')").alias("week")


def _weekly_store(spark: SparkSession, path: str, columns: str) -> Store:
    return Store(spark, path, f"{columns}, week date", partition_by=["week"])


def read_request_fulfilment(spark: SparkSession, output: str) -> DataFrame:
    store = _weekly_store(spark, f"{output}/request_fulfilment", FULFILMENT_SCHEMA)
    return upserts.latest(store.read_batches().drop("week"), _REQUEST)


def stream_request_fulfilment(
    watchlist: DataFrame,
    offers: DataFrame,
    output: str,
    within_seconds: int = 600,
    every: str | None = None,
) -> StreamingQuery:
    """Set each request's `served_at` to its part's first visit within `within_seconds`, or null.

    A stream-stream join would pair every request for a popular part with every nearby visit, and
    delay unmatched requests until the watermark passes. Instead, each batch selects candidate
    requests by part and time bucket, and matches them with visits on a single timeline.
    Both tables are partitioned by week, so a batch scans only the weeks around its own rows.
    """
    spark = watchlist.sparkSession
    store = _weekly_store(spark, f"{output}/request_fulfilment", FULFILMENT_SCHEMA)
    visit_store = _weekly_store(
        spark, f"{output}/visits", "part_id string, served_at timestamp_ntz"
    )
    visit_events = offers.selectExpr("part_id", "captured_at AS served_at")

    def read_weeks_in_range(
        source: Store, df: DataFrame, time_col: str, offset_seconds: int
    ) -> DataFrame:
        end_week = _truncate_to_week(f"{time_col} + INTERVAL {offset_seconds} SECONDS")
        weeks = F.explode(F.sequence(_truncate_to_week(time_col), end_week))
        return (
            source.read()
            .filter(upserts.build_partition_filter("week", df.select(weeks)))
            .drop("week")
        )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        new_visits = events.select(
            *visit_events.columns, _truncate_to_week("served_at")
        ).dropna()
        new_visits = upserts.extend(
            visit_store, new_visits.distinct(), ["part_id"], batch_id
        )
        existing_requests = read_weeks_in_range(
            store, new_visits, "served_at", -within_seconds
        )
        candidates = fulfilment.find_candidate_requests(
            existing_requests, new_visits, within_seconds
        )
        requests = _select_valid_requests(
            events.dropna(subset="request_id")
        ).unionByName(_select_valid_requests(candidates))
        requests = materialize(requests.distinct(), "open-requests")
        visits = read_weeks_in_range(
            visit_store, requests, "requested_at", within_seconds
        )
        matched = fulfilment.match_visits(requests, visits, within_seconds)
        upserts.upsert(
            store,
            matched.select("*", _truncate_to_week("requested_at")),
            _REQUEST,
            batch_id,
        )

    events = _select_valid_requests(watchlist).unionByName(
        visit_events, allowMissingColumns=True
    )
    return start(events, store, write_batch, every)
