"""Sessionize listing captures using time spans that can be merged in any order.

A span has `listing_url`, `first_at`, `last_at`, `page_count` and `blank_pages`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partdemand.functions.dates import epoch_micros


def build_capture_spans(captures: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate captures into one span per listing and time bucket of `gap_seconds`.

    Captures in one bucket always belong to the same session. The number of spans per listing is
    bounded by the crawl duration, regardless of page count.
    """
    micros = epoch_micros("captured_at")
    bucket_start = micros - F.pmod(micros, F.lit(gap_seconds * 1_000_000))
    return (
        captures.groupBy("listing_url", bucket_start.alias("slot"))
        .agg(
            F.min("captured_at").alias("first_at"),
            F.max("captured_at").alias("last_at"),
            F.count("*").alias("page_count"),
            F.count_if("blank").alias("blank_pages"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge spans that overlap or are less than `gap_seconds` apart."""
    window = Window.partitionBy("listing_url").orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.expr(f"first_at - heard_until >= INTERVAL {gap_seconds} SECONDS")
    return (
        spans.withColumn("heard_until", prev_max_end)
        .withColumn("session_no", F.count_if(is_new_session).over(window))
        .groupBy("listing_url", "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("page_count").alias("page_count"),
            F.sum("blank_pages").alias("blank_pages"),
        )
        .drop("session_no")
    )
