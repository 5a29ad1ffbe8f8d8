"""Append a marketplace capture run to the stored `offers` and `demand` tables."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.extraction.charts import chart_points
from partdemand.extraction.offers import offer_rows
from partdemand.extraction.reader import read_html
from partdemand.functions.text import is_non_empty
from partdemand.operators.joins import prefilter
from partdemand.operators.offers import VISIT_KEY, current_offers, compute_stock_totals
from partdemand.operators.ordering import last_per_key
from partdemand.operators.scoring import compute_ratings_for_parts
from partdemand.sources.schemas import INPUT_TABLES
from partdemand.sources.scratch import materialize
from partdemand.sources.store import Store, publish
from partdemand.sources.tables import Tables

_COUNTS = ("visits_added", "charts_added", "offer_rows_added", "points_added")


def append_market_run(
    tables: Tables, as_of: date, output: str, months: int = 12
) -> DataFrame:
    """Append records from offer and chart pages to `offers` and `demand`, with their capture time.

    New stores are seeded from the input tables of the same name. Pages already stored are skipped.
    Empty pages are only listed in `empty_pages`, so a failed capture never clears a part's stock.
    Returns the appended counts for each captured part, with its updated stock and rating.
    """
    document = F.col("document")
    offer_records = F.transform(
        offer_rows(document), lambda row, i: row.withField("row_no", i + 1)
    )
    points = F.filter(
        chart_points("html"), lambda point: F.isnotnull(point["search_date"])
    )
    parsed = {
        "offers": read_html(tables.pages("offers"), records=offer_records),
        "demand": tables.pages("chart").withColumn("records", points),
    }

    def load_table(name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        latest_pages = _last_pages(parsed[name])
        return latest_pages, *_append_new_pages(tables, name, latest_pages, output)

    # Load concurrently: each page kind is clustered in a subset of files, so one load idles cores.
    with ThreadPoolExecutor(len(parsed)) as pool:
        futures = [pool.submit(copy_context().run, load_table, name) for name in parsed]
    (visits, offers, visit_counts), (charts, demand, chart_counts) = (
        f.result() for f in futures
    )
    pages = visits.drop("records").union(charts.drop("records"))
    publish(pages.filter("NOT has_rows").drop("has_rows"), f"{output}/empty_pages")

    parts = materialize(pages.select("part_id").distinct(), "captured-parts")
    (offers,) = prefilter([offers], parts, "part_id")
    summary = parts
    for metrics in (
        visit_counts.toDF("part_id", "visits_added", "offer_rows_added"),
        chart_counts.toDF("part_id", "charts_added", "points_added"),
        offers.groupBy("part_id").agg(F.max("captured_at").alias("last_visit_at")),
        compute_stock_totals(current_offers(offers)),
        compute_ratings_for_parts(parts, demand, as_of, months),
    ):
        summary = summary.join(metrics, "part_id", "left")
    summary = summary.select(
        "part_id", *_COUNTS, "last_visit_at", "brokers", "units", "rating"
    )
    return summary.fillna(0, [*_COUNTS, "brokers", "units"])


def _last_pages(parsed: DataFrame) -> DataFrame:
    """Deduplicate pages by part and capture time, keeping the last page and its `records`."""
    pages = parsed.filter(is_non_empty("page_key")).withColumnRenamed(
        "page_key", "part_id"
    )
    latest_pages = last_per_key(
        pages.select("kind", *VISIT_KEY, "seq", "records"), VISIT_KEY, ["seq"]
    )
    has_rows = F.coalesce(F.array_size("records") > 0, F.lit(False))
    return materialize(latest_pages.withColumn("has_rows", has_rows), "market-pages")


def _append_new_pages(
    tables: Tables, name: str, pages: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Append new pages' records. Return all stored rows and added page and row counts per part."""
    store = Store(tables.spark, f"{output}/{name}", INPUT_TABLES[name]).seed(
        tables.read(name)
    )
    new_pages = pages.join(
        store.read().select(*VISIT_KEY).distinct(), list(VISIT_KEY), "left_anti"
    )
    appended_rows = store.append(new_pages.select(*VISIT_KEY, F.inline("records")))
    return store.read(), appended_rows.groupBy("part_id").agg(
        F.count_distinct("captured_at"), F.count("*")
    )
