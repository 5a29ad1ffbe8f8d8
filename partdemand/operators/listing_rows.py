"""Transformations on listing rows that were split into headers and cells at capture time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.functions.cells import (
    CATALOG_HEADERS,
    get_cell_by_header,
    header_cell_pairs,
    is_well_formed,
)
from partdemand.functions.numbers import parse_price
from partdemand.functions.text import clean_text, is_non_empty
from partdemand.operators import pagination
from partdemand.operators.catalog import to_catalog_schema
from partdemand.operators.categories import get_category_urls
from partdemand.operators.cleaning import normalize_text
from partdemand.operators.graph import resolve_chains
from partdemand.operators.joins import lookup
from partdemand.operators.ordering import last_per_key
from partdemand.operators.pagination import PAGE_KEY
from partdemand.sources.scratch import materialize

ROW_KEY = [*PAGE_KEY, "row_no"]

REPLACEMENT_HEADER = "Replacement"
ACTIVE = "Active"
# Headers for sales attributes, as opposed to technical specifications.
COMMERCIAL_HEADERS = (*CATALOG_HEADERS.values(), "Packaging", REPLACEMENT_HEADER)


def _clean_texts(array_column: str) -> Column:
    return F.transform(array_column, clean_text)


def keep_well_formed_rows(listing_rows: DataFrame) -> DataFrame:
    return listing_rows.filter(is_well_formed("headers", "cells"))


def normalize_listing_text(listing_rows: DataFrame) -> DataFrame:
    """Return each row's normalized model and name, and the number of cells that need cleaning."""
    dirty_cells = F.filter("cells", lambda cell: clean_text(cell) != cell)
    return (
        normalize_text(listing_rows, ["product_model", "product_name"])
        .withColumn("dirty_cells", F.coalesce(F.array_size(dirty_cells), F.lit(0)))
        .select(*ROW_KEY, "product_model", "product_name", "dirty_cells")
        .distinct()
    )


def page_fingerprints(listing_rows: DataFrame) -> DataFrame:
    """Summarize each page, including the `row_count` and `fingerprint` of its well-formed rows."""
    is_valid = is_well_formed("headers", "cells")
    # Including the row number deduplicates rows but preserves ids that repeat within a page.
    distinct_rows = F.collect_set(F.when(is_valid, F.struct("product_id", "row_no")))
    return (
        listing_rows.groupBy(*PAGE_KEY)
        .agg(
            F.sort_array(distinct_rows["product_id"]).alias("ids"),
            F.bool_or(is_valid & F.col("has_next")).alias("has_next"),
        )
        .withColumns(
            {
                "row_count": F.size("ids").cast("bigint"),
                "fingerprint": F.array_join("ids", ","),
                **pagination.summary_columns("ids"),
            }
        )
        .drop("ids")
    )


def _mark_accepted_pages(listing_rows: DataFrame) -> DataFrame:
    return pagination.mark_accepted(
        materialize(page_fingerprints(listing_rows), "page-summaries")
    )


def mark_stale_pages(listing_rows: DataFrame) -> DataFrame:
    """Return non-empty pages, excluding broken listings. `accepted` is false for stale pages."""
    marked_pages = _mark_accepted_pages(listing_rows).filter("row_count > 0")
    broken_listings = marked_pages.filter("broken").select("listing_url").distinct()
    return lookup(marked_pages, broken_listings, "listing_url", "left_anti").select(
        *PAGE_KEY, "row_count", "fingerprint", "accepted"
    )


def get_complete_listing_pages(listing_rows: DataFrame) -> DataFrame:
    """Return the catalog's source pages: accepted pages of complete listings, up to `end_seq`."""
    marked_pages = _mark_accepted_pages(listing_rows)
    catalog_pages = pagination.keep_complete_listings(
        marked_pages, pagination.classify_listings(marked_pages)
    )
    return catalog_pages.select(*PAGE_KEY, "end_seq")


def listing_completeness(categories: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Return each known listing's crawl status and accepted page count, up to its last page."""
    marked_pages = _mark_accepted_pages(listing_rows)
    is_counted = F.expr("accepted AND (status = 'incomplete' OR seq <= end_seq)")
    return (
        lookup(marked_pages, pagination.classify_listings(marked_pages), "listing_url")
        .groupBy("listing_url", "status", "end_seq")
        .agg(F.count_if(is_counted).alias("accepted_pages"))
        .transform(pagination.with_uncaptured, get_category_urls(categories))
        .fillna({"accepted_pages": 0})
    )


def project_catalog(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Project well-formed rows to the cleaned catalog columns. Missing headers yield null."""
    cell_columns = {
        name: get_cell_by_header(header, "headers", "cells")
        for name, header in CATALOG_HEADERS.items()
    }
    extracted = rows.withColumn("headers", _clean_texts("headers")).withColumns(
        cell_columns
    )
    return to_catalog_schema(
        normalize_text(extracted, ["product_model", "product_name", *cell_columns]),
        *extra_columns
    )


def latest_product_rows(listing_rows: DataFrame) -> DataFrame:
    """Build the catalog from the latest row for each product in each complete listing."""
    catalog_rows = project_catalog(keep_well_formed_rows(listing_rows), "seq", "row_no")
    latest_rows = pagination.get_latest_product_rows(
        catalog_rows, get_complete_listing_pages(listing_rows)
    )
    return latest_rows.drop("seq", "row_no")


def listing_header_profile(listing_rows: DataFrame) -> DataFrame:
    """Profile each header: listing, row and non-empty counts, cardinality and most common value."""
    valid_rows = keep_well_formed_rows(listing_rows)
    listing_counts = (
        valid_rows.select("listing_url", "headers")
        .distinct()
        .select("listing_url", F.explode(_clean_texts("headers")).alias("header"))
        .groupBy("header")
        .agg(F.count_distinct("listing_url").alias("listings"))
    )
    has_value = is_non_empty("cell")
    value_stats = (
        valid_rows.select(*ROW_KEY, "headers", "cells")
        .distinct()
        .select(_clean_texts("headers").alias("headers"), "cells")
        .select(F.inline(header_cell_pairs("headers", "cells")))
        .groupBy("header", clean_text("cell").alias("cell"))
        .count()
        .groupBy("header")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(has_value, F.col("count")).otherwise(0)).alias("filled_rows"),
            F.count_if(has_value).alias("distinct_values"),
            F.min(F.when(has_value, F.struct(-F.col("count"), "cell")))["cell"].alias(
                "top_value"
            ),
        )
    )
    return listing_counts.join(value_stats, "header")


def _get_product_specs(listing_rows: DataFrame) -> DataFrame:
    """Return each product's latest status, price and sorted technical attributes."""
    valid_rows = keep_well_formed_rows(listing_rows).filter(is_non_empty("product_id"))
    technical_attributes = F.filter(
        header_cell_pairs("headers", "cells"),
        lambda pair: is_non_empty(pair["cell"])
        & ~pair["header"].isin("", *COMMERCIAL_HEADERS),
    )
    status, price_text = (
        get_cell_by_header(CATALOG_HEADERS[name], "headers", "cells")
        for name in ("part_status", "price_text")
    )
    return (
        last_per_key(valid_rows, ["product_id"], ["captured_at", *ROW_KEY])
        .withColumns(
            {"headers": _clean_texts("headers"), "cells": _clean_texts("cells")}
        )
        .select(
            "product_id",
            status.alias("part_status"),
            parse_price(price_text).alias("price"),
            F.sort_array(technical_attributes).alias("specification"),
        )
    )


def cheapest_equivalents(listing_rows: DataFrame) -> DataFrame:
    """For each inactive product, find the cheapest active one with the same specification."""
    products = materialize(_get_product_specs(listing_rows), "specifications")
    is_active = F.col("part_status") == ACTIVE
    cheapest_by_spec = (
        products.filter(is_active & F.expr("price > 0 AND size(specification) > 0"))
        .groupBy("specification")
        .agg(
            F.count("*").alias("equivalents"),
            F.min(F.struct("price", "product_id")).alias("best"),
        )
    )
    inactive_products = products.filter(is_non_empty("part_status") & ~is_active)
    return lookup(
        inactive_products, cheapest_by_spec, "specification", "left"
    ).selectExpr(
        "product_id",
        "part_status",
        "coalesce(equivalents, 0) AS equivalents",
        "best.product_id AS best_product_id",
        "best.price AS best_price",
    )


def replacement_chains(listing_rows: DataFrame) -> DataFrame:
    """Resolve each replaced model to its direct successor and the final model in its chain."""
    replacement = clean_text(
        get_cell_by_header(REPLACEMENT_HEADER, _clean_texts("headers"), "cells")
    )
    edges = (
        keep_well_formed_rows(listing_rows)
        .select(clean_text("product_model").alias("node"), replacement.alias("named"))
        .groupBy("node")
        .agg(F.expr("min(nullif(named, '')) AS next"))
        .filter(is_non_empty("node") & F.isnotnull("next"))
    )
    return resolve_chains(edges).selectExpr(
        "node AS product_model",
        "next AS next_model",
        "last AS final_model",
        "hops",
        "hops IS NULL AS endless",
    )
