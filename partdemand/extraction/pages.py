"""Operations on captured pages of any kind."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.functions.text import is_non_empty
from partdemand.operators.joins import lookup, prefilter

KINDS = ("search", "listing", "offers", "chart")

# Deduplication key: pages that match on these columns are duplicates of the same capture.
PAGE_ID = ("kind", "page_key", "seq")


def pages_for_keys(
    keys: DataFrame, pages: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the output of `parse` for the pages matching `keys`, which must be distinct.

    The first column of `keys` is the page key, named as in the output of `parse`, optionally
    followed by `seq`. Raw pages are never shuffled by key: they are prefiltered at the scan,
    regardless of the number of keys, and the exact join runs after parsing. An inner join is used
    because Spark would push a semi join down below the parsing step.
    """
    key_columns = ["page_key", *keys.columns[1:]]
    (candidate_pages,) = prefilter([pages], keys.toDF(*key_columns), key_columns)
    parsed = parse(candidate_pages)
    return lookup(parsed, keys, keys.columns).select(*parsed.columns)


def page_records(pages: DataFrame, key_alias: str, position_alias: str) -> DataFrame:
    """Explode `records`, an array of structs parsed from each page, into numbered rows.

    Pages are parsed in the scan stage and deduplicated afterwards, so only the records are
    shuffled, not the HTML. For streaming input, deduplication is left to the sink.
    """
    parsed = pages.select("page_key", "seq", "records")
    if not pages.isStreaming:
        parsed = parsed.dropDuplicates(["page_key", "seq"])
    exploded = parsed.selectExpr(
        "page_key", "seq", "posexplode(records) AS (position, record)"
    )
    return exploded.selectExpr(
        f"page_key AS {key_alias}",
        "seq",
        f"position + 1 AS {position_alias}",
        "record.*",
    )


def with_outcome(pages: DataFrame) -> DataFrame:
    """Add `outcome`: 'stored' for a valid page, otherwise its first validation error."""
    return pages.withColumn(
        "outcome",
        F.when(F.isnull("kind") | ~F.col("kind").isin(*KINDS), "unknown_kind")
        .when(F.isnull("page_key") | ~is_non_empty("page_key"), "no_key")
        .when(F.isnull("html") | ~is_non_empty("html"), "no_html")
        .otherwise("stored"),
    )
