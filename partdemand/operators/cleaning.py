"""Column cleaning functions for use with `DataFrame.transform`. None of them drops rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.functions.dates import chart_date
from partdemand.functions.numbers import parse_item_count, parse_price
from partdemand.functions.strict_json import parse_json
from partdemand.functions.text import normalize_token, clean_text
from partdemand.functions.urls import SHOP_URL, resolve_url


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize whitespace in the given text columns."""
    return df.withColumns({name: clean_text(name) for name in columns})


def resolve_urls(
    df: DataFrame, columns: Sequence[str], base_url: str = SHOP_URL
) -> DataFrame:
    """Replace the links in the given columns with absolute URLs."""
    return df.withColumns({name: resolve_url(name, base_url) for name in columns})


def clean_chart_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip everything except ASCII letters, digits and commas from the given columns."""
    return df.withColumns({name: normalize_token(name) for name in columns})


def parse_prices(df: DataFrame, column: str = "price_text") -> DataFrame:
    """Add `price` where the text is a plain number, preserving the source column."""
    return df.withColumn("price", parse_price(column))


def parse_item_counts(df: DataFrame, column: str) -> DataFrame:
    """Add `num_of_products`, parsed from a string such as `(1,234 Items)`."""
    return df.withColumn("num_of_products", parse_item_count(column))


def parse_chart_dates(df: DataFrame, column: str) -> DataFrame:
    """Add `search_date`, parsed from a string such as `2021,0,5` (months are zero-based)."""
    return df.withColumn("search_date", chart_date(F.split(column, ",")))


def parse_json_column(
    df: DataFrame, column: str, schema: str | None = None
) -> DataFrame:
    """Convert a JSON column to a variant or to the given schema. Malformed JSON becomes null."""
    parsed = parse_json(column)
    return df.withColumn(
        column, F.try_variant_get(parsed, "$", schema) if schema else parsed
    )
