"""Parse rating request parameters and match requested part numbers to the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.functions.strict_json import has_type, typed_member
from partdemand.functions.text import normalize_token, is_non_empty
from partdemand.operators.cleaning import parse_json_column
from partdemand.operators.inventory import get_watched_parts
from partdemand.operators.joins import lookup

# Maps the marketplace's chart duration codes to months.
DURATION_MONTHS = {3: 3, 5: 12}


def parse_request_params(watchlist: DataFrame) -> DataFrame:
    """Parse each request's parameters. Malformed JSON and fields of the wrong type yield nulls."""
    months = F.map_from_arrays(
        F.lit(list(DURATION_MONTHS)), F.lit(list(DURATION_MONTHS.values()))
    )
    duration = typed_member("params", "$.duration", "bigint")
    tags = typed_member("params", "$.desk.tags", "array<variant>")
    return (
        parse_json_column(watchlist, "params")
        .select(
            "request_id",
            F.coalesce(has_type("params", "OBJECT"), F.lit(False)).alias("is_object"),
            F.try_element_at(months, duration.try_cast("int")).alias("history_months"),
            typed_member("params", "$.region", "bigint").alias("region_code"),
            typed_member("params", "$.desk.team", "string").alias("team"),
            F.array_size(tags).alias("tag_count"),
        )
        .distinct()
    )


def _distinct_models(catalog_rows: DataFrame) -> DataFrame:
    return (
        catalog_rows.select("product_model")
        .filter(is_non_empty("product_model"))
        .distinct()
    )


def match_to_catalog(watchlist: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Match requested part numbers to models exactly, or else ignoring case and punctuation."""
    models = _distinct_models(catalog_rows)
    models_by_token = (
        models.groupBy(F.upper(normalize_token("product_model")).alias("token"))
        .agg(F.min("product_model").alias("similar"), F.count("*").alias("candidates"))
        .filter(is_non_empty("token"))
    )
    requested_parts = (
        get_watched_parts(watchlist)
        .join(models, F.col("part_id") == F.col("product_model"), "left")
        .withColumn("token", F.upper(normalize_token("part_id")))
    )
    match_type = (
        F.when(F.isnotnull("product_model"), "exact")
        .when(F.isnotnull("similar"), "token")
        .otherwise("none")
    )
    return lookup(requested_parts, models_by_token, "token", "left").select(
        "part_id",
        match_type.alias("match_type"),
        F.coalesce("product_model", "similar").alias("product_model"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )


def suggest_part_numbers(watchlist: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Return all models at edit distance 1 from a requested part number not in the catalog.

    Strings are indexed by the prefix and suffix around each single-character wildcard. Two strings
    share a join key only if they are one edit apart, so the join generates no spurious candidates.
    """
    models = _distinct_models(catalog_rows)
    # The key count grows with string length, so drop junk input whose length is near no model's.
    candidate_lengths = models.selectExpr(
        "explode(sequence(length(product_model) - 1, length(product_model) + 1)) AS length"
    ).distinct()
    unmatched_parts = (
        get_watched_parts(watchlist)
        .join(models.toDF("part_id"), "part_id", "left_anti")
        .withColumn("length", F.length("part_id"))
        .transform(lookup, candidate_lengths, "length")
    )
    model_keys = F.array_append(
        _wildcard_hashes("product_model", width=1), F.xxhash64("product_model")
    )
    part_keys = F.concat(
        _wildcard_hashes("part_id", width=1),
        _wildcard_hashes("part_id", width=0),
        _deletion_hashes("part_id"),
    )
    length_diff = F.length("product_model") - F.length("part_id")
    edit_type = (
        F.when(length_diff > 0, "insert")
        .when(length_diff < 0, "delete")
        .otherwise("replace")
    )
    # Spark's size estimates ignore `explode`, so without the hint it might broadcast an index.
    return (
        unmatched_parts.select("part_id", F.explode(part_keys).alias("entry"))
        .join(models.withColumn("entry", F.explode(model_keys)).hint("merge"), "entry")
        .select("part_id", "product_model")
        .filter(F.levenshtein("part_id", "product_model", 1) == 1)
        .distinct()
        .withColumn("edit_type", edit_type)
    )


def _wildcard_hashes(column: str, width: int) -> Column:
    """Hash the prefix and suffix around a `width`-character wildcard at each position."""
    return F.transform(
        F.sequence(F.lit(0), F.length(column) - width),
        lambda offset: F.xxhash64(
            F.left(column, offset), F.substr(column, offset + (width + 1))
        ),
    )


def _deletion_hashes(column: str) -> Column:
    """Hash each variant of the string with one character deleted."""
    return F.transform(
        F.sequence(F.lit(1), F.length(column)),
        lambda pos: F.xxhash64(F.overlay(column, F.lit(""), pos, 1)),
    )
