"""Map brokers' manufacturer spellings to canonical registry names."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.functions.common import let
from partdemand.operators.joins import lookup
from partdemand.operators.offers import UNKNOWN_MFG
from partdemand.operators.ordering import first_per_key
from partdemand.operators.registry import distinct_names
from partdemand.operators.supply import get_latest_suppliers
from partdemand.sources.scratch import materialize

# Legal entity suffixes, ignored when matching company names.
LEGAL_FORMS = (
    "ag",
    "co",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "llc",
    "ltd",
    "plc",
    "sa",
)
MIN_ABBREVIATION_LENGTH = 3

_ACCENTED_CHARS = "".join(map(chr, range(0xE0, 0x180)))
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_CHARS
)


def resolve_manufacturer_aliases(
    offers: DataFrame, manufacturers: DataFrame, catalog_rows: DataFrame
) -> DataFrame:
    """Return one row per `spelling` in the cleaned offers, with its registry `manufacturer`.

    `method` is the match type: 'exact', 'normalized' (ignoring case, accents, punctuation and
    legal suffix), 'annotated' (the name followed by a note) or 'abbreviated' (a prefix or
    initials). If several names match, the catalog supplier with the most offered parts is chosen,
    and `confidence` is its share of the matching suppliers' parts.

    Unresolved spellings have a null `manufacturer`. Their method is 'unknown' (no name matches),
    'ambiguous' (several match and the catalog has no evidence for any) or 'unregistered' (the match
    is a catalog supplier, shown in `matched_name`, that is missing from the registry).
    """
    spelling_counts = materialize(
        offers.filter(F.col("mfg") != UNKNOWN_MFG)
        .groupBy(F.col("mfg").alias("spelling"), "part_id")
        .count()
        .transform(lookup, get_latest_suppliers(catalog_rows), "part_id", "left")
        .groupBy("spelling", "supplier")
        .agg(F.count("*").alias("parts"), F.sum("count").alias("offer_count")),
        "spellings",
    )
    spellings = spelling_counts.groupBy("spelling").agg(
        F.sum("offer_count").alias("offer_count")
    )
    names = materialize(_get_canonical_names(manufacturers, catalog_rows), "names")
    best_matches = first_per_key(
        _match_by_catalog_majority(spelling_counts).unionByName(
            _match_names_by_text(spellings, names)
        ),
        ["spelling"],
        ["distance", F.desc("catalog_parts"), F.length("key").desc(), "key"],
    )
    method = (
        F.when(F.isnull("key"), "unknown")
        .when(F.expr("catalog_parts = 0 AND confidence < 1"), "ambiguous")
        .when(~F.col("registered"), "unregistered")
        .when(F.expr("spelling = name"), "exact")
        .otherwise(F.get(F.lit(["normalized", "annotated", "abbreviated"]), "distance"))
    )
    return (
        lookup(spellings.join(best_matches, "spelling", "left"), names, "key", "left")
        .withColumn("method", method)
        .withColumn("matched_name", F.expr("if(method = 'ambiguous', NULL, name)"))
        .selectExpr(
            "spelling",
            "if(registered, matched_name, NULL) AS manufacturer",
            "method",
            "matched_name",
            "confidence",
            "coalesce(catalog_parts, 0) AS catalog_parts",
            "offer_count",
        )
    )


def _tokenize_name(column: str) -> Column:
    normalized = F.translate(F.lower(column), _ACCENTED_CHARS, _UNACCENTED_CHARS)
    tokens = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.filter(tokens, lambda token, i: (i == 0) | ~token.isin(*LEGAL_FORMS))


def _key(column: str) -> Column:
    return F.array_join(_tokenize_name(column), "")


def _index_entry(distance: int, text: Column) -> Column:
    return F.struct(F.lit(distance).alias("distance"), F.xxhash64(text).alias("hash"))


def _name_index_entries(column: str) -> Column:
    """Build a name's index entries for normalized, annotated and abbreviated matches."""

    def build_entries(tokens: Column) -> Column:
        key = F.array_join(tokens, "")
        lengths = F.sequence(
            F.least(F.lit(MIN_ABBREVIATION_LENGTH), F.length(key)), F.length(key)
        )
        prefixes = F.transform(lengths, lambda length: F.left(key, length))
        initials = F.array_join(
            F.transform(tokens, lambda token: F.left(token, F.lit(1))), ""
        )
        abbrevs = F.array_append(
            prefixes, F.when(F.size(tokens) > 1, initials).otherwise(key)
        )
        abbrev_entries = F.transform(
            F.array_distinct(abbrevs), lambda text: _index_entry(2, text)
        )
        return F.concat(
            F.array(_index_entry(0, key), _index_entry(1, key)), abbrev_entries
        )

    return let(_tokenize_name(column), build_entries)


def _spelling_lookup_entries(column: str) -> Column:
    """Build a spelling's lookup entries for normalized, abbreviated and annotated matches."""

    def build_entries(tokens: Column) -> Column:
        key = F.array_join(tokens, "")
        prefix_entries = F.transform(
            tokens,
            lambda _, i: _index_entry(1, F.array_join(F.slice(tokens, 1, i + 1), "")),
        )
        return F.concat(
            F.array(_index_entry(0, key), _index_entry(2, key)), prefix_entries
        )

    return let(_tokenize_name(column), build_entries)


def _get_canonical_names(
    manufacturers: DataFrame, catalog_rows: DataFrame
) -> DataFrame:
    """Return one `name` per `key` in the registry or the catalog, with a `registered` flag.

    Among a registered name's variants, prefer the one used in the catalog, then one that is
    trimmed and not all uppercase.
    """
    registered = (
        distinct_names(manufacturers).toDF("name").withColumn("registered", F.lit(True))
    )
    suppliers = catalog_rows.selectExpr(
        "supplier AS name", "true AS supplies"
    ).distinct()
    names = (
        registered.join(suppliers, "name", "full")
        .fillna(False)
        .withColumn("key", _key("name"))
        .filter("key <> ''")
    )
    is_padded_or_uppercase = F.expr("name <> trim(name) OR name = upper(name)")
    sort_order = [
        F.desc("registered"),
        F.desc("supplies"),
        is_padded_or_uppercase,
        "name",
    ]
    return first_per_key(names, ["key"], sort_order).select("key", "name", "registered")


def _match_names_by_text(spellings: DataFrame, names: DataFrame) -> DataFrame:
    """Match spellings to names by text alone.

    Names that share an index entry are aggregated before the join to avoid fan-out.
    """
    index = (
        names.withColumn("entry", F.explode(_name_index_entries("name")))
        .groupBy("entry")
        .agg(F.min("key").alias("key"), (1 / F.count("*")).alias("confidence"))
    )
    lookup_keys = spellings.select(
        "spelling", F.explode(_spelling_lookup_entries("spelling")).alias("entry")
    )
    return lookup(lookup_keys, index, "entry").selectExpr(
        "spelling", "key", "entry.distance", "confidence", "0L AS catalog_parts"
    )


def _match_by_catalog_majority(spelling_counts: DataFrame) -> DataFrame:
    """Return the matching supplier with the most offered parts per spelling and match distance."""
    common_entries = F.array_intersect(
        _spelling_lookup_entries("spelling"), _name_index_entries("supplier")
    )
    return (
        spelling_counts.select(
            "spelling",
            "parts",
            _key("supplier").alias("key"),
            F.explode(F.slice(F.sort_array(common_entries["distance"]), 1, 1)).alias(
                "distance"
            ),
        )
        .filter("key <> ''")
        .groupBy("spelling", "distance", "key")
        .agg(F.sum("parts").alias("parts"))
        .groupBy("spelling", "distance")
        .agg(
            F.expr("min(struct(-parts, key)).key AS key"),
            F.expr("max(parts) / sum(parts) AS confidence"),
            F.max("parts").alias("catalog_parts"),
        )
    )
