"""Strict RFC 8259 JSON parsing built on Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from partdemand.functions.common import ColumnOrName


def parse_json(text: ColumnOrName) -> Column:
    """Parse a string into a variant, or return null unless it is exactly one JSON value.

    `try_parse_json` ignores trailing content after the first value. No trailing content is valid
    inside both an array and an object, so parsing the string in both contexts rejects it.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(
        in_array.isNotNull(), F.try_variant_get(in_object, "$.value", "variant")
    )


def has_type(value: ColumnOrName, variant_type: str) -> Column:
    """Check whether a variant has the given type, e.g. `OBJECT`, `ARRAY`, `STRING` or `BIGINT`."""
    return F.schema_of_variant(value).startswith(variant_type)


def typed_member(value: ColumnOrName, path: str, sql_type: str) -> Column:
    """Return the member at `path` if it has this type, else null: `"3"` and `3.0` aren't bigints."""
    member = F.try_variant_get(value, path, "variant")
    variant_type = sql_type.partition("<")[0].upper()
    return F.when(
        has_type(member, variant_type), F.try_variant_get(value, path, sql_type)
    )
