"""Decode all named and numeric entities defined by the HTML standard."""

import json
from collections.abc import Mapping
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from partdemand.functions.common import let

# Entity names that are also recognized without a trailing semicolon, longest first.
_BARE_NAMES = "|".join(
    sorted((name for name in html5 if name[-1] != ";"), key=len, reverse=True)
)

# Numeric entities in this range map to Windows-1252 characters.
_LEGACY_CODES = range(128, 160)

_SURROGATE_OR_TOO_LARGE = r"(?i)\A(?:0000D[89A-F]|(?!000|0010)).+"
_REPLACEMENT_CHARACTER = "0000FFFD"


def decode_entities(
    text: Column, escapes: Mapping[str, str] | None = None, in_tag: str = "(?!)"
) -> Column:
    """Decode HTML entities and apply `escapes` to the decoded characters. Unknown names are kept.

    `in_tag` is a lookahead pattern that matches at positions inside a tag. There, a name with no
    semicolon is not decoded if a letter, digit or `=` follows it, which preserves query strings
    such as `?a=1&copy=2`.
    """
    escape_table = str.maketrans(dict(escapes or {}))
    # Spark map lookups are linear scans, so group the names by first letter and put the common
    # legacy names, which need no semicolon, first.
    by_initial = {}
    for name in sorted(html5, key=lambda name: name[:-1] not in html5):
        by_initial.setdefault(f"&{name[0]}", {})[f"&{name}"] = html5[name].translate(
            escape_table
        )
    entity_map = F.from_json(
        F.lit(json.dumps(by_initial)), "map<string, map<string, string>>"
    )
    legacy = {chr(code): unescape(f"&#{code};") for code in _LEGACY_CODES}
    overrides = F.from_json(
        F.lit(json.dumps(legacy | dict(escapes or {}))), "map<string, string>"
    )

    def decode_named(token: Column) -> Column:
        """Look up the full name, falling back to its longest prefix that needs no semicolon."""

        def replace_entity(name: Column) -> Column:
            decoded = F.try_element_at(
                F.try_element_at(entity_map, F.substring(name, 1, 2)), name
            )
            return F.concat(decoded, F.substr(token, F.length(name) + 1))

        def try_lookup(acc: Column, use_full_name: Column) -> Column:
            prefix = F.regexp_extract(token, rf"\A&(?:{_BARE_NAMES})", 0)
            return F.coalesce(
                acc, let(F.when(use_full_name, token).otherwise(prefix), replace_entity)
            )

        return F.aggregate(F.lit([True, False]), F.lit(None).cast("string"), try_lookup)

    def apply_overrides(character: Column) -> Column:
        return F.coalesce(F.try_element_at(overrides, character), character)

    def decode(token: Column) -> Column:
        numeric = let(_decode_numeric_entity(token), apply_overrides)
        decoded = F.when(token.startswith("&#"), numeric).when(
            token.startswith("&"), decode_named(token)
        )
        return F.coalesce(decoded, token)

    token_pattern = (
        r"[^&]+|&#[xX][0-9A-Fa-f]+;?|&#\d+;?|&[A-Za-z0-9]++;"
        rf"|&(?>{_BARE_NAMES})(?![A-Za-z0-9=]{in_tag})|&"
    )
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(token_pattern), 0), decode), ""
    )


def _decode_numeric_entity(numeric_entity: Column) -> Column:
    """Decode the code point as four UTF-32 bytes, since Spark's `chr` only goes up to 255."""

    def extract_digits(pattern: str) -> Column:
        return F.get(F.regexp_extract_all(numeric_entity, F.lit(pattern)), 0)

    hexadecimal = F.coalesce(
        extract_digits(r"(?i)&#x0*+([0-9a-f]{1,6});?\z"),
        F.conv(extract_digits(r"&#0*+(\d{1,7});?\z"), 10, 16),
        F.lit(_REPLACEMENT_CHARACTER),
    )
    padded = F.lpad(hexadecimal, 8, "0")
    valid = F.regexp_replace(padded, _SURROGATE_OR_TOO_LARGE, _REPLACEMENT_CHARACTER)
    return F.decode(F.unhex(valid), "UTF-32")
