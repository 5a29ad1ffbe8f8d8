"""Whitespace and token normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from partdemand.functions.common import ColumnOrName, as_column


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether a string is non-empty. Null input yields null, which filters treat as false."""
    return as_column(text) != ""


def clean_text(text: ColumnOrName) -> Column:
    """Remove tabs and line breaks, collapse repeated spaces and trim. Keep non-breaking spaces."""
    # Remove whitespace that follows a space or is not itself a space.
    return F.trim(
        F.regexp_replace(text, r"(?s)[ \t\r\n](?:(?<= .)[ \t\r\n]*|(?<! ))", "")
    )


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim, as a browser does."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def normalize_token(text: ColumnOrName) -> Column:
    """Keep only ASCII letters, digits and commas: `AB-12/X` yields `AB12X`."""
    return F.regexp_replace(text, "[^A-Za-z0-9,]", "")
