"""Resolve relative links to absolute URLs according to RFC 3986."""

from urllib.parse import urldefrag, urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F

from partdemand.functions.common import ColumnOrName, as_column, let

SHOP_URL = "https://shop.example/"

_HAS_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"
_HAS_DOT_SEGMENT = r"\A(?:[^?#]*/)?\.\.?(?:[/?#]|\z)"
_ORIGIN_PATH_REST = r"(?s)\A([^/]*//[^/?#]*)([^?#]*)(.*)"


def resolve_url(link: ColumnOrName, base_url: str = SHOP_URL) -> Column:
    """Resolve a link against `base_url`. Nulls and links with a scheme are returned unchanged."""
    link = as_column(link)
    base_parts = urlsplit(base_url)
    origin = f"{base_parts.scheme}://{base_parts.netloc}"
    prefix = (
        F.when(link.startswith("//"), f"{base_parts.scheme}:")
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), origin + base_parts.path)
        .when(link.rlike(r"\A(?:#|\z)"), urldefrag(base_url).url)
        .otherwise(f"{origin}{base_parts.path.rpartition('/')[0]}/")
    )
    absolute_url = F.concat(prefix, link)
    return (
        F.when(link.rlike(_HAS_SCHEME), link)
        .when(link.rlike(_HAS_DOT_SEGMENT), let(absolute_url, _remove_dot_segments))
        .otherwise(absolute_url)
    )


def normalize_url_path(url: Column) -> Column:
    """Resolve the `.` and `..` segments in the path of an absolute URL."""
    needs_normalization = url.rlike(rf"{_HAS_SCHEME}//") & url.rlike(_HAS_DOT_SEGMENT)
    return F.when(needs_normalization, _remove_dot_segments(url)).otherwise(url)


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        F.regexp_extract(url, _ORIGIN_PATH_REST, group) for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
    path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    normalized_path = F.aggregate(
        F.regexp_extract_all(path, F.lit("/[^/]*"), 0),
        F.lit(""),
        lambda acc, segment: F.regexp_replace(
            F.concat(acc, segment), r"(?:/[^/]*)?/\.\.\z|/\.\z", ""
        ),
    )
    return F.concat(origin, normalized_path, suffix)
