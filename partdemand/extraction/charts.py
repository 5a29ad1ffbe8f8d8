r"""Extract a part's daily search counts from the script in marketplace chart pages.

The payload is JavaScript embedded in a string, so it cannot be parsed as JSON:
`{\"Part\":\"AB-1\",\"Date\":new Date(2021, 0, 5, 0, 0, 0, 0),\"Count\":3}`.
Key names vary, so the three values are read by position.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.extraction.pages import page_records
from partdemand.functions.common import ColumnOrName
from partdemand.functions.dates import chart_date
from partdemand.functions.text import normalize_token

# Delimiters around the chart payload.
PAYLOAD_START = '"_dataSource":"['
PAYLOAD_END = ',"_layout"'

_STRING = r'\\"(?>[^\\]*)(?:\\(?:\\\\?.|[^"\\])[^\\]*)*+\\"'
_RECORD = rf"(?s)\{{(?:[^{{}}\\]+|{_STRING}|\\)*+\}}"
_KEY = rf"\s*(?>{_STRING}\s*|[^:]*):\s*"
_LABEL = rf"((?>{_STRING}\s*|[^,]*))"
_DATE = r"new\s+Date\s*\(\s*(\d+)\s*,\s*(\d+)\s*,\s*(\d+)\s*(?:,[^()]*)?\)\s*"
_COUNT = r"(-?\d{1,18})\s*"
_POINT = rf"(?s)\A(?:\{{{_KEY}{_LABEL},{_KEY}{_DATE},{_KEY}{_COUNT}\}}\z|.+)"
_PARTIAL_POINT = rf"(?s)\A\{{(?:{_KEY}{_LABEL}(?:,{_KEY}(?:{_DATE}|[^,]*)(?:,{_KEY}{_COUNT}\}})?)?)?.*"


def extract_raw_points(html: ColumnOrName, whole: bool = True) -> Column:
    """Extract each record on a page as a string array `[year, month, day, count, label]`.

    A missing date or integer count yields empty strings for those fields. If `whole` is true,
    all five fields of an incomplete record are empty.
    """
    pattern = _POINT if whole else _PARTIAL_POINT
    after_start = F.get(F.split(html, re.escape(PAYLOAD_START), 2), 1)
    payload = F.try_element_at(
        F.split(after_start, re.escape(PAYLOAD_END), 2), F.lit(-2)
    )
    records = F.regexp_extract_all(payload, F.lit(_RECORD), 0)
    return F.transform(
        records,
        lambda record: F.split(
            F.regexp_replace(record, pattern, "$2,$3,$4,$5,$1"), ",", 5
        ),
    )


def chart_points(html: ColumnOrName, labelled: bool = False) -> Column:
    """Parse records into structs of `search_date` and `searches`. Invalid ones have a null date.

    `labelled` adds `chart_part`, the chart's label for the part. Normalization strips its
    punctuation, so parts are identified by the page key instead.
    """

    def parse_point(fields: Column) -> Column:
        label = (
            [normalize_token(F.get(fields, 4)).alias("chart_part")] if labelled else []
        )
        searches = F.get(fields, 3).try_cast("bigint")
        return F.struct(
            *label, chart_date(fields).alias("search_date"), searches.alias("searches")
        )

    return F.transform(extract_raw_points(html), parse_point)


def extract_demand(chart_pages: DataFrame) -> DataFrame:
    """Return one row per valid record, numbered by its position among all records on the page."""
    parsed = chart_pages.withColumn("records", chart_points("html", labelled=True))
    return page_records(parsed, "part_id", "point_no").filter("search_date IS NOT NULL")


def extract_written_points(chart_pages: DataFrame) -> DataFrame:
    """Return each record's raw `label`, `date_text` and `count_text`; missing values are empty."""
    raw_points = F.transform(
        extract_raw_points("html", whole=False),
        lambda fields: F.struct(
            F.get(fields, 4).alias("label"),
            F.array_join(F.array_remove(F.slice(fields, 1, 3), ""), ",").alias(
                "date_text"
            ),
            F.get(fields, 3).alias("count_text"),
        ),
    )
    return page_records(
        chart_pages.withColumn("records", raw_points), "part_id", "point_no"
    )
