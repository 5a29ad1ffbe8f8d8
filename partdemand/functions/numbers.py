"""Parse numbers as the source sites format them. Invalid input yields null instead of an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from partdemand.functions.common import ColumnOrName

_PLAIN_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def _compact_if_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.when(F.rlike(text, F.lit(pattern)), F.regexp_replace(text, r"\s", ""))


def parse_price(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double. `$0.45`, `1,200.50`, `nan` and `2f` yield null."""
    price = _compact_if_matches(text, _PLAIN_DECIMAL).try_cast("double")
    return F.when(F.abs(price) < math.inf, price)


def _parse_integer(text: ColumnOrName, max_digits: int) -> Column:
    digits = F.replace(text, F.lit(","))
    return F.when(digits.rlike(rf"\A\d{{1,{max_digits}}}\z"), digits).try_cast("bigint")


def parse_item_count(text: ColumnOrName) -> Column:
    """Parse a category's item count: `(1,234 Items)` yields 1234."""
    return _parse_integer(
        F.substring_index(F.translate(text, "()", ""), " ", 1), max_digits=18
    )


def parse_units(quantity: ColumnOrName) -> Column:
    """Parse a lot quantity: `3,307` yields 3307, while `5K`, `1000+` and `RFQ` yield null."""
    return _parse_integer(quantity, max_digits=12)
