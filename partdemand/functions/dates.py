"""Date and time expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from partdemand.functions.common import ColumnOrName, as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _intervals_since_epoch(timestamp: ColumnOrName, interval: str) -> Column:
    elapsed = as_column(timestamp) - F.expr(_EPOCH)
    return F.call_function("div", elapsed, F.expr(f"INTERVAL {interval}"))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return _intervals_since_epoch(timestamp, "1 MICROSECOND")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)


def time_slot(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-length time bucket that contains a TIMESTAMP_NTZ."""
    return _intervals_since_epoch(timestamp, f"{seconds} SECONDS")


def chart_date(fields: Column) -> Column:
    """Parse a date from a string array `[year, month, day, ...]` with a zero-based month.

    Invalid dates yield null instead of rolling over into the next month.
    """
    year, month, day = (F.get(fields, i).try_cast("smallint") for i in range(3))
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month + 1, day, zero, zero, zero)
    return F.when(year.between(1, 9999), midnight.cast("date"))
