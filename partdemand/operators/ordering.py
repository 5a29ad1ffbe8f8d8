"""Skew-resistant ordered operations that never send all rows of a key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.functions.common import ColumnOrName
from partdemand.functions.dates import epoch_micros

MICROS_PER_HOUR = 3_600_000_000


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based rank in `place`.

    Spark also applies the rank limit before the shuffle, so each input partition emits at most
    `limit` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {limit}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_per_key(rows, keys, order_by, 1).drop("place")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key."""
    return first_per_key(rows, keys, [F.desc(name) for name in order_by])


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value: ColumnOrName,
) -> DataFrame:
    """Add `previous`: the last non-null `value` among the preceding rows with the same key.

    `block` must be non-decreasing in `order_by`, e.g. a timestamp truncated to the hour. The main
    window is partitioned by key and block. Only one row per block is sorted across the whole key,
    to forward-fill values over block boundaries. Keys must not be null.
    """
    rows_with_block = rows.select(
        "*", block.alias("_block"), F.coalesce(value).alias("_value")
    )
    frame = (Window.unboundedPreceding, -1)
    key_window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame)
    block_window = (
        Window.partitionBy(*keys, "_block").orderBy(*order_by).rowsBetween(*frame)
    )
    fill_values = (
        rows_with_block.groupBy(*keys, "_block")
        .agg(
            F.max_by(
                "_value", F.when(F.isnotnull("_value"), F.struct(*order_by))
            ).alias("_value")
        )
        .select(
            *keys, "_block", F.last("_value", True).over(key_window).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        rows_with_block.withColumn(
            "previous", F.last("_value", True).over(block_window)
        )
        .join(fill_values, [*keys, "_block"], "left")
        .select(*rows.columns, F.coalesce("previous", "_carried").alias("previous"))
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    join_key: str,
    row_time: str,
    event_time: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before the row's timestamp.

    With `forward`, match the earliest event at or after it instead. Unmatched rows get nulls. Both
    sides are unioned into one timeline, which avoids a many-to-many join of rows and events.
    """
    event_columns = [name for name in events.columns if name != join_key]
    direction = -1 if forward else 1

    def to_timeline(
        df: DataFrame, time_column: str, payload: Column, is_row: bool
    ) -> DataFrame:
        # A struct is never null, so rows with a null key pass through as a group without events.
        return df.select(
            F.struct(join_key).alias("_key"),
            (epoch_micros(time_column) * direction).alias("_at"),
            F.lit(is_row).alias("_is_row"),
            payload,
        )

    timeline = to_timeline(
        rows, row_time, F.struct(*rows.columns).alias("_row"), True
    ).unionByName(
        to_timeline(
            events.dropna(subset=[join_key, event_time]),
            event_time,
            F.struct(*event_columns).alias("_event"),
            False,
        ),
        allowMissingColumns=True,
    )
    hour = F.expr(f"_at DIV {MICROS_PER_HOUR}")
    return (
        with_previous(timeline, ["_key"], ["_at", "_is_row"], hour, "_event")
        .filter("_is_row")
        .select("_row.*", "previous.*")
    )
