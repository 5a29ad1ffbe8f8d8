"""DataFrame helpers shared by the corpus operators."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = threading.Lock()


def valid_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `temp_columns`."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_columns(
    packed_df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the original columns and append `results`, replacing columns with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    columns |= {name: value.alias(name) for name, value in (results or {}).items()}
    return packed_df.select(*columns.values())


def fields(struct: str, *names: str) -> dict[str, Column]:
    return {name: F.col(struct)[name] for name in names}


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and delete the upstream shuffle files.

    These files are not needed once the table is written, but Spark would keep them until garbage
    collection. Deleting them eagerly limits a job's peak disk usage to that of its largest step,
    rather than the sum of all steps.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, purpose)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _SHUFFLE_CLEANUP_LOCK:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _SHUFFLE_CLEANUP_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP, "false")
