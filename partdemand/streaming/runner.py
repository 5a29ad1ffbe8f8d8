"""Helpers for starting streaming jobs and replaying a stored table as a stream."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partdemand.functions.dates import epoch_micros
from partdemand.sources.scratch import materialize, new_scratch_path, scratch_scope
from partdemand.sources.store import Store
from partdemand.sources.tables import Tables


def start(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call `write_batch(df, batch_id)` for each micro-batch not yet committed to `store`.

    `write_batch` must commit to `store` last. The checkpoint is saved inside the store to keep
    the two in sync. The query triggers at the interval `every`, such as "1 minute"; without one
    it processes all available data and stops.
    """
    # Batches are replayed only after a restart, so list the store once instead of on every batch.
    last_committed = store.last_batch()
    if last_committed >= 0 and not store.is_streamed():
        raise ValueError(
            f"{store.path} has rows but no saved progress. Use another output folder."
        )
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Even an already committed batch must be evaluated once so that Spark saves its state.
            # Reading it back in the outer session re-enables adaptive query execution.
            materialized_df = materialize(batch_df, "micro-batch", spark)
            if last_committed < batch_id:
                write_batch(materialized_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", store.checkpoint_folder)
        .trigger(**trigger)
        .start()
    )


def with_event_time(stream: DataFrame, time_col: str) -> DataFrame:
    """Add `event_time` from `time_col` read as UTC; watermarks need a timezone-aware timestamp."""
    return stream.withColumn("event_time", F.timestamp_micros(epoch_micros(time_col)))


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], time_col: str, max_delay: str | None = None
) -> DataFrame:
    """Deduplicate the stream by `key` and add `event_time` from `time_col`.

    By default, every key stays in state and rows may arrive arbitrarily late. A `max_delay` such
    as "3 days" sets a watermark on `event_time` instead. This bounds the state, both here and in
    downstream windows, and drops rows that arrive later than that.
    """
    events = with_event_time(stream, time_col)
    if max_delay is None:
        return events.dropDuplicates(list(key))
    return events.withWatermark("event_time", max_delay).dropDuplicatesWithinWatermark(
        list(key)
    )


def replay(
    tables: Tables,
    name: str,
    batches: int = 3,
    where: str = "true",
    files_per_batch: int = 1,
) -> DataFrame:
    """Stream the rows of a stored table that match `where`, in about `batches` micro-batches.

    The file source reads whole files. If the table is a single file, the matching rows are first
    copied, unchanged and in order, into `files_per_batch` files per micro-batch.
    """
    table = tables.read(name)
    if len(table.inputFiles()) == 1:
        staging_path = new_scratch_path(tables.spark, f"{name}-replay")
        filtered_df = table.filter(where)
        rows_per_file = math.ceil(filtered_df.count() / (batches * files_per_batch))
        filtered_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_path
        )
        tables = tables.with_location(name, staging_path)
    num_files = len(tables.read(name).inputFiles())
    return tables.stream(name, files_per_batch=math.ceil(num_files / batches)).filter(
        where
    )
