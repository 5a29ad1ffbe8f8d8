"""Split conversations into fixed-size blocks of turns, regardless of how turns are numbered.

Turn numbers may be timestamps, all equal or all null, so they cannot define block boundaries.
Instead, the turns of long conversations are range-partitioned. Rows are numbered within each
partition, and only the per-partition counts are accumulated across a whole conversation.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from partdemand.llm.frames import stage
from partdemand.operators.joins import lookup


def assign_blocks(turns: DataFrame, key: str, block_size: int) -> DataFrame:
    """Add each row's zero-based `block` and the `n_blocks` for its key. Keys must not be null.

    Rows within a key are sorted by all other columns, nulls first, and split every `block_size`
    rows. Duplicate rows are each counted and may span several blocks. Empty input returns an empty
    DataFrame.
    """
    block_counts = turns.groupBy(key).agg(
        F.expr(f"(count(*) - 1) DIV {block_size} + 1 AS n_blocks")
    )
    multi_block_keys = stage(block_counts.filter("n_blocks > 1"), "long-conversations")
    single_block_df = lookup(turns, multi_block_keys, key, "left_anti")
    multi_block_df = lookup(
        _split_into_blocks(
            lookup(turns, multi_block_keys, key, "left_semi"), key, block_size
        ),
        multi_block_keys,
        key,
    )
    return single_block_df.selectExpr("*", "0L AS block", "1L AS n_blocks").unionByName(
        multi_block_df
    )


def _split_into_blocks(turns: DataFrame, key: str, block_size: int) -> DataFrame:
    """Assign blocks, keeping duplicate rows collapsed until after repartitioning by block."""
    blocks_expr = f"sequence(_first DIV {block_size}, _last DIV {block_size})"
    positions_expr = f"sequence(greatest(_first, block * {block_size}), least(_last, (block + 1) * {block_size} - 1))"
    return (
        _with_position_ranges(turns, key)
        .selectExpr("*", f"explode({blocks_expr}) AS block")
        .repartition(key, "block")
        .selectExpr("*", f"explode({positions_expr}) AS _place")
        .select(*turns.columns, "block")
    )


def _with_position_ranges(turns: DataFrame, key: str) -> DataFrame:
    """Return each distinct row with the `_first` and `_last` position it occupies within its key."""
    sort_cols = [name for name in turns.columns if name != key]
    distinct_df = turns.groupBy(*turns.columns).agg(F.count("*").alias("_copies"))
    # Range boundaries are sampled, so materialize the result to keep both reads consistent.
    partitioned_df = distinct_df.repartitionByRange(key, *sort_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = stage(partitioned_df, "turn-ranges")

    range_counts = partitioned_df.groupBy(key, "_range").agg(
        F.sum("_copies").alias("_copies")
    )
    range_offset = _count_preceding_rows(Window.partitionBy(key).orderBy("_range"))
    local_offset = _count_preceding_rows(
        Window.partitionBy(key, "_range").orderBy(*sort_cols)
    )
    return (
        partitioned_df.join(
            range_counts.select(key, "_range", range_offset.alias("_carried")),
            [key, "_range"],
        )
        .withColumn("_first", F.col("_carried") + local_offset)
        .withColumn("_last", F.expr("_first + _copies - 1"))
    )


def _count_preceding_rows(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_copies").over(cumulative_window) - F.col("_copies")
