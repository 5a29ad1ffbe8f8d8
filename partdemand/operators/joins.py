"""Skew-resistant joins and scan-side join filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.sources.scratch import materialize

# At eight bytes per hash, this many keys are still cheap to broadcast.
MAX_BROADCAST_KEYS = 1_000_000
# Caps the Bloom filter at 32 MB (256 bits per block). The false positive rate is 0.4% for up to
# 16 million keys, 8% at 50 million and 36% at 100 million.
MAX_BLOOM_BLOCKS = 1 << 20
_KEYS_PER_BLOCK = 16
_WORDS_PER_BLOCK = 4


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not the case after a `groupBy` on the join key. Adding the key's hash to the
    join keys forces a separate shuffle on each side. This also gives Spark runtime statistics for
    the aggregated table, so it can broadcast the table if it is small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(table.withColumn("_key_hash", key_hash), ["_key_hash", *join_keys], how)
        .drop("_key_hash")
    )


def prefilter(
    tables: Sequence[DataFrame],
    keys: DataFrame,
    on: str | Sequence[str],
    max_keys: int | None = None,
    max_blocks: int = MAX_BLOOM_BLOCKS,
) -> list[DataFrame]:
    """Filter out, at scan time, most rows that would not match in a later join with `keys`.

    Counts the keys eagerly unless their estimated size shows that there are few. Up to `max_keys`
    keys (default `MAX_BROADCAST_KEYS`) are broadcast as hashes; larger sets use a Bloom filter of
    bounded size. Matching rows are never dropped and the tables are not shuffled. If broadcast
    joins are disabled for the session, the tables are returned unchanged.
    """
    if keys.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return list(tables)
    max_keys = MAX_BROADCAST_KEYS if max_keys is None else max_keys
    key_hash = F.xxhash64(*([on] if isinstance(on, str) else on))
    if _estimate_size_bytes(keys) > max_keys and (num_keys := keys.count()) > max_keys:
        num_blocks = min(num_keys // _KEYS_PER_BLOCK + 1, max_blocks)
        key_filter, might_match = _build_bloom_filter(keys, key_hash, num_blocks)
    else:
        key_filter = keys.select(key_hash.alias("_wanted"))
        might_match = key_hash == F.col("_wanted")
    return [
        table.join(F.broadcast(key_filter), might_match, "left_semi")
        for table in tables
    ]


def split(rows: DataFrame, keys: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that might match `keys` and those that definitely do not.

    Counts the keys eagerly. Only a Bloom filter of bounded size is broadcast, and `rows` is not
    shuffled. If broadcast joins are disabled for the session, the second DataFrame is empty.
    """
    if keys.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return rows, rows.limit(0)
    num_blocks = min(keys.count() // _KEYS_PER_BLOCK + 1, MAX_BLOOM_BLOCKS)
    key_filter, might_match = _build_bloom_filter(keys, F.xxhash64(on), num_blocks)
    key_filter = F.broadcast(key_filter)
    return rows.join(key_filter, might_match, "semi"), rows.join(
        key_filter, might_match, "anti"
    )


def _build_bloom_filter(
    keys: DataFrame, key_hash: Column, num_blocks: int
) -> tuple[DataFrame, Column]:
    """Return a split-block Bloom filter, one row per block, and the join condition that probes it.

    The high bits of a hash select the block. Each group of six low bits selects a bit in one of
    the block's words.
    """
    block_index = F.shiftrightunsigned(key_hash, 6 * _WORDS_PER_BLOCK) % num_blocks
    word_aggs = []
    probe = block_index == F.col("_block")
    for word in range(_WORDS_PER_BLOCK):
        bit_index = F.shiftrightunsigned(key_hash, 6 * word).bitwiseAND(63).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        word_aggs.append(F.bit_or(bit_mask).alias(f"_word_{word}"))
        probe &= F.bit_get(f"_word_{word}", bit_index) == 1
    return (
        materialize(
            keys.groupBy(block_index.alias("_block")).agg(*word_aggs), "bloom-filter"
        ),
        probe,
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's file-based size estimate, which Spark uses to plan broadcast joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
