"""Merge-on-read upserts: batches append new rows, and readers take the latest batch for each key.

Tables that are looked up by key are partitioned by `shard`, a hash bucket of the first key column,
so a plain filter enables partition pruning. Set `spark.partdemand.shards` so that a shard is small
enough to scan for a single key. It can be increased at any time.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partdemand.operators.joins import lookup
from partdemand.sources.store import Store

SHARDS_SETTING = "spark.partdemand.shards"
DEFAULT_SHARDS = 4
# A store is compacted into a single batch once it reaches this many batches.
MAX_BATCHES = 64
# Spark chooses broadcast joins by file size, but a few MB on disk can hold millions of keys.
MAX_BROADCAST_ROWS = 250_000


def sharded_store(spark: SparkSession, path: str, columns: str) -> Store:
    return Store(spark, path, f"{columns}, shard string", partition_by=["shard"])


def latest(stored_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows from the latest `batch` for each key."""
    batch_rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("batch")))
    return (
        stored_df.withColumn("_age", batch_rank)
        .filter("_age = 1")
        .drop("_age", "batch", "shard")
    )


def prune_shards(
    stored_df: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prune a sharded table to the shards that may contain a key from `rows`."""
    return _filter_shards(
        stored_df, _count_rows_by_shard(rows, key), _get_num_shards(rows)
    )


def filter_by_keys(
    stored_df: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi-join a sharded table with the keys in `rows`, scanning only the relevant shards."""
    shard_counts = _count_rows_by_shard(rows, key)
    keys_df = rows.select(*key).distinct()
    if sum(shard_counts.values()) > MAX_BROADCAST_ROWS:
        keys_df = keys_df.hint("merge")
    return lookup(
        _filter_shards(stored_df, shard_counts, _get_num_shards(rows)),
        keys_df,
        key,
        "left_semi",
    )


def read_latest_for_keys(
    store: Store, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read the latest stored rows for the keys in `rows`."""
    return latest(filter_by_keys(store.read_batches(), rows, key), key)


def build_partition_filter(partition_col: str, values: DataFrame) -> Column:
    """Build a partition pruning filter by eagerly collecting a single-column DataFrame."""
    return F.col(partition_col).isin(
        [value for (value,) in values.distinct().collect()]
    )


def upsert(
    store: Store, rows: DataFrame, key: Sequence[str], batch: int | None = None
) -> None:
    """Append rows that supersede all earlier rows with the same key; read back with `latest`."""
    extend(store, rows, key, batch, keep=lambda df: latest(df, key))


def extend(
    store: Store,
    rows: DataFrame,
    key: Sequence[str],
    batch: int | None = None,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Like `Store.append`, but at `MAX_BATCHES` first compact to the rows that `keep` returns."""
    committed = store.batches()
    if len(committed) >= MAX_BATCHES and batch not in committed:
        rewrite(store, keep(store.read_batches()), key)
    return store.append(_rebalance_by_shard(store, rows, key), batch).drop("shard")


def rewrite(store: Store, rows: DataFrame, key: Sequence[str]) -> None:
    store.replace(_rebalance_by_shard(store, rows, key))


def _count_rows_by_shard(rows: DataFrame, key: Sequence[str]) -> dict[str, int]:
    return dict(rows.groupBy(_shard_name(key, _get_num_shards(rows))).count().collect())


def _filter_shards(
    stored_df: DataFrame, names: Iterable[str], num_shards: int
) -> DataFrame:
    shard_count_differs = ~F.col("shard").endswith(f"of{num_shards}")
    return stored_df.filter(
        F.col("shard").isin(list(names)) | shard_count_differs
    ).drop("shard")


def _rebalance_by_shard(store: Store, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Assign shards and rebalance to avoid small files while still splitting skewed partitions."""
    sharded_df = rows.withColumn("shard", _shard_name(key, _get_num_shards(rows)))
    return (
        sharded_df.hint("rebalance", *store.partition_by)
        if store.partition_by
        else rows
    )


def _get_num_shards(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SHARDS_SETTING, str(DEFAULT_SHARDS)))


def _shard_name(key: Sequence[str], num_shards: int) -> Column:
    """Build a shard name such as '3of16', which records the shard count used at write time."""
    return F.expr(f"concat(pmod(xxhash64({key[0]}), {num_shards}), 'of{num_shards}')")
