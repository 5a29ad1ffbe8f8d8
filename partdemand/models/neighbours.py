"""Find parts with correlated weekly demand using approximate nearest neighbour search.

To avoid comparing all pairs, parts are ordered by a random-hyperplane locality-sensitive hash
(LSH; Charikar, 2002), which tends to place correlated parts close together. The ordering is split
into blocks of roughly equal size, and each part's top matches are selected within its block.
Multiple independent orderings recover matches that a single ordering splits across blocks.
"""

import json
import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.models.features import WEEKS, total, build_weekly_profiles
from partdemand.operators.joins import lookup
from partdemand.sources.scratch import materialize


def find_similar_demand_parts(
    demand: DataFrame,
    as_of: date,
    count: int = 5,
    block_size: int = 1024,
    seed: int = 1,
) -> DataFrame:
    """Find up to `count` neighbours for each actively searched part with non-constant demand."""
    profiles = build_weekly_profiles(demand, as_of).filter(
        "array_min(profile) < array_max(profile)"
    )
    return find_nearest_profiles(
        profiles.select("part_id", "profile"), count, block_size, seed
    )


def find_nearest_profiles(
    profiles: DataFrame, count: int, block_size: int, seed: int
) -> DataFrame:
    """Find each part's most correlated neighbours.

    Correlations are exact, but the search is approximate and may miss a better match.
    """
    profiles = materialize(profiles, "demand-profiles")
    num_parts = profiles.count()

    def find_block_neighbours(block: pa.Table) -> pa.Table:
        ids = block["part_id"]
        vectors = (
            block["profile"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        vectors = vectors - vectors.mean(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        correlation = vectors @ vectors.T
        np.fill_diagonal(correlation, -np.inf)
        k = min(count, len(ids) - 1)
        part_idx = np.repeat(np.arange(len(ids)), k)
        match_idx = np.argpartition(-correlation, k, axis=1)[:, :k].ravel()
        columns = [
            ids.take(part_idx),
            ids.take(match_idx),
            correlation[part_idx, match_idx].clip(-1, 1),
        ]
        return pa.table(columns, names=["part_id", "neighbour_id", "correlation"])

    rank_window = Window.partitionBy("part_id").orderBy(
        F.desc("correlation"), "neighbour_id"
    )
    return (
        _with_blocks(profiles, num_parts, math.ceil(num_parts / block_size), seed)
        .groupBy("order_no", "block_no")
        .applyInArrow(
            find_block_neighbours,
            "part_id string, neighbour_id string, correlation double",
        )
        .repartition("part_id")
        .groupBy("part_id", "neighbour_id")
        .agg(F.max("correlation").alias("correlation"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
    )


def _with_blocks(
    profiles: DataFrame, num_parts: int, num_blocks: int, seed: int
) -> DataFrame:
    """Replicate each profile per ordering (`order_no`) and assign its `block_no` in each."""
    depth = math.ceil(math.log2(max(num_blocks, 1)))
    # With more blocks, an ordering is more likely to separate neighbours, so use more orderings.
    num_orderings = 1 + 2 * depth
    planes = np.random.default_rng(seed).normal(size=(num_orderings, depth + 4, WEEKS))
    # Zero-sum weights make the projection invariant to a profile's mean, like the correlation.
    planes = (planes - planes.mean(axis=2, keepdims=True)).round(5)
    all_planes = F.from_json(
        F.lit(json.dumps(planes.tolist())), "array<array<array<double>>>"
    )
    bucket_id = F.aggregate(
        F.get(all_planes, "order_no"),
        F.lit(0).cast("bigint"),
        lambda acc, plane: acc * 2
        + (total(F.zip_with(plane, "profile", lambda a, b: a * b)) > 0).cast("int"),
    )
    bucketed = profiles.withColumn(
        "order_no", F.explode(F.lit(list(range(num_orderings))))
    )
    bucketed = materialize(bucketed.withColumn("cell", bucket_id), "profile-cells")

    def count_preceding_parts(keys: list[str], order_by: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*keys).orderBy(order_by)) - F.col(
            "count"
        )

    # Compute the offset of each LSH bucket (`cell`) with a two-level prefix sum, so that a window
    # partition holds only about sqrt(n) of the n buckets.
    region_keys = ["order_no", "region"]
    buckets = bucketed.groupBy("order_no", "cell").count()
    buckets = buckets.withColumn("region", F.shiftright("cell", depth // 2 + 2))
    regions = buckets.groupBy(*region_keys).agg(F.sum("count").alias("count"))
    regions = regions.select(
        *region_keys, count_preceding_parts(region_keys[:1], "region").alias("earlier")
    )
    buckets = buckets.join(regions, region_keys)
    buckets = buckets.withColumn(
        "before", F.col("earlier") + count_preceding_parts(region_keys, "cell")
    )
    # A skewed bucket spans several blocks, and its parts are distributed across them by hash.
    position = F.col("before") + F.pmod(F.xxhash64("order_no", "part_id"), "count")
    return lookup(bucketed, buckets, ["order_no", "cell"]).select(
        "part_id",
        "profile",
        "order_no",
        F.floor(position * num_blocks / num_parts).alias("block_no"),
    )
