"""Distributed greedy set cover that selects many sets per iteration."""

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.operators.joins import lookup
from partdemand.operators.ordering import top_per_key
from partdemand.sources.scratch import drop_materialized, materialize

BLOCK_ROWS = 200_000
_UNIONS_PER_PLAN = 32


def greedy_cover(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign each `item` to an `owner` in a greedy set cover. Input pairs must be distinct.

    The greedy algorithm repeatedly selects the owner with the most uncovered items, breaking ties
    by lowest `owner` value. An owner that ranks first for all of its uncovered items is guaranteed
    to be selected with exactly those items. Each iteration selects all such owners and, within
    blocks of about `block_rows` rows, any that become eligible as a result. The selection matches
    the sequential algorithm regardless of partitioning. Redundant owners are then removed.

    Names are encoded as integer IDs, so a block uses a small, fixed number of bytes per row
    regardless of name length.
    """
    owner_ids = _numbers(members, "owner")
    item_ids = _numbers(members, "item")
    encoded = lookup(
        lookup(members, owner_ids, "owner").drop("owner"), item_ids, "item"
    )
    selected_ids = _select_greedy_owners(
        encoded.selectExpr("owner_no AS owner", "item_no AS item"), block_rows
    )
    selected_owners = owner_ids.join(
        selected_ids.toDF("owner_no"), "owner_no", "left_semi"
    ).select("owner")
    cover = _remove_redundant_owners(lookup(members, selected_owners, "owner"))
    drop_materialized(owner_ids, item_ids)
    return cover


def _numbers(members: DataFrame, column: str) -> DataFrame:
    """Assign each distinct value an order-preserving integer ID, `<column>_no`."""
    values = members.select(column).distinct().sort(column)
    return materialize(
        values.withColumn(f"{column}_no", F.monotonically_increasing_id()), column
    )


def _select_greedy_owners(members: DataFrame, block_rows: int) -> DataFrame:
    """Return the owners selected by the greedy algorithm, possibly with duplicates."""
    selected = members.select("owner").limit(0)
    uncovered = materialize(members, "cover")
    iterations = 0
    while n_rows := uncovered.count():
        losses = uncovered.groupBy("owner").agg((-F.count("*")).alias("loss"))
        best_per_item = _select_lowest_cost_owners(uncovered, losses, "loss")
        dominant_owners = (
            best_per_item.groupBy("owner", "loss").count().filter("count + loss = 0")
        )
        blocked = materialize(
            _assign_owner_blocks(uncovered, losses, n_rows, block_rows), "blocks"
        )
        newly_selected = materialize(
            dominant_owners.select("owner").union(_chain_winners(blocked)), "winners"
        )
        covered = (
            lookup(uncovered, newly_selected, "owner", "left_semi")
            .select("item")
            .distinct()
        )
        prev_uncovered = uncovered
        uncovered = materialize(lookup(uncovered, covered, "item", "anti"), "cover")
        drop_materialized(prev_uncovered, blocked)
        selected = selected.union(newly_selected)
        iterations = iterations + 1
        if iterations % _UNIONS_PER_PLAN == 0:
            selected = materialize(selected, "chosen")
    return selected


def _assign_owner_blocks(
    members: DataFrame, losses: DataFrame, n_rows: int, block_rows: int
) -> DataFrame:
    """Add each owner's `loss` and `block`. Owners with over `block_rows` items get a null block.

    Blocks are range partitions in greedy priority order, so a dependency chain of competing owners
    passes through each block only once.
    """
    with_loss = lookup(members, losses, "owner")
    fits_in_block = F.col("loss") >= -block_rows
    n_blocks = math.ceil(n_rows / block_rows)
    partitioned = with_loss.filter(fits_in_block).repartitionByRange(
        n_blocks, "loss", "owner"
    )
    with_block = partitioned.withColumn("block", F.spark_partition_id())
    return with_block.unionByName(
        with_loss.filter(~fits_in_block), allowMissingColumns=True
    )


def _chain_winners(blocked: DataFrame) -> DataFrame:
    """Run greedy selection within each block, deferring owners that an external one could preempt.

    Competitors outside the block are ranked by their current gains, which can only decrease, so
    every selection is also valid globally.
    """

    def dense_rank(*columns: pa.ChunkedArray) -> np.ndarray:
        values = pa.concat_arrays([column.combine_chunks() for column in columns])
        return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)

    def select_owners(block: pa.Table) -> pa.Table:
        # Pack each priority into one integer: loss in the high bits, owner ID in the low 32 bits.
        owners, rivals = np.split(dense_rank(block["owner"], block["rival"]), 2)
        items = dense_rank(block["item"])
        rival_priorities = np.zeros(len(block) + 1, np.int64)
        covered = np.zeros(len(block) + 1, bool)
        rival_priorities[items] = block["rival_loss"].to_numpy() << 32 | rivals
        order = np.argsort(owners)
        sizes = np.bincount(owners)
        items = items[order]
        offsets = np.cumsum(sizes) - sizes
        block_owners = np.flatnonzero(sizes)
        heap = np.sort(-sizes[block_owners] << 32 | block_owners).tolist()
        selected = []
        while heap:
            priority = heapq.heappop(heap)
            loss, owner = divmod(priority, 1 << 32)
            owner_items = items[offsets[owner] : offsets[owner] + sizes[owner]]
            owner_items = owner_items[~covered[owner_items]]
            if not len(owner_items):
                continue
            if len(owner_items) < -loss:
                heapq.heappush(heap, -len(owner_items) << 32 | owner)
            elif priority < rival_priorities[owner_items].min():
                selected.append(owner)
                covered[owner_items] = True
            else:
                # Defer this owner and every lower-priority owner that shares an uncovered item.
                rival_priorities[owner_items] = priority
        return block.select(["owner"]).take(order[offsets[selected]])

    best_per_block = blocked.groupBy("item", "block").agg(
        F.min(F.struct("loss", "owner")).alias("best")
    )
    top_candidates = (
        top_per_key(best_per_block, ["item"], ["best"], 2)
        .groupBy("item")
        .agg(F.collect_list(F.struct("block", "best")).alias("leaders"))
    )
    external_rivals_sql = (
        "transform(filter(leaders, b -> NOT b.block <=> block), b -> b.best)"
    )
    with_rivals = (
        lookup(blocked.filter("block IS NOT NULL"), top_candidates, "item")
        .withColumn("best", F.array_min(F.expr(external_rivals_sql)))
        .selectExpr(
            "block",
            "owner",
            "item",
            "best.owner AS rival",
            "coalesce(best.loss, 0) AS rival_loss",
        )
    )
    return with_rivals.groupBy("block").applyInArrow(
        select_owners, blocked.select("owner").schema
    )


def _remove_redundant_owners(cover: DataFrame) -> DataFrame:
    """Reassign items, preferring non-redundant owners, until no redundant owners remain."""
    while True:
        cover = materialize(cover, "cover")
        owner_counts = cover.groupBy("item").count()
        owners = lookup(cover, owner_counts, "item").groupBy("owner")
        owners = materialize(
            owners.agg((F.min("count") > 1).alias("is_spare")), "owners"
        )
        assignments = _select_lowest_cost_owners(cover, owners, "is_spare").drop(
            "is_spare"
        )
        if owners.filter("is_spare").isEmpty():
            return assignments
        cover = lookup(cover, assignments.select("owner").distinct(), "owner")


def _select_lowest_cost_owners(
    members: DataFrame, owners: DataFrame, cost_col: str
) -> DataFrame:
    """Return the lowest-cost owner and its cost for each item."""
    best = F.min(F.struct(cost_col, "owner")).alias("best")
    return (
        lookup(members, owners, "owner")
        .groupBy("item")
        .agg(best)
        .select("item", "best.*")
    )
