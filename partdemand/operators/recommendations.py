"""Recommendations of hot parts that a broker does not stock but similar brokers do.

To avoid pairwise comparisons, MinHash (Broder, 1997) assigns brokers to peer groups over several
rounds. The more two stock lists overlap, the more often their brokers share a group. Stock is then
aggregated by group. Brokers with too few recommendations, such as a small broker among large peers,
fall back to the highest-rated parts of all brokers that share a part with them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.operators import scoring
from partdemand.operators.brokers import stock_lists
from partdemand.operators.joins import lookup
from partdemand.operators.ordering import top_per_key
from partdemand.sources.scratch import materialize

# Pseudocount added to the group size so that very small groups do not get inflated scores.
SMOOTHING = 2

_TIERS_PER_DOUBLING = 64


def peer_groups(links: DataFrame, num_signatures: int = 16) -> DataFrame:
    """Return MinHash memberships (`company`, `group_id`, `group_size`), excluding singletons."""
    signatures = ", ".join(
        f"xxhash64(min(xxhash64({2 * i}, part_id)), min(xxhash64({2 * i + 1}, part_id)))"
        for i in range(num_signatures)
    )
    members = (
        links.groupBy("company")
        .agg(F.expr(f"array({signatures}) AS signatures"))
        .select("company", F.explode("signatures").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup(members, group_sizes.filter("group_size > 1"), "group_id")


def recommend_parts(offers: DataFrame, ratings: DataFrame, count: int = 5) -> DataFrame:
    """Recommend the top `count` hot parts that each broker does not already stock.

    `score` is the smoothed fraction of a group that stocks the part (`peers` out of `group_size`),
    maximized over the broker's groups. Parts with `basis` 'similar_list' rank first, by score and
    then by rating. Remaining slots are filled by rating from parts with `basis` 'shared_part'. A
    broker that shares no part with another broker gets no recommendations.
    """
    links = materialize(stock_lists(offers), "stock-lists")
    hot_links = materialize(
        lookup(links, ratings.filter(scoring.is_hot()), "part_id"), "hot-stock"
    )
    peers = materialize(peer_groups(links), "peer-groups")
    bands = _assign_rank_bands(_shelves(peers, hot_links))
    peer_candidates = _select_candidate_bands(peers, hot_links, count).join(
        bands, ["group_id", "band"]
    )
    peer_candidates = peer_candidates.withColumn("is_close", F.lit(True))
    ranked = materialize(_best(peer_candidates, hot_links, count), "advice")

    # A large broker belongs to a group for nearly every part it stocks, so joining its full stock
    # to all of them would explode the row count. Instead, process hot parts in growing batches,
    # highest rating first, and only for groups with a broker that still needs recommendations.
    part_groups = materialize(_build_part_groups(links), "part-groups")
    pending_members = part_groups
    completed_results = []
    for tiers in _batch_rating_tiers(hot_links):
        completed_brokers = ranked.filter(F.col("place") == count).select("company")
        pending_members = materialize(
            lookup(pending_members, completed_brokers, "company", "left_anti"),
            "waiting",
        )
        if pending_members.isEmpty():
            break
        completed_results.append(ranked.join(completed_brokers, "company", "left_semi"))
        batch = hot_links.filter(_rating_tier().between(min(tiers), max(tiers)))
        fallback_candidates = _find_fallback_candidates(
            pending_members, part_groups, batch, sum(tiers.values()), count
        )
        partial_results = ranked.join(completed_brokers, "company", "left_anti")
        proposals = partial_results.unionByName(
            fallback_candidates, allowMissingColumns=True
        )
        ranked = materialize(_best(proposals, batch, count), "advice")
    ranked = reduce(lambda acc, df: acc.unionByName(df), completed_results, ranked)
    basis = F.expr("if(is_close, 'similar_list', 'shared_part')")
    return ranked.withColumn("basis", basis).drop("is_close")


def _rating_tier() -> Column:
    return F.floor(F.log2("rating") * _TIERS_PER_DOUBLING)


def _batch_rating_tiers(hot_links: DataFrame) -> list[dict[int, int]]:
    """Return `{tier: part count}` batches, highest rating first and growing fourfold in size."""
    tier_counts = hot_links.groupBy(_rating_tier()).agg(F.count_distinct("part_id"))
    batches, cumulative_parts = {}, 0
    for tier, num_parts in sorted(tier_counts.collect(), reverse=True):
        batches.setdefault(max(cumulative_parts, 31).bit_length() // 2, {})[
            tier
        ] = num_parts
        cumulative_parts += num_parts
    return list(batches.values())


def _find_fallback_candidates(
    pending_members: DataFrame,
    members: DataFrame,
    batch: DataFrame,
    num_parts: int,
    count: int,
) -> DataFrame:
    """Return the parts in a batch that could reach a pending broker's top `count`, per group.

    In the worst case the broker already stocks a group's top-rated parts, so the rank limit `depth`
    is its own part count plus `count`. A part within that limit for a group is also within it for
    each member that stocks the part, so the limit can be applied before aggregating.
    """

    def rank_within(key: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(key).orderBy(F.desc("rating"), "part_id")
        )

    stock_counts = batch.groupBy("company").agg(F.count("*").alias("own"))
    targets = (
        lookup(pending_members, stock_counts, "company", "left")
        .fillna(0, "own")
        .filter(F.col("own") < num_parts)
    )
    targets = targets.withColumn("depth", F.col("own") + count).drop("own")
    within_depth = F.expr("rank <= depth")
    ranked_stock = batch.withColumn("rank", rank_within("company"))
    group_stock = _shelves(
        _join_peer_members(targets, members), ranked_stock, within_depth
    )
    proposals = targets.join(
        group_stock.withColumn("rank", rank_within("group_id")), "group_id"
    )
    return proposals.filter(within_depth).drop("rank", "depth")


def _join_peer_members(targets: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members of the target brokers' groups, omitting a group's sole target broker."""
    groups = targets.groupBy("group_id").agg(
        F.expr("if(count(*) = 1, min(company), NULL) AS sole"),
        F.max("depth").alias("depth"),
    )
    return (
        lookup(members, groups, "group_id").filter("NOT company <=> sole").drop("sole")
    )


def _best(proposals: DataFrame, stocked: DataFrame, count: int) -> DataFrame:
    """Return each broker's top `count` unstocked parts, with the best-scoring group's metrics."""
    score = (F.col("peers") / (F.col("group_size") + SMOOTHING)).alias("score")
    candidates = (
        proposals.groupBy("company", "part_id", "rating")
        .agg(F.max(F.struct("is_close", score, "peers", "group_size")).alias("best"))
        .join(stocked, ["company", "part_id"], "left_anti")
    )
    order_by = [
        F.expr("if(best.is_close, -best.score, 0)"),
        F.desc("rating"),
        "part_id",
    ]
    ranked = top_per_key(candidates, ["company"], order_by, count)
    return ranked.select("company", "part_id", "place", "rating", "best.*")


def _build_part_groups(links: DataFrame) -> DataFrame:
    """Like `peer_groups`, but group brokers by part. Parts with identical brokers share a group."""
    groups = links.groupBy("part_id").agg(
        F.bit_xor(F.xxhash64("company")).alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return (
        lookup(links, groups.filter("group_size > 1"), "part_id")
        .drop("part_id")
        .distinct()
    )


def _shelves(
    members: DataFrame, hot_links: DataFrame, wanted: Column | str = "true"
) -> DataFrame:
    """For each group and part, count the members that stock the part as `peers`."""
    return (
        lookup(hot_links, members, "company")
        .filter(wanted)
        .groupBy("group_id", "part_id", "rating")
        .agg(F.count("*").alias("peers"))
    )


def _assign_rank_bands(group_stock: DataFrame) -> DataFrame:
    """Bucket each group's parts by log2 rank: at least 2^b - 1 parts rank above `band` b.

    Parts are pre-aggregated into tiers of equal peer count and similar rating to keep the window
    small.
    """
    tiered_stock = group_stock.withColumn("tier", F.struct("peers", _rating_tier()))
    tier_window = Window.partitionBy("group_id").orderBy(F.desc("tier"))
    num_higher_ranked = F.sum("count").over(tier_window) - F.col("count")
    bands = (
        tiered_stock.groupBy("group_id", "tier")
        .count()
        .select(
            "group_id", "tier", F.floor(F.log2(num_higher_ranked + 1)).alias("band")
        )
    )
    return lookup(tiered_stock, bands, ["group_id", "tier"])


def _select_candidate_bands(
    members: DataFrame, hot_links: DataFrame, count: int
) -> DataFrame:
    """Return every rank band in a broker's groups that could contain its top `count` parts.

    In the worst case the broker already stocks a group's top-ranked parts, so the bands must cover
    its own part count plus `count`.
    """
    stock_counts = hot_links.groupBy("company").agg(F.count("*").alias("own"))
    max_band = F.floor(F.log2(F.coalesce("own", F.lit(0)) + count))
    return lookup(members, stock_counts, "company", "left").select(
        *members.columns, F.explode(F.sequence(F.lit(0), max_band)).alias("band")
    )
