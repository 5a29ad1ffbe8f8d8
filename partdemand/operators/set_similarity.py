"""Exact set similarity join that uses prefix filtering to compare only sets sharing a rare item."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.operators.joins import lookup
from partdemand.sources.scratch import materialize

# Items are ranked by log-frequency bucket (four per doubling), then by a small hash. This yields
# at most a few thousand ranks, so the window partition stays small even for the largest set.
_STEPS_PER_DOUBLING = 4
_RANKS_PER_STEP = 64

# Extend prefixes by this fraction of the set size so the overlap bound can prune most large sets
# before verification. Prefixes of small sets are unaffected.
_PREFIX_MARGIN = 0.05

_EPSILON = 1e-9


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least `threshold`.

    `members` must contain distinct (`owner`, `item`) rows. The result has `owner_a`, `owner_b`,
    the number of `shared` items and `similarity`.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with items ranked rarest first, the
    prefixes of two similar sets must overlap. Very frequent items rank last, so they generate
    candidates only for sets with few other items. Identical sets are deduplicated before
    comparison and expanded into pairs at the end.
    """
    members = materialize(members, "members")
    set_groups = materialize(
        _group_identical_sets(members).filter(F.col("size") >= min_size), "equal-sets"
    )
    distinct_sets = set_groups.filter("owner = first").select("owner", "size")
    pairs = _find_similar_distinct_pairs(
        lookup(members, distinct_sets.drop("size"), "owner"), threshold
    )
    pairs = pairs.union(distinct_sets.selectExpr("owner", "owner", "size", "1D"))
    for side in ("small", "large"):
        pairs = lookup(
            pairs,
            set_groups.selectExpr(f"first AS {side}", f"owner AS {side}_owner"),
            side,
        )
    return pairs.filter("small <> large OR small_owner < large_owner").selectExpr(
        "least(small_owner, large_owner) AS owner_a",
        "greatest(small_owner, large_owner) AS owner_b",
        "shared",
        "similarity",
    )


def _group_identical_sets(members: DataFrame) -> DataFrame:
    """Group sets by 128-bit digest, returning `owner`, `size` and the group's `first` owner."""
    digest = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"half_{seed}")
        for seed in (0, 1)
    ]
    fingerprints = members.groupBy("owner").agg(F.count("*").alias("size"), *digest)
    fingerprint_cols = fingerprints.columns[1:]
    representatives = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("owner").alias("first")
    )
    return lookup(fingerprints, representatives, fingerprint_cols).select(
        "owner", "size", "first"
    )


def _find_similar_distinct_pairs(members: DataFrame, threshold: float) -> DataFrame:
    ranked = materialize(_with_item_ranks(members), "set-members")
    prefixes = materialize(_compute_prefix_bounds(ranked, threshold), "set-prefixes")
    candidates = _generate_candidate_pairs(lookup(ranked, prefixes, "owner"), threshold)
    return (
        ranked.selectExpr("owner AS small", "item")
        .transform(lookup, candidates, "small")
        .join(ranked.selectExpr("owner AS large", "item"), ["large", "item"])
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            "small", "large", "shared", "shared / (sizes - shared) AS similarity"
        )
        .filter(F.col("similarity") >= threshold)
    )


def _with_item_ranks(members: DataFrame) -> DataFrame:
    freq_bucket = F.floor(F.log2(F.count("*")) * _STEPS_PER_DOUBLING)
    tiebreaker = F.pmod(F.xxhash64("item"), F.lit(_RANKS_PER_STEP))
    ranks = members.groupBy("item").agg(
        (freq_bucket * _RANKS_PER_STEP + tiebreaker).alias("rank")
    )
    return lookup(members, ranks, "item")


def _compute_prefix_bounds(ranked: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's `size` and its prefix bounds as the smaller and larger set of a pair.

    Each bound is a struct of the prefix's last `rank` and the number of items `beyond` it.
    """
    set_window = Window.partitionBy("owner")
    suffix_window = set_window.orderBy(F.desc("rank")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_bound(min_overlap_ratio: float) -> Column:
        min_overlap = F.ceil(F.col("size") * min_overlap_ratio - _EPSILON)
        margin = F.floor(F.col("size") * min(_PREFIX_MARGIN, min_overlap_ratio / 2))
        return F.min(
            F.when(F.col("beyond") < min_overlap - margin, F.struct("rank", "beyond"))
        )

    return (
        ranked.groupBy("owner", "rank")
        .count()
        .withColumn("beyond", F.coalesce(F.sum("count").over(suffix_window), F.lit(0)))
        .withColumn("size", F.sum("count").over(set_window))
        .groupBy("owner", "size")
        .agg(
            compute_bound(2 * threshold / (1 + threshold)).alias("as_small"),
            compute_bound(threshold).alias("as_large"),
        )
    )


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs with enough prefix overlap to potentially meet the threshold."""
    # Sets whose size ratio meets the threshold fall in the same or adjacent bands.
    band = F.floor(F.log("size") / (0.001 - math.log(threshold)))
    small_prefixes, large_prefixes = (
        members.filter(f"rank <= as_{side}.rank")
        .withColumn("band", bands)
        .selectExpr(
            "item", "band", f"owner AS {side}", f"size AS {side}_size", f"as_{side}"
        )
        for side, bands in (
            ("small", F.explode(F.array(band, band + 1))),
            ("large", band),
        )
    )
    # Shared items missed by the prefix join lie beyond whichever prefix ends at the lower rank.
    max_suffix_overlap = F.least("as_small", "as_large")["beyond"]
    return (
        small_prefixes.join(large_prefixes, ["item", "band"])
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(F.col("small_size") >= F.col("large_size") * threshold - _EPSILON)
        .groupBy("small", "large", F.expr("small_size + large_size AS sizes"))
        .agg((F.count("*") + F.max(max_suffix_overlap)).alias("at_most"))
        .filter(
            F.col("at_most")
            >= F.col("sizes") * (threshold / (1 + threshold)) - _EPSILON
        )
        .drop("at_most")
    )
