"""Build a prefix trie over conversation turns and measure the savings from sharing prefixes.

Each turn is stored once. A prefix is a narrow row with a fingerprint and a reference to its last
stored turn, so the text of a branched conversation is never materialised. Prefixes with equal
fingerprints form one node. The conversation with the lowest id is the node's *owner*, and the
others are its *followers*.

A conversation is a follower down to some depth and owns all its nodes below that. Every subtree sum
is therefore an aggregation over the node's followers, which avoids a level-by-level traversal.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partdemand.llm import batches
from partdemand.llm.fingerprints import Fingerprints
from partdemand.llm.frames import stage, valid_text
from partdemand.llm.turn_blocks import assign_blocks
from partdemand.operators.joins import lookup, prefilter
from partdemand.sources.scratch import drop_materialized

NODE = ["conv_id", "depth"]

# Size limits: turns of a conversation per window partition, and ids per collected list.
BLOCK_TURNS = 1024
_IDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Trie:
    """A prefix trie with nodes keyed by their lowest member `conv_id` and `depth` (0 at the root).

    `nodes` also has `parent_conv_id`, `n_convs`, `n_children`, and two subtree sums that include
    the node itself: `n_leaves` and `saved_chars`, the code points saved by deduplicating turns.
    `turn_conv_id` and `turn_place` (1-based) reference the input turn that the node adds.
    `ends` maps each conversation (`member`) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    branches: DataFrame | None = None,
    fingerprints: Fingerprints = Fingerprints(),
    block_turns: int = BLOCK_TURNS,
) -> Trie:
    """Build the conversation prefix trie from rows of `conv_id`, `turn`, `role` and `text`.

    Each row of `branches` (`conv_id`, `base_id`, `head_turns`) replaces a conversation's first
    `head_turns` turns with those of its base, as they appear in the input. A shorter base
    contributes all its turns, and a null or missing base contributes none. If a conversation has
    multiple rows, the one with the lowest (`base_id`, `head_turns`) is used.

    The result is exact. The members of each node are verified against their stored turns, and a
    fingerprint collision triggers a retry with twice as many lanes.

    Null `turn` values sort first, and ties are broken by role and then text. Duplicate rows count
    as separate turns, a null role or text is treated as empty, and rows with a null `conv_id` are
    dropped. Texts are not truncated and other columns are ignored. Empty input produces no nodes,
    not even a root.
    """
    if branches is None:
        branches = turns.selectExpr(
            "conv_id", "conv_id AS base_id", "0 AS head_turns"
        ).limit(0)
    while True:
        stored = stage(_store_turns(turns, fingerprints, block_turns), "stored-turns")
        raw_prefixes = stage(_input_prefixes(stored, fingerprints), "given-prefixes")
        splices = stage(
            _resolve_splices(raw_prefixes, branches, fingerprints), "splices"
        )
        prefixes = stage(
            _spliced_prefixes(raw_prefixes, splices, fingerprints), "prefixes"
        )
        followers = stage(_duplicate_prefixes(prefixes), "followers")
        is_collision_free = _turns_agree(followers, stored)
        drop_materialized(stored, raw_prefixes)
        if is_collision_free:
            return _assemble_trie(
                prefixes,
                followers,
                stage(_divergence_points(splices, followers), "paths"),
            )
        drop_materialized(splices, prefixes, followers)
        fingerprints = replace(fingerprints, lanes=2 * fingerprints.lanes)


def _store_turns(
    turns: DataFrame, fingerprints: Fingerprints, block_turns: int
) -> DataFrame:
    """Return each turn keyed by `ref`, with the running fingerprint `product` within its block."""
    df = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"),
        "turn",
        valid_text("role").alias("role"),
        valid_text().alias("text"),
    )
    df = assign_blocks(df, "conv_id", block_turns)
    df = df.withColumn("own", fingerprints.of_turn(F.col("role"), F.col("text")))
    window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    df = df.withColumn("ends_block", F.isnull(F.lead("conv_id").over(window)))
    return fingerprints.with_running_product(df, "own", window).selectExpr(
        "struct(conv_id, block, product.turns AS place) AS ref",
        "role",
        "text",
        "own.chars AS last_chars",
        "product",
        "ends_block",
    )


def _input_prefixes(stored: DataFrame, fingerprints: Fingerprints) -> DataFrame:
    """Compute the `prefix` ending at each turn from all earlier blocks and its running product."""
    turns = stored.select(
        "ref.conv_id", "ref.block", "ref", "last_chars", "product", "ends_block"
    )
    window = Window.partitionBy("conv_id").orderBy("block")
    blocks = turns.filter("ends_block").selectExpr(
        "conv_id", "block", "product AS whole"
    )
    preceding_products = (
        fingerprints.with_running_product(blocks, "whole", window)
        .select("conv_id", "block", F.lag("product").over(window).alias("carried"))
        .filter("carried IS NOT NULL")
    )
    combined = fingerprints.combine(F.col("carried"), F.col("product"))
    return (
        turns.join(preceding_products, ["conv_id", "block"], "left")
        .withColumn(
            "prefix", F.when(F.isnull("carried"), F.col("product")).otherwise(combined)
        )
        .selectExpr("conv_id", "prefix.turns AS place", "prefix", "ref", "last_chars")
    )


def _resolve_splices(
    prefixes: DataFrame, branches: DataFrame, fingerprints: Fingerprints
) -> DataFrame:
    """Return each conversation's inherited prefix (`head`), its original prefix (`replaced`) and
    its final `length`."""
    lengths = prefixes.groupBy("conv_id").agg(F.max("place").alias("own_turns"))
    branch_struct = F.struct(
        F.col("base_id").cast("bigint").alias("base_id"), "head_turns"
    )
    deduped_branches = (
        branches.filter("conv_id IS NOT NULL")
        .groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
        .agg(F.min(branch_struct).alias("choice"))
        .select("conv_id", "choice.*")
    )
    convs = lengths.join(deduped_branches, "conv_id", "full")
    splices = lookup(
        convs, lengths.toDF("base_id", "base_turns"), "base_id", "left"
    ).selectExpr(
        "conv_id",
        "base_id",
        "least(greatest(head_turns, 0), coalesce(base_turns, 0)) AS taken",
        "least(greatest(head_turns, 0), coalesce(own_turns, 0)) AS skipped",
        "taken + coalesce(own_turns, 0) - skipped AS length",
    )
    for name, join_keys in {
        "head": ["base_id", "taken"],
        "replaced": ["conv_id", "skipped"],
    }.items():
        prefix_lookup = prefixes.select("conv_id", "place", "prefix").toDF(
            *join_keys, name
        )
        splices = lookup(splices, prefix_lookup, join_keys, "left")
        splices = splices.withColumn(name, F.coalesce(name, fingerprints.empty()))
    return splices


def _spliced_prefixes(
    prefixes: DataFrame, splices: DataFrame, fingerprints: Fingerprints
) -> DataFrame:
    """Return each conversation's prefixes after splicing: the root, inherited head and tail."""
    roots = splices.select("conv_id", fingerprints.empty().alias("prefix"))
    positions = splices.filter("taken > 0").selectExpr(
        "conv_id", "base_id", "explode(sequence(1L, taken)) AS place"
    )
    heads = lookup(
        positions,
        prefixes.withColumnRenamed("conv_id", "base_id"),
        ["base_id", "place"],
    )
    tails = (
        lookup(prefixes, splices, "conv_id")
        .filter("place > skipped")
        .withColumn("suffix", fingerprints.without(F.col("replaced"), F.col("prefix")))
        .withColumn("prefix", fingerprints.combine(F.col("head"), F.col("suffix")))
    )
    return (
        heads.select(*prefixes.columns)
        .union(tails.select(*prefixes.columns))
        .unionByName(roots, allowMissingColumns=True)
        .selectExpr(
            "conv_id",
            "prefix.turns AS depth",
            "prefix.hash",
            "prefix.chars",
            "coalesce(last_chars, 0) AS last_chars",
            "ref",
            "place",
        )
    )


def _duplicate_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return the prefixes that share a fingerprint with a lower `conv_id`, and their `owner`."""
    shared = (
        prefixes.groupBy("depth", "hash")
        .agg(F.min("conv_id").alias("owner"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    owners = prefixes.selectExpr("conv_id AS owner", "depth", "ref AS owner_ref")
    nodes = shared.join(owners, ["owner", "depth"])
    followers = lookup(prefixes, nodes, ["depth", "hash"]).filter("conv_id > owner")
    return followers.drop("hash", "members", "place")


def _turns_agree(followers: DataFrame, stored: DataFrame) -> bool:
    """Check that every follower's last turn equals its owner's, skipping identical references.

    Removing equal last turns from equal fingerprints leaves equal fingerprints, so by induction the
    full prefixes are equal too.
    """
    pairs = followers.filter("ref <> owner_ref").select("ref", "owner_ref").distinct()
    pairs = stage(pairs, "turns-to-compare")
    required_refs = pairs.select(F.explode(F.array("ref", "owner_ref")).alias("ref"))
    (turns,) = prefilter([stored.select("ref", "role", "text")], required_refs, "ref")
    owner_turns = turns.toDF("owner_ref", "owner_role", "owner_text")
    turn_pairs = lookup(pairs.join(turns, "ref"), owner_turns, "owner_ref")
    n_mismatches = turn_pairs.filter("role <> owner_role OR text <> owner_text").count()
    drop_materialized(pairs)
    return n_mismatches == 0


def _divergence_points(splices: DataFrame, followers: DataFrame) -> DataFrame:
    """Find where each conversation diverges from the others and whether it owns a leaf node."""
    fork_points = followers.groupBy("conv_id").agg(
        F.max("depth").alias("fork_depth"),
        F.max_by("owner", "depth").alias("fork_owner"),
        F.max("chars").alias("shared_chars"),
    )
    paths = splices.select("conv_id", "length").join(fork_points, "conv_id", "left")
    paths = paths.fillna({"fork_depth": -1})
    fork_nodes = paths.filter("length > fork_depth").selectExpr(
        "fork_owner AS conv_id", "fork_depth AS length", "true AS is_continued"
    )
    return (
        paths.join(fork_nodes.distinct(), ["conv_id", "length"], "left")
        .withColumn(
            "own_leaves", F.expr("bigint(length > fork_depth AND is_continued IS NULL)")
        )
        .drop("is_continued")
    )


def _assemble_trie(prefixes: DataFrame, followers: DataFrame, paths: DataFrame) -> Trie:
    follower_stats = (
        lookup(followers, paths, "conv_id")
        .groupBy(F.col("owner").alias("conv_id"), "depth")
        .agg(
            F.expr("count(*) AS others"),
            F.expr("count_if(depth = fork_depth AND depth < length) AS forks"),
            F.expr("sum(own_leaves) AS other_leaves"),
            F.expr("sum(shared_chars - chars + last_chars) AS saved_chars"),
        )
    )
    nodes = (
        lookup(prefixes, paths, "conv_id")
        .filter("depth > fork_depth")
        .join(follower_stats, NODE, "left")
        .selectExpr(
            *NODE,
            "if(depth = fork_depth + 1, fork_owner, conv_id) AS parent_conv_id",
            "1 + coalesce(others, 0) AS n_convs",
            "bigint(depth < length) + coalesce(forks, 0) AS n_children",
            "own_leaves + coalesce(other_leaves, 0) AS n_leaves",
            "coalesce(saved_chars, 0) AS saved_chars",
            "ref.conv_id AS turn_conv_id",
            "place AS turn_place",
        )
    )
    terminals = paths.selectExpr(
        "if(length > fork_depth, conv_id, fork_owner) AS conv_id",
        "length AS depth",
        "conv_id AS member",
    )
    return Trie(nodes, terminals)


def with_terminal_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a digest of the conversation ids that terminate at each
    node, sorted in ascending order and formatted as comma-separated decimals.

    Any number of duplicate conversations may end at one node. Their ids are sorted and serialised
    in parallel, in bounded chunks. Only the hashing, which cannot be split, runs sequentially.
    """

    def hash_ids(partition: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for node, chunks in groupby(
            batches.iter_tuples(partition), key=lambda chunk: chunk[:2]
        ):
            digest, separator = hashlib.sha256(), ""
            for *_, ids in chunks:
                digest.update(f"{separator}{ids}".encode())
                separator = ","
            yield *node, digest.hexdigest()

    chunks = (
        trie.ends.groupBy(*NODE, F.expr(f"member DIV {_IDS_PER_CHUNK} AS chunk"))
        .agg(F.sort_array(F.collect_list("member")).cast("array<string>").alias("ids"))
        .withColumn("ids", F.array_join("ids", ","))
        .repartition(*NODE)
        .sortWithinPartitions(*NODE, "chunk")
    )
    digests = batches.map_to_rows(
        chunks, hash_ids, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, NODE, "left").fillna({"ends_sha256": empty_digest})
