"""Exact Jaccard self-join on word shingles, used to cluster near-duplicate documents.

Identical texts are deduplicated before the join. Distinct texts are assigned to blocks with no
false negatives, blocks are split into tiles of bounded size, and a signature tree finds the similar
pairs in each tile. Cross-tile comparisons within a block are limited to members that could still
match another component, so a very large cluster of near duplicates takes linear work.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.llm.batches import (
    Columns,
    map_slices,
    map_to_rows,
    map_to_struct,
    slice_batches,
)
from partdemand.llm.frames import pack_columns, stage, valid_text, unpack_columns
from partdemand.llm.shingle_blocks import SimilarityConfig, assign_sets_to_blocks
from partdemand.llm.signature_tree import UnionFind, build_tree, find_similar_members
from partdemand.operators.graph import connected_components
from partdemand.operators.joins import lookup, prefilter

# Target sets per tile. Tiles hold fewer if the average set exceeds the typical shingle count.
TILE_SETS = 256
_TYPICAL_SHINGLE_COUNT = 2048


def near_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Null or blank text has no shingles and matches nothing. Rows with a duplicate or null `doc_id`
    are treated as separate documents; a component with only null ids has a null `component_id`.
    The similarity threshold is inclusive. Long texts are not truncated, other columns are ignored,
    and empty input returns no rows.
    """
    digests = documents.select("doc_id", _digest())
    return lookup(
        digests, _compute_classes(documents, similarity, tile_sets), "digest"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size > 0, leader.doc_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, with the smallest `doc_id`, plus all rows with no words.

    Null ids sort last, and duplicates of a retained row are dropped. All columns are preserved.
    """
    components = _compute_classes(documents, similarity, TILE_SETS)
    representatives = components.filter("size > 0 AND digest = leader.digest")
    packed = pack_columns(documents, key=F.struct("doc_id", _digest()))
    retained = packed.join(
        representatives.selectExpr("struct(leader.doc_id, digest) AS key"),
        "key",
        "left_semi",
    )
    blank_docs = packed.filter(~valid_text("row.text").rlike(r"[^\x20\x09-\x0D]"))
    return unpack_columns(retained.dropDuplicates(["key"]).unionByName(blank_docs))


def similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = TILE_SETS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a mapping from rows to their representatives.

    A text is represented by its smallest id. The first DataFrame has `doc_id`, the larger
    `other_id` and their `jaccard` index; the second has each row's `doc_id` and
    `representative_id`. A cluster of near duplicates produces a quadratic number of pairs, which
    `near_duplicate_classes` avoids enumerating.
    """
    join = _TileJoin(
        _distinct_texts(documents, similarity), similarity, tile_sets, spanning=False
    )
    members = join.members()
    multi_tile_members = members.filter("tiles > 1").withColumn(
        "label", F.col("set_id")
    )
    edges = (
        join.within_tiles(members)
        .unionByName(join.across_tiles(multi_tile_members))
        .distinct()
    )
    for endpoint in ("node", "neighbour"):
        doc_ids = join.sets.select(
            F.col("set_id").alias(endpoint), F.col("doc_id").alias(f"{endpoint}_id")
        )
        edges = lookup(edges, doc_ids, endpoint)
    ids = F.array_sort(F.array("node_id", "neighbour_id"))
    representatives = join.sets.selectExpr("digest", "doc_id AS representative_id")
    return (
        edges.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard"),
        lookup(documents.select("doc_id", _digest()), representatives, "digest").drop(
            "digest"
        ),
    )


def _digest() -> Column:
    return F.unhex(F.sha2(valid_text(), 256)).alias("digest")


def _distinct_texts(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def count_shingles(batch: pa.RecordBatch) -> Columns:
        return {"size": list(map(len, similarity.sets(batch["text"])))}

    deduplicated = documents.groupBy(_digest()).agg(
        F.min("doc_id").alias("doc_id"), F.first(valid_text()).alias("text")
    )
    size = map_to_struct(lambda: count_shingles, "size bigint", text=F.col("text"))[
        "size"
    ]
    sets = deduplicated.withColumns(
        {"size": size, "set_id": F.monotonically_increasing_id()}
    )
    return stage(sets, "sets")


def _compute_classes(
    documents: DataFrame, similarity: SimilarityConfig, tile_sets: int
) -> DataFrame:
    """Return each text's `digest`, `size` and component representative `leader` (doc_id, digest)."""
    join = _TileJoin(
        _distinct_texts(documents, similarity), similarity, tile_sets, spanning=True
    )
    members = join.members()
    labels = join.sets.selectExpr(
        "set_id", "digest", "doc_id", "size", "set_id AS label"
    )
    labels = _merge_labels(labels, join.within_tiles(members))

    multi_tile_members = members.filter("tiles > 1")
    if not multi_tile_members.isEmpty():
        multi_tile_members = lookup(
            multi_tile_members, labels.select("set_id", "label"), "set_id"
        )
        block_flags = multi_tile_members.groupBy("block").agg(
            (F.min("label") < F.max("label")).alias("is_mixed")
        )
        unresolved = stage(
            lookup(multi_tile_members, block_flags.filter("is_mixed"), "block"),
            "undecided",
        )
        if not unresolved.isEmpty():
            labels = _merge_labels(labels, join.across_tiles(unresolved))

    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    representatives = labels.groupBy("label").agg(F.min(sort_key).alias("leader"))
    return lookup(labels, representatives, "label").select("digest", "size", "leader")


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges.select("node", "neighbour")).toDF(
        "label", "merged"
    )
    merged = lookup(labels, components, "label", "left")
    return stage(
        merged.withColumn("label", F.coalesce("merged", "label")).drop("merged"),
        "labels",
    )


class _TileJoin:
    """Tiled similarity join that emits edges between labels, with `node` < `neighbour`.

    If `spanning` is set, it emits only enough edges to connect each component; `jaccard` is null.
    """

    def __init__(
        self,
        sets: DataFrame,
        similarity: SimilarityConfig,
        tile_sets: int,
        spanning: bool,
    ):
        self.sets = sets
        self._similarity = similarity
        self._spanning = spanning
        self._capacity = tile_sets * _TYPICAL_SHINGLE_COUNT
        self._weight = F.expr(
            f"least(greatest(size, {_TYPICAL_SHINGLE_COUNT}), {self._capacity // 2})"
        )

    def members(self) -> DataFrame:
        """Return the members of non-singleton blocks, with each block's tile count in `tiles`."""
        members = stage(assign_sets_to_blocks(self.sets, self._similarity), "members")
        block_stats = members.groupBy("block").agg(
            F.count("*").alias("count"), self._tiles(F.sum(self._weight)).alias("tiles")
        )
        return stage(
            lookup(members, block_stats.filter("count > 1").drop("count"), "block"),
            "blocks",
        )

    def within_tiles(self, members: DataFrame) -> DataFrame:
        """Find edges within tiles. Multi-tile blocks are tiled twice so components span tiles."""
        tiled = members.selectExpr(
            "*", "explode(if(tiles > 1, array(0, 1), array(0))) AS tiling"
        )
        tile = F.pmod(F.xxhash64("block", "tiling", "set_id"), "tiles")
        cell = F.xxhash64("block", "tiling", tile).alias("cell")
        return self._traverse(
            tiled.select(cell, "set_id", F.col("set_id").alias("label"))
        )

    def across_tiles(self, members: DataFrame) -> DataFrame:
        """Find edges across each block's tile pairs, skipping pairs within its largest component."""
        members = stage(self._within_reach(members), "reachable")
        component_weights = members.groupBy("block", "label").agg(
            F.sum(self._weight).alias("weight")
        )
        block_stats = component_weights.groupBy("block").agg(
            F.max(F.struct("weight", "label"))["label"].alias("core"),
            self._tiles(F.max("weight")).alias("core_tiles"),
            self._tiles(F.sum("weight") - F.max("weight")).alias("rest_tiles"),
        )
        tile_pairs = lookup(
            members, block_stats.filter("rest_tiles > 0"), "block"
        ).selectExpr(
            "block",
            "set_id",
            "label",
            "if(label = core, rest_tiles + pmod(xxhash64(set_id), core_tiles),"
            " pmod(xxhash64(set_id), rest_tiles)) AS tile",
            "explode(sequence(0, rest_tiles + if(label = core, 0, core_tiles) - 1)) AS other",
        )
        cell = F.xxhash64(
            "block", F.least("tile", "other"), F.greatest("tile", "other")
        )
        return self._traverse(tile_pairs.select(cell.alias("cell"), "set_id", "label"))

    def _within_reach(self, members: DataFrame) -> DataFrame:
        """Prune sets by the signature tree's bound, applied to the union of all other components."""
        similarity = self._similarity

        def explode_shingles(batch: pa.RecordBatch) -> Columns:
            shingles, row_idx = similarity.flat_sets(batch["text"])
            id_columns = {
                name: batch[name].take(row_idx) for name in ("set_id", "label")
            }
            return {"shingle": shingles.view(np.int64), **id_columns}

        texts = self._with_texts(members.select("set_id", "label").distinct())
        schema = "shingle bigint, set_id bigint, label bigint"
        set_shingles = stage(
            map_slices(texts, lambda: explode_shingles, schema), "shingles"
        )
        shingle_flags = set_shingles.groupBy("shingle").agg(
            (F.min("label") < F.max("label")).alias("is_shared")
        )
        shared_by_set = lookup(
            set_shingles, shingle_flags.filter("is_shared"), "shingle", "left_semi"
        ).groupBy("set_id")
        min_sizes = members.groupBy("block").agg(F.min("size").alias("min_size"))
        with_overlap = lookup(
            members, shared_by_set.agg(F.count("*").alias("overlap")), "set_id"
        )
        min_union_size = F.expr("size + greatest(min_size - overlap, 0)")
        return (
            lookup(with_overlap, min_sizes, "block")
            .filter(100 * F.col("overlap") >= similarity.min_percent * min_union_size)
            .select("block", "set_id", "size", "label")
        )

    def _with_texts(self, members: DataFrame) -> DataFrame:
        """Join members to their texts. Most sets have no block, so filter at the scan if possible."""
        (texts,) = prefilter([self.sets.select("set_id", "text")], members, "set_id")
        return members.join(texts, "set_id")

    def _tiles(self, weight: Column) -> Column:
        return F.ceil(weight / self._capacity)

    def _traverse(self, assignments: DataFrame) -> DataFrame:
        similarity = self._similarity
        spanning = self._spanning

        def iter_shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in slice_batches(batches):
                cells = batch["cell"].to_pylist()
                labels = batch["label"].to_pylist()
                yield from zip(cells, labels, similarity.sets(batch["text"]))

        def join_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for _, members in groupby(iter_shingle_sets(batches), key=itemgetter(0)):
                _, labels, sets = zip(*members)
                yield from _cell_links(sets, labels, similarity.min_percent, spanning)

        partitioned = (
            self._with_texts(assignments)
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        return map_to_rows(
            partitioned, join_cells, "node bigint, neighbour bigint, jaccard double"
        )


def _cell_links(
    sets: tuple[np.ndarray, ...],
    labels: tuple[int, ...],
    min_percent: int,
    spanning: bool,
) -> Iterator[tuple[int, int, float | None]]:
    components = UnionFind()
    for a, b, overlap in find_similar_members(
        build_tree(sets, labels), labels, min_percent, components
    ):
        if spanning:
            components.unite(labels[a], labels[b])
        else:
            yield *sorted((labels[a], labels[b])), overlap / (
                len(sets[a]) + len(sets[b]) - overlap
            )
    for label in set(labels):
        if components.find(label) != label:
            yield components.find(label), label, None
