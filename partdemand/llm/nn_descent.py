"""Build an approximate k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. Each iteration joins the graph with the vectors
to co-locate the neighbours of every node (the pivot) in one task, compares them pairwise, and keeps
each node's top k. A task processes one shard of the pivots and receives each required vector once.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.llm.batches import (
    Columns,
    arrow_schema,
    list_array,
    list_parent_indices,
    positions_in_runs,
    run_starts,
    to_batch,
)
from partdemand.llm.frames import stage
from partdemand.operators.joins import prefilter
from partdemand.sources.bucket_tables import materialize_bucketed
from partdemand.sources.scratch import drop_materialized

# Target number of vector elements per shard.
_SHARD_VALUES = 1 << 19
# Target number of pairwise distances computed per chunk.
_CHUNK_PAIRS = 1 << 20

_NEIGHBOUR_LIST_SCHEMA = "node bigint, neighbours array<bigint>, distances array<float>"
_GRAPH_SCHEMA = f"{_NEIGHBOUR_LIST_SCHEMA}, fresh array<boolean>"


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for building the graph.

    Each node keeps `degree` neighbours, initialised with the nearest nodes from two random groups.
    A group holds 1/16 of the nodes, capped at about `start_group`, and at least twice the degree.
    The build stops once an iteration updates at most a `min_renewal` fraction of the edges.
    """

    degree: int = 32
    start_group: int = 2048
    min_renewal: float = 0.02


@dataclass(frozen=True)
class Graph:
    """A k-NN graph. Identical vectors share a node, so duplicates cannot fill a neighbour list."""

    rows: DataFrame
    """All valid input rows: `vec_id`, `vector` and the assigned `node`."""
    nodes: DataFrame
    """Each `node` and its `vector`, bucketed by `shard`."""
    links: DataFrame
    """Each `node` and its nearest forward and reverse `neighbours`, bucketed by node."""
    dimensions: int
    n_nodes: int
    n_shards: int
    renewals: Sequence[float]
    """The fraction of edges updated in each iteration."""


class Edges(NamedTuple):
    """An edge list stored as parallel arrays. Endpoints are task-local node indices."""

    sources: np.ndarray
    targets: np.ndarray
    distances: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Edges"]) -> "Edges":
        return cls(*map(np.concatenate, zip(*parts)))

    def best(self, k: int) -> np.ndarray:
        """Return the indices of each source's `k` shortest edges, ordered by source and distance.

        Duplicate edges keep their first occurrence.
        """
        edge_keys = self.sources << 32 | self.targets
        idx = np.argsort(edge_keys)
        idx = np.minimum.reduceat(idx, run_starts(edge_keys[idx]))
        # Non-negative floats sort in the same order as their bit patterns.
        idx = idx[
            np.argsort(self.sources[idx] << 32 | self.distances[idx].view(np.uint32))
        ]
        return idx[positions_in_runs(self.sources[idx]) < k]

    def take(self, indices: np.ndarray) -> "Edges":
        return Edges(*(column[indices] for column in self))

    def as_lists(self, source_nodes: np.ndarray, target_nodes: np.ndarray) -> dict:
        starts = run_starts(self.sources)
        offsets = np.append(starts, len(self.sources))
        return {
            "node": source_nodes[self.sources[starts]],
            "neighbours": list_array(offsets, target_nodes[self.targets]),
            "distances": list_array(offsets, self.distances),
        }


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a finite, non-zero vector."""
    finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid = embeddings.filter(
        f"vec_id IS NOT NULL AND {finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid.selectExpr(
        "bigint(vec_id)", "embedding AS vector", "xxhash64(embedding) AS node"
    )


def build_index(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> list[Graph]:
    """Index every valid row of `embeddings` (vec_id, embedding).

    Distance is only defined for vectors of equal length, so one graph is built per distinct length.
    """
    rows = stage(usable_vectors(embeddings), "vectors")
    lengths = sorted(
        length for (length,) in rows.select(F.size("vector")).distinct().collect()
    )
    return [
        _build_graph(rows.filter(F.size("vector") == n), n, config) for n in lengths
    ]


def _build_graph(rows: DataFrame, dimensions: int, config: NNDescentConfig) -> Graph:
    nodes = stage(rows.select("node", "vector").dropDuplicates(["node"]), "nodes")
    n_nodes, degree = nodes.count(), config.degree
    n_groups = math.ceil(
        n_nodes / max(min(n_nodes / 16, config.start_group), 2 * degree)
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_nodes * dimensions / _SHARD_VALUES), min(parallelism, n_groups)
    )

    graph = _lists_to_graph(
        _init_neighbour_lists(nodes, n_groups, n_shards, degree), n_shards, degree
    )
    update_rates = []
    while not update_rates or update_rates[-1] > config.min_renewal:
        previous_graph = graph
        graph = _refine_graph(graph, nodes, n_shards, degree)
        drop_materialized(previous_graph)
        update_rate = graph.selectExpr(
            "sum(size(array_remove(fresh, false))) / sum(size(fresh))"
        )
        update_rates.append(update_rate.first()[0] or 0.0)

    links = (
        _pivot_neighbours(_bidirectional_edges(graph), degree)
        .groupBy("pivot")
        .agg(F.collect_list("node"))
    )
    links = materialize_bucketed(links.toDF("node", "neighbours"), "node", n_shards)
    bucketed_nodes = materialize_bucketed(
        nodes.withColumn("shard", shard_id("node", n_shards)), "shard", n_shards
    )
    drop_materialized(graph, nodes)
    return Graph(
        rows, bucketed_nodes, links, dimensions, n_nodes, n_shards, update_rates
    )


def _init_neighbour_lists(
    nodes: DataFrame, n_groups: int, n_shards: int, degree: int
) -> DataFrame:
    group_ids = F.array(
        *(2 * F.pmod(F.xxhash64("node", F.lit(i)), n_groups) + i for i in (0, 1))
    )
    grouped = nodes.withColumn("group", F.explode(group_ids))
    find_nearest = partial(_nearest_in_groups, degree=degree)
    lists = _apply_per_shard(
        grouped,
        shard_id("group", n_shards),
        n_shards,
        find_nearest,
        _NEIGHBOUR_LIST_SCHEMA,
    )
    return lists.withColumn("is_old", F.lit(False))


def _refine_graph(
    graph: DataFrame, nodes: DataFrame, n_shards: int, degree: int
) -> DataFrame:
    """Run one NN-descent iteration, replicating each node to the shards of its adjacent pivots.

    A pivot without a `fresh` edge yields no new pairs, so its edges are filtered out at the scan.
    """
    edges = _bidirectional_edges(graph)
    active_pivots = stage(
        edges.filter("fresh").select("pivot").distinct(), "active-pivots"
    )
    candidates = (
        _pivot_neighbours(*prefilter([edges], active_pivots, "pivot"), degree)
        .groupBy(shard_id("pivot", n_shards).alias("shard"), "node")
        .agg(F.collect_list(F.struct("pivot", "fresh")).alias("hosts"))
        .selectExpr("shard", "node", "hosts.pivot AS pivots", "hosts.fresh")
    )
    radius_expr = f"coalesce(get(distances, {degree - 1}), float('inf')) AS reach"
    node_attrs = nodes.join(graph.selectExpr("node", radius_expr), "node")
    local_join = partial(_local_join, degree=degree)
    new_lists = _apply_per_shard(
        candidates.join(node_attrs, "node"),
        F.col("shard"),
        n_shards,
        local_join,
        _NEIGHBOUR_LIST_SCHEMA,
    )
    old_lists = graph.drop("fresh").withColumn("is_old", F.lit(True))
    lists = old_lists.unionByName(new_lists.withColumn("is_old", F.lit(False)))
    refined_graph = _lists_to_graph(lists, n_shards, degree)
    drop_materialized(active_pivots)
    return refined_graph


def _lists_to_graph(lists: DataFrame, n_shards: int, degree: int) -> DataFrame:
    merge = partial(_merge_lists, degree=degree)
    return stage(
        _apply_per_shard(
            lists, shard_id("node", n_shards), n_shards, merge, _GRAPH_SCHEMA
        ),
        "graph",
    )


def shard_id(key_col: str, n_shards: int) -> Column:
    return F.pmod(key_col, F.lit(n_shards)).cast("int")


def as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _bidirectional_edges(graph: DataFrame) -> DataFrame:
    edges = graph.selectExpr("node", "inline(arrays_zip(neighbours, distances, fresh))")
    return edges.selectExpr(
        "stack(2, node, neighbours, neighbours, node) AS (pivot, node)",
        "distances",
        "fresh",
    )


def _pivot_neighbours(edges: DataFrame, degree: int) -> DataFrame:
    """Return each `pivot`'s nearest forward and reverse neighbours, capped to limit hub size."""
    rank = F.row_number().over(
        Window.partitionBy("pivot").orderBy("distances", "node", "fresh")
    )
    # A mutual edge counts twice towards the cap because deduplication happens afterwards.
    nearest = edges.withColumn("place", rank).filter(F.col("place") <= 3 * degree)
    return nearest.groupBy("pivot", "node").agg(F.min("fresh").alias("fresh"))


def _apply_per_shard(
    df: DataFrame,
    shard: Column,
    n_shards: int,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each shard as a single batch, using one task per shard."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield to_batch(func(pa.concat_batches(batches)), output_schema)

    return df.repartitionById(n_shards, shard.cast("int")).mapInArrow(
        map_partition, schema
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the rows of two matrices or stacks of matrices."""
    # Centre on a nearby vector so that small distances stay accurate in float32.
    origin = right[..., :1, :]
    left, right = (
        (side - origin).astype(np.float32, copy=False) for side in (left, right)
    )
    distances = (-2 * left) @ right.swapaxes(-1, -2)
    distances += np.einsum("...i,...i->...", left, left)[..., :, None]
    distances += np.einsum("...i,...i->...", right, right)[..., None, :]
    return np.abs(distances, out=distances)


def _nearest_in_groups(groups: pa.RecordBatch, degree: int) -> Columns:
    groups = groups.sort_by([("group", "ascending"), ("node", "ascending")])
    nodes = groups["node"].to_numpy()
    vectors = as_matrix(groups["vector"])
    parts = []
    for members in np.split(
        np.arange(len(nodes)), run_starts(groups["group"].to_numpy())[1:]
    ):
        k = min(degree, len(members) - 1)
        distances = _squared_distances(vectors[members], vectors[members])
        np.fill_diagonal(distances, np.nan)
        top_k = np.argpartition(distances, k)[:, :k]
        top_k_distances = np.take_along_axis(distances, top_k, 1)
        parts.append(
            Edges(members.repeat(k), members[top_k.ravel()], top_k_distances.ravel())
        )
    return Edges.joined(parts).as_lists(nodes, nodes)


def _local_join(guests: pa.RecordBatch, degree: int) -> Columns:
    """Find each node's nearest candidate neighbours among the nodes that share a pivot with it.

    A pair is considered only if at least one of its nodes is new to the pivot. A node only accepts
    candidates within its `reach`, the distance to its current farthest neighbour.
    """
    guests = guests.sort_by("node")
    nodes = guests["node"].to_numpy()
    vectors = as_matrix(guests["vector"])
    _, pivots = np.unique(guests["pivots"].flatten(), return_inverse=True)
    order = np.argsort(pivots, kind="stable")
    coords = pivots[order], positions_in_runs(pivots[order])
    adjacency = np.full((coords[0].max() + 1, coords[1].max() + 1), -1)
    is_fresh = np.zeros(adjacency.shape, bool)
    adjacency[coords] = list_parent_indices(guests["pivots"])[order]
    is_fresh[coords] = np.asarray(guests["fresh"].flatten())[order]
    radii = np.append(guests["reach"].to_numpy(), np.float32(0))

    sizes = np.count_nonzero(adjacency >= 0, axis=1)
    parts = []
    for chunk in np.array_split(
        np.argsort(sizes), math.ceil(np.sum(sizes**2) / _CHUNK_PAIRS)
    ):
        members, fresh = (
            matrix[chunk, : sizes[chunk].max()] for matrix in (adjacency, is_fresh)
        )
        stacked = vectors[members]
        distances = _squared_distances(stacked, stacked)
        mask = (distances < radii[members][:, :, None]) & (
            fresh[:, :, None] | fresh[:, None, :]
        )
        mask &= (members >= 0)[:, None, :] & ~np.eye(members.shape[1], dtype=bool)
        pivot, src, dst = np.nonzero(mask)
        parts.append(
            Edges(members[pivot, src], members[pivot, dst], distances[pivot, src, dst])
        )
        if sum(len(part.sources) for part in parts[1:]) > max(
            len(parts[0].sources), _CHUNK_PAIRS
        ):
            parts = [_shortest_edges(parts, degree)]
    return _shortest_edges(parts, degree).as_lists(nodes, nodes)


def _shortest_edges(parts: list[Edges], degree: int) -> Edges:
    edges = Edges.joined(parts)
    return edges.take(edges.best(degree))


def _merge_lists(lists: pa.RecordBatch, degree: int) -> Columns:
    """Merge each node's neighbour lists, keep the `degree` nearest and flag new ones as `fresh`."""
    lists = lists.sort_by([("is_old", "descending")])
    row_indices = list_parent_indices(lists["neighbours"])
    nodes, sources = np.unique(lists["node"], return_inverse=True)
    targets = lists["neighbours"].flatten().dictionary_encode()
    distances = lists["distances"].flatten().to_numpy()
    edges = Edges(sources[row_indices], targets.indices.to_numpy(), distances)
    top_k = edges.best(degree)
    merged = edges.take(top_k).as_lists(nodes, targets.dictionary.to_numpy())
    is_fresh = ~np.asarray(lists["is_old"])[row_indices[top_k]]
    return merged | {"fresh": list_array(merged["neighbours"].offsets, is_fresh)}
