"""Batch approximate nearest neighbour (ANN) search using greedy beam search on a k-NN graph.

Each query maintains a beam of the nearest nodes seen so far. Each iteration joins the nodes newly
added to the beam with the graph and scores their neighbours in the shards that store them.
Vectors and edges are bucketed, so only the requests are shuffled.
The beam width is tuned per table by measuring recall against brute force on a query sample.
"""

import math
import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from partdemand.llm.batches import (
    Columns,
    arrow_schema,
    list_array,
    list_parent_indices,
    map_slices,
    map_to_rows,
    positions_in_runs,
    run_starts,
    slice_batches,
    sorted_distinct,
    to_batch,
)
from partdemand.llm.frames import stage
from partdemand.llm.nn_descent import Graph, as_matrix, usable_vectors
from partdemand.operators.joins import lookup
from partdemand.sources.scratch import drop_materialized

_BEAM = "array<struct<distance: double, node: bigint, fresh: boolean>>"
_BEAMS = f"query bigint, beam {_BEAM}"
_CHUNK_VALUES = 1 << 18
# Probability that the sampled recall check accepts a beam too narrow for the full query set.
_SAMPLING_RISK = 0.01
# Queries run in blocks of one query per this many nodes, to bound the requests sent to a shard.
_NODES_PER_QUERY, _MIN_BLOCK = 80, 2000
# Relative tolerance for floating-point error when comparing distances.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class BeamConfig:
    """Beam search parameters.

    A query starts from its own vector, if indexed, and the nearest of `entries` entry points
    sampled by hash. It stops when an iteration leaves its results unchanged and replaces at most a
    `min_renewal` fraction of its beam.

    `width` and `entries` are doubled, and `min_renewal` is halved, until recall on up to `sample`
    queries reaches `min_recall`. If there are more queries than that, the sampled recall must
    exceed `min_recall` by the Hoeffding bound.
    """

    width: int = 200
    entries: int = 256
    min_renewal: float = 0.1
    min_recall: float = 0.9
    sample: int = 1000


def search(
    index: Sequence[Graph],
    queries: DataFrame,
    k: int = 10,
    beam: BeamConfig = BeamConfig(),
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each row in `queries` (vec_id, embedding).

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the Euclidean distance in double
    precision. Ties among retrieved rows are broken by the smaller id. Candidates are all rows with
    the query's dimension and a different id; duplicate rows count once. A query whose vector is not
    valid for indexing has no results. A query with fewer than `k` candidates returns all of them,
    or no rows if there are none. Other columns are ignored.

    The `beam` is widened until it meets its recall target. Warns if even the widest beam misses it.
    """
    template_df = queries.sparkSession.range(0).selectExpr(
        "id AS query_id", "int(id) AS rank", "id AS vec_id", "double(id) AS score"
    )
    result_dfs = (
        df for graph in index for df in _search_graph(graph, queries, k, beam)
    )
    return reduce(lambda acc, df: acc.union(df), result_dfs, template_df.limit(0))


def measure_recall(
    index: Sequence[Graph],
    queries: DataFrame,
    results: DataFrame,
    k: int = 10,
    sample: int = 1000,
) -> float | None:
    """Return the recall@k of `results`, or None if there are no true neighbours.

    A row tied with the farthest true neighbour counts as a hit. For each vector dimension, up to
    `sample` queries are sampled by hash and compared with all rows, one batch at a time.
    """
    exact_dfs = [
        _exact_knn(graph, _sample_queries(_usable_queries(graph, queries), sample), k)
        for graph in index
    ]
    return (
        _recall(reduce(lambda acc, df: acc.union(df), exact_dfs), results)
        if exact_dfs
        else None
    )


def _usable_queries(graph: Graph, queries: DataFrame) -> DataFrame:
    valid_df = usable_vectors(queries).filter(F.size("vector") == graph.dimensions)
    return valid_df.toDF("query_id", "vector", "query")


def _search_graph(
    graph: Graph, queries: DataFrame, k: int, beam: BeamConfig
) -> list[DataFrame]:
    valid_queries = stage(_usable_queries(graph, queries).distinct(), "queries")
    n_queries = valid_queries.count()
    sample_rows = _sample_queries(valid_queries, beam.sample)
    if not sample_rows:
        return []
    ground_truth = stage(_exact_knn(graph, sample_rows, k), "true-nearest")
    tuning_queries = valid_queries
    target_recall = beam.min_recall
    if n_queries > len(sample_rows):
        tuning_queries = valid_queries.filter(
            F.col("query_id").isin([row.query_id for row in sample_rows])
        )
        target_recall = min(
            target_recall
            + math.sqrt(-math.log(_SAMPLING_RISK) / (2 * len(sample_rows))),
            1.0,
        )

    while True:
        results = stage(_search_with(graph, tuning_queries, k, beam), "nearest")
        recall = _recall(ground_truth, results)
        if recall is None or recall >= target_recall:
            break
        if min(beam.width, beam.entries) > graph.n_nodes:
            warnings.warn(
                f"The widest beam has a recall of only {recall:.3f}.", stacklevel=2
            )
            break
        width = 2 * max(beam.width, k + 1)
        min_renewal = beam.min_renewal / 2
        beam = replace(
            beam, width=width, entries=2 * beam.entries, min_renewal=min_renewal
        )
    if tuning_queries is valid_queries:
        return [results]
    n_blocks = math.ceil(n_queries / max(graph.n_nodes / _NODES_PER_QUERY, _MIN_BLOCK))
    block_id = F.pmod(F.xxhash64("query"), F.lit(n_blocks))
    return [
        _search_with(graph, valid_queries.filter(block_id == i), k, beam)
        for i in range(n_blocks)
    ]


def _search_with(graph: Graph, asked: DataFrame, k: int, beam: BeamConfig) -> DataFrame:
    """Run a single search with the given `beam` settings, without recall tuning."""
    entry_points = (
        f"transform(sequence(1, {beam.entries}), draw -> xxhash64(query, draw))"
    )
    empty_beam = F.array().cast(_BEAM).alias("beam")
    active = asked.dropDuplicates(["query"]).select("query", "vector", empty_beam)
    requests = active.withColumn(
        "nodes", F.expr(f"array_prepend({entry_points}, query)")
    )

    # A converged beam keeps its `k` + 1 nearest nodes, including ties.
    cutoff = F.coalesce(F.get("beam.distance", k), F.lit(np.inf)) * (1 + _ROUNDING)
    pruned_beam = F.filter(
        _mark_beam_visited(), lambda x: x["distance"] <= F.col("last")
    ).alias("beam")
    frontier = F.filter("beam", lambda x: x["fresh"])["node"]
    has_new_results = F.array_contains(F.slice("beam.fresh", 1, k + 1), True)
    width = max(beam.width, k + 1)
    is_active = has_new_results | (F.size(frontier) > beam.min_renewal * width)

    beams = stage(_advance_beams(graph, active, requests, k + 1), "beams")
    while not (active := beams.filter(is_active)).isEmpty():
        requests = (
            active.select("query", F.explode(frontier).alias("node"))
            .repartition(graph.n_shards, "node")
            .join(graph.links.hint("shuffle_hash"), "node")
            .groupBy("query")
            .agg(F.flatten(F.collect_list("neighbours")).alias("nodes"))
            .join(active, "query")
        )
        converged = (
            beams.filter(~is_active)
            .withColumn("last", cutoff)
            .select("query", "vector", pruned_beam)
        )
        advanced = _advance_beams(graph, active, requests, width)
        previous_beams = beams
        beams = stage(advanced.union(converged), "beams")
        drop_materialized(previous_beams)
    return _rank_results(graph, asked, beams, k)


def _mark_beam_visited() -> Column:
    return F.transform("beam", lambda x: x.withField("fresh", F.lit(False)))


def _sample_queries(asked: DataFrame, sample: int) -> list[Row]:
    return (
        asked.dropDuplicates(["query_id"]).orderBy(F.xxhash64("query_id")).take(sample)
    )


def _exact_knn(graph: Graph, query_rows: list[Row], k: int) -> DataFrame:
    def find_top_k_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "vector"):
            ids = batch["vec_id"].to_numpy()
            vectors = as_matrix(batch["vector"]).astype(float)
            diffs = np.empty_like(vectors)
            kth = min(k, len(ids)) - 1
            for query_id, vector, _ in query_rows:
                np.subtract(vectors, vector, out=diffs)
                scores = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
                scores[ids == query_id] = np.inf
                top_idx = np.flatnonzero(scores <= np.partition(scores, kth)[kth])
                for i in top_idx[np.lexsort((ids[top_idx], scores[top_idx]))][:k]:
                    yield query_id, ids[i], scores[i]

    schema = "query_id bigint, vec_id bigint, score double"
    return _top_k(
        map_to_rows(graph.rows.distinct(), find_top_k_per_batch, schema),
        ["query_id"],
        k,
    )


def _recall(ground_truth: DataFrame, results: DataFrame) -> float | None:
    expected = ground_truth.groupBy("query_id").agg(
        F.count("*").alias("n"), F.max("score").alias("last")
    )
    is_hit = F.col("score") <= F.col("last") * (1 + _ROUNDING)
    by_query = expected.join(results, "query_id", "left").groupBy("query_id", "n")
    hit_counts = by_query.agg(F.count_if(is_hit).alias("hits"))
    return hit_counts.selectExpr("sum(least(hits, n)) / sum(n)").first()[0]


def _advance_beams(
    graph: Graph, beams: DataFrame, requests: DataFrame, width: int
) -> DataFrame:
    """Score each query's requested `nodes` and merge the nearest into its beam, marked `fresh`."""
    split_requests = partial(_split_by_shard, n_shards=graph.n_shards)
    routed = map_slices(
        requests.selectExpr(
            "query",
            "CAST(vector AS array<double>)",
            "array_except(nodes, beam.node) AS nodes",
            f"coalesce(get(beam.distance, {width - 1}), double('inf')) AS reach",
        ),
        lambda: split_requests,
        "shard int, query bigint, vector array<double>, nodes array<bigint>, reach double",
        by="nodes",
    )
    schema = arrow_schema(_BEAMS)

    def score_shard(shard: pa.Table, shard_requests: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _score_shard_requests(shard, shard_requests, width, schema), schema
        )

    by_shard = routed.repartition(graph.n_shards, "shard").groupBy("shard")
    scored = (
        graph.nodes.groupBy("shard").cogroup(by_shard).applyInArrow(score_shard, _BEAMS)
    )
    return (
        beams.withColumn("beam", _mark_beam_visited())
        .unionByName(scored, allowMissingColumns=True)
        .groupBy("query")
        .agg(
            F.first("vector", ignorenulls=True).alias("vector"),
            F.slice(F.sort_array(F.flatten(F.collect_list("beam"))), 1, width).alias(
                "beam"
            ),
        )
    )


def _split_by_shard(requests: pa.RecordBatch, n_shards: int) -> Columns:
    nodes = requests["nodes"].flatten().to_numpy()
    group_keys = list_parent_indices(requests["nodes"]) * n_shards + nodes % n_shards
    order = np.argsort(group_keys)
    starts = run_starts(group_keys[order])
    request_idx, shards = np.divmod(group_keys[order[starts]], n_shards)
    query_columns = {
        name: requests[name].take(request_idx) for name in ("query", "vector", "reach")
    }
    node_lists = list_array(np.append(starts, len(nodes)), nodes[order])
    return {"shard": shards, "nodes": node_lists, **query_columns}


def _score_shard_requests(
    shard: pa.Table, requests: pa.Table, width: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    if len(shard):
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        vectors = as_matrix(shard["vector"].combine_chunks())
        for batch in slice_batches(requests.to_batches(), "nodes"):
            yield to_batch(_nearest_requested(batch, nodes, vectors, width), schema)


def _nearest_requested(
    requests: pa.RecordBatch, nodes: np.ndarray, vectors: np.ndarray, width: int
) -> Columns:
    """Return each request's nearest nodes with a squared distance below its `reach` threshold.

    An id missing from `nodes` resolves to the next existing one, which maps hashes to entry points.
    """
    node_idx = np.searchsorted(nodes, requests["nodes"].flatten().to_numpy()) % len(
        nodes
    )
    pair_keys = sorted_distinct(
        list_parent_indices(requests["nodes"]) * len(nodes) + node_idx
    )
    request_idx, node_idx = np.divmod(pair_keys, len(nodes))
    candidates = nodes[node_idx]
    query_vectors = as_matrix(requests["vector"])
    distances = np.empty(len(candidates))
    step = max(_CHUNK_VALUES // vectors.shape[1], 1)
    for start in range(0, len(candidates), step):
        diffs = (
            vectors[node_idx[start : start + step]]
            - query_vectors[request_idx[start : start + step]]
        )
        distances[start : start + step] = np.einsum("ij,ij->i", diffs, diffs)

    top_idx = np.flatnonzero(distances < requests["reach"].to_numpy()[request_idx])
    top_idx = top_idx[np.lexsort((distances[top_idx], request_idx[top_idx]))]
    top_idx = top_idx[positions_in_runs(request_idx[top_idx]) < width]
    starts = run_starts(request_idx[top_idx])
    beam_items = pa.StructArray.from_arrays(
        [distances[top_idx], candidates[top_idx], np.ones(len(top_idx), bool)],
        ["distance", "node", "fresh"],
    )
    return {
        "query": requests["query"].take(request_idx[top_idx[starts]]),
        "beam": list_array(np.append(starts, len(top_idx)), beam_items),
    }


def _rank_results(
    graph: Graph, asked: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Join the converged beams' nodes back to their source rows and keep the top `k` per query."""
    nearest = beams.select("query", F.inline("beam"))
    rank_in_node = F.dense_rank().over(Window.partitionBy("node").orderBy("vec_id"))
    rows = (
        graph.rows.withColumn("place", rank_in_node)
        .filter(F.col("place") <= k + 1)
        .distinct()
    )
    candidates = lookup(nearest, rows.withColumnRenamed("vector", "found"), "node")
    scored = lookup(asked, candidates, "query").withColumn(
        "score", _distance("vector", "found")
    )
    return _top_k(scored, ["query_id", "query"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _top_k(scored: DataFrame, query: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*query).orderBy("score", "vec_id"))
    return (
        scored.filter("vec_id <> query_id")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )


def _distance(left: str, right: str) -> Column:
    diffs = F.zip_with(left, right, lambda x, y: x.cast("double") - y.cast("double"))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))
