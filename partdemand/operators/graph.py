"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.operators.joins import lookup
from partdemand.sources.scratch import materialize

_JOINS_PER_PLAN = 10
_ORDERED_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in a (`node`, `neighbour`) edge list with its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the
    neighbour with the lowest hash, which removes a constant fraction of the nodes per iteration
    regardless of topology. Fully contracted components leave the working set immediately. The
    first iterations use the lowest node id instead, which quickly resolves stars and cliques.
    """
    contractions = []
    edges = materialize(_normalize_edges(edges), "links")
    while not edges.isEmpty():
        representatives = _choose_representatives(edges, salt=len(contractions))
        contractions.append(representatives)
        for _ in ("node", "neighbour"):
            edges = lookup(edges, representatives, "node").selectExpr(
                "neighbour AS node", "component AS neighbour"
            )
        edges = materialize(_normalize_edges(edges), "links")

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for join_count, representatives in enumerate(reversed(contractions), start=1):
        labels = lookup(
            representatives, labels.toDF("component", "merged"), "component", "left"
        )
        labels = labels.selectExpr("node", "coalesce(merged, component) AS component")
        if join_count % _JOINS_PER_PLAN == 0:
            labels = materialize(labels, "components")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node <> neighbour")
        .selectExpr(
            "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
        )
        .distinct()
    )


def _choose_representatives(edges: DataFrame, salt: int) -> DataFrame:
    endpoints = ("node", "neighbour")
    priorities = [
        F.xxhash64(F.lit(salt), name) if salt >= _ORDERED_PASSES else F.lit(0)
        for name in endpoints
    ]
    candidates = [
        F.struct(priority.alias("draw"), F.col(name).alias("id"))
        for priority, name in zip(priorities, endpoints)
    ]
    return (
        edges.select(
            F.explode(F.array(*endpoints)).alias("node"),
            F.least(*candidates).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["id"].alias("component"))
    )


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each `node` to its terminal node by following its single `next` pointer.

    Adds the terminal node as `last` and the number of `hops`; both are null if the chain enters a
    cycle. Uses pointer doubling. A terminating chain has a node at every distance from its end,
    so once an iteration resolves nothing, all remaining paths lead into cycles.
    """
    edges = materialize(edges.select("node", "next"), "steps")
    non_terminal_nodes = edges.selectExpr("node AS next", "true AS goes_on")
    paths = lookup(edges, non_terminal_nodes, "next", "left").selectExpr(
        "node", "next", "next AS last", "1L AS hops", "goes_on IS NULL AS finished"
    )
    paths = materialize(paths, "paths")
    resolved = paths.filter("finished")
    while paths.selectExpr("bool_or(finished) AND NOT bool_and(finished)").first()[0]:
        pending = paths.filter("NOT finished")
        successor_paths = pending.unionByName(resolved).selectExpr(
            "node AS last", "struct(last, hops, finished) AS onward"
        )
        paths = lookup(pending, successor_paths, "last").selectExpr(
            "node",
            "next",
            "onward.last",
            "hops + onward.hops AS hops",
            "onward.finished",
        )
        paths = materialize(paths, "paths")
        resolved = resolved.unionByName(paths.filter("finished"))
    cyclic_paths = paths.filter("NOT finished").select("node", "next")
    return resolved.drop("finished").unionByName(cyclic_paths, allowMissingColumns=True)
