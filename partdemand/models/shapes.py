"""Cluster parts by the shape of their demand, such as rising, declining or steady."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.models.features import (
    WEEKS,
    total,
    build_weekly_profiles,
    with_features,
)
from partdemand.sources.scratch import materialize


class ClusteringResult(NamedTuple):
    """Each part's cluster and distance to its centroid, and each cluster's centroid and size."""

    members: DataFrame
    groups: DataFrame


def cluster_demand_shapes(
    demand: DataFrame, as_of: date, max_clusters: int = 6, seed: int = 1
) -> ClusteringResult:
    """Run k-means on weekly profiles, normalized by total searches so that volume has no effect."""
    shapes = build_weekly_profiles(demand, as_of).selectExpr(
        "part_id",
        "total_searches",
        "transform(profile, week -> week / total_searches) AS shape",
    )
    shapes = with_features(materialize(shapes, "demand-shapes"), "shape")
    if shapes.isEmpty():
        assignments = shapes.withColumn("cluster_no", F.lit(0))
    else:
        kmeans = KMeans(
            k=max_clusters, seed=seed, maxIter=30, predictionCol="cluster_no"
        )
        assignments = kmeans.fit(shapes).transform(shapes)

    weekly_means = ", ".join(f"avg(shape[{week}])" for week in range(WEEKS))
    clusters = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("part_count"), F.expr(f"array({weekly_means}) AS mean_shape")
    )
    squared_diffs = F.zip_with(
        "shape", "mean_shape", lambda x, mean: F.pow(x - mean, 2)
    )
    # There are at most `max_clusters` rows to broadcast.
    members = assignments.join(F.broadcast(clusters), "cluster_no").select(
        "part_id",
        "total_searches",
        "cluster_no",
        F.sqrt(total(squared_diffs)).alias("distance"),
    )
    return ClusteringResult(members, clusters)
