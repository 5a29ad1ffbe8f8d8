"""PCA whitening: centre embeddings, project onto the principal axes and scale to unit variance.

The mean and covariance are computed from partial sums within each partition. Only those sums are
shuffled and collected, so the data sent to the driver depends only on the embedding dimension.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.llm import batches
from partdemand.llm.eigen import refined_eigensystem
from partdemand.llm.frames import pack_columns, unpack_columns

_EPSILON = np.finfo(np.float64).eps
_PRODUCT_SUMS_SCHEMA = "cell int, total double"
_WHITENER_SCHEMA = "component int, vector array<double>, variance double, explained double, n_vectors bigint"


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitener:
    """A fitted PCA whitening model.

    The columns of `axes` are the principal axes, in descending order of `variances`. `explained`
    holds their explained variance ratios.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-empty and has no null, infinite or NaN elements."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.coalesce((F.array_size(vector) > 0) & is_finite, F.lit(False))


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, including duplicates, in two passes.

    Vectors are centred before multiplication so that a large mean does not cause precision loss.
    Raises `ValueError` if the vectors have different dimensions.
    """
    vectors = df.select(_as_doubles(column).alias("vector")).filter(
        is_valid_vector(F.col("vector"))
    )
    elements = vectors.select(F.posexplode("vector"))
    dim_stats = sorted(
        elements.groupBy("pos").agg(F.count("*"), F.avg("col")).collect()
    )
    if not dim_stats:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    _, counts, mean = map(np.array, zip(*dim_stats))
    if counts[0] != counts[-1]:
        raise ValueError(
            f"Only {counts[-1]} of {counts[0]} vectors have all {len(counts)} dimensions. "
            "Whiten the vectors of each length on their own."
        )
    products = _sum_centred_outer_products(vectors, mean) / counts[0]
    # The last column holds the residual mean caused by rounding error in the first pass.
    residual = products[:-1, -1]
    return Moments(
        int(counts[0]),
        mean + residual,
        products[:-1, :-1] - np.outer(residual, residual),
    )


def _sum_centred_outer_products(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors, each augmented with a trailing 1."""
    size = len(mean) + 1
    schema = batches.arrow_schema(_PRODUCT_SUMS_SCHEMA)

    def sum_partition(partition: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches.slice_batches(partition, by="vector"):
            centred = np.ones((len(batch), size))
            centred[:, :-1] = _to_matrix(batch["vector"], size - 1) - mean
            total += centred.T @ centred
        if total[-1, -1]:
            upper = total[np.triu_indices(size)]
            yield batches.to_batch(
                {"cell": np.arange(len(upper)), "total": upper}, schema
            )

    partial_sums = vectors.mapInArrow(sum_partition, _PRODUCT_SUMS_SCHEMA)
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = sums["total"].to_numpy()
    return upper + np.triu(upper, 1).T


def fit_whitener(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> Whitener:
    """Fit a whitener on all valid vectors, keeping the top `components` axes (all by default).

    Zero-variance directions cannot be scaled and are dropped, so too few or identical vectors
    yield fewer axes, and empty input yields none. Axes with equal variance form an arbitrary basis
    of their eigenspace.
    """
    moments = compute_moments(df, column)
    variances, axes, *_ = refined_eigensystem(moments.covariance)
    total_variance = np.trace(moments.covariance)
    tolerance = (
        len(variances)
        * _EPSILON
        * (total_variance + _EPSILON * moments.mean @ moments.mean)
    )
    selected = np.flatnonzero(variances > tolerance)[:components]
    variances = variances[selected]
    return Whitener(
        moments.count,
        moments.mean,
        axes[:, selected],
        variances,
        variances / total_variance,
    )


def whiten(df: DataFrame, whitener: Whitener, column: str = "embedding") -> DataFrame:
    """Add or replace the `whitened` column, which has one element per principal axis.

    Preserves all rows and requires no shuffle. The result is null for vectors that are invalid or
    do not match the fitted dimension.
    """
    mean = whitener.mean
    projection = whitener.axes / np.sqrt(whitener.variances)

    def project(batch: pa.RecordBatch) -> batches.Columns:
        vectors = batch["vector"]
        projected = (_to_matrix(vectors, len(mean)) - mean) @ projection
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        offsets = pa.array(
            batches.sizes_to_offsets(valid_mask * projection.shape[1]), pa.int32()
        )
        whitened = pa.ListArray.from_arrays(
            offsets, projected.ravel(), mask=vectors.is_null()
        )
        return {"whitened": whitened}

    vector = _as_doubles(column)
    packed = pack_columns(
        df,
        vector=F.when(is_valid_vector(vector) & (F.size(vector) == len(mean)), vector),
    )
    result = batches.map_to_struct(
        lambda: project, "whitened array<double>", vector=F.col("vector")
    )
    return unpack_columns(packed, {"whitened": result["whitened"]})


def save_whitener(spark: SparkSession, whitener: Whitener, path: str) -> None:
    """Save a whitener to a new Parquet directory so later vectors can use the same transform.

    Writes one row per `component`, numbered from 1. Component 0 stores the mean.
    """
    axes = zip(
        whitener.axes.T.tolist(),
        whitener.variances.tolist(),
        whitener.explained.tolist(),
    )
    components = [(whitener.mean.tolist(), None, None), *axes]
    rows = [
        (index, *component, whitener.count)
        for index, component in enumerate(components)
    ]
    spark.createDataFrame(rows, _WHITENER_SCHEMA).coalesce(1).write.parquet(path)


def load_whitener(spark: SparkSession, path: str) -> Whitener:
    """Load a whitener written by `save_whitener`, with no loss of precision."""
    mean_row, *axis_rows = sorted(
        spark.read.schema(_WHITENER_SCHEMA).parquet(path).collect()
    )
    vectors, variances, explained = (
        np.array([row[name] for row in axis_rows])
        for name in ("vector", "variance", "explained")
    )
    axes = vectors.reshape(len(axis_rows), len(mean_row.vector)).T
    return Whitener(
        mean_row.n_vectors, np.array(mean_row.vector), axes, variances, explained
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the covariance's maximum absolute deviation from the identity, or 0 if it is empty."""
    covariance = compute_moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def _as_doubles(column: str) -> Column:
    return F.col(column).cast("array<double>")


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, dim)
