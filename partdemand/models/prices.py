"""Estimate prices from a product's description, supplier and status.

A ridge regression predicts the log price from bag-of-words features. Products are split into folds
by id, and each fold is scored by a model trained on the others, so every estimate is an
out-of-fold prediction that can also be used for evaluation.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from partdemand.operators.catalog import PRODUCT_KEY, get_current_products
from partdemand.operators.cleaning import parse_prices
from partdemand.sources.scratch import materialize

# Keeps `exp` within the range of a double.
_MAX_LOG_PRICE = 700
# Keep hash collisions rare, but accept more of them in a huge vocabulary to bound the model size.
_WEIGHTS_PER_WORD = 64
_MAX_WEIGHTS = 1 << 22
# The optimiser keeps dozens of model copies on the driver, so limit concurrency for large models.
_WEIGHTS_AT_ONCE = 1 << 19


def estimate_prices(catalog_rows: DataFrame, num_folds: int = 4) -> DataFrame:
    """Return every current product with its `price` (null unless positive) and an `estimate`.

    Words and suppliers are encoded with feature hashing. The estimate defaults to 1 for a fold
    with no priced training data.
    """
    products = materialize(
        _build_product_features(catalog_rows, num_folds), "described-products"
    )
    priced_folds = set(
        products.dropna(subset="price").agg(F.collect_set("fold")).first()[0]
    )
    words = products.select(F.explode("words").alias("word"))
    vocabulary_size = words.agg(F.approx_count_distinct("word")).first()[0]
    num_features = min(max(_WEIGHTS_PER_WORD * vocabulary_size, 1), _MAX_WEIGHTS)
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    products = materialize(hasher.transform(products).drop("words"), "hashed-words")
    if num_features * num_folds > _WEIGHTS_AT_ONCE:
        products, num_features = _drop_unused_features(products)

    def estimate_fold(fold: int) -> DataFrame:
        holdout_df = products.filter(F.col("fold") == fold)
        if not priced_folds - {fold}:
            return holdout_df.selectExpr(*PRODUCT_KEY, "price", "1D AS estimate")
        ridge = LinearRegression(
            solver="l-bfgs", maxIter=50, regParam=1e-4, standardization=False
        )
        model = ridge.fit(products.filter(F.col("fold") != fold).dropna(subset="price"))
        estimate = (
            f"exp(least(greatest(prediction, -{_MAX_LOG_PRICE}), {_MAX_LOG_PRICE}))"
        )
        return model.transform(holdout_df).selectExpr(
            *PRODUCT_KEY, "price", f"{estimate} AS estimate"
        )

    with ThreadPoolExecutor(
        min(max(_WEIGHTS_AT_ONCE // num_features, 1), num_folds)
    ) as pool:
        return reduce(
            lambda acc, df: acc.union(df), pool.map(estimate_fold, range(num_folds))
        )


def compute_holdout_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of a median baseline.

    Only priced products are evaluated.
    """
    priced = estimates.dropna(subset="price")
    median = priced.agg(F.percentile_approx("price", 0.5)).scalar()
    return priced.withColumn("median", median).selectExpr(
        "count(*) AS priced_products",
        "avg(abs(ln(estimate) - ln(price))) AS model_log_error",
        "avg(abs(ln(median) - ln(price))) AS median_log_error",
    )


def _drop_unused_features(df: DataFrame) -> tuple[DataFrame, int]:
    """Drop unused indices from the sparse `features` and return the result and its feature count.

    An unused feature always has a zero weight, so dropping it gives an equivalent regression.
    Estimates may still differ slightly because of floating-point rounding.
    """
    indices_df = df.select(
        F.explode(F.unwrap_udt("features")["indices"]).alias("slot")
    ).distinct()
    used_indices = np.sort(indices_df.toArrow()["slot"].to_numpy())
    indices_bc = df.sparkSession.sparkContext.broadcast(used_indices)
    size = max(len(used_indices), 1)

    def reindex_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vector_types, _, indices, values = batch["features"].flatten()
        new_indices = np.searchsorted(
            indices_bc.value, indices.values.to_numpy()
        ).astype(np.int32)
        indices = pa.ListArray.from_arrays(indices.offsets, new_indices, indices.type)
        field_arrays = [
            vector_types,
            np.full(len(batch), size, np.int32),
            indices,
            values,
        ]
        vectors = pa.StructArray.from_arrays(
            field_arrays, fields=list(batch["features"].type)
        )
        return batch.set_column(
            batch.schema.get_field_index("features"), "features", vectors
        )

    # Strip the column metadata, which would still report the old vector size to the model.
    schema = StructType(
        [StructField(field.name, field.dataType) for field in df.schema]
    )
    reindexed = df.mapInArrow(lambda batches: map(reindex_batch, batches), schema)
    return materialize(reindexed, "features"), size


def _build_product_features(catalog_rows: DataFrame, num_folds: int) -> DataFrame:
    name_tokens = F.regexp_extract_all(F.upper("product_name"), F.lit(r"(?U)\S+"), 0)
    category_tokens = [
        F.concat_ws(" ", F.lit(name), name) for name in ("supplier", "part_status")
    ]
    return parse_prices(get_current_products(catalog_rows)).select(
        *PRODUCT_KEY,
        F.expr("if(price > 0, price, NULL) AS price"),
        F.log("price").alias("label"),
        F.array_union(
            F.array(*category_tokens), F.coalesce(name_tokens, F.array())
        ).alias("words"),
        F.pmod(F.xxhash64("product_id"), F.lit(num_folds)).alias("fold"),
    )
