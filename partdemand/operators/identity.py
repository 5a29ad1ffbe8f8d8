"""Entity resolution: group the product ids that refer to the same product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.functions.text import is_non_empty
from partdemand.operators.graph import connected_components
from partdemand.operators.joins import lookup
from partdemand.sources.scratch import materialize


def product_identity_groups(catalog_rows: DataFrame) -> DataFrame:
    """Group product ids that are transitively connected by any model they have ever shared.

    `group_id` is the smallest id in the group. Each id is linked only to the smallest id of its
    model, so the edge count is linear rather than quadratic in the number of ids per model.
    """
    product_models = materialize(
        catalog_rows.filter(is_non_empty("product_id"))
        .selectExpr("product_id AS node", "nullif(product_model, '') AS model")
        .distinct(),
        "product-models",
    )
    min_id_per_model = product_models.groupBy("model").agg(
        F.min("node").alias("neighbour")
    )
    labels = connected_components(lookup(product_models, min_id_per_model, "model"))
    labelled_products = materialize(
        lookup(product_models, labels, "node", "left").selectExpr(
            "node AS product_id", "model", "coalesce(component, node) AS component"
        ),
        "product-groups",
    )
    groups = labelled_products.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        F.count_distinct("product_id").alias("group_products"),
        F.count_distinct("model").alias("group_models"),
    )
    products = labelled_products.select("product_id", "component").distinct()
    return lookup(products, groups, "component").drop("component")
