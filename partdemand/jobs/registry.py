"""Maintain the stored manufacturer registry. A new store is seeded from `manufacturers`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.operators import registry
from partdemand.sources import schemas
from partdemand.sources.store import Store, publish
from partdemand.sources.tables import Tables


def registry_store(tables: Tables, output: str) -> Store:
    store = Store(tables.spark, f"{output}/manufacturers", schemas.MANUFACTURERS)
    return store.seed(registry.distinct_names(tables.read("manufacturers")))


def add_manufacturers(tables: Tables, names: DataFrame, output: str) -> DataFrame:
    """Append names missing from the registry and return all names with an `added` flag."""
    store = registry_store(tables, output)
    store.append(registry.exclude_names(names, store.read()))
    is_added = F.col("batch") == store.last_batch()
    return store.read_batches().select("manufacturer", is_added.alias("added"))


def delete_manufacturers(tables: Tables, names: DataFrame, output: str) -> DataFrame:
    """Write a new registry version without the given names. Their categories are not deleted.

    Returns the previous version's names with a `deleted` flag and a `categories_kept` count.
    """
    store = registry_store(tables, output)
    previous_df = store.read()
    updated_df = store.replace(registry.exclude_names(previous_df, names))
    category_counts = (
        tables.read("categories")
        .groupBy("manufacturer")
        .agg(F.count_distinct("category").alias("categories_kept"))
    )
    return (
        previous_df.join(
            updated_df.withColumn("deleted", F.lit(False)), "manufacturer", "left"
        )
        .join(category_counts, "manufacturer", "left")
        .fillna({"deleted": True, "categories_kept": 0})
    )


def apply_manufacturer_edits(tables: Tables, output: str) -> DataFrame:
    """Merge the edit log into a new registry version, quarantining invalid edits.

    Returns the effect of the edits on each name, which is also written to `edit_effects`.
    """
    store = registry_store(tables, output)
    edits = tables.read("manufacturer_edits")
    publish(
        edits.filter(~registry.is_valid_edit()).distinct(), f"{output}/invalid_edits"
    )
    effects = publish(
        registry.apply_edits(store.read(), edits), f"{output}/edit_effects"
    )
    store.replace(effects.filter("is_registered"))
    return effects
