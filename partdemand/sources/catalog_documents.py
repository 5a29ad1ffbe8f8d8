"""JSON export of the catalog, for consumers that read a shared store rather than Parquet."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from partdemand.functions.numbers import parse_price
from partdemand.sources.store import Store

# Maps the catalog's string columns to their JSON field names.
JSON_FIELDS = {
    "mfr_part": "Mfr Part #",
    "product_model": "Product_Model",
    "product_name": "Product_Name",
    "part_status": "Part Status",
    "supplier": "Supplier",
}
DOCUMENT_ID = ["listing_url", "product_id", "loaded_at"]

_STRING_FIELDS_DDL = ", ".join(f"`{field}` string" for field in JSON_FIELDS.values())
_SCHEMA = f"listing_url string, product_id string, loaded_at timestamp_ntz, {_STRING_FIELDS_DDL}, Price variant"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "lineSep": "\n"}


class CatalogDocuments(Store):
    """A JSON Lines store that writes every field of each document, including nulls."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA)

    def _save(self, df: DataFrame, path: str) -> None:
        writer = self._writer(df.select(*self.schema.names))
        writer.options(**_JSON_OPTIONS).json(path, ignoreNullFields=False)

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.options(**_JSON_OPTIONS).json(paths, mode="FAILFAST")


def to_documents(catalog_rows: DataFrame) -> DataFrame:
    """Convert distinct rows to documents. `Price` is a number if parseable, otherwise a string."""
    price = F.coalesce(
        parse_price("price_text").cast("variant"), F.expr("price_text::variant")
    )
    distinct_rows = catalog_rows.select(
        *DOCUMENT_ID, *JSON_FIELDS, "price_text"
    ).distinct()
    return (
        distinct_rows.withColumnsRenamed(JSON_FIELDS)
        .withColumn("Price", price)
        .drop("price_text")
    )


def to_rows(documents: DataFrame) -> DataFrame:
    """Convert documents back to rows, mapping `Price` to `price` or `price_text` by JSON type."""
    is_string = F.schema_of_variant("Price") == "STRING"
    return documents.select(
        *DOCUMENT_ID,
        *(F.col(field).alias(column) for column, field in JSON_FIELDS.items()),
        F.when(~is_string, F.col("Price").cast("double")).alias("price"),
        F.when(is_string, F.col("Price").cast("string")).alias("price_text"),
    )
