"""Publish catalog loads as JSON documents, in one batch per calendar month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.sources.catalog_documents import CatalogDocuments, to_documents, to_rows


def document_store(spark: SparkSession, output: str) -> CatalogDocuments:
    return CatalogDocuments(spark, f"{output}/catalog_documents")


def publish_catalog_documents(
    catalog_rows: DataFrame, output: str, before_month: date | None = None
) -> DataFrame:
    """Publish the months missing from `catalog_documents`, oldest first, and return all its rows.

    Each month is one atomic, immutable batch, so use `before_month` to exclude months that may
    still receive loads. Rerunning with the same arguments resumes an interrupted run.
    """
    target = document_store(catalog_rows.sparkSession, output)
    for month in get_load_months(catalog_rows):
        if before_month is None or month < before_month.replace(day=1):
            target.append(
                to_documents(filter_by_load_month(catalog_rows, month)),
                month_to_batch_id(month),
            )
    return to_rows(target.read())


def get_load_months(catalog_rows: DataFrame) -> list[date]:
    """Return the first day of each month that has loads, in ascending order."""
    months = catalog_rows.select(F.trunc(F.col("loaded_at").cast("date"), "month"))
    return sorted(month for (month,) in months.distinct().collect())


def filter_by_load_month(catalog_rows: DataFrame, month: date) -> DataFrame:
    """Filter rows to one month, using a range predicate so Parquet can skip row groups."""
    start = f"TIMESTAMP_NTZ '{month}'"
    return catalog_rows.filter(
        f"loaded_at >= {start} AND loaded_at < {start} + INTERVAL 1 MONTH"
    )


def month_to_batch_id(month: date) -> int:
    """Convert a month to a YYYYMM batch ID, e.g. 202105 for May 2021."""
    return 100 * month.year + month.month
