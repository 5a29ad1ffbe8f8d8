"""Bucketed tables that avoid shuffles in downstream joins and aggregations on the bucket key."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from partdemand.sources.scratch import new_scoped_path
from partdemand.sources.store import Store


class BucketTable(Store):
    """A single-batch store written with `bucketBy`, with one sorted file per bucket.

    All rows for a key go to the same bucket, so use this only for tables with few rows per key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, buckets: int
    ):
        super().__init__(spark, f"{path}/buckets={buckets}", schema)
        self.key, self.buckets = key, buckets

    def _save(self, df: DataFrame, path: str) -> None:
        writer = self._writer(
            df.select(*self.schema.names).repartition(self.buckets, self.key)
        )
        with self._catalog_entry() as table_name:
            bucketed_writer = writer.bucketBy(self.buckets, self.key).sortBy(self.key)
            bucketed_writer.saveAsTable(table_name, "parquet", path=path)

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        (path,) = paths
        location = self._files.makeQualified(self._hadoop_path(path)).toString()
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS "
                f"LOCATION '{escaped_location}'"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark keeps bucketing metadata only in its catalog, and no metastore is assumed, so the
        directory is registered as an external table only while it is being written or opened.
        Dropping the table does not delete its files.
        """
        table_name = f"partdemand_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize `df` like `scratch.materialize`, but bucketed for repeated joins on `key`."""
    spark = df.sparkSession
    schema = df.schema.toNullable().toDDL()
    return BucketTable(
        spark, new_scoped_path(spark, "buckets"), schema, key, buckets
    ).replace(df)
