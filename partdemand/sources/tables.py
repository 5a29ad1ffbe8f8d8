"""Read the input tables with their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partdemand.sources import schemas
from partdemand.sources.store import Store


def scan_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with an explicit schema to skip schema inference."""
    # Spark puts partition columns last, and adds any that are missing from the schema.
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*StructType.fromDDL(schema).names)
    )


def scan_snapshots(snapshots: DataFrame, *kinds: str) -> DataFrame:
    """Return snapshots of the given kinds, pruning partitions if they are partitioned by kind."""
    return _ensure_min_partitions(
        snapshots.filter(F.col("kind").isin(*kinds)) if kinds else snapshots
    )


def _ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition across all cores if a scan has too few splits; large scans are unchanged.

    HTML compresses so well that even a single small split can be expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, "page_key", "seq")


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables at `<root>/<name>.parquet`, unless overridden in `locations`.

    A location may be a Parquet file, a folder of Parquet files, or a store written by another job.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}.parquet")

    def with_location(self, name: str, path: str) -> "Tables":
        return replace(self, locations={**self.locations, name: path})

    def read(self, name: str) -> DataFrame:
        if store := self._store(name):
            return store.read()
        return scan_table(self.spark, self.path(name), schemas.INPUT_TABLES[name])

    def pages(self, *kinds: str) -> DataFrame:
        return scan_snapshots(self.read("snapshots"), *kinds)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's folder as a streaming file source.

        For a store, this also reads uncommitted files from failed writes, producing duplicate rows.
        """
        reader = self.spark.readStream.schema(schemas.INPUT_TABLES[name])
        store = self._store(name)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = reader.parquet(store.current_folder() if store else self.path(name))
        return df.select(*StructType.fromDDL(schemas.INPUT_TABLES[name]).names)

    def _store(self, name: str) -> Store | None:
        if name not in self.locations:
            return None
        store = Store(self.spark, self.locations[name], schemas.INPUT_TABLES[name])
        return store if store.exists() else None
