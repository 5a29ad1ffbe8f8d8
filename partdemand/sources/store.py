"""Output tables with atomic writes on any file system or object store.

The layout is plain partitioned Parquet, `<path>/version=V/batch=B/attempt=A/`, and readers use the
highest version. A folder is committed by an empty `_SUCCESS` marker, created after all its data.
Atomic renames are not required and nothing is overwritten: a failed write leaves an uncommitted
folder that readers skip, and a retry uses a new one. A store supports one writer at a time.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


class Store:
    """A versioned table that supports atomic batch appends and full replacement."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.checkpoint_folder = f"{self.path}/_checkpoint"
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Maps each folder written by this instance to its batch ID.
        self._own_folders: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether any write to this store has started."""
        return bool(self._numbers(self.path, "version"))

    def current_folder(self) -> str:
        """Return the current version's folder, which may also contain uncommitted attempts."""
        # Version 0 needs no commit check, which avoids listing an append-only table on every batch.
        versions = (
            f"{self.path}/version={n}"
            for n in self._numbers(self.path, "version")
            if n > 0
        )
        committed = (folder for folder in versions if any(self._published(folder)))
        return next(committed, f"{self.path}/version=0")

    def batches(self) -> dict[int, str]:
        """Map committed batch IDs to their folders, which any reader of the format can open."""
        return dict(self._published(self.current_folder()))

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return next((batch for batch, _ in self._published(self.current_folder())), -1)

    def is_streamed(self) -> bool:
        """Return whether a streaming query writes to this store, and so assigns its batch IDs."""
        return self._exists(self.checkpoint_folder)

    def read(self) -> DataFrame:
        return self._read(self.schema, list(self.batches().values()))

    def read_batches(self) -> DataFrame:
        """Read all committed rows, with their batch ID in a `batch` column."""
        schema = StructType(list(self.schema)).add("batch", "long")
        return self._read(schema, list(self.batches().values()))

    def read_batch(self, batch: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it is not committed."""
        return self._read(self.schema, self._finished(self.current_folder(), batch))

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Commit `df` as one batch and return the stored rows.

        An already committed `batch` is skipped, which makes retries idempotent.
        """
        if batch is None and self.is_streamed():
            raise ValueError(
                f"{self.path} belongs to a streaming job. Use another output folder."
            )
        version = self.current_folder()
        batch = self.last_batch() + 1 if batch is None else batch
        if not self._finished(version, batch):
            self._publish(self.write_attempt(df, batch, version))
        return self._read(self.schema, self._finished(version, batch))

    def append_missing(
        self, df: DataFrame, key: Sequence[str], batch: int | None = None
    ) -> DataFrame:
        """Like `append`, but deduplicate by `key` and skip keys that are already stored."""
        stored_keys = self.read().select(*key)
        new_rows = df.dropDuplicates(list(key)).join(
            stored_keys, list(key), "left_anti"
        )
        return self.append(new_rows, batch)

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit `df` as a new version and return it. `df` may derive from the previous version."""
        version = f"{self.path}/version={self._next_number(self.path, 'version')}"
        folder = self.write_attempt(df, max(self.last_batch(), 0), version)
        self._publish(folder)
        return self._read(self.schema, [folder])

    def seed(self, df: DataFrame) -> "Store":
        """Initialize the store with `df` unless it already has a committed batch."""
        if self.last_batch() < 0:
            self.append(df)
        return self

    def write_attempt(
        self, df: DataFrame, batch: int, version: str | None = None
    ) -> str:
        """Stage `df` in a new attempt folder, which readers ignore until it is committed."""
        batch_folder = f"{version or self.current_folder()}/batch={batch}"
        folder = f"{batch_folder}/attempt={self._next_number(batch_folder, 'attempt')}"
        self._save(df, folder)
        self._own_folders[folder] = batch
        return folder

    def free_superseded(self) -> None:
        """Delete the folders that this instance wrote to superseded versions."""
        current = f"{self.current_folder()}/"
        self._free(
            [folder for folder in self._own_folders if not folder.startswith(current)]
        )

    def carry_over(self, df: DataFrame, batch: int) -> DataFrame:
        """Like `append`, for streaming state that each batch reads from the previous batch.

        A retry needs only the previous batch, so older ones written by this instance are deleted.
        """
        stored_df = self.append(df, batch)
        self._free(
            [
                folder
                for folder, batch_id in self._own_folders.items()
                if batch_id < batch - 1
            ]
        )
        return stored_df

    def _free(self, own_folders: list[str]) -> None:
        for folder in own_folders:
            # Object stores delete file by file, so remove the marker first to avoid partial reads.
            self._files.delete(self._hadoop_path(f"{folder}/{SUCCESS_MARKER}"), False)
            self._files.delete(self._hadoop_path(folder), True)
            del self._own_folders[folder]

    def _save(self, df: DataFrame, folder: str) -> None:
        self._writer(df.select(*self.schema.names)).parquet(folder)

    def _load(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return reader.parquet(*folders)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer that defers the marker to `_publish`; a batch may need several writes."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _publish(self, folder: str) -> None:
        self._files.create(
            self._hadoop_path(f"{folder}/{SUCCESS_MARKER}"), False
        ).close()

    def _read(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self._no_rows(schema)
        reader = self.spark.read.schema(schema)
        if len(folders) > 1 or schema is not self.schema:
            reader = reader.option("basePath", folders[0].rpartition("/batch=")[0])
        return self._load(reader, folders).select(*schema.names)

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_struct = F.lit(None).cast(schema.toNullable()).alias("row")
        return self.spark.range(0).select(null_struct).select("row.*").limit(0)

    def _published(self, version: str) -> Iterator[tuple[int, str]]:
        for batch in self._numbers(version, "batch"):
            for folder in self._finished(version, batch):
                yield batch, folder

    def _finished(self, version: str, batch: int) -> list[str]:
        """Return a list with the batch's first committed attempt folder, or an empty list."""
        attempt_ids = sorted(self._numbers(f"{version}/batch={batch}", "attempt"))
        attempts = (
            f"{version}/batch={batch}/attempt={attempt_id}"
            for attempt_id in attempt_ids
        )
        return [
            folder for folder in attempts if self._exists(f"{folder}/{SUCCESS_MARKER}")
        ][:1]

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._hadoop_path(path))

    def _numbers(self, folder: str, name: str) -> list[int]:
        """List the partition values of the `<name>=<value>` subfolders in descending order."""
        entries = self._files.globStatus(self._hadoop_path(f"{folder}/{name}=*")) or []
        return sorted(
            (int(entry.getPath().getName().split("=")[1]) for entry in entries),
            reverse=True,
        )

    def _next_number(self, folder: str, name: str) -> int:
        return max(self._numbers(folder, name), default=-1) + 1


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the next version of the table at `path` and return the stored rows."""
    return Store(df.sparkSession, path, df.schema).replace(df)
