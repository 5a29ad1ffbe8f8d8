"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="partdemand-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/partdemand/{prefix}-{uuid.uuid4().hex}"


def new_scoped_path(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path that the enclosing `scratch_scope`, if any, deletes on exit."""
    path = new_scratch_path(spark, prefix)
    _scoped_paths.get([]).append(path)
    return path


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Eagerly write `df` to Parquet and read it back to truncate its lineage.

    Unlike `checkpoint()`, Parquet allows downstream column pruning and gives the planner size
    statistics for choosing join strategies. `spark` is the session used to read the result.
    """
    spark = spark or df.sparkSession
    path = new_scoped_path(spark, prefix)
    df.write.mode("errorifexists").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned directly by `materialize`.

    Call this only when the data will not be read again.
    """
    for df in dfs:
        _delete_dir(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the intermediate tables created inside the block and delete them on exit."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            _delete_dir(spark, path)


def _delete_dir(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
