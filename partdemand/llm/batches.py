"""Apply vectorised Python functions to text in size-bounded Arrow batch slices."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are about 20x the size of the input text. An oversized text is never split.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, pa.Array | np.ndarray | list]
# Called once per non-empty task to load resources. Returns the transform to apply to each slice.
TransformFactory = Callable[[], Callable[[pa.RecordBatch], Columns]]


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of column `by`."""
    for batch in batches:
        if pa.types.is_list(batch[by].type):
            sizes = list_sizes(batch[by]) * batch[by].type.value_type.byte_width
        else:
            sizes = pc.binary_length(batch[by]).fill_null(0).to_numpy()
        starts = run_starts(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch[start:end]


def map_slices(
    df: DataFrame, make_transform: TransformFactory, schema: str, by: str = "text"
) -> DataFrame:
    """Map each slice of `df` to zero or more rows with the given `schema`."""
    _limit_batch_bytes(df.sparkSession)
    output_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _transform_batches(batches, make_transform, output_schema, by),
        schema,
    )


def map_to_struct(
    make_transform: TransformFactory, schema: str, **inputs: Column
) -> Column:
    """Map each row to a struct with the given `schema`.

    Only `inputs` are sent to Python. Batches are sliced by the size of the first input.
    """
    _limit_batch_bytes(SparkSession.active())
    output_schema = arrow_schema(schema)
    by = next(iter(inputs))

    def apply(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in _transform_batches(
            map(pa.RecordBatch.from_struct_array, structs),
            make_transform,
            output_schema,
            by,
        ):
            yield result.to_struct_array()

    # Spark inlines a deterministic UDF into filters on its result, which would evaluate it twice.
    struct_udf = F.arrow_udf(apply, StructType.fromDDL(schema)).asNondeterministic()
    return struct_udf(F.struct(*(value.alias(name) for name, value in inputs.items())))


def _transform_batches(
    batches: Iterable[pa.RecordBatch],
    make_transform: TransformFactory,
    output_schema: pa.Schema,
    by: str,
) -> Iterator[pa.RecordBatch]:
    transform = None
    for batch in slice_batches(batches, by):
        transform = transform or make_transform()
        yield to_batch(transform(batch), output_schema)
    release_memory()


def map_to_rows(
    df: DataFrame,
    generate_rows: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Stream each partition's batches through a generator that yields output rows as tuples."""
    _limit_batch_bytes(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while chunk := list(islice(rows, rows_per_batch)):
            yield to_batch(dict(zip(output_schema.names, zip(*chunk))), output_schema)
        release_memory()

    return df.mapInArrow(apply, schema)


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size at two slices, unless the session already sets a limit.

    A task holds three off-heap copies of its batch, and the default allows 64 MB for each.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS so that a reused Python worker does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    starts = run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent list index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), list_sizes(lists))
