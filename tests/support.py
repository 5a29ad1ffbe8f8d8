"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partdemand.sources.schemas import INPUT_TABLES
from partdemand.sources.store import Store
from partdemand.sources.tables import Tables

TODAY = date(2021, 6, 30)
NOON = datetime(2021, 6, 30, 12)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts; columns missing from a dict are null.

    `schema` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_TABLES.get(schema, schema)
    )


def append_file(tables: Tables, name: str, rows: Iterable[tuple | dict]) -> None:
    """Append the rows to a table as one new Parquet file."""
    table_dir = Path(tables.path(name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def make_tables(
    spark: SparkSession, base_dir: Path, **rows_by_table: Iterable[tuple | dict]
) -> Tables:
    """Write all input tables; any table missing from `rows_by_table` is written empty."""
    tables = Tables(spark, str(base_dir / "input"))
    for name in INPUT_TABLES:
        append_file(tables, name, rows_by_table.get(name, []))
    return tables


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def collect_sorted_rows(result: DataFrame | Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last to tolerate floating-point noise."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [
            value if isinstance(value, float) else -math.inf for value in row
        ]

    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession):
    """Capture the physical plan of every query run in the block, including writes.

    The yielded list is populated only after the block exits.
    """
    plans = []
    prior_executions = _get_sql_executions(spark)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution_id, execution in _get_sql_executions(spark).items()
        if execution_id not in prior_executions
    ]


def _get_sql_executions(spark: SparkSession) -> dict:
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return {
        execution.executionId(): execution
        for execution in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            executions
        )
    }


def read_latest_version(spark: SparkSession, store_dir: Path) -> DataFrame:
    """Read a store as plain Parquet, using only the directories with a success marker."""
    store = Store(spark, str(store_dir), StructType())
    return spark.read.parquet(*store.batches().values())


@contextmanager
def stop_before_publishing(store_name: str):
    """Inject a failure just before publishing to the named store, and expect the block to raise."""
    original_publish = Store._publish

    def publish_or_fail(store: Store, directory: str) -> None:
        if store.path.endswith(f"/{store_name}"):
            raise OSError("stopped by the test")
        original_publish(store, directory)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(Store, "_publish", publish_or_fail)
        yield


def assert_good_neighbours(
    neighbours_df: DataFrame, profiles: dict[str, list[int]]
) -> None:
    """Assert that each part has k distinct, ranked neighbours with correct correlations.

    k is five, or the number of other parts if smaller. At least 90% of the correlations must be
    no more than 0.05 below the part's exact k-th highest correlation.
    """
    index_by_part = {part: index for index, part in enumerate(profiles)}
    correlation_matrix = np.atleast_2d(np.corrcoef(list(profiles.values())))
    np.fill_diagonal(correlation_matrix, -np.inf)
    k = min(5, len(profiles) - 1)
    rows = neighbours_df.sort("part_id", "place").collect()
    assert [row.place for row in rows] == list(range(1, k + 1)) * len(profiles)
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(
        b.place == 1 or a.correlation >= b.correlation for a, b in pairwise(rows)
    )

    part_indices, neighbour_indices = (
        [index_by_part[row[column]] for row in rows] for column in (0, 1)
    )
    correlations = np.array([row.correlation for row in rows])
    assert np.allclose(
        correlations, correlation_matrix[part_indices, neighbour_indices], atol=1e-9
    )
    kth_highest = np.sort(correlation_matrix, axis=1)[part_indices, -k]
    assert (correlations >= kth_highest - 0.05).sum() >= 0.9 * len(rows)
