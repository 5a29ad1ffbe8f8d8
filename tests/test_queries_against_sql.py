"""Check that every query with DuckDB reference SQL returns the same rows as its reference."""

import importlib
import pkgutil
from functools import partial

import pytest

from partdemand import plans
from tests.hostile_tables import generate_adversarial_tables
from tests.support import assert_same_rows, connect_duckdb, make_tables


def find_queries_with_reference_sql():
    """Pair each function in a module `x` with the uppercase constant of that name in `x_sql`."""
    modules = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in modules if f"{name}_sql" in modules):
        query_module = importlib.import_module(f"{plans.__name__}.{name}")
        sql_module = importlib.import_module(f"{plans.__name__}.{name}_sql")
        for constant, sql in vars(sql_module).items():
            query = getattr(query_module, constant.lower(), None)
            if constant[0].isupper() and callable(query):
                yield pytest.param(query, sql, id=query.__name__)


def check_against_sql(spark, folder, query, sql):
    result_df = query(spark, folder)
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_reference_sql()))
def test_matches_sql_on_sample_tables(spark, data_dir, side_by_side, query, sql):
    side_by_side(partial(check_against_sql, spark, data_dir))


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory):
    return make_tables(
        spark, tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    ).root


@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_reference_sql()))
def test_matches_sql_on_adversarial_tables(
    spark, hostile_dir, side_by_side, query, sql
):
    side_by_side(partial(check_against_sql, spark, hostile_dir))
