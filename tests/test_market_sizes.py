"""The stored market's bucket count scales with its input, so bucket sizes stay bounded."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from partdemand.operators import sizing
from partdemand.plans import demand, inventory
from tests.support import NOON, assert_same_rows, days_ago, make_tables, recorded_plans

PARTS = [f"p{i}" for i in range(400)]
POINTS = [(part, days_ago(day), 3) for part in PARTS for day in range(5)]
ROWS_PER_TASK = 100


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    offers = [(part, 4, "1", "M", "Broker", "X", NOON) for part in PARTS]
    return make_tables(
        spark, tmp_path, offers=offers, demand=[(*point, NOON) for point in POINTS]
    )


def max_bucket_row_count(df) -> int:
    paths = (Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())
    return max(pq.read_metadata(path).num_rows for path in paths)


def test_stocked_demand_rows_per_sort_task_are_bounded(spark, tables):
    with recorded_plans(spark) as plans:
        result_df = demand.demand_for_stocked_parts(spark, tables.root)
    assert max_bucket_row_count(result_df) < 2 * ROWS_PER_TASK
    (write_plan,) = [
        plan for plan in plans if "/demand.parquet" in plan and "WriteFiles" in plan
    ]
    assert ", Partial" not in write_plan
    assert_same_rows(result_df, POINTS)


def test_ratings_are_read_from_auto_sized_buckets(spark, tables):
    result_df = inventory.attach_rating(spark, tables.root)
    assert max_bucket_row_count(result_df) < len(PARTS) / 10
    assert_same_rows(
        result_df.select("part_id", "rating"), [(part, 3.0) for part in PARTS]
    )
