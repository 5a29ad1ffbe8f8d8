"""Tests for merging demand history.

Chart data compresses very well, so broadcast decisions must not rely on its size on disk.
"""

import re

from partdemand.jobs import ingest
from partdemand.sources import upserts
from partdemand.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    at,
    days_ago,
    get_executed_plan,
    make_df,
    read_latest_version,
    recorded_plans,
)


def test_merge_keeps_latest_then_highest_count_per_day_without_broadcasting_demand(
    spark, tmp_path
):
    initial_rows = [("a", days_ago(day), 5, at(1)) for day in range(5)] + [
        ("b", days_ago(0), 1, at(0))
    ]
    applied_updates = [("a", days_ago(0), 1, at(2)), ("a", days_ago(1), 6, at(1))]
    ignored_updates = [("a", days_ago(2), 9, at(0)), initial_rows[3]]
    ingest.merge_demand_history(make_df(spark, "demand", initial_rows), str(tmp_path))
    updates_df = materialize(
        make_df(spark, "demand", applied_updates + ignored_updates), "charts"
    )
    with recorded_plans(spark) as plans:
        merged_df = ingest.merge_demand_history(updates_df, str(tmp_path))
    assert "search_date" not in "".join(
        re.findall(r"\) BroadcastExchange\n(.*)", "".join(plans))
    )
    assert_same_rows(merged_df, applied_updates + initial_rows[2:])
    assert_same_rows(
        ingest.merge_demand_history(updates_df, str(tmp_path)),
        applied_updates + initial_rows[2:],
    )


def test_many_keys_in_a_small_file_are_not_broadcast(spark, tmp_path):
    store = upserts.sharded_store(spark, str(tmp_path), "id bigint")
    upserts.upsert(store, spark.range(-5, 5), ["id"])
    matched_df = upserts.filter_by_keys(
        store.read(), materialize(spark.range(300_000), "keys"), ["id"]
    )
    assert "Broadcast" not in get_executed_plan(matched_df)
    assert_same_rows(matched_df, spark.range(5))


def test_rows_with_nulls_are_quarantined_only_once(spark, tmp_path):
    invalid_rows = [
        ("a", None, 1, at(0)),
        ("a", days_ago(0), None, at(0)),
        ("a", None, None, at(0)),
    ]
    for rows in (invalid_rows[:2] * 2, invalid_rows):
        ingest.merge_demand_history(make_df(spark, "demand", rows), str(tmp_path))
    assert_same_rows(
        read_latest_version(spark, tmp_path / "unusable_demand"), invalid_rows
    )
