"""Bucketed market tables give the same results as the raw tables and join without a shuffle."""

import re

import pytest

from partdemand.cli import main
from partdemand.jobs.inventory import inventory_csv
from partdemand.jobs.market_tables import open_market
from partdemand.operators import inventory
from partdemand.sources.tables import Tables
from tests.support import (
    TODAY,
    assert_same_rows,
    get_executed_plan,
    recorded_plans,
    settings,
)
from tests.test_scaling import NO_BROADCAST_CONFIG

BUCKETS = 5


def run(command: str, data_dir: str, output: str) -> None:
    options = {
        "input": data_dir,
        "output": output,
        "as-of": TODAY,
        "buckets": BUCKETS,
        "show": 0,
    }
    main([command, *(f"--{name}={value}" for name, value in options.items())])


@pytest.fixture(scope="module")
def output(spark, data_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("market") / "it's here")
    run("store-market", data_dir, output_dir)
    return output_dir


def test_watchlist_ratings_from_stored_market_match_raw_tables(spark, data_dir, output):
    run("rate-stored", data_dir, output)
    raw_dfs = map(Tables(spark, data_dir).read, ("watchlist", "offers", "demand"))
    expected = inventory.rate_inventory(*raw_dfs, TODAY).drop("row_no")
    assert_same_rows(inventory_csv(spark, output).read().drop("as_of"), expected)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_stored_scores_offers_and_demand_join_without_an_exchange(
    spark, data_dir, output
):
    market = open_market(spark, output, BUCKETS)
    with settings(spark, NO_BROADCAST_CONFIG):
        for joined_df in (market.rated_offers(TODAY), market.stocked_demand()):
            plan = get_executed_plan(joined_df)
            assert "SortMergeJoin" in plan and "Exchange" not in plan
        watchlist = Tables(spark, data_dir).read("watchlist")
        plan = get_executed_plan(market.rate_inventory(watchlist, TODAY))
    stored_side, _, watchlist_side = plan.partition("Exchange")
    assert stored_side.count("Bucketed: true") == 2 and "Bucketed" not in watchlist_side


def test_scoring_another_date_does_not_shuffle_demand(spark, output):
    market = open_market(spark, output, BUCKETS)
    earlier_date = TODAY.replace(day=1)
    with pytest.raises(FileNotFoundError, match="Store the market first"):
        market.rated_offers(earlier_date)
    with recorded_plans(spark) as plans:
        market.store_scores(earlier_date)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert "Bucketed: true" in "".join(plans) and "searches" not in "".join(
        shuffle_inputs
    )
    assert (
        market.rated_offers(earlier_date).exceptAll(market.rated_offers(TODAY)).count()
        > 0
    )
