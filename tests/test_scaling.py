"""Check that plans scale to large, skewed data via pushdown, pre-aggregation and skew joins."""

import re

import pytest
from pyspark.sql import functions as F

from partdemand.extraction.pages import pages_for_keys
from partdemand.operators import joins
from partdemand.operators.inventory import rate_inventory
from partdemand.operators.joins import lookup, prefilter
from partdemand.plans import (
    catalog,
    demand,
    inventory,
    listings,
    market,
    pages,
    registry,
    streams,
)
from partdemand.sources.tables import Tables
from tests.sample_pages import small_capture_run
from tests.support import (
    TODAY,
    get_executed_plan,
    make_tables,
    recorded_plans,
    settings,
)

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_scoring_pushes_down_date_filter_and_deduplicates_before_shuffle(
    spark, data_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(demand.score_demand(spark, data_dir))
    assert "GreaterThanOrEqual(search_date,2020-12-30)" in plan
    assert re.search(r"WindowGroupLimit .*Partial", plan.rpartition("Exchange")[2])
    assert plan.count("Exchange") == 2


def test_small_watchlist_is_semi_joined_before_scoring(spark, data_dir):
    inputs = map(Tables(spark, data_dir).read, ("watchlist", "offers", "demand"))
    plan = get_executed_plan(rate_inventory(*inputs, TODAY))
    assert re.search(
        r"WindowGroupLimit .*Partial\n.*\n.*BroadcastHashJoin .*LeftSemi", plan
    )


def test_keys_are_broadcast_only_up_to_max_keys(spark):
    for max_keys, broadcast_column in [(3, "_wanted"), (2, "_word_0")]:
        (df,) = prefilter([spark.range(10)], spark.range(3), "id", max_keys)
        assert df.count() == 3 and broadcast_column in get_executed_plan(df)


def test_most_unmatched_pages_are_filtered_before_parsing_above_broadcast_limit(spark):
    key_count = joins.MAX_BROADCAST_KEYS + 1
    latest_captures = spark.range(key_count).selectExpr(
        "string(id) AS part_id", "2 AS seq"
    )
    captures = spark.range(30_000).selectExpr(
        "string(id DIV 3) AS page_key", "int(id % 3) AS seq"
    )
    parser_inputs = []

    def parse(candidates_df):
        parser_inputs.append(candidates_df)
        return candidates_df.withColumnRenamed("page_key", "part_id")

    assert pages_for_keys(latest_captures, captures, parse).count() == 10_000
    assert parser_inputs[0].count() < 10_000 + 0.01 * 20_000
    assert "hashpartitioning" not in get_executed_plan(parser_inputs[0])


def test_overloaded_bloom_filter_has_bounded_size_and_no_false_negatives(spark):
    (df,) = prefilter(
        [spark.range(20_000)], spark.range(5000), "id", max_keys=0, max_blocks=100
    )
    assert spark.read.parquet(*df.inputFiles()).count() == 100
    assert df.where("id < 5000").count() == 5000 and df.count() < 5000 + 0.15 * 15_000


def test_raw_chart_windows_are_not_partitioned_by_part_id_alone(spark, data_dir):
    with settings(spark, NO_BROADCAST_CONFIG):
        plan = get_executed_plan(demand.demand_history(spark, data_dir))
    assert re.search(
        r"hashpartitioning\(part_id#\d+, search_date.*\n.*Limit .*Partial", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        pages.extract_categories,
        pages.extract_listing_cells,
        pages.extract_product_fields,
        pages.extract_offers,
    ],
)
def test_pages_are_parsed_once_before_any_shuffle(spark, data_dir, query):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        plan = get_executed_plan(query(spark, data_dir))
    parse_marker = "|!doctype|"
    assert plan.count("Exchange") == 1
    assert (
        plan.count(parse_marker)
        == plan.partition("Exchange")[2].count(parse_marker)
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        pages.audit_page_yield,
        listings.latest_product_rows,
        demand.rating_at_request,
        demand.dormancy_threshold_sweep,
        inventory.suggest_part_numbers,
        inventory.union_inventory,
        market.stock_changes,
        market.mirrored_brokers,
    ],
)
def test_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    spark, data_dir, query
):
    with settings(spark, NO_BROADCAST_CONFIG):
        plan = get_executed_plan(query(spark, data_dir))
    # Allow the repair UDF, which only receives flagged pages; see test_page_reader.
    plan = plan.replace("ArrowEvalPython [repair_all(html#", "")
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|Broadcast|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        catalog.build_catalog,
        catalog.build_manufacturer_catalog,
        catalog.resume_catalog_build,
        registry.discover_categories,
        inventory.rate_inventory_from_pages,
        inventory.union_inventory,
        inventory.hottest_parts_from_pages,
        streams.stream_catalog,
        streams.stream_new_categories,
    ],
)
def test_raw_pages_are_not_shuffled_by_page_key_alone(spark, tmp_path, query):
    input_dir = make_tables(spark, tmp_path, **small_capture_run()).root
    with settings(spark, NO_BROADCAST_CONFIG), recorded_plans(spark) as plans:
        query(spark, input_dir).collect()
    exchanges = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", "".join(plans))
    assert exchanges and "html#" in "".join(plans)
    assert all("seq#" in keys for columns, keys in exchanges if "html#" in columns)


def test_rating_scans_offers_and_demand_once_and_never_rereads_its_csv(spark, data_dir):
    with settings(spark, NO_BROADCAST_CONFIG | {"spark.sql.adaptive.enabled": "false"}):
        with recorded_plans(spark) as plans:
            inventory.rate_inventory(spark, data_dir)
    plan_text = "".join(plans)
    assert [plan_text.count(f"/{name}.parquet]") for name in ("offers", "demand")] == [
        1,
        1,
    ]
    assert plan_text.count(") Exchange") <= 10 and "Scan csv" not in plan_text


def test_skewed_key_is_split_when_joined_to_an_aggregate(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    df = df.withColumn("payload", F.sha1(F.col("id").cast("string")))
    joined_df = lookup(df, df.groupBy("key").count(), "key", "left")
    summary_df = joined_df.agg(F.count("*"), F.max("count"), F.max("payload"))
    skew_config = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with settings(spark, NO_BROADCAST_CONFIG | skew_config):
        assert summary_df.collect()[0][:2] == (300_000, 100_000)
    assert "skew=true" in get_executed_plan(summary_df)


def test_chart_revisions_scan_and_shuffle_points_once(spark, data_dir):
    plan = get_executed_plan(demand.measure_chart_revisions(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert len(re.findall(r"Exchange .*search_date", plan)) == 1
