"""Join the catalog to marketplace demand. A product's model is the marketplace's part number."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.functions.text import is_non_empty
from partdemand.operators import scoring
from partdemand.operators.catalog import PRODUCT_KEY, get_current_products
from partdemand.operators.categories import CATEGORY_KEY
from partdemand.operators.cleaning import parse_prices
from partdemand.operators.inventory import get_watched_parts
from partdemand.operators.joins import lookup
from partdemand.operators.listing_rows import ACTIVE
from partdemand.operators.offers import compute_stock_totals
from partdemand.operators.ordering import top_per_key
from partdemand.sources.scratch import materialize


def _get_listed_parts(catalog_rows: DataFrame) -> DataFrame:
    products = get_current_products(catalog_rows).withColumnRenamed(
        "product_model", "part_id"
    )
    return products.filter(is_non_empty("part_id"))


def watchlist_from_catalog(catalog_rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the current catalog's part numbers, flagging those already on the watchlist."""
    watched_parts = get_watched_parts(watchlist).withColumn(
        "already_watched", F.lit(True)
    )
    return (
        _get_listed_parts(catalog_rows)
        .groupBy("part_id")
        .agg(F.count_distinct("listing_url").alias("listings"))
        .join(watched_parts, "part_id", "left")
        .fillna({"already_watched": False})
    )


def rated_catalog(
    catalog_rows: DataFrame, ratings: DataFrame, offers: DataFrame
) -> DataFrame:
    """Enrich each current product with its rating and the broker and unit totals from `offers`."""
    market_stats = (
        ratings.join(compute_stock_totals(offers), "part_id", "full")
        .filter(is_non_empty("part_id"))
        .withColumnRenamed("part_id", "product_model")
    )
    return (
        lookup(
            parse_prices(get_current_products(catalog_rows)),
            market_stats,
            "product_model",
            "left",
        )
        .select(
            *PRODUCT_KEY,
            "product_model",
            "part_status",
            "price",
            "rating",
            "brokers",
            "units",
        )
        .fillna({"brokers": 0, "units": 0})
    )


def hottest_parts_per_category(
    categories: DataFrame, catalog_rows: DataFrame, ratings: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` highest-rated parts per category, among those rated above zero.

    A category's top parts are a subset of its listings' top parts, so each listing is reduced to
    its top N before the join to the categories that share it.
    """
    rank_order = [scoring.round_rating().desc(), "part_id"]
    listed_parts = (
        _get_listed_parts(catalog_rows)
        .selectExpr("listing_url AS url", "part_id")
        .distinct()
    )
    rated_parts = lookup(listed_parts, ratings.filter("rating > 0"), "part_id")
    top_parts = top_per_key(rated_parts, ["url"], rank_order, top_n)
    links = categories.select(*CATEGORY_KEY, "url").dropna()
    candidates = (
        lookup(links, top_parts, "url")
        .select(*CATEGORY_KEY, "part_id", "rating")
        .distinct()
    )
    ranked_parts = top_per_key(candidates, CATEGORY_KEY, rank_order, top_n)
    return ranked_parts.select(*CATEGORY_KEY, "part_id", "place", "rating")


def manufacturer_demand_rollup(
    catalog_rows: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Roll up demand by supplier and status, by supplier and overall. A model counts once per group."""
    model_columns = ["part_id", "rating"]
    grain = (
        F.when(F.grouping("supplier") == 1, "total")
        .when(F.grouping("part_status") == 1, "supplier")
        .otherwise("status")
    )
    grouping_sets = [
        ["supplier", "part_status", *model_columns],
        ["supplier", *model_columns],
        model_columns,
    ]
    return (
        lookup(_get_listed_parts(catalog_rows), ratings, "part_id", "left")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(grain.alias("grain"))
        .groupBy("grain", "supplier", "part_status")
        .agg(
            F.count("*").alias("models"),
            F.count("rating").alias("rated_models"),
            F.count_if(scoring.is_hot()).alias("hot_models"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def retirements(catalog_rows: DataFrame) -> DataFrame:
    """Return each retired model (`part_id`) and the first date one of its products became inactive.

    After deduplication a product has one row per load, so its window partition is small.
    """
    loads = catalog_rows.filter(
        is_non_empty("product_id") & is_non_empty("part_status")
    )
    loads = loads.select(
        *PRODUCT_KEY, "loaded_at", "product_model", "part_status"
    ).distinct()
    prev_status = F.lag("part_status").over(
        Window.partitionBy(*PRODUCT_KEY[::-1]).orderBy("loaded_at")
    )
    return (
        loads.withColumn(
            "retires", (prev_status == ACTIVE) & (F.col("part_status") != ACTIVE)
        )
        .filter(F.col("retires") & is_non_empty("product_model"))
        .groupBy(F.col("product_model").alias("part_id"))
        .agg(F.min("loaded_at").cast("date").alias("retired_on"))
    )


def compute_retirement_demand_shift(
    catalog_rows: DataFrame, demand: DataFrame, days: int = 28
) -> DataFrame:
    """Compare each retired model's mean searches in the `days` before and after retirement.

    The retirement date counts as after. `lift` is the after-to-before ratio, and `market_lift` is
    that ratio for all parts over the same dates, which separates last-time-buy demand from
    seasonality. Missing days are not filled in.
    """
    retired = materialize(retirements(catalog_rows), "retirements")
    start_date, end_date = retired.agg(
        F.min("retired_on") - days, F.max("retired_on") + days
    ).first()
    series = scoring.build_daily_series(
        demand.filter(F.col("search_date").between(start_date, end_date))
    )
    points = series.selectExpr(
        "part_id", "search_date", "double(searches)", "1L AS points"
    )

    def compute_mean(start: int, end: int) -> Column:
        filter_clause = f"FILTER (WHERE datediff(search_date, retired_on) BETWEEN {start} AND {end})"
        return F.expr(f"sum(searches) {filter_clause} / sum(points) {filter_clause}")

    def compute_lift(df: DataFrame, group_key: str) -> DataFrame:
        return (
            df.groupBy(group_key)
            .agg(
                compute_mean(-days, -1).alias("mean_before"),
                compute_mean(0, days - 1).alias("mean_after"),
            )
            .withColumn("lift", F.try_divide("mean_after", "mean_before"))
        )

    daily_totals = (
        points.groupBy("search_date")
        .sum("searches", "points")
        .toDF(*points.columns[1:])
    )
    offsets = F.explode(F.sequence(F.lit(-days), F.lit(days - 1)))
    date_spine = retired.select("retired_on").distinct().withColumn("offset", offsets)
    market_lift = compute_lift(
        daily_totals.join(date_spine, F.expr("search_date = retired_on + offset")),
        "retired_on",
    )
    part_lift = retired.join(
        compute_lift(points.join(retired, "part_id"), "part_id"), "part_id", "left"
    )
    joined = lookup(
        part_lift,
        market_lift.selectExpr("retired_on", "lift AS market_lift"),
        "retired_on",
        "left",
    )
    return joined.select(*part_lift.columns, "market_lift")
