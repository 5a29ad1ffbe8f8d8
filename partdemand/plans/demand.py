"""Queries on search history and the demand ratings derived from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.jobs import ingest
from partdemand.jobs.market_tables import Market, estimate_bucket_count
from partdemand.operators import demand, rating_quality, revisions, scoring
from partdemand.operators.offers import current_offers
from partdemand.plans.defaults import AS_OF
from partdemand.sources.scratch import new_scratch_path
from partdemand.sources.store import publish
from partdemand.sources.tables import Tables


def _read_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("demand")


def score_demand(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each part's rating: zero if dormant, otherwise the EWMA of its daily searches."""
    return scoring.score_demand(_read_demand(spark, data_dir), as_of)


def dormancy(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each part's share of zero-search days per window and flag dormant parts."""
    return scoring.dormancy(_read_demand(spark, data_dir), as_of)


def merge_demand_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the history captured before `as_of`, upsert the rest and return the merged result."""
    charts = _read_demand(spark, data_dir)
    output_path = new_scratch_path(spark, "demand")
    before_cutoff = F.col("captured_at") < F.lit(as_of).cast("timestamp_ntz")
    ingest.merge_demand_history(charts.filter(before_cutoff), output_path)
    return ingest.merge_demand_history(charts.filter(~before_cutoff), output_path)


def demand_for_stocked_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full daily search history for parts that brokers currently stock."""
    offers = Tables(spark, data_dir).read("offers")
    charts = _read_demand(spark, data_dir)
    market = Market(
        spark, new_scratch_path(spark, "market"), estimate_bucket_count(offers, charts)
    )
    market.store_offers(offers)
    market.store_demand(charts)
    return market.stocked_demand()


def demand_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Return the trailing year or quarter of daily searches for parts currently in stock."""
    series = demand.demand_history(_read_demand(spark, data_dir), as_of, months)
    offers = current_offers(Tables(spark, data_dir).read("offers"))
    return demand.demand_for_stocked_parts(series, offers)


def trailing_windows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the data points used for each rating, flagged by trailing window membership."""
    return demand.trailing_windows(_read_demand(spark, data_dir), as_of)


def trailing_window_totals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each part's trailing 7-day, 3-month and 6-month search totals and its momentum."""
    return demand.trailing_window_totals(_read_demand(spark, data_dir), as_of)


def search_count_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each daily count's relative frequency per part for the last quarter and week."""
    return demand.search_count_distribution(_read_demand(spark, data_dir), as_of)


def ewma_series(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the EWMA of each part's searches at every data point in the last six months."""
    return demand.compute_ewma_series(_read_demand(spark, data_dir), as_of)


def hot_spells(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the periods in which each part was hot, with their length and peak EWMA."""
    return demand.hot_spells(_read_demand(spark, data_dir), as_of)


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a part's searches far exceeded its trailing four-week baseline."""
    return demand.detect_demand_spikes(_read_demand(spark, data_dir))


def fill_demand_gaps(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Zero-fill missing days, write the series and compare the ratings before and after."""
    filled = demand.fill_gaps(_read_demand(spark, data_dir), as_of)
    return demand.compare_gap_filled_ratings(
        publish(filled, new_scratch_path(spark, "filled-demand")), as_of
    )


def measure_chart_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later charts revise daily counts, by data point age at capture time."""
    return revisions.measure_chart_revisions(_read_demand(spark, data_dir))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each part's rating at every chart capture."""
    return rating_quality.rating_history(_read_demand(spark, data_dir))


def rating_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating available at the time of each request."""
    watchlist = Tables(spark, data_dir).read("watchlist")
    return rating_quality.rating_at_request(watchlist, _read_demand(spark, data_dir))


def rating_backtest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, months: int = 6
) -> DataFrame:
    """Backtest past month-end ratings against actual searches in the following four weeks."""
    month_ends = rating_quality.month_ends_before(as_of, months)
    return rating_quality.backtest_ratings(_read_demand(spark, data_dir), month_ends)


def dormancy_threshold_sweep(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the parts, and the otherwise hot parts, that each threshold pair would mark dormant."""
    return rating_quality.dormancy_threshold_sweep(_read_demand(spark, data_dir), as_of)


def fit_smoothing_span(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the best EWMA span for each part and compare its loss with the default span's."""
    return rating_quality.fit_smoothing_span(_read_demand(spark, data_dir), as_of)
