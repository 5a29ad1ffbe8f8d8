"""Tests that models and sketches report exact observed values and are accurate on held-out data."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from partdemand.jobs import training
from partdemand.models import forecast, prices, turning_hot
from partdemand.plans import catalog, learning, market
from partdemand.plans.shared_sql import (
    OFFERS,
    PRODUCTS,
    SCORES,
    SERIES,
    build_score_query,
)
from partdemand.sources.tables import Tables
from tests.hostile_tables import generate_adversarial_tables
from tests.support import (
    NOON,
    TODAY,
    assert_good_neighbours,
    assert_same_rows,
    days_ago,
    connect_duckdb,
    make_df,
    read_latest_version,
    make_tables,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def large(spark, data_root):
    """Return the sf0.1 tables; smaller datasets have too few parts to measure accuracy."""
    return Tables(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def sql(large):
    with connect_duckdb(large.root) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def profiles(sql):
    weekly_searches = {}
    for part, week, searches in sql(f"""
        WITH {SERIES}
        SELECT part_id, (search_date - DATE '2020-12-31') // 7, sum(searches)
        FROM series WHERE search_date BETWEEN '2020-12-31' AND as_of GROUP BY ALL"""):
        weekly_searches.setdefault(part, [0] * 26)[week] = searches
    return {
        part: counts for part, counts in weekly_searches.items() if sum(counts) >= 50
    }


def perturb_future_demand(demand_df, cutoff: date):
    perturbed_searches = F.when(F.col("search_date") > cutoff, 77).otherwise(
        F.col("searches")
    )
    return demand_df.withColumn("searches", perturbed_searches).repartition(5)


def test_forecast_beats_naive_baseline_without_data_leakage(
    spark, large, sql, tmp_path
):
    result_df = learning.forecast_demand(spark, large.root)
    expected = sql(f"""
        WITH {SERIES}
        SELECT part_id, sum(searches) FILTER (as_of - search_date BETWEEN 28 AND 55) AS recent,
               CASE WHEN count(*) FILTER (as_of - search_date BETWEEN 0 AND 27) = 28
                    THEN sum(searches) FILTER (as_of - search_date BETWEEN 0 AND 27) END
        FROM series GROUP BY part_id HAVING recent IS NOT NULL""")
    assert_same_rows(result_df.drop("forecast"), expected)
    assert all(0 <= row.forecast < math.inf for row in result_df.collect())
    relative_error = result_df.selectExpr(
        "sum(abs(forecast - actual)) / sum(abs(recent - actual))"
    )
    assert relative_error.first()[0] < 0.9

    cutoff = TODAY - timedelta(28)
    perturbed_df = perturb_future_demand(large.read("demand"), cutoff)
    rerun_df = forecast.forecast_demand(perturbed_df, cutoff, str(tmp_path / "model"))
    assert collect_sorted_rows(rerun_df.drop("actual")) == collect_sorted_rows(
        result_df.drop("actual")
    )


def test_forecast_without_history_falls_back_to_last_four_weeks(spark, tmp_path):
    demand_df = make_df(
        spark, "demand", [("a", days_ago(day), day, NOON) for day in range(28)]
    )
    result_df = forecast.forecast_demand(demand_df, TODAY, str(tmp_path / "model"))
    assert collect_sorted_rows(result_df) == [("a", 378, 378.0, None)]


def test_predicts_turning_hot_without_data_leakage(spark, large, sql, tmp_path):
    result_df = learning.predict_turning_hot(spark, large.root)
    expected = sql(f"""
        WITH {SCORES}, may AS (SELECT * REPLACE (DATE '2021-05-31' AS as_of) FROM series)
        SELECT part_id, earlier.rating, coalesce(round(scores.rating, 6) > 1, false)
        FROM ({build_score_query("may", "part_id")}) earlier LEFT JOIN scores USING (part_id)
        WHERE round(earlier.rating, 6) <= 1""")
    assert_same_rows(result_df.drop("probability"), expected)
    predictions = result_df.toPandas()
    assert predictions.probability.between(0, 1).all()
    positives, negatives = (
        predictions.probability[predictions.turned_hot == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc >= 0.9

    month_end = date(2021, 5, 31)
    perturbed_df = perturb_future_demand(large.read("demand"), month_end)
    rerun_df = turning_hot.predict_turning_hot(
        perturbed_df, month_end, str(tmp_path / "model")
    )
    assert collect_sorted_rows(rerun_df.drop("turned_hot")) == collect_sorted_rows(
        result_df.drop("turned_hot")
    )


def test_demand_shape_clusters_have_low_within_cluster_variance(
    spark, large, profiles, tmp_path
):
    members = training.cluster_demand_shapes(large, TODAY, str(tmp_path)).toPandas()
    assert sorted(members.part_id) == sorted(profiles)
    weekly_searches = np.array([profiles[part] for part in members.part_id])
    assert list(members.total_searches) == list(weekly_searches.sum(axis=1))
    shapes = weekly_searches / weekly_searches.sum(axis=1, keepdims=True)

    clusters = (
        read_latest_version(spark, tmp_path / "shape_groups")
        .sort("cluster_no")
        .toPandas()
    )
    centroids = np.array(
        [shapes[members.cluster_no == cluster].mean(axis=0) for cluster in range(6)]
    )
    assert np.allclose(np.stack(clusters.mean_shape), centroids)
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert np.allclose(members.distance, distances[members.index, members.cluster_no])
    assert (distances.argmin(axis=1) == members.cluster_no).mean() >= 0.95
    assert (members.distance**2).sum() <= 0.65 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_similar_parts(spark, large, profiles):
    non_constant_profiles = {
        part: counts for part, counts in profiles.items() if len(set(counts)) > 1
    }
    assert_good_neighbours(
        learning.similar_demand_parts(spark, large.root), non_constant_profiles
    )


def test_price_estimates_beat_median_baseline(spark, large, sql, tmp_path):
    result_df = training.estimate_prices(large, str(tmp_path))
    expected = sql(f"""
        WITH {PRODUCTS}
        SELECT listing_url, product_id, if(price > 0, price, NULL) FROM products""")
    assert_same_rows(result_df.drop("estimate"), expected)
    predictions = result_df.toPandas()
    assert np.isfinite(np.log(predictions.estimate)).all()
    log_error = np.log(predictions.estimate / predictions.price).abs().mean()
    assert (
        log_error
        < 0.25 * np.log(predictions.price.median() / predictions.price).abs().mean()
    )
    metrics = read_latest_version(spark, tmp_path / "price_error").first()
    assert metrics.model_log_error == pytest.approx(log_error)


def test_price_model_handles_high_cardinality_supplier_feature(spark):
    price_by_supplier = {f"S{number}": 10.0 ** (number % 3) for number in range(1200)}
    rows = [
        {
            "listing_url": "u",
            "product_id": f"{name}-{index}",
            "price_text": str(price),
            "supplier": name,
        }
        for name, price in price_by_supplier.items()
        for index in range(12)
    ]
    predictions = prices.estimate_prices(
        make_df(spark, "catalog_rows", rows)
    ).toPandas()
    assert (np.log(predictions.estimate / predictions.price).abs() < 0.7).mean() > 0.97


def test_product_price_does_not_leak_into_its_own_estimate(spark):
    def get_estimates(own_price):
        rows = [
            (
                url,
                str(number),
                "",
                "",
                f"IC {number}",
                own_price if number == 0 else str(number),
            )
            for url in "ab"
            for number in range(12)
        ]
        result_df = prices.estimate_prices(make_df(spark, "catalog_rows", rows))
        return result_df.where("product_id = '0'").drop("price")

    assert_same_rows(get_estimates("1"), get_estimates("1e6"))


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (learning.forecast_demand, "forecast"),
        (learning.predict_turning_hot, "probability"),
        (learning.cluster_demand_shapes, "distance"),
        (learning.estimate_missing_prices, "estimate"),
    ],
)
def test_estimates_are_finite_on_adversarial_tables(spark, tmp_path, query, column):
    rows = query(
        spark, make_tables(spark, tmp_path, **generate_adversarial_tables(seed=1)).root
    ).collect()
    assert rows and all(0 <= row[column] < math.inf for row in rows)


def test_approx_market_breadth_is_within_tolerance(spark, large, sql):
    exact = sql(f"""
        WITH {OFFERS}
        SELECT country, period, count(*), count(DISTINCT part_id), count(DISTINCT company)
        FROM (SELECT *, unnest([strftime(captured_at, '%Y-%m'), 'all']) AS period FROM all_offers)
        GROUP BY ALL""")
    approximate = collect_sorted_rows(market.approx_market_breadth(spark, large.root))
    for approx_row, exact_row in zip(
        approximate, collect_sorted_rows(exact), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.04)


def test_approx_price_quantiles_have_bounded_rank_error(spark, large, sql):
    exact = dict(sql(f"""
        WITH {PRODUCTS}
        SELECT supplier, list(price ORDER BY price)
        FROM products WHERE supplier <> '' AND price IS NOT NULL GROUP BY supplier"""))
    approximate = catalog.approx_price_quantiles(spark, large.root).collect()
    assert_same_rows(
        [row[:2] for row in approximate], [(name, len(exact[name])) for name in exact]
    )
    for supplier, count, *quantiles in approximate:
        for fraction, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, price in enumerate(exact[supplier], 1)
                if price == quantile
            ]
            assert (
                min(abs(rank - fraction * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_price_model_feature_count_matches_vocabulary_size(spark, monkeypatch):
    feature_counts = []
    original_fit = prices.LinearRegression.fit

    def fit_spy(estimator, train_df):
        model = original_fit(estimator, train_df)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(prices.LinearRegression, "fit", fit_spy)
    monkeypatch.setattr(prices, "_WEIGHTS_AT_ONCE", 100)
    rows = [
        ("u", str(n), "", "", f"IC W{n % 3}", str(10 ** (n % 3))) for n in range(60)
    ]
    predictions = prices.estimate_prices(
        make_df(spark, "catalog_rows", rows)
    ).toPandas()
    # The six features are IC, W0 to W2, the supplier and the status.
    assert feature_counts == [6] * 4
    assert np.allclose(predictions.estimate, predictions.price, rtol=0.01)
