"""Tests for model accuracy on holdout data and for the absence of data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests import odd_chain
from tests.builders import rows, make_sale
from tests.compare import connect_duckdb
from tillmart.plans import estimates


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the probability that a positive outscores a negative, with ties counting as half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_forecast_error_is_ten_percent_below_baseline(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    forecast = estimates.store_demand_forecast(spark, tables_dir).toPandas()
    forecast = forecast.sort_values(["store_id", "forecast_date"])
    expected = connect_duckdb(tables_dir).sql(
        """SELECT (SELECT count(*) / 28 FROM sales_fact WHERE store_id = id
                   AND sales_date BETWEEN '2025-02-04' AND '2025-03-03'),
                  (SELECT count(*) FROM sales_fact WHERE store_id = id AND sales_date = day)
           FROM dim_store, (SELECT DATE '2025-03-04' + range::INT AS day FROM range(28))
           ORDER BY id, day"""
    )
    np.testing.assert_allclose(
        forecast[["baseline_rows", "actual_rows"]], expected.fetchall()
    )
    model_error, baseline_error = (
        (forecast[name] - forecast.actual_rows).abs().sum()
        for name in ("predicted_rows", "baseline_rows")
    )
    assert (forecast.groupby("store_id").size() == 28).all()
    assert (forecast.predicted_rows >= 0).all()
    assert model_error <= 0.9 * baseline_error


def test_forecast_matches_constant_demand_and_uses_full_history(spark, tables):
    constant_sales = [
        make_sale(store=1, day=str(date(2025, 3, 3) - timedelta(age)))
        for age in range(400)
    ] * 3
    forecast = estimates.store_demand_forecast(spark, tables(constant_sales))
    assert (
        rows(forecast.where("store_id = 1"), "predicted_rows")
        == [pytest.approx((3,))] * 28
    )

    old_sales = [make_sale(store=2, day=f"2023-01-0{day}") for day in range(1, 8)]
    forecast = estimates.store_demand_forecast(spark, tables(old_sales))
    assert forecast.where("predicted_rows > 0").count() == 28


def test_forecast_is_zero_for_stores_without_history(spark, tables):
    forecast = estimates.store_demand_forecast(
        spark, tables([make_sale(day="2025-03-04")] * 2)
    )
    assert forecast.count() == 4 * 28
    assert set(rows(forecast, "predicted_rows", "actual_rows")) == {(0.0, 0), (0.0, 2)}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_match_nearest_centroid(spark, data_dir, size):
    result = estimates.customer_segments(spark, str(data_dir / size)).toPandas()
    features = (
        result[["recency_days", "buying_days", "total_spend"]]
        .astype(float)
        .clip(lower=0)
    )
    points = np.log1p(features.to_numpy())
    points = (points - points.mean(0)) / points.std(0)
    assert sorted(result.segment.unique()) == [0, 1, 2, 3, 4]

    centroids = np.array(
        [points[result.segment == segment].mean(0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == result.segment).mean() >= 0.95
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_identical_customers_share_a_segment(spark, tables):
    tables_dir = tables([make_sale(customer=customer) for customer in (1, 2, 3)])
    assert rows(estimates.customer_segments(spark, tables_dir), "segment") == [(0,)] * 3


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_lapse_scores_match_recency_auc_and_are_calibrated(spark, data_dir, size):
    result = estimates.customer_lapse_scores(spark, str(data_dir / size)).toPandas()
    expected = connect_duckdb(str(data_dir / size)).sql("""SELECT customer_id,
                  DATE '2024-12-31' - max(sales_date) FILTER (sales_date <= '2024-12-31') AS idle,
                  NOT bool_or(sales_date BETWEEN '2025-01-01' AND '2025-03-31')
           FROM sales_fact SEMI JOIN dim_customer USING (customer_id)
           GROUP BY customer_id HAVING idle IS NOT NULL""")
    actual = result[["customer_id", "recency_days", "lapsed"]].itertuples(index=False)
    assert sorted(actual) == sorted(expected.fetchall())
    assert result.lapse_probability.between(0, 1).all()
    recency_auc = roc_auc(result.recency_days, result.lapsed)
    assert roc_auc(result.lapse_probability, result.lapsed) >= recency_auc - 0.02
    assert result.lapse_probability.mean() == pytest.approx(
        result.lapsed.mean(), abs=0.1
    )


def test_lapse_model_handles_small_training_sets(spark, tables):
    repeat_sales = [
        make_sale(customer=1, day=f"2024-{month:02d}-15") for month in range(1, 13)
    ]
    one_off_sales = [
        make_sale(customer=2, day="2024-02-01"),
        make_sale(customer=3, day="2022-02-01"),
    ]
    scores = rows(
        estimates.customer_lapse_scores(spark, tables(repeat_sales + one_off_sales))
    )
    assert [row[1] for row in scores] == [16, 334, 1064]
    assert scores[0][2] < 0.5 < scores[1][2] < scores[2][2]
    single_class_df = estimates.customer_lapse_scores(spark, tables(one_off_sales))
    assert rows(single_class_df, "lapse_probability") == [(0.75,)] * 2


def test_lapse_scores_work_in_session_with_observed_metrics(spark, data_dir):
    # A session with observed metrics isn't serializable, so task closures must not reference it.
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert estimates.customer_lapse_scores(session, str(data_dir / "sf0.01")).collect()


def test_recommendations_get_ten_percent_more_hits_than_best_sellers(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    connection = connect_duckdb(tables_dir)
    recommendations = estimates.product_recommendations(spark, tables_dir)
    connection.from_arrow(recommendations.toArrow()).create("ours")
    [(hits, best_seller_hits, recommended_count, best_seller_count, already_bought)] = (
        connection.sql(
            """WITH purchases AS (
               SELECT DISTINCT customer_id, product_name, sales_date > '2024-12-31' AS later
               FROM sales_fact SEMI JOIN dim_customer USING (customer_id)
               WHERE product_name IN (SELECT name FROM dim_product)
           ), past AS (FROM purchases WHERE NOT later), future AS (FROM purchases WHERE later),
           best_sellers AS (
               SELECT * FROM (
                   FROM (SELECT DISTINCT customer_id FROM past),
                        (SELECT product_name, count(*) AS buyers FROM past GROUP BY ALL)
               ) ANTI JOIN past USING (customer_id, product_name)
               QUALIFY row_number()
                   OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_name) <= 10
           )
           SELECT (SELECT count(*) FROM ours JOIN future USING (customer_id, product_name)),
                  (SELECT count(*) FROM best_sellers JOIN future USING (customer_id, product_name)),
                  (SELECT count(DISTINCT (customer_id, product_name)) FROM ours),
                  (SELECT count(*) FROM best_sellers),
                  (SELECT count(*) FROM ours JOIN past USING (customer_id, product_name))"""
        ).fetchall()
    )
    assert (recommended_count, already_bought) == (best_seller_count, 0)
    assert hits >= 1.1 * best_seller_hits
    misranked = connection.sql(
        """FROM ours WINDOW own AS (PARTITION BY customer_id ORDER BY place)
           QUALIFY score > lag(score) OVER own OR place != row_number() OVER own"""
    )
    assert not misranked.fetchall()


def test_recommends_only_catalogue_products_bought_by_other_customers(spark, tables):
    purchases = [(1, "tea"), (1, "чай"), (2, "tea"), (3, "not listed")]
    sales = [
        make_sale(customer=customer, product=name, day="2024-12-31")
        for customer, name in purchases
    ]
    recommendations = estimates.product_recommendations(spark, tables(sales))
    assert rows(recommendations.drop("score")) == [(2, 1, "чай")]

    holdout = [
        make_sale(customer=customer, product="never sold", day="2025-01-01")
        for customer in (1, 3, 4)
    ]
    assert rows(
        estimates.product_recommendations(spark, tables(sales + holdout))
    ) == rows(recommendations)
    assert estimates.product_recommendations(spark, tables(holdout)).isEmpty()


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (estimates.store_demand_forecast, "actual_rows"),
        (estimates.customer_lapse_scores, "lapsed"),
    ],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, odd_tables, tables, job, outcome
):
    extended_dir = tables(
        odd_chain.sales() + [make_sale(customer=2, day="2025-03-04")] * 50
    )
    baseline, extended = (
        rows(job(spark, path).drop(outcome)) for path in (odd_tables, extended_dir)
    )
    assert baseline and extended == [pytest.approx(row) for row in baseline]
