"""Tests that approximate aggregates match exact results within their error bounds."""

import pytest

from tests.builders import rows, make_sale
from tests.compare import connect_duckdb
from tillmart.plans import estimates


@pytest.fixture(params=["large", "odd"])
def tables_dir(request, data_dir, odd_tables) -> str:
    return str(data_dir / "sf0.1") if request.param == "large" else odd_tables


def test_customer_estimates_are_within_five_percent_at_every_level(spark, tables_dir):
    actual = {
        (level, store, month): metrics
        for level, store, month, *metrics in rows(
            estimates.approx_active_customers(spark, tables_dir)
        )
    }
    exact = connect_duckdb(tables_dir).sql(
        """SELECT store_id, strftime(sales_date, '%Y-%m') AS month, count(*),
                  count(DISTINCT customer_id)
           FROM sales_fact
           WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sales_date IS NOT NULL
           GROUP BY CUBE (store_id, month)"""
    )
    for store, month, row_count, customer_count in exact.fetchall():
        level = ["store_month", "store", "month", "chain"][
            2 * (store is None) + (month is None)
        ]
        expected_customers = pytest.approx(customer_count, rel=0.05, abs=2)
        assert actual.pop((level, store, month)) == [row_count, expected_customers]
    assert not actual


def test_quantiles_are_observed_values_within_rank_error_bounds(spark, tables_dir):
    quantiles_df = estimates.approx_sale_amount_quantiles(spark, tables_dir)
    actual = {}
    for store, month, *quantile_row in quantiles_df.collect():
        actual.setdefault((store, month), []).append(quantile_row)
    exact = connect_duckdb(tables_dir).sql(
        """SELECT store_id, strftime(sales_date, '%Y-%m'), list(total_cost ORDER BY total_cost)
           FROM sales_fact
           WHERE store_id IS NOT NULL AND sales_date IS NOT NULL AND total_cost IS NOT NULL
           GROUP BY ALL"""
    )
    for store, month, amounts in exact.fetchall():
        percentiles, counts, quantile_values = zip(
            *sorted(actual.pop((store, month))), strict=True
        )
        assert percentiles == (25, 50, 75, 95, 99) and set(counts) == {len(amounts)}
        assert list(quantile_values) == sorted(quantile_values)
        for percentile, value in zip(percentiles, quantile_values, strict=True):
            min_rank = amounts.index(value)
            assert min_rank <= len(amounts) * (percentile / 100 + 0.002) + 1
            assert (
                min_rank + amounts.count(value)
                >= len(amounts) * (percentile / 100 - 0.002) - 1
            )
    assert not actual


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark, tables):
    amount = "-9999999999999999.99"
    quantiles_df = estimates.approx_sale_amount_quantiles(
        spark, tables([make_sale(amount)])
    )
    assert rows(quantiles_df, "amount") == [(amount,)] * 5
