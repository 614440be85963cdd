"""Tests for product pairs and frequent itemsets against brute-force counts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.builders import frame, rows, make_sale
from tillmart.operators import baskets


def make_basket_sales(spark, transactions: list[list[str]]):
    sales = [
        make_sale(customer=i, product=product)
        for i, products in enumerate(transactions)
        for product in products
    ]
    return frame(
        spark, "sales_fact", [*sales, make_sale(customer=None), make_sale(product=None)]
    )


def count_itemsets(transactions: list[list[str]], *sizes: int) -> Counter:
    return Counter(
        itemset
        for products in transactions
        for size in sizes
        for itemset in combinations(sorted(set(products)), size)
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_when_baskets_span_multiple_slices(spark, min_baskets):
    rng = random.Random(1)
    products = [f"p{i}" for i in range(2 * baskets.PRODUCTS_PER_SLICE + 5)]
    transactions = [
        products,
        products[3:],
        products[:-3],
        *(rng.choices(products, k=4) for _ in range(100)),
    ]
    counts = count_itemsets(transactions, 1, 2)
    pairs_df = baskets.find_product_pairs(
        make_basket_sales(spark, transactions), min_baskets
    )
    assert rows(pairs_df.drop("lift")) == sorted(
        (*pair, count, counts[pair[:1]], counts[pair[1:]])
        for pair, count in counts.items()
        if len(pair) == 2 and count >= min_baskets
    )


def test_counts_large_basket_without_combinatorial_explosion(spark):
    large_basket_df = spark.range(100_000).selectExpr(
        "-1L AS customer_id",
        "1L AS store_id",
        "date'2025-01-01' AS sales_date",
        "string(id div 2) AS product_name",
    )
    sales_df = make_basket_sales(spark, [["1", "2"]]).unionByName(
        large_basket_df, allowMissingColumns=True
    )
    assert rows(baskets.find_product_pairs(sales_df, 2)) == [("1", "2", 2, 2, 2, 1.0)]
    itemsets_df = baskets.find_frequent_itemsets(sales_df, Fraction(1, 500))
    assert rows(itemsets_df, "products", "baskets") == [
        ("1", 2),
        ("1 | 2", 2),
        ("2", 2),
    ]


def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = random.Random(2)
    products = ["", "A", "a", "a ", "b", "é", "\uff21", "😀", "x", "y"]
    transactions = [products[:7]] * 5 + [
        rng.choices(products, k=rng.randint(1, 6)) for _ in range(95)
    ]
    itemsets_df = baskets.find_frequent_itemsets(
        make_basket_sales(spark, transactions), Fraction(1, 20)
    )
    assert rows(itemsets_df) == sorted(
        (" | ".join(itemset), len(itemset), count, count / 100)
        for itemset, count in count_itemsets(transactions, *range(1, 8)).items()
        if count >= 5
    )
