"""Market basket analysis. A basket is the set of products for one customer, store and day.

These operators avoid self-joins on sales. Infrequent products are pruned before baskets are built,
and the rest are encoded as integers. Identical baskets are merged into one weighted row, and
combinations are aggregated map-side, so only their counts are shuffled.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.operators.joins import join_lookup
from tillmart.operators.sizing import estimate_num_partitions
from tillmart.workspace import materialize

BASKET_KEY = ("customer_id", "store_id", "sales_date")

# Wide baskets are sliced to spread pair generation across tasks. Each slice generates the pairs
# for this many leading products.
PRODUCTS_PER_SLICE = 64


class _BasketItems:
    """Basket line items, with the total ``basket_count`` and integer-encoded ``products``.

    Sales are repartitioned by basket key before grouping; the partition count scales with the input.
    """

    def __init__(self, sales: DataFrame):
        self._rows = sales.select(*BASKET_KEY, "product_name").dropna()
        self._tasks = estimate_num_partitions(self._rows)
        prev_product = F.lag("product_name").over(
            Window.partitionBy(*BASKET_KEY).orderBy("product_name")
        )
        product_counts = (
            self._rows.repartition(self._tasks, *BASKET_KEY)
            .withColumn("previous", prev_product)
            .filter("previous IS DISTINCT FROM product_name")
            .groupBy("product_name")
            .agg(
                F.count("*").alias("visits"),
                F.count_if(F.isnull("previous")).alias("led"),
            )
        )
        products = materialize(
            product_counts.withColumn("code", F.monotonically_increasing_id())
        )
        # Exactly one product sorts first by name in each basket, so "led" sums to the basket count.
        self.basket_count = products.agg(F.sum("led")).first()[0] or 0
        self.products = products.drop("led")

    def baskets(self, min_baskets: int) -> DataFrame:
        """Return sorted ``codes`` per basket, keeping products in at least ``min_baskets`` baskets."""
        frequent_products = self.products.filter(F.col("visits") >= min_baskets)
        return (
            join_lookup(
                self._rows,
                frequent_products.select("product_name", "code"),
                "product_name",
            )
            .repartition(self._tasks, *BASKET_KEY)
            .groupBy(*BASKET_KEY)
            .agg(F.sort_array(F.collect_set("code")).alias("codes"))
            .select("codes")
        )


def find_product_pairs(sales: DataFrame, min_baskets: int) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    A qualifying pair must occur outside the ``min_baskets - 1`` widest baskets, so those baskets
    are not exploded into pairs. They are only probed for candidates generated from the others.
    """
    items = _BasketItems(sales)
    with_ids = items.baskets(min_baskets).withColumn(
        "basket", F.monotonically_increasing_id()
    )
    baskets = materialize(with_ids)
    widest = baskets.orderBy(F.size("codes").desc()).limit(max(min_baskets - 1, 0))
    is_wide = F.col("basket").isin(
        [basket_id for (basket_id,) in widest.select("basket").collect()]
    )

    products = (
        baskets.select(F.explode("codes"), F.when(is_wide, F.col("basket")))
        .toDF("code", "wide_basket")
        .groupBy("code", "wide_basket")
        .count()
        .groupBy("code")
        .agg(
            F.sum("count").alias("baskets"), F.collect_list("wide_basket").alias("wide")
        )
        .join(items.products, "code")
        .select("code", F.struct("product_name", "baskets", "wide"))
    )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        _count_pairs(baskets.filter(~is_wide))
        .join(products.toDF("low", "one"), "low")
        .join(products.toDF("high", "other"), "high")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "narrow_baskets"
        )
        .selectExpr(
            "a.product_name AS product_a",
            "b.product_name AS product_b",
            "narrow_baskets + size(array_intersect(a.wide, b.wide)) AS pair_baskets",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
        )
        .filter(F.col("pair_baskets") >= min_baskets)
        .withColumn(
            "lift",
            F.expr("double(pair_baskets)") * items.basket_count / lift_denominator,
        )
    )


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each (``low``, ``high``) pair of product codes."""
    slice_starts = (
        f"explode(sequence(1, size(codes) - 1, {PRODUCTS_PER_SLICE})) AS start"
    )
    return (
        baskets.filter("size(codes) > 1")
        .selectExpr("codes", slice_starts)
        .groupBy(F.expr("slice(codes, start, size(codes)) AS codes"))
        .count()
        .selectExpr(
            "*", f"posexplode(slice(codes, 1, {PRODUCTS_PER_SLICE})) AS (at, low)"
        )
        .selectExpr("*", "explode(slice(codes, at + 2, size(codes))) AS high")
        .groupBy("low", "high")
        .agg(F.sum("count").alias("narrow_baskets"))
    )


def find_frequent_itemsets(
    sales: DataFrame, min_support: Fraction, min_baskets: int = 2
) -> DataFrame:
    """Find all itemsets, of any size, that meet both ``min_support`` and ``min_baskets``.

    Itemsets grow by one product per iteration. For each prefix (``chosen``), the projected database
    holds the suffix (``rest``) of every basket containing it, pruned to products that can extend it.
    """
    items = _BasketItems(sales)
    min_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * items.basket_count)
    )
    projected = materialize(
        items.baskets(min_count).selectExpr(
            "'' AS chosen", "codes AS rest", "1L AS baskets"
        )
    )
    levels = [_find_frequent_extensions(projected, min_count)]
    while True:
        projected = materialize(_extend_itemsets(projected))
        frequent = materialize(_find_frequent_extensions(projected, min_count))
        if frequent.isEmpty():
            break
        levels.append(frequent)
        projected = _prune_infrequent_items(projected, frequent)

    codes = "explode(split(concat(chosen, added), ' ')) AS code"
    names = F.sort_array(F.collect_list("product_name"))
    return (
        reduce(DataFrame.union, levels)
        .selectExpr("*", codes)
        .withColumn("code", F.col("code").cast("bigint"))
        .join(items.products, "code")
        .groupBy("chosen", "added", "baskets")
        .agg(
            F.array_join(names, " | ").alias("products"),
            F.size(names).alias("set_size"),
        )
        .select("products", "set_size", "baskets")
        .withColumn("support", F.try_divide("baskets", F.lit(items.basket_count)))
    )


def _find_frequent_extensions(projected: DataFrame, min_count: int) -> DataFrame:
    """Return each prefix's frequent one-item extensions (``added``) and their basket counts."""
    return (
        projected.select("chosen", "baskets", F.explode("rest").alias("added"))
        .groupBy("chosen", "added")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_count)
    )


def _prune_infrequent_items(projected: DataFrame, frequent: DataFrame) -> DataFrame:
    """Prune each suffix to the products that are frequent extensions of its prefix."""
    extensions = frequent.groupBy("chosen").agg(F.collect_list("added").alias("viable"))
    return join_lookup(
        projected.filter("size(rest) > 1"),
        extensions.filter("size(viable) > 1"),
        "chosen",
    ).selectExpr(
        "chosen", "sort_array(array_intersect(viable, rest)) AS rest", "baskets"
    )


def _extend_itemsets(projected: DataFrame) -> DataFrame:
    """Extend each prefix by each product in its suffix, then merge identical rows."""
    return (
        projected.selectExpr("*", "posexplode(rest) AS (at, added)")
        .filter("at + 1 < size(rest)")
        .groupBy(
            F.expr("concat(chosen, added, ' ') AS chosen"),
            F.expr("slice(rest, at + 2, size(rest)) AS rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
