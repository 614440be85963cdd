"""Recommend products bought by customers with similar purchase histories.

Customers are clustered by their purchases, and products are ranked once per cluster. Each customer
then gets their cluster's top-ranked products that they haven't bought. The cost scales with the
number of purchases; no customer is scored against the whole catalogue.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.errors import NotConvergedError
from tillmart.operators.joins import join_lookup
from tillmart.workspace import materialize

NUM_CLUSTERS = 32
# Set well above what the clustering needs. Reaching this limit raises NotConvergedError.
MAX_ITERATIONS = 1000
# Weight of the global popularity prior, in customers. It stabilises rankings for small clusters.
PRIOR_WEIGHT = 20


def get_purchased_products(
    sales: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Collect the catalogue product names each known customer bought by ``cutoff`` as ``owned``."""
    product_names = products.selectExpr("name AS product_name").distinct()
    purchases = sales.filter(F.col("sales_date") <= cutoff).select(
        "customer_id", "product_name"
    )
    return (
        join_lookup(purchases, product_names, "product_name", "left_semi")
        .groupBy("customer_id")
        .agg(F.collect_set("product_name").alias("owned"))
        .join(customers, "customer_id", "left_semi")
    )


def _assign_clusters(customer_products: DataFrame, seed: int) -> DataFrame:
    """Cluster customers using one feature per product name. Small inputs yield fewer clusters."""
    vocabulary = sorted(
        name
        for (name,) in customer_products.select(F.explode("owned")).distinct().collect()
    )
    if not vocabulary:
        return customer_products.withColumn("taste", F.lit(0))
    count_vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "owned", "counts"
    ).transform(customer_products)
    features = Normalizer(inputCol="counts", outputCol="features").transform(
        count_vectors
    )
    model = KMeans(
        k=NUM_CLUSTERS,
        initMode="random",
        maxIter=MAX_ITERATIONS,
        seed=seed,
        predictionCol="taste",
    ).fit(features)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise NotConvergedError("the taste groups haven't settled")
    return model.transform(features).select("customer_id", "owned", "taste")


def _rank_products_by_cluster(assignments: DataFrame, num_customers: int) -> DataFrame:
    """Rank all purchased products in each cluster by the cluster's smoothed purchase rate."""
    purchases = assignments.select("taste", F.explode("owned").alias("product_name"))
    buyer_counts = purchases.groupBy("taste", "product_name").agg(
        F.count("*").alias("buyers")
    )
    cluster_sizes = assignments.groupBy("taste").agg(F.count("*").alias("members"))
    prior = F.sum("buyers") / num_customers * PRIOR_WEIGHT
    rank_window = Window.partitionBy("taste").orderBy(F.desc("score"), "product_name")
    return (
        buyer_counts.groupBy("product_name")
        .agg(prior.alias("prior"))
        .selectExpr("*", f"explode(sequence(0, {NUM_CLUSTERS - 1})) AS taste")
        .join(buyer_counts, ["taste", "product_name"], "left")
        .join(cluster_sizes, "taste")
        .withColumn(
            "score",
            F.expr(f"(zeroifnull(buyers) + prior) / (members + {PRIOR_WEIGHT})"),
        )
        .select(
            "taste",
            F.row_number().over(rank_window).alias("rank"),
            "product_name",
            "score",
        )
    )


def recommend_products(
    customer_products: DataFrame, top_k: int, seed: int = 1
) -> DataFrame:
    """Recommend up to ``top_k`` products per row of `get_purchased_products`, ranked by score."""
    assignments = materialize(_assign_clusters(materialize(customer_products), seed))
    join_key_expr = f"bigint(rank) * {NUM_CLUSTERS} + taste AS slot"
    ranked = _rank_products_by_cluster(assignments, max(assignments.count(), 1))
    rankings = materialize(ranked.selectExpr(join_key_expr, "product_name", "score"))

    # The top size(owned) + top_k entries leave enough candidates after excluding past purchases.
    candidates = assignments.selectExpr(
        "*", f"explode(sequence(1, size(owned) + {top_k})) AS rank"
    )
    purchases = assignments.select(
        "customer_id", F.explode("owned").alias("product_name")
    )
    final_rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("slot"))
    return (
        join_lookup(
            candidates.selectExpr("customer_id", join_key_expr), rankings, "slot"
        )
        .join(purchases, ["customer_id", "product_name"], "left_anti")
        .select("customer_id", final_rank.alias("place"), "product_name", "score")
        .filter(F.col("place") <= top_k)
    )
