"""Identity resolution: group customer accounts that belong to the same person."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions import money, text
from tillmart.operators.joins import join_lookup
from tillmart.workspace import materialize


def build_account_edges(customers: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) between accounts sharing a phone number, or a name and address.

    Each account links only to the lowest ID with the same match key, avoiding all-pairs edges.
    """
    phone_digits = F.regexp_replace("phone_number", "[^0-9]", "")
    name_address = F.array(
        *(text.trim_and_lower(name) for name in ("first_name", "last_name", "address"))
    )
    is_complete = ~F.array_contains(name_address, "")
    match_keys = F.array(
        F.when(phone_digits.rlike("[1-9]"), F.array(phone_digits)),
        F.when(is_complete, name_address),
    )
    account_keys = materialize(
        customers.select(
            F.col("customer_id").alias("a"), F.explode(match_keys).alias("trait")
        )
        .dropna(subset="trait")
        .withColumn("trait", F.to_json("trait"))
    )
    key_stats = account_keys.groupBy("trait").agg(
        F.min("a").alias("b"), F.count("*").alias("accounts")
    )
    shared_keys = key_stats.filter("accounts > 1").drop("accounts")
    return (
        join_lookup(account_keys, shared_keys, "trait")
        .filter("a != b")
        .select("a", "b")
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list a ``label`` identifying its connected component.

    Uses randomized contraction: each node merges into the node with the lowest hash among itself
    and its neighbors. This shrinks any graph by a constant factor, so even a long chain takes a
    logarithmic number of iterations, each on less data than the last.
    """
    edges = materialize(_symmetrize_edges(input_edges))
    contractions = []
    for salt in count():
        if contractions and edges.isEmpty():
            break
        label_expr = f"if(xxhash64({salt}, b) < xxhash64({salt}, node), b, node)"
        contraction = materialize(
            edges.groupBy(F.col("a").alias("node"))
            .agg(F.expr(f"min_by(b, xxhash64({salt}, b)) AS b"))
            .selectExpr("node", f"{label_expr} AS label")
        )
        contractions.append(contraction)
        for _ in range(2):
            edges = join_lookup(
                edges.toDF("node", "a"), contraction, "node"
            ).selectExpr("a", "label AS b")
        edges = materialize(edges.filter("a != b").distinct())

    labels = contractions.pop()
    while contractions:
        final_labels = labels.toDF("label", "final")
        labels = join_lookup(contractions.pop(), final_labels, "label", "left")
        labels = materialize(
            labels.selectExpr("node", "coalesce(final, label) AS label")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def resolve_identities(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each account with its identity group's lowest customer ID, size and total spend."""
    labels = find_connected_components(
        build_account_edges(customers)
    ).withColumnRenamed("node", "customer_id")
    customer_spend = sales.groupBy("customer_id").agg(money.sum_amount().alias("spend"))
    accounts = materialize(
        customers.select("customer_id")
        .join(customer_spend, "customer_id", "left")
        .join(labels, "customer_id", "left")
    )
    group_stats = (
        accounts.dropna(subset="label")
        .groupBy("label")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("*").alias("group_size"),
            money.sum_amount("spend").alias("group_spend"),
        )
    )
    return join_lookup(accounts, group_stats, "label", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        money.coalesce_zero(F.coalesce("group_spend", "spend")).alias("group_spend"),
    )
