"""Roll up sales through a management hierarchy of any depth, tolerating cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions import money
from tillmart.workspace import truncate_lineage


def build_hierarchy_closure(sellers: DataFrame) -> DataFrame:
    """Build the transitive closure, with one row per ``person_id`` and team ``member``.

    A team consists of the person and all their direct and indirect reports. Each iteration doubles
    the distance covered, so a hierarchy of depth d takes about log2(d) iterations. Only the
    shortest distance for each pair is kept, which guarantees termination on cycles.
    """
    people = sellers.selectExpr("id AS person_id")
    direct_reports = sellers.selectExpr(
        "manager_id AS person_id", "id AS member", "1L AS distance"
    )
    closure = people.selectExpr(
        "person_id", "person_id AS member", "0L AS distance"
    ).union(
        direct_reports.join(people, "person_id", "left_semi").filter(
            "person_id != member"
        )
    )
    max_distance = 1
    while True:
        frontier = closure.filter(F.col("distance") == max_distance).selectExpr(
            "member", "person_id AS via"
        )
        if frontier.isEmpty():
            return closure.drop("distance")
        extensions = closure.selectExpr(
            "person_id", "member AS via", f"distance + {max_distance} AS distance"
        )
        closure = truncate_lineage(
            closure.unionByName(frontier.join(extensions, "via").drop("via"))
            .groupBy("person_id", "member")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2


def roll_up_team_sales(seller_totals: DataFrame, sellers: DataFrame) -> DataFrame:
    """Roll up monthly seller totals into each person's own and team sales per month."""
    members = build_hierarchy_closure(sellers).withColumnRenamed(
        "member", "sales_person_id"
    )
    team_sizes = members.groupBy("person_id").agg(F.count("*").alias("team_size"))
    own_sales = F.when(
        F.col("person_id") == F.col("sales_person_id"), F.col("total_sales")
    )
    return (
        seller_totals.join(members, "sales_person_id")
        .groupBy("person_id", "sales_month")
        .agg(
            money.sum_amount_or_zero(own_sales).alias("own_sales"),
            money.sum_amount_or_zero("total_sales").alias("team_sales"),
        )
        .join(team_sizes, "person_id")
        .select("person_id", "sales_month", "team_size", "own_sales", "team_sales")
    )
