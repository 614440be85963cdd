"""Customer reports: RFM scoring, cohort retention and dormant customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions import dates, money, text
from tillmart.operators.running import with_running_total
from tillmart.workspace import truncate_lineage

NUM_SCORE_BUCKETS = 5
_BLOCK_WIDTH = 1000


def build_rfm_profiles(
    sales: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute recency, frequency and spend for each known customer with a purchase by ``as_of``."""
    return (
        sales.filter(F.col("sales_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("sales_date")).alias("recency_days"),
            F.count_distinct("sales_date").alias("buying_days"),
            money.sum_amount_or_zero().alias("total_spend"),
        )
        .join(customers, "customer_id", "left_semi")
    )


def compute_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score each metric from 1 to 5, adding a point per full 20% of customers ranked strictly lower.

    Each metric is compared against four quintile cutoffs, which avoids a global sort of customers.
    """
    metrics = {
        "recency_score": "-recency_days",
        "frequency_score": "buying_days",
        "spend_score": "total_spend",
    }
    profiles = truncate_lineage(profiles)
    cutoffs = _compute_quintile_cutoffs(profiles, metrics)
    return profiles.withColumns(
        {
            score: F.expr(
                " + ".join(
                    ["1", *(f"int({metric} > {cutoff})" for cutoff in cutoffs[score])]
                )
            )
            for score, metric in metrics.items()
        }
    )


def _compute_quintile_cutoffs(
    profiles: DataFrame, metrics: dict[str, str]
) -> dict[str, list]:
    """Return the 20th, 40th, 60th and 80th nearest-rank percentiles of each score's metric."""
    stack_args = ", ".join(
        f"'{score}', CAST({m} AS {money.TOTAL_TYPE})" for score, m in metrics.items()
    )
    value_counts = (
        profiles.selectExpr(f"stack({len(metrics)}, {stack_args}) AS (score, value)")
        .groupBy("score", "value")
        .count()
    )
    cumulative = with_running_total(
        value_counts,
        "at_or_below",
        F.col("count"),
        groups=["score"],
        order="value",
        block=F.floor(F.col("value") / _BLOCK_WIDTH),
    )
    num_customers = profiles.count()
    cutoff_exprs = [
        F.expr(
            f"min(value) FILTER (WHERE at_or_below * {NUM_SCORE_BUCKETS} >= {bucket * num_customers})"
        )
        for bucket in range(1, NUM_SCORE_BUCKETS)
    ]
    cutoffs = {
        score: values
        for score, *values in cumulative.groupBy("score").agg(*cutoff_exprs).collect()
    }
    return {score: cutoffs.get(score, []) for score in metrics}


def compute_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort that buys in its signup month and each later month."""
    members = customers.select(
        "customer_id", dates.month_start("customer_joining_date").alias("cohort")
    ).dropna(subset="cohort")
    cohort_sizes = members.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return (
        sales.select("customer_id", dates.month_start().alias("month"))
        .distinct()
        .join(members, "customer_id")
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort")
        .select(
            dates.month_key("cohort").alias("cohort_month"),
            F.months_between("month", "cohort").cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        )
    )


def find_dormant_customers(
    sales: DataFrame, customers: DataFrame, as_of: date, idle_days: int
) -> DataFrame:
    """Find customers who joined by ``as_of`` and have no purchase in the last ``idle_days`` days.

    Customers who have never made a purchase are included.
    """
    purchases = (
        sales.filter(F.col("sales_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            F.max("sales_date").alias("last_purchase"),
            money.sum_amount().alias("total_spend"),
        )
    )
    signup_date = F.col("customer_joining_date")
    return (
        customers.filter(signup_date.isNull() | (signup_date <= as_of))
        .join(purchases, "customer_id", "left")
        .select(
            "customer_id",
            text.full_name().alias("full_name"),
            "phone_number",
            "last_purchase",
            F.datediff(F.lit(as_of), "last_purchase").alias("idle_days"),
            money.coalesce_zero("total_spend").alias("total_spend"),
        )
        .filter(F.isnull("idle_days") | (F.col("idle_days") >= idle_days))
    )
