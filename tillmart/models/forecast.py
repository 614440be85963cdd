"""Forecast each store's daily sales count."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_DAYS = 28
# Half-life of the exponential decay that weights past days when estimating a store's level.
HALF_LIFE_DAYS = 42


def count_daily_store_sales(sales: DataFrame) -> DataFrame:
    """Count sales per store and ``day``."""
    return sales.groupBy("store_id", F.col("sales_date").alias("day")).agg(
        F.count("*").alias("sale_rows")
    )


def _build_store_calendar(
    stores: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    days = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("day")
    return stores.select("*", days).withColumn("weekday", F.dayofweek("day"))


def fit_weekday_model(history: DataFrame, cutoff: date) -> DataFrame:
    """Estimate ``predicted_rows`` per store and weekday as store level times weekday weight.

    Weekday weights are pooled across all stores, as a single store's data is too noisy. The level
    is a recency-weighted mean over all days since the store's first sale, including days without
    sales. Those days need no rows, because each weekday's recency weights form a geometric series.
    """
    history = history.select(
        "*",
        F.datediff(F.lit(cutoff), "day").alias("age"),
        F.dayofweek("day").alias("weekday"),
    )
    recency_weight = F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)
    weekly_decay = 0.5 ** (7 / HALF_LIFE_DAYS)
    # One row per store and weekday; age is the number of days since that weekday last occurred.
    store_weekdays = (
        history.groupBy("store_id")
        .agg(
            F.max("age").alias("oldest"),
            F.sum(recency_weight * F.col("sale_rows")).alias("recent_sales"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("weekday", F.dayofweek(F.date_sub(F.lit(cutoff), "age")))
        .withColumn("days", F.expr("(oldest - age + 7) div 7"))
        .withColumn(
            "recent_days",
            recency_weight * (1 - F.pow(weekly_decay, "days")) / (1 - weekly_decay),
        )
    )
    weekday_weights = (
        store_weekdays.groupBy("weekday")
        .agg(F.sum("days").alias("days"))
        .join(
            history.groupBy("weekday").agg(F.sum("sale_rows").alias("sales")), "weekday"
        )
        .selectExpr("weekday", "sales / days AS weight")
    )
    exposure = F.sum(F.expr("recent_days * weight")).over(
        Window.partitionBy("store_id")
    )
    prediction = F.expr("recent_sales * weight") / exposure
    return store_weekdays.join(weekday_weights, "weekday").select(
        "store_id", "weekday", prediction.alias("predicted_rows")
    )


def forecast_demand(
    daily_sales: DataFrame, stores: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Forecast daily sales after ``cutoff``, alongside a flat baseline and the actuals.

    ``daily_sales`` is the output of `count_daily_store_sales`.
    """
    history = daily_sales.filter(F.col("day") <= cutoff)
    baseline = (
        history.filter(F.col("day") > cutoff - timedelta(BASELINE_DAYS))
        .groupBy("store_id")
        .agg((F.sum("sale_rows") / BASELINE_DAYS).alias("baseline_rows"))
    )
    store_ids = stores.selectExpr("id AS store_id")
    return (
        _build_store_calendar(
            store_ids, cutoff + timedelta(1), cutoff + timedelta(horizon)
        )
        .join(fit_weekday_model(history, cutoff), ["store_id", "weekday"], "left")
        .join(baseline, "store_id", "left")
        .join(daily_sales, ["store_id", "day"], "left")
        .selectExpr(
            "store_id",
            "day AS forecast_date",
            "zeroifnull(predicted_rows) AS predicted_rows",
            "zeroifnull(baseline_rows) AS baseline_rows",
            "zeroifnull(sale_rows) AS actual_rows",
        )
    )
