"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.errors import NotConvergedError
from tillmart.workspace import materialize

# Set well above what the fit needs. Reaching this limit raises NotConvergedError.
MAX_ITERATIONS = 1000


def _build_churn_examples(
    visits: DataFrame, cutoffs: list[date], horizon: int
) -> DataFrame:
    """Build point-in-time features and the ``lapsed`` label for each customer and cutoff.

    Features use all visits up to the cutoff. ``recent_visits`` decays each visit by its age, and
    ``visit_rate`` is visits per horizon since the first visit, so both are comparable across
    histories of different lengths.
    """
    history_filter = "FILTER (WHERE age >= 0)"
    return (
        visits.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .selectExpr("customer_id", "cutoff", "datediff(cutoff, sales_date) AS age")
        .groupBy("customer_id", "cutoff")
        .agg(
            F.expr(f"min(age) {history_filter} AS recency_days"),
            F.expr(f"sum(pow(0.5, age / {horizon})) {history_filter} AS recent_visits"),
            F.expr(
                f"count(*) {history_filter} / (max(age) {history_filter} / {horizon} + 1) AS visit_rate"
            ),
            F.expr(f"count_if(age < 0 AND age >= -{horizon}) = 0 AS lapsed"),
        )
        .dropna(subset="recency_days")
    )


def _fit_churn_model(examples: DataFrame, horizon: int) -> Column:
    """Fit a regularised logistic regression and return the churn probability as a column.

    Falls back to the smoothed churn rate if the examples don't include both classes.
    """
    num_churned, num_examples = examples.selectExpr(
        "count_if(lapsed)", "count(*)"
    ).first()
    if num_churned in (0, num_examples):
        return F.lit((num_churned + 1) / (num_examples + 2))

    recency = F.col("recency_days") / horizon
    missed_visits = recency * F.col("visit_rate")
    features = [
        F.log1p(x) for x in (recency, missed_visits, "recent_visits", "visit_rate")
    ]
    training = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("int(lapsed) AS label"),
    )
    # This L2 penalty is a standard normal prior on the weights, so it weakens with more examples.
    model = LogisticRegression(regParam=1 / num_examples, maxIter=MAX_ITERATIONS).fit(
        training
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise NotConvergedError("the lapse model hasn't converged")
    feature_weights = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (feature * weight for feature, weight in feature_weights),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))


def predict_churn(
    sales: DataFrame, customers: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Predict each customer's probability of no purchase in the ``horizon`` days after ``cutoff``.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are known
    by the cutoff. Sales after the cutoff are only used to populate ``lapsed`` for evaluation.
    """
    training_cutoff = cutoff - timedelta(horizon)
    visits = (
        sales.filter(F.col("sales_date") <= cutoff + timedelta(horizon))
        .select("customer_id", "sales_date")
        .distinct()
    )
    examples = materialize(
        _build_churn_examples(visits, [training_cutoff, cutoff], horizon).join(
            customers, "customer_id", "left_semi"
        )
    )
    training_set, scoring_set = (
        examples.filter(F.col("cutoff") == day) for day in (training_cutoff, cutoff)
    )
    probability = _fit_churn_model(training_set, horizon)
    return scoring_set.select(
        "customer_id", "recency_days", probability.alias("lapse_probability"), "lapsed"
    )
