"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.workspace import truncate_lineage

_FEATURE_EXPRS = (
    "log1p(recency_days)",
    "log1p(buying_days)",
    "log1p(greatest(total_spend, 0))",
)


def segment_customers(
    profiles: DataFrame, num_segments: int, seed: int = 1
) -> DataFrame:
    """Assign a ``segment`` to each customer profile using k-means on standardised log features."""
    profiles = truncate_lineage(profiles)
    num_customers, *feature_stats = profiles.selectExpr(
        "count(*)",
        *(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in _FEATURE_EXPRS
        ),
    ).first()
    if not num_customers:
        return profiles.withColumn("segment", F.lit(0))

    scaled_columns = [
        (F.expr(expr) - mean) / stddev if has_variance else F.lit(0.0)
        for expr, (mean, stddev, has_variance) in zip(
            _FEATURE_EXPRS, feature_stats, strict=True
        )
    ]
    features = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_columns))
    )
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(features).transform(features).drop("features")
