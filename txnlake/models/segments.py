"""Customer segmentation by transaction behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.columns import fraction_where
from txnlake.models.features import is_night, log_amount
from txnlake.plans.staging import filter_reportable
from txnlake.schema import CREDIT
from txnlake.session import run_concurrently
from txnlake.sources.scratch import materialize

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def segment_customers(
    silver: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Return each customer's four features and k-means ``segment``.

    Features are scaled to unit variance, and constant ones are ignored. K-means converges to a
    local optimum, so several seeds are run concurrently and the lowest-cost model is used.
    """
    features = {
        "log_transactions": F.log(F.count("*")),
        "mean_log_amount": F.avg(log_amount()),
        "credit_share": fraction_where(F.col("transaction_type") == CREDIT),
        "night_share": fraction_where(is_night()),
    }
    features_df = materialize(
        filter_reportable(silver)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*(value.alias(name) for name, value in features.items())),
        "segment-features",
    )
    stddevs = features_df.agg(*map(F.stddev_pop, features)).first()
    scaled_features = [
        F.col(name) / stddev
        for name, stddev in zip(features, stddevs)
        if stddev and stddev > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled_features:
        return features_df.withColumn("segment", F.lit(0))

    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(k=num_segments, maxIter=100, tol=0.01, predictionCol="segment")
    fit_jobs = [
        partial(kmeans.fit, vectors_df, {kmeans.seed: seed})
        for seed in range(num_restarts)
    ]
    models = run_concurrently(silver.sparkSession, fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors_df).drop("features")
