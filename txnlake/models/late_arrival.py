"""Late-arrival prediction using only features available at event time."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.lateness import latency_seconds
from txnlake.models.features import log_amount
from txnlake.plans.silver import fill_unknown
from txnlake.session import cached
from txnlake.settings import LatenessThresholds

# Precision of the Gaussian prior (L2) on each coefficient; regularizes branches with little data.
_PRIOR_PRECISION = 3.0
# Enough hash buckets to make collisions rare among a few hundred branches, regions and hours.
_NUM_HASH_FEATURES = 1 << 15


def _categorical_features() -> dict[str, Column]:
    """Return the categorical features. Null or unseen values leave the base rate unchanged."""
    return {
        "branch": F.col("branch_id"),
        "area": F.upper(F.trim("region")),
        "kind": F.upper(F.trim("transaction_type")),
        "hour": F.hour("event_time"),
        "size": F.rint(log_amount()),
    }


def score_arrivals(
    history: DataFrame,
    bronze: DataFrame,
    thresholds: LatenessThresholds = LatenessThresholds(),
) -> DataFrame:
    """Return ``late_score`` and actual ``is_late`` for bronze rows with an id and both timestamps.

    The logistic regression is trained on ``history`` only. It is pre-aggregated by feature
    combination, so the optimizer iterates over a weighted table bounded by feature cardinality
    rather than row count.
    """
    features = _categorical_features()
    label = (
        (F.col("latency_seconds") > thresholds.normal_seconds)
        .cast("double")
        .alias("label")
    )
    valid_df = bronze.dropna(subset=["transaction_id", "event_time", "received_time"])
    scored_df = fill_unknown(valid_df).withColumns(features)

    with cached(
        history.withColumns(features).groupBy(*features, label).count()
    ) as training_df:
        counts_by_label = dict(training_df.groupBy("label").sum("count").collect())
        num_rows = sum(counts_by_label.values())
        if len(counts_by_label) < 2:
            score = F.lit((counts_by_label.get(1.0, 0) + 1) / (num_rows + 2))
        else:
            feature_cols = list(features)
            hasher = FeatureHasher(
                inputCols=feature_cols,
                categoricalCols=feature_cols,
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
            )
            regression = LogisticRegression(
                weightCol="count",
                regParam=_PRIOR_PRECISION / num_rows,
                standardization=False,
                tol=1e-4,
            )
            scored_df = (
                Pipeline(stages=[hasher, regression])
                .fit(training_df)
                .transform(scored_df)
            )
            score = vector_to_array(F.col("probability"))[1]

    is_late = latency_seconds() > thresholds.normal_seconds
    return scored_df.select(
        "transaction_id",
        "run_hour",
        is_late.alias("is_late"),
        score.alias("late_score"),
    )
