"""Customer risk scoring: predict an analyst rating of HIGH from transaction behaviour."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.models.features import is_night, log_amount, is_weekend
from txnlake.schema import CREDIT, DEBIT
from txnlake.session import run_concurrently
from txnlake.sources.scratch import materialize


def _behaviour_features() -> list[Column]:
    """Return per-customer aggregates. Summing only whole numbers keeps them order-independent."""
    num_rows = F.count("*")
    scaled_log = F.rint(F.least(log_amount(), F.lit(30.0)) * 100)
    indicators = [
        is_night(),
        F.hour("event_time") >= 21,
        is_weekend(),
        F.col("transaction_type") == CREDIT,
        ~F.col("transaction_type").isin(CREDIT, DEBIT),
        F.col("amount") % 10 == 0,
        F.col("amount") % 100 == 0,
    ]
    return [
        F.log(num_rows),
        F.avg(scaled_log) / 100,
        F.max(scaled_log) / 100,
        F.sqrt(
            F.greatest(
                F.avg(scaled_log * scaled_log) - F.avg(scaled_log) ** 2, F.lit(0.0)
            )
        )
        / 100,
        # A pseudocount of 2 avoids extreme rates for customers with one or two transactions.
        *(F.count_if(indicator) / (num_rows + 2) for indicator in indicators),
    ]


def _fit_logistic_model(training: DataFrame) -> Column:
    """Fit ``is_high`` and return a scoring expression, or the base rate if a class is missing."""
    num_labelled, num_high = training.agg(F.count("*"), F.count_if("is_high")).first()
    if num_high in (0, num_labelled):
        return F.lit((num_high + 1) / (num_labelled + 2))
    examples_df = training.select(
        array_to_vector("behaviour").alias("features"),
        F.col("is_high").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=5 / num_labelled, maxIter=50, tol=1e-4).fit(
        examples_df
    )
    # The last digits depend on task completion order, so round to make reruns reproducible.
    weights = [round(float(weight), 5) for weight in model.coefficients]
    margin = sum(
        F.col("behaviour")[index] * weight for index, weight in enumerate(weights)
    )
    return 1 / (1 + F.exp(-margin - round(model.intercept, 5)))


def score_customers(
    silver: DataFrame, customers: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Return ``high_score`` and the ``is_high`` label for each listed customer with transactions.

    Customers are assigned to folds by a hash of their id, and each fold is scored by a model
    trained on the others. Out-of-fold scores avoid label leakage, so they can be evaluated against
    the labels.
    """
    profiles_df = materialize(
        silver.groupBy("customer_id")
        .agg(F.array(*_behaviour_features()).alias("behaviour"))
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "behaviour",
            (F.col("risk_level") == "HIGH").alias("is_high"),
            F.pmod(F.xxhash64("customer_id"), F.lit(num_folds))
            .cast("int")
            .alias("fold"),
        ),
        "risk-profiles",
    )
    labelled_df = profiles_df.filter(F.col("is_high").isNotNull())
    fit_jobs = [
        partial(_fit_logistic_model, labelled_df.filter(F.col("fold") != fold))
        for fold in range(num_folds)
    ]
    score = F.array(*run_concurrently(silver.sparkSession, fit_jobs))[F.col("fold")]
    return profiles_df.select("customer_id", "is_high", score.alias("high_score"))
