"""Tests for model accuracy on held-out data and for handling of degenerate inputs."""

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.rows import (
    at,
    create_bronze_df,
    column,
    create_df,
    raw,
    record,
    create_silver_df,
)
from txnlake.models.anomalies import score_transactions
from txnlake.models.late_arrival import score_arrivals
from txnlake.models.risk_level import score_customers
from txnlake.models.segments import segment_customers
from txnlake.models.volume_forecast import forecast_week
from txnlake.plans.staging import filter_reportable
from txnlake.queries.shared_sql import COUNTED_SQL, LATENCY_SQL
from txnlake.sources.extract import Extract


@pytest.fixture
def extract(spark, data_dir) -> Extract:
    return Extract(spark, data_dir / "sf0.01")


def _area_under_roc(y_true: pd.Series, y_score: pd.Series) -> float:
    is_positive = y_true.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (y_score.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_risk_scores_predict_held_out_labels_without_leakage(extract):
    scored_df = score_customers(extract.silver, extract.customers)
    labels_sql = """SELECT customer_id, risk_level = 'HIGH' AS is_high
        FROM bank_customers SEMI JOIN silver_transactions USING (customer_id)"""
    assert_matches_sql(scored_df.drop("high_score"), labels_sql, extract.folder)
    scores_pdf = scored_df.toPandas().set_index("customer_id").sort_index()
    labeled_pdf = scores_pdf.dropna()
    assert scores_pdf.high_score.between(0, 1).all()
    assert _area_under_roc(labeled_pdf.is_high, labeled_pdf.high_score) >= 0.8

    repartitioned_scores_pdf = score_customers(
        extract.silver.repartition(5), extract.customers
    ).toPandas()
    assert (
        repartitioned_scores_pdf.set_index("customer_id")
        .sort_index()
        .equals(scores_pdf)
    )

    customer_id = int(labeled_pdf.index[~labeled_pdf.is_high.astype(bool)][0])
    new_risk_level = F.when(F.col("customer_id") == customer_id, "HIGH").otherwise(
        F.col("risk_level")
    )
    rescored_df = score_customers(
        extract.silver, extract.customers.withColumn("risk_level", new_risk_level)
    )
    relabeled_row = rescored_df.where(F.col("customer_id") == customer_id).first()
    assert (
        relabeled_row.is_high
        and relabeled_row.high_score == scores_pdf.high_score[customer_id]
    )


def test_risk_score_falls_back_to_default_without_labels(spark):
    customers_df = create_df(
        spark, [(1, None), (2, "LOW")], "customer_id bigint, risk_level string"
    )
    silver_df = create_silver_df(
        spark, record(1), record(2, customer_id=None), record(3, customer_id=9)
    )
    assert list(map(tuple, score_customers(silver_df, customers_df).collect())) == [
        (1, None, 0.5)
    ]


def test_lateness_scores_rank_new_rows_and_are_calibrated(extract):
    scored_df = score_arrivals(extract.layers, extract.bronze)
    labels_sql = f"""SELECT transaction_id, run_hour, {LATENCY_SQL} > 1800 AS is_late
        FROM bronze_transactions WHERE transaction_id IS NOT NULL AND is_late IS NOT NULL"""
    assert_matches_sql(scored_df.drop("late_score"), labels_sql, extract.folder)
    scores_pdf = scored_df.toPandas()
    assert scores_pdf.late_score.between(0, 1).all()
    assert _area_under_roc(scores_pdf.is_late, scores_pdf.late_score) >= 0.65
    assert abs(scores_pdf.late_score.mean() - scores_pdf.is_late.mean()) <= 0.05


@pytest.mark.parametrize("delays", [[], [60], [60, 60, 4000]])
def test_lateness_scoring_handles_null_and_unseen_values(spark, delays):
    history_df = create_silver_df(
        spark, *(record(n, delay=delay) for n, delay in enumerate(delays))
    )
    null_features = dict.fromkeys(["branch_id", "region", "transaction_type", "amount"])
    bronze_df = create_bronze_df(
        spark, raw(1, **null_features), raw(2, branch_id=-5, amount=math.nan), raw(None)
    )
    scores = column(score_arrivals(history_df, bronze_df), "late_score")
    assert len(scores) == 2 and all(0 < score < 1 for score in scores)


def test_forecast_outperforms_mean_baseline_without_leakage(extract):
    training_start = datetime(2024, 1, 29)
    sort_keys = ["region", "transaction_hour"]
    forecast_df = forecast_week(extract.silver, training_start)
    actuals_sql = f"""
        WITH grid AS (
            SELECT region, TIMESTAMP '2024-02-19' + to_hours(unnest(range(168))) AS transaction_hour
            FROM {COUNTED_SQL} WHERE event_time >= '2024-01-29' AND event_time < '2024-02-19'
            GROUP BY region)
        SELECT g.region, transaction_hour, count(event_time) AS actual_transactions
        FROM grid g LEFT JOIN {COUNTED_SQL} s
            ON g.region = s.region AND date_trunc('hour', event_time) = transaction_hour
        GROUP BY 1, 2"""
    assert_matches_sql(
        forecast_df.drop("forecast_transactions"), actuals_sql, extract.folder
    )

    forecast_pdf = forecast_df.toPandas().sort_values(sort_keys)
    training_df = extract.silver.where(
        "to_date(event_time) BETWEEN '2024-01-29' AND '2024-02-18'"
    )
    volume_by_region = dict(
        filter_reportable(training_df).groupBy("region").count().collect()
    )
    baseline_error = (
        (
            forecast_pdf.actual_transactions
            - forecast_pdf.region.map(volume_by_region) / 504
        )
        .abs()
        .sum()
    )
    assert (forecast_pdf.forecast_transactions >= 0).all()
    assert (
        forecast_pdf.actual_transactions - forecast_pdf.forecast_transactions
    ).abs().sum() <= 0.9 * baseline_error
    training_only_forecast_pdf = (
        forecast_week(training_df, training_start).toPandas().sort_values(sort_keys)
    )
    assert list(training_only_forecast_pdf.forecast_transactions) == list(
        forecast_pdf.forecast_transactions
    )


def test_segmentation_converges_to_compact_clusters(extract):
    segmented_df = segment_customers(extract.silver)
    features_sql = f"""
        SELECT customer_id, ln(count(*)) AS log_transactions,
            avg(ln(1 + abs(amount))) AS mean_log_amount,
            avg((transaction_type = 'CREDIT')::INT) AS credit_share,
            avg((hour(event_time) < 6)::INT) AS night_share
        FROM {COUNTED_SQL} WHERE customer_id IS NOT NULL GROUP BY 1"""
    assert_matches_sql(segmented_df.drop("segment"), features_sql, extract.folder)

    customers_pdf = segmented_df.toPandas()
    features = customers_pdf.drop(columns=["customer_id", "segment"])
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)), customers_pdf.segment
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.6 * (scaled_features**2).to_numpy().sum()


@pytest.mark.parametrize("amounts", [[], [0.1, 0.1, 0.1], [1.0, 1.0, 500.0]])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, amounts):
    silver_df = create_silver_df(
        spark, *(record(n, customer_id=n, amount=a) for n, a in enumerate(amounts))
    )
    segments = column(segment_customers(silver_df), "segment")
    assert (len(segments), len(set(segments))) == (len(amounts), len(set(amounts)))


def test_injected_anomalies_rank_highest_for_review(spark):
    rng = random.Random(6)
    typical_amounts = {f"account-{n}": 5.0 * 2**n for n in range(8)}
    normal_rows = []
    for n, (account, typical_amount) in enumerate(list(typical_amounts.items()) * 60):
        event_time = at(hours=rng.uniform(7, 16))
        amount = typical_amount * rng.uniform(0.7, 1.4)
        normal_rows.append(record(n, event_time, account_number=account, amount=amount))
    # The first amount is an outlier for its own account but typical for other accounts.
    amount_outlier = record(-1, at(hours=9), account_number="account-0", amount=300.0)
    time_outlier = record(-2, at(hours=1), account_number="account-3", amount=40.0)
    scored_df = score_transactions(
        create_silver_df(spark, *normal_rows, amount_outlier, time_outlier)
    )
    top_anomalies = scored_df.where("review_rank <= 2").sort("review_rank").collect()
    assert [(row.transaction_id, row.main_reason) for row in top_anomalies] == [
        (-1, "AMOUNT_FOR_ACCOUNT"),
        (-2, "TIME_OF_DAY"),
    ]


def test_every_row_has_finite_anomaly_score_and_daily_rank(spark, awkward_dir):
    silver_df = Extract(spark, awkward_dir).silver
    scores_pdf = (
        score_transactions(silver_df)
        .toPandas()
        .sort_values(["review_date", "review_rank"])
    )
    assert len(scores_pdf) == silver_df.count()
    assert (
        np.isfinite(scores_pdf.anomaly_score).all()
        and (scores_pdf.anomaly_score >= 0).all()
    )
    for _, daily_pdf in scores_pdf.groupby("review_date"):
        assert list(daily_pdf.review_rank) == list(range(1, len(daily_pdf) + 1))
        assert daily_pdf.anomaly_score.is_monotonic_decreasing
