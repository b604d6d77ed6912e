"""Audits of stored records: invalid values, orphan keys, misclassification and unmasked PII."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.columns import any_of
from txnlake.functions.lateness import latency_seconds, classify_latency
from txnlake.functions.masking import is_unmasked
from txnlake.functions.money import money_sum
from txnlake.operators.joins import union_all
from txnlake.plans.dimensions import dim_date
from txnlake.schema import (
    DEAD_LETTER,
    DEAD_LETTER_LAYER,
    RECORD_STATUSES,
    TRANSACTION_TYPES,
)
from txnlake.settings import LatenessThresholds

ACCEPTED_VALUES = {
    "transaction_type": TRANSACTION_TYPES,
    "record_status": RECORD_STATUSES,
}


def find_unaccepted_values(
    silver: DataFrame, accepted_values: Mapping[str, Sequence[str]] = ACCEPTED_VALUES
) -> DataFrame:
    """Return the row count, total amount and run range for each column's unaccepted values."""
    invalid_conditions = {
        name: ~F.col(name).isin(*values) for name, values in accepted_values.items()
    }
    return (
        silver.filter(any_of(invalid_conditions.values()))
        .withColumns(
            {
                name: F.when(cond, F.col(name))
                for name, cond in invalid_conditions.items()
            }
        )
        .unpivot(
            ["amount", "run_hour"], list(accepted_values), "column_name", "bad_value"
        )
        .filter(F.col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            money_sum("amount").alias("total_amount"),
            F.min("run_hour").alias("first_run_hour"),
            F.max("run_hour").alias("last_run_hour"),
        )
    )


def find_orphan_keys(
    silver: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Find foreign keys with no matching customer, branch or calendar day, ignoring null keys.

    Rows are aggregated by key before joining, so frequent keys do not skew the joins.
    """

    def find_orphans(
        relationship: str, key: Column, parent_keys: DataFrame
    ) -> DataFrame:
        return (
            silver.filter(key.isNotNull())
            .groupBy(key.alias("key"))
            .agg(F.count("*").alias("row_count"))
            .join(parent_keys.toDF("key"), "key", "left_anti")
            .select(
                F.lit(relationship).alias("relationship"),
                F.col("key").cast("string").alias("missing_key"),
                "row_count",
            )
        )

    dates = dim_date(silver.sparkSession)
    return union_all(
        [
            find_orphans(
                "customer", F.col("customer_id"), customers.select("customer_id")
            ),
            find_orphans("branch", F.col("branch_id"), branches.select("branch_id")),
            find_orphans("date", F.to_date("event_time"), dates.select("date_day")),
        ]
    )


def find_misrouted_records(
    layers: DataFrame, thresholds: LatenessThresholds = LatenessThresholds()
) -> DataFrame:
    """Find records in both layers, or whose timestamps contradict the latency, status or layer."""
    expected_latency = latency_seconds()
    expected_status = classify_latency(expected_latency, thresholds)
    # (transaction_id, run_hour) is unique within a layer, so each partition has at most two rows.
    key_window = Window.partitionBy("transaction_id", "run_hour")
    flags = {
        "wrong_latency": ~F.col("latency_seconds").eqNullSafe(expected_latency),
        "wrong_status": ~F.col("record_status").eqNullSafe(expected_status),
        "wrong_layer": (expected_status == DEAD_LETTER)
        != (F.col("layer") == DEAD_LETTER_LAYER),
        "in_both_layers": F.min("layer").over(key_window)
        != F.max("layer").over(key_window),
    }
    return layers.select(
        "layer",
        "transaction_id",
        "run_hour",
        expected_latency.alias("expected_latency"),
        expected_status.alias("expected_status"),
        *(flag.alias(name) for name, flag in flags.items()),
    ).filter(any_of(map(F.col, flags)))


def find_unmasked_pii_hours(layers: DataFrame) -> DataFrame:
    """Find layers and run hours with unmasked PII. The PII values are never returned."""
    return (
        layers.groupBy("layer", "run_hour")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_unmasked("customer_name")).alias("exposed_names"),
            F.count_if(is_unmasked("account_number")).alias("exposed_accounts"),
        )
        .filter("exposed_names > 0 OR exposed_accounts > 0")
    )


def count_publish_blockers(silver: DataFrame) -> DataFrame:
    """Return a single row counting duplicated transaction IDs and rows with an invalid status."""
    has_invalid_status = ~F.col("record_status").isin(*RECORD_STATUSES)
    return (
        silver.groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(has_invalid_status).alias("unlisted"),
        )
        .agg(
            F.count_if(F.col("copies") > 1).alias("repeated_ids"),
            F.coalesce(F.sum("unlisted"), F.lit(0)).alias("bad_status_rows"),
        )
    )
