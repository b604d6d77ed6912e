"""Queries that isolate each silver cleaning rule to show its effect on bronze rows."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.plans import silver
from txnlake.queries.shared_sql import (
    COMPLETE_SQL,
    LATENCY_SQL,
    STATUS_SQL,
    latest_raw_sql,
    run_metrics_sql,
)
from txnlake.schema import PII_COLUMNS
from txnlake.sources.extract import Extract


def _read_bronze_without_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Extract(spark, sf_dir).bronze.drop(*PII_COLUMNS)


def null_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop rows missing the transaction ID, amount or either timestamp."""
    return silver.drop_incomplete(_read_bronze_without_pii(spark, sf_dir))


NULL_DROP_SQL = f"""
SELECT * EXCLUDE (customer_name, account_number) FROM bronze_transactions WHERE {COMPLETE_SQL}"""


def null_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill null regions and transaction types with UNKNOWN, keeping all rows."""
    return silver.fill_unknown(_read_bronze_without_pii(spark, sf_dir))


NULL_FILL_SQL = """
SELECT * EXCLUDE (customer_name, account_number) REPLACE (
    coalesce(region, 'UNKNOWN') AS region,
    coalesce(transaction_type, 'UNKNOWN') AS transaction_type)
FROM bronze_transactions"""


def dedup_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate transactions within each run, keeping the latest complete record."""
    complete_rows = silver.drop_incomplete(Extract(spark, sf_dir).bronze)
    return silver.deduplicate_latest(
        complete_rows, ["transaction_id", "run_hour"]
    ).drop(*PII_COLUMNS)


DEDUP_LATEST_SQL = (
    f"SELECT * EXCLUDE (customer_name, account_number) FROM {latest_raw_sql()}"
)


def lateness_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latency and lateness status of each complete row."""
    complete_rows = silver.drop_incomplete(Extract(spark, sf_dir).bronze)
    return silver.classify_lateness(complete_rows.select(*silver.ROUTING_COLUMNS))


LATENESS_STATUS_SQL = f"""
SELECT transaction_id, amount, event_time, received_time, run_hour,
    {LATENCY_SQL} AS latency_seconds, {STATUS_SQL} AS record_status
FROM bronze_transactions WHERE {COMPLETE_SQL}"""


def pii_mask_salted(
    spark: SparkSession, sf_dir: str, salt: str = "demo-salt:"
) -> DataFrame:
    """Return each row's keys and salted PII hashes, for extracts shared outside the bank."""
    masked = silver.mask_pii(silver.fill_unknown(Extract(spark, sf_dir).bronze), salt)
    return masked.select("transaction_id", "run_hour", "customer_id", *PII_COLUMNS)


PII_MASK_SALTED_SQL = """
SELECT transaction_id, run_hour, customer_id,
    sha256('demo-salt:' || coalesce(customer_name, 'UNKNOWN')) AS customer_name,
    sha256('demo-salt:' || account_number) AS account_number
FROM bronze_transactions"""


def run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each run's bronze rows by outcome: dropped, duplicate, normal, late or dead-letter."""
    bronze = Extract(spark, sf_dir).bronze.select(*silver.ROUTING_COLUMNS)
    return silver.run_metrics(silver.deduplicate_bronze(bronze))


RUN_METRICS_SQL = run_metrics_sql()
