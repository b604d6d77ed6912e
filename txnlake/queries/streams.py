"""Queries that run a streaming job over an extract's files and return its stored result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnlake.plans.silver import ROUTING_COLUMNS
from txnlake.queries.shared_sql import (
    COMPLETE_SQL,
    COUNTED_SQL,
    LAYER_SQL,
    daily_fact_sql,
    hourly_fact_sql,
    kpi_fact_sql,
    latest_raw_sql,
    silver_rules_sql,
)
from txnlake.schema import PII_COLUMNS
from txnlake.settings import SilverRules
from txnlake.sources.extract import Extract
from txnlake.sources.lake import Lake
from txnlake.streaming import jobs
from txnlake.streaming.runner import run_available_now


def _run_stream_job(
    spark: SparkSession, sf_dir: str, wire: Callable[[Extract, Lake], jobs.StreamJob]
) -> DataFrame:
    job = wire(Extract(spark, sf_dir), Lake.scratch(spark))
    run_available_now(*job.writers)
    return job.read()


def stream_lateness(
    spark: SparkSession, sf_dir: str, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Return every complete raw row with its lateness status, read back from its sink."""
    routed_df = _run_stream_job(spark, sf_dir, partial(jobs.lateness, rules=rules))
    return routed_df.select(
        *ROUTING_COLUMNS, "latency_seconds", "record_status", "layer"
    )


STREAM_LATENESS_SQL = f"""
SELECT transaction_id, amount, event_time, received_time, run_hour, latency_seconds, record_status,
    {LAYER_SQL} AS layer
FROM {silver_rules_sql("bronze_transactions")} WHERE {COMPLETE_SQL}"""


def stream_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the raw stream, keeping the latest record for each transaction."""
    return _run_stream_job(spark, sf_dir, jobs.dedup).drop(*PII_COLUMNS)


STREAM_DEDUP_SQL = f"""
SELECT * EXCLUDE (customer_name, account_number) FROM {latest_raw_sql(key="transaction_id")}"""


def stream_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hourly fact table, updated incrementally from the silver stream."""
    return _run_stream_job(spark, sf_dir, jobs.hourly)


STREAM_HOURLY_SQL = hourly_fact_sql()


def stream_daily_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily customer fact table, updated incrementally from the silver stream."""
    return _run_stream_job(spark, sf_dir, jobs.daily_customers)


STREAM_DAILY_CUSTOMERS_SQL = daily_fact_sql()


def stream_kpi_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return executive KPIs over each transaction's latest record, updated from the raw stream."""
    return _run_stream_job(spark, sf_dir, jobs.kpi_corrections)


STREAM_KPI_CORRECTIONS_SQL = kpi_fact_sql(
    silver_rules_sql(latest_raw_sql(key="transaction_id"))
)


def stream_high_risk_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for large transactions by high-risk customers."""
    return _run_stream_job(spark, sf_dir, jobs.alerts)


STREAM_HIGH_RISK_ALERTS_SQL = """
SELECT transaction_id, run_hour, customer_id, amount, event_time, branch_name
FROM silver_transactions
JOIN bank_customers USING (customer_id) LEFT JOIN bank_branches USING (branch_id)
WHERE risk_level = 'HIGH' AND abs(amount) >= 1000"""


def stream_dlq_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dead letters that match a row in the silver stream within the lookback window."""
    return _run_stream_job(spark, sf_dir, jobs.dlq_match)


STREAM_DLQ_MATCH_SQL = f"""
SELECT transaction_id, d.run_hour AS dlq_run_hour, s.run_hour AS silver_run_hour,
    d.amount AS dlq_amount, s.amount AS silver_amount, d.amount = s.amount AS same_amount
FROM dlq_transactions d JOIN {COUNTED_SQL} s USING (transaction_id)
WHERE s.received_time
    BETWEEN d.received_time - INTERVAL 48 HOUR AND d.received_time + INTERVAL 48 HOUR"""


def stream_account_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-account sessions of five or more transactions, using a five-minute session gap."""
    return _run_stream_job(spark, sf_dir, jobs.bursts)


STREAM_ACCOUNT_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, if(event_time < lag(event_time) OVER w + INTERVAL 300 SECOND, 0, 1) AS opens
    FROM {COUNTED_SQL} WHERE account_number IS NOT NULL
    WINDOW w AS (PARTITION BY account_number ORDER BY event_time))
SELECT account_number, min(event_time) AS burst_start, max(event_time) AS burst_end,
    count(*) AS total_transactions, sum(amount) AS total_amount
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY account_number ORDER BY event_time) AS burst
    FROM marked)
GROUP BY account_number, burst HAVING count(*) >= 5"""
