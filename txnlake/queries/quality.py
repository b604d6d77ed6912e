"""Data quality queries for bronze, silver and the dead-letter queue."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.plans import feed_audits, silver_audits
from txnlake.plans.column_tests import find_duplicate_keys
from txnlake.plans.gates import freshness_history
from txnlake.plans.staging import staging_views
from txnlake.queries.shared_sql import (
    IN_CALENDAR_SQL,
    LATENCY_SQL,
    LAYERS_SQL,
    STATUS_SQL,
)
from txnlake.schema import RAW_COLUMNS, REQUIRED_COLUMNS
from txnlake.sources.extract import Extract


def source_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the age and freshness status of the latest silver data at the end of each hour."""
    return freshness_history(Extract(spark, sf_dir).silver)


SOURCE_FRESHNESS_SQL = """
WITH runs AS (SELECT run_hour, max(received_time) AS newest FROM silver_transactions GROUP BY 1),
checks AS (
    SELECT unnest(generate_series(min(run_hour), max(run_hour), INTERVAL 1 HOUR)) + INTERVAL 1 HOUR
        AS checked_at
    FROM runs)
SELECT checked_at, max(newest) AS max_received_time,
    date_diff('second', date_trunc('second', max_received_time), checked_at) AS age_seconds,
    CASE WHEN age_seconds > 14400 THEN 'error' WHEN age_seconds > 7200 THEN 'warn' ELSE 'pass' END
        AS status
FROM checks JOIN runs ON run_hour < checked_at GROUP BY checked_at"""


def bronze_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing and distinct values in each raw column per day."""
    return feed_audits.profile_columns(Extract(spark, sf_dir).bronze)


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT run_hour::DATE AS run_date, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS missing_count, count(DISTINCT {name}) AS distinct_count,
        missing_count = 0 OR {name not in REQUIRED_COLUMNS} AS passed
    FROM (SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM bronze_transactions)
    GROUP BY 1"""
    for name in RAW_COLUMNS
)


def retry_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions resent by upstream and list the columns that differ between duplicates."""
    return feed_audits.find_resent_transactions(Extract(spark, sf_dir).bronze)


_DIFFERING_SQL = ", ".join(
    f"if(count(DISTINCT [{n}]) > 1, '{n}', NULL)" for n in RAW_COLUMNS[1:-1]
)

RETRY_CONFLICTS_SQL = f"""
SELECT transaction_id, count(*) AS copies, count(DISTINCT run_hour) AS file_count,
    min(received_time) AS first_received, max(received_time) AS last_received,
    concat_ws(',', {_DIFFERING_SQL}) AS differing_columns
FROM bronze_transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING copies > 1"""


def dq_unique_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate keys that fail the uniqueness tests on the staging views."""
    return find_duplicate_keys(staging_views(Extract(spark, sf_dir).silver))


DQ_UNIQUE_FAILURES_SQL = """
SELECT model, key_value, count(*) AS row_count FROM (
    SELECT 'stg_transactions' AS model, transaction_id AS key_value FROM silver_transactions
    UNION ALL SELECT 'stg_customers', customer_id
        FROM (SELECT DISTINCT customer_id, customer_name, region FROM silver_transactions)
    UNION ALL SELECT 'stg_branches', branch_id
        FROM (SELECT DISTINCT branch_id, region FROM silver_transactions))
GROUP BY 1, 2 HAVING count(key_value) > 1"""


def dq_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transaction types and record statuses that are not among the accepted values."""
    return silver_audits.find_unaccepted_values(Extract(spark, sf_dir).silver)


DQ_ACCEPTED_VALUES_SQL = """
SELECT column_name, bad_value, count(*) AS row_count, sum(amount) AS total_amount,
    min(run_hour) AS first_run_hour, max(run_hour) AS last_run_hour
FROM (
    SELECT 'transaction_type' AS column_name, transaction_type AS bad_value, *
    FROM silver_transactions WHERE transaction_type NOT IN ('DEBIT', 'CREDIT', 'UNKNOWN')
    UNION ALL SELECT 'record_status', record_status, *
    FROM silver_transactions WHERE record_status NOT IN ('NORMAL', 'LATE', 'DEAD_LETTER'))
GROUP BY 1, 2"""


def dq_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orphaned foreign keys in silver."""
    extract = Extract(spark, sf_dir)
    return silver_audits.find_orphan_keys(
        extract.silver, extract.customers, extract.branches
    )


DQ_RELATIONSHIPS_SQL = f"""
SELECT relationship, missing_key, count(*) AS row_count FROM (
    SELECT 'customer' AS relationship, customer_id::VARCHAR AS missing_key
    FROM silver_transactions ANTI JOIN bank_customers USING (customer_id)
    UNION ALL SELECT 'branch', branch_id::VARCHAR
    FROM silver_transactions ANTI JOIN bank_branches USING (branch_id)
    UNION ALL SELECT 'date', event_time::DATE::VARCHAR
    FROM silver_transactions WHERE NOT {IN_CALENDAR_SQL})
WHERE missing_key IS NOT NULL GROUP BY 1, 2"""


def dq_split_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records whose stored latency, status or layer is inconsistent with their timestamps."""
    return silver_audits.find_misrouted_records(Extract(spark, sf_dir).layers)


DQ_SPLIT_AUDIT_SQL = f"""
SELECT layer, transaction_id, run_hour,
    {LATENCY_SQL} AS expected_latency, {STATUS_SQL} AS expected_status,
    latency_seconds != expected_latency AS wrong_latency,
    record_status != expected_status AS wrong_status,
    (expected_status = 'DEAD_LETTER') != (layer = 'dlq') AS wrong_layer,
    count(DISTINCT layer) OVER (PARTITION BY transaction_id, run_hour) = 2 AS in_both_layers
FROM {LAYERS_SQL}
QUALIFY wrong_latency OR wrong_status OR wrong_layer OR in_both_layers"""


def pii_leak_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find run hours that contain unmasked customer names or account numbers."""
    return silver_audits.find_unmasked_pii_hours(Extract(spark, sf_dir).layers)


PII_LEAK_AUDIT_SQL = f"""
SELECT layer, run_hour, count(*) AS row_count,
    count(*) FILTER (NOT regexp_full_match(customer_name, '[0-9a-f]{{64}}')) AS exposed_names,
    count(*) FILTER (NOT regexp_full_match(account_number, '[0-9a-f]{{64}}')) AS exposed_accounts
FROM {LAYERS_SQL} GROUP BY 1, 2 HAVING exposed_names + exposed_accounts > 0"""
