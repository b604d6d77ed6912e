"""DuckDB SQL fragments shared by the query modules."""

COUNTED_SQL = (
    "(SELECT * FROM silver_transactions WHERE record_status IN ('NORMAL', 'LATE'))"
)

LAYERS_SQL = """(
    SELECT *, 'silver' AS layer FROM silver_transactions
    UNION ALL SELECT *, 'dlq' FROM dlq_transactions)"""

CURRENT_COPIES_SQL = """(
    SELECT * FROM silver_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_time DESC, run_hour DESC) = 1)"""

OPEN_DEAD_LETTERS_SQL = f"""(
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies
    FROM dlq_transactions
    WHERE transaction_id NOT IN (SELECT transaction_id FROM {COUNTED_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_time DESC, run_hour DESC) = 1)"""

EVENT_DAY_SQL = "event_time::DATE::TIMESTAMP"
CENTS_SQL = "round(amount * 100)::BIGINT"
CALENDAR_SQL = "(SELECT DATE '2024-01-01' + range::INT AS date_day FROM range(730))"
IN_CALENDAR_SQL = "event_time::DATE BETWEEN DATE '2024-01-01' AND DATE '2025-12-30'"

LATENCY_SQL = """date_diff(
    'second', date_trunc('second', event_time), date_trunc('second', received_time))"""

STATUS_SQL = f"""CASE
    WHEN {LATENCY_SQL} <= 1800 THEN 'NORMAL' WHEN {LATENCY_SQL} <= 7200 THEN 'LATE'
    ELSE 'DEAD_LETTER' END"""

LAYER_SQL = "CASE record_status WHEN 'DEAD_LETTER' THEN 'dlq' ELSE 'silver' END"

COMPLETE_SQL = """transaction_id IS NOT NULL AND event_time IS NOT NULL
    AND received_time IS NOT NULL AND NOT isnan(amount)"""


def latest_raw_sql(
    source: str = "bronze_transactions", key: str = "run_hour, transaction_id"
) -> str:
    """Build SQL that deduplicates raw rows, keeping the latest complete record per key."""
    return f"""(
    SELECT * FROM {source} WHERE {COMPLETE_SQL}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY
        received_time DESC, event_time DESC, amount DESC, customer_id DESC NULLS LAST,
        customer_name DESC NULLS LAST, account_number DESC NULLS LAST, branch_id DESC NULLS LAST,
        region DESC NULLS LAST, transaction_type DESC NULLS LAST, run_hour DESC) = 1)"""


def silver_rules_sql(source: str) -> str:
    """Build SQL that fills nulls, classifies latency and masks PII in raw rows."""
    return f"""(
    SELECT transaction_id, customer_id, sha256(coalesce(customer_name, 'UNKNOWN')) AS customer_name,
        sha256(account_number) AS account_number, branch_id, coalesce(region, 'UNKNOWN') AS region,
        amount, coalesce(transaction_type, 'UNKNOWN') AS transaction_type, event_time,
        received_time, {LATENCY_SQL} AS latency_seconds, {STATUS_SQL} AS record_status, run_hour
    FROM {source})"""


def run_metrics_sql(source: str = "bronze_transactions") -> str:
    """Build SQL for each run hour's row counts and amounts by processing outcome."""
    return f"""
    WITH runs AS (
        SELECT run_hour, count(*) AS bronze_rows, count(*) FILTER ({COMPLETE_SQL}) AS complete
        FROM {source} GROUP BY 1)
    SELECT run_hour, bronze_rows, bronze_rows - complete AS dropped_rows,
        complete - count(transaction_id) AS duplicate_rows,
        count(*) FILTER (record_status = 'NORMAL') AS normal_rows,
        count(*) FILTER (record_status = 'LATE') AS late_rows,
        count(*) FILTER (record_status = 'DEAD_LETTER') AS dead_letter_rows,
        coalesce(sum(amount) FILTER (record_status != 'DEAD_LETTER'), 0) AS silver_amount,
        coalesce(sum(amount) FILTER (record_status = 'DEAD_LETTER'), 0) AS dead_letter_amount
    FROM runs LEFT JOIN {silver_rules_sql(latest_raw_sql(source))} kept USING (run_hour)
    GROUP BY run_hour, bronze_rows, complete"""


CLEANED_BRONZE_SQL = silver_rules_sql(latest_raw_sql())
ARCHIVE_RECORDS_SQL = silver_rules_sql(latest_raw_sql("bronze_archive"))

# Expected amount (from bronze) versus stored amount, by run hour, layer and transaction ID.
MATCHED_ROWS_SQL = f"""(
    SELECT run_hour, layer, d.amount AS due, s.amount AS held
    FROM (SELECT *, {LAYER_SQL} AS layer FROM {ARCHIVE_RECORDS_SQL}) d
    FULL JOIN {LAYERS_SQL} s USING (run_hour, layer, transaction_id))"""

_DEBITS_AND_CREDITS_SQL = """
    coalesce(sum(amount) FILTER (transaction_type = 'DEBIT'), 0) AS total_debits,
    coalesce(sum(amount) FILTER (transaction_type = 'CREDIT'), 0) AS total_credits"""


def hourly_fact_sql(source: str = COUNTED_SQL, more: str = "") -> str:
    """Build SQL for the hourly fact over ``source``, with extra columns from ``more``."""
    return f"""
    SELECT date_trunc('hour', event_time) AS transaction_hour, count(*) AS total_transactions,
        sum(amount) AS total_amount, avg(amount) AS avg_amount, {_DEBITS_AND_CREDITS_SQL},
        count(*) FILTER (record_status = 'LATE') AS late_records, {more}
    FROM {source} GROUP BY 1"""


def daily_fact_sql(source: str = COUNTED_SQL, more: str = "") -> str:
    """Build SQL for the daily customer fact over ``source``, with extra columns from ``more``."""
    return f"""
    SELECT {EVENT_DAY_SQL} AS transaction_date, customer_id, count(*) AS total_transactions,
        sum(amount) AS total_amount, avg(amount) AS avg_amount, max(amount) AS max_amount,
        count(*) FILTER (latency_seconds > 1800) AS late_count, {more}
    FROM {source} GROUP BY 1, 2"""


def kpi_fact_sql(source: str = COUNTED_SQL) -> str:
    """Build SQL for the executive KPIs over the reportable rows of ``source``."""
    return f"""
    SELECT {EVENT_DAY_SQL} AS kpi_date, region, count(*) AS total_transactions,
        sum(amount) AS total_revenue, avg(amount) AS avg_transaction_value,
        {_DEBITS_AND_CREDITS_SQL}
    FROM {source} WHERE record_status IN ('NORMAL', 'LATE') GROUP BY 1, 2"""
