"""Queries for the risk team."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from txnlake.models.anomalies import score_transactions
from txnlake.models.risk_level import score_customers
from txnlake.models.segments import segment_customers
from txnlake.plans import accounts, estimates, links
from txnlake.queries.shared_sql import CENTS_SQL, COUNTED_SQL, CURRENT_COPIES_SQL
from txnlake.sources.extract import Extract

_POSTINGS_SQL = f"(SELECT * FROM {CURRENT_COPIES_SQL} WHERE account_number IS NOT NULL)"

_LINKS_SQL = """
uses AS (
    SELECT DISTINCT customer_id, account_number FROM silver_transactions
    WHERE customer_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM uses a JOIN uses b USING (account_number)),
reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM uses
    UNION SELECT r.customer_id, l.other FROM reach r JOIN links l ON r.other = l.customer_id),
linked AS (
    SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1)"""


def masked_key_join(spark: SparkSession, sf_dir: str, salt: str = "") -> DataFrame:
    """Join the account master to transactions on the masked number and aggregate per account."""
    extract = Extract(spark, sf_dir)
    return accounts.account_usage(extract.silver, extract.accounts, salt)


MASKED_KEY_JOIN_SQL = f"""
SELECT sha256(a.account_number) AS masked_account, a.customer_id AS owner_id,
    count(transaction_id) AS total_transactions, coalesce(sum(amount), 0) AS total_amount,
    count(*) FILTER (s.customer_id != a.customer_id) AS by_others
FROM bank_accounts a LEFT JOIN {COUNTED_SQL} s ON s.account_number = sha256(a.account_number)
GROUP BY 1, 2"""


def account_daily_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each account's daily credits, debits and running net flow."""
    return accounts.daily_positions(Extract(spark, sf_dir).silver)


ACCOUNT_DAILY_POSITION_SQL = f"""
SELECT account_number, position_date, credits / 100 AS total_credits, debits / 100 AS total_debits,
    sum(credits - debits) OVER (PARTITION BY account_number ORDER BY position_date) / 100
        AS running_net
FROM (
    SELECT account_number, event_time::DATE AS position_date,
        sum(if(transaction_type = 'CREDIT', {CENTS_SQL}, 0)) AS credits,
        sum(if(transaction_type = 'DEBIT', {CENTS_SQL}, 0)) AS debits
    FROM {_POSTINGS_SQL} GROUP BY 1, 2)"""


def suspicious_account_summary(
    spark: SparkSession,
    sf_dir: str,
    history_days: int = 14,
    min_active_days: int = 3,
    factor: float = 5,
) -> DataFrame:
    """Find accounts whose daily volume exceeds ``factor`` times their trailing baseline."""
    silver = Extract(spark, sf_dir).silver
    return accounts.unusual_days(silver, history_days, min_active_days, factor)


SUSPICIOUS_ACCOUNT_SUMMARY_SQL = f"""
WITH days AS (
    SELECT event_time::DATE AS summary_date, account_number, count(*) AS total_transactions,
        sum(abs({CENTS_SQL})) AS cents, max(abs(amount)) AS max_amount
    FROM {_POSTINGS_SQL} GROUP BY 1, 2)
SELECT d.summary_date, d.account_number, d.total_transactions, d.cents / 100 AS volume,
    d.max_amount, count(*) AS baseline_days, avg(e.cents) / 100 AS baseline_volume
FROM days d JOIN days e
    ON d.account_number = e.account_number AND d.summary_date - e.summary_date BETWEEN 1 AND 14
GROUP BY 1, 2, 3, 5, d.cents HAVING count(*) >= 3 AND d.cents * count(*) > 5 * sum(e.cents)"""


def account_velocity(
    spark: SparkSession,
    sf_dir: str,
    window: timedelta = timedelta(minutes=10),
    limit: int = 5,
) -> DataFrame:
    """Return daily alerts for accounts with at least ``limit`` transactions within ``window``."""
    return accounts.velocity_alerts(Extract(spark, sf_dir).silver, window, limit)


ACCOUNT_VELOCITY_SQL = f"""
SELECT account_number, event_time::DATE AS alert_date, velocity AS peak_transactions,
    event_time AS peak_time
FROM (
    SELECT *, count(*) OVER (PARTITION BY account_number ORDER BY epoch_us(event_time)
        RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS velocity
    FROM {_POSTINGS_SQL})
WHERE velocity >= 5
QUALIFY row_number() OVER (
    PARTITION BY account_number, alert_date ORDER BY velocity DESC, event_time) = 1"""


def double_charges(
    spark: SparkSession, sf_dir: str, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find duplicate debits that have different transaction IDs and are at most ``within`` apart."""
    return accounts.find_duplicate_debits(Extract(spark, sf_dir).silver, within)


DOUBLE_CHARGES_SQL = f"""
SELECT transaction_id, lag(transaction_id) OVER w AS previous_id, account_number, amount,
    event_time, (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS gap_seconds
FROM {_POSTINGS_SQL} WHERE transaction_type = 'DEBIT' AND amount > 0
WINDOW w AS (PARTITION BY account_number, amount ORDER BY event_time, transaction_id)
QUALIFY gap_seconds <= 60"""


def linked_customer_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of customers linked by shared accounts."""
    return links.customer_groups(Extract(spark, sf_dir).silver)


LINKED_CUSTOMER_GROUPS_SQL = f"WITH RECURSIVE {_LINKS_SQL} SELECT * FROM linked"


def high_risk_link_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the shared-account hops from a customer to the nearest customer rated HIGH."""
    extract = Extract(spark, sf_dir)
    return links.distance_to_high_risk(extract.silver, extract.customers)


HIGH_RISK_LINK_DISTANCE_SQL = f"""
WITH RECURSIVE {_LINKS_SQL},
walks(customer_id, hops, nearest_source_id, group_size) AS (
    SELECT customer_id, 0, customer_id, group_size
    FROM linked JOIN bank_customers USING (customer_id) WHERE risk_level = 'HIGH'
    UNION SELECT other, hops + 1, nearest_source_id, group_size
    FROM walks JOIN links USING (customer_id) WHERE hops < group_size)
SELECT customer_id, hops, nearest_source_id FROM walks
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY hops, nearest_source_id) = 1"""


def approx_amount_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate amount percentiles by region and transaction type, for setting review thresholds."""
    return estimates.estimate_amount_percentiles(Extract(spark, sf_dir).silver)


def risk_level_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each active customer's probability of a HIGH rating from behavioural features only."""
    extract = Extract(spark, sf_dir)
    return score_customers(extract.silver, extract.customers)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into five segments."""
    return segment_customers(Extract(spark, sf_dir).silver)


def transaction_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score and rank it within its day for review."""
    return score_transactions(Extract(spark, sf_dir).silver)
