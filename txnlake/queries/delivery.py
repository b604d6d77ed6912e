"""Delivery monitoring queries for the feed operations team."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.models.late_arrival import score_arrivals
from txnlake.plans import delivery, estimates, gates
from txnlake.queries.shared_sql import LAYERS_SQL, OPEN_DEAD_LETTERS_SQL
from txnlake.sources.extract import Extract


def branch_sla_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count on-time, late and SLA-breaching records per day and branch."""
    extract = Extract(spark, sf_dir)
    return delivery.branch_service_levels(extract.layers, extract.branches)


BRANCH_SLA_REPORT_SQL = f"""
SELECT run_hour::DATE AS run_date, branch_id, branch_name,
    count(*) FILTER (latency_seconds <= 1800) AS normal_rows,
    count(*) FILTER (latency_seconds BETWEEN 1801 AND 7200) AS late_rows,
    count(*) FILTER (latency_seconds > 7200) AS missed_rows,
    coalesce(sum(amount) FILTER (latency_seconds > 7200), 0) AS missed_amount,
    (normal_rows + late_rows) / count(*) AS sla_share
FROM {LAYERS_SQL} l LEFT JOIN bank_branches USING (branch_id) GROUP BY 1, 2, 3"""


def latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact latency percentiles per day and region to evaluate the lateness thresholds."""
    return delivery.latency_distribution(Extract(spark, sf_dir).layers)


LATENCY_PERCENTILES_SQL = f"""
SELECT run_date, region, len(sorted) AS row_count, sorted[(row_count * 50 + 99) // 100] AS p50,
    sorted[(row_count * 95 + 99) // 100] AS p95, sorted[(row_count * 99 + 99) // 100] AS p99,
    sorted[-1] AS max_latency
FROM (
    SELECT run_hour::DATE AS run_date, region, list_sort(list(latency_seconds)) AS sorted
    FROM {LAYERS_SQL} GROUP BY 1, 2)"""


def late_capture_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of late-arriving rows captured by each lookback window."""
    return delivery.lookback_coverage(Extract(spark, sf_dir).layers)


LATE_CAPTURE_RATE_SQL = f"""
SELECT lookback_hours, count(lag) AS straggler_rows,
    count(*) FILTER (layer = 'dlq') AS dead_letter_rows,
    count(*) FILTER (layer = 'silver' AND lag <= lookback_hours) AS captured_rows,
    count(*) FILTER (layer = 'silver' AND lag > lookback_hours) AS missed_rows,
    captured_rows / nullif(straggler_rows, 0) AS capture_share
FROM (SELECT unnest([1, 2, 6, 24, 48, 72]) AS lookback_hours) windows LEFT JOIN (
    SELECT layer, date_diff('hour', date_trunc('hour', event_time), run_hour) AS lag
    FROM {LAYERS_SQL}) lags ON lag > 0
GROUP BY 1"""


def dlq_review_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each region's dead letters that never reached silver by descending absolute amount."""
    extract = Extract(spark, sf_dir)
    return delivery.review_queue(extract.dead_letters, extract.silver)


DLQ_REVIEW_QUEUE_SQL = f"""
SELECT transaction_id, region, branch_id, amount, event_time, latency_seconds, copies,
    row_number() OVER (PARTITION BY region ORDER BY abs(amount) DESC, transaction_id)
        AS queue_position
FROM {OPEN_DEAD_LETTERS_SQL}"""


def branch_feed_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find feed gaps of over two hours per branch and count the transactions each one delayed."""
    return delivery.feed_gaps(Extract(spark, sf_dir).layers)


BRANCH_FEED_GAPS_SQL = f"""
WITH gaps AS (
    SELECT branch_id, received_time AS gap_end,
        lag(received_time) OVER (PARTITION BY branch_id ORDER BY received_time) AS gap_start
    FROM {LAYERS_SQL} WHERE branch_id IS NOT NULL
    QUALIFY gap_end > gap_start + INTERVAL 2 HOUR)
SELECT g.branch_id, gap_start, gap_end,
    if(gap_end > gap_start + INTERVAL 4 HOUR, 'error', 'warn') AS severity,
    count(transaction_id) AS backlog_rows
FROM gaps g LEFT JOIN {LAYERS_SQL} l ON g.branch_id = l.branch_id
    AND event_time > gap_start AND event_time < gap_end AND received_time >= gap_end
GROUP BY 1, 2, 3"""


def run_volume_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each hour's stored row count with its baseline to detect truncated files."""
    return gates.run_volumes(Extract(spark, sf_dir).layers)


RUN_VOLUME_CHECK_SQL = f"""
WITH runs AS (SELECT run_hour, count(*) AS stored FROM {LAYERS_SQL} GROUP BY 1),
schedule AS (
    SELECT unnest(generate_series(min(run_hour), max(run_hour), INTERVAL 1 HOUR)) AS run_hour
    FROM runs)
SELECT s.run_hour, coalesce(r.stored, 0) AS row_count, median(earlier.stored) AS usual_rows,
    CASE WHEN r.stored IS NULL THEN 'MISSING' WHEN r.stored < usual_rows / 2 THEN 'SHORT'
        ELSE 'OK' END AS status
FROM schedule s LEFT JOIN runs r USING (run_hour)
LEFT JOIN runs earlier ON date_diff('hour', earlier.run_hour, s.run_hour) IN (168, 336, 504, 672)
GROUP BY s.run_hour, r.stored"""


def approx_heavy_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customers that account for at least one percent of a day's raw rows."""
    return estimates.find_heavy_hitter_customers(Extract(spark, sf_dir).bronze)


def late_arrival_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each new raw row's late-arrival probability with a model trained on earlier runs."""
    extract = Extract(spark, sf_dir)
    return score_arrivals(extract.layers, extract.bronze)
