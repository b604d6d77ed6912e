"""Queries for finance and the executive dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnlake.models.volume_forecast import forecast_week
from txnlake.plans import estimates, finance
from txnlake.plans.facts import hourly_totals
from txnlake.queries.shared_sql import (
    CALENDAR_SQL,
    CENTS_SQL,
    COUNTED_SQL,
    EVENT_DAY_SQL,
    IN_CALENDAR_SQL,
)
from txnlake.sources.extract import Extract


def kpi_by_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the hourly fact to the date dimension and aggregate by day of the week."""
    return finance.weekday_volume(hourly_totals(Extract(spark, sf_dir).silver))


KPI_BY_WEEKDAY_SQL = f"""
SELECT dayofweek(event_time)::INT AS day_of_week, dayname(event_time) AS day_name,
    isodow(event_time) > 5 AS is_weekend, count(DISTINCT event_time::DATE) AS active_days,
    count(*) AS total_transactions, sum(amount) AS total_amount,
    count(*) FILTER (record_status = 'LATE') AS late_records,
    total_amount / active_days AS avg_daily_amount
FROM {COUNTED_SQL} WHERE {IN_CALENDAR_SQL} GROUP BY 1, 2, 3"""


def kpi_by_calendar_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full date dimension with daily volume, so charts include days with no activity."""
    return finance.calendar_volume(hourly_totals(Extract(spark, sf_dir).silver))


KPI_BY_CALENDAR_DAY_SQL = f"""
SELECT date_day, year(date_day)::INT AS year, month(date_day)::INT AS month,
    day(date_day)::INT AS day, dayofweek(date_day)::INT AS day_of_week,
    weekofyear(date_day)::INT AS week_of_year, quarter(date_day)::INT AS quarter,
    dayname(date_day) AS day_name, isodow(date_day) > 5 AS is_weekend,
    count(DISTINCT hour(event_time)) AS active_hours, count(amount) AS total_transactions,
    coalesce(sum(amount), 0) AS total_amount
FROM {CALENDAR_SQL} calendar LEFT JOIN {COUNTED_SQL} s ON event_time::DATE = date_day
GROUP BY date_day"""


def finance_intraday_running(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly and day-to-date totals per region, filling in hours with no activity."""
    return finance.intraday_running(Extract(spark, sf_dir).silver)


FINANCE_INTRADAY_RUNNING_SQL = f"""
SELECT {EVENT_DAY_SQL} + to_hours(h) AS transaction_hour, region,
    count(*) FILTER (hour(event_time) = h) AS total_transactions,
    coalesce(sum({CENTS_SQL}) FILTER (hour(event_time) = h), 0) / 100 AS total_amount,
    count(*) FILTER (hour(event_time) <= h) AS running_transactions,
    coalesce(sum({CENTS_SQL}) FILTER (hour(event_time) <= h), 0) / 100 AS running_amount
FROM (SELECT *, unnest(range(24)) AS h FROM {COUNTED_SQL}) GROUP BY 1, 2"""


def kpi_week_over_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each region's daily revenue, rolling seven-day total and week-over-week change."""
    return finance.week_over_week(Extract(spark, sf_dir).silver)


KPI_WEEK_OVER_WEEK_SQL = f"""
WITH days AS (
    SELECT {EVENT_DAY_SQL} AS kpi_date, region, sum({CENTS_SQL}) AS cents
    FROM {COUNTED_SQL} GROUP BY 1, 2)
SELECT d.kpi_date, d.region, d.cents / 100 AS total_revenue,
    sum(e.cents) FILTER (e.kpi_date > d.kpi_date - INTERVAL 7 DAY) / 100 AS revenue_7d,
    sum(e.cents) FILTER (e.kpi_date = d.kpi_date - INTERVAL 7 DAY) / 100 AS prior_revenue,
    (total_revenue - prior_revenue) / nullif(abs(prior_revenue), 0) AS change_ratio
FROM days d JOIN days e
    ON d.region = e.region AND e.kpi_date BETWEEN d.kpi_date - INTERVAL 7 DAY AND d.kpi_date
GROUP BY d.kpi_date, d.region, d.cents"""


def kpi_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up dashboard totals by month, region and branch, including a bank-wide grand total."""
    return finance.drilldown(Extract(spark, sf_dir).silver)


KPI_DRILLDOWN_SQL = f"""
SELECT (3 - bit_count(grouping(kpi_month, region, branch_id)))::INT AS level,
    kpi_month, region, branch_id, count(*) AS total_transactions, sum(amount) AS total_revenue,
    count(DISTINCT customer_id) AS active_customers
FROM (SELECT *, date_trunc('month', event_time)::DATE AS kpi_month FROM {COUNTED_SQL})
GROUP BY ROLLUP (kpi_month, region, branch_id) HAVING count(*) > 0"""


def kpi_by_risk_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily volume by branch country and customer risk level."""
    extract = Extract(spark, sf_dir)
    return finance.volume_by_risk_level(
        extract.silver, extract.customers, extract.branches
    )


KPI_BY_RISK_LEVEL_SQL = f"""
SELECT {EVENT_DAY_SQL} AS kpi_date, coalesce(country, 'UNKNOWN') AS country,
    coalesce(risk_level, 'UNKNOWN') AS risk_level, count(*) AS total_transactions,
    sum(amount) AS total_revenue, max(amount) AS max_amount,
    count(DISTINCT customer_id) AS active_customers
FROM {COUNTED_SQL} s
LEFT JOIN bank_branches USING (branch_id) LEFT JOIN bank_customers USING (customer_id)
GROUP BY 1, 2, 3"""


def top_customers_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten customers by total amount for each day and region."""
    return finance.top_customers(Extract(spark, sf_dir).silver)


TOP_CUSTOMERS_BY_REGION_SQL = f"""
WITH totals AS (
    SELECT {EVENT_DAY_SQL} AS kpi_date, region, customer_id, count(*) AS total_transactions,
        sum({CENTS_SQL}) AS cents
    FROM {COUNTED_SQL} GROUP BY 1, 2, 3)
SELECT kpi_date, region,
    row_number() OVER (PARTITION BY kpi_date, region ORDER BY cents DESC, customer_id)::INT
        AS customer_rank,
    customer_id, total_transactions, cents / 100 AS total_amount,
    cents / nullif(whole, 0) AS revenue_share
FROM (SELECT *, sum(cents) OVER (PARTITION BY kpi_date, region) AS whole FROM totals)
WHERE customer_id IS NOT NULL QUALIFY customer_rank <= 10"""


def hourly_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how each hour's totals changed from first publication to their final values."""
    return finance.restatements(Extract(spark, sf_dir).silver)


HOURLY_RESTATEMENTS_SQL = f"""
SELECT transaction_hour,
    count(*) FILTER (waited <= 0) AS first_transactions,
    coalesce(sum(amount) FILTER (waited <= 0), 0) AS first_amount,
    count(*) FILTER (waited <= 2) AS deadline_transactions,
    coalesce(sum(amount) FILTER (waited <= 2), 0) AS deadline_amount,
    count(*) AS final_transactions, sum(amount) AS final_amount, max(run_hour) AS settled_run_hour
FROM (
    SELECT *, date_trunc('hour', event_time) AS transaction_hour,
        date_diff('hour', transaction_hour, run_hour) AS waited
    FROM {COUNTED_SQL})
GROUP BY 1"""


def kpi_morning_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the completeness of each day's KPIs at the 06:00 deadline the next morning."""
    return finance.morning_cutoff(Extract(spark, sf_dir).silver)


KPI_MORNING_CUTOFF_SQL = f"""
SELECT kpi_date, region,
    count(*) FILTER (in_time) AS reported_transactions,
    coalesce(sum(amount) FILTER (in_time), 0) AS reported_revenue,
    count(*) FILTER (NOT in_time) AS missed_transactions,
    coalesce(sum(amount) FILTER (NOT in_time), 0) AS missed_revenue,
    reported_transactions / count(*) AS completeness
FROM (
    SELECT *, {EVENT_DAY_SQL} AS kpi_date, date_diff('hour', kpi_date, run_hour) < 30 AS in_time
    FROM {COUNTED_SQL})
GROUP BY 1, 2"""


def approx_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day active customers per region."""
    return estimates.estimate_active_customers(Extract(spark, sf_dir).silver)


def hourly_volume_forecast(
    spark: SparkSession, sf_dir: str, start: datetime = datetime(2024, 1, 29)
) -> DataFrame:
    """Forecast a week of hourly counts per region, using the three weeks beginning at ``start``."""
    return forecast_week(Extract(spark, sf_dir).silver, start)
