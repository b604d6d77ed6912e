"""Queries that load fact tables incrementally from point-in-time snapshots of silver."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.times import timestamp
from txnlake.jobs.incremental import (
    append_above_mark,
    fact_table,
    refresh_lookback,
    upsert_changes,
    upserted_table,
)
from txnlake.plans.facts import DAILY_CUSTOMERS, HOURLY, FactSpec
from txnlake.plans.finance import high_water_mark_losses
from txnlake.queries.shared_sql import COUNTED_SQL, daily_fact_sql, hourly_fact_sql
from txnlake.settings import LOOKBACK
from txnlake.sources.extract import Extract
from txnlake.sources.lake import Lake

# Cutoff times for the first two loads; the third load reads all of silver.
LOAD_TIMES = (datetime(2024, 2, 7, 12), datetime(2024, 2, 21, 12))
# Times of the initial build and the subsequent nightly refreshes.
REFRESH_TIMES = tuple(datetime(2024, 2, day) for day in (23, 24, 25, 26))

_LOAD_NO_SQL = """CASE WHEN run_hour < '2024-02-07 12:00' THEN 1
    WHEN run_hour < '2024-02-21 12:00' THEN 2 ELSE 3 END"""


def _silver_snapshots(
    spark: SparkSession, sf_dir: str, times: Sequence[datetime]
) -> list[DataFrame]:
    """Return a silver snapshot as of each cutoff in ``times``, followed by the full table."""
    silver = Extract(spark, sf_dir).silver
    return [
        *(silver.filter(F.col("run_hour") < timestamp(cutoff)) for cutoff in times),
        silver,
    ]


def _run_incremental_append(
    spark: SparkSession, sf_dir: str, fact: FactSpec
) -> DataFrame:
    table = fact_table(Lake.scratch(spark), fact)
    for silver in _silver_snapshots(spark, sf_dir, LOAD_TIMES):
        append_above_mark(table, fact, silver)
    return table.read()


def _incremental_append_sql(fact_sql: Callable[[str], str], period: str) -> str:
    first_sql, second_sql, third_sql = (
        fact_sql(f"(FROM {COUNTED_SQL} WHERE {_LOAD_NO_SQL} <= {load_no})")
        for load_no in (1, 2, 3)
    )
    return f"""
    WITH one AS ({first_sql}),
    two AS (FROM one UNION ALL FROM ({second_sql}) WHERE {period} > (SELECT max({period}) FROM one))
    FROM two UNION ALL FROM ({third_sql}) WHERE {period} > (SELECT max({period}) FROM two)"""


def _run_incremental_upsert(
    spark: SparkSession, sf_dir: str, fact: FactSpec
) -> DataFrame:
    table = upserted_table(Lake.scratch(spark), fact)
    loads = list(enumerate(_silver_snapshots(spark, sf_dir, LOAD_TIMES), start=1))
    for load_no, silver in [*loads, loads[-1]]:
        upsert_changes(table, fact, silver, load_no)
    return table.read()


def incremental_append_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hourly fact table after three high-water mark appends."""
    return _run_incremental_append(spark, sf_dir, HOURLY)


INCREMENTAL_APPEND_HOURLY_SQL = _incremental_append_sql(
    hourly_fact_sql, "transaction_hour"
)


def incremental_append_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily customer fact table after three high-water mark appends."""
    return _run_incremental_append(spark, sf_dir, DAILY_CUSTOMERS)


INCREMENTAL_APPEND_DAILY_SQL = _incremental_append_sql(
    daily_fact_sql, "transaction_date"
)


def incremental_upsert_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hourly fact table after three upserts and a rerun of the last one."""
    return _run_incremental_upsert(spark, sf_dir, HOURLY)


INCREMENTAL_UPSERT_HOURLY_SQL = hourly_fact_sql(more=f"max({_LOAD_NO_SQL}) AS load_no")


def incremental_upsert_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily customer fact table after three upserts and a rerun of the last one."""
    return _run_incremental_upsert(spark, sf_dir, DAILY_CUSTOMERS)


INCREMENTAL_UPSERT_DAILY_SQL = daily_fact_sql(more=f"max({_LOAD_NO_SQL}) AS load_no")


def lookback_reprocess(
    spark: SparkSession, sf_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the hourly fact table after an initial build and three nightly lookback refreshes."""
    initial_snapshot, *later_snapshots = _silver_snapshots(
        spark, sf_dir, REFRESH_TIMES[:-1]
    )
    table = fact_table(Lake.scratch(spark), HOURLY).overwrite(
        HOURLY.build(initial_snapshot)
    )
    for refresh_time, silver in zip(REFRESH_TIMES[1:], later_snapshots):
        refresh_lookback(table, HOURLY, silver, refresh_time, lookback)
    return table.read()


# Each hour reflects the rows available to the last refresh that recomputed it.
LOOKBACK_REPROCESS_SQL = hourly_fact_sql(f"""(
    SELECT * FROM {COUNTED_SQL}
    WHERE CASE WHEN event_time >= '2024-02-24' THEN true
        WHEN event_time >= '2024-02-23' THEN run_hour < '2024-02-25'
        WHEN event_time >= '2024-02-22' THEN run_hour < '2024-02-24'
        ELSE run_hour < '2024-02-23' END)""")


def append_drift_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the data that hourly high-water mark loads would miss, by transaction hour."""
    return high_water_mark_losses(Extract(spark, sf_dir).silver)


APPEND_DRIFT_AUDIT_SQL = f"""
WITH counted AS (SELECT *, date_trunc('hour', event_time) AS transaction_hour FROM {COUNTED_SQL}),
debuts AS (SELECT transaction_hour, min(run_hour) AS first_run FROM counted GROUP BY 1),
added AS (
    SELECT * FROM debuts d WHERE NOT EXISTS (
        SELECT 1 FROM debuts e
        WHERE e.first_run < d.first_run AND e.transaction_hour > d.transaction_hour))
SELECT transaction_hour, count(*) AS full_transactions,
    count(*) FILTER (run_hour = first_run) AS stored_transactions,
    coalesce(sum(amount) FILTER (run_hour IS DISTINCT FROM first_run), 0) AS lost_amount
FROM counted LEFT JOIN added USING (transaction_hour) GROUP BY 1"""
