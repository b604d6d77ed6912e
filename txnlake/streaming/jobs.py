"""Streaming jobs that read an extract's tables and write to their own tables in a lake.

The extract's tables are append-only folders. Each job stores its checkpoint alongside its output,
so it resumes where it left off, and any of the jobs can share a lake.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from txnlake.jobs.incremental import streamed_table
from txnlake.plans.facts import DAILY_CUSTOMERS, EXECUTIVE_KPIS, HOURLY
from txnlake.schema import DEAD_LETTER_SCHEMA, SILVER_SCHEMA
from txnlake.settings import SilverRules
from txnlake.sources.extract import Extract
from txnlake.sources.lake import Lake, union_layers
from txnlake.sources.layouts import BY_RUN_DAY
from txnlake.streaming.alerts import high_risk_alerts
from txnlake.streaming.bursts import BurstTracker
from txnlake.streaming.corrections import (
    apply_kpi_corrections,
    latest_records_table,
    upsert_latest_records,
)
from txnlake.streaming.facts import aggregate_in_state, aggregate_in_table
from txnlake.streaming.ingest import route_by_lateness
from txnlake.streaming.settlement import DeadLetterReconciler

_BRONZE = "bronze_transactions"
_SILVER = "silver_transactions"
_DEAD_LETTERS = "dlq_transactions"


@dataclass(frozen=True)
class StreamJob:
    """The stream writers to run together, and a function that reads their current output."""

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]


def lateness(
    source: Extract, lake: Lake, rules: SilverRules = SilverRules()
) -> StreamJob:
    """Mask raw rows and route them to the silver or dead-letter table."""
    silver = lake.table("streamed/silver", SILVER_SCHEMA, BY_RUN_DAY)
    dead_letters = lake.table("streamed/dlq", DEAD_LETTER_SCHEMA, BY_RUN_DAY)
    writers = route_by_lateness(source.stream(_BRONZE), silver, dead_letters, rules)
    return StreamJob(writers, lambda: union_layers(silver.read(), dead_letters.read()))


def dedup(source: Extract, lake: Lake) -> StreamJob:
    """Deduplicate raw records, keeping the latest for each transaction."""
    latest_table = latest_records_table(lake)
    return StreamJob(
        [upsert_latest_records(source.stream(_BRONZE), latest_table)], latest_table.read
    )


def hourly(source: Extract, lake: Lake) -> StreamJob:
    """Maintain the hourly fact table."""
    table = streamed_table(lake, HOURLY)
    return StreamJob(
        [aggregate_in_state(source.stream(_SILVER), table, HOURLY)], table.read
    )


def daily_customers(source: Extract, lake: Lake) -> StreamJob:
    """Maintain the daily customer fact table."""
    table = streamed_table(lake, DAILY_CUSTOMERS)
    writer = aggregate_in_table(source.stream(_SILVER), table, DAILY_CUSTOMERS)
    return StreamJob([writer], table.read)


def kpi_corrections(
    source: Extract, lake: Lake, rules: SilverRules = SilverRules()
) -> StreamJob:
    """Maintain the executive KPIs over the latest raw records."""
    # This table tracks which records the KPIs already include, so ``dedup`` must not share it.
    latest_table = latest_records_table(lake, "bronze_latest_for_kpis")
    kpis = streamed_table(lake, EXECUTIVE_KPIS)
    writer = apply_kpi_corrections(
        source.stream(_BRONZE), latest_table, kpis, rules.lateness
    )
    return StreamJob([writer], kpis.read)


def alerts(source: Extract, lake: Lake) -> StreamJob:
    """Append an alert for each large transaction by a high-risk customer."""
    alerts_df = high_risk_alerts(
        source.stream(_SILVER), source.customers, source.branches
    )
    table = lake.table("alerts", alerts_df.schema)
    return StreamJob([table.stream_writer(alerts_df)], table.read)


def dlq_match(source: Extract, lake: Lake) -> StreamJob:
    """Reconcile dead letters with their matching silver rows."""
    reconciler = DeadLetterReconciler(lake)
    writer = reconciler.follow(source.stream(_DEAD_LETTERS), source.stream(_SILVER))
    return StreamJob([writer], reconciler.pairs)


def bursts(source: Extract, lake: Lake) -> StreamJob:
    """Track each account's bursts of activity."""
    tracker = BurstTracker(lake)
    return StreamJob([tracker.follow(source.stream(_SILVER))], tracker.bursts)


# Each takes an extract and a lake; those that classify or mask raw rows also take ``rules``.
STREAM_JOBS: dict[str, Callable[..., StreamJob]] = {
    "lateness": lateness,
    "dedup": dedup,
    "hourly": hourly,
    "daily_customers": daily_customers,
    "kpi_corrections": kpi_corrections,
    "alerts": alerts,
    "dlq_match": dlq_match,
    "bursts": bursts,
}
