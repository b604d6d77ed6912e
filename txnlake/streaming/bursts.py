"""Sessionize a stream of silver rows into bursts of activity per masked account.

A row arriving days late can still extend a burst or merge two, so Spark's session windows could
never close. Instead, every contiguous span of activity is stored, regardless of size. Spans are
split at midnight, so a micro-batch rewrites only the daily partitions it touches, and even the
most skewed account sends at most one day of time buckets to a task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txnlake.functions.money import money_sum
from txnlake.functions.times import DAY, day_start
from txnlake.operators.timelines import merge_spans, aggregate_time_buckets
from txnlake.plans.staging import filter_reportable
from txnlake.session import cached
from txnlake.sources.lake import Lake
from txnlake.sources.layouts import CalendarLayout
from txnlake.sources.updater import PartitionUpdater
from txnlake.streaming.runner import for_each_batch

_ACCOUNT_DAY_KEYS = ["account_number", "event_day"]
_AGGREGATIONS = {"total_transactions": F.sum, "total_amount": money_sum}


class BurstTracker:
    """Tracks bursts separated by at least ``gap``. Do not change ``gap`` for an existing table."""

    def __init__(self, lake: Lake, gap: timedelta = timedelta(minutes=5)) -> None:
        self._gap = gap
        self.spans = lake.table(
            "account_activity",
            "account_number string, event_day timestamp_ntz, span_start timestamp_ntz, "
            "span_end timestamp_ntz, total_transactions bigint, total_amount double",
            CalendarLayout("event_day", "day"),
        )

    def follow(self, silver: DataFrame) -> DataStreamWriter:
        """Return a writer that merges each micro-batch into the stored spans exactly once."""
        valid_df = filter_reportable(silver).filter(F.col("account_number").isNotNull())
        events_df = valid_df.select("account_number", "event_time", "amount")
        return for_each_batch(events_df, self._merge, self.spans.progress_path)

    def bursts(self, min_transactions: int = 5) -> DataFrame:
        """Return bursts with at least ``min_transactions``, including those still open."""
        spans = self.spans.read()
        midnight = F.col("event_day")
        near_day_start = F.col("span_start") - midnight < self._gap
        near_day_end = midnight + DAY - F.col("span_end") < self._gap
        near_boundary = near_day_start | near_day_end
        merged_spans = merge_spans(
            spans.filter(near_boundary), ["account_number"], self._gap, _AGGREGATIONS
        )
        return (
            merged_spans.unionByName(spans.filter(~near_boundary).drop("event_day"))
            .filter(F.col("total_transactions") >= min_transactions)
            .withColumnsRenamed({"span_start": "burst_start", "span_end": "burst_end"})
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        updater = PartitionUpdater(self.spans)
        step_id = f"batch-{batch_id}"
        if updater.has_applied(step_id):
            return
        df = batch_df.withColumn("event_day", day_start("event_time"))
        aggs = F.count("*").alias("total_transactions"), money_sum("amount").alias(
            "total_amount"
        )
        with cached(
            aggregate_time_buckets(
                df, _ACCOUNT_DAY_KEYS, "event_time", self._gap, *aggs
            )
        ) as buckets:
            partitions = self.spans.folders_of(buckets)
            spans = self.spans.read_folders(partitions).unionByName(buckets)
            updater.rewrite(
                merge_spans(spans, _ACCOUNT_DAY_KEYS, self._gap, _AGGREGATIONS),
                partitions,
                step_id,
            )
