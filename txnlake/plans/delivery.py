"""Feed delivery reports: service levels, latency, outages and unresolved dead letters.

``layers`` is the union of silver and dead letters, as returned by ``union_layers``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.lateness import classify_latency
from txnlake.functions.money import money_sum
from txnlake.functions.times import HOUR, day_number, to_ticks
from txnlake.operators.joins import lookup_join
from txnlake.operators.percentiles import exact_percentiles
from txnlake.operators.ranking import add_row_number
from txnlake.operators.timelines import find_gaps
from txnlake.plans.staging import filter_reportable, get_latest_transactions
from txnlake.schema import DEAD_LETTER, LATE, NORMAL, SILVER_LAYER
from txnlake.settings import FreshnessThresholds, LatenessThresholds
from txnlake.sources.scratch import materialize


def branch_service_levels(
    layers: DataFrame,
    branches: DataFrame,
    thresholds: LatenessThresholds = LatenessThresholds(),
) -> DataFrame:
    """Count on-time, late and missed-SLA records per run date and branch, using stored latency."""
    status = classify_latency("latency_seconds", thresholds)
    metrics = {
        "normal_rows": F.count_if(status == NORMAL),
        "late_rows": F.count_if(status == LATE),
        "missed_rows": F.count_if(status == DEAD_LETTER),
        "missed_amount": money_sum("amount", where=status == DEAD_LETTER),
        "sla_share": F.count_if(status != DEAD_LETTER) / F.count("*"),
    }
    return (
        layers.groupBy(F.to_date("run_hour").alias("run_date"), "branch_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(branches.select("branch_id", "branch_name"), "branch_id", "left")
        .select("run_date", "branch_id", "branch_name", *metrics)
    )


def latency_distribution(layers: DataFrame) -> DataFrame:
    """Compute the exact p50, p95, p99 and maximum latency per run date and region."""
    with_run_date = layers.withColumn("run_date", F.to_date("run_hour"))
    percentiles = exact_percentiles(
        with_run_date, ["run_date", "region"], "latency_seconds", [50, 95, 99, 100]
    )
    return percentiles.withColumnRenamed("p100", "max_latency")


def lookback_coverage(
    layers: DataFrame, lookback_hours: Sequence[int] = (1, 2, 6, 24, 48, 72)
) -> DataFrame:
    """Compute the share of late-arriving rows (run hour after event hour) each lookback captures."""
    lag_hours = to_ticks("run_hour", HOUR) - to_ticks("event_time", HOUR)
    in_silver = F.col("layer") == SILVER_LAYER
    metrics = [
        F.struct(
            F.lit(hours).alias("lookback_hours"),
            F.count("*").alias("straggler_rows"),
            F.count_if(~in_silver).alias("dead_letter_rows"),
            F.count_if(in_silver & (lag_hours <= hours)).alias("captured_rows"),
            F.count_if(in_silver & (lag_hours > hours)).alias("missed_rows"),
        )
        for hours in lookback_hours
    ]
    return (
        layers.filter(lag_hours > 0)
        .agg(F.array(*metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("capture_share", F.try_divide("captured_rows", "straggler_rows"))
    )


def get_unresolved_dead_letters(
    dead_letters: DataFrame, silver: DataFrame, *columns: str
) -> DataFrame:
    """Return the latest dead letter and ``copies`` count for each ID with no reportable silver row."""
    latest = get_latest_transactions(dead_letters, *columns, count_as="copies")
    return latest.join(filter_reportable(silver), "transaction_id", "left_anti")


def review_queue(dead_letters: DataFrame, silver: DataFrame) -> DataFrame:
    """Rank unresolved dead letters within each region by descending absolute amount."""
    output_cols = [
        "transaction_id",
        "region",
        "branch_id",
        "amount",
        "event_time",
        "latency_seconds",
    ]
    unresolved = get_unresolved_dead_letters(dead_letters, silver, *output_cols).select(
        *output_cols, "copies"
    )
    largest_first = [F.abs("amount").desc(), "transaction_id"]
    return add_row_number(unresolved, ["region"], largest_first, "queue_position")


def feed_gaps(
    layers: DataFrame, thresholds: FreshnessThresholds = FreshnessThresholds()
) -> DataFrame:
    """Find periods in which a branch delivered no data, and count each period's backlog.

    Rows are matched to gaps with an equi-join on branch and day. A branch's gaps do not overlap and
    each is hours long, so a row is compared with only a few of them.
    """
    transactions = layers.filter(F.col("branch_id").isNotNull())
    gap_start = F.col("gap_start")
    gap_end = F.col("gap_end")
    event_time = F.col("event_time")
    received_time = F.col("received_time")

    gaps = materialize(
        find_gaps(transactions, "branch_id", "received_time", thresholds.warn_after),
        "gaps",
    )
    gap_days = gaps.withColumn(
        "day", F.explode(F.sequence(day_number(gap_start), day_number(gap_end)))
    )
    with_day = transactions.select(
        "branch_id", event_time, received_time, day_number(event_time).alias("day")
    )
    backlog = (
        lookup_join(with_day, gap_days, ["branch_id", "day"], "inner")
        .filter(
            (gap_start < event_time)
            & (event_time < gap_end)
            & (gap_end <= received_time)
        )
        .groupBy("branch_id", "gap_start")
        .count()
    )
    return gaps.join(backlog, ["branch_id", "gap_start"], "left").select(
        "branch_id",
        "gap_start",
        "gap_end",
        F.when(gap_end - gap_start > thresholds.error_after, "error")
        .otherwise("warn")
        .alias("severity"),
        F.coalesce("count", F.lit(0)).alias("backlog_rows"),
    )
