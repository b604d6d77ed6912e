"""Data quality checks for hourly runs: file arrival, row counts, reconciliation and freshness."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.functions.money import money_sum
from txnlake.functions.times import (
    HOUR,
    SECOND,
    WEEK,
    explode_hours,
    to_ticks,
    timestamp,
)
from txnlake.plans.silver import ROUTING_COLUMNS, classify_lateness, deduplicate_bronze
from txnlake.schema import DEAD_LETTER, DEAD_LETTER_LAYER, SILVER_LAYER
from txnlake.session import create_dataframe
from txnlake.settings import FreshnessThresholds, LatenessThresholds
from txnlake.sources.csv_feed import file_name_column


def build_schedule(spark: SparkSession, hours: Iterable[datetime]) -> DataFrame:
    """Create a DataFrame with the given hours in a ``run_hour`` column."""
    return create_dataframe(
        spark, [(hour,) for hour in sorted(hours)], "run_hour timestamp_ntz"
    )


def infer_schedule(df: DataFrame) -> DataFrame:
    """Generate every hour from the minimum to the maximum ``run_hour`` in ``df``, inclusive."""
    bounds_df = df.agg(
        F.min("run_hour").alias("first"), F.max("run_hour").alias("last")
    )
    return bounds_df.select(explode_hours("first", "last").alias("run_hour"))


def arrivals(schedule: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Report each scheduled hour's expected file and its status: MISSING, EMPTY or OK."""
    size = F.col("size_bytes")
    status = F.when(size.isNull(), "MISSING").when(size == 0, "EMPTY").otherwise("OK")
    return (
        schedule.withColumn("file_name", file_name_column("run_hour"))
        .join(file_listing, "file_name", "left")
        .select("run_hour", "file_name", status.alias("status"), "size_bytes")
    )


def silver_row_counts(schedule: DataFrame, silver: DataFrame) -> DataFrame:
    """Count silver rows per scheduled hour and check that each hour has data.

    Checking for files is not enough, because an empty write also creates files.
    """
    row_count = F.coalesce("count", F.lit(0))
    return schedule.join(silver.groupBy("run_hour").count(), "run_hour", "left").select(
        "run_hour", row_count.alias("silver_rows"), (row_count > 0).alias("passed")
    )


def stored_totals(layers: DataFrame) -> DataFrame:
    """Compute row counts and total amounts per run hour for the silver and dead-letter layers."""
    in_silver = F.col("layer") == SILVER_LAYER
    return layers.groupBy("run_hour").agg(
        F.count_if(in_silver).alias("silver_rows"),
        F.count_if(~in_silver).alias("dead_letter_rows"),
        money_sum("amount", where=in_silver).alias("silver_amount"),
        money_sum("amount", where=~in_silver).alias("dead_letter_amount"),
    )


def reconciliation(
    bronze: DataFrame,
    layers: DataFrame,
    limits: LatenessThresholds = LatenessThresholds(),
) -> DataFrame:
    """Reconcile the silver and dead-letter layers against bronze for each run hour.

    Rows are matched by id within each layer, so differences that cancel out in the totals still
    appear as ``missing_rows``, ``surplus_rows`` or ``altered_rows`` (amount mismatches). The
    ``lacking_*`` totals are expected minus actual, so a surplus is negative. Dead letters without a
    received time are excluded, since storing them is optional.
    """
    classified_df = classify_lateness(
        deduplicate_bronze(bronze.select(*ROUTING_COLUMNS)), limits
    )
    layer = F.when(F.col("record_status") == DEAD_LETTER, DEAD_LETTER_LAYER).otherwise(
        SILVER_LAYER
    )
    join_keys = ["run_hour", "layer", "transaction_id", "nth"]
    expected_df = classified_df.withColumns({"layer": layer, "nth": F.lit(1)}).select(
        *join_keys,
        "copies",
        F.when(F.isnotnull("transaction_id"), F.col("amount")).alias("due"),
    )
    # Number stored duplicates so that only one of them matches the expected row.
    row_number = F.row_number().over(
        Window.partitionBy(join_keys[:-1]).orderBy("amount")
    )
    actual_df = (
        layers.dropna(subset="received_time")
        .withColumn("nth", row_number)
        .select(*join_keys, "amount")
    )

    def build_layer_totals(amount_col: str) -> dict[str, Column]:
        in_silver = F.col("layer") == SILVER_LAYER
        return {
            "silver_rows": F.count_if(in_silver & F.isnotnull(amount_col)),
            "dead_letter_rows": F.count_if(~in_silver & F.isnotnull(amount_col)),
            "silver_amount": money_sum(amount_col, where=in_silver),
            "dead_letter_amount": money_sum(amount_col, where=~in_silver),
        }

    actual_totals = build_layer_totals("amount")
    expected_totals = build_layer_totals("due")
    return (
        expected_df.join(actual_df, join_keys, "full")
        .groupBy("run_hour")
        .agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("bronze_rows"),
            *(total.alias(name) for name, total in actual_totals.items()),
            *(
                F.round(expected_totals[name] - actual_totals[name], 2).alias(
                    f"lacking_{name}"
                )
                for name in actual_totals
            ),
            F.count_if(F.isnotnull("due") & F.isnull("amount")).alias("missing_rows"),
            F.count_if(F.isnull("due") & F.isnotnull("amount")).alias("surplus_rows"),
            F.count_if(F.col("due") != F.col("amount")).alias("altered_rows"),
        )
        .withColumn(
            "balanced", F.expr("missing_rows + surplus_rows + altered_rows = 0")
        )
    )


def run_volumes(
    layers: DataFrame, lookback_weeks: int = 4, min_ratio: float = 0.5
) -> DataFrame:
    """Compare each run's stored row count with the median for that hour of week in prior weeks.

    This catches truncated files, which pass the non-empty check but fall below ``min_ratio`` of
    the baseline. Hours with no rows are marked MISSING and excluded from the baseline.
    """
    run_counts_df = layers.groupBy("run_hour").agg(F.count("*").alias("rows"))
    hour_of_week = to_ticks("run_hour", HOUR) % (WEEK // HOUR)
    lookback_window = (
        Window.partitionBy(hour_of_week)
        .orderBy("run_hour")
        .rowsBetween(-lookback_weeks, -1)
    )
    row_count = F.col("rows")
    baseline = F.percentile("rows", 0.5).over(lookback_window)
    is_low_volume = row_count < min_ratio * baseline
    status = (
        F.when(row_count.isNull(), "MISSING")
        .when(is_low_volume, "SHORT")
        .otherwise("OK")
    )
    return (
        infer_schedule(run_counts_df)
        .join(run_counts_df, "run_hour", "left")
        .select(
            "run_hour",
            F.coalesce(row_count, F.lit(0)).alias("row_count"),
            baseline.alias("usual_rows"),
            status.alias("status"),
        )
    )


def freshness(
    silver: DataFrame,
    now: datetime,
    limits: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Return one row with silver's freshness as of ``now``. Empty input gets status ``error``."""
    latest_df = silver.agg(F.max("received_time").alias("max_received_time"))
    return _add_freshness_status(
        latest_df.withColumn("checked_at", timestamp(now)), limits
    )


def freshness_history(
    silver: DataFrame, limits: FreshnessThresholds = FreshnessThresholds()
) -> DataFrame:
    """Compute freshness as of the end of each hour that silver spans."""
    latest_per_run_df = silver.groupBy("run_hour").agg(
        F.max("received_time").alias("newest")
    )
    # An unpartitioned window is safe here: it has one row per hour regardless of silver's size.
    history_df = (
        infer_schedule(latest_per_run_df)
        .join(latest_per_run_df, "run_hour", "left")
        .select(
            (F.col("run_hour") + HOUR).alias("checked_at"),
            F.max("newest").over(Window.orderBy("run_hour")).alias("max_received_time"),
        )
    )
    return _add_freshness_status(history_df, limits)


def _add_freshness_status(
    checks_df: DataFrame, limits: FreshnessThresholds
) -> DataFrame:
    age = to_ticks("checked_at", SECOND) - to_ticks("max_received_time", SECOND)
    status = (
        F.when(age <= limits.warn_after.total_seconds(), "pass")
        .when(age <= limits.error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return checks_df.select(
        "checked_at",
        "max_received_time",
        age.alias("age_seconds"),
        status.alias("status"),
    )
