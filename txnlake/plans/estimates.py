"""Approximate dashboard metrics from mergeable sketches.

Every row is scanned, but only sketches are shuffled. Each scan task builds one sketch per group.
Sketches are merged in two stages, first within buckets and then across them, so that no single
task has to merge them all.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.times import day_number, day_start
from txnlake.plans.staging import filter_reportable

_NUM_SKETCH_BUCKETS = 256


def _sketch_bucket() -> Column:
    return (F.spark_partition_id() % _NUM_SKETCH_BUCKETS).alias("lane")


def estimate_active_customers(silver: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate daily and trailing seven-day distinct customer counts per region.

    The seven-day count uses the union of the daily HyperLogLog sketches. At 15 bits of precision
    the standard error is 0.6%.
    """
    trailing_7d_window = (
        Window.partitionBy("region").orderBy(day_number("kpi_date")).rangeBetween(-6, 0)
    )
    sketch = F.hll_sketch_agg("customer_id", precision_bits)
    return (
        filter_reportable(silver)
        .groupBy(day_start("event_time").alias("kpi_date"), "region", _sketch_bucket())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("kpi_date", "region")
        .agg(
            F.sum("rows").alias("total_transactions"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .withColumns(
            {
                "customers_day": F.hll_sketch_estimate("sketch"),
                "customers_7d": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(trailing_7d_window)
                ),
            }
        )
        .drop("sketch")
    )


def estimate_amount_percentiles(
    silver: DataFrame, sketch_size: int = 8192
) -> DataFrame:
    """Estimate p50, p95 and p99 amounts per region and transaction type using KLL sketches.

    Each estimate is an amount from the input. It is exact for groups of up to ``sketch_size`` rows.
    For larger groups, the rank error at the default size is under 0.04% with 99% confidence.
    """
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    sketch = F.kll_sketch_agg_double("amount", sketch_size)
    merged_sketch = F.kll_merge_agg_double("sketch", sketch_size)
    estimates = [
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        filter_reportable(silver)
        .groupBy("region", "transaction_type", _sketch_bucket())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("region", "transaction_type")
        .agg(F.sum("rows").alias("row_count"), *estimates)
    )


def find_heavy_hitter_customers(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the customers that account for at least ``share`` of a run date's rows.

    The result includes every such customer and none below ``share / 2``. A frequent-items sketch
    tracking ``40 / share`` customers has an error under ``share / 10``, so a threshold halfway
    between the two bounds satisfies both guarantees.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(40 / share)
    sketch = F.expr(f"approx_top_k_accumulate(customer_id, {max_tracked})")
    top_customers = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        bronze.filter(F.col("customer_id").isNotNull())
        .groupBy(F.to_date("run_hour").alias("run_date"), _sketch_bucket())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("run_date")
        .agg(top_customers.alias("leaders"), F.sum("rows").alias("day_rows"))
        .select(
            "run_date",
            F.inline("leaders").alias("customer_id", "estimated_rows"),
            "day_rows",
        )
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("day_rows"))
    )
