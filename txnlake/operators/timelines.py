"""Per-key time series operators. Fixed time buckets spread a skewed key across tasks."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.times import MICROSECOND, to_ticks

Aggregations = Mapping[str, Callable[[str], Column]]

# Wider time buckets (cells) replicate fewer rows; narrower ones split a skewed key more finely.
_WINDOWS_PER_CELL = 4


def rolling_counts(
    df: DataFrame, key: str, time_col: str, window: timedelta
) -> DataFrame:
    """Return the row ``count`` in ``(t - window, t]`` for each key and distinct timestamp ``t``.

    Time is split into buckets of a few windows. Timestamps in a bucket's last window are replicated
    to the next bucket, so each can be counted independently. The count is the difference of two
    running sums, which takes linear time; a sliding frame would re-sum the window for every row.
    """
    bucket = F.call_function("div", F.col("_window"), F.lit(_WINDOWS_PER_CELL))
    in_last_window = F.col("_window") % _WINDOWS_PER_CELL == _WINDOWS_PER_CELL - 1
    target_buckets = F.when(in_last_window, F.array(bucket, bucket + 1)).otherwise(
        F.array(bucket)
    )
    bucketed = (
        df.groupBy(key, time_col)
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {
                "_micros": to_ticks(time_col, MICROSECOND),
                "_window": to_ticks(time_col, window),
            }
        )
        .select("*", F.posexplode(target_buckets).alias("_visiting", "_cell"))
    )
    bucket_window = Window.partitionBy(key, "_cell").orderBy("_micros")
    expired_frame = bucket_window.rangeBetween(
        Window.unboundedPreceding, -(window // MICROSECOND)
    )
    count = F.sum("_rows").over(bucket_window) - F.coalesce(
        F.sum("_rows").over(expired_frame), F.lit(0)
    )
    return (
        bucketed.withColumn("count", count)
        .filter("_visiting = 0")
        .select(key, time_col, "count")
    )


def aggregate_time_buckets(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: timedelta,
    *aggregations: Column
) -> DataFrame:
    """Compute ``span_start``, ``span_end`` and ``aggregations`` per key and non-empty time bucket.

    Rows in a bucket are less than ``width`` apart, so any longer gap falls between two buckets.
    However many rows a key has, it has at most one bucket per ``width`` of calendar time.
    """
    return (
        df.groupBy(*keys, to_ticks(time_col, width).alias("_cell"))
        .agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_end"),
            *aggregations,
        )
        .drop("_cell")
    )


def find_gaps(
    df: DataFrame, key: str, time_col: str, threshold: timedelta
) -> DataFrame:
    """Find each key's consecutive timestamps (``gap_start``, ``gap_end``) over ``threshold`` apart."""
    key_window = Window.partitionBy(key).orderBy("span_start")
    return (
        aggregate_time_buckets(df, [key], time_col, threshold)
        .select(
            key,
            F.lag("span_end").over(key_window).alias("gap_start"),
            F.col("span_start").alias("gap_end"),
        )
        .filter(F.col("gap_end") - F.col("gap_start") > threshold)
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, aggregations: Aggregations
) -> DataFrame:
    """Merge each key's spans that overlap or are less than ``gap`` apart.

    ``aggregations`` maps each additional column to its aggregate function. Merged spans can be
    merged again with new ones, in any order, with the same result.
    """
    key_window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    max_previous_end = F.max("span_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.when(F.col("span_start") - max_previous_end < gap, 0).otherwise(1)
    return (
        spans.withColumn("_opens", is_new_span)
        .withColumn("_span", F.sum("_opens").over(key_window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
        )
        .drop("_span")
    )
