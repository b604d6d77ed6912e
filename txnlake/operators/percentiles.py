"""Exact percentiles without sorting a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.columns import any_of
from txnlake.operators.joins import join_null_safe

_BAND_BITS = 16


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``row_count`` and ``p<percentile>`` columns per key for a non-null integer column.

    A percentile is the value at rank ``ceil(percentile * row_count / 100)`` in ascending order.
    Rows are aggregated into a histogram and then into bands of 65,536 consecutive values. Only
    the bands that contain a target rank are searched.
    """

    def target_rank(percentile: int) -> Column:
        return F.call_function("div", F.col("row_count") * percentile + 99, F.lit(100))

    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", F.shiftright(value_col, _BAND_BITS))
    )
    key_window = Window.partitionBy(*keys)
    rows_below = F.col("_below")
    last_rank = F.col("_below") + F.col("_band_rows")
    target_bands = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_band_rows"))
        .withColumns(
            {
                "row_count": F.sum("_band_rows").over(key_window),
                "_below": F.sum("_band_rows").over(key_window.orderBy("_band"))
                - F.col("_band_rows"),
            }
        )
        .filter(
            any_of(
                (rows_below < target_rank(p)) & (target_rank(p) <= last_rank)
                for p in percentiles
            )
        )
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        join_null_safe(histogram, target_bands, [*keys, "_band"], "inner")
        .withColumn("_reached", rows_below + F.sum("_rows").over(band_window))
        .groupBy(*keys, "row_count")
        .agg(
            *(
                F.min(
                    F.when(F.col("_reached") >= target_rank(p), F.col(value_col))
                ).alias(f"p{p}")
                for p in percentiles
            )
        )
    )
