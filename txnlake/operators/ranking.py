"""Row numbering for keys with too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.columns import ColumnOrName
from txnlake.operators.joins import join_null_safe
from txnlake.sources.scratch import materialize


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key as ``output_col``. ``order_by`` must have no ties.

    Rows are sorted globally and numbered within each partition. An offset table with one row per
    key and partition then converts those to per-key row numbers. With few keys that table is
    broadcast, so the rows are shuffled only once.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    index_cols = {
        "_task": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    indexed = materialize(sorted_df.withColumns(index_cols), "places")

    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_task"))
    offsets = (
        indexed.groupBy(*keys, "_task")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(*keys, "_task", (running_count - F.col("_last")).alias("_shift"))
    )
    with_offsets = join_null_safe(
        indexed, materialize(offsets, "shifts"), [*keys, "_task"], "left"
    )
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
