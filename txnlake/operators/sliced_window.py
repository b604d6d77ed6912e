"""``row_number``, ``lag`` and ``lead`` for keys with too many rows for one task.

A regular window sends all rows of a key to one task. Here the rows of skewed keys are
range-partitioned by key and sort order into slices of about equal size. The window runs within each
slice, and the few keys that cross a slice boundary get the missing context from a table with at most
two rows per slice. All other keys are not split, and cost the same as in a regular window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators.joins import join_null_safe, semi_join
from txnlake.session import shuffle_partitions
from txnlake.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
# Slice ID for keys that are not split.
_UNSLICED = -1
_BUCKETS_PER_PARTITION = 32


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, which must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign the rows of skewed keys to slices. ``df`` is read more than once."""
        is_skewed = self._is_crowded(df)
        if is_skewed is None:
            return df.withColumn(_SLICE_COLUMN, F.lit(_UNSLICED))
        partitioned = df.filter(is_skewed).repartitionByRange(*self.keys, *self.order)
        # Range boundaries are sampled, so materialize to give every later use the same slices.
        slices = materialize(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
        )
        return slices.unionByName(
            df.filter(~is_skewed).withColumn(_SLICE_COLUMN, F.lit(_UNSLICED))
        )

    def annotate(
        self,
        sliced: DataFrame,
        *,
        position: str | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add window columns to sliced rows, or to any subset of them.

        ``position`` names the column for the 1-based row number per key. ``previous`` and
        ``following`` map new column names to the source columns for ``lag`` and ``lead``.
        """
        previous, following = previous or {}, following or {}
        source_cols = dict.fromkeys([*previous.values(), *following.values()])
        row_struct = F.struct(F.lit(True).alias("_present"), *source_cols)
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        previous_row = F.coalesce(F.lag(row_struct).over(slice_window), "_row_before")
        next_row = F.coalesce(F.lead(row_struct).over(slice_window), "_row_after")

        new_cols = {name: previous_row[source] for name, source in previous.items()}
        new_cols |= {name: next_row[source] for name, source in following.items()}
        if position:
            new_cols[position] = F.row_number().over(slice_window) + F.coalesce(
                "_rows_before", F.lit(0)
            )
        skewed_rows = sliced.filter(F.col(_SLICE_COLUMN) != _UNSLICED)
        context = F.broadcast(self._border_context(skewed_rows, row_struct))
        joined = join_null_safe(sliced, context, [*self.keys, _SLICE_COLUMN], "left")
        return joined.select(
            *sliced.columns, *(expr.alias(name) for name, expr in new_cols.items())
        )

    def _is_crowded(self, df: DataFrame) -> Column | None:
        """Return a predicate for keys that fill over half a partition, or None if there is no skew.

        Keys are counted by hash bucket, which keeps the aggregation small when most keys are rare
        but allows a few false positives.
        """
        num_partitions = shuffle_partitions(df.sparkSession)
        bucket = F.pmod(F.xxhash64(*self.keys), num_partitions * _BUCKETS_PER_PARTITION)
        bucket_sizes = df.groupBy(bucket.alias("bucket")).agg(
            F.count("*").alias("rows")
        )
        threshold = bucket_sizes.agg(F.sum("rows")).scalar() / num_partitions / 2
        skewed_buckets = [
            row.bucket
            for row in bucket_sizes.filter(F.col("rows") > threshold).collect()
        ]
        return bucket.isin(skewed_buckets) if skewed_buckets else None

    def _border_context(self, sliced: DataFrame, row_struct: Column) -> DataFrame:
        """Return the cross-slice row offset and adjacent rows for each slice's first and last key."""
        key = F.struct(*self.keys)
        order = F.struct(*self.order)
        key_ranges = sliced.groupBy(_SLICE_COLUMN).agg(
            F.array(F.min(key), F.max(key)).alias("ends")
        )
        boundary_keys = F.broadcast(key_ranges.select(F.inline("ends")))
        slice_stats = (
            semi_join(sliced, boundary_keys, self.keys)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                F.count("*").alias("rows"),
                F.min_by(row_struct, order).alias("first"),
                F.max_by(row_struct, order).alias("last"),
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        return slice_stats.select(
            *self.keys,
            _SLICE_COLUMN,
            (F.sum("rows").over(key_window) - F.col("rows")).alias("_rows_before"),
            F.lag("last").over(key_window).alias("_row_before"),
            F.lead("first").over(key_window).alias("_row_after"),
        )
