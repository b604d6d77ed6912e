"""Deduplication operators that keep one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.session import can_broadcast
from txnlake.sources.scratch import materialize


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the maximum row per key by ``order_by``; ``count_as`` adds the key's row count.

    The remaining columns break ties, left to right with nulls lowest, so the result never depends
    on row order. Partial aggregation means each task shuffles only one row per key, however many
    duplicates there are. All columns are compared, so select the needed ones first.
    If ``df`` already has a ``count_as`` column, its values are summed instead of counting rows.
    """
    data_cols = [name for name in df.columns if name != count_as]
    sort_cols = [
        *order_by,
        *(name for name in data_cols if name not in (*keys, *order_by)),
    ]
    row_count = F.sum(count_as) if count_as in df.columns else F.count("*")
    count_aggs = [row_count.alias(count_as)] if count_as else []
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols)).alias("_best"), *count_aggs
    )
    output_cols = [name if name in keys else f"_best.{name}" for name in data_cols]
    return max_rows.select(*output_cols, *([count_as] if count_as else []))


def find_duplicate_values(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` that occur more than once. Reads only that column."""
    return (
        df.groupBy(key).agg(F.count(key).alias("_rows")).filter("_rows > 1").select(key)
    )


def resolve_duplicates(
    df: DataFrame, key: str, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate``, which must keep one row per non-null ``key``.

    Intended for materialized data with few duplicates. If the duplicate keys can be broadcast, only
    their rows are shuffled in full; the other rows shuffle just the key column. The result can be
    read repeatedly without another shuffle.
    """
    duplicate_keys = materialize(find_duplicate_values(df, key), "repeated")
    if duplicate_keys.isEmpty():
        return df
    if not can_broadcast(duplicate_keys):
        return materialize(deduplicate(df), "chosen")
    deduplicated = materialize(
        deduplicate(df.join(F.broadcast(duplicate_keys), key, "left_semi")), "chosen"
    )
    return df.join(F.broadcast(duplicate_keys), key, "left_anti").unionByName(
        deduplicated
    )
