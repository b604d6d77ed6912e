"""Join helpers: skew-tolerant lookups and null-safe joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.columns import all_of, to_comparable
from txnlake.session import can_broadcast, shuffle_partitions

# Number of salt values a skewed key gets for each partition that its rows would fill.
_SALTS_PER_PARTITION = 16
_FLOAT_TYPES = ("float", "double")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the columns of ``lookup`` to ``df`` with a left or inner join on ``keys``.

    The lookup is broadcast if its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled. Skewed keys, including null, are then salted across as many
    partitions as they need, and the matching lookup rows are replicated for each salt value.
    """
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)

    skewed_keys = F.broadcast(_find_skewed_keys(df, keys))
    num_salts = F.coalesce("_salts", F.lit(1))

    # The salt must be deterministic across task retries, so floats, whose sums can vary, are not
    # hashed. The partition ID spreads out exact duplicates.
    hash_cols = [
        to_comparable(name, dtype)
        for name, dtype in df.dtypes
        if dtype not in _FLOAT_TYPES
    ]
    salt = F.pmod(F.hash(*hash_cols, F.spark_partition_id()), num_salts)
    salted = join_null_safe(df, skewed_keys, keys, "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated = join_null_safe(lookup, skewed_keys, keys, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that fill over half a partition, with their salt count as ``_salts``.

    The result has fewer than twice as many rows as there are partitions, however large ``df`` is.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    rows_per_partition = counts.agg(F.sum("_rows")).scalar() / shuffle_partitions(
        df.sparkSession
    )
    fill_ratio = F.col("_rows") / rows_per_partition
    num_salts = F.ceil(fill_ratio * _SALTS_PER_PARTITION).cast("int")
    return counts.filter(fill_ratio > 0.5).select(*keys, num_salts.alias("_salts"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``, using null-safe equality."""
    return join_null_safe(df, other.select(*keys), keys, "left_semi")


def semi_join_with_pruning(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null ``key`` occurs in the much smaller ``other``.

    The key range of ``other`` is pushed down to the scan so that files outside it are skipped.
    """
    min_key, max_key = other.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(min_key, max_key)).join(
        other.select(key), key, "left_semi"
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``, using null-safe equality."""
    return join_null_safe(df, other.select(*keys), keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
