"""Spark session setup and session-scoped helpers."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings improve performance, stability or security; none of them affects results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Disable the Spark UI because query plans expose the PII masking salt.
    "spark.ui.enabled": "false",
}

# Without this, a cached plan keeps all its shuffle partitions, however small they are.
_COALESCE_CACHED_PLANS = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
    "true",
)
# IDs, names and timestamps compress poorly, and compression costs more than the caching itself.
_CACHE_UNCOMPRESSED = ("spark.sql.inMemoryColumnarStorage.compressed", "false")


def build_session(
    app_name: str = "txnlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` take precedence."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum initial number of shuffle partitions for the session."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small local collection, using Arrow to avoid a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``; for a scan, the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost cache blocks are recomputed from lineage."""
    spark = rows.sparkSession
    with default_setting(spark, *_COALESCE_CACHED_PLANS):
        with default_setting(spark, *_CACHE_UNCOMPRESSED):
            rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


_defaults_lock = threading.Lock()
_defaults_ref_counts: Counter[tuple[int, str]] = Counter()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly.

    Contexts are reference-counted and may overlap across threads; the last to exit unsets the key.
    """
    ref_key = (id(spark), key)
    with _defaults_lock:
        is_managed = (
            ref_key in _defaults_ref_counts or spark.conf.get(key, None) is None
        )
        if is_managed:
            _defaults_ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_managed:
            with _defaults_lock:
                _defaults_ref_counts[ref_key] -= 1
                if not _defaults_ref_counts[ref_key]:
                    del _defaults_ref_counts[ref_key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, wait for all and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
