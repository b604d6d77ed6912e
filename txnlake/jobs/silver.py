"""Load run hours into the silver and dead-letter tables."""

import logging
import math
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from txnlake.functions.times import is_in_timestamps, timestamp
from txnlake.jobs.retries import with_retries
from txnlake.plans import silver
from txnlake.plans.gates import build_schedule
from txnlake.schema import BRONZE_SCHEMA
from txnlake.session import (
    cached,
    estimate_size_bytes,
    run_concurrently,
    shuffle_partitions,
)
from txnlake.settings import RetryPolicy, SilverRules
from txnlake.sources.csv_feed import has_blank_header, hour_named, read_csv
from txnlake.sources.lake import Lake
from txnlake.sources.landed import parse_landed
from txnlake.sources.table import Table

log = logging.getLogger(__name__)

_METRICS_MESSAGE = (
    "run %(run_hour)s: %(bronze_rows)d read, %(dropped_rows)d dropped, %(duplicate_rows)d "
    "duplicates, %(normal_rows)d normal, %(late_rows)d late, %(dead_letter_rows)d dead letters"
)
# An hour with at most this many rows is never split, regardless of its share of the load.
_ROWS_PER_FILE = 100_000
# Estimated row size. Skew detection is skipped for inputs no larger than one such file.
_BYTES_PER_ROW = 200
# Number of id hash buckets per hour, used to detect hot keys.
_ID_BUCKETS = 256


class HourSize(NamedTuple):
    """Row counts for a run hour: ``rows`` in bronze and ``kept`` after deduplication."""

    run_hour: datetime
    rows: int
    kept: int


def get_hour_sizes(metrics: Iterable[Row]) -> list[HourSize]:
    """Derive per-hour row counts from the previous load's metrics, for use in a reload."""
    return [
        HourSize(
            m.run_hour, m.bronze_rows, m.bronze_rows - m.dropped_rows - m.duplicate_rows
        )
        for m in metrics
    ]


class SilverLoad:
    """A deduplicated batch of run hours and its metrics, ready to write. Created by ``prepare_load``.

    Silver and dead letters derive from the same DataFrame, so each row goes to exactly one of them.
    Writing a layer overwrites all of ``hours``, clearing any hour that has no new rows.
    """

    def __init__(
        self,
        bronze: DataFrame,
        deduped_df: DataFrame,
        rules: SilverRules,
        hours: Iterable[datetime],
    ) -> None:
        self.metrics = sorted(silver.run_metrics(deduped_df, rules.lateness).collect())
        self.hours = sorted({*hours, *(run.run_hour for run in self.metrics)})
        valid_df = deduped_df.filter(F.col("transaction_id").isNotNull())
        if rules.keep_unreceived:
            valid_df = valid_df.drop("copies").unionByName(
                silver.select_missing_received_time(bronze)
            )
        self._classified = silver.classify_lateness(
            silver.fill_unknown(valid_df), rules.lateness
        )
        self._salt = rules.salt

    def silver_rows(self) -> DataFrame:
        """Return the silver records with PII masked."""
        return silver.mask_pii(
            silver.select_silver_records(self._classified), self._salt
        )

    def store_silver(self, table: Table) -> None:
        """Overwrite this load's hourly partitions in the silver table."""
        table.replace_folders(
            self.silver_rows(), table.folders_at(self.hours), clustered=True
        )

    def store_dead_letters(self, table: Table) -> None:
        """Overwrite this load's hourly partitions in the dead-letter table."""
        masked_df = silver.mask_pii(
            silver.select_dead_letters(self._classified), self._salt
        )
        table.replace_folders(masked_df, table.folders_at(self.hours))

    def store(self, lake: Lake) -> None:
        """Write silver and dead letters, then log each hour's metrics."""
        writes = [
            partial(self.store_silver, lake.silver),
            partial(self.store_dead_letters, lake.dead_letters),
        ]
        run_concurrently(lake.spark, writes)
        for run in self.metrics:
            log.info(_METRICS_MESSAGE, run.asDict())


def deduplicate_for_write(
    bronze: DataFrame, sizes: Collection[HourSize] = ()
) -> DataFrame:
    """Deduplicate like ``deduplicate_bronze``, partitioned so the write needs no extra shuffle.

    The only full shuffle is by run hour, with skewed hours split by id hash. The few buckets that
    contain a hot key are reduced map-side first.

    Skew detection costs a scan, which ``sizes`` from an earlier pass usually avoids. The sizes only
    affect partitioning, so stale values cannot change the result.
    """
    copies = silver.init_copy_counts(bronze)
    id_hash = F.xxhash64("transaction_id")
    bucket = F.pmod(id_hash, _ID_BUCKETS)
    is_small = estimate_size_bytes(bronze) <= _ROWS_PER_FILE * _BYTES_PER_ROW
    if is_small or not (skew := _detect_skew(copies, bucket, sizes)):
        return silver.merge_duplicates(copies.repartition("run_hour"))

    is_skewed = is_in_timestamps("run_hour", skew.hours)
    if skew.hot_buckets:
        is_hot = is_skewed & bucket.isin(skew.hot_buckets)
        copies = copies.filter(~is_hot).unionByName(
            silver.merge_duplicates(copies.filter(is_hot))
        )
    split_id = F.when(is_skewed, F.pmod(id_hash, skew.pieces)).otherwise(0)
    repartitioned_df = copies.withColumn("piece", split_id).repartition(
        "run_hour", "piece"
    )
    return silver.merge_duplicates(repartitioned_df, "piece").drop("piece")


class _Skew(NamedTuple):
    hours: list[datetime]
    pieces: int
    hot_buckets: set[int]


def _count_buckets(copies: DataFrame, bucket: Column) -> list[Row]:
    """Return each hour's total ``rows`` and its ``large`` buckets with their row counts."""
    large_bucket = F.when(F.col("count") > _ROWS_PER_FILE, F.struct("bucket", "count"))
    return (
        copies.groupBy("run_hour", bucket.alias("bucket"))
        .count()
        .groupBy("run_hour")
        .agg(F.sum("count").alias("rows"), F.collect_list(large_bucket).alias("large"))
        .collect()
    )


def _detect_skew(
    copies: DataFrame, bucket: Column, sizes: Collection[HourSize]
) -> _Skew | None:
    """Find the hours, and the id buckets within them, that exceed the target rows per task."""

    def get_rows_per_task(hour_stats: Iterable[HourSize | Row]) -> float:
        total_rows = sum(hour.rows for hour in hour_stats)
        return max(total_rows / shuffle_partitions(copies.sparkSession), _ROWS_PER_FILE)

    # Deduplicated rows hash evenly across buckets, so a bucket can only be hot if the hour's
    # duplicate and dropped rows exceed half the target rows per task.
    if (
        sizes
        and max(size.rows - size.kept for size in sizes) <= get_rows_per_task(sizes) / 2
    ):
        hour_stats = [
            Row(run_hour=size.run_hour, rows=size.rows, large=[]) for size in sizes
        ]
    else:
        hour_stats = _count_buckets(copies, bucket)
    rows_per_task = get_rows_per_task(hour_stats)
    if not (skewed_hours := [hour for hour in hour_stats if hour.rows > rows_per_task]):
        return None
    hot_buckets = {
        bucket_id
        for hour in skewed_hours
        for bucket_id, count in hour.large
        if count > max(rows_per_task, 2 * hour.rows / _ID_BUCKETS)
    }
    num_splits = math.ceil(2 * max(hour.rows for hour in skewed_hours) / rows_per_task)
    return _Skew([hour.run_hour for hour in skewed_hours], num_splits, hot_buckets)


@contextmanager
def prepare_load(
    bronze: DataFrame,
    rules: SilverRules = SilverRules(),
    hours: Iterable[datetime] = (),
    sizes: Collection[HourSize] = (),
) -> Iterator[SilverLoad]:
    """Deduplicate and cache ``bronze``, then yield a load covering its run hours and ``hours``."""
    bronze = bronze.select(BRONZE_SCHEMA.names)
    hours = list(hours)
    # A single hour is written to one directory regardless of how its rows are partitioned.
    df = (
        silver.deduplicate_bronze(bronze)
        if len(hours) == 1
        else deduplicate_for_write(bronze, sizes)
    )
    with cached(df) as deduped_df:
        yield SilverLoad(bronze, deduped_df, rules, hours)


def load_hours(
    lake: Lake,
    bronze: DataFrame,
    rules: SilverRules = SilverRules(),
    hours: Iterable[datetime] = (),
    *,
    sizes: Collection[HourSize] = (),
    before_storing: Callable[[SilverLoad], None] | None = None,
) -> list[Row]:
    """Overwrite both layers for every run hour in ``bronze`` or ``hours`` and return the metrics.

    Passing known ``sizes`` can avoid a scan; see ``deduplicate_for_write``. ``before_storing`` is
    called with the deduplicated load while the layers still contain the old rows.
    """
    with prepare_load(bronze, rules, hours, sizes) as load:
        if before_storing:
            before_storing(load)
        load.store(lake)
    return load.metrics


def load_landed(
    lake: Lake, hours: Collection[datetime], rules: SilverRules = SilverRules()
) -> list[Row]:
    """Overwrite silver and dead letters for ``hours`` from the lake's bronze table."""
    landed_df = lake.bronze.read_folders(lake.bronze.folders_at(hours))
    return load_hours(lake, parse_landed(landed_df), rules, hours)


def load_file(
    lake: Lake, run_hour: datetime, key: str, rules: SilverRules = SilverRules()
) -> list[Row]:
    """Load a single bronze key as the run for ``run_hour``.

    The key points to a CSV file with a header, a landed hour's partition directory, or that directory
    followed by its file name. It is relative to the lake unless it is an absolute path or a URI.
    """
    df = _read_bronze_key(lake, key).withColumn("run_hour", timestamp(run_hour))
    return load_hours(lake, df, rules, [run_hour])


def _read_bronze_key(lake: Lake, key: str) -> DataFrame:
    path = key if key.startswith("/") or "://" in key else lake.path_of(key)
    bronze = lake.bronze
    if path.startswith(f"{bronze.root.path}/"):
        partition = path.removeprefix(bronze.root.path).strip("/")
        parent, _, file_name = partition.rpartition("/")
        if (hour := hour_named(file_name)) and parent == bronze.layout.folder_at(hour):
            partition = parent
        if bronze.root.glob(f"{partition}/*.parquet"):
            return parse_landed(bronze.read_folders([partition]))
    return read_csv(lake.spark, path, header=not has_blank_header(lake.spark, path))


def finished_runs(lake: Lake) -> Table:
    """Return the table of run hours with both layers written, and the attempt that finished each."""
    return lake.table("finished_runs", "run_hour timestamp_ntz, finished_in int")


def load_unfinished(
    lake: Lake,
    bronze: DataFrame,
    attempt: int,
    rules: SilverRules = SilverRules(),
    retry: RetryPolicy = RetryPolicy(),
) -> list[Row]:
    """Load the hours of ``bronze`` that no earlier attempt finished, and mark them as finished.

    Hours are marked only after both writes, so an hour interrupted between them is reloaded.
    """
    finished_table = finished_runs(lake)
    pending_df = bronze.join(finished_table.read(), "run_hour", "left_anti")
    metrics = with_retries(
        "silver load", lambda: load_hours(lake, pending_df, rules), retry
    )

    def mark_finished() -> None:
        loaded_df = build_schedule(lake.spark, [run.run_hour for run in metrics])
        unrecorded_df = loaded_df.join(finished_table.read(), "run_hour", "left_anti")
        finished_table.append(
            unrecorded_df.withColumn("finished_in", F.lit(attempt)).coalesce(1)
        )

    with_retries("recording finished runs", mark_finished, retry)
    return metrics
