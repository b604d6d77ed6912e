"""A Parquet table with an explicit schema and partition layout, Snappy-compressed by default."""

from collections.abc import Iterable
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from txnlake.functions.times import MICROSECOND, is_between
from txnlake.session import default_setting, estimate_size_bytes, run_concurrently
from txnlake.sources.filesystem import Folder, map_concurrently
from txnlake.sources.layouts import Layout

# Opening a file has a fixed cost regardless of its size, so a small write to many partitions
# should still use every core instead of being coalesced into one task.
_SPREAD_SMALL_WRITES = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
# Below this size, shuffling is cheaper than checking whether a shuffle is needed.
_CHEAP_SHUFFLE_BYTES = 128 << 20
# A write may skip the shuffle if its file count is at most this multiple of (tasks + partitions).
_FILES_WITHOUT_SHUFFLE = 3
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "16")


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a reader that ingests each new file once. Spark's default skips week-old files."""
    return spark.readStream.option("maxFileAge", "365000d")


def unsorted_writes(
    spark: SparkSession, enabled: bool = True
) -> AbstractContextManager:
    """Return a context where tasks keep a file open per partition instead of sorting and spilling.

    Open writers buffer their rows, so use this only for tasks of bounded size, such as scan tasks.
    """
    return default_setting(spark, *_OPEN_FILES) if enabled else nullcontext()


class Table:
    """Reads and writes one table. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: Layout = Layout(),
        compression: str = "snappy",
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.layout = layout
        self.compression = compression

    def is_built(self) -> bool:
        """Return whether the table was fully written, even if empty. Partial builds don't count."""
        return self.root.exists("_SUCCESS")

    def folders(self) -> list[str]:
        """List the existing leaf partition folders in sorted order."""
        levels = self.layout.levels
        return (
            self.root.glob("/".join(f"{level}=*" for level in levels)) if levels else []
        )

    def folders_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted leaf partition folders that ``rows`` map to."""
        partitions_df = rows.select(self.layout.folder_name()).distinct()
        return sorted(name for (name,) in partitions_df.collect())

    def folders_at(self, timestamps: Iterable[datetime]) -> list[str]:
        """Return the sorted leaf partition folders for ``timestamps`` in a calendar layout."""
        return sorted({self.layout.folder_at(timestamp) for timestamp in timestamps})

    def has_folder_at(self, timestamp: datetime) -> bool:
        """Return whether the partition for ``timestamp`` exists in a calendar layout."""
        return self.root.exists(self.layout.folder_at(timestamp))

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.range(0).select().to(self.schema).limit(0)

    def read(self) -> DataFrame:
        """Read the whole table, or return an empty DataFrame if nothing has been written yet."""
        return self._scan([self.root.path] if self.root.exists() else [])

    def read_folders(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partition folders without listing the rest. Missing ones are skipped."""
        existence = map_concurrently(partitions, self.root.exists)
        return self._scan(
            [self.root.path_of(name) for name, exists in existence.items() if exists]
        )

    def read_between(self, start: datetime, end: datetime = datetime.max) -> DataFrame:
        """Read rows in ``[start, end)``. Only partitions in that range are listed or scanned."""
        first = self.layout.folder_at(start)
        last = self.layout.folder_at(end - MICROSECOND)
        # Only the boundary partitions of the range need to be listed level by level.
        interior, bounds = [], [""]
        for level in self.layout.levels:
            names = [
                name
                for prefix in bounds
                for name in self.root.glob(f"{prefix}{level}=*")
            ]
            interior += [
                name for name in names if first[: len(name)] < name < last[: len(name)]
            ]
            bounds = [
                f"{name}/"
                for name in names
                if first.startswith(name) or last.startswith(name)
            ]
        df = self._scan([self.root.path_of(name) for name in interior + bounds])
        return df.filter(is_between(self.layout.column, start, end))

    def versions(self) -> DataFrame:
        """Return each hour of an hourly table with a ``version`` that changes when its files do.

        Every write generates new file names, so hashing the listing is enough; no file is opened.
        """
        ((name, hour_expr),) = self.layout.implied_columns().items()
        if not self.root.exists():
            return self.no_rows().select(name, F.lit(0).cast("bigint").alias("version"))
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        partition_values = F.str_to_map("path", F.lit("/"), F.lit("="))
        relative_path = F.substring_index("path", "/", -len(self.layout.levels) - 1)
        return (
            reader.load(self.root.path, "binaryFile")
            .select(relative_path.alias("path"))
            .withColumns(
                {level: partition_values[level] for level in self.layout.levels}
            )
            .groupBy(hour_expr.alias(name))
            .agg(F.bit_xor(F.xxhash64("path")).alias("version"))
        )

    def stream(self) -> DataFrame:
        """Stream rows as they are appended. Rows in an overwritten partition are emitted again."""
        return self._load(file_stream(self.spark), self.root.path)

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so small partitions get one file and large ones are split across tasks."""
        if not self.layout.levels:
            return rows
        keyed_df = rows.withColumn("_folder", self.layout.folder_key())
        return keyed_df.hint("rebalance", "_folder").drop("_folder")

    def is_clustered(self, scan_df: DataFrame, file_bytes: int | None = None) -> bool:
        """Return whether a direct file scan can be written without calling ``cluster`` first.

        Files written in time order usually qualify. With ``file_bytes``, any row order qualifies
        if the output files would average at least that size. The check scans one column.
        """
        if (
            not self.layout.levels
            or estimate_size_bytes(scan_df) < _CHEAP_SHUFFLE_BYTES
        ):
            return False
        task_partitions = scan_df.select(
            F.spark_partition_id(), self.layout.folder_key()
        ).distinct()
        counts = F.count("*"), F.count_distinct("task"), F.count_distinct("folder")
        num_files, num_tasks, num_partitions = (
            task_partitions.toDF("task", "folder").agg(*counts).first()
        )
        if file_bytes and num_files * file_bytes <= estimate_size_bytes(scan_df):
            return True
        return num_files <= _FILES_WITHOUT_SHUFFLE * (num_tasks + num_partitions)

    def overwrite(self, rows: DataFrame, *, clustered: bool = False) -> "Table":
        """Overwrite the whole table. Set ``clustered`` if rows are already grouped by partition."""
        self._write(rows, "overwrite", "static", clustered)
        return self

    def copy_from(self, scan_df: DataFrame) -> "Table":
        """Overwrite the whole table from a direct file scan, skipping the shuffle if possible."""
        clustered = self.is_clustered(scan_df)
        with unsorted_writes(self.spark, clustered):
            return self.overwrite(scan_df, clustered=clustered)

    def append(self, rows: DataFrame, *, clustered: bool = False) -> None:
        """Append ``rows``. This is not atomic: an interrupted job may leave a partial write."""
        self._write(rows, "append", "static", clustered)

    def replace_folders(
        self,
        rows: DataFrame | None,
        partitions: Iterable[str] = (),
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite only the partitions that ``rows`` map to, plus those in ``partitions``.

        Dynamic overwrite skips partitions that receive no rows, so these are overwritten with an
        empty file afterwards. Passing None for ``rows`` just truncates ``partitions``.
        """
        partitions = partitions if self.root.exists() else ()
        old_files = map_concurrently(partitions, self.root.any_entry)
        if rows is not None:
            self._write(rows, "overwrite", "dynamic", clustered)
        still_exists = map_concurrently(
            filter(None, old_files.values()), self.root.exists
        )
        stale_partitions = [
            name for name, file in old_files.items() if still_exists.get(file)
        ]
        run_concurrently(
            self.spark, [partial(self._empty, name) for name in stale_partitions]
        )

    def stream_writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return an exactly-once append sink. It must be the table's only writer."""
        writer = self._as_stored(stream).writeStream.format("parquet")
        return writer.partitionBy(*self.layout.levels).options(
            path=self.root.path,
            checkpointLocation=self.progress_path,
            compression=self.compression,
        )

    @property
    def progress_path(self) -> str:
        """The checkpoint location for a stream writing to this table, colocated with its data."""
        return self.root.path_of("_progress")

    def side_table(self, name: str, schema: StructType | str) -> "Table":
        """Return a nested metadata table. Parent scans skip it if ``name`` starts with ``_``."""
        return Table(self.spark, self.root.path_of(name), schema)

    def _empty(self, folder: str) -> None:
        empty_df = self.no_rows().drop(*self.layout.implied_columns())
        empty_df.write.parquet(
            self.root.path_of(folder), "overwrite", compression=self.compression
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.no_rows()
        return self._load(self.spark.read.option("basePath", self.root.path), *paths)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, *paths: str
    ) -> DataFrame:
        derived_columns = self.layout.implied_columns()
        fields = [field for field in self.schema if field.name not in derived_columns]
        levels = [
            level for level in self.layout.levels if level not in self.schema.names
        ]
        fields += [StructField(level, StringType()) for level in levels]
        stored_df = reader.schema(StructType(fields)).parquet(*paths)
        return stored_df.withColumns(derived_columns).select(self.schema.names)

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        output_df = rows.select(self.schema.names).withColumns(
            self.layout.level_values()
        )
        return output_df.drop(*self.layout.implied_columns())

    def _write(
        self, rows: DataFrame, mode: str, scope: str, clustered: bool = False
    ) -> None:
        output_df = self._as_stored(rows if clustered else self.cluster(rows))
        writer = output_df.write.options(
            partitionOverwriteMode=scope, compression=self.compression
        )
        with default_setting(rows.sparkSession, *_SPREAD_SMALL_WRITES):
            writer.partitionBy(*self.layout.levels).parquet(self.root.path, mode)
