"""The drop folder where the core system delivers its hourly files."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.times import timestamp
from txnlake.session import create_dataframe
from txnlake.sources.csv_feed import (
    FILE_NAME_GLOB,
    file_name_at,
    has_blank_header,
    hour_named,
    source_file_columns,
    read_csv,
)
from txnlake.sources.filesystem import Folder, map_concurrently
from txnlake.sources.table import file_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class DropFolder:
    """Lists and reads the hourly files in a folder. Files with other names are never opened."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)

    def listing(self, among: Iterable[datetime] | None = None) -> DataFrame:
        """List each hourly file's ``file_name`` and ``size_bytes``, optionally for given hours.

        Spark scans skip zero-byte files, but the arrival check must distinguish them from missing
        files. The header is counted once, so the size does not depend on the number of part files.
        """
        sizes = self._sizes(among)
        logical_sizes = map_concurrently(
            sizes, lambda name: sizes[name] - self._repeated_header_bytes(name)
        )
        return create_dataframe(
            self.spark, logical_sizes.items(), "file_name string, size_bytes bigint"
        )

    def hours(self, among: Iterable[datetime] | None = None) -> list[datetime]:
        """Return the sorted hours that have a non-empty file, optionally limited to ``among``."""
        non_empty_files = (name for name, size in self._sizes(among).items() if size)
        return sorted(filter(None, map(hour_named, non_empty_files)))

    def paths(self, hours: Iterable[datetime]) -> list[str]:
        """Return the expected file paths for ``hours``."""
        return [self.root.path_of(file_name_at(hour)) for hour in hours]

    def has_blank_header(self, hour: datetime) -> bool:
        """Return whether an hour's file has a blank header. Only ``read`` handles this case."""
        return has_blank_header(self.spark, self.root.path_of(file_name_at(hour)))

    def read(self, hours: Iterable[datetime] | None = None) -> DataFrame:
        """Read the files for ``hours`` into typed rows, defaulting to all available hours."""
        hours = set(self.hours() if hours is None else hours)
        headerless_hours = {
            hour
            for hour, is_blank in map_concurrently(hours, self.has_blank_header).items()
            if is_blank
        }
        df = read_csv(self.spark, self.paths(sorted(hours - headerless_hours)))
        if headerless_hours:
            df = df.unionByName(
                read_csv(self.spark, self.paths(sorted(headerless_hours)), header=False)
            )
        return df

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the ``run_hour`` of each new file or part file without opening it."""
        reader = file_stream(self.spark).format("binaryFile").schema(_FILE_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        files_df = reader.load(self.root.path_of(FILE_NAME_GLOB)).select(
            *source_file_columns()
        )
        # The glob also matches invalid timestamps, such as hour 25 or year 0.
        return files_df.select("run_hour").filter(
            F.col("run_hour") >= timestamp(datetime.min)
        )

    def _repeated_header_bytes(self, name: str) -> int:
        parts = [
            part for part, size in self.root.sizes(f"{name}/part-*").items() if size
        ]
        if len(parts) < 2:
            return 0
        return (len(parts) - 1) * self.root.first_line_bytes(f"{name}/{parts[0]}")

    def _sizes(self, hours: Iterable[datetime] | None) -> dict[str, int]:
        """Return file sizes by name. Passing ``hours`` avoids listing all historical files."""
        patterns = [FILE_NAME_GLOB] if hours is None else map(file_name_at, hours)
        listings = map_concurrently(patterns, self.root.sizes).values()
        return {name: size for sizes in listings for name, size in sizes.items()}
