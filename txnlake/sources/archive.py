"""List and restore the archive of a drop folder.

An archive has two tables: ``files`` (file_name, arrived_at, header_line) and the ``lines`` after
each header (line_id, file_name, raw_line). A null header indicates a zero-byte file.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from txnlake.session import create_dataframe
from txnlake.sources.csv_feed import hour_named
from txnlake.sources.drop_folder import DropFolder
from txnlake.sources.filesystem import ManagedFolder, map_concurrently
from txnlake.sources.scratch import create_scratch_folder

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


def list_archive(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``size_bytes`` of every archived file."""
    body_sizes_df = lines_df.groupBy("file_name").agg(
        F.sum(F.octet_length("raw_line") + 1).alias("body")
    )
    size = F.octet_length("header_line") + 1 + F.coalesce("body", F.lit(0))
    return files_df.join(body_sizes_df, "file_name", "left").select(
        "file_name", F.coalesce(size, F.lit(0)).alias("size_bytes")
    )


def restore_archive(
    files_df: DataFrame, lines_df: DataFrame, target: str | None = None
) -> DropFolder:
    """Write the archive's hourly files to a new drop folder, in scratch space by default.

    Each file becomes a folder of part files with headers. Lines are sorted globally, so a file's
    size only affects its number of parts; a zero-byte file has none.
    """
    spark = files_df.sparkSession
    folder = (
        ManagedFolder(spark, target) if target else create_scratch_folder(spark, "drop")
    )
    hourly_files = [file for file in files_df.collect() if hour_named(file.file_name)]
    headers = [
        (file.file_name, file.header_line)
        for file in hourly_files
        if file.header_line is not None
    ]

    staging = ManagedFolder(spark, folder.path_of("_written"))
    parts_df = _add_part_headers(
        create_dataframe(spark, headers, "file_name string, header string"), lines_df
    )
    writer = (
        parts_df.write.mode("append")
        .partitionBy("file_name")
        .option("maxRecordsPerFile", 0)
    )
    writer.text(staging.path, compression="none")

    def commit_file(file: Row) -> None:
        if file.header_line is None:
            ManagedFolder(spark, folder.path_of(file.file_name))
            return
        staged_path = f"_written/file_name={file.file_name}"
        for part in folder.glob(f"{staged_path}/part-*"):
            folder.set_modified(part, file.arrived_at)
        folder.rename(staged_path, file.file_name)

    map_concurrently(hourly_files, commit_file)
    staging.remove()
    return DropFolder(spark, folder.path)


def _add_part_headers(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Sort each file's header and lines, repeating the header where a partition starts mid-file."""
    header_lines_df = headers_df.withColumnRenamed("header", "raw_line")
    sort_keys = ["file_name", F.asc_nulls_first("line_id")]
    is_partition_start = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    repeated_header = F.when(
        is_partition_start & F.isnotnull("line_id"), F.col("header")
    )
    return (
        lines_df.unionByName(header_lines_df, allowMissingColumns=True)
        .repartitionByRange(*sort_keys)
        .join(F.broadcast(headers_df), "file_name")
        .sortWithinPartitions(*sort_keys)
        .select("file_name", F.concat_ws("\n", repeated_header, "raw_line"))
    )
