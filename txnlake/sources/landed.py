"""The bronze format: every raw line of a file, unchanged, with its position in the file.

A line's position consists of its part file, the byte offset of the input block it starts in, and a
sequential counter within that block. All three are available to the task reading the block, so a
file of any size is ingested in parallel without a shuffle.

Reading it back requires one metadata row per block. That table is materialized before the join so
Spark knows its size: it is broadcast when small and shuffled otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.sources.csv_feed import convert_fields, source_file_columns, split_lines
from txnlake.sources.scratch import materialize

LANDED_SCHEMA = (
    "file_name string, part_name string, part_bytes bigint, block_offset bigint, "
    "block_row bigint, raw_line string, run_hour timestamp_ntz"
)

_PART_KEYS = ["file_name", "part_name"]
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_raw_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read hourly files as raw lines in the bronze format, preserving carriage returns."""
    return spark.read.text(list(paths), lineSep="\n").select(
        *source_file_columns(),
        F.col("_metadata.file_name").alias("part_name"),
        F.col("_metadata.file_size").alias("part_bytes"),
        F.col("_metadata.file_block_start").alias("block_offset"),
        F.monotonically_increasing_id().alias("block_row"),
        F.col("value").alias("raw_line"),
    )


def add_line_numbers(landed_df: DataFrame) -> DataFrame:
    """Return landed lines as ``run_hour``, ``file_name``, 1-based ``line_no`` and ``raw_line``.

    Appending a line feed to each line reconstructs the file; part files are concatenated, keeping
    only the first header. Spark's line reader strips a leading byte order mark (BOM), so it is
    restored when the part's size exceeds the total size of its lines.
    """
    part_no = F.regexp_extract("part_name", r"\Apart-(\d+)", 1).try_cast("bigint")
    file_window = Window.partitionBy("file_name").orderBy(
        part_no, "part_name", "block_offset"
    )
    has_repeated_header = (F.col("block_offset") == 0) & (
        F.row_number().over(file_window) > 1
    )
    blocks_df = (
        landed_df.groupBy(*_PART_KEYS, "block_offset")
        .agg(
            F.min("block_row").alias("first_row"),
            F.max("block_row").alias("last_row"),
            F.sum(F.octet_length("raw_line") + 1).alias("bytes"),
        )
        .withColumn("first_row", F.col("first_row") + has_repeated_header.cast("int"))
        .withColumns(
            {
                "last_line": F.sum(F.col("last_row") - F.col("first_row") + 1).over(
                    file_window
                ),
                "line_bytes": F.sum("bytes").over(Window.partitionBy(*_PART_KEYS)),
            }
        )
    )
    line_no = F.col("last_line") - F.col("last_row") + F.col("block_row")
    bom_stripped = (line_no == 1) & (F.col("part_bytes") > F.col("line_bytes"))
    line_with_bom = F.when(bom_stripped, F.concat(F.lit(_BYTE_ORDER_MARK), "raw_line"))
    return (
        landed_df.join(materialize(blocks_df, "blocks"), [*_PART_KEYS, "block_offset"])
        .filter(F.col("block_row") >= F.col("first_row"))
        .select(
            "run_hour",
            "file_name",
            line_no.alias("line_no"),
            line_with_bom.otherwise(F.col("raw_line")).alias("raw_line"),
        )
    )


def parse_landed(landed_df: DataFrame) -> DataFrame:
    """Parse landed lines into the same typed rows that ``read_csv`` returns for the files."""
    first_blocks = landed_df.filter("block_offset = 0").groupBy(*_PART_KEYS)
    headers_df = first_blocks.agg(F.min("block_row").alias("block_row"))
    records_df = landed_df.join(
        materialize(headers_df, "headers"), [*_PART_KEYS, "block_row"], "left_anti"
    )
    return convert_fields(split_lines(records_df), ["file_name", "run_hour"])
