"""File naming and parsing for the hourly CSV feed.

Each hour arrives as one file with a header. If it is too large for one writer, it arrives as a
folder of the same name containing ``part-N`` files, each with a header, like Spark's CSV output.

Fields are mapped by position. They are read as strings and cast here, because Spark's own parser
accepts ``2024`` as a timestamp and ``12f`` as an amount, and does not report which field failed.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from txnlake.functions.columns import ColumnOrName, any_of
from txnlake.schema import RAW_COLUMNS, RAW_SCHEMA
from txnlake.sources.filesystem import Folder

# Hourly file name, formatted with the year, month, day and hour.
_FILE_NAME_FORMAT = "transactions_%04d_%02d_%02d_%02d.csv"
FILE_NAME_GLOB = _FILE_NAME_FORMAT.replace("%04d", "[0-9]" * 4).replace(
    "%02d", "[0-9]" * 2
)

# Validation patterns for types where Spark's cast is too permissive.
_TYPE_PATTERNS = {
    DoubleType(): r"[+-]?(\d+(\.\d*)?|\.\d+)|NaN",
    TimestampNTZType(): r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?Z?",
}

# All fields are strings, so Spark only fills the corrupt record column for a wrong field count.
_CORRUPT_RECORD_COLUMN = "_misshapen_line"
_TEXT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*RAW_COLUMNS, _CORRUPT_RECORD_COLUMN)]
)
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
    "maxColumns": "262144",
}


def file_name_at(hour: datetime) -> str:
    """Return the file name for ``hour``."""
    return _FILE_NAME_FORMAT % (hour.year, hour.month, hour.day, hour.hour)


def file_name_column(run_hour: ColumnOrName) -> Column:
    """Return the column expression equivalent of ``file_name_at``."""
    parts = [extract(run_hour) for extract in (F.year, F.month, F.day, F.hour)]
    return F.format_string(_FILE_NAME_FORMAT, *parts)


def hour_named(file_name: str) -> datetime | None:
    """Parse the hour from an hourly file name; return None if the name or hour is invalid."""
    try:
        hour = datetime(*map(int, file_name.removesuffix(".csv").split("_")[1:]))
    except (TypeError, ValueError, OverflowError):
        return None
    return hour if file_name_at(hour) == file_name else None


def parse_file_name_hour(file_name: Column) -> Column:
    """Parse the hour from fixed offsets in a file name, without validating the rest of the name."""
    # Substring extraction is much cheaper than a regex, and this runs for every scanned row.
    year = file_name.substr(14, 4)
    month = file_name.substr(19, 2)
    day = file_name.substr(22, 2)
    time = F.concat(file_name.substr(25, 2), F.lit(":00:00"))
    return F.concat_ws(" ", F.concat_ws("-", year, month, day), time).try_cast(
        "timestamp_ntz"
    )


def source_file_columns() -> list[Column]:
    """Return ``file_name`` and ``run_hour`` columns derived from a scan's file metadata."""
    base_name = F.col("_metadata.file_name")
    parent_name = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    file_name = F.when(base_name.startswith("part-"), parent_name).otherwise(base_name)
    return [
        file_name.alias("file_name"),
        parse_file_name_hour(file_name).alias("run_hour"),
    ]


def cast_field(field: StructField) -> Column:
    """Cast a string field to its declared type; return null if it is empty or fails to parse."""
    raw_value = F.col(field.name)
    typed_value = raw_value.try_cast(field.dataType)
    pattern = _TYPE_PATTERNS.get(field.dataType)
    return (
        F.when(raw_value.rlike(rf"\A(?:{pattern})\z"), typed_value)
        if pattern
        else typed_value
    )


def has_wrong_field_count() -> Column:
    """Return a predicate matching parsed lines that did not have exactly ten fields."""
    return F.col(_CORRUPT_RECORD_COLUMN).isNotNull()


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and add the ten string columns parsed from ``raw_line``."""
    record = F.rtrim("raw_line", F.lit("\r"))
    fields = F.from_csv(record, _TEXT_SCHEMA.simpleString(), _CSV_OPTIONS)
    non_blank_df = lines_df.filter(F.col("raw_line").rlike(r"[^\x00-\x20]"))
    # The generator keeps predicate pushdown from duplicating from_csv, so each line is parsed once.
    return non_blank_df.select("*", F.inline(F.array(fields)))


def convert_fields(
    df: DataFrame,
    passthrough_columns: Sequence[ColumnOrName],
    schema: StructType = RAW_SCHEMA,
) -> DataFrame:
    """Cast fields to ``schema``, keep ``passthrough_columns`` and flag ``malformed`` rows."""
    presence_flags = {field.name: f"_given_{field.name}" for field in schema}
    typed_df = df.select(
        *(cast_field(field).alias(field.name) for field in schema),
        *passthrough_columns,
        has_wrong_field_count().alias("malformed"),
        *(F.isnotnull(name).alias(flag) for name, flag in presence_flags.items()),
    )
    cast_failed = any_of(
        F.col(flag) & F.isnull(name) for name, flag in presence_flags.items()
    )
    return typed_df.withColumn("malformed", F.col("malformed") | cast_failed).drop(
        *presence_flags.values()
    )


def has_blank_header(spark: SparkSession, path: str) -> bool:
    """Return whether a file's header is blank, which would make Spark skip its first record."""
    entry = Folder(spark, path)
    return entry.starts_with_blank_line(min(entry.glob("part-*"), default=""))


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = RAW_SCHEMA,
    *,
    header: bool = True,
) -> DataFrame:
    """Read CSV files into typed rows with ``file_name``, ``run_hour`` and ``malformed``.

    ``schema`` may narrow IDs to 32 bits; an ID that overflows becomes null and its row malformed.
    """
    reader = spark.read.schema(_TEXT_SCHEMA).options(header=header, **_CSV_OPTIONS)
    return convert_fields(reader.csv(paths), source_file_columns(), schema)
