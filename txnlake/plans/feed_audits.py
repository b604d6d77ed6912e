"""Data quality audits of the raw feed: files, invalid lines, missing values and resent rows."""

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.columns import all_of
from txnlake.functions.times import HOUR, MICROSECOND, SECOND, to_ticks, timestamp
from txnlake.operators.joins import lookup_join
from txnlake.operators.latest import find_duplicate_values
from txnlake.schema import RAW_COLUMNS, RAW_SCHEMA, REQUIRED_COLUMNS
from txnlake.settings import LatenessThresholds
from txnlake.sources.csv_feed import (
    file_name_column,
    has_wrong_field_count,
    parse_file_name_hour,
    split_lines,
    cast_field,
)
from txnlake.sources.scratch import materialize


def detect_header_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each file's header with the declared schema and count the data lines affected.

    Fields are mapped by position, so a REORDERED file loads without error but yields wrong values.
    """
    header = F.col("header_line")
    expected_cols = F.lit(list(RAW_COLUMNS))
    lowercase_header = F.translate(
        header, string.ascii_uppercase, string.ascii_lowercase
    )
    actual_cols = F.transform(F.split(lowercase_header, ","), lambda name: F.trim(name))
    status = (
        F.when(header.isNull(), "EMPTY")
        .when(header == ",".join(RAW_COLUMNS), "OK")
        .when(actual_cols == expected_cols, "COSMETIC")
        .when(F.sort_array(actual_cols) == F.sort_array(expected_cols), "REORDERED")
        .otherwise("DIFFERENT")
    )
    missing_count = F.size(
        F.coalesce(F.array_except(expected_cols, actual_cols), expected_cols)
    )
    return _add_data_line_counts(files, lines).select(
        "file_name",
        status.alias("header_status"),
        missing_count.alias("missing_columns"),
        "data_lines",
    )


def file_delays(
    files: DataFrame,
    lines: DataFrame,
    limits: LatenessThresholds = LatenessThresholds(),
) -> DataFrame:
    """Report each hourly file's arrival delay past the end of its hour, and its data line count.

    Record latency ends when the bank receives a record, so file delays do not affect record status.
    """
    file_name = F.col("file_name")
    run_hour = F.col("run_hour")
    delay = to_ticks("arrived_at", SECOND) - to_ticks(run_hour + HOUR, SECOND)
    timeliness = (
        F.when(delay <= limits.normal_seconds, "ON_TIME")
        .when(delay <= limits.late_seconds, "LATE")
        .otherwise("SLA_MISSED")
    )
    hourly_files_df = files.withColumn(
        "run_hour", parse_file_name_hour(file_name)
    ).filter(
        (file_name_column(run_hour) == file_name)
        & (run_hour >= timestamp(datetime.min))
    )
    return _add_data_line_counts(hourly_files_df, lines).select(
        "run_hour",
        "file_name",
        "arrived_at",
        delay.alias("delay_seconds"),
        timeliness.alias("timeliness"),
        "data_lines",
    )


def _add_data_line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    non_empty_df = lines.filter(F.col("raw_line") != "")
    line_counts_df = non_empty_df.groupBy("file_name").agg(
        F.count("*").alias("data_lines")
    )
    return files.join(line_counts_df, "file_name", "left").fillna(0, ["data_lines"])


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail schema validation, each with its ``violations``.

    A wrong field count is reported as a single violation on column ``*``, since field positions
    are then unreliable. Otherwise each required field is checked for MISSING and BAD_TYPE.
    """

    def build_violation(column: str, reason: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"), F.lit(reason).alias("reason")
        )

    field_violations = [
        F.when(F.isnull(name), build_violation(name, "MISSING")).when(
            cast_field(RAW_SCHEMA[name]).isNull(), build_violation(name, "BAD_TYPE")
        )
        for name in REQUIRED_COLUMNS
    ]
    violations = F.when(
        has_wrong_field_count(), F.array(build_violation("*", "FIELD_COUNT"))
    ).otherwise(F.array_compact(F.array(*field_violations)))
    validated_df = split_lines(lines).select(
        *lines.columns, violations.alias("violations")
    )
    return validated_df.filter(F.size("violations") > 0)


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Compute row, missing value and exact distinct counts per run date and raw column.

    Columns are unpivoted into narrow rows with one value column per type. Equal values are
    pre-aggregated before the shuffle, which spreads even a single column and date across all tasks.
    """
    integer_cols = {
        name: F.col(name) for name in ("transaction_id", "customer_id", "branch_id")
    }
    integer_cols |= {
        name: to_ticks(name, MICROSECOND) for name in ("event_time", "received_time")
    }
    # Treat NaN as missing. Adding zero normalizes -0.0 to 0.0.
    amount_cols = {"amount": F.when(~F.isnan("amount"), F.col("amount") + 0.0)}
    string_cols = {
        name: F.col(name)
        for name in RAW_COLUMNS
        if name not in integer_cols | amount_cols
    }
    cols_by_type = {"number": integer_cols, "money": amount_cols, "text": string_cols}

    stack_args = [
        value
        for index, name in enumerate(RAW_COLUMNS)
        for value in (
            F.lit(index),
            *(cols.get(name, F.lit(None)) for cols in cols_by_type.values()),
        )
    ]
    is_missing = all_of(map(F.isnull, cols_by_type))
    check_failed = F.col("column_name").isin(*REQUIRED_COLUMNS) & (
        F.col("missing_count") > 0
    )
    return (
        bronze.select(
            F.to_date("run_hour").alias("run_date"),
            F.stack(F.lit(len(RAW_COLUMNS)), *stack_args).alias("place", *cols_by_type),
        )
        .groupBy("run_date", "place", *cols_by_type)
        .count()
        .groupBy(
            "run_date", F.lit(list(RAW_COLUMNS))[F.col("place")].alias("column_name")
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_missing, F.col("count")).otherwise(0)).alias(
                "missing_count"
            ),
            F.count_if(~is_missing).alias("distinct_count"),
        )
        .withColumn("passed", ~check_failed)
    )


def find_resent_transactions(bronze: DataFrame) -> DataFrame:
    """Find transactions received more than once and list the columns where duplicates differ.

    Most ids are unique. Duplicates are found first from the id column alone, so the string
    comparison, which requires a sort, runs only on those rows.
    """

    def has_differing_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    duplicate_ids_df = materialize(
        find_duplicate_values(bronze, "transaction_id"), "resent"
    )
    compare_cols = [
        name for name in RAW_COLUMNS if name not in ("transaction_id", "received_time")
    ]
    differing_cols = F.concat_ws(
        ",", *(F.when(has_differing_values(name), name) for name in compare_cols)
    )
    return (
        lookup_join(bronze, duplicate_ids_df, ["transaction_id"], "inner")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            # The set size is bounded by the number of run hours, not the number of duplicates.
            F.size(F.collect_set("run_hour")).cast("bigint").alias("file_count"),
            F.min("received_time").alias("first_received"),
            F.max("received_time").alias("last_received"),
            differing_cols.alias("differing_columns"),
        )
    )
