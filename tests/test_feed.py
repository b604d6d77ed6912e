"""Tests for reading and landing hourly files. All corrupt input is synthetic test data."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    HEADER,
    T0,
    at,
    column,
    csv_line,
    list_data_files,
    write_hourly_file,
    create_df,
    raw,
)
from txnlake.jobs.bronze import land_files, quarantine_hours, quarantine_lines
from txnlake.jobs.gates import check_arrivals
from txnlake.jobs.silver import load_file
from txnlake.plans.gates import build_schedule
from txnlake.queries.feed import BRONZE_LAND_SQL
from txnlake.schema import RAW_SCHEMA
from txnlake.sources.archive import list_archive, restore_archive
from txnlake.sources.csv_feed import hour_named, read_csv
from txnlake.sources.drop_folder import DropFolder
from txnlake.sources.extract import Extract
from txnlake.sources.landed import add_line_numbers, parse_landed


def _read_landed_bytes(lake, file_name: str) -> bytes:
    lines_df = (
        add_line_numbers(lake.bronze.read())
        .filter(F.col("file_name") == file_name)
        .sort("line_no")
    )
    rows = lines_df.collect()
    assert [row.line_no for row in rows] == list(range(1, len(rows) + 1))
    return "".join(f"{row.raw_line}\n" for row in rows).encode()


@pytest.mark.parametrize(
    ("name", "hour"),
    [
        ("transactions_2024_02_29_23.csv", datetime(2024, 2, 29, 23)),
        ("transactions_2023_02_29_23.csv", None),
        ("transactions_2024_02_29_24.csv", None),
        ("transactions_2024_2_29_23.csv", None),
        ("transactions_2024_02_29.csv", None),
        ("transactions_2024_02_29_23_00.csv", None),
        ("transactions_2024_02_29_23_copy.csv", None),
        ("transactions_2024_02_29_23.csv.tmp", None),
        ("Transactions_2024_02_29_23.csv", None),
        ("", None),
    ],
)
def test_file_name_parsing_requires_exact_format_and_valid_hour(name, hour):
    assert hour_named(name) == hour


def test_folder_without_hourly_files_returns_no_rows(spark, tmp_path):
    (tmp_path / "transactions_2024_03_10_25.csv").write_text(
        f"{HEADER}\n{csv_line(raw(1))}\n"
    )
    assert DropFolder(spark, tmp_path).read().isEmpty()


def test_flags_wrong_field_count_despite_column_pruning(spark, tmp_path):
    line = csv_line(raw(1))
    write_hourly_file(tmp_path, T0, line, line + ",surplus", line.rsplit(",", 1)[0])
    assert column(DropFolder(spark, tmp_path).read(), "malformed") == [
        False,
        True,
        True,
    ]


def test_flags_scientific_notation_but_accepts_large_amounts(spark, tmp_path):
    write_hourly_file(
        tmp_path, T0, raw(1, amount="1e20"), raw(2, amount="1" + "0" * 20)
    )
    parsed_df = DropFolder(spark, tmp_path).read().select("amount", "malformed")
    assert_same_rows(parsed_df, [(None, True), (1e20, False)])


def test_blank_header_does_not_drop_records(spark, lake, tmp_path):
    drop_dir = tmp_path / "drop"
    write_hourly_file(drop_dir, T0, raw(1))
    paths = [
        write_hourly_file(drop_dir, at(hours=1), raw(2)),
        write_hourly_file(drop_dir, at(hours=2), raw(3), part=0),
    ]
    for path, blank_header in zip(paths, ["", " \r"]):
        path.write_text(path.read_text().replace(HEADER, blank_header))
    drop_folder = DropFolder(spark, drop_dir)
    assert column(drop_folder.read(), "transaction_id") == [1, 2, 3]
    land_files(lake, drop_folder)
    assert_same_rows(parse_landed(lake.bronze.read()), drop_folder.read())
    assert [run.normal_rows for run in load_file(lake, T0, str(paths[0]))] == [1]


def test_32_bit_schema_flags_overflowing_ids(spark, tmp_path):
    path = write_hourly_file(tmp_path, T0, raw(2**31 - 1), raw(2**31))
    int32_schema = StructType.fromDDL(
        RAW_SCHEMA.simpleString().replace("bigint", "int")
    )
    parsed_df = read_csv(spark, str(path), int32_schema).select(
        "transaction_id", "malformed"
    )
    assert_same_rows(parsed_df, [(2**31 - 1, False), (None, True)])


def test_arrival_check_reports_missing_and_empty_files(spark, tmp_path):
    write_hourly_file(tmp_path, T0)
    write_hourly_file(tmp_path, at(hours=1)).write_bytes(b"")
    write_hourly_file(tmp_path, at(hours=3), part=0)
    schedule_df = build_schedule(spark, [at(hours=offset) for offset in range(4)])
    assert check_arrivals(
        schedule_df, DropFolder(spark, tmp_path).listing()
    ).problems == [
        "source file transactions_2024_03_10_03.csv is EMPTY",
        "source file transactions_2024_03_10_04.csv is MISSING",
    ]


def test_restored_listing_matches_archive_listing(spark, awkward_dir):
    extract = Extract(spark, awkward_dir)
    archived_files = list_archive(extract.files, extract.lines).collect()
    restored_files_df = restore_archive(extract.files, extract.lines).listing()
    assert_same_rows(
        restored_files_df,
        [file for file in archived_files if hour_named(file.file_name)],
    )


def test_large_archived_file_is_restored_in_parts_and_lands_as_one_file(
    spark, lake, awkward_dir, configure
):
    extract = Extract(spark, awkward_dir)
    single_part = restore_archive(extract.files, extract.lines)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    multi_part = restore_archive(extract.files, extract.lines)
    roots = [
        Path(drop_folder.root.path.removeprefix("file:"))
        for drop_folder in (single_part, multi_part)
    ]
    assert all(file.is_dir() for root in roots for file in root.glob("*.csv"))
    single_part_count, multi_part_count = (
        len(list(root.glob("*.csv/part-*"))) for root in roots
    )
    assert single_part_count == len(single_part.hours()) and multi_part_count >= 8
    assert_same_rows(multi_part.read(), single_part.read())
    assert_same_rows(multi_part.listing(), single_part.listing())

    land_files(lake, multi_part)
    partition_col = lake.bronze.layout.folder_name().alias("folder")
    lines_df = add_line_numbers(lake.bronze.read()).select(
        partition_col, "file_name", "line_no", "raw_line"
    )
    assert_matches_sql(lines_df, BRONZE_LAND_SQL, awkward_dir)
    assert_same_rows(parse_landed(lake.bronze.read()), multi_part.read())


def test_part_files_land_in_numeric_order(spark, lake, tmp_path):
    for part in (10, 9):
        write_hourly_file(tmp_path / "drop", T0, raw(part), part=part)
    expected_file = write_hourly_file(tmp_path, T0, raw(9), raw(10))
    land_files(lake, DropFolder(spark, tmp_path / "drop"))
    assert _read_landed_bytes(lake, expected_file.name) == expected_file.read_bytes()


def test_file_with_multiple_input_splits_lands_byte_for_byte(
    spark, lake, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "3k"})
    lines = [
        csv_line(raw(n, customer_name=f"Zoë {n}")) if n % 9 else "" for n in range(300)
    ]
    path = write_hourly_file(tmp_path / "drop", T0)
    header_with_bom = "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER
    path.write_bytes(
        "".join(f"{line}\r\n" for line in [header_with_bom, *lines, HEADER]).encode()
    )

    land_files(lake, DropFolder(spark, path.parent))
    assert len(list_data_files(lake.bronze.root.path)) > 5
    assert _read_landed_bytes(lake, path.name) == path.read_bytes()
    assert_same_rows(parse_landed(lake.bronze.read()), read_csv(spark, str(path)))


def test_reingesting_file_overwrites_only_that_file(spark, lake, tmp_path):
    drop_dir = tmp_path / "drop"
    write_hourly_file(drop_dir, T0, raw(1), raw(2))
    other_file = write_hourly_file(drop_dir, at(hours=1), raw(3))
    assert land_files(lake, DropFolder(spark, drop_dir)) == [T0, at(hours=1)]
    other_partition_files = {
        path
        for path in list_data_files(lake.bronze.root.path)
        if "hour=03" in str(path)
    }

    resent_file = write_hourly_file(drop_dir, T0, raw(9))
    land_files(lake, DropFolder(spark, drop_dir), [T0])
    assert other_partition_files < list_data_files(lake.bronze.root.path)
    for path in (resent_file, other_file):
        assert _read_landed_bytes(lake, path.name) == path.read_bytes()


def test_line_with_multiple_violations_is_quarantined_once_and_unchanged(spark, lake):
    invalid_line = csv_line(raw(None, amount="$5", customer_name=" Ada "))
    lines_df = create_df(
        spark,
        [(1, invalid_line), (2, csv_line(raw(2)))],
        "line_id bigint, raw_line string",
    )
    violations_df = quarantine_lines(lake, lines_df)
    assert_same_rows(
        violations_df, [(1, "transaction_id", "MISSING"), (1, "amount", "BAD_TYPE")]
    )
    assert column(spark.read.parquet(lake.path_of("quarantine")), "raw_line") == [
        invalid_line
    ]


def test_corrected_file_clears_only_its_quarantine_partition(spark, lake, tmp_path):
    drop_dir = tmp_path / "drop"
    hours = [T0, at(hours=1)]
    for hour in hours:
        write_hourly_file(drop_dir, hour, raw(1), "", "2,cut off")
    land_files(lake, DropFolder(spark, drop_dir))
    violations_df = quarantine_hours(lake, hours).select(
        "run_hour", "line_no", "reason"
    )
    assert_same_rows(violations_df, [(hour, 4, "FIELD_COUNT") for hour in hours])

    write_hourly_file(drop_dir, T0, raw(1), raw(2))
    land_files(lake, DropFolder(spark, drop_dir), [T0])
    assert quarantine_hours(lake, [T0]).isEmpty()
    assert column(spark.read.parquet(lake.path_of("bronze_rejects")), "hour") == [3]
