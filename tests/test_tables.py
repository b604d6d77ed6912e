"""Tests for stored tables: layout, partition pruning, overwrites, and failure recovery."""

from datetime import datetime
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, physical_plan
from tests.failures import Stopped, failing
from tests.rows import (
    T0,
    at,
    column,
    list_data_files,
    create_df,
    record,
    create_silver_df,
)
from txnlake.functions.times import HOUR, timestamp
from txnlake.sources import table as table_module
from txnlake.sources.filesystem import Folder, ManagedFolder
from txnlake.sources.layouts import BY_RUN_HOUR, CalendarLayout
from txnlake.sources.published import PublishedTable
from txnlake.sources.saved_state import StateStore
from txnlake.sources.scratch import materialize, get_shared_root
from txnlake.sources.table import Table
from txnlake.sources.updater import PartitionUpdater

SCHEMA = "t timestamp_ntz, k int, v int"
NEXT_DAY = at(days=1)


@pytest.fixture
def table(spark, lake) -> Table:
    df = create_df(spark, [(T0, 1, 10), (T0, None, 20), (NEXT_DAY, 1, 30)], SCHEMA)
    return lake.rebuild("table", df, CalendarLayout("t", "day"))


def test_silver_writes_twelve_column_snappy_parquet_in_zero_padded_partitions(
    spark, lake
):
    df = create_silver_df(spark, record(1))
    (path,) = list_data_files(lake.silver.overwrite(df).root.path)
    assert path.parent == Path(lake.root, "silver/year=2024/month=03/day=10/hour=02")
    metadata = pq.read_metadata(path)
    assert (metadata.num_columns, metadata.row_group(0).column(0).compression) == (
        12,
        "SNAPPY",
    )
    assert_same_rows(lake.silver.read(), df)


def test_silver_reads_legacy_int32_ids_and_zoned_timestamps_as_utc(
    spark, lake, configure
):
    configure({"spark.sql.session.timeZone": "UTC"})
    df = create_silver_df(spark, record(1))
    legacy_casts = {
        name: F.col(name).cast("int") for name in df.columns if name.endswith("_id")
    }
    legacy_casts |= {
        name: F.col(name).cast("timestamp") for name in ("event_time", "received_time")
    }
    partition_path = lake.silver.root.path_of(BY_RUN_HOUR.folder_at(T0))
    df.withColumns(legacy_casts).drop("run_hour").write.parquet(partition_path)
    assert_same_rows(lake.silver.read(), df)


def test_unwritten_table_reads_as_empty(lake):
    assert not lake.silver.is_built()
    assert lake.silver.read().count() == lake.silver.read_between(T0).count() == 0


def test_range_read_scans_only_matching_partitions(spark, lake):
    new_year = datetime(2025, 1, 1)
    hours = [
        new_year + (at(hours=offset) - T0) for offset in (-30, -2, -1, 0, 2, 3, 800)
    ]
    lake.silver.overwrite(
        create_silver_df(spark, *(record(n, hour) for n, hour in enumerate(hours)))
    )
    df = lake.silver.read_between(hours[2], hours[5])
    assert column(df, "run_hour") == hours[2:5]
    assert len(df.inputFiles()) == 3


def test_range_read_handles_day_month_and_year_boundaries(spark, lake):
    days = map(
        datetime.fromisoformat, ["2023-12-31", "2024-01-01", "2024-02-01", "2025-01-01"]
    )
    hours = [day + offset * HOUR for day in days for offset in (0, 23)]
    lake.silver.overwrite(create_silver_df(spark, *(record(1, hour) for hour in hours)))
    for start, end in combinations([datetime.min, *hours[1::2], datetime.max], 2):
        df = lake.silver.read_between(start, end)
        expected = [hour for hour in hours if start <= hour < end]
        assert (column(df, "run_hour"), len(df.inputFiles())) == (
            expected,
            len(expected),
        )


def test_run_hour_filter_prunes_partitions(spark, lake):
    lake.silver.overwrite(create_silver_df(spark, record(1)))
    plan = physical_plan(lake.silver.read().filter(F.col("run_hour") > timestamp(T0)))
    (partition_filters,) = (
        line for line in plan.splitlines() if "PartitionFilters" in line
    )
    assert "make_timestamp" in partition_filters


def test_replace_with_empty_input_clears_only_target_partitions(spark, table):
    untouched_files = {
        path for path in list_data_files(table.root.path) if "day=11" in str(path)
    }
    table.replace_folders(table.no_rows(), table.folders_at([T0, at(days=5)]))
    assert_same_rows(table.read(), [(NEXT_DAY, 1, 30)])
    assert untouched_files < list_data_files(table.root.path)


def test_large_partition_is_written_by_multiple_tasks(spark, lake, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    df = spark.range(100_000, numPartitions=8).withColumn("run_hour", timestamp(T0))
    assert len(list_data_files(lake.rebuild("crowded", df, BY_RUN_HOUR).root.path)) >= 4


@pytest.mark.parametrize(
    ("hour", "in_order"), [("id div 50", True), ("id % 16", False)]
)
def test_large_copy_shuffles_only_if_input_is_not_clustered_by_partition(
    spark, lake, monkeypatch, configure, hour, in_order
):
    monkeypatch.setattr(table_module, "_CHEAP_SHUFFLE_BYTES", 0)
    configure({"spark.sql.files.minPartitionNum": "8"})
    run_hour = timestamp(T0) + F.expr(hour) * HOUR
    source_df = materialize(
        spark.range(800, numPartitions=8).withColumn("run_hour", run_hour), "test"
    )
    target = lake.table("copy", source_df.schema, BY_RUN_HOUR)
    assert target.is_clustered(source_df) == in_order
    assert_same_rows(target.copy_from(source_df).read(), source_df)
    assert len(list_data_files(target.root.path)) == 16


def test_unclustered_input_skips_shuffle_if_output_files_are_large_enough(
    spark, lake, monkeypatch, configure
):
    monkeypatch.setattr(table_module, "_CHEAP_SHUFFLE_BYTES", 0)
    configure({"spark.sql.files.minPartitionNum": "8"})
    run_hour = timestamp(T0) + F.expr("id % 20") * HOUR
    source_df = materialize(
        spark.range(800, numPartitions=8).withColumn("run_hour", run_hour), "test"
    )
    target = lake.table("copy", source_df.schema, BY_RUN_HOUR)
    assert target.is_clustered(source_df, file_bytes=1) and not target.is_clustered(
        source_df, file_bytes=1 << 20
    )
    with table_module.unsorted_writes(spark):
        target.append(source_df, clustered=True)
    assert_same_rows(target.read(), source_df)
    assert len(list_data_files(target.root.path)) == 8 * 20


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(spark, table):
    untouched_files = {
        path for path in list_data_files(table.root.path) if "day=11" in str(path)
    }
    PartitionUpdater(table).upsert(
        create_df(spark, [(T0, None, 21), (T0, 2, 40)], SCHEMA), ["t", "k"]
    )
    assert column(table.read(), "v") == [10, 21, 30, 40]
    assert untouched_files < list_data_files(table.root.path)
    assert not table.root.glob("_staging/*")


def test_failure_during_staging_leaves_table_unchanged(table):
    doubled_df = table.read().withColumn("v", F.col("v") * 2)
    with failing(
        Folder, "mark", lambda _, name, *args: name == "_STAGED"
    ), pytest.raises(Stopped):
        PartitionUpdater(table).rewrite(doubled_df, table.folders(), "double")
    assert not PartitionUpdater(table).has_applied("double")
    assert column(table.read(), "v") == [10, 20, 30]


def test_next_update_recovers_from_failure_during_copy(table):
    doubled_df = table.read().withColumn("v", F.col("v") * 2)
    with failing(Table, "replace_folders"), pytest.raises(Stopped):
        PartitionUpdater(table).rewrite(doubled_df, table.folders(), "double")
    # Worst case: a partition's old rows are deleted but its new rows are not yet written.
    table.replace_folders(table.no_rows(), table.folders_at([T0]))
    assert PartitionUpdater(table).has_applied("double")
    assert column(table.read(), "v") == [20, 40, 60]

    PartitionUpdater(table).rewrite(
        table.read().filter("v > 20"), table.folders(), "filter"
    )
    assert column(PartitionUpdater(table).table.read(), "v") == [40, 60]


def test_recovery_moves_remaining_staged_files_into_place(table):
    doubled_df = table.read().withColumn("v", F.col("v") * 2)
    move_failure = failing(
        Folder, "move_files", lambda _, name, target: name.endswith("day=11")
    )
    with move_failure, pytest.raises(Stopped):
        PartitionUpdater(table).rewrite(doubled_df, table.folders())
    (staged_file,) = Path(table.root.path, "_staging").rglob("*.parquet")
    assert column(PartitionUpdater(table).table.read(), "v") == [20, 40, 60]
    assert staged_file.name in {path.name for path in list_data_files(table.root.path)}


def test_state_store_keeps_previous_state_after_failed_save(spark, table):
    assert StateStore(table, "state", "id bigint").read().isEmpty()
    for count in (1, 2, 3):
        StateStore(table, "state", "id bigint").save(spark.range(count))
    with failing(Table, "overwrite", after=True), pytest.raises(Stopped):
        StateStore(table, "state", "id bigint").save(spark.range(4))
    assert (
        StateStore(table, "state", "id bigint").read().count()
        == table.read().count()
        == 3
    )


@pytest.mark.parametrize(
    ("stop", "kept"),
    [
        (lambda: failing(Table, "replace_folders", after=True), []),
        (
            lambda: failing(Folder, "mark", lambda _, name, *args: name == "_SETTLED"),
            [40],
        ),
    ],
    ids=["before_the_step_is_recorded", "after_it"],
)
def test_interrupted_first_write_commits_only_if_step_was_recorded(
    spark, table, stop, kept
):
    df = create_df(spark, [(at(days=2), 1, 40)], SCHEMA)
    with stop(), pytest.raises(Stopped):
        PartitionUpdater(table).rewrite(df, table.folders_of(df), "add")
    assert PartitionUpdater(table).has_applied("add") == bool(kept)
    assert column(table.read(), "v") == [10, 20, 30, *kept]


def test_readers_see_only_builds_that_passed_audit(spark, tmp_path):
    live = PublishedTable(spark, tmp_path / "live", "id bigint")
    assert not live.publish(spark.range(1), audit=lambda _: False)
    assert live.read().count() == 0
    assert live.publish(
        spark.range(2), audit=lambda build_df: live.read().count() < build_df.count()
    )
    snapshot_df = live.read()

    with failing(Table, "overwrite", after=True), pytest.raises(Stopped):
        live.publish(spark.range(3), audit=lambda _: True)
    assert live.read().count() == 2
    assert live.publish(spark.range(4), audit=lambda _: True)
    assert (snapshot_df.count(), live.read().count()) == (2, 4)


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, tmp_path)


def test_materialize_writes_to_session_shared_root(spark):
    files = materialize(spark.range(5), "test").inputFiles()
    root = get_shared_root(spark).removeprefix("file:")
    assert files and all(root in path for path in files)
