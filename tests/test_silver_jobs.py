"""Test silver loads: stored output, deduplication, reruns and failure recovery."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, physical_plan
from tests.failures import Stopped, failing
from tests.rows import T0, at, create_bronze_df, column, list_data_files, raw, sha256
from tests.scans import counting_scans
from txnlake.jobs import silver as silver_job
from txnlake.jobs.incremental import fact_table
from txnlake.jobs.silver import (
    HourSize,
    finished_runs,
    load_hours,
    load_unfinished,
    prepare_load,
)
from txnlake.plans.silver import clean_bronze, deduplicate_bronze
from txnlake.settings import IMMEDIATE_RETRY, LatenessThresholds, SilverRules
from txnlake.sources.table import Table


def test_load_masks_pii_in_both_layers_and_accounts_for_every_row(spark, lake):
    bronze = create_bronze_df(
        spark,
        raw(1, customer_name=None, account_number=None),
        raw(2, delay=10),
        raw(2, delay=9000, run_hour=T0),
        raw(3, delay=2000, amount=2.5),
        raw(None),
        raw(4, amount=float("nan")),
    )
    assert_same_rows(load_hours(lake, bronze), [(T0, 6, 2, 1, 1, 1, 1, 12.5, 10.0)])
    pii_hashes = sha256("Ada Example"), sha256("0001-01")
    assert_same_rows(
        lake.read_layers().select(
            "transaction_id", "layer", "customer_name", "account_number"
        ),
        [
            (1, "silver", sha256("UNKNOWN"), None),
            (2, "dlq", *pii_hashes),
            (3, "silver", *pii_hashes),
        ],
    )


@pytest.mark.parametrize("keep_unreceived", [False, True])
def test_load_applies_silver_rules(spark, lake, keep_unreceived):
    rules = SilverRules(keep_unreceived=keep_unreceived)
    unreceived = raw(1, received_time=None)
    bronze = create_bronze_df(spark, raw(1), raw(1, delay=90), unreceived, unreceived)
    load_hours(lake, bronze, rules)
    assert lake.dead_letters.read().count() == 2 * keep_unreceived
    assert_same_rows(lake.read_layers().drop("layer"), clean_bronze(bronze, rules))


def test_load_writes_multiple_files_for_large_hour_and_one_for_small_hour(
    spark, lake, monkeypatch, configure
):
    monkeypatch.setattr(silver_job, "_ROWS_PER_FILE", 10)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    small_hour_rows = [raw(n, at(hours=1)) for n in range(10)]
    load_hours(lake, create_bronze_df(spark, *map(raw, range(900)), *small_hour_rows))
    rows_per_file = {
        path: pq.read_metadata(path).num_rows
        for path in list_data_files(lake.silver.root.path)
    }
    assert sum(rows_per_file.values()) == 910 and max(rows_per_file.values()) < 600
    assert [
        row_count for path, row_count in rows_per_file.items() if "hour=03" in str(path)
    ] == [10]


def test_hot_id_is_deduplicated_map_side(spark, monkeypatch):
    monkeypatch.setattr(silver_job, "_ROWS_PER_FILE", 10)
    hot_rows = [
        raw(transaction_id, delay=n % 50)
        for transaction_id in (7, None)
        for n in range(300)
    ]
    bronze = create_bronze_df(
        spark, *hot_rows, *map(raw, range(300)), raw(7, at(hours=1))
    )
    deduplicated = silver_job.deduplicate_for_write(bronze)
    assert "Union" in physical_plan(deduplicated)
    assert_same_rows(deduplicated, deduplicate_bronze(bronze))


@pytest.mark.parametrize("hot_id", [7, None])
@pytest.mark.parametrize("copies", [2, 600])
def test_precomputed_sizes_avoid_scan_unless_an_id_may_be_hot(
    spark, monkeypatch, hot_id, copies
):
    monkeypatch.setattr(silver_job, "_ROWS_PER_FILE", 10)
    df = create_bronze_df(spark, *map(raw, range(300)), *[raw(hot_id)] * copies)
    bronze, scan_count = counting_scans(df)
    deduplicated = silver_job.deduplicate_for_write(
        bronze, [HourSize(T0, 300 + copies, 300)]
    )
    plan = physical_plan(deduplicated)
    is_hot = copies == 600
    assert "piece" in plan and ("Union" in plan) == is_hot and scan_count() == is_hot
    assert_same_rows(deduplicated, deduplicate_bronze(df))


def test_stale_sizes_do_not_affect_deduplication_result(spark, monkeypatch):
    monkeypatch.setattr(silver_job, "_BYTES_PER_ROW", 0)
    bronze = create_bronze_df(
        spark, raw(1), raw(1, delay=90), raw(None), raw(2, at(hours=1))
    )
    sizes = [HourSize(T0, 10**6, 10**6), HourSize(at(days=9), 1, 1)]
    assert_same_rows(
        silver_job.deduplicate_for_write(bronze, sizes), deduplicate_bronze(bronze)
    )


def test_tied_duplicates_go_to_one_layer_if_cache_is_lost_between_writes(spark, lake):
    on_time = {"delay": 60}
    too_late = {"event_time": at(hours=-3), "delay": 3 * 3600 + 60}
    bronze = create_bronze_df(
        spark,
        *(raw(n, **overrides) for n in range(50) for overrides in (on_time, too_late))
    )
    with prepare_load(bronze.repartition(7)) as load:
        load.store_silver(lake.silver)
        spark.catalog.clearCache()
        load.store_dead_letters(lake.dead_letters)
    assert column(lake.read_layers(), "transaction_id") == list(range(50))


def test_rerun_overwrites_only_its_partitions_even_with_empty_input(spark, lake):
    late = raw(1, delay=2000)
    other_hour = raw(2, at(hours=5), delay=2000)
    load_hours(
        lake,
        create_bronze_df(spark, late, other_hour),
        SilverRules(LatenessThresholds(late_seconds=1800)),
    )
    untouched_files = {
        path for path in list_data_files(lake.root) if "hour=07" in str(path)
    }

    load_hours(lake, create_bronze_df(spark, late))
    routed = lake.read_layers().select("transaction_id", "layer")
    assert_same_rows(routed, [(1, "silver"), (2, "dlq")])
    load_hours(lake, create_bronze_df(spark), hours=[T0])
    assert column(lake.read_layers(), "transaction_id") == [2]
    assert untouched_files < list_data_files(lake.root)


def test_restart_loads_only_unfinished_hours(spark, lake):
    first_batch = [raw(1)]
    second_batch = [raw(2, at(hours=1)), raw(3, at(hours=-2), delay=3 * 3600)]
    load_unfinished(
        lake, create_bronze_df(spark, *first_batch), 1, retry=IMMEDIATE_RETRY
    )
    finished_files = list_data_files(lake.root)
    bronze = create_bronze_df(spark, *first_batch, *second_batch)

    with failing(
        Table, "replace_folders", lambda table, *_: table is lake.dead_letters
    ):
        with pytest.raises(Stopped):
            load_unfinished(lake, bronze, 2, retry=IMMEDIATE_RETRY)
    assert column(lake.read_layers(), "transaction_id") == [1, 2]
    assert column(finished_runs(lake).read(), "run_hour") == [T0]

    for attempt in (3, 4):
        load_unfinished(lake, bronze, attempt, retry=IMMEDIATE_RETRY)
    assert column(lake.read_layers(), "transaction_id") == [1, 2, 3]
    assert_same_rows(finished_runs(lake).read(), [(T0, 1), (at(hours=1), 3)])
    assert finished_files < list_data_files(lake.root)


def test_load_retries_and_succeeds_after_three_failures(spark, lake):
    attempts = count(1)

    def should_fail(table: Table, *_) -> bool:
        return table is lake.silver and next(attempts) <= 3

    with failing(Table, "replace_folders", should_fail):
        load_unfinished(lake, create_bronze_df(spark, raw(1)), 1, retry=IMMEDIATE_RETRY)
    assert column(lake.silver.read(), "transaction_id") == [1]
