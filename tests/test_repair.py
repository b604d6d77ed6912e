"""Test repairing hourly partitions from bronze, including recovery from interruptions."""

import pytest

from tests.compare import assert_same_rows
from tests.failures import Stopped, failing
from tests.rows import (
    T0,
    at,
    create_bronze_df,
    column,
    list_data_files,
    raw,
    record,
    create_silver_df,
)
from tests.scans import counting_scans
from txnlake.jobs import silver as silver_job
from txnlake.jobs.gold import StarSchema
from txnlake.jobs.repair import repair_lake
from txnlake.jobs.silver import SilverLoad, load_hours
from txnlake.plans.facts import FACTS
from txnlake.plans.silver import clean_bronze
from txnlake.sources.filesystem import Folder
from txnlake.sources.table import Table


@pytest.mark.parametrize(
    "stop",
    [
        None,
        (SilverLoad, "store_dead_letters"),
        (StarSchema, "restate"),
        (Folder, "move_files"),
    ],
    ids=["no_stop", "between_the_layers", "before_gold", "within_gold"],
)
def test_repair_matches_rebuild_and_skips_valid_hours(spark, lake, stop):
    valid = raw(8, at(days=1))
    missing_from_bronze = raw(9, at(days=2))
    spurious = raw(2, at(days=700), run_hour=T0, customer_id=5)
    load_hours(
        lake,
        create_bronze_df(
            spark, raw(1, amount=-10.0), spurious, valid, missing_from_bronze
        ),
    )
    gold = StarSchema(lake, lake.silver, T0)
    gold.rebuild()
    untouched_files = {
        path
        for path in list_data_files(lake.root)
        if {"day=11", "day=12"} & set(path.parts)
    }

    bronze_rows = [
        raw(1),
        raw(3, delay=9000, run_hour=T0),
        raw(4, at(days=-50), customer_id=2),
        valid,
    ]
    bronze = create_bronze_df(spark, *bronze_rows)
    if stop:
        with failing(*stop), pytest.raises(Stopped):
            repair_lake(lake, bronze, T0)
    assert repair_lake(lake, bronze, T0) == [at(days=-50), T0]

    expected = clean_bronze(create_bronze_df(spark, *bronze_rows, missing_from_bronze))
    assert_same_rows(lake.read_layers().drop("layer"), expected)
    for name, fact in FACTS.items():
        assert_same_rows(gold.tables[name].read(), fact.build(lake.silver.read()))
    assert column(gold.tables["dim_customers"].read(), "customer_id") == [1, 2]
    files_after_repair = list_data_files(lake.root)
    assert repair_lake(
        lake, bronze, T0
    ) == [] and untouched_files < files_after_repair == list_data_files(lake.root)


def test_repair_scans_bronze_twice_and_does_not_reread_written_hours(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(silver_job, "_BYTES_PER_ROW", 0)
    load_hours(lake, create_bronze_df(spark, raw(1, amount=-10.0)))
    old_files = list_data_files(lake.silver.root.path)
    bronze, scan_count = counting_scans(
        create_bronze_df(spark, raw(1), raw(1), raw(None), raw(2, at(days=1)))
    )

    def is_rewritten(table: Table, *_) -> bool:
        return table is lake.silver and list_data_files(table.root.path) != old_files

    with failing(Table, "read_folders", is_rewritten):
        assert repair_lake(lake, bronze, T0) == [T0, at(days=1)]
    assert scan_count() == 2


def test_interrupted_repair_resumes_without_bronze_rows(spark, lake):
    load_hours(lake, create_bronze_df(spark, raw(1)))
    gold = StarSchema(lake, lake.silver, T0)
    gold.rebuild()
    with failing(StarSchema, "restate"), pytest.raises(Stopped):
        repair_lake(lake, create_bronze_df(spark, raw(2, at(days=40), run_hour=T0)), T0)
    assert repair_lake(lake, create_bronze_df(spark), T0) == [T0]
    for name, fact in FACTS.items():
        assert_same_rows(gold.tables[name].read(), fact.build(lake.silver.read()))


def test_small_facts_share_one_scan_and_preserve_edge_case_rows(spark, lake):
    columns = [
        "customer_id",
        "region",
        "amount",
        "transaction_type",
        "event_time",
        "record_status",
    ]
    edge_cases = [record(2) | {name: None} for name in columns]
    edge_cases += [record(3, amount=0.004), record(4, at(days=1), amount=float("nan"))]
    late = record(1, at(hours=1), delay=2000, transaction_type="CREDIT")
    df = create_silver_df(spark, late, late, record(5, delay=9000), *edge_cases)
    silver, scan_count = counting_scans(df)
    gold = StarSchema(lake, silver, T0)

    gold.rebuild()
    assert scan_count() == 4
    daily = gold.tables["fct_transactions_daily"]
    with failing(
        Table, "read_folders", lambda table, partitions: table is daily and partitions
    ):
        gold.restate([T0])
    assert scan_count() == 8
    for name, fact in FACTS.items():
        assert_same_rows(gold.tables[name].read(), fact.build(df))
