"""Tests for the incremental fact load strategies: append, upsert and lookback refresh."""

from datetime import timedelta

import pytest

from tests.compare import assert_same_rows
from tests.failures import Stopped, failing
from tests.rows import T0, at, column, list_data_files, record, create_silver_df
from txnlake.jobs.incremental import (
    append_above_mark,
    fact_table,
    refresh_lookback,
    upsert_changes,
    upserted_table,
)
from txnlake.plans.facts import DAILY_CUSTOMERS, HOURLY
from txnlake.sources.table import Table
from txnlake.sources.updater import PartitionUpdater


def _collect_transaction_counts(table: Table) -> dict:
    return {row[0]: row.total_transactions for row in table.read().collect()}


@pytest.fixture(params=["table", "frame"])
def deliver(request, spark, lake):
    """Return a function that replaces the silver rows. Table mode rewrites only changed runs."""
    current_rows = []

    def replace_silver_rows(*rows: dict):
        changed_hours = {
            row["run_hour"]
            for row in [*rows, *current_rows]
            if (row in rows) != (row in current_rows)
        }
        current_rows[:] = rows
        if request.param == "frame":
            return create_silver_df(spark, *rows)
        replacement_df = create_silver_df(
            spark, *(row for row in rows if row["run_hour"] in changed_hours)
        )
        lake.silver.replace_folders(
            replacement_df, lake.silver.folders_at(changed_hours)
        )
        return lake.silver

    return replace_silver_rows


def test_append_does_not_update_existing_hours(spark, lake):
    table = fact_table(lake, HOURLY)
    initial_rows = [record(1), record(2, at(hours=1), delay=-120)]
    new_rows = [record(3, delay=4000), record(4, at(hours=1)), record(5, at(hours=2))]
    for rows in (initial_rows, initial_rows + new_rows, initial_rows + new_rows):
        append_above_mark(table, HOURLY, create_silver_df(spark, *rows))
    assert _collect_transaction_counts(table) == {T0: 1, at(hours=1): 1, at(hours=2): 1}


def test_append_does_not_add_customers_to_existing_day(spark, lake):
    table = fact_table(lake, DAILY_CUSTOMERS)
    rows = [record(1), record(2, customer_id=2)]
    for silver_rows in (rows[:1], rows):
        append_above_mark(table, DAILY_CUSTOMERS, create_silver_df(spark, *silver_rows))
    assert column(table.read(), "customer_id") == [1]


def test_interrupted_append_does_not_advance_high_watermark(spark, lake):
    table = fact_table(lake, DAILY_CUSTOMERS)
    rows = [record(n, at(days=n)) for n in range(3)]
    append_above_mark(table, DAILY_CUSTOMERS, create_silver_df(spark, rows[0]))
    with failing(Table, "replace_folders", after=True), pytest.raises(Stopped):
        append_above_mark(table, DAILY_CUSTOMERS, create_silver_df(spark, *rows))
    # Simulate the worst-case partial write: the latest day exists but the previous day is missing.
    table.replace_folders(table.no_rows(), table.folders_at([at(days=1)]))

    append_above_mark(table, DAILY_CUSTOMERS, create_silver_df(spark, *rows))
    assert_same_rows(
        table.read(), DAILY_CUSTOMERS.build(create_silver_df(spark, *rows))
    )


def test_append_to_existing_empty_table_adds_no_rows(spark, lake):
    table = fact_table(lake, HOURLY)
    for silver_rows in ([], [record(1)]):
        append_above_mark(table, HOURLY, create_silver_df(spark, *silver_rows))
    assert table.read().isEmpty()


@pytest.mark.parametrize("fact", [HOURLY, DAILY_CUSTOMERS], ids=lambda fact: fact.name)
def test_upsert_matches_rebuild_despite_out_of_order_runs_and_failures(
    spark, lake, fact
):
    table = upserted_table(lake, fact)
    runs = [
        [
            record(1, run_hour=at(days=2), customer_id=None),
            record(2, at(days=2), amount=0.1),
        ],
        [
            record(3, customer_id=None, amount=0.2),
            record(4, customer_id=2, amount=-5.0),
        ],
        [record(5, delay=4000, customer_id=None, amount=70.0)],
    ]
    injected_failures = [
        failing(PartitionUpdater, "rewrite"),
        failing(Table, "replace_folders"),
        failing(Table, "replace_folders", after=True),
    ]
    silver_rows = []
    for load_no, (run_rows, injected_failure) in enumerate(
        zip(runs, injected_failures), start=1
    ):
        silver_rows += run_rows
        with injected_failure, pytest.raises(Stopped):
            upsert_changes(table, fact, create_silver_df(spark, *silver_rows), load_no)
        upsert_changes(table, fact, create_silver_df(spark, *silver_rows), load_no)

    files_before = list_data_files(table.root.path)
    for load_no in (3, 4):
        upsert_changes(table, fact, create_silver_df(spark, *silver_rows), load_no)
    assert list_data_files(table.root.path) == files_before
    assert_same_rows(
        table.read().drop("load_no"), fact.build(create_silver_df(spark, *silver_rows))
    )
    assert column(table.read(), "load_no") == ([1, 3] if fact is HOURLY else [1, 2, 3])


def test_refresh_recomputes_only_lookback_window(spark, lake):
    old_row = record(1)
    deleted_row = record(2, at(hours=4))
    table = fact_table(lake, HOURLY).overwrite(
        HOURLY.build(create_silver_df(spark, old_row, deleted_row))
    )
    late_rows = [
        record(10 + n, at(hours=n, minutes=45), run_hour=at(hours=4)) for n in range(4)
    ]
    for _ in range(2):
        silver_df = create_silver_df(spark, old_row, *late_rows)
        refresh_lookback(table, HOURLY, silver_df, at(hours=5), timedelta(hours=2.5))
        assert _collect_transaction_counts(table) == {T0: 1, at(hours=3): 1}


def test_partial_day_lookback_recomputes_full_day_for_daily_fact(spark, lake):
    table = fact_table(lake, DAILY_CUSTOMERS)
    silver_df = create_silver_df(
        spark, record(1, at(days=-1)), record(2), record(3, at(hours=9))
    )
    refresh_lookback(
        table, DAILY_CUSTOMERS, silver_df, at(hours=10), timedelta(hours=2)
    )
    assert _collect_transaction_counts(table) == {at(hours=-2): 2}


def test_refresh_keeps_future_dated_rows_without_reading_closed_runs(spark, lake):
    future_dated_row = record(1, at(days=9), run_hour=T0)
    lake.silver.overwrite(create_silver_df(spark, future_dated_row))
    table = fact_table(lake, HOURLY).overwrite(
        HOURLY.build(create_silver_df(spark, future_dated_row))
    )
    refresh_lookback(table, HOURLY, lake.silver, at(days=4))
    lake.silver.append(create_silver_df(spark, record(2, at(days=9))))

    (closed_run_file,) = (
        path for path in list_data_files(lake.silver.root.path) if "day=10" in str(path)
    )
    # Deliberately corrupted for the test: the refresh would fail if it opened this file.
    closed_run_file.write_bytes(b"not parquet")
    refresh_lookback(table, HOURLY, lake.silver, at(days=10))
    assert _collect_transaction_counts(table) == {at(days=9): 2}


def test_longer_lookback_recomputes_previously_closed_periods(lake, deliver):
    silver = deliver(record(1, at(days=3), run_hour=T0), record(2, at(days=3)))
    table = fact_table(lake, HOURLY)
    refresh_lookback(table, HOURLY, silver, at(days=9), timedelta(days=1))
    assert _collect_transaction_counts(table) == {}
    refresh_lookback(table, HOURLY, silver, at(days=9), timedelta(days=7))
    assert _collect_transaction_counts(table) == {at(days=3): 2}


@pytest.mark.parametrize("fact", [HOURLY, DAILY_CUSTOMERS], ids=lambda fact: fact.name)
def test_upsert_applies_inserts_updates_and_deletes_from_reprocessed_run(
    spark, lake, deliver, fact
):
    table = upserted_table(lake, fact)
    unchanged_rows = [record(8, delay=4000), record(9, at(days=40))]
    run_versions = [
        [record(1)],
        [record(1), record(2, amount=99.0)],
        [record(1, customer_id=2), record(2, at(days=-3), run_hour=T0)],
        [],
    ]
    for load_no, run_rows in enumerate(run_versions, start=1):
        upsert_changes(table, fact, deliver(*run_rows, *unchanged_rows), load_no)
        assert_same_rows(
            table.read().drop("load_no"),
            fact.build(create_silver_df(spark, *run_rows, *unchanged_rows)),
        )
    assert column(table.read(), "load_no") == [1, 4 if fact is HOURLY else 3]


def test_upsert_reads_only_runs_needed_for_affected_periods(spark, lake):
    table = upserted_table(lake, HOURLY)
    upsert_changes(
        table, HOURLY, lake.silver.overwrite(create_silver_df(spark, record(1))), 1
    )
    (old_run_file,) = list_data_files(lake.silver.root.path)
    # Deliberately corrupted for the test: the load would fail if it opened this file.
    old_run_file.write_bytes(b"not parquet")
    lake.silver.append(create_silver_df(spark, record(2, at(hours=5))))
    upsert_changes(table, HOURLY, lake.silver, 2)
    assert _collect_transaction_counts(table) == {T0: 1, at(hours=5): 1}


def test_refresh_updates_future_dated_rows_when_closed_run_is_reprocessed(
    lake, deliver
):
    table = fact_table(lake, HOURLY)
    future_times = [at(days=9), at(days=20)]
    for event_times in ([future_times[0]], [future_times[1]], [], future_times):
        silver = deliver(
            record(1),
            *(record(2, event_time, run_hour=T0) for event_time in event_times)
        )
        refresh_lookback(table, HOURLY, silver, at(days=4))
        assert _collect_transaction_counts(table) == dict.fromkeys(event_times, 1)
