"""Test that the live star schema exposes only complete builds that passed data quality checks."""

import pytest

from tests.compare import assert_same_rows, physical_plan
from tests.failures import Stopped, failing
from tests.rows import create_df, record, create_silver_df
from tests.scans import counting_scans
from txnlake.jobs.gates import check_columns
from txnlake.jobs.release import Release, live_tables
from txnlake.queries.gold import _live_table_totals
from txnlake.sources.extract import SCHEMAS
from txnlake.sources.published import VersionedBuilds
from txnlake.sources.table import Table


def _create_release(lake, *rows: dict) -> Release:
    return _create_release_from_silver(lake, create_silver_df(lake.spark, *rows))


def _create_release_from_silver(lake, silver) -> Release:
    customers = create_df(
        lake.spark, [(1, "Ada Example", "WEST", "LOW")], SCHEMAS["bank_customers"]
    )
    branches = create_df(
        lake.spark, [(7, "Harbour", "NORTH", "XA")], SCHEMAS["bank_branches"]
    )
    return Release(lake, silver, customers, branches)


def _collect_live_rows(lake) -> dict[str, list]:
    return {
        name: sorted(table.read().collect())
        for name, table in live_tables(lake).items()
    }


def test_failed_or_interrupted_build_leaves_live_tables_unchanged(lake):
    assert not any(_collect_live_rows(lake).values())
    assert (
        not _create_release(lake, record(1), record(2, delay=90, region="WEST"))
        .publish()
        .problems
    )
    initial_rows = _collect_live_rows(lake)
    assert [tuple(row) for row in initial_rows["dim_branches"]] == [
        (7, "Harbour", "WEST", "XA")
    ]
    assert [row.risk_level for row in initial_rows["dim_customers"]] == ["LOW"]

    validation = _create_release(lake, record(3, customer_id=2), record(3)).publish()
    assert validation.report.count() == 23 and len(validation.problems) == 1
    fact_write_failure = failing(
        Table, "overwrite", lambda table, *_: table.root.path.endswith("hourly")
    )
    for failure in (fact_write_failure, failing(VersionedBuilds, "make_live")):
        with failure, pytest.raises(Stopped):
            _create_release(lake, record(3, customer_id=2)).publish()
    assert _collect_live_rows(lake) == initial_rows

    _create_release(lake, record(3, customer_id=2)).publish().enforce()
    final_rows = _collect_live_rows(lake)
    for name in ("dim_customers", "fct_transactions_daily"):
        assert [row.customer_id for row in final_rows[name]] == [2]


def test_build_scans_silver_five_times_and_validates_every_row(spark, lake):
    # The statuses outside the accepted values are synthetic test data.
    statuses = [None, None, "late", "late", "", "DEAD_LETTER"]
    edge_cases = [
        record(n, record_status=status) for n, status in enumerate(statuses, 2)
    ]
    df = create_silver_df(
        spark, record(1), record(1), record(None, amount=None, region=None), *edge_cases
    )
    silver, scan_count = counting_scans(df)

    report = (
        _create_release_from_silver(lake, silver)
        .publish()
        .report.filter("model = 'stg_transactions'")
    )
    assert scan_count() == 5
    assert_same_rows(report, check_columns({"stg_transactions": df}).report)
    status_checks = report.filter("column_name = 'record_status'")
    assert_same_rows(
        status_checks.select("test_name", "rows_checked", "failures"),
        [("not_null", 9, 2), ("accepted_values", 9, 2)],
    )


def test_empty_build_is_published_and_totals_scan_each_table_once(lake):
    _create_release(lake).publish().enforce()
    totals = _live_table_totals(lake)
    assert physical_plan(totals).count("ReadSchema") == 6
    assert_same_rows(
        totals.filter("table_name LIKE 'dim%'").select(
            "table_name", "row_count", "enriched_rows"
        ),
        [("dim_customers", 0, 0), ("dim_branches", 0, 0), ("dim_date", 730, None)],
    )
