"""Tests for reconciliation, row volume and referential integrity checks."""

from tests.compare import assert_same_rows
from tests.rows import (
    T0,
    at,
    create_bronze_df,
    column,
    create_df,
    raw,
    record,
    create_silver_df,
)
from txnlake.jobs.gates import check_reconciliation, check_columns
from txnlake.jobs.silver import load_hours
from txnlake.plans.column_tests import ColumnExpectation
from txnlake.plans.gates import run_volumes
from txnlake.settings import SilverRules


def test_complete_load_reconciles_when_keeping_null_received_times(spark, lake):
    bronze_df = create_bronze_df(
        spark, raw(1), raw(1), raw(2, delay=9000), raw(3, received_time=None)
    )
    load_hours(lake, bronze_df, SilverRules(keep_unreceived=True))
    assert not check_reconciliation(bronze_df, lake.read_layers()).problems


def test_reconciliation_fails_on_missing_altered_and_surplus_rows(spark, lake):
    bronze_df = create_bronze_df(
        spark, raw(1), raw(2), raw(3, at(hours=1)), raw(4, at(hours=2))
    )
    silver_rows = [
        record(1),
        record(3, at(hours=1), amount=9.99),
        record(4, at(hours=2)),
    ]
    lake.silver.overwrite(create_silver_df(spark, *silver_rows, record(5, at(hours=3))))

    result = check_reconciliation(bronze_df, lake.read_layers())
    assert_same_rows(
        result.report.select(
            "run_hour", "lacking_silver_rows", "lacking_silver_amount"
        ),
        [
            (T0, 1, 10.0),
            (at(hours=1), 0, 0.01),
            (at(hours=2), 0, 0.0),
            (at(hours=3), -1, -10.0),
        ],
    )
    assert len(result.problems) == 3


def test_reconciliation_fails_on_row_differences_when_totals_match(spark, lake):
    bronze_df = create_bronze_df(
        spark, raw(1, amount=1.0), raw(2, amount=2.0), raw(3), raw(4)
    )
    swapped_amount_rows = [record(1, amount=2.0), record(2, amount=1.0)]
    lake.silver.overwrite(
        create_silver_df(spark, *swapped_amount_rows, record(3), record(3))
    )
    (report_row,) = check_reconciliation(bronze_df, lake.read_layers()).report.collect()
    assert (
        report_row.lacking_silver_rows,
        report_row.lacking_silver_amount,
        report_row.balanced,
    ) == (0, 0, False)
    assert (
        report_row.missing_rows,
        report_row.surplus_rows,
        report_row.altered_rows,
    ) == (1, 1, 2)


def test_run_volume_is_compared_with_same_hour_of_previous_weeks(spark):
    row_counts = [10, 12, 0, 5, 6]
    rows = [
        record(n, at(weeks=week))
        for week, row_count in enumerate(row_counts)
        for n in range(row_count)
    ]
    report_df = run_volumes(create_silver_df(spark, *rows))
    weekly_runs = report_df.sort("run_hour").collect()[::168]
    assert [(run.usual_rows, run.status) for run in weekly_runs] == [
        (None, "OK"),
        (10, "OK"),
        (11, "MISSING"),
        (11, "SHORT"),
        (10, "OK"),
    ]


def test_foreign_key_check_counts_distinct_orphan_keys(spark):
    models = {
        "child": create_df(
            spark, [(1,), (1,), (2,), (2,), (3,), (None,)], "parent_id int"
        ),
        "parent": create_df(spark, [(1,), (1,), (None,)], "id bigint"),
    }
    suite = {
        "child": [
            ColumnExpectation("parent_id", not_null=False, references="parent.id")
        ]
    }
    report_df = check_columns(models, suite).report
    assert (column(report_df, "rows_checked"), column(report_df, "failures")) == (
        [6],
        [2],
    )
