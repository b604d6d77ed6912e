"""Tests for the gold star schema, its data quality checks and the hourly pipeline."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.failures import Stopped, failing
from tests.rows import (
    T0,
    at,
    column,
    write_hourly_file,
    create_df,
    raw,
    record,
    create_silver_df,
)
from txnlake.functions.times import hourly_range
from txnlake.jobs import hourly_run
from txnlake.jobs.gates import QualityGateError, check_columns, check_freshness
from txnlake.jobs.gold import StarSchema
from txnlake.jobs.hourly_run import run_hours
from txnlake.jobs.incremental import fact_table
from txnlake.jobs.run_log import run_log
from txnlake.plans.column_tests import ColumnExpectation
from txnlake.plans.dimensions import DIMENSION_SCHEMAS, dim_date
from txnlake.plans.facts import EXECUTIVE_KPIS, FACTS, HOURLY
from txnlake.settings import LOOKBACK, IMMEDIATE_RETRY
from txnlake.sources.drop_folder import DropFolder
from txnlake.sources.table import Table


def _run(lake, drop_dir, hours, **options):
    return run_hours(
        lake, DropFolder(lake.spark, drop_dir), hours, retry=IMMEDIATE_RETRY, **options
    )


def _collect_gold_rows(lake) -> dict[str, list]:
    tables = StarSchema(lake, lake.silver.read(), T0).tables
    return {name: sorted(table.read().collect()) for name, table in tables.items()}


def test_dim_date_has_730_days_with_iso_weeks_and_sunday_as_zero(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(730)]
    expected = [
        (
            day,
            day.year,
            day.month,
            day.day,
            day.isoweekday() % 7,
            day.isocalendar().week,
        )
        + ((day.month + 2) // 3, f"{day:%A}", day.isoweekday() > 5)
        for day in days
    ]
    assert_same_rows(dim_date(spark), expected)


@pytest.mark.parametrize("name", FACTS)
def test_fact_matches_declared_schema(spark, name):
    fact = FACTS[name]
    fact_df = fact.build(create_silver_df(spark))
    assert (
        fact_df.dtypes
        == fact.combine(fact_df).dtypes
        == create_df(spark, [], fact.schema).dtypes
    )


def test_stored_dimensions_match_declared_schemas(spark, lake):
    gold = StarSchema(lake, create_silver_df(spark, record(1)), T0)
    gold.rebuild()
    for name in DIMENSION_SCHEMAS:
        assert (
            spark.read.parquet(gold.tables[name].root.path).schema
            == gold.tables[name].schema
        )


def test_all_column_checks_run_and_failures_are_raised_together(spark):
    rows = [(1, "A"), (1, "x"), (1, "x"), (None, None), (None, "y")]
    df = create_df(spark, rows, "id int, s string")
    suite = {
        "m": [
            ColumnExpectation("id", unique=True),
            ColumnExpectation("s", not_null=False, accepted=["A"]),
        ]
    }
    result = check_columns({"m": df}, suite)
    assert_same_rows(
        result.report.select("column_name", "test_name", "rows_checked", "failures"),
        [
            ("id", "not_null", 5, 2),
            ("id", "unique", 5, 1),
            ("s", "accepted_values", 5, 2),
        ],
    )
    with pytest.raises(QualityGateError) as exc_info:
        result.enforce()
    assert len(exc_info.value.problems) == 3


@pytest.mark.parametrize(
    ("age", "status"),
    [(7200, "pass"), (7201, "warn"), (14400, "warn"), (14401, "error")],
)
def test_freshness_status_depends_on_data_age(spark, age, status):
    result = check_freshness(
        create_silver_df(spark, record(1, delay=0)), at(seconds=age)
    )
    assert (result.report.first().status, bool(result.problems)) == (
        status,
        status == "error",
    )


def test_empty_silver_fails_freshness_check(spark):
    assert check_freshness(create_silver_df(spark), T0).problems


def test_registered_views_can_be_queried_in_sql(spark, lake):
    gold = StarSchema(
        lake, create_silver_df(spark, record(1), record(2, region="WEST")), T0
    )
    gold.rebuild()
    gold.register_views()
    joined_df = spark.sql(
        """SELECT day_name, total_transactions, (SELECT count(*) FROM stg_branches)
        FROM fct_transactions_hourly JOIN dim_date ON to_date(transaction_hour) = date_day"""
    )
    assert_same_rows(joined_df, [("Sunday", 2, 2)])


def test_failed_hours_are_isolated_and_rerun_is_idempotent(lake, tmp_path):
    drop_dir = tmp_path / "drop"
    hours = hourly_range(T0, at(hours=3))
    write_hourly_file(drop_dir, T0, raw(1), raw(2, delay=9000), raw(3, amount=5.0))
    write_hourly_file(drop_dir, at(hours=1), raw(4, delay=9000))
    write_hourly_file(drop_dir, at(hours=2)).write_bytes(b"")
    write_hourly_file(drop_dir, at(hours=9), raw(5))

    report = _run(lake, drop_dir, hours)
    assert report.problems == [
        "source file transactions_2024_03_10_04.csv is EMPTY",
        "source file transactions_2024_03_10_05.csv is MISSING",
        "run 2024-03-10 03:00:00 produced no silver rows",
    ]
    assert column(report.tests.report, "passed") == [True] * 23
    assert column(lake.silver.read(), "transaction_id") == [1, 3]
    assert column(lake.dead_letters.read(), "transaction_id") == [2, 4]

    log_rows = sorted(run_log(lake).read().collect())
    assert [row.outcome for row in log_rows] == [
        "LOADED",
        "NO_SILVER_ROWS",
        "EMPTY",
        "MISSING",
    ]

    layer_rows = lake.read_layers().collect()
    gold_rows = _collect_gold_rows(lake)
    _run(lake, drop_dir, hours)
    assert_same_rows(lake.read_layers(), layer_rows)
    assert_same_rows(run_log(lake).read(), log_rows)
    assert _collect_gold_rows(lake) == gold_rows


def test_rerun_updates_run_log_after_missing_file_arrives(lake, tmp_path):
    drop_dir = tmp_path / "drop"
    _run(lake, drop_dir, [T0, at(hours=1)])
    write_hourly_file(drop_dir, T0, raw(1, delay=9000), raw(None))
    _run(lake, drop_dir, [T0])
    log_df = (
        run_log(lake)
        .read()
        .select("run_hour", "outcome", "dropped_rows", "dead_letter_rows")
    )
    assert_same_rows(
        log_df, [(T0, "NO_SILVER_ROWS", 1, 1), (at(hours=1), "MISSING", 0, 0)]
    )


@pytest.mark.parametrize(
    ("owner", "method", "step"),
    [
        (DropFolder, "listing", "arrivals"),
        (hourly_run, "land_files", "bronze"),
        (hourly_run, "load_landed", "silver"),
        (StarSchema, "rebuild", "gold"),
    ],
)
def test_step_that_raises_is_logged_as_failed(lake, tmp_path, owner, method, step):
    drop_dir = write_hourly_file(tmp_path / "drop", T0, raw(1)).parent
    with failing(owner, method), pytest.raises(Stopped):
        _run(lake, drop_dir, [T0])
    log_df = (
        run_log(lake)
        .read()
        .select("run_hour", "outcome", "failed_step", "failed_tests")
    )
    assert_same_rows(log_df, [(T0, "FAILED", step, None)])


def test_run_log_records_failed_tests_stale_data_and_missing_files(lake, tmp_path):
    drop_dir = write_hourly_file(
        tmp_path / "drop", T0, raw(1), raw(2, customer_name="Renamed")
    ).parent
    write_hourly_file(drop_dir, at(days=2), raw(3))
    _run(lake, drop_dir, [T0])
    report = _run(lake, drop_dir, hourly_range(at(hours=1), at(days=2)))
    assert "silver is stale at 2024-03-12 03:00:00" in report.problems
    assert_same_rows(
        run_log(lake).read().groupBy("outcome", "freshness", "failed_tests").count(),
        [
            ("TESTS_FAILED", "pass", 2, 1),
            ("MISSING", "error", 2, 47),
            ("STALE", "error", 2, 1),
        ],
    )


def test_hourly_refresh_loads_late_arriving_rows_into_gold(lake, tmp_path):
    drop_dir = tmp_path / "drop"
    write_hourly_file(drop_dir, T0, raw(1))
    write_hourly_file(
        drop_dir, at(hours=1), raw(2, delay=4000, customer_id=2), raw(3, at(hours=1))
    )
    for hour in (T0, at(hours=1), at(hours=1)):
        assert not _run(lake, drop_dir, [hour], lookback=LOOKBACK).problems

    gold_rows = _collect_gold_rows(lake)
    assert [row.customer_id for row in gold_rows["dim_customers"]] == [1, 2]
    for name, fact in FACTS.items():
        assert_same_rows(gold_rows[name], fact.build(lake.silver.read()))


def test_refresh_and_quality_checks_avoid_full_scans_of_silver_and_facts(spark, lake):
    lake.silver.overwrite(create_silver_df(spark, record(1), record(2, at(days=9))))
    gold = StarSchema(lake, lake.silver, T0)
    gold.rebuild()
    with failing(Table, "read", lambda table: bool(table.layout.levels)):
        gold.refresh(at(days=10), LOOKBACK)
        report_df = gold.test(since=at(days=8)).report
    assert set(column(report_df.filter("model NOT LIKE 'dim%'"), "rows_checked")) == {1}


def test_refresh_rebuilds_after_interrupted_build(spark, lake):
    rows = [record(1), record(2, at(days=9))]
    StarSchema(lake, create_silver_df(spark, rows[1]), T0).rebuild()
    # An interrupted build leaves partial output without a _SUCCESS marker.
    Path(fact_table(lake, HOURLY).root.path, "_SUCCESS").unlink()
    StarSchema(lake, create_silver_df(spark, *rows), T0).refresh(at(days=10), LOOKBACK)
    assert column(fact_table(lake, HOURLY).read(), "transaction_hour") == [
        T0,
        at(days=9),
    ]


def test_run_without_silver_rows_skips_gold(lake, tmp_path):
    report = _run(lake, tmp_path, [T0], append=True)
    assert (len(report.problems), report.tests) == (1, None)
    assert not fact_table(lake, HOURLY).root.exists()


def test_since_excludes_earlier_runs_from_staging_checks(spark, lake):
    gold = StarSchema(
        lake, create_silver_df(spark, record(1), record(1, at(hours=1))), T0
    )
    assert gold.test().problems == [
        "stg_transactions.transaction_id fails unique 1 times"
    ]
    assert not gold.test(since=at(hours=1)).problems


def test_append_excludes_late_rows_from_existing_hours_but_counts_them_in_kpis(
    spark, lake
):
    rows = [record(1), record(2, delay=4000), record(3, at(hours=1))]
    for silver_rows in (rows[:1], rows):
        gold = StarSchema(lake, create_silver_df(spark, *silver_rows), T0)
        gold.append()
    assert column(gold.tables[HOURLY.name].read(), "total_transactions") == [1, 1]
    assert column(gold.tables[EXECUTIVE_KPIS.name].read(), "total_transactions") == [3]
