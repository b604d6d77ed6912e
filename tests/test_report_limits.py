"""Test report boundary conditions against hand-calculated results."""

import pytest

from tests.compare import assert_same_rows
from tests.rows import T0, at, column, record, create_silver_df
from txnlake.plans import accounts, delivery, finance
from txnlake.sources.extract import Extract
from txnlake.sources.lake import union_layers
from txnlake.streaming.jobs import dlq_match
from txnlake.streaming.runner import run_available_now


def _make_daily_records(account: str, amounts_by_day: dict[int, float]) -> list[dict]:
    base_id = 100 * ord(account)
    return [
        record(base_id + day, at(days=day), account_number=account, amount=amount)
        for day, amount in amounts_by_day.items()
    ]


def test_unusual_day_must_exceed_five_times_baseline_of_three_recent_days(spark):
    baseline = {-14: 0.1, -2: -0.2, -1: 0.3}
    rows = [
        *_make_daily_records("a", baseline | {0: 1.0}),
        *_make_daily_records("b", baseline | {0: -1.01}),
        *_make_daily_records("c", {-15: 0.1, -2: 0.2, -1: 0.3, 0: 99.0}),
    ]
    flagged = accounts.unusual_days(create_silver_df(spark, *rows))
    assert_same_rows(flagged, [(T0.date(), "b", 1, 1.01, 1.01, 3, 0.2)])


def test_duplicate_debits_are_at_most_sixty_seconds_apart(spark):
    rows = [
        record(n, at(seconds=offset)) for n, offset in enumerate([0, 0, 60, 120.000001])
    ]
    duplicates = accounts.find_duplicate_debits(
        create_silver_df(spark, *rows, record(9, amount=10.01))
    )
    gaps = duplicates.select("transaction_id", "previous_id", "gap_seconds")
    assert_same_rows(gaps, [(1, 0, 0.0), (2, 1, 60.0)])


def test_dead_letter_matches_within_48_hours_in_either_direction(spark, lake, tmp_path):
    hour_offsets = [-48.0001, -48, 48, 48.0001]
    silver_rows = [record(n, at(hours=hours)) for n, hours in enumerate(hour_offsets)]
    create_silver_df(spark, *silver_rows).write.parquet(
        f"{tmp_path}/in/silver_transactions.parquet"
    )
    dead_letters = create_silver_df(spark, *map(record, range(4)))
    dead_letters.write.parquet(f"{tmp_path}/in/dlq_transactions.parquet")
    job = dlq_match(Extract(spark, tmp_path / "in"), lake)
    run_available_now(*job.writers)
    assert column(job.read(), "transaction_id") == [1, 2]


def test_lookback_boundary_is_inclusive(spark):
    rows = [record(lag, at(minutes=59), run_hour=at(hours=lag)) for lag in (0, 48, 49)]
    layers = union_layers(
        create_silver_df(spark, *rows), create_silver_df(spark, *rows)
    )
    (row,) = delivery.lookback_coverage(layers).filter("lookback_hours = 48").collect()
    assert tuple(row) == (48, 4, 2, 1, 1, 0.25)


def test_week_over_week_change_uses_absolute_baseline_and_is_null_for_zero_baseline(
    spark,
):
    amounts = [(0, 0.1), (0, 0.2), (0, -0.3), (1, -4.0), (7, 5.0), (8, 2.0)]
    rows = [
        record(n, at(days=day), amount=amount)
        for n, (day, amount) in enumerate(amounts)
    ]
    report = finance.week_over_week(create_silver_df(spark, *rows)).sort("kpi_date")
    assert [row[2:] for row in report.collect()] == [
        (0.0, 0.0, None, None),
        (-4.0, -4.0, None, None),
        (5.0, 1.0, 0.0, None),
        (2.0, 7.0, -4.0, 1.5),
    ]


def test_daily_positions_include_only_credits_and_debits(spark):
    transactions = [
        (0, "CREDIT", 0.3),
        (0, "DEBIT", 0.1),
        (0, "FEE", 9.0),
        (2, "DEBIT", 0.2),
    ]
    rows = [
        record(n, at(days=day), transaction_type=transaction_type, amount=amount)
        for n, (day, transaction_type, amount) in enumerate(transactions)
    ]
    positions = accounts.daily_positions(create_silver_df(spark, *rows)).sort(
        "position_date"
    )
    assert [row[2:] for row in positions.collect()] == [
        (0.3, 0.1, 0.2),
        (0.0, 0.2, 0.0),
    ]


def test_top_customers_breaks_ties_by_lowest_id_and_includes_null_ids_in_total(spark):
    rows = [record(n, customer_id=n) for n in range(11)]
    top = finance.top_customers(
        create_silver_df(spark, *rows, record(99, customer_id=None, amount=90.0))
    )
    rankings = top.select("customer_rank", "customer_id", "revenue_share")
    assert_same_rows(rankings, [(n + 1, n, 0.05) for n in range(10)])


@pytest.mark.parametrize(
    ("report", "figure"),
    [
        (accounts.daily_positions, "total_debits"),
        (accounts.unusual_days, "volume"),
        (finance.intraday_running, "running_amount"),
        (finance.week_over_week, "total_revenue"),
        (finance.top_customers, "total_amount"),
    ],
)
def test_reports_handle_very_large_amount_without_overflow(spark, report, figure):
    rows = _make_daily_records("a", {-3: 1.0, -2: 1.0, -1: 1.0, 0: 1e20})
    assert column(report(create_silver_df(spark, *rows)), figure)[-1] == 1e20
