"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import shutil
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from tests.compare import connect_duckdb
from txnlake.queries.delivery import approx_heavy_customers
from txnlake.queries.finance import approx_active_customers
from txnlake.queries.risk import approx_amount_percentiles
from txnlake.queries.shared_sql import COUNTED_SQL, EVENT_DAY_SQL
from txnlake.sources.extract import SCHEMAS


@pytest.fixture(scope="module")
def split_dir(data_dir, tmp_path_factory) -> str:
    """An extract in several files per table, so that the sketches of several tasks are merged."""
    folder = tmp_path_factory.mktemp("split")
    for name in ("bronze_transactions", "silver_transactions"):
        table = pq.read_table(data_dir / "sf0.1" / f"{name}.parquet")
        part_count = 6
        (folder / f"{name}.parquet").mkdir()
        for part in range(part_count):
            part_table = table.take(list(range(part, len(table), part_count)))
            pq.write_table(part_table, folder / f"{name}.parquet" / f"{part}.parquet")
    for name in SCHEMAS:
        if not (folder / f"{name}.parquet").exists():
            shutil.copyfile(
                data_dir / "sf0.1" / f"{name}.parquet", folder / f"{name}.parquet"
            )
    return str(folder)


@pytest.fixture(params=["edge cases", "sf0.1", "several files"])
def extract(request, awkward_dir, split_dir, data_dir) -> str:
    folders = {"edge cases": awkward_dir, "several files": split_dir}
    return folders.get(request.param, str(data_dir / request.param))


def _query_exact_results(extract: str, sql: str) -> dict[tuple, tuple]:
    """Run ``sql`` in DuckDB and return the rows keyed by their first two columns."""
    with connect_duckdb(extract) as connection:
        return {tuple(row[:2]): row[2:] for row in connection.sql(sql).fetchall()}


def test_active_customer_estimates_are_within_five_percent(spark, extract):
    exact_results = _query_exact_results(
        extract,
        f"""WITH seen AS (SELECT {EVENT_DAY_SQL} AS day, region, customer_id FROM {COUNTED_SQL})
        SELECT d.day, d.region, count(*) FILTER (s.day = d.day),
            count(DISTINCT customer_id) FILTER (s.day = d.day), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT day, region FROM seen) d JOIN seen s
            ON s.region = d.region AND s.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
        GROUP BY 1, 2""",
    )
    for day, region, row_count, *estimates in approx_active_customers(
        spark, extract
    ).collect():
        expected_row_count, *exact_counts = exact_results.pop((day, region))
        assert row_count == expected_row_count
        for estimate, exact_count in zip(estimates, exact_counts):
            assert abs(estimate - exact_count) <= 0.05 * exact_count
    assert not exact_results


def test_amount_percentiles_are_observed_values_within_rank_tolerance(spark, extract):
    exact_results = _query_exact_results(
        extract,
        f"""SELECT region, transaction_type, list_sort(list(amount))
        FROM {COUNTED_SQL} GROUP BY 1, 2""",
    )
    for region, transaction_type, row_count, *estimates in approx_amount_percentiles(
        spark, extract
    ).collect():
        (amounts,) = exact_results.pop((region, transaction_type))
        assert row_count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )
    assert not exact_results


def test_finds_all_heavy_hitters_and_excludes_low_volume_customers(spark, extract):
    exact_results = _query_exact_results(
        extract,
        """SELECT run_hour::DATE AS day, customer_id, count(*),
            sum(count(*)) OVER (PARTITION BY day)
        FROM bronze_transactions WHERE customer_id IS NOT NULL GROUP BY 1, 2""",
    )
    for day, customer_id, estimate, daily_total in approx_heavy_customers(
        spark, extract
    ).collect():
        exact_count, expected_daily_total = exact_results.pop((day, customer_id))
        assert daily_total == expected_daily_total
        assert exact_count >= 0.005 * daily_total >= abs(estimate - exact_count)
    assert all(
        exact_count < 0.01 * daily_total
        for exact_count, daily_total in exact_results.values()
    )
