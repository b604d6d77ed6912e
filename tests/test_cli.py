"""End-to-end CLI tests, from files in a drop folder to lake tables."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.rows import (
    T0,
    at,
    create_bronze_df,
    column,
    write_hourly_file,
    create_df,
    raw,
    record,
    sha256,
    create_silver_df,
)
from txnlake.cli import main
from txnlake.cli.commands import SALT_ENV_VAR
from txnlake.jobs.gold import live_table
from txnlake.jobs.incremental import fact_table, streamed_table, upserted_table
from txnlake.plans.facts import EXECUTIVE_KPIS, HOURLY
from txnlake.queries.catalog import QUERIES
from txnlake.sources.csv_feed import hour_named
from txnlake.sources.extract import SCHEMAS


@pytest.fixture
def run(lake):
    return lambda command, *args: main([command, "--lake", lake.root, *map(str, args)])


@pytest.mark.parametrize(
    "arguments",
    [
        ["silver", "2024-03-10", "02"],
        ["silver", "2024-03-10", "02", "key", "surplus"],
        ["silver", "2024-03-10", "24", "key"],
        ["run", "drop", "2024-03-10T02:30"],
        ["run", "drop", "2024-03-10T02", "2024-03-10T01"],
    ],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == 2


def test_silver_accepts_csv_file_or_bronze_partition(run, lake, tmp_path, monkeypatch):
    path = write_hourly_file(
        Path(lake.root, "raw"), at(days=30), raw(1), raw(2, delay=9000)
    )
    for key in (f"raw/{path.name}", path.as_uri()):
        assert run("silver", "2024-03-10", "02", key) == 0

    # Dummy salt for testing.
    monkeypatch.setenv(SALT_ENV_VAR, "pepper")
    assert (
        run("land", write_hourly_file(tmp_path / "drop", at(hours=1), raw(3)).parent)
        == 0
    )
    assert (
        run("silver", "2024-03-10", "03", "bronze/year=2024/month=03/day=10/hour=03")
        == 0
    )

    assert column(lake.silver.read(), "run_hour") == [T0, at(hours=1)]
    assert len(set(column(lake.silver.read(), "customer_name"))) == 2
    assert column(lake.dead_letters.read(), "transaction_id") == [2]


def test_bronze_key_accepts_ingested_filename_suffix(run, lake, tmp_path):
    path = write_hourly_file(tmp_path / "drop", T0, raw(1))
    assert run("land", path.parent) == 0
    partition_dir = "bronze/year=2024/month=03/day=10/hour=02"
    assert run("silver", "2024-03-10", "02", f"{partition_dir}/{path.name}") == 0
    assert run("silver", "2024-03-10", "05", f"{partition_dir}/") == 0
    assert column(lake.silver.read(), "run_hour") == [T0, at(hours=3)]

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("silver", "2024-03-10", "02", f"{partition_dir}/other.csv")
    assert lake.silver.read().count() == 2


def test_restore_requires_new_output_directory(spark, awkward_dir, tmp_path):
    args = ["restore", awkward_dir, f"{tmp_path}/drop"]
    assert main(args) == 0
    filenames = [path.name for path in (tmp_path / "drop").glob("[!.]*")]
    assert len(filenames) == 7 and all(map(hour_named, filenames))
    with pytest.raises(FileExistsError):
        main(args)


def test_exit_code_reflects_data_quality_checks(run, lake, tmp_path):
    drop_dir = write_hourly_file(
        tmp_path / "drop", T0, raw(1), raw(2, delay=9000)
    ).parent
    assert main(["arrivals", str(drop_dir), "2024-03-10T02", "2024-03-10T03"]) == 1
    assert run("run", drop_dir, "2024-03-10T02", "--retries", 0) == 0
    assert run("freshness", "--now", "2024-03-10T05:00") == 0
    assert run("freshness", "--now", "2024-03-10T07:00") == 1

    assert run("release", "2024-03-10T02") == 0
    assert column(fact_table(lake, EXECUTIVE_KPIS).read(), "total_transactions") == [2]

    write_hourly_file(drop_dir, at(hours=1), raw(1, delay=3700))
    assert run("land", drop_dir) == 0
    assert run("reconcile", "2024-03-10T03") == 1
    assert run("backfill", "2024-03-10T03", "--attempt", 1, "--retries", 0) == 0
    assert run("reconcile", "2024-03-10T03") == 0
    assert run("test") == run("publish", HOURLY.name) == 1
    assert run("publish", HOURLY.name, "--latest-copies") == 0
    assert column(live_table(lake, HOURLY).read(), "total_transactions") == [2]


def test_mixing_fact_load_modes_does_not_double_count(run, lake, tmp_path):
    drop_dir = write_hourly_file(tmp_path / "drop", T0, raw(1), raw(2)).parent
    assert run("land", drop_dir) == run("backfill", "2024-03-10T02") == run("gold") == 0
    for mode in (
        ["--upsert", 1],
        ["--append"],
        ["--now", "2024-03-10T03"],
        ["--upsert", 2],
    ):
        assert run("fact", HOURLY.name, *mode) == 0
    for table in (fact_table(lake, HOURLY), upserted_table(lake, HOURLY)):
        assert column(table.read(), "total_transactions") == [2]


def test_streaming_jobs_share_lake_and_resume_from_checkpoints(
    spark, run, lake, tmp_path
):
    for row in (raw(1), raw(1, delay=90, amount=4.0)):
        table_path = f"{tmp_path}/feed/bronze_transactions.parquet"
        create_bronze_df(spark, row).write.parquet(table_path, mode="append")
        for job in ("dedup", "kpi_corrections"):
            assert run("follow", tmp_path / "feed", job) == 0
    assert column(streamed_table(lake, EXECUTIVE_KPIS).read(), "total_revenue") == [4.0]


def test_query_and_sql_commands_run_against_lake(spark, run, lake, tmp_path):
    drop_dir = write_hourly_file(
        tmp_path / "drop", T0, raw(1), raw(1), raw(2, delay=9000)
    ).parent
    assert run("land", drop_dir) == run("backfill", "2024-03-10T02") == 0

    def run_and_read_ids(name: str, *args: str):
        assert main([*args, "--output", f"{tmp_path}/{name}"]) == 0
        return column(spark.read.parquet(f"{tmp_path}/{name}"), "transaction_id")

    assert run_and_read_ids("resent", "query", "retry_conflicts", lake.root) == [1]
    assert run_and_read_ids("queue", "query", "dlq_review_queue", lake.root) == [2]
    assert run_and_read_ids(
        "staged", "sql", "--lake", lake.root, "SELECT * FROM stg_transactions"
    ) == [1]
    assert run_and_read_ids(
        "dead", "sql", "--lake", lake.root, "SELECT * FROM dead_letters"
    ) == [2]


def test_queries_command_lists_all_queries(capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)


def test_query_result_can_be_saved(spark, awkward_dir, tmp_path):
    assert (
        main(["query", "late_capture_rate", awkward_dir, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6


def _save_master(lake, name: str, *rows: tuple) -> None:
    create_df(lake.spark, rows, SCHEMAS[name]).write.parquet(
        lake.path_of(f"{name}.parquet")
    )


def test_salt_is_applied_in_streams_and_queries(
    spark, run, lake, tmp_path, monkeypatch
):
    # Dummy salt for testing.
    monkeypatch.setenv(SALT_ENV_VAR, "pepper")
    expected_hashes = [sha256("pepper0001-01")]
    assert run("stream", write_hourly_file(tmp_path / "drop", T0, raw(1)).parent) == 0
    create_bronze_df(spark, raw(1)).write.parquet(
        f"{tmp_path}/feed/bronze_transactions.parquet"
    )
    assert run("follow", tmp_path / "feed", "lateness") == 0
    streamed_df = spark.read.parquet(lake.path_of("streamed/silver"))
    assert column(streamed_df, "account_number") == column(
        lake.silver.read(), "account_number"
    )

    _save_master(lake, "bank_accounts", ("0001-01", 1, 7))
    for name in ("masked_key_join", "pii_mask_salted"):
        assert main(["query", name, lake.root, "--output", f"{tmp_path}/{name}"]) == 0
    assert column(
        spark.read.parquet(f"{tmp_path}/masked_key_join"), "total_transactions"
    ) == [1]
    assert (
        column(spark.read.parquet(f"{tmp_path}/pii_mask_salted"), "account_number")
        == expected_hashes
    )


def test_query_accepts_only_valid_parameters(spark, lake, tmp_path):
    lake.silver.overwrite(create_silver_df(spark, record(1), record(2, at(seconds=90))))
    query_args = [
        "query",
        "double_charges",
        lake.root,
        "--output",
        f"{tmp_path}/out",
        "--set",
    ]
    assert main([*query_args, "within=1.5m"]) == 0
    assert column(spark.read.parquet(f"{tmp_path}/out"), "gap_seconds") == [90.0]
    for invalid_param in ("within=90", "factor=2"):
        with pytest.raises(SystemExit):
            main([*query_args, invalid_param])


def test_repairs_lake_from_bronze_and_publishes_star_schema(spark, run, lake, tmp_path):
    drop_dir = write_hourly_file(tmp_path / "drop", T0, raw(1)).parent
    assert run("land", drop_dir) == 0
    assert run("repair", "2024-03-10T02") == run("reconcile", "2024-03-10T02") == 0
    _save_master(lake, "bank_customers", (1, "Ada Example", "NORTH", "HIGH"))
    _save_master(lake, "bank_branches")
    assert run("publish", "star_schema") == 0
    lake.silver.append(create_silver_df(spark, record(1, at(hours=1))))
    assert run("publish", "star_schema") == 1
    assert (
        run("run", drop_dir, "2024-03-10T02", "--publish", lake.root, "--retries", 0)
        == 0
    )

    risk_sql = (
        "SELECT * FROM fct_transactions_daily JOIN dim_customers USING (customer_id)"
    )
    assert run("sql", "--live", risk_sql, "--output", tmp_path / "out") == 0
    (row,) = spark.read.parquet(f"{tmp_path}/out").collect()
    assert (row.total_transactions, row.risk_level) == (1, "HIGH")
