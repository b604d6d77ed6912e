"""Test that streams match batch results across arrival orders, batch boundaries and restarts."""

import random
from collections.abc import Callable
from contextlib import AbstractContextManager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.failures import Stopped, failing
from tests.rows import (
    HEADER,
    T0,
    at,
    backdate,
    create_bronze_df,
    column,
    list_data_files,
    write_hourly_file,
    raw,
    record,
    create_silver_df,
)
from txnlake.functions.times import SECOND
from txnlake.jobs.incremental import streamed_table
from txnlake.plans.facts import DAILY_CUSTOMERS, EXECUTIVE_KPIS, HOURLY
from txnlake.plans.silver import clean_bronze, drop_incomplete, apply_silver_rules
from txnlake.queries import streams
from txnlake.schema import BRONZE_SCHEMA, DEAD_LETTER_SCHEMA, PII_COLUMNS, SILVER_SCHEMA
from txnlake.sources.drop_folder import DropFolder
from txnlake.sources.extract import Extract
from txnlake.sources.lake import union_layers
from txnlake.sources.landed import add_line_numbers
from txnlake.sources.table import Table
from txnlake.streaming import corrections, facts
from txnlake.streaming.alerts import high_risk_alerts
from txnlake.streaming.bursts import BurstTracker
from txnlake.streaming.ingest import ingest_files, route_by_lateness
from txnlake.streaming.runner import run_available_now, for_each_batch, run_continuously
from txnlake.streaming.settlement import DeadLetterReconciler

BRONZE = "bronze_transactions"
SILVER = "silver_transactions"
DEAD_LETTERS = "dlq_transactions"
NUM_DELIVERIES = 3


class IncrementalExtract(Extract):
    """An extract populated incrementally with shuffled rows from a source extract.

    Each delivery's files are backdated 30 days further than those of the previous delivery.
    """

    def __init__(self, spark, folder: Path, source: str) -> None:
        super().__init__(spark, str(folder))
        self.source = source

    def deliver(self, index: int) -> None:
        for name in (BRONZE, SILVER, DEAD_LETTERS):
            table = pq.read_table(f"{self.source}/{name}.parquet")
            row_order = random.Random(name).sample(range(len(table)), len(table))
            table_dir = Path(self.folder, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(row_order[index::NUM_DELIVERIES]),
                table_dir / f"{index}.parquet",
            )
            backdate(table_dir / f"{index}.parquet", days=30 * index)

    def feed(
        self,
        create_writers: Callable[[], list],
        failure: AbstractContextManager | None = None,
    ) -> None:
        """Restart the job for each delivery.

        If given, ``failure`` is injected into the first attempt at the second delivery.
        """
        for index in range(NUM_DELIVERIES):
            self.deliver(index)
            if failure and index == 1:
                with failure, pytest.raises(StreamingQueryException, match="Stopped"):
                    run_available_now(*create_writers())
            run_available_now(*create_writers())


@pytest.fixture
def inbox(spark, tmp_path, awkward_dir) -> IncrementalExtract:
    return IncrementalExtract(spark, tmp_path / "inbox", awkward_dir)


def _fail_after_write(table: Table) -> AbstractContextManager:
    return failing(
        Table, "replace_folders", lambda target, *_: target is table, after=True
    )


@pytest.mark.parametrize(
    ("maintain", "fact", "sql"),
    [
        (facts.aggregate_in_state, HOURLY, streams.STREAM_HOURLY_SQL),
        (facts.aggregate_in_table, DAILY_CUSTOMERS, streams.STREAM_DAILY_CUSTOMERS_SQL),
    ],
    ids=["in_state", "in_table"],
)
def test_streaming_fact_matches_batch_fact(lake, inbox, maintain, fact, sql):
    table = streamed_table(lake, fact)
    inbox.feed(
        lambda: [maintain(inbox.stream(SILVER), table, fact)], _fail_after_write(table)
    )
    assert_matches_sql(table.read(), sql, inbox.source)


def test_upsert_never_replaces_newer_record_with_older(lake, inbox):
    latest_table = corrections.latest_records_table(lake)
    inbox.feed(
        lambda: [corrections.upsert_latest_records(inbox.stream(BRONZE), latest_table)],
        _fail_after_write(latest_table),
    )
    actual = latest_table.read().drop(*PII_COLUMNS)
    assert_matches_sql(actual, streams.STREAM_DEDUP_SQL, inbox.source)


@pytest.mark.parametrize("stop_after", ["kpis", "copies"])
def test_superseded_records_are_retracted_from_kpis_exactly_once(
    lake, inbox, stop_after
):
    tables = {
        "copies": corrections.latest_records_table(lake),
        "kpis": streamed_table(lake, EXECUTIVE_KPIS),
    }
    inbox.feed(
        lambda: [corrections.apply_kpi_corrections(inbox.stream(BRONZE), **tables)],
        _fail_after_write(tables[stop_after]),
    )
    assert_matches_sql(
        tables["kpis"].read(), streams.STREAM_KPI_CORRECTIONS_SQL, inbox.source
    )


def test_late_rows_extend_and_merge_bursts(lake, inbox):
    tracker = BurstTracker(lake)
    inbox.feed(
        lambda: [tracker.follow(inbox.stream(SILVER))], _fail_after_write(tracker.spans)
    )
    assert_matches_sql(
        tracker.bursts(), streams.STREAM_ACCOUNT_BURSTS_SQL, inbox.source
    )


def test_burst_spans_midnight_and_late_row_rewrites_only_its_partition(
    spark, lake, tmp_path
):
    inbox = Extract(spark, tmp_path / "inbox")
    tracker = BurstTracker(lake)

    def process_batch(*minutes_after_midnight: float) -> None:
        rows = [
            record(1, at(hours=-2, minutes=minutes))
            for minutes in minutes_after_midnight
        ]
        create_silver_df(spark, *rows).write.parquet(
            f"{inbox.folder}/{SILVER}.parquet", mode="append"
        )
        run_available_now(tracker.follow(inbox.stream(SILVER)))

    process_batch(-8, 0, 4, 9)
    next_day_files = {
        path for path in list_data_files(lake.root) if "day=10" in str(path)
    }
    process_batch(-4.99)
    assert next_day_files < list_data_files(lake.root)
    assert column(tracker.bursts(min_transactions=1), "total_transactions") == [1, 4]


@pytest.mark.parametrize("stop_after", ["sightings", "pairs"])
def test_dead_letters_are_reconciled_once_regardless_of_arrival_order(
    lake, inbox, stop_after
):
    def should_fail(table: Table, *_) -> bool:
        return table.root.path.endswith(stop_after)

    reconciler = DeadLetterReconciler(lake)
    inbox.feed(
        lambda: [reconciler.follow(inbox.stream(DEAD_LETTERS), inbox.stream(SILVER))],
        failing(Table, "replace_folders", should_fail, after=True),
    )
    assert_matches_sql(reconciler.pairs(), streams.STREAM_DLQ_MATCH_SQL, inbox.source)


def test_each_alert_is_raised_once(lake, inbox):
    full_extract = Extract(lake.spark, inbox.source)

    def build_alerts(silver):
        return high_risk_alerts(silver, full_extract.customers, full_extract.branches)

    table = lake.table("alerts", build_alerts(full_extract.silver).schema)
    inbox.feed(lambda: [table.stream_writer(build_alerts(inbox.stream(SILVER)))])
    assert_matches_sql(table.read(), streams.STREAM_HIGH_RISK_ALERTS_SQL, inbox.source)


def test_each_row_is_routed_to_one_sink(lake, inbox):
    sinks = lake.table("clean", SILVER_SCHEMA), lake.table("dead", DEAD_LETTER_SCHEMA)
    inbox.feed(lambda: route_by_lateness(inbox.stream(BRONZE), *sinks))
    stored = union_layers(*(sink.read() for sink in sinks))
    expected = apply_silver_rules(
        drop_incomplete(Extract(lake.spark, inbox.source).bronze)
    )
    assert_same_rows(stored.drop("layer"), expected)


def test_streaming_fact_consumes_silver_appended_by_another_stream(lake, inbox):
    table = streamed_table(lake, HOURLY)
    for index in range(2):
        inbox.deliver(index)
        run_available_now(
            *route_by_lateness(inbox.stream(BRONZE), lake.silver, lake.dead_letters)
        )
        run_available_now(facts.aggregate_in_table(lake.silver.stream(), table, HOURLY))
    assert_same_rows(
        table.read(), HOURLY.build(apply_silver_rules(drop_incomplete(inbox.bronze)))
    )


def test_all_streams_stop_when_one_fails(spark, lake, inbox):
    def fail(*_) -> None:
        raise Stopped

    inbox.deliver(0)
    healthy_writer = lake.table("copy", SILVER_SCHEMA).stream_writer(
        inbox.stream(SILVER)
    )
    failing_writer = for_each_batch(
        inbox.stream(SILVER), fail, lake.path_of("progress")
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_continuously(healthy_writer, failing_writer, every=SECOND)
    assert not spark.streams.active


def test_each_file_is_ingested_once_despite_failure_between_layer_writes(
    spark, lake, tmp_path
):
    drop_dir = tmp_path / "drop"
    source = DropFolder(spark, drop_dir)
    write_hourly_file(drop_dir, at(hours=5), raw(1), raw(1, delay=90))
    run_available_now(ingest_files(lake, source))
    initial_files = list_data_files(lake.silver.root.path)

    write_hourly_file(drop_dir, T0, raw(1), raw(2, delay=9000))
    write_hourly_file(drop_dir, at(hours=1), raw(3)).rename(
        drop_dir / "transactions_2024_03_10_25.csv"
    )
    write_hourly_file(drop_dir, at(hours=1), raw(3))
    failure = failing(
        Table, "replace_folders", lambda table, *_: table is lake.dead_letters
    )
    with failure, pytest.raises(StreamingQueryException, match="Stopped"):
        run_available_now(ingest_files(lake, source, files_per_batch=1))
    run_available_now(ingest_files(lake, source, files_per_batch=1))

    expected = clean_bronze(source.read().select(BRONZE_SCHEMA.names))
    assert_same_rows(lake.read_layers().drop("layer"), expected)
    assert initial_files < list_data_files(lake.silver.root.path)


def test_hour_split_across_batches_is_fully_loaded(spark, lake, tmp_path):
    source = DropFolder(spark, tmp_path / "drop")
    parts = [[raw(1, delay=9000), raw(2, delay=9000)], [raw(1, delay=5), raw(3)]]
    for part, rows in enumerate(parts):
        write_hourly_file(tmp_path / "drop", T0, *rows, part=part)
        run_available_now(ingest_files(lake, source))
    assert column(lake.silver.read(), "transaction_id") == [3]
    assert column(lake.dead_letters.read(), "transaction_id") == [1, 2]


def test_backdated_file_with_blank_header_and_one_record_is_ingested(
    spark, lake, tmp_path
):
    source = DropFolder(spark, tmp_path / "drop")
    write_hourly_file(tmp_path / "drop", at(hours=1))
    run_available_now(ingest_files(lake, source))
    path = write_hourly_file(tmp_path / "drop", T0, raw(1))
    path.write_text(path.read_text().replace(HEADER, ""))
    backdate(path, days=30)
    run_available_now(ingest_files(lake, source))
    assert column(lake.silver.read(), "transaction_id") == [1]
    bronze_lines = column(add_line_numbers(lake.bronze.read()), "raw_line")
    assert bronze_lines == [*path.read_text().splitlines(), HEADER]


def test_table_stream_reads_backdated_files(spark, lake):
    table = streamed_table(lake, HOURLY)
    for index in range(2):
        existing_files = list_data_files(lake.silver.root.path)
        lake.silver.append(create_silver_df(spark, record(index)))
        for path in list_data_files(lake.silver.root.path) - existing_files:
            backdate(path, days=30 * index)
        run_available_now(facts.aggregate_in_table(lake.silver.stream(), table, HOURLY))
    assert column(table.read(), "total_transactions") == [2]


def test_upsert_does_not_rewrite_files_for_new_ids_or_resent_records(
    spark, lake, tmp_path
):
    inbox = Extract(spark, tmp_path / "inbox")
    latest_table = corrections.latest_records_table(lake)

    def process_batch(*rows: dict) -> set[Path]:
        create_bronze_df(spark, *rows).write.parquet(
            f"{inbox.folder}/{BRONZE}.parquet", mode="append"
        )
        run_available_now(
            corrections.upsert_latest_records(inbox.stream(BRONZE), latest_table)
        )
        return list_data_files(latest_table.root.path)

    initial_files = process_batch(raw(1), raw(2), raw(2**30))
    assert initial_files < process_batch(raw(1), raw(2, delay=5), raw(3))
    (untouched_file,) = initial_files & process_batch(
        raw(1, delay=90, amount=4.0), raw(2**30 + 1)
    )
    assert "id_block=64" in str(untouched_file)
    assert column(latest_table.read(), "amount") == [4.0, 10.0, 10.0, 10.0, 10.0]
