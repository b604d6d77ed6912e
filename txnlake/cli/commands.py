"""Subcommand handlers. Each handler's docstring is used as its CLI help text."""

import inspect
import os
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from txnlake.cli.values import get_parameter_parsers
from txnlake.functions.times import HOUR, hourly_range
from txnlake.jobs import gates, gold, incremental, maintenance
from txnlake.jobs.bronze import land_files, quarantine_hours
from txnlake.jobs.hourly_run import run_hours
from txnlake.jobs.release import live_tables, publish_silver, register_live_views
from txnlake.jobs.repair import repair_lake
from txnlake.jobs.run_log import run_log
from txnlake.jobs.silver import load_file, load_hours, load_unfinished
from txnlake.plans.column_tests import DECLARED_TESTS, INTEGRITY_TESTS
from txnlake.plans.facts import EXECUTIVE_KPIS, FACTS
from txnlake.plans.gates import build_schedule
from txnlake.plans.staging import get_latest_transactions
from txnlake.queries.catalog import QUERIES
from txnlake.settings import LatenessThresholds, RetryPolicy, SilverRules
from txnlake.sources.archive import restore_archive
from txnlake.sources.drop_folder import DropFolder
from txnlake.sources.extract import Extract
from txnlake.sources.lake import Lake, union_layers
from txnlake.sources.landed import parse_landed
from txnlake.streaming.ingest import ingest_files
from txnlake.streaming.jobs import STREAM_JOBS
from txnlake.streaming.runner import run_available_now, run_continuously

# The salt is a secret, so it is read from the environment rather than the command line.
SALT_ENV_VAR = "TXNLAKE_SALT"
STAR_SCHEMA_TARGET = "star_schema"


def _build_silver_rules(args: Namespace) -> SilverRules:
    thresholds = LatenessThresholds(args.normal_seconds, args.late_seconds)
    return SilverRules(
        thresholds, args.keep_unreceived, os.environ.get(SALT_ENV_VAR, "")
    )


def _build_rule_kwargs(job: Callable, args: Namespace) -> dict[str, object]:
    """Return ``rules`` and ``salt`` (if set) as kwargs, limited to those ``job`` accepts."""
    rules = _build_silver_rules(args)
    job_params = inspect.signature(job).parameters
    candidates = {"rules": rules, "salt": rules.salt}
    return {
        name: value
        for name, value in candidates.items()
        if value and name in job_params
    }


def _build_retry_policy(args: Namespace) -> RetryPolicy:
    return RetryPolicy(args.retries, args.retry_delay)


def _get_scheduled_hours(args: Namespace) -> list[datetime]:
    return hourly_range(args.first, args.last or args.first)


def _get_time_range(args: Namespace) -> tuple[datetime, datetime]:
    """Return the start of the first hour and the exclusive end of the last hour."""
    return args.first, (args.last or args.first) + HOUR


def _read_bronze_and_layers(lake: Lake, args: Namespace) -> tuple[DataFrame, DataFrame]:
    tables = (lake.bronze, lake.silver, lake.dead_letters)
    raw_df, *layer_dfs = (
        table.read_between(*_get_time_range(args)) for table in tables
    )
    return parse_landed(raw_df), union_layers(*layer_dfs)


def _create_star_schema(spark: SparkSession, args: Namespace) -> gold.StarSchema:
    lake = Lake(spark, args.lake)
    return gold.StarSchema(lake, lake.silver, args.now)


def _run_writers(args: Namespace, *writers: DataStreamWriter) -> None:
    if args.every:
        run_continuously(*writers, every=args.every)
    else:
        run_available_now(*writers)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from the drop folder to validated gold for an hour or a range of hours."""
    lake = Lake(spark, args.lake)
    drop_folder = DropFolder(spark, args.drop_folder)
    master_data = Extract(spark, args.publish) if args.publish else None
    gold_options = {
        "lookback": args.lookback,
        "append": args.append,
        "publish_with": master_data,
    }
    run_hours(
        lake,
        drop_folder,
        _get_scheduled_hours(args),
        _build_silver_rules(args),
        _build_retry_policy(args),
        **gold_options,
    ).enforce()


def check_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Check that the source files for the given hours have arrived and are not empty."""
    hours = _get_scheduled_hours(args)
    drop_folder = DropFolder(spark, args.drop_folder)
    gates.check_arrivals(
        build_schedule(spark, hours), drop_folder.listing(among=hours)
    ).enforce()


def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest all hourly files from the drop folder into bronze."""
    land_files(Lake(spark, args.lake), DropFolder(spark, args.drop_folder))


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine bronze lines that violate the schema and count violations by column and reason."""
    violations_df = quarantine_hours(Lake(spark, args.lake), _get_scheduled_hours(args))
    violations_df.groupBy("column_name", "reason").count().sort(
        "column_name", "reason"
    ).show()


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore an extract's archived files to a new drop folder for reprocessing."""
    extract = Extract(spark, args.extract)
    restore_archive(extract.files, extract.lines, args.drop_folder)


def load_silver(spark: SparkSession, args: Namespace) -> None:
    """Load one bronze key into silver and dead letters, and check that silver has rows."""
    lake = Lake(spark, args.lake)
    run_hour = datetime.combine(args.date, time(args.hour))
    load_file(lake, run_hour, args.bronze_key, _build_silver_rules(args))
    silver_df = lake.silver.read_between(run_hour, run_hour + HOUR)
    gates.check_silver_rows(build_schedule(spark, [run_hour]), silver_df).enforce()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and dead letters from bronze for a range of hours."""
    lake = Lake(spark, args.lake)
    bronze_df = parse_landed(lake.bronze.read_between(*_get_time_range(args)))
    if args.attempt is None:
        landed_hours = [
            hour
            for hour in _get_scheduled_hours(args)
            if lake.bronze.has_folder_at(hour)
        ]
        load_hours(lake, bronze_df, _build_silver_rules(args), landed_hours)
    else:
        load_unfinished(
            lake,
            bronze_df,
            args.attempt,
            _build_silver_rules(args),
            _build_retry_policy(args),
        )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile silver and dead letters against bronze for the given hours."""
    bronze_df, layers_df = _read_bronze_and_layers(Lake(spark, args.lake), args)
    result = gates.check_reconciliation(
        bronze_df, layers_df, _build_silver_rules(args).lateness
    )
    result.report.sort("run_hour").show(100, truncate=False)
    result.enforce()


def repair(spark: SparkSession, args: Namespace) -> None:
    """Reload the hours in a range that fail reconciliation with bronze, and restate gold."""
    lake = Lake(spark, args.lake)
    bronze_df, layers_df = _read_bronze_and_layers(lake, args)
    repair_lake(lake, bronze_df, args.now, _build_silver_rules(args), layers_df)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Ingest each file into bronze and silver once, as it arrives in the drop folder."""
    lake = Lake(spark, args.lake)
    drop_folder = DropFolder(spark, args.drop_folder)
    _run_writers(args, ingest_files(lake, drop_folder, _build_silver_rules(args)))


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the Parquet files that are added to an extract's tables."""
    build_job = STREAM_JOBS[args.name]
    job = build_job(
        Extract(spark, args.extract),
        Lake(spark, args.lake),
        **_build_rule_kwargs(build_job, args),
    )
    _run_writers(args, *job.writers)


def build_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the three dimension tables and three fact tables from silver."""
    star_schema = _create_star_schema(spark, args)
    star_schema.rebuild()
    star_schema.reconciliation().show(truncate=False)


def check_gold(spark: SparkSession, args: Namespace) -> None:
    """Run the column tests over staging and gold."""
    result = _create_star_schema(spark, args).test(
        INTEGRITY_TESTS if args.integrity else DECLARED_TESTS
    )
    result.report.show(100, truncate=False)
    result.enforce()


def update_fact(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a fact table; by default, recompute periods in the lookback window."""
    lake = Lake(spark, args.lake)
    fact = FACTS[args.fact]
    table = incremental.fact_table(lake, fact)
    if args.upsert is not None:
        upsert_target = incremental.upserted_table(lake, fact)
        incremental.upsert_changes(upsert_target, fact, lake.silver, args.upsert)
    elif args.append:
        incremental.append_above_mark(table, fact, lake.silver.read())
    else:
        incremental.refresh_lookback(table, fact, lake.silver, args.now, args.lookback)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Build the full star schema or one fact table, and publish it if its tests pass."""
    lake = Lake(spark, args.lake)
    if args.name == STAR_SCHEMA_TARGET:
        master_data = Extract(spark, args.masters or args.lake)
        publish_silver(lake, master_data, latest=args.latest_copies).enforce()
        return
    fact = FACTS[args.name]
    silver_df = (
        get_latest_transactions(lake.silver.read())
        if args.latest_copies
        else lake.silver.read()
    )
    if not gold.publish_fact(gold.live_table(lake, fact), fact, silver_df).published:
        raise gates.QualityGateError([f"{fact.name} was not published"])


def check_freshness(spark: SparkSession, args: Namespace) -> None:
    """Check the age of the latest data in silver."""
    result = gates.check_freshness(Lake(spark, args.lake).silver, args.now)
    result.report.show(truncate=False)
    result.enforce()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the deduplicated copy of silver, partitioned by day."""
    lake = Lake(spark, args.lake)
    maintenance.compact(lake, lake.silver.read())


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert silver rows for the given run hours into silver_merged/ by transaction ID."""
    lake = Lake(spark, args.lake)
    incoming_df = lake.silver.read_between(*_get_time_range(args))
    actions_df = maintenance.merge_latest(maintenance.merged_silver(lake), incoming_df)
    actions_df.groupBy("action").count().show()


def release(spark: SparkSession, args: Namespace) -> None:
    """Replay dead letters for the given run hours into silver and restate the KPIs."""
    lake = Lake(spark, args.lake)
    dead_letters_df = lake.dead_letters.read_between(*_get_time_range(args))
    kpi_table = incremental.fact_table(lake, EXECUTIVE_KPIS)
    maintenance.release_dead_letters(lake.silver, kpi_table, dead_letters_df)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over an extract or a lake."""
    query = QUERIES[args.name]
    _write_or_show(
        query(spark, args.folder, **_build_rule_kwargs(query, args), **args.parameters),
        args,
    )


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over staging, gold, dead_letters and run_log."""
    lake = Lake(spark, args.lake)
    lake.dead_letters.read().createOrReplaceTempView("dead_letters")
    run_log(lake).read().createOrReplaceTempView("run_log")
    _create_star_schema(spark, args).register_views()
    published_tables = live_tables(lake)
    for name in ("dim_customers", "dim_branches"):
        published_tables[name].read().createOrReplaceTempView(f"{name}_current")
    if args.live:
        register_live_views(lake)
    _write_or_show(spark.sql(args.statement), args)


def list_queries() -> None:
    """List the named queries and their configurable parameters."""
    for name, query in QUERIES.items():
        print(
            f"{name:<30}{query.__doc__.splitlines()[0]}",
            *(f"[{p}]" for p in get_parameter_parsers(query)),
        )
