"""Argument parser definitions for the CLI subcommands."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import UTC, date, datetime

from txnlake.cli import commands
from txnlake.cli.values import hours, moment, seconds, whole_hour
from txnlake.plans.facts import FACTS
from txnlake.queries.catalog import QUERIES
from txnlake.settings import LOOKBACK, LatenessThresholds, RetryPolicy
from txnlake.streaming.jobs import STREAM_JOBS

# Registers a subcommand given its name, its job and the functions that add its shared options.
_AddCommand = Callable[..., ArgumentParser]


def _add_lake_option(parser: ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the lake")


def _add_drop_folder_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "drop_folder", help="folder of transactions_YYYY_MM_DD_HH.csv files"
    )


def _add_extract_argument(parser: ArgumentParser) -> None:
    parser.add_argument("extract", help="folder with a <table>.parquet for each table")


def _add_range_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "first", type=whole_hour, help="first hour in UTC, as in 2024-03-04T09"
    )
    parser.add_argument(
        "last", type=whole_hour, nargs="?", help="last hour; default: the first"
    )


def _add_now_option(parser: ArgumentParser) -> None:
    now = datetime.now(UTC).replace(tzinfo=None)
    parser.add_argument(
        "--now", type=moment, default=now, help="time in UTC; default: the clock"
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="save the result to this new folder instead of showing it"
    )


def _add_rule_options(parser: ArgumentParser) -> None:
    thresholds = LatenessThresholds()
    parser.add_argument("--normal-seconds", type=int, default=thresholds.normal_seconds)
    parser.add_argument("--late-seconds", type=int, default=thresholds.late_seconds)
    parser.add_argument(
        "--keep-unreceived",
        action="store_true",
        help="dead-letter rows without a received time",
    )


def _add_retry_options(parser: ArgumentParser) -> None:
    policy = RetryPolicy()
    parser.add_argument("--retries", type=int, default=policy.retries)
    parser.add_argument(
        "--retry-delay", type=seconds, default=policy.delay, metavar="SECONDS"
    )


def _add_interval_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", type=seconds, metavar="SECONDS", help="keep going at this pace"
    )


def _add_loading_commands(add_command: _AddCommand) -> None:
    load_options = (_add_lake_option, _add_rule_options)
    file_arguments = (_add_drop_folder_argument, _add_range_arguments)

    run_parser = add_command(
        "run", commands.run, *load_options, _add_retry_options, *file_arguments
    )
    mode_group = run_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--lookback", type=hours, metavar="HOURS", help="refresh recent gold only"
    )
    mode_group.add_argument(
        "--append", action="store_true", help="only add new periods to the facts"
    )
    mode_group.add_argument(
        "--publish",
        metavar="MASTERS",
        help="build a release, with the master files in this folder",
    )

    add_command("arrivals", commands.check_arrivals, *file_arguments)
    add_command("land", commands.land, _add_lake_option, _add_drop_folder_argument)
    add_command(
        "quarantine", commands.quarantine, _add_lake_option, _add_range_arguments
    )
    add_command(
        "restore", commands.restore, _add_extract_argument, _add_drop_folder_argument
    )

    silver_parser = add_command("silver", commands.load_silver, *load_options)
    silver_parser.add_argument("date", type=date.fromisoformat, help="as in 2024-03-04")
    silver_parser.add_argument("hour", type=int, choices=range(24), metavar="hour")
    silver_parser.add_argument(
        "bronze_key", help="a landed hour's folder or a CSV file"
    )

    backfill_parser = add_command(
        "backfill",
        commands.backfill,
        *load_options,
        _add_retry_options,
        _add_range_arguments
    )
    backfill_parser.add_argument(
        "--attempt", type=int, help="skip hours that earlier attempts finished"
    )

    add_command("reconcile", commands.reconcile, *load_options, _add_range_arguments)
    add_command(
        "repair", commands.repair, *load_options, _add_now_option, _add_range_arguments
    )
    add_command(
        "freshness", commands.check_freshness, _add_lake_option, _add_now_option
    )
    add_command("compact", commands.compact, _add_lake_option)
    add_command("merge", commands.merge, _add_lake_option, _add_range_arguments)
    add_command("release", commands.release, _add_lake_option, _add_range_arguments)


def _add_gold_commands(add_command: _AddCommand) -> None:
    add_command("gold", commands.build_gold, _add_lake_option, _add_now_option)
    test_parser = add_command(
        "test", commands.check_gold, _add_lake_option, _add_now_option
    )
    test_parser.add_argument(
        "--integrity", action="store_true", help="test types and foreign keys"
    )

    fact_parser = add_command(
        "fact", commands.update_fact, _add_lake_option, _add_now_option
    )
    fact_parser.add_argument("fact", choices=FACTS)
    mode_group = fact_parser.add_mutually_exclusive_group()
    mode_group.add_argument("--lookback", type=hours, default=LOOKBACK, metavar="HOURS")
    mode_group.add_argument(
        "--append", action="store_true", help="add periods above the newest one"
    )
    mode_group.add_argument(
        "--upsert", type=int, metavar="LOAD_NO", help="follow silver in upserted/"
    )

    publish_parser = add_command("publish", commands.publish, _add_lake_option)
    publish_parser.add_argument("name", choices=[commands.STAR_SCHEMA_TARGET, *FACTS])
    publish_parser.add_argument(
        "--masters", help="folder of the master files; default: the lake"
    )
    publish_parser.add_argument(
        "--latest-copies", action="store_true", help="count each id once"
    )


def _add_streaming_commands(add_command: _AddCommand) -> None:
    stream_options = (_add_lake_option, _add_interval_option)
    add_command(
        "stream",
        commands.stream,
        *stream_options,
        _add_rule_options,
        _add_drop_folder_argument
    )
    follow_parser = add_command(
        "follow",
        commands.follow,
        *stream_options,
        _add_rule_options,
        _add_extract_argument
    )
    follow_parser.add_argument("name", choices=STREAM_JOBS)


def _add_query_commands(add_command: _AddCommand) -> None:
    add_command("queries", commands.list_queries)
    query_parser = add_command(
        "query", commands.run_query, _add_output_option, _add_rule_options
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'queries'"
    )
    query_parser.add_argument(
        "folder", help="an extract of <table>.parquet files, or a lake"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="give a parameter of the query, as in factor=3 or within=90s",
    )

    sql_parser = add_command(
        "sql", commands.run_sql, _add_lake_option, _add_now_option, _add_output_option
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--live", action="store_true", help="read the published star schema"
    )


def build_parser(description: str) -> ArgumentParser:
    """Build the parser, which sets ``args.job`` to the selected handler in ``commands``."""
    parser = ArgumentParser(prog="txnlake", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, *option_sets: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    _add_loading_commands(add_command)
    _add_gold_commands(add_command)
    _add_streaming_commands(add_command)
    _add_query_commands(add_command)
    return parser
