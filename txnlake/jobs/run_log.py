"""Record the outcome of each scheduled hour for alerting and auditing."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Row
from pyspark.sql import functions as F

from txnlake.functions.times import is_in_timestamps
from txnlake.jobs.gates import QualityGateError, QualityGateResult
from txnlake.plans.gates import build_schedule
from txnlake.session import create_dataframe
from txnlake.sources.csv_feed import file_name_column
from txnlake.sources.lake import Lake
from txnlake.sources.layouts import CalendarLayout
from txnlake.sources.table import Table
from txnlake.sources.updater import PartitionUpdater

_METRICS_SCHEMA = (
    "bronze_rows bigint, dropped_rows bigint, duplicate_rows bigint, normal_rows bigint, "
    "late_rows bigint, dead_letter_rows bigint, silver_amount double, dead_letter_amount double"
)


@dataclass
class RunReport:
    """Per-step results of a pipeline run. Gate results stay None for steps that were not reached.

    If no hour produced silver rows, the gold update, freshness check and tests are skipped.
    """

    hours: Collection[datetime]
    arrivals: QualityGateResult | None = None
    metrics: Sequence[Row] = ()
    silver_rows: QualityGateResult | None = None
    freshness: QualityGateResult | None = None
    tests: QualityGateResult | None = None
    failed_step: str | None = None

    @property
    def problems(self) -> list[str]:
        """The problems reported by all quality gates, in execution order."""
        gates = filter(
            None, [self.arrivals, self.silver_rows, self.freshness, self.tests]
        )
        return [problem for gate in gates for problem in gate.problems]

    def enforce(self) -> None:
        """Raise ``QualityGateError`` if any quality gate reported a problem."""
        if self.problems:
            raise QualityGateError(self.problems)


def run_log(lake: Lake) -> Table:
    """Return the run log table, with one row for the latest run of each hour.

    ``outcome`` is the first status that applies: MISSING or EMPTY for the hour's file, FAILED if
    ``failed_step`` raised an error, NO_SILVER_ROWS, STALE based on ``freshness``, TESTS_FAILED if
    there are ``failed_tests``, and otherwise LOADED.
    """
    hour_fields = (
        "run_hour timestamp_ntz, file_name string, outcome string, size_bytes bigint"
    )
    run_fields = "failed_step string, freshness string, failed_tests int"
    return lake.table(
        "run_log",
        f"{hour_fields}, {_METRICS_SCHEMA}, {run_fields}",
        CalendarLayout("run_hour", "month"),
    )


def record_run(lake: Lake, report: RunReport) -> None:
    """Upsert a run log row for every scheduled hour, even if the run did not complete."""
    spark = lake.spark
    if report.arrivals:
        files_df = report.arrivals.report
    else:
        arrival_defaults = {
            "status": F.lit("OK"),
            "size_bytes": F.lit(0).cast("bigint"),
        }
        schedule_df = build_schedule(spark, report.hours).withColumn(
            "file_name", file_name_column("run_hour")
        )
        files_df = schedule_df.withColumns(arrival_defaults)
    freshness = report.freshness and report.freshness.report.first().status
    run_columns = {
        "failed_step": F.lit(report.failed_step).cast("string"),
        "freshness": F.lit(freshness).cast("string"),
        "failed_tests": F.lit(report.tests and len(report.tests.problems)).cast("int"),
    }
    outcome = (
        F.when(F.col("status") != "OK", F.col("status"))
        .when(F.isnotnull("failed_step"), "FAILED")
        .when(F.col("normal_rows") + F.col("late_rows") == 0, "NO_SILVER_ROWS")
        .when(F.col("freshness") == "error", "STALE")
        .when(F.col("failed_tests") > 0, "TESTS_FAILED")
        .otherwise("LOADED")
    )
    metrics_df = create_dataframe(
        spark, report.metrics, f"run_hour timestamp_ntz, {_METRICS_SCHEMA}"
    )
    hours_df = (
        files_df.join(metrics_df, "run_hour", "left").fillna(0).withColumns(run_columns)
    )

    table = run_log(lake)
    updater = PartitionUpdater(table)
    partitions = table.folders_at(report.hours)
    retained_df = table.read_folders(partitions).filter(
        ~is_in_timestamps("run_hour", report.hours)
    )
    updates_df = hours_df.withColumn("outcome", outcome).select(retained_df.columns)
    updater.rewrite(retained_df.unionByName(updates_df), partitions)
