"""Data quality gates that evaluate check reports, log failures and can fail a job."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.times import HOUR
from txnlake.plans import gates
from txnlake.plans.column_tests import (
    DECLARED_TESTS,
    ExpectationSuite,
    run_column_tests,
)
from txnlake.session import create_dataframe
from txnlake.settings import FreshnessThresholds, LatenessThresholds
from txnlake.sources.lake import SilverSource, read_runs

log = logging.getLogger(__name__)


class QualityGateError(Exception):
    """Raised when one or more checks fail; ``problems`` describes each failure."""

    def __init__(self, problems: Sequence[str]) -> None:
        super().__init__("; ".join(problems))
        self.problems = list(problems)


@dataclass(frozen=True)
class QualityGateResult:
    """A quality gate's full report and an error message for each failed check."""

    report: DataFrame
    problems: list[str]

    def enforce(self) -> None:
        """Raise ``QualityGateError`` if any check failed."""
        if self.problems:
            raise QualityGateError(self.problems)


def _evaluate(
    report_df: DataFrame, failure_condition: str, message_template: str
) -> QualityGateResult:
    """Collect a report (one row per hour or test) and log each failed row as an error."""
    rows = report_df.withColumn("has_failed", F.expr(failure_condition)).collect()
    problems = sorted(
        message_template.format(**row.asDict()) for row in rows if row.has_failed
    )
    for problem in problems:
        log.error(problem)
    materialized_df = create_dataframe(
        report_df.sparkSession,
        (row[:-1] for row in rows),
        report_df.schema.simpleString(),
    )
    return QualityGateResult(materialized_df, problems)


def check_arrivals(schedule_df: DataFrame, listing_df: DataFrame) -> QualityGateResult:
    """Check that each scheduled hour's source file exists and is larger than zero bytes."""
    report_df = gates.arrivals(schedule_df, listing_df)
    return _evaluate(report_df, "status != 'OK'", "source file {file_name} is {status}")


def check_silver_rows(
    schedule_df: DataFrame, silver_df: DataFrame
) -> QualityGateResult:
    """Check that each scheduled hour has at least one row in silver."""
    report_df = gates.silver_row_counts(schedule_df, silver_df)
    return _evaluate(report_df, "NOT passed", "run {run_hour} produced no silver rows")


def check_reconciliation(
    bronze_df: DataFrame,
    layers_df: DataFrame,
    thresholds: LatenessThresholds = LatenessThresholds(),
) -> QualityGateResult:
    """Check that each hour's stored IDs and amounts match those expected from bronze."""
    report_df = gates.reconciliation(bronze_df, layers_df, thresholds)
    return _evaluate(
        report_df, "NOT balanced", "run {run_hour} does not balance with bronze"
    )


def check_freshness(
    silver: SilverSource,
    now: datetime,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> QualityGateResult:
    """Check silver's age against the error threshold; warnings appear only in the report."""
    # Skip earlier runs, since any data they contain is already stale.
    report_df = gates.freshness(
        read_runs(silver, now - thresholds.error_after - HOUR), now, thresholds
    )
    return _evaluate(report_df, "status = 'error'", "silver is stale at {checked_at}")


def check_columns(
    models: Mapping[str, DataFrame],
    suite: ExpectationSuite = DECLARED_TESTS,
    subtotals: Mapping[str, DataFrame] | None = None,
) -> QualityGateResult:
    """Run all column tests for the given models, failing any test that finds violations."""
    report_df = run_column_tests(models, suite, subtotals)
    message_template = "{model}.{column_name} fails {test_name} {failures} times"
    return _evaluate(report_df, "NOT passed", message_template)
