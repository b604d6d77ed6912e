"""The hourly pipeline: arrival checks, bronze, silver, silver checks, gold and gold tests."""

import logging
from collections.abc import Callable, Collection
from datetime import datetime, timedelta

from txnlake.functions.times import HOUR
from txnlake.jobs.bronze import land_files
from txnlake.jobs.gates import check_arrivals, check_freshness, check_silver_rows
from txnlake.jobs.gold import StarSchema
from txnlake.jobs.release import publish_silver
from txnlake.jobs.retries import Result, with_retries
from txnlake.jobs.run_log import RunReport, record_run
from txnlake.jobs.silver import load_landed
from txnlake.plans.gates import build_schedule
from txnlake.settings import RetryPolicy, SilverRules
from txnlake.sources.drop_folder import DropFolder
from txnlake.sources.extract import Extract
from txnlake.sources.lake import Lake

log = logging.getLogger(__name__)


def run_hours(
    lake: Lake,
    drop_folder: DropFolder,
    hours: Collection[datetime],
    rules: SilverRules = SilverRules(),
    retry: RetryPolicy = RetryPolicy(),
    *,
    lookback: timedelta | None = None,
    append: bool = False,
    publish_with: Extract | None = None,
) -> RunReport:
    """Run the pipeline for a batch of hours. An hour that fails a gate does not block the others.

    By default, gold is rebuilt from all of silver; ``append`` only adds new periods. With
    ``lookback``, gold is refreshed and staging is tested from ``min(hours) - lookback``, so older
    silver data is not read. Dimensions are timestamped with the end of the last hour, which makes
    reruns idempotent. Each hour's outcome is written to the run log, even if a step raises.

    If ``publish_with`` supplies master data, gold is not updated in place. Instead, a release is
    built from the latest record of each transaction and published only if it passes its tests.
    """
    if not hours:
        raise ValueError("a run needs at least one hour")
    if append + (lookback is not None) + (publish_with is not None) > 1:
        raise ValueError("choose at most one of append, a lookback and publishing")
    spark = lake.spark
    report = RunReport(hours)
    end = max(hours) + HOUR

    def run_step(name: str, func: Callable[[], Result]) -> Result:
        report.failed_step = name
        result = with_retries(name, func, retry)
        report.failed_step = None
        return result

    def load_layers() -> bool:
        """Load bronze and silver, and return whether any hour produced silver rows."""
        report.arrivals = run_step(
            "arrivals",
            lambda: check_arrivals(
                build_schedule(spark, hours), drop_folder.listing(hours)
            ),
        )
        landed_hours = run_step("bronze", lambda: land_files(lake, drop_folder, hours))
        report.metrics = run_step(
            "silver", lambda: load_landed(lake, landed_hours, rules)
        )
        schedule = build_schedule(spark, landed_hours)
        partitions = lake.silver.folders_at(landed_hours)
        report.silver_rows = run_step(
            "silver_rows",
            lambda: check_silver_rows(schedule, lake.silver.read_folders(partitions)),
        )
        return len(report.silver_rows.problems) < len(landed_hours)

    def update_gold() -> None:
        report.freshness = run_step(
            "freshness", lambda: check_freshness(lake.silver, end)
        )
        if publish_with:
            report.tests = run_step(
                "publish", lambda: publish_silver(lake, publish_with, latest=True)
            )
            return
        gold, since = StarSchema(lake, lake.silver, built_at=end), datetime.min
        if lookback is None:
            run_step("gold", gold.append if append else gold.rebuild)
        else:
            run_step("gold", lambda: gold.refresh(min(hours), lookback))
            since = min(hours) - lookback
        report.tests = run_step("tests", lambda: gold.test(since=since))

    try:
        if load_layers():
            update_gold()
    finally:
        with_retries("run log", lambda: record_run(lake, report), retry)
    log.info("ran %d hours with %d problems", len(hours), len(report.problems))
    return report
