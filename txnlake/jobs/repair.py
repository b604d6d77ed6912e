"""Repair a lake by reprocessing the hours that fail reconciliation against bronze."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.times import hour_start, is_in_timestamps
from txnlake.jobs.gold import StarSchema
from txnlake.jobs.silver import HourSize, SilverLoad, load_hours
from txnlake.operators.joins import union_all
from txnlake.plans.gates import reconciliation, build_schedule
from txnlake.settings import SilverRules
from txnlake.sources.lake import Lake
from txnlake.sources.saved_state import StateStore

log = logging.getLogger(__name__)


def repair_lake(
    lake: Lake,
    bronze: DataFrame,
    built_at: datetime,
    rules: SilverRules = SilverRules(),
    layers: DataFrame | None = None,
) -> list[datetime]:
    """Reload the ``bronze`` hours that fail reconciliation, restate gold, and return those hours.

    ``layers`` optionally limits the stored rows to reconcile. Hours without bronze rows are skipped,
    as are fact periods unaffected by a repaired hour's old or new rows. The affected hours are
    checkpointed before any row is overwritten, so the next repair can resume an interrupted one.
    """
    state = StateStore(
        lake.silver, "repair", "run_hour timestamp_ntz, touched timestamp_ntz"
    )
    layers = lake.read_layers() if layers is None else layers
    pending_hours = [
        run.run_hour for run in state.read().select("run_hour").distinct().collect()
    ]
    report_df = reconciliation(bronze, layers, rules.lateness).filter("bronze_rows > 0")
    reload_df = report_df.filter(
        ~F.col("balanced") | is_in_timestamps("run_hour", pending_hours)
    )
    deduped_count = F.expr(
        "silver_rows + dead_letter_rows + missing_rows - surplus_rows"
    )
    sizes = [
        HourSize(*run)
        for run in reload_df.select("run_hour", "bronze_rows", deduped_count).collect()
    ]
    repair_hours = sorted({*pending_hours, *(size.run_hour for size in sizes)})
    if not repair_hours:
        return []

    def get_affected_hours(df: DataFrame) -> DataFrame:
        return df.select("run_hour", hour_start("event_time").alias("touched"))

    def save_affected_hours(load: SilverLoad) -> None:
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        schedule_df = build_schedule(lake.spark, repair_hours).withColumn(
            "touched", null_timestamp
        )
        old_df = lake.silver.read_folders(lake.silver.folders_at(repair_hours))
        new_df = load.silver_rows()
        dfs = [
            state.read(),
            schedule_df,
            get_affected_hours(old_df),
            get_affected_hours(new_df),
        ]
        state.save(union_all(dfs).distinct())

    source_df = bronze.filter(is_in_timestamps("run_hour", repair_hours))
    load_hours(lake, source_df, rules, sizes=sizes, before_storing=save_affected_hours)

    affected_df = state.read().select("touched").dropna().distinct()
    StarSchema(lake, lake.silver, built_at).restate(
        [hour for (hour,) in affected_df.collect()]
    )
    state.save(state.read().limit(0))
    log.info("repaired %d run hours", len(repair_hours))
    return repair_hours
