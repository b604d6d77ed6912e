"""Streaming ingestion of raw rows into the silver and dead-letter tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from txnlake.jobs.bronze import land_files
from txnlake.jobs.silver import load_landed
from txnlake.plans.silver import (
    select_dead_letters,
    drop_incomplete,
    select_silver_records,
    apply_silver_rules,
)
from txnlake.settings import SilverRules
from txnlake.sources.drop_folder import DropFolder
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table
from txnlake.streaming.runner import for_each_batch


def ingest_files(
    lake: Lake,
    drop_folder: DropFolder,
    rules: SilverRules = SilverRules(),
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """Land each hourly file in bronze on arrival, then load the silver and dead-letter tables.

    Each micro-batch fully overwrites the hours it references. Replays are therefore idempotent,
    and an hour whose part files span several micro-batches still ends up complete.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        run_hours = [row.run_hour for row in batch_df.distinct().collect()]
        load_landed(lake, land_files(lake, drop_folder, run_hours), rules)

    return for_each_batch(
        drop_folder.arrivals(files_per_batch), ingest_batch, lake.bronze.progress_path
    )


def route_by_lateness(
    bronze: DataFrame,
    silver: Table,
    dead_letters: Table,
    rules: SilverRules = SilverRules(),
) -> list[DataStreamWriter]:
    """Mask each complete row and append it to silver or the dead-letter table based on latency."""
    records = apply_silver_rules(drop_incomplete(bronze), rules)
    return [
        silver.stream_writer(select_silver_records(records)),
        dead_letters.stream_writer(select_dead_letters(records)),
    ]
