"""Source file ingestion into bronze, the recovery point for all downstream layers."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.plans.feed_audits import find_invalid_lines
from txnlake.sources.drop_folder import DropFolder
from txnlake.sources.lake import Lake
from txnlake.sources.landed import add_line_numbers, read_raw_lines

log = logging.getLogger(__name__)


def land_files(
    lake: Lake, drop_folder: DropFolder, hours: Collection[datetime] | None = None
) -> list[datetime]:
    """Ingest the available hourly files, optionally limited to ``hours``, and return their hours.

    Each hour has one file, so re-ingesting it overwrites only that hour's partition.
    """
    landed_hours = drop_folder.hours(among=hours)
    if landed_hours:
        lines_df = read_raw_lines(lake.spark, drop_folder.paths(landed_hours))
        lake.bronze.replace_folders(
            lines_df, lake.bronze.folders_at(landed_hours), clustered=True
        )
    log.info("landed %d files from %s", len(landed_hours), drop_folder.root.path)
    return landed_hours


def quarantine_hours(lake: Lake, hours: Collection[datetime]) -> DataFrame:
    """Copy the bronze lines for ``hours`` that violate the schema to ``bronze_rejects/``.

    Overwrites only the partitions for those hours. Returns one row per violation.
    """
    partitions = lake.bronze.folders_at(hours)
    records_df = add_line_numbers(lake.bronze.read_folders(partitions)).filter(
        "line_no > 1"
    )
    invalid_df = find_invalid_lines(records_df)
    rejects_table = lake.table("bronze_rejects", invalid_df.schema, lake.bronze.layout)
    rejects_table.replace_folders(invalid_df, partitions)
    return _explode_violations(rejects_table.read_folders(partitions))


def quarantine_lines(lake: Lake, lines_df: DataFrame) -> DataFrame:
    """Rebuild ``quarantine/`` from lines that violate the schema; return one row per violation."""
    return _explode_violations(
        lake.rebuild("quarantine", find_invalid_lines(lines_df)).read()
    )


def _explode_violations(invalid_df: DataFrame) -> DataFrame:
    """Return one row per violation, dropping the raw line because it contains unmasked PII."""
    return invalid_df.select("*", F.inline("violations")).drop("raw_line", "violations")
