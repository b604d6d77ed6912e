"""Maintain the latest record per transaction from a raw stream, and the KPIs derived from them.

A record can be superseded at any time, so the latest records are kept in a table, not in streaming
state. They stay unmasked because raw values break ties: restrict access to that table like bronze.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txnlake.jobs.incremental import add_totals
from txnlake.operators.joins import union_all, semi_join_with_pruning
from txnlake.plans.facts import EXECUTIVE_KPIS
from txnlake.plans.silver import (
    classify_lateness,
    drop_incomplete,
    fill_unknown,
    deduplicate_latest,
)
from txnlake.schema import BRONZE_SCHEMA
from txnlake.session import cached
from txnlake.settings import LatenessThresholds
from txnlake.sources.lake import Lake
from txnlake.sources.layouts import IdBlockLayout
from txnlake.sources.scratch import working_tables
from txnlake.sources.table import Table
from txnlake.sources.updater import PartitionUpdater
from txnlake.streaming.runner import for_each_batch

_KEY_COLUMNS = ["transaction_id"]


def latest_records_table(lake: Lake, name: str = "bronze_latest") -> Table:
    """Return a table with one raw record per transaction, partitioned by transaction ID block."""
    return lake.table(name, BRONZE_SCHEMA, IdBlockLayout("transaction_id"))


@contextmanager
def _stage_changes(
    batch: DataFrame, copies: Table
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the batch's records to upsert and the existing records they supersede.

    Results that depend on ``copies`` are materialized for the duration of the context, since they
    cannot be recomputed once it changes.
    """
    incoming = deduplicate_latest(
        drop_incomplete(batch.select(BRONZE_SCHEMA.names)), _KEY_COLUMNS
    )
    with cached(incoming) as upserts, working_tables(
        copies.spark, "batch"
    ) as materialize:
        existing = materialize(
            semi_join_with_pruning(
                copies.read_folders(copies.folders_of(upserts)), upserts, *_KEY_COLUMNS
            )
        )
        if not existing.isEmpty():
            # As the last column, this flag breaks exact ties in favor of the existing record.
            candidates = existing.withColumn("old", F.lit(True)), upserts.withColumn(
                "old", F.lit(False)
            )
            upserts = materialize(
                deduplicate_latest(union_all(candidates), _KEY_COLUMNS)
                .filter("NOT old")
                .drop("old")
            )
        yield upserts, existing.join(upserts, _KEY_COLUMNS, "left_semi")


def _store(
    updater: PartitionUpdater, upserts: DataFrame, superseded: DataFrame
) -> None:
    """Rewrite the partitions that contain superseded records, and append to the rest."""
    table = updater.table
    partitions = table.folders_of(superseded)
    is_rewritten = table.layout.folder_name().isin(partitions)
    unchanged_df = table.read_folders(partitions).join(
        superseded, _KEY_COLUMNS, "left_anti"
    )
    merged_df = unchanged_df.unionByName(table.cluster(upserts.filter(is_rewritten)))
    updater.rewrite(merged_df, partitions, clustered=True)
    table.append(upserts.filter(~is_rewritten))


def upsert_latest_records(bronze: DataFrame, copies: Table) -> DataStreamWriter:
    """Upsert the latest record per transaction into ``copies``, regardless of arrival order."""

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        updater = PartitionUpdater(copies)
        with _stage_changes(batch, copies) as (upserts, superseded):
            _store(updater, upserts, superseded)

    return for_each_batch(bronze, upsert_batch, copies.progress_path)


def apply_kpi_corrections(
    bronze: DataFrame,
    copies: Table,
    kpis: Table,
    thresholds: LatenessThresholds = LatenessThresholds(),
) -> DataStreamWriter:
    """Maintain executive KPIs over the latest records, retracting superseded contributions.

    The KPIs are updated first, and once per micro-batch. A replay after a failure between the two
    table writes therefore skips them and only finishes updating ``copies``.
    """
    fact = EXECUTIVE_KPIS

    def compute_kpis(raw_df: DataFrame) -> DataFrame:
        return fact.build(classify_lateness(fill_unknown(raw_df), thresholds))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        kpi_updater = PartitionUpdater(kpis)
        record_updater = PartitionUpdater(copies)
        step_id = f"batch-{batch_id}"
        with _stage_changes(batch, copies) as (upserts, superseded):
            if not kpi_updater.has_applied(step_id):
                superseded_kpis = compute_kpis(superseded)
                measures = [
                    name for name in superseded_kpis.columns if name not in fact.keys
                ]
                retractions = superseded_kpis.withColumns(
                    {name: -F.col(name) for name in measures}
                )
                add_totals(
                    kpi_updater,
                    fact,
                    compute_kpis(upserts).unionByName(retractions),
                    step_id,
                )
            _store(record_updater, upserts, superseded)

    return for_each_batch(bronze, process_batch, kpis.progress_path)
