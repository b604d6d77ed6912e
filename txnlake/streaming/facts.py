"""Fact tables maintained incrementally from a stream of silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from txnlake.jobs.incremental import add_totals
from txnlake.plans.facts import FactSpec
from txnlake.session import cached
from txnlake.sources.table import Table
from txnlake.sources.updater import PartitionUpdater
from txnlake.streaming.runner import for_each_batch


def aggregate_in_state(
    silver: DataFrame, table: Table, fact: FactSpec
) -> DataStreamWriter:
    """Aggregate a fact in Spark's state store and upsert the rows each micro-batch updates.

    State is never evicted, so this suits facts with low key cardinality, such as one key per hour.
    """

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        with cached(updates_df):
            PartitionUpdater(table).upsert(updates_df, fact.keys)

    return for_each_batch(fact.build(silver), upsert_batch, table.progress_path)


def aggregate_in_table(
    silver: DataFrame, table: Table, fact: FactSpec
) -> DataStreamWriter:
    """Add each micro-batch's totals to the fact table exactly once.

    The stream is stateless, so this suits facts whose key cardinality grows with customer count.
    """

    def add_batch_totals(batch_df: DataFrame, batch_id: int) -> None:
        updater = PartitionUpdater(table)
        step_id = f"batch-{batch_id}"
        if not updater.has_applied(step_id):
            add_totals(updater, fact, fact.build(batch_df), step_id)

    return for_each_batch(silver, add_batch_totals, table.progress_path)
