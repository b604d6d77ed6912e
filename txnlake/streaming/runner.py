"""Helpers for running streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer. ``process_batch`` must be idempotent to handle replays."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint_path)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Process all data that has arrived since the writers last ran, then stop."""
    with _managed_queries(
        [writer.trigger(availableNow=True) for writer in writers]
    ) as queries:
        for query in queries:
            query.awaitTermination()


def run_continuously(*writers: DataStreamWriter, every: timedelta) -> None:
    """Run the writers at a fixed trigger interval. If any query fails or stops, stop them all."""
    interval = f"{every.total_seconds():f} seconds"
    with _managed_queries(
        [writer.trigger(processingTime=interval) for writer in writers]
    ) as queries:
        while not any(query.awaitTermination(timeout=1) for query in queries):
            continue


@contextmanager
def _managed_queries(
    writers: Sequence[DataStreamWriter],
) -> Iterator[list[StreamingQuery]]:
    queries = []
    try:
        for writer in writers:
            queries.append(writer.start())
        yield queries
    finally:
        for query in queries:
            query.stop()
