"""Helper for counting how many times a job scans its input."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def counting_scans(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented copy of ``df`` and a function that reports its scan count so far."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count
