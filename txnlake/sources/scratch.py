"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from txnlake.sources.filesystem import ManagedFolder


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="txnlake-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a shared scratch folder that is deleted when the application exits."""
    folder = _create_folder(spark, label)
    folder.remove_on_exit()
    return folder


@contextmanager
def working_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose tables are deleted when the context exits."""
    folder = _create_folder(spark, label)
    try:
        yield lambda df: materialize_in(folder, uuid4().hex, df)
    finally:
        folder.remove()


def _create_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(
        spark, f"{get_shared_root(spark).rstrip('/')}/txnlake-{label}-{uuid4().hex}"
    )


def materialize_in(
    folder: ManagedFolder, name: str, df: DataFrame, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a new subfolder (or ``folder`` if ``name`` is empty) and read it back."""
    df.write.mode("append").parquet(folder.path_of(name), compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path_of(name))


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage, isolates the data from later source changes and gives the
    optimizer accurate size statistics. The result survives the loss of any executor.
    """
    return materialize_in(
        create_scratch_folder(df.sparkSession, label), "", df, compression
    )
