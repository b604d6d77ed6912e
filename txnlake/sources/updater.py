"""Crash-safe updates to a partitioned Parquet table.

Plain Parquet has no MERGE, and overwriting partitions with data read from those same partitions
loses rows if the job fails midway. New data is therefore staged first, in the table's own layout.
Only after staging completes are the partitions truncated and the staged files moved in, so each
row is written once. If none of the partitions exist yet, no data is at risk and they are written
directly. Before reading anything, the next update completes an interrupted move or rolls back an
interrupted direct write.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from txnlake.operators.joins import anti_join
from txnlake.sources.filesystem import Folder, ManagedFolder, map_concurrently
from txnlake.sources.table import Table

# Staging marker files: the plan (step ID and partitions), completion, and intermediate progress.
_PLAN, _SETTLED = "_PLAN", "_SETTLED"
_WRITING = "_WRITING"
_STAGED = "_STAGED"
_EMPTIED = "_EMPTIED"


class PartitionUpdater:
    """Updates a partitioned table, rewriting only the affected partitions.

    Create it before reading the table for an update: the constructor recovers interrupted writes.
    """

    def __init__(self, table: Table) -> None:
        self.table = table
        self._staging = table.root.child("_staging")
        self._applied = table.root.child("_applied")
        for staging_dir in map(self._staging.child, self._staging.glob("*")):
            if staging_dir.exists(_SETTLED):
                continue
            if staging_dir.exists(_STAGED):
                self._move_into_place(staging_dir)
            elif staging_dir.exists(_WRITING):
                self._take_back(staging_dir)

    def has_applied(self, step_id: str) -> bool:
        """Return whether the rewrite identified by ``step_id`` has already been committed."""
        return bool(step_id) and self._applied.exists(step_id)

    def insert(self, df: DataFrame) -> None:
        """Insert ``df`` with all-or-nothing semantics. ``df`` is read twice, so cache it."""
        partitions = self.table.folders_of(df)
        self.rewrite(self.table.read_folders(partitions).unionByName(df), partitions)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, matching on ``keys`` with null-safe equality.

        The keys must include the column that determines a row's partition. ``df`` is read more
        than once, so cache it.
        """
        partitions = self.table.folders_of(df)
        unchanged_df = anti_join(self.table.read_folders(partitions), df, keys)
        self.rewrite(
            unchanged_df.unionByName(df.select(unchanged_df.columns)), partitions
        )

    def rewrite(
        self,
        df: DataFrame,
        partitions: Sequence[str],
        step_id: str = "",
        *,
        clustered: bool = False
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from their current data.

        For a non-idempotent rewrite, such as incrementing totals, pass a ``step_id`` and check
        ``has_applied`` first. Set ``clustered`` to skip the shuffle by partition.
        """
        table = self.table
        if not partitions:
            self._record(step_id)
            return
        staging_dir = ManagedFolder(table.spark, self._staging.path_of(uuid4().hex))
        staging_dir.mark(_PLAN, "\n".join([step_id, *partitions]))
        if any(map(table.root.exists, partitions)):
            self._staged(staging_dir).overwrite(df, clustered=clustered)
            staging_dir.mark(_STAGED)
            self._move_into_place(staging_dir)
        else:
            staging_dir.mark(_WRITING)
            table.replace_folders(df, clustered=clustered)
            self._complete(staging_dir, step_id)
        staging_dir.remove()

    def _staged(self, staging_dir: Folder) -> Table:
        table = self.table
        path = staging_dir.path_of("rows")
        return Table(table.spark, path, table.schema, table.layout, table.compression)

    def _move_into_place(self, staging_dir: Folder) -> None:
        table = self.table
        staged = self._staged(staging_dir)
        step_id, *partitions = staging_dir.read_note(_PLAN).split("\n")
        if not staging_dir.exists(_EMPTIED):
            table.replace_folders(None, partitions)
            staging_dir.mark(_EMPTIED)
        map_concurrently(
            staged.folders(), lambda name: staged.root.move_files(name, table.root)
        )
        self._complete(staging_dir, step_id)

    def _take_back(self, staging_dir: Folder) -> None:
        step_id, *partitions = staging_dir.read_note(_PLAN).split("\n")
        if not self.has_applied(step_id):
            self.table.replace_folders(None, partitions)
        staging_dir.mark(_SETTLED)

    def _complete(self, staging_dir: Folder, step_id: str) -> None:
        self._record(step_id)
        staging_dir.mark(_SETTLED)

    def _record(self, step_id: str) -> None:
        if step_id:
            self._applied.mark(step_id)
