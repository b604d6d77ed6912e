"""A small state table that persists across job runs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from txnlake.sources.table import Table


class StateStore:
    """State stored under ``parent``. Saves alternate between two subfolders for crash safety."""

    def __init__(self, parent: Table, name: str, schema: StructType | str) -> None:
        self._slots = [
            parent.side_table(f"_{name}/{slot}", schema) for slot in ("even", "odd")
        ]
        markers = parent.root.glob(f"_{name}/*/_SAVED-*")
        self.generation = max(
            (int(marker.rpartition("-")[2]) for marker in markers), default=0
        )

    def read(self) -> DataFrame:
        """Return the last committed state, or an empty DataFrame before the first save."""
        slot = self._slots[self.generation % 2]
        return slot.read() if self.generation else slot.no_rows()

    def save(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next generation and read it back. It may depend on current state."""
        next_generation = self.generation + 1
        self._slots[next_generation % 2].overwrite(df).root.mark(
            f"_SAVED-{next_generation}"
        )
        self.generation = next_generation
        return self.read()
