"""Hive-style partition layouts for tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extraction function and zero-padded width for each calendar partition level.
_CALENDAR_PARTS = {
    "year": (F.year, 4),
    "month": (F.month, 2),
    "day": (F.day, 2),
    "hour": (F.hour, 2),
}


@dataclass(frozen=True)
class Layout:
    """Unpartitioned layout: all files are stored in the table's root folder."""

    @property
    def levels(self) -> tuple[str, ...]:
        """The partition column names, outermost first."""
        return ()

    def level_values(self) -> dict[str, Column]:
        """Return a string expression for each partition column."""
        return {}

    def implied_columns(self) -> dict[str, Column]:
        """Return the columns derived from partition values and so omitted from data files."""
        return {}

    def folder_key(self) -> Column:
        """Return a key shared by a partition's rows that is cheaper to compute than its path."""
        return F.xxhash64(*self.level_values().values())

    def folder_name(self) -> Column:
        """Return a row's partition path, relative to the table root."""
        parts = [
            F.concat(F.lit(f"{level}="), value)
            for level, value in self.level_values().items()
        ]
        return F.concat_ws("/", *parts)


@dataclass(frozen=True)
class ColumnLayout(Layout):
    """Partitions by ``columns``, which must be low-cardinality and non-null."""

    columns: tuple[str, ...]

    @property
    def levels(self) -> tuple[str, ...]:
        return self.columns

    def level_values(self) -> dict[str, Column]:
        return {name: F.col(name).cast("string") for name in self.columns}


@dataclass(frozen=True)
class CalendarLayout(Layout):
    """Partitions by a time column as ``year=YYYY/month=MM/day=DD/hour=HH``, down to ``grain``.

    At hour grain the column must be truncated to the hour. It is then derived from the partition
    values, so filtering on it enables partition pruning.
    """

    column: str
    grain: str

    @property
    def levels(self) -> tuple[str, ...]:
        names = tuple(_CALENDAR_PARTS)
        return names[: names.index(self.grain) + 1]

    def level_values(self) -> dict[str, Column]:
        return {
            level: F.lpad(extract(self.column).cast("string"), width, "0")
            for level, (extract, width) in _CALENDAR_PARTS.items()
            if level in self.levels
        }

    def implied_columns(self) -> dict[str, Column]:
        if self.grain != "hour":
            return {}
        parts = [F.col(level).cast("int") for level in self.levels]
        return {self.column: F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))}

    def folder_key(self) -> Column:
        if self.grain == "hour":
            return F.col(self.column)
        day = F.to_date(self.column)
        return day if self.grain == "day" else F.trunc(day, self.grain)

    def folder_at(self, timestamp: datetime) -> str:
        """Return the partition path for ``timestamp``. Paths sort chronologically."""
        return "/".join(
            f"{level}={getattr(timestamp, level):0{_CALENDAR_PARTS[level][1]}d}"
            for level in self.levels
        )


@dataclass(frozen=True)
class IdBlockLayout(Layout):
    """Assigns blocks of consecutive IDs round-robin to a fixed number of partitions.

    When IDs increase over time, an update touches only a few partitions. Any other IDs still map
    to a deterministic partition.
    """

    column: str
    block_bits: int = 24
    folders: int = 4096

    @property
    def levels(self) -> tuple[str, ...]:
        return ("id_block",)

    def level_values(self) -> dict[str, Column]:
        block = F.shiftright(self.column, self.block_bits)
        return {"id_block": F.pmod(block, F.lit(self.folders)).cast("string")}


BY_RUN_HOUR = CalendarLayout("run_hour", "hour")
BY_RUN_DAY = CalendarLayout("run_hour", "day")
