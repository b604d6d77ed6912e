"""Three strategies for updating a fact table incrementally.

* ``append_above_mark`` only appends new periods. It is the cheapest, but misses late-arriving rows.
* ``refresh_lookback`` recomputes recent periods, so it also picks up reruns of recent hours.
* ``upsert_changes`` recomputes every period affected by changes in silver, matching a full rebuild.

The first two can be mixed with full rebuilds on the same table. Upserts and streams track which
input they have processed, so each maintains its own table.
"""

from collections.abc import Callable, Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnlake.functions.columns import all_of
from txnlake.functions.times import (
    HOUR,
    MICROSECOND,
    floor_to,
    hourly_range,
    is_in_timestamps,
    is_in_covering_ranges,
    timestamp,
)
from txnlake.operators.joins import join_null_safe
from txnlake.plans.facts import FACT_INPUT_COLUMNS, FactSpec
from txnlake.plans.staging import filter_reportable
from txnlake.schema import SILVER_SCHEMA
from txnlake.session import cached
from txnlake.settings import LOOKBACK
from txnlake.sources.lake import Lake, SilverSource, read_runs
from txnlake.sources.layouts import CalendarLayout
from txnlake.sources.saved_state import StateStore
from txnlake.sources.scratch import materialize
from txnlake.sources.table import Table
from txnlake.sources.updater import PartitionUpdater

_CHECKSUM_SCHEMA = "run_hour timestamp_ntz, period timestamp_ntz, version bigint, checksum bigint, changed boolean"
_FUTURE_DATED_SCHEMA = (
    StructType([SILVER_SCHEMA[name] for name in ("run_hour", *FACT_INPUT_COLUMNS)])
    .add("version", "long")
    .add("closed_before", "timestamp_ntz")
)


def fact_table(lake: Lake, fact: FactSpec) -> Table:
    """Return the star schema fact table used by rebuilds, appends and refreshes."""
    return lake.table(f"gold/{fact.name}", fact.schema, _period_layout(fact))


def upserted_table(lake: Lake, fact: FactSpec) -> Table:
    """Return the target of ``upsert_changes``, where ``load_no`` is the last load to change a row."""
    return lake.table(
        f"upserted/{fact.name}", f"{fact.schema}, load_no int", _period_layout(fact)
    )


def streamed_table(lake: Lake, fact: FactSpec) -> Table:
    """Return the fact table maintained by a streaming query."""
    return lake.table(f"streamed/{fact.name}", fact.schema, _period_layout(fact))


def _period_layout(fact: FactSpec) -> CalendarLayout:
    return CalendarLayout(fact.period_column, fact.folder_grain)


def append_above_mark(table: Table, fact: FactSpec, silver: DataFrame) -> None:
    """Create the table, or append periods above its high-water mark. Existing rows never change.

    An existing empty table has no high-water mark and stays empty until it is rebuilt. The insert
    is atomic, because a partial write would advance the mark and permanently skip the rest.
    """
    updater = PartitionUpdater(table)
    if not table.is_built():
        table.overwrite(fact.build(silver))
    elif high_water_mark := _get_high_water_mark(table, fact):
        new_df = silver.filter(
            F.col("event_time") >= timestamp(high_water_mark) + fact.period
        )
        with cached(fact.build(new_df)) as new_periods_df:
            updater.insert(new_periods_df)


def _get_high_water_mark(table: Table, fact: FactSpec) -> datetime | None:
    for partition in reversed(table.folders()):
        if (
            max_period := table.read_folders([partition])
            .agg(F.max(fact.period_column))
            .first()[0]
        ):
            return max_period
    return None


def add_totals(
    updater: PartitionUpdater, fact: FactSpec, deltas_df: DataFrame, step_id: str
) -> None:
    """Add signed deltas to a fact table, dropping keys that have no transactions left."""
    with cached(deltas_df):
        partitions = updater.table.folders_of(deltas_df)
        merged_df = fact.combine(
            updater.table.read_folders(partitions).unionByName(deltas_df)
        )
        updater.rewrite(
            merged_df.filter(F.col("total_transactions") > 0), partitions, step_id
        )


def restate(
    table: Table, fact: FactSpec, silver: DataFrame, periods: Collection[datetime]
) -> None:
    """Recompute ``periods`` of a fact table from ``silver``, dropping keys with no source rows."""
    _replace_periods(
        PartitionUpdater(table),
        fact,
        _aggregate_periods(fact, silver, periods),
        periods,
    )


def _aggregate_periods(
    fact: FactSpec, silver: DataFrame, periods: Collection[datetime]
) -> DataFrame:
    totals_df = fact.build(
        silver.filter(is_in_covering_ranges("event_time", periods, fact.period))
    )
    return totals_df.filter(is_in_timestamps(fact.period_column, periods))


def _replace_periods(
    updater: PartitionUpdater,
    fact: FactSpec,
    totals_df: DataFrame,
    periods: Collection[datetime],
    step_id: str = "",
) -> None:
    partitions = updater.table.folders_at(periods)
    shared_partitions = [] if fact.has_folder_per_period else partitions
    retained_df = updater.table.read_folders(shared_partitions).filter(
        ~is_in_timestamps(fact.period_column, periods)
    )
    updater.rewrite(retained_df.unionByName(totals_df), partitions, step_id)


def upsert_changes(
    table: Table, fact: FactSpec, silver: SilverSource, load_no: int
) -> None:
    """Recompute the periods with rows inserted, updated or deleted since the last load.

    A ledger stores a checksum per run and period. If ``silver`` is a table, only runs whose files
    changed are read to refresh it; a DataFrame is scanned in full. Rows whose measures change are
    tagged with ``load_no``. A load with no changes writes no fact rows, and an interrupted load is
    recovered by the next one.
    """
    updater = PartitionUpdater(table)
    state = StateStore(table, "ledger", _CHECKSUM_SCHEMA)
    is_initial_load = not state.generation
    is_applied = updater.has_applied(f"ledger-{state.generation}")
    ledger_df = state.save(_refresh_checksums(state.read(), fact, silver, is_applied))
    step_id = f"ledger-{state.generation}"
    if is_initial_load:
        periods_df = ledger_df.filter("changed").select(
            F.col("period").alias(fact.period_column)
        )
        totals_df = fact.build(read_runs(silver)).withColumn("load_no", F.lit(load_no))
        updater.rewrite(totals_df, table.folders_of(periods_df), step_id)
        return

    runs_if_changed = F.when(F.max("changed"), F.collect_set("run_hour")).alias("runs")
    runs_by_period = dict(
        ledger_df.groupBy("period").agg(runs_if_changed).dropna().collect()
    )
    source_df = read_runs(silver).filter(
        is_in_covering_ranges("run_hour", set().union(*runs_by_period.values()), HOUR)
    )
    existing_df = table.read_folders(table.folders_at(runs_by_period))
    totals_df = _assign_load_numbers(
        _aggregate_periods(fact, source_df, runs_by_period), existing_df, fact, load_no
    )
    _replace_periods(updater, fact, totals_df, runs_by_period, step_id)


def _refresh_checksums(
    ledger_df: DataFrame, fact: FactSpec, silver: SilverSource, is_applied: bool
) -> DataFrame:
    """Return the current checksums, with ``changed`` flagging those not yet applied to the fact."""

    def compute_checksums(df: DataFrame) -> DataFrame:
        row_hash = F.xxhash64(*FACT_INPUT_COLUMNS)
        checksum = F.xxhash64(
            F.count("*"), F.sum(F.shiftright(row_hash, 32)), F.bit_xor(row_hash)
        )
        grouped = filter_reportable(df).groupBy(
            "run_hour", fact.period_of().alias("period")
        )
        return grouped.agg(checksum.alias("checksum"))

    saved_df = ledger_df.filter("checksum IS NOT NULL OR period IS NULL").drop(
        "changed"
    )
    previous_df = ledger_df.select(
        "run_hour",
        "period",
        F.col("checksum").alias("old_checksum"),
        (F.col("changed") & (not is_applied)).alias("pending"),
    ).filter("old_checksum IS NOT NULL OR pending")
    is_changed = F.expr("checksum IS DISTINCT FROM old_checksum OR pending IS TRUE")
    current_df = _refresh_changed_runs(
        saved_df, silver, datetime.max, compute_checksums
    )
    return current_df.join(previous_df, ["run_hour", "period"], "full").withColumn(
        "changed", is_changed
    )


def _assign_load_numbers(
    totals_df: DataFrame, existing_df: DataFrame, fact: FactSpec, load_no: int
) -> DataFrame:
    """Add ``load_no`` to ``totals_df``. Rows with unchanged measures keep their existing number."""
    measures = [name for name in totals_df.columns if name not in fact.keys]
    previous_df = existing_df.select(
        *fact.keys, F.struct(*measures, "load_no").alias("before")
    )
    # Compare with a tolerance: rounding error in sums of fractional cents depends on row order.
    is_unchanged = all_of(
        F.abs(F.col(name) - F.col("before")[name]) < 1e-7 for name in measures
    )
    row_load_no = F.when(is_unchanged, F.col("before.load_no")).otherwise(load_no)
    joined_df = join_null_safe(totals_df, previous_df, fact.keys, "left")
    return joined_df.select(*totals_df.columns, row_load_no.alias("load_no"))


def _refresh_changed_runs(
    saved_df: DataFrame,
    silver: SilverSource,
    end: datetime,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each run before ``end`` and add the ``version`` of the run's files.

    ``saved_df`` is a previous result, reused for runs whose files are unchanged. A run with no
    output gets a row of nulls. A DataFrame source has no file versions and is always recomputed.
    """
    runs_df = read_runs(silver, end=end)
    if not isinstance(silver, Table):
        return transform(runs_df).withColumn("version", F.lit(None).cast("bigint"))
    join_keys = ["run_hour", "version"]
    versions_df = silver.versions().filter(F.col("run_hour") < timestamp(end))
    stale_df = materialize(
        versions_df.join(saved_df, join_keys, "left_anti"), "stale-runs"
    )
    daily_ranges = (
        stale_df.groupBy(F.to_date("run_hour"))
        .agg(F.min("run_hour"), F.max("run_hour"))
        .collect()
    )
    hours = (
        hour for _, first, last in daily_ranges for hour in hourly_range(first, last)
    )
    recomputed_df = transform(
        runs_df.filter(is_in_covering_ranges("run_hour", hours, HOUR))
    )
    unchanged_df = saved_df.join(versions_df, join_keys, "left_semi")
    return unchanged_df.unionByName(stale_df.join(recomputed_df, "run_hour", "left"))


def refresh_lookback(
    table: Table,
    fact: FactSpec,
    silver: SilverSource,
    now: datetime,
    lookback: timedelta = LOOKBACK,
) -> None:
    """Recompute the hours from ``now - lookback`` onward, or their days. Older periods are kept."""
    first_whole_hour = floor_to(now - lookback - MICROSECOND, HOUR) + HOUR
    start = floor_to(first_whole_hour, fact.period)
    updater = PartitionUpdater(table)

    if isinstance(silver, Table):
        recent_df = silver.read_between(start).select(*FACT_INPUT_COLUMNS)
        silver = recent_df.unionByName(_get_future_dated_rows(table, silver, start))
    with cached(
        fact.build(silver.filter(F.col("event_time") >= timestamp(start)))
    ) as recomputed_df:
        existing_partitions = [
            name for name in table.folders() if name >= table.layout.folder_at(start)
        ]
        partitions = sorted({*existing_partitions, *table.folders_of(recomputed_df)})
        retained_df = table.read_folders(partitions).filter(
            F.col(fact.period_column) < timestamp(start)
        )
        updater.rewrite(retained_df.unionByName(recomputed_df), partitions)


def _get_future_dated_rows(table: Table, silver: Table, start: datetime) -> DataFrame:
    """Return rows from runs before ``start`` whose event time is at or after ``start``.

    Clock skew can date a row years ahead, so any old run might contain one. These rows are saved
    as state between refreshes to avoid scanning the full history. Only runs that have left the
    lookback window or been rewritten since the last refresh are read.
    """
    state = StateStore(table, "postdated", _FUTURE_DATED_SCHEMA)
    cutoff = timestamp(start)

    def filter_future_dated(df: DataFrame) -> DataFrame:
        return df.filter(F.col("event_time") >= cutoff).select(
            "run_hour", *FACT_INPUT_COLUMNS
        )

    # Discard state saved with a shorter lookback, since it lacks rows that this refresh needs.
    saved_df = (
        state.read().filter(F.col("closed_before") <= cutoff).drop("closed_before")
    )
    refreshed_df = _refresh_changed_runs(saved_df, silver, start, filter_future_dated)
    versions_df = refreshed_df.select("run_hour", "version").distinct()
    state_df = refreshed_df.filter(F.col("event_time") >= cutoff).unionByName(
        versions_df, allowMissingColumns=True
    )
    return state.save(state_df.withColumn("closed_before", cutoff)).select(
        *FACT_INPUT_COLUMNS
    )
