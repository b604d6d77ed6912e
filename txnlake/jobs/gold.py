"""Build, refresh, test and publish the gold star schema."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.money import money_sum
from txnlake.functions.times import DAY, floor_to, is_in_covering_ranges
from txnlake.jobs.gates import QualityGateResult, check_columns
from txnlake.jobs.incremental import (
    append_above_mark,
    fact_table,
    refresh_lookback,
    restate,
)
from txnlake.operators.joins import union_all, anti_join
from txnlake.plans import dimensions
from txnlake.plans.column_tests import DECLARED_TESTS, ExpectationSuite
from txnlake.plans.facts import (
    DAILY_CUSTOMERS,
    EXECUTIVE_KPIS,
    FACTS,
    HOURLY,
    FactSpec,
    pre_aggregate,
)
from txnlake.plans.silver_audits import count_publish_blockers
from txnlake.plans.staging import staging_views
from txnlake.session import cached, run_concurrently
from txnlake.sources.lake import Lake, SilverSource, read_runs
from txnlake.sources.published import PublishedTable
from txnlake.sources.table import Table

log = logging.getLogger(__name__)


def gold_tables(lake: Lake, schemas: Mapping[str, str]) -> dict[str, Table]:
    """Return the dimension tables in ``schemas`` and the three fact tables under ``gold/``."""
    tables = {
        name: lake.table(f"gold/{name}", schema) for name, schema in schemas.items()
    }
    return tables | {name: fact_table(lake, fact) for name, fact in FACTS.items()}


def compute_table_totals(
    tables: Mapping[str, Table], **extra_aggs: Mapping[str, Column]
) -> DataFrame:
    """Return each table's row count, plus transaction and amount totals for fact tables.

    ``extra_aggs`` adds columns computed in the same scan. Each maps table names to aggregate
    expressions and is null for tables it does not list.
    """

    def aggregate_table(name: str) -> DataFrame:
        transactions, amount = F.lit(None), F.lit(None)
        if fact := FACTS.get(name):
            transactions = F.coalesce(F.sum("total_transactions"), F.lit(0))
            amount = money_sum(fact.total_column)
        return (
            tables[name]
            .read()
            .select(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                transactions.cast("bigint").alias("total_transactions"),
                amount.cast("double").alias("total_amount"),
                *(
                    aggs.get(name, F.lit(None)).alias(column)
                    for column, aggs in extra_aggs.items()
                ),
            )
        )

    return union_all(map(aggregate_table, tables))


def _build_fact_steps(
    silver: DataFrame, write_fact: Callable[[FactSpec, DataFrame], None]
) -> list[Callable[[], object]]:
    """Return independent steps that write the three facts. The two small facts share one scan."""

    def write_small_facts() -> None:
        with cached(pre_aggregate(silver)) as pre_agg_df:
            write_fact(HOURLY, pre_agg_df)
            write_fact(EXECUTIVE_KPIS, pre_agg_df)

    return [write_small_facts, partial(write_fact, DAILY_CUSTOMERS, silver)]


class StarSchema:
    """The three dimension and three fact tables under a lake's ``gold/``, built from ``silver``."""

    def __init__(self, lake: Lake, silver: SilverSource, built_at: datetime) -> None:
        self._spark = lake.spark
        self._silver = silver
        self._built_at = built_at
        self.tables = gold_tables(lake, dimensions.DIMENSION_SCHEMAS)

    def _seen_in(self, silver: DataFrame) -> dict[str, DataFrame]:
        return {
            "dim_customers": dimensions.dim_customers(silver, self._built_at),
            "dim_branches": dimensions.dim_branches(silver, self._built_at),
        }

    def _overwrites(self, silver: DataFrame) -> list[Callable[[], object]]:
        """Return independent steps that overwrite the three dimensions."""
        models = self._seen_in(silver) | {"dim_date": dimensions.dim_date(self._spark)}
        return [partial(self.tables[name].overwrite, df) for name, df in models.items()]

    def _rebuild_fact(self, fact: FactSpec, df: DataFrame) -> None:
        self.tables[fact.name].overwrite(fact.build(df))

    def rebuild(self) -> None:
        """Rebuild and overwrite all six tables."""
        silver = read_runs(self._silver)
        steps = _build_fact_steps(silver, self._rebuild_fact) + self._overwrites(silver)
        run_concurrently(self._spark, steps)

    def append(self) -> None:
        """Append new periods to the hourly and daily facts, and overwrite the other four tables.

        Those two facts never pick up late-arriving rows for periods that are already stored.
        """
        silver = read_runs(self._silver)
        steps = [
            partial(self._rebuild_fact, EXECUTIVE_KPIS, silver),
            *self._overwrites(silver),
        ]
        for fact in (HOURLY, DAILY_CUSTOMERS):
            steps.append(
                partial(append_above_mark, self.tables[fact.name], fact, silver)
            )
        run_concurrently(self._spark, steps)

    def refresh(self, now: datetime, lookback: timedelta) -> None:
        """Refresh the tables from the runs in the lookback window, without reading older runs.

        Recomputes recent fact periods and appends missing dimension rows. Falls back to a full
        rebuild if any table is missing or only partially built.
        """
        if not all(table.is_built() for table in self.tables.values()):
            self.rebuild()
            return
        steps = [
            partial(
                refresh_lookback, self.tables[name], fact, self._silver, now, lookback
            )
            for name, fact in FACTS.items()
        ]
        for name, df in self._seen_in(read_runs(self._silver, now - lookback)).items():
            table = self.tables[name]
            new_df = anti_join(df, table.read(), df.drop("updated_at").columns)
            steps.append(partial(table.append, new_df.hint("rebalance")))
        run_concurrently(self._spark, steps)

    def restate(self, hours: Collection[datetime]) -> None:
        """Recompute the fact periods that contain ``hours`` and rebuild the dimensions."""
        silver = read_runs(self._silver)
        days_df = silver.filter(
            is_in_covering_ranges(
                "event_time", {floor_to(hour, DAY) for hour in hours}, DAY
            )
        )

        def write_fact(fact: FactSpec, df: DataFrame) -> None:
            table = self.tables[fact.name]
            if table.is_built():
                restate(
                    table, fact, df, {floor_to(hour, fact.period) for hour in hours}
                )
            else:
                self._rebuild_fact(fact, silver)

        run_concurrently(
            self._spark,
            _build_fact_steps(days_df, write_fact) + self._overwrites(silver),
        )

    def relations(self, since: datetime = datetime.min) -> dict[str, DataFrame]:
        """Return the staging views and gold tables, excluding runs and periods before ``since``."""

        def read_table(name: str) -> DataFrame:
            if name in FACTS and since > datetime.min:
                return self.tables[name].read_between(
                    floor_to(since, FACTS[name].period)
                )
            return self.tables[name].read()

        views = staging_views(read_runs(self._silver, since))
        return views | {name: read_table(name) for name in self.tables}

    def register_views(self) -> None:
        """Register all nine relations as temporary views in this session."""
        for name, df in self.relations().items():
            df.createOrReplaceTempView(name)

    def test(
        self, suite: ExpectationSuite = DECLARED_TESTS, since: datetime = datetime.min
    ) -> QualityGateResult:
        """Run column tests against the staging views and the stored tables."""
        return check_columns(self.relations(since), suite)

    def reconciliation(self) -> DataFrame:
        """Return row counts and the transaction and amount totals that must match across facts."""
        return compute_table_totals(self.tables)


@dataclass(frozen=True)
class PublishResult:
    """Quality gate violation counts for a build's input, and whether the build was published."""

    repeated_ids: int
    bad_status_rows: int
    published: bool


def live_table(lake: Lake, fact: FactSpec) -> PublishedTable:
    """Return the published fact table under ``live/``, which only ``publish_fact`` updates."""
    return PublishedTable(lake.spark, lake.path_of(f"live/{fact.name}"), fact.schema)


def publish_fact(
    table: PublishedTable, fact: FactSpec, silver: DataFrame
) -> PublishResult:
    """Stage a fact build and publish it only if both its input and output pass the audit."""
    duplicate_ids, bad_status_rows = count_publish_blockers(silver).first()

    def audit(staged_df: DataFrame) -> bool:
        if duplicate_ids or bad_status_rows:
            return False
        return not check_columns({fact.name: staged_df}).problems

    result = PublishResult(
        duplicate_ids, bad_status_rows, table.publish(fact.build(silver), audit)
    )
    log.log(
        logging.INFO if result.published else logging.ERROR, "%s: %s", fact.name, result
    )
    return result
