"""Write-audit-publish for the star schema: readers see all six tables from one validated build.

The customer and branch dimensions have one row per id, enriched with risk level, branch name and
country from the master data.
"""

from functools import partial

from pyspark.sql import DataFrame

from txnlake.jobs.gates import QualityGateResult, check_columns
from txnlake.jobs.gold import gold_tables
from txnlake.plans import dimensions
from txnlake.plans.facts import DAILY_CUSTOMERS, EXECUTIVE_KPIS, HOURLY, pre_aggregate
from txnlake.plans.staging import get_latest_transactions
from txnlake.session import cached, run_concurrently
from txnlake.sources.extract import Extract
from txnlake.sources.filesystem import Folder
from txnlake.sources.lake import Lake
from txnlake.sources.published import VersionedBuilds
from txnlake.sources.scratch import working_tables
from txnlake.sources.table import Table


def _builds(lake: Lake) -> VersionedBuilds:
    return VersionedBuilds(lake.spark, lake.path_of("live/star_schema"))


def _get_build_tables(build_dir: Folder) -> dict[str, Table]:
    return gold_tables(
        Lake(build_dir.spark, build_dir.path), dimensions.CURRENT_DIMENSION_SCHEMAS
    )


def live_tables(lake: Lake) -> dict[str, Table]:
    """Return the tables of the live build. They are empty until the first release."""
    return _get_build_tables(_builds(lake).live())


def register_live_views(lake: Lake) -> None:
    """Register each live table as a temporary view of the same name in this session."""
    for name, table in live_tables(lake).items():
        table.read().createOrReplaceTempView(name)


class Release:
    """A staged build from ``silver`` and master data, not visible to readers until published."""

    def __init__(
        self, lake: Lake, silver: DataFrame, customers: DataFrame, branches: DataFrame
    ) -> None:
        self._spark, self._silver = lake.spark, silver
        self._folder = _builds(lake).upcoming()
        self._tables = _get_build_tables(self._folder)
        self._dimensions = {
            "dim_customers": dimensions.current_customers(silver, customers),
            "dim_branches": dimensions.current_branches(silver, branches),
            "dim_date": dimensions.dim_date(lake.spark),
        }

    def write_dimensions(self) -> None:
        """Write the dimension tables as the first step of a build."""
        self._write(self._dimensions)

    def publish(self) -> QualityGateResult:
        """Write the remaining tables, run the declared tests, and publish if they all pass.

        The hourly fact, the KPIs and the record status tests share a single scan of silver.
        """
        with cached(pre_aggregate(self._silver)) as pre_agg_df:
            inputs = {
                HOURLY: pre_agg_df,
                EXECUTIVE_KPIS: pre_agg_df,
                DAILY_CUSTOMERS: self._silver,
            }
            facts = {fact.name: fact.build(df) for fact, df in inputs.items()}
            self._write(facts | self._dimensions)
            test_result = self._test(pre_agg_df)
        if not test_result.problems:
            VersionedBuilds.make_live(self._folder)
        return test_result

    def _test(self, pre_agg_df: DataFrame) -> QualityGateResult:
        gold_dfs = {name: table.read() for name, table in self._tables.items()}
        staging_dfs = {
            "stg_transactions": self._silver,
            "stg_customers": gold_dfs["dim_customers"],
            "stg_branches": gold_dfs["dim_branches"],
        }
        return check_columns(
            staging_dfs | gold_dfs,
            subtotals={"stg_transactions.record_status": pre_agg_df},
        )

    def _write(self, models: dict[str, DataFrame]) -> None:
        pending = {
            name: table for name, table in self._tables.items() if not table.is_built()
        }
        writes = [
            partial(pending[name].overwrite, df)
            for name, df in models.items()
            if name in pending
        ]
        # Run the first write alone to populate any input cache; concurrent writes would each compute it.
        for batch in (writes[:1], writes[1:]):
            run_concurrently(self._spark, batch)


def publish_silver(
    lake: Lake, master_data: Extract, *, latest: bool
) -> QualityGateResult:
    """Build, test and publish a release from silver. ``latest`` keeps only each id's latest record."""
    with working_tables(lake.spark, "latest") as materialize:
        silver = (
            materialize(get_latest_transactions(lake.silver.read()))
            if latest
            else lake.silver.read()
        )
        return Release(
            lake, silver, master_data.customers, master_data.branches
        ).publish()
