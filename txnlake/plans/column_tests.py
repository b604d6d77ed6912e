"""Declarative tests on the columns of the staging and gold models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.columns import count_rows
from txnlake.operators.joins import union_all
from txnlake.schema import RECORD_STATUSES, TRANSACTION_TYPES


@dataclass(frozen=True)
class ColumnExpectation:
    """Data quality constraints for a column. Nulls pass every test except ``not_null``.

    ``references`` names the parent column, as ``model.column``, in which each value must exist.
    """

    column: str
    not_null: bool = True
    unique: bool = False
    accepted: Sequence[str] = ()
    references: str | None = None

    @property
    def needs_grouping(self) -> bool:
        """Whether the tests count distinct values, which requires grouping by the column."""
        return self.unique or bool(self.accepted)


ExpectationSuite = Mapping[str, Sequence[ColumnExpectation]]

# The 23 declared tests, by model.
DECLARED_TESTS: ExpectationSuite = {
    "stg_transactions": [
        ColumnExpectation("transaction_id", unique=True),
        ColumnExpectation("amount"),
        ColumnExpectation("record_status", accepted=RECORD_STATUSES),
    ],
    "stg_customers": [ColumnExpectation("customer_id", unique=True)],
    "stg_branches": [ColumnExpectation("branch_id", unique=True)],
    "dim_customers": [ColumnExpectation("customer_id", unique=True)],
    "dim_branches": [ColumnExpectation("branch_id", unique=True)],
    "dim_date": [ColumnExpectation("date_day", unique=True)],
    "fct_transactions_hourly": [
        ColumnExpectation("transaction_hour", unique=True),
        ColumnExpectation("total_transactions"),
        ColumnExpectation("total_amount"),
    ],
    "fct_transactions_daily": [
        ColumnExpectation("transaction_date"),
        ColumnExpectation("total_amount"),
    ],
    "fct_executive_kpi_daily": [
        ColumnExpectation("kpi_date"),
        ColumnExpectation("region"),
    ],
}

# Stricter tests, excluded from the hourly run: transaction types and every foreign key.
INTEGRITY_TESTS: ExpectationSuite = {
    "stg_transactions": [
        ColumnExpectation(
            "transaction_type", not_null=False, accepted=TRANSACTION_TYPES
        ),
        ColumnExpectation(
            "customer_id", not_null=False, references="dim_customers.customer_id"
        ),
        ColumnExpectation(
            "branch_id", not_null=False, references="dim_branches.branch_id"
        ),
    ],
    "fct_transactions_hourly": [
        ColumnExpectation(
            "transaction_hour", not_null=False, references="dim_date.date_day"
        ),
    ],
    "fct_transactions_daily": [
        ColumnExpectation(
            "transaction_date", not_null=False, references="dim_date.date_day"
        ),
        ColumnExpectation(
            "customer_id", not_null=False, references="dim_customers.customer_id"
        ),
    ],
    "fct_executive_kpi_daily": [
        ColumnExpectation("kpi_date", not_null=False, references="dim_date.date_day"),
        ColumnExpectation("region", not_null=False, references="dim_branches.region"),
    ],
}


def run_column_tests(
    models: Mapping[str, DataFrame],
    suite: ExpectationSuite = DECLARED_TESTS,
    pre_aggregates: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the models' tests and return one row per test. A failing test does not stop the others.

    ``failures`` counts nulls for ``not_null`` and distinct invalid values for the other tests.
    A model is scanned once per column that needs grouping; nulls are counted in the same scans.
    ``pre_aggregates`` avoids the scans after the first: it maps ``model.column`` to row counts for
    the whole model, grouped by at least that column.
    """
    results, pre_aggregates = [], pre_aggregates or {}
    for name, df in models.items():
        expectations = suite.get(name, ())
        grouped = [check for check in expectations if check.needs_grouping]
        ungrouped = [
            check
            for check in expectations
            if check.not_null and not check.needs_grouping
        ]
        if grouped or ungrouped:
            results.append(_scan(name, df, grouped[:1] + ungrouped))
        for check in grouped[1:]:
            results.append(
                _scan(name, pre_aggregates.get(f"{name}.{check.column}", df), [check])
            )
        results.extend(
            _check_foreign_key(name, check, models)
            for check in expectations
            if check.references
        )
    return union_all(results).withColumn("passed", F.col("failures") == 0)


def _scan(
    model: str, df: DataFrame, expectations: Sequence[ColumnExpectation]
) -> DataFrame:
    """Evaluate expectations in a single scan. At most one of them may need grouping."""
    group_cols = [check.column for check in expectations if check.needs_grouping]
    null_counts = [
        count_rows(df, F.isnull(e.column)).alias(f"_nulls_{e.column}")
        for e in expectations
    ]
    groups = df.groupBy(*group_cols).agg(count_rows(df).alias("_rows"), *null_counts)

    build_result = partial(_build_test_result, model)
    results = []
    for check in expectations:
        name, value = check.column, F.col(check.column)
        if check.not_null:
            results.append(build_result(name, "not_null", F.sum(f"_nulls_{name}")))
        if check.unique:
            is_duplicate = value.isNotNull() & (F.col("_rows") > 1)
            results.append(build_result(name, "unique", F.count_if(is_duplicate)))
        if check.accepted:
            is_invalid = ~value.isin(*check.accepted)
            results.append(
                build_result(name, "accepted_values", F.count_if(is_invalid))
            )
    return groups.agg(F.array(*results).alias("outcomes")).select(F.inline("outcomes"))


def _check_foreign_key(
    model: str, check: ColumnExpectation, models: Mapping[str, DataFrame]
) -> DataFrame:
    """Test a foreign key. Values are cast to the parent's type, so timestamps match by date."""
    parent_model, parent_column = check.references.split(".")
    parent_keys = (
        models[parent_model].select(F.col(parent_column).alias("parent")).distinct()
    )
    value = F.col(check.column).cast(parent_keys.schema["parent"].dataType)
    child_keys = (
        models[model].groupBy(value.alias("value")).agg(F.count("*").alias("_rows"))
    )
    joined = child_keys.join(parent_keys, F.col("value") == F.col("parent"), "left")
    orphan_count = F.count_if(F.isnotnull("value") & F.isnull("parent"))
    result = _build_test_result(model, check.column, "relationships", orphan_count)
    return joined.agg(result.alias("outcome")).select("outcome.*")


def _build_test_result(model: str, column: str, test: str, failures: Column) -> Column:
    """Build the aggregate for one result row. Input groups must have their row count in ``_rows``."""
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(test).alias("test_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_checked"),
        F.coalesce(failures, F.lit(0)).alias("failures"),
    )


def find_duplicate_keys(
    models: Mapping[str, DataFrame], suite: ExpectationSuite = DECLARED_TESTS
) -> DataFrame:
    """Return the values that fail the ``unique`` tests. The models' keys must have the same type."""
    return union_all(
        df.groupBy(F.lit(name).alias("model"), F.col(check.column).alias("key_value"))
        .agg(F.count("*").alias("row_count"))
        .filter("key_value IS NOT NULL AND row_count > 1")
        for name, df in models.items()
        for check in suite[name]
        if check.unique
    )
