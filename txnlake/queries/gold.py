"""Queries that build, test and publish the star schema."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.money import money_sum
from txnlake.functions.times import timestamp
from txnlake.jobs.gold import StarSchema, live_table, publish_fact, compute_table_totals
from txnlake.jobs.incremental import fact_table
from txnlake.jobs.release import Release, live_tables, register_live_views
from txnlake.jobs.repair import repair_lake
from txnlake.operators.joins import union_all
from txnlake.operators.latest import get_max_row_per_key
from txnlake.plans import dimensions, staging
from txnlake.plans.column_tests import INTEGRITY_TESTS
from txnlake.plans.facts import DAILY_CUSTOMERS, EXECUTIVE_KPIS, FACTS, HOURLY, FactSpec
from txnlake.queries.shared_sql import (
    ARCHIVE_RECORDS_SQL,
    CALENDAR_SQL,
    COUNTED_SQL,
    IN_CALENDAR_SQL,
    MATCHED_ROWS_SQL,
    daily_fact_sql,
    hourly_fact_sql,
    kpi_fact_sql,
)
from txnlake.schema import RECORD_STATUSES
from txnlake.session import cached, run_concurrently
from txnlake.settings import LOOKBACK, SilverRules
from txnlake.sources.extract import Extract
from txnlake.sources.lake import Lake

_BUILT_AT = datetime(2024, 2, 26)


def _materialize_fact(spark: SparkSession, sf_dir: str, fact: FactSpec) -> DataFrame:
    table = fact_table(Lake.scratch(spark), fact)
    return table.overwrite(fact.build(Extract(spark, sf_dir).silver)).read()


def _materialize_dimension(name: str, rows: DataFrame) -> DataFrame:
    return Lake.scratch(rows.sparkSession).rebuild(f"gold/{name}", rows).read()


def _build_star_schema(spark: SparkSession, sf_dir: str) -> StarSchema:
    gold = StarSchema(Lake.scratch(spark), Extract(spark, sf_dir).silver, _BUILT_AT)
    gold.rebuild()
    return gold


def stg_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transactions staging view."""
    return staging.stg_transactions(Extract(spark, sf_dir).silver)


STG_TRANSACTIONS_SQL = "SELECT * FROM silver_transactions"


def stg_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customers staging view."""
    return staging.stg_customers(Extract(spark, sf_dir).silver)


STG_CUSTOMERS_SQL = (
    "SELECT DISTINCT customer_id, customer_name, region FROM silver_transactions"
)


def stg_branches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the branches staging view."""
    return staging.stg_branches(Extract(spark, sf_dir).silver)


STG_BRANCHES_SQL = "SELECT DISTINCT branch_id, region FROM silver_transactions"


def fct_transactions_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the finance team's hourly fact table after a full build."""
    return _materialize_fact(spark, sf_dir, HOURLY)


FCT_TRANSACTIONS_HOURLY_SQL = hourly_fact_sql()


def fct_transactions_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the risk team's daily customer fact table after a full build."""
    return _materialize_fact(spark, sf_dir, DAILY_CUSTOMERS)


FCT_TRANSACTIONS_DAILY_SQL = daily_fact_sql()


def fct_executive_kpi_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return executive KPIs by day and region after a full build."""
    return _materialize_fact(spark, sf_dir, EXECUTIVE_KPIS)


FCT_EXECUTIVE_KPI_DAILY_SQL = kpi_fact_sql()


def dim_customers(
    spark: SparkSession, sf_dir: str, built_at: datetime = _BUILT_AT
) -> DataFrame:
    """Build the customer dimension from distinct combinations of ID, masked name and region."""
    dim_df = dimensions.dim_customers(Extract(spark, sf_dir).silver, built_at)
    return _materialize_dimension("dim_customers", dim_df)


DIM_CUSTOMERS_SQL = (
    f"SELECT *, TIMESTAMP '2024-02-26' AS updated_at FROM ({STG_CUSTOMERS_SQL})"
)


def dim_branches(
    spark: SparkSession, sf_dir: str, built_at: datetime = _BUILT_AT
) -> DataFrame:
    """Build the branch dimension from distinct combinations of ID and region."""
    dim_df = dimensions.dim_branches(Extract(spark, sf_dir).silver, built_at)
    return _materialize_dimension("dim_branches", dim_df)


DIM_BRANCHES_SQL = (
    f"SELECT *, TIMESTAMP '2024-02-26' AS updated_at FROM ({STG_BRANCHES_SQL})"
)


def dim_customers_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the current customer dimension with one row per ID, including risk level."""
    extract = Extract(spark, sf_dir)
    dim_df = dimensions.current_customers(extract.silver, extract.customers)
    return _materialize_dimension("dim_customers_current", dim_df)


DIM_CUSTOMERS_CURRENT_SQL = """
SELECT customer_id, s.customer_name, s.region, risk_level, received_time AS last_received_time
FROM silver_transactions s LEFT JOIN bank_customers USING (customer_id)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY received_time DESC, run_hour DESC, transaction_id DESC) = 1"""


def dim_branches_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the current branch dimension with one row per ID, including name and country."""
    extract = Extract(spark, sf_dir)
    dim_df = dimensions.current_branches(extract.silver, extract.branches)
    return _materialize_dimension("dim_branches_current", dim_df)


DIM_BRANCHES_CURRENT_SQL = """
SELECT branch_id, branch_name, s.region, country
FROM silver_transactions s LEFT JOIN bank_branches USING (branch_id)
WHERE branch_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY branch_id ORDER BY received_time DESC, run_hour DESC, transaction_id DESC) = 1"""


def dim_customers_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's name and region."""
    return dimensions.customer_history(Extract(spark, sf_dir).silver)


DIM_CUSTOMERS_HISTORY_SQL = """
WITH changes AS (
    SELECT * FROM silver_transactions WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, run_hour, transaction_id)
    QUALIFY [customer_name, region] IS DISTINCT FROM lag([customer_name, region]) OVER w)
SELECT customer_id, row_number() OVER w AS version_no, customer_name, region,
    event_time AS valid_from, lead(event_time) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, run_hour, transaction_id)"""


def enrich_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every silver row with branch, customer and calendar attributes."""
    extract = Extract(spark, sf_dir)
    return dimensions.enrich(extract.silver, extract.branches, extract.customers)


ENRICH_TRANSACTIONS_SQL = f"""
SELECT transaction_id, run_hour, customer_id, branch_id, amount, branch_name, country,
    c.region AS home_region, risk_level,
    CASE WHEN {IN_CALENDAR_SQL} THEN dayname(event_time) END AS day_name,
    CASE WHEN {IN_CALENDAR_SQL} THEN isodow(event_time) > 5 END AS is_weekend
FROM silver_transactions
LEFT JOIN bank_branches USING (branch_id) LEFT JOIN bank_customers c USING (customer_id)"""


def gold_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all six gold tables, register the views, and return row counts and totals."""
    gold = _build_star_schema(spark, sf_dir)
    gold.register_views()
    return gold.reconciliation()


def _models_sql(
    source: str = COUNTED_SQL,
    customers: str = DIM_CUSTOMERS_SQL,
    branches: str = DIM_BRANCHES_SQL,
) -> str:
    """Build a WITH clause defining the nine models, with facts aggregated from ``source``."""
    return f"""
    WITH stg_transactions AS ({STG_TRANSACTIONS_SQL}),
    stg_customers AS ({customers}), dim_customers AS ({customers}),
    stg_branches AS ({branches}), dim_branches AS ({branches}),
    dim_date AS {CALENDAR_SQL},
    fct_transactions_hourly AS ({hourly_fact_sql(source)}),
    fct_transactions_daily AS ({daily_fact_sql(source)}),
    fct_executive_kpi_daily AS ({kpi_fact_sql(source)})"""


_TABLE_TOTALS_SQL = """
SELECT 'fct_transactions_hourly' AS table_name, count(*) AS row_count,
    coalesce(sum(total_transactions), 0)::BIGINT AS total_transactions,
    coalesce(sum(total_amount), 0) AS total_amount FROM fct_transactions_hourly
UNION ALL SELECT 'fct_transactions_daily', count(*), coalesce(sum(total_transactions), 0)::BIGINT,
    coalesce(sum(total_amount), 0) FROM fct_transactions_daily
UNION ALL SELECT 'fct_executive_kpi_daily', count(*), coalesce(sum(total_transactions), 0)::BIGINT,
    coalesce(sum(total_revenue), 0) FROM fct_executive_kpi_daily
UNION ALL SELECT 'dim_customers', count(*), NULL, NULL FROM dim_customers
UNION ALL SELECT 'dim_branches', count(*), NULL, NULL FROM dim_branches
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM dim_date"""

GOLD_BUILD_SQL = _models_sql() + _TABLE_TOTALS_SQL


def gold_lookback_refresh(
    spark: SparkSession, sf_dir: str, now: datetime = _BUILT_AT
) -> DataFrame:
    """Return gold row counts and totals after refreshing a two-day-old build at ``now``."""
    lake = Lake.scratch(spark)
    silver = Extract(spark, sf_dir).silver
    built_at = now - LOOKBACK
    StarSchema(
        lake, silver.filter(F.col("run_hour") < timestamp(built_at)), built_at
    ).rebuild()
    gold = StarSchema(lake, silver, now)
    gold.refresh(now, LOOKBACK)
    return gold.reconciliation()


GOLD_LOOKBACK_REFRESH_SQL = (
    _models_sql(
        f"(FROM {COUNTED_SQL} WHERE run_hour < '2024-02-24' OR event_time >= '2024-02-24')"
    )
    + _TABLE_TOTALS_SQL
)


def gold_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the 23 column tests on a full build and return the report. Failures are logged."""
    return _build_star_schema(spark, sf_dir).test().report


def _test_sql(model: str, column: str, test_name: str, allowed_sql: str = "") -> str:
    """Build SQL for one test result. ``allowed_sql`` is a value list or a parent key query."""
    key = f"{column}::DATE" if "dim_date" in allowed_sql else column
    failure_queries = {
        "not_null": f"SELECT 1 FROM {model} WHERE {column} IS NULL",
        "unique": f"SELECT 1 FROM {model} GROUP BY {column} HAVING count({column}) > 1",
        "accepted_values": f"SELECT DISTINCT {column} FROM {model} WHERE {column} NOT IN ({allowed_sql})",
        "relationships": f"SELECT {key} FROM {model} WHERE {column} IS NOT NULL EXCEPT {allowed_sql}",
    }
    return f"""
    SELECT '{model}' AS model, '{column}' AS column_name, '{test_name}' AS test_name,
        (SELECT count(*) FROM {model}) AS rows_checked, count(*) AS failures, failures = 0 AS passed
    FROM ({failure_queries[test_name]})"""


_KEYS = [
    ("stg_transactions", "transaction_id"),
    ("stg_customers", "customer_id"),
    ("stg_branches", "branch_id"),
    ("dim_customers", "customer_id"),
    ("dim_branches", "branch_id"),
    ("dim_date", "date_day"),
    ("fct_transactions_hourly", "transaction_hour"),
]
_FILLED = [
    ("stg_transactions", "amount"),
    ("stg_transactions", "record_status"),
    ("fct_transactions_hourly", "total_transactions"),
    ("fct_transactions_hourly", "total_amount"),
    ("fct_transactions_daily", "transaction_date"),
    ("fct_transactions_daily", "total_amount"),
    ("fct_executive_kpi_daily", "kpi_date"),
    ("fct_executive_kpi_daily", "region"),
]

_DECLARED_TESTS_SQL = " UNION ALL ".join(
    [
        *(_test_sql(*column, "unique") for column in _KEYS),
        *(_test_sql(*column, "not_null") for column in _KEYS + _FILLED),
        _test_sql(
            "stg_transactions",
            "record_status",
            "accepted_values",
            "'NORMAL','LATE','DEAD_LETTER'",
        ),
    ]
)

GOLD_TESTS_SQL = _models_sql() + _DECLARED_TESTS_SQL


def gold_integrity_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate transaction types and all foreign keys on a full build and return the report."""
    return _build_star_schema(spark, sf_dir).test(INTEGRITY_TESTS).report


_FOREIGN_KEYS = [
    ("stg_transactions", "customer_id", "SELECT customer_id FROM dim_customers"),
    ("stg_transactions", "branch_id", "SELECT branch_id FROM dim_branches"),
    ("fct_transactions_hourly", "transaction_hour", "SELECT date_day FROM dim_date"),
    ("fct_transactions_daily", "transaction_date", "SELECT date_day FROM dim_date"),
    ("fct_transactions_daily", "customer_id", "SELECT customer_id FROM dim_customers"),
    ("fct_executive_kpi_daily", "kpi_date", "SELECT date_day FROM dim_date"),
    ("fct_executive_kpi_daily", "region", "SELECT region FROM dim_branches"),
]

GOLD_INTEGRITY_TESTS_SQL = _models_sql() + " UNION ALL ".join(
    [
        *(
            _test_sql(model, column, "relationships", keys)
            for model, column, keys in _FOREIGN_KEYS
        ),
        _test_sql(
            "stg_transactions",
            "transaction_type",
            "accepted_values",
            "'DEBIT','CREDIT','UNKNOWN'",
        ),
    ]
)


def publish_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the live hourly fact table after each of two publish attempts.

    The first uses each transaction's row from its latest run, if that row has an accepted status.
    The second uses all silver rows.
    """
    required_columns = ["event_time", "amount", "transaction_type", "record_status"]
    silver = Extract(spark, sf_dir).silver.select(
        "transaction_id", "run_hour", *required_columns
    )
    latest_df = get_max_row_per_key(silver, ["transaction_id"], ["run_hour"])
    live_fact = live_table(Lake.scratch(spark), HOURLY)

    def try_publish(attempt: int, rows: DataFrame) -> DataFrame:
        result = publish_fact(live_fact, HOURLY, rows)
        return live_fact.read().select(
            F.lit(attempt).alias("attempt"),
            F.lit(result.repeated_ids).cast("bigint").alias("repeated_ids"),
            F.lit(result.bad_status_rows).cast("bigint").alias("bad_status_rows"),
            F.lit(result.published).alias("published"),
            F.count("*").alias("live_hours"),
            F.coalesce(F.sum("total_transactions"), F.lit(0)).alias(
                "live_transactions"
            ),
            money_sum("total_amount").alias("live_amount"),
        )

    with cached(
        latest_df.filter(F.col("record_status").isin(*RECORD_STATUSES))
    ) as valid_df:
        return try_publish(1, valid_df).unionByName(try_publish(2, silver))


PUBLISH_GATE_SQL = """
WITH inputs AS (
    SELECT 1 AS attempt, * FROM silver_transactions
    QUALIFY run_hour = max(run_hour) OVER (PARTITION BY transaction_id)
        AND record_status IN ('NORMAL', 'LATE', 'DEAD_LETTER')
    UNION ALL SELECT 2, * FROM silver_transactions),
builds AS (
    SELECT attempt, count(DISTINCT transaction_id) FILTER (copies > 1) AS repeated_ids,
        count(*) FILTER (record_status NOT IN ('NORMAL', 'LATE', 'DEAD_LETTER')) AS bad_status_rows,
        repeated_ids + bad_status_rows = 0 AS published,
        count(DISTINCT date_trunc('hour', event_time)) FILTER (counts) AS built_hours,
        count(*) FILTER (counts) AS built_rows,
        coalesce(sum(amount) FILTER (counts), 0) AS built_amount
    FROM (VALUES (1), (2)) attempts(attempt) LEFT JOIN (
        SELECT *, record_status IN ('NORMAL', 'LATE') AS counts,
            count(*) OVER (PARTITION BY attempt, transaction_id) AS copies
        FROM inputs) i USING (attempt)
    GROUP BY attempt)
SELECT attempt, repeated_ids, bad_status_rows, published,
    coalesce(arg_max(built_hours, attempt) FILTER (published) OVER w, 0) AS live_hours,
    coalesce(arg_max(built_rows, attempt) FILTER (published) OVER w, 0) AS live_transactions,
    coalesce(arg_max(built_amount, attempt) FILTER (published) OVER w, 0) AS live_amount
FROM builds WINDOW w AS (ORDER BY attempt)"""


def star_schema_release(
    spark: SparkSession, sf_dir: str, first_build: datetime = datetime(2024, 2, 21, 12)
) -> DataFrame:
    """Summarize the live star schema after each of four release attempts.

    The first uses cleaned data from runs before ``first_build``, the second uses uncleaned data,
    the third is interrupted after writing its dimensions, and the fourth uses all cleaned data.
    Cleaning keeps each transaction's latest row, if that row has an accepted status.
    """
    lake = Lake.scratch(spark)
    extract = Extract(spark, sf_dir)
    silver = extract.silver.drop("account_number")

    def clean(rows: DataFrame) -> DataFrame:
        return staging.get_latest_transactions(rows).filter(
            F.col("record_status").isin(*RECORD_STATUSES)
        )

    def try_publish(
        attempt: int, rows: DataFrame, *, interrupt: bool = False
    ) -> DataFrame:
        release = Release(lake, rows, extract.customers, extract.branches)
        failure_count = None
        if interrupt:
            release.write_dimensions()
        else:
            failure_count = len(release.publish().problems)
        return _live_table_totals(lake).select(
            F.lit(attempt).alias("attempt"),
            "table_name",
            F.lit(failure_count).cast("int").alias("failed_tests"),
            F.lit(failure_count == 0).alias("published"),
            "row_count",
            "total_transactions",
            "total_amount",
            "enriched_rows",
        )

    with cached(
        clean(silver.filter(F.col("run_hour") < timestamp(first_build)))
    ) as initial_df:
        results = [try_publish(1, initial_df), try_publish(2, silver)]
    with cached(clean(silver)) as full_df:
        results += [try_publish(3, full_df, interrupt=True), try_publish(4, full_df)]
    register_live_views(lake)
    return union_all(results)


def _live_table_totals(lake: Lake) -> DataFrame:
    enriched_counts = {
        "dim_customers": F.count("risk_level"),
        "dim_branches": F.count("country"),
    }
    return compute_table_totals(live_tables(lake), enriched_rows=enriched_counts)


def _cleaned_sql(run_filter: str = "true") -> str:
    return f"""
    SELECT * FROM main.silver_transactions WHERE {run_filter}
    QUALIFY record_status IN ('NORMAL', 'LATE', 'DEAD_LETTER') AND row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_time DESC, run_hour DESC) = 1"""


def _release_summary_sql(attempt: int, rows: str) -> str:
    """Build SQL for the table totals and failed test count of a release built from ``rows``."""
    return f"""(
    WITH silver_transactions AS MATERIALIZED ({rows}) FROM (
        {_models_sql(COUNTED_SQL, DIM_CUSTOMERS_CURRENT_SQL, DIM_BRANCHES_CURRENT_SQL)}
        SELECT {attempt} AS attempt, *,
            (SELECT count(*)::INT FROM ({_DECLARED_TESTS_SQL}) WHERE NOT passed) AS failed_tests,
            CASE table_name WHEN 'dim_customers' THEN (SELECT count(risk_level) FROM dim_customers)
                WHEN 'dim_branches' THEN (SELECT count(country) FROM dim_branches)
                END AS enriched_rows
        FROM ({_TABLE_TOTALS_SQL})))"""


STAR_SCHEMA_RELEASE_SQL = f"""
WITH builds AS MATERIALIZED (
    {_release_summary_sql(1, _cleaned_sql("run_hour < '2024-02-21 12:00'"))}
    UNION ALL {_release_summary_sql(2, "FROM main.silver_transactions")}
    UNION ALL {_release_summary_sql(4, _cleaned_sql())})
SELECT a.attempt, live.table_name, own.failed_tests,
    coalesce(own.failed_tests = 0, false) AS published,
    live.row_count, live.total_transactions, live.total_amount, live.enriched_rows
FROM (VALUES (1), (2), (3), (4)) a(attempt)
JOIN builds live ON live.attempt <= a.attempt AND live.failed_tests = 0
LEFT JOIN builds own ON own.attempt = a.attempt AND own.table_name = live.table_name
QUALIFY live.attempt = max(live.attempt) OVER (PARTITION BY a.attempt)"""


def lake_repair_from_bronze(
    spark: SparkSession, sf_dir: str, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Rebuild hours that fail reconciliation from bronze and return the three facts, unioned."""
    lake = Lake.scratch(spark)
    extract = Extract(spark, sf_dir)
    dead_letters = extract.dead_letters.withColumn(
        "reject_reason", F.lit(None).cast("string")
    )
    gold = StarSchema(lake, extract.silver, _BUILT_AT)
    layers = [(lake.silver, extract.silver), (lake.dead_letters, dead_letters)]
    run_concurrently(
        spark, [gold.rebuild, *(partial(table.copy_from, df) for table, df in layers)]
    )
    repair_lake(lake, extract.bronze_archive, _BUILT_AT, rules)

    def read_with_common_schema(fact: FactSpec) -> DataFrame:
        key_types = {"customer_id": "bigint", "region": "string"}
        missing_keys = {
            key: F.lit(None).cast(dtype)
            for key, dtype in key_types.items()
            if key not in fact.keys
        }
        return (
            gold.tables[fact.name]
            .read()
            .withColumns(missing_keys)
            .select(
                F.lit(fact.name).alias("table_name"),
                F.col(fact.period_column).alias("period_start"),
                *key_types,
                "total_transactions",
                F.col(fact.total_column).alias("total_amount"),
            )
        )

    return union_all(map(read_with_common_schema, FACTS.values()))


LAKE_REPAIR_FROM_BRONZE_SQL = f"""
WITH redone AS (
    SELECT DISTINCT run_hour FROM {MATCHED_ROWS_SQL}
    WHERE due IS DISTINCT FROM held AND run_hour IN (SELECT run_hour FROM bronze_archive)),
repaired AS (
    SELECT * FROM {COUNTED_SQL} WHERE run_hour NOT IN (FROM redone)
    UNION ALL SELECT * FROM {ARCHIVE_RECORDS_SQL}
    WHERE run_hour IN (FROM redone) AND record_status != 'DEAD_LETTER')
SELECT 'fct_transactions_hourly' AS table_name, date_trunc('hour', event_time) AS period_start,
    NULL::BIGINT AS customer_id, NULL::VARCHAR AS region, count(*) AS total_transactions,
    sum(amount) AS total_amount
FROM repaired GROUP BY 2
UNION ALL
SELECT 'fct_transactions_daily', event_time::DATE, customer_id, NULL, count(*), sum(amount)
FROM repaired GROUP BY 2, 3
UNION ALL
SELECT 'fct_executive_kpi_daily', event_time::DATE, NULL, region, count(*), sum(amount)
FROM repaired GROUP BY 2, 4"""
