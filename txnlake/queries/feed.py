"""Queries over the hourly source files. The archive is first restored to a drop folder on disk."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.money import money_sum
from txnlake.functions.times import HOUR, hourly_range
from txnlake.jobs.bronze import land_files, quarantine_lines
from txnlake.jobs.gates import check_arrivals
from txnlake.jobs.hourly_run import run_hours
from txnlake.jobs.incremental import fact_table
from txnlake.jobs.run_log import run_log
from txnlake.jobs.silver import load_hours
from txnlake.plans.facts import EXECUTIVE_KPIS
from txnlake.plans.feed_audits import file_delays, detect_header_drift
from txnlake.plans.gates import build_schedule, stored_totals
from txnlake.queries.gold import GOLD_TESTS_SQL
from txnlake.queries.shared_sql import (
    kpi_fact_sql,
    latest_raw_sql,
    silver_rules_sql,
    run_metrics_sql,
)
from txnlake.schema import RAW_COLUMNS
from txnlake.settings import IMMEDIATE_RETRY, SilverRules
from txnlake.sources.archive import list_archive, restore_archive
from txnlake.sources.drop_folder import DropFolder
from txnlake.sources.extract import Extract
from txnlake.sources.lake import Lake
from txnlake.sources.landed import add_line_numbers, parse_landed
from txnlake.streaming.ingest import ingest_files
from txnlake.streaming.runner import run_available_now

# First and last hours of the default schedule.
_FIRST_HOUR = datetime(2024, 3, 4)
_LAST_HOUR = datetime(2024, 3, 6, 23)

_NAMED_FILES_SQL = r"""(
    SELECT *, try_strptime(file_name, 'transactions_%Y_%m_%d_%H.csv') AS run_hour FROM source_files
    WHERE regexp_full_match(file_name, 'transactions_\d{4}(_\d\d){3}\.csv')
        AND run_hour IS NOT NULL)"""

_HOURLY_FILES_SQL = f"(FROM {_NAMED_FILES_SQL} WHERE header_line IS NOT NULL)"


def _parse_id_sql(field: str) -> str:
    return rf"if(regexp_full_match({field}, '[+-]?\d+'), try_cast({field} AS BIGINT), NULL)"


def _parse_timestamp_sql(field: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast({field} AS TIMESTAMP), NULL)"


_TYPED_LINES_SQL = rf"""(
    SELECT line_id, file_name, f,
        {_parse_id_sql("f[1]")} AS transaction_id, {_parse_id_sql("f[2]")} AS customer_id,
        f[3] AS customer_name, f[4] AS account_number, {_parse_id_sql("f[5]")} AS branch_id,
        f[6] AS region,
        CASE WHEN regexp_full_match(f[7], '[+-]?(\d+\.?\d*|\.\d+)|NaN')
            THEN try_cast(f[7] AS DOUBLE) END AS amount,
        f[8] AS transaction_type, {_parse_timestamp_sql("f[9]")} AS event_time,
        {_parse_timestamp_sql("f[10]")} AS received_time
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda x: nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')) AS f
        FROM source_lines WHERE trim(raw_line) != ''))"""

_FEED_ROWS_SQL = f"""(
    SELECT l.*, run_hour FROM {_TYPED_LINES_SQL} l JOIN {_HOURLY_FILES_SQL} h USING (file_name))"""

_FEED_RECORDS_SQL = silver_rules_sql(latest_raw_sql(_FEED_ROWS_SQL))


def _restore_drop_folder(spark: SparkSession, sf_dir: str) -> DropFolder:
    extract = Extract(spark, sf_dir)
    return restore_archive(extract.files, extract.lines)


def source_arrival_gate(
    spark: SparkSession,
    sf_dir: str,
    first: datetime = _FIRST_HOUR,
    last: datetime = _LAST_HOUR,
) -> DataFrame:
    """Check that each scheduled hour's file exists and is non-empty, logging failures by name."""
    extract = Extract(spark, sf_dir)
    schedule = build_schedule(spark, hourly_range(first, last))
    return check_arrivals(schedule, list_archive(extract.files, extract.lines)).report


SOURCE_ARRIVAL_GATE_SQL = """
WITH schedule AS (
    SELECT run_hour, strftime(run_hour, 'transactions_%Y_%m_%d_%H.csv') AS file_name
    FROM generate_series(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-06 23:00', INTERVAL 1 HOUR)
        hours(run_hour))
SELECT run_hour, s.file_name,
    CASE WHEN arrived_at IS NULL THEN 'MISSING' WHEN header_line IS NULL THEN 'EMPTY' ELSE 'OK' END
        AS status,
    CASE status WHEN 'EMPTY' THEN 0 ELSE strlen(header_line) + 1 + (
        SELECT coalesce(sum(strlen(raw_line) + 1), 0) FROM source_lines l
        WHERE l.file_name = s.file_name) END::BIGINT AS size_bytes
FROM schedule s LEFT JOIN source_files USING (file_name)"""


def bronze_land(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land all hourly files twice to exercise idempotency, then return every line in bronze."""
    lake = Lake.scratch(spark)
    drop_folder = _restore_drop_folder(spark, sf_dir)
    land_files(lake, drop_folder)
    land_files(lake, drop_folder)
    partition_path = lake.bronze.layout.folder_name().alias("folder")
    return add_line_numbers(lake.bronze.read()).select(
        partition_path, "file_name", "line_no", "raw_line"
    )


BRONZE_LAND_SQL = f"""
SELECT strftime(run_hour, 'year=%Y/month=%m/day=%d/hour=%H') AS folder, file_name, line_no, raw_line
FROM {_HOURLY_FILES_SQL} h JOIN (
    SELECT file_name, 1 AS line_no, header_line AS raw_line FROM source_files
    UNION ALL
    SELECT file_name, 1 + row_number() OVER (PARTITION BY file_name ORDER BY line_id), raw_line
    FROM source_lines) l USING (file_name)"""


def bronze_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the hourly files into typed rows, flagging those that violate the declared schema."""
    return (
        _restore_drop_folder(spark, sf_dir)
        .read()
        .select("file_name", *RAW_COLUMNS, "malformed")
    )


BRONZE_SCAN_SQL = f"""
SELECT file_name, {", ".join(RAW_COLUMNS)},
    len(f) != 10 OR list_count([f[1], f[2], f[5], f[7], f[9], f[10]])
        != list_count([transaction_id, customer_id, branch_id, amount])
            + list_count([event_time, received_time]) AS malformed
FROM {_FEED_ROWS_SQL}"""


def header_drift_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how each file's header differs from the expected header."""
    extract = Extract(spark, sf_dir)
    return detect_header_drift(extract.files, extract.lines)


HEADER_DRIFT_CHECK_SQL = f"""
WITH headers AS (
    SELECT *, {list(RAW_COLUMNS)} AS declared,
        list_transform(string_split(header_line, ','), lambda x: lower(trim(x, ' '))) AS found
    FROM source_files)
SELECT file_name,
    CASE WHEN header_line IS NULL THEN 'EMPTY'
        WHEN header_line = array_to_string(declared, ',') THEN 'OK'
        WHEN found = declared THEN 'COSMETIC'
        WHEN list_sort(found) = list_sort(declared) THEN 'REORDERED'
        ELSE 'DIFFERENT' END AS header_status,
    (10 - coalesce(len(list_intersect(declared, found)), 0))::INT AS missing_columns,
    (SELECT count(*) FROM source_lines l WHERE l.file_name = h.file_name AND raw_line != '')
        AS data_lines
FROM headers h"""


def source_file_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each file's arrival delay, from the end of its hour, with the two-hour SLA."""
    extract = Extract(spark, sf_dir)
    return file_delays(extract.files, extract.lines)


SOURCE_FILE_DELAYS_SQL = f"""
SELECT run_hour, file_name, arrived_at,
    date_diff('second', run_hour, date_trunc('second', arrived_at)) - 3600 AS delay_seconds,
    CASE WHEN delay_seconds > 7200 THEN 'SLA_MISSED' WHEN delay_seconds > 1800 THEN 'LATE'
        ELSE 'ON_TIME' END AS timeliness,
    (SELECT count(*) FROM source_lines l WHERE l.file_name = f.file_name AND raw_line != '')
        AS data_lines
FROM {_NAMED_FILES_SQL} f"""


def schema_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return schema violations by line and column, read back from the quarantine table."""
    return quarantine_lines(Lake.scratch(spark), Extract(spark, sf_dir).lines)


SCHEMA_VIOLATIONS_SQL = f"""
WITH lines AS {_TYPED_LINES_SQL},
fields AS (
    SELECT line_id, file_name,
        unnest(['transaction_id', 'customer_id', 'branch_id', 'amount', 'event_time',
            'received_time']) AS column_name,
        unnest([f[1], f[2], f[5], f[7], f[9], f[10]]) AS text,
        unnest([transaction_id IS NULL, customer_id IS NULL, branch_id IS NULL, amount IS NULL,
            event_time IS NULL, received_time IS NULL]) AS bad
    FROM lines WHERE len(f) = 10)
SELECT line_id, file_name, column_name, if(text IS NULL, 'MISSING', 'BAD_TYPE') AS reason
FROM fields WHERE bad
UNION ALL SELECT line_id, file_name, '*', 'FIELD_COUNT' FROM lines WHERE len(f) != 10"""


def silver_transform(
    spark: SparkSession, sf_dir: str, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Load each hourly CSV file as the run for its hour and return the resulting silver table."""
    lake = Lake.scratch(spark)
    load_hours(lake, _restore_drop_folder(spark, sf_dir).read(), rules)
    return lake.silver.read()


SILVER_TRANSFORM_SQL = (
    f"SELECT * FROM {_FEED_RECORDS_SQL} WHERE record_status != 'DEAD_LETTER'"
)


def stream_ingest(
    spark: SparkSession, sf_dir: str, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Stream the drop folder, then total rows and amounts per run and status across both layers."""
    lake = Lake.scratch(spark)
    run_available_now(ingest_files(lake, _restore_drop_folder(spark, sf_dir), rules))
    aggregations = F.count("*").alias("row_count"), money_sum("amount").alias(
        "total_amount"
    )
    return lake.read_layers().groupBy("run_hour", "record_status").agg(*aggregations)


STREAM_INGEST_SQL = f"""
SELECT run_hour, record_status, count(*) AS row_count, sum(amount) AS total_amount
FROM {_FEED_RECORDS_SQL} GROUP BY ALL"""


def stream_bronze_recovery(
    spark: SparkSession, sf_dir: str, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Report each streamed file's bronze size and totals for both layers rebuilt from bronze alone."""
    lake = Lake.scratch(spark)
    rebuilt_lake = Lake.scratch(spark)
    run_available_now(ingest_files(lake, _restore_drop_folder(spark, sf_dir), rules))
    load_hours(rebuilt_lake, parse_landed(lake.bronze.read()), rules)

    bronze_totals = (
        add_line_numbers(lake.bronze.read())
        .groupBy("run_hour")
        .agg(
            F.count("*").alias("bronze_lines"),
            F.sum(F.octet_length("raw_line") + 1).alias("bronze_bytes"),
        )
    )
    streamed_counts = (
        lake.read_layers().groupBy("run_hour").agg(F.count("*").alias("streamed_rows"))
    )
    rebuilt_totals = stored_totals(rebuilt_lake.read_layers()).drop(
        "dead_letter_amount"
    )
    return (
        bronze_totals.join(streamed_counts, "run_hour", "left")
        .join(rebuilt_totals, "run_hour", "left")
        .fillna(0)
    )


STREAM_BRONZE_RECOVERY_SQL = f"""
WITH bodies AS (
    SELECT file_name, count(*) AS lines, sum(strlen(raw_line) + 1) AS bytes
    FROM source_lines GROUP BY 1)
SELECT run_hour, 1 + coalesce(lines, 0) AS bronze_lines,
    (strlen(header_line) + 1 + coalesce(bytes, 0))::BIGINT AS bronze_bytes,
    count(transaction_id) AS streamed_rows,
    count(*) FILTER (latency_seconds <= 7200) AS silver_rows,
    count(*) FILTER (latency_seconds > 7200) AS dead_letter_rows,
    coalesce(sum(amount) FILTER (latency_seconds <= 7200), 0) AS silver_amount
FROM {_HOURLY_FILES_SQL} f LEFT JOIN bodies USING (file_name)
LEFT JOIN {_FEED_RECORDS_SQL} kept USING (run_hour) GROUP BY 1, 2, 3"""


def hourly_run_end_to_end(
    spark: SparkSession, sf_dir: str, rules: SilverRules = SilverRules()
) -> DataFrame:
    """Run the full pipeline for every hour of each day with files and return the executive KPIs."""
    lake = Lake.scratch(spark)
    drop_folder = _restore_drop_folder(spark, sf_dir)
    days = {hour.replace(hour=0) for hour in drop_folder.hours()}
    if hours := {day + offset * HOUR for day in days for offset in range(24)}:
        run_hours(lake, drop_folder, hours, rules, IMMEDIATE_RETRY)
    return fact_table(lake, EXECUTIVE_KPIS).read()


HOURLY_RUN_END_TO_END_SQL = kpi_fact_sql(_FEED_RECORDS_SQL)


def hourly_run_log(
    spark: SparkSession,
    sf_dir: str,
    first: datetime = _FIRST_HOUR,
    last: datetime = _LAST_HOUR,
    rules: SilverRules = SilverRules(),
) -> DataFrame:
    """Run the full pipeline over a schedule and return each hour's logged outcome and row counts."""
    lake = Lake.scratch(spark)
    run_hours(
        lake,
        _restore_drop_folder(spark, sf_dir),
        hourly_range(first, last),
        rules,
        IMMEDIATE_RETRY,
    )
    return run_log(lake).read()


HOURLY_RUN_LOG_SQL = f"""
WITH schedule AS (
    FROM generate_series(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-06 23:00', INTERVAL 1 HOUR)
        hours(run_hour)),
silver_transactions AS MATERIALIZED (
    FROM {_FEED_RECORDS_SQL} WHERE latency_seconds <= 7200 AND run_hour IN (FROM schedule)),
gold AS (
    SELECT max(received_time) FILTER (run_hour >= '2024-03-06 19:00') AS newest,
        CASE WHEN newest >= '2024-03-06 22:00' THEN 'pass'
            WHEN newest >= '2024-03-06 20:00' THEN 'warn' ELSE 'error' END AS freshness,
        (SELECT count(*)::INT FROM ({GOLD_TESTS_SQL}) WHERE NOT passed) AS failed_tests
    FROM silver_transactions HAVING count(*) > 0)
SELECT run_hour, strftime(run_hour, 'transactions_%Y_%m_%d_%H.csv') AS file_name,
    CASE WHEN arrived_at IS NULL THEN 'MISSING' WHEN header_line IS NULL THEN 'EMPTY'
        WHEN coalesce(normal_rows + late_rows, 0) = 0 THEN 'NO_SILVER_ROWS'
        WHEN freshness = 'error' THEN 'STALE' WHEN failed_tests > 0 THEN 'TESTS_FAILED'
        ELSE 'LOADED' END AS outcome,
    coalesce(strlen(header_line) + 1 + (
        SELECT coalesce(sum(strlen(raw_line) + 1), 0) FROM source_lines l
        WHERE l.file_name = f.file_name), 0)::BIGINT AS size_bytes,
    coalesce(COLUMNS('.*_rows|.*_amount'), 0), NULL::VARCHAR AS failed_step, freshness, failed_tests
FROM schedule LEFT JOIN {_NAMED_FILES_SQL} f USING (run_hour)
LEFT JOIN ({run_metrics_sql(_FEED_ROWS_SQL)}) metrics USING (run_hour) LEFT JOIN gold ON true"""
