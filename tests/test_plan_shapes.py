"""Test the physical plan properties that performance at scale depends on."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, physical_plan
from tests.failures import failing
from tests.rows import list_data_files, record, create_silver_df
from txnlake.jobs.silver import load_hours, deduplicate_for_write
from txnlake.operators.joins import lookup_join, semi_join_with_pruning
from txnlake.plans.dimensions import enrich
from txnlake.plans.facts import hourly_totals
from txnlake.plans.finance import top_customers
from txnlake.plans.silver import clean_bronze
from txnlake.queries.catalog import QUERIES, get_reference_sql
from txnlake.sources.extract import Extract
from txnlake.sources.table import Table


def _count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_fact_uses_one_shuffle_with_column_pruning_and_filter_pushdown(
    spark, awkward_dir
):
    plan = physical_plan(hourly_totals(Extract(spark, awkward_dir).silver))
    assert _count_operators(plan, "Exchange") == 1
    assert "PushedFilters: [In(record_status, [LATE,NORMAL])]" in plan
    assert "customer_name" not in plan


def test_clean_bronze_deduplicates_map_side_before_single_shuffle(spark, awkward_dir):
    plan = physical_plan(clean_bronze(Extract(spark, awkward_dir).bronze))
    assert _count_operators(plan, "Exchange") == 1
    assert "partial_max" in plan


def test_multi_hour_load_shuffles_once(spark, awkward_dir, lake):
    bronze = Extract(spark, awkward_dir).bronze
    assert (
        _count_operators(physical_plan(deduplicate_for_write(bronze)), "Exchange") == 1
    )
    with failing(Table, "cluster", lambda table, *_: table is lake.silver):
        load_hours(lake, bronze)
    assert len(list_data_files(lake.silver.root.path)) == len(lake.silver.folders())


def test_semi_join_pushes_down_id_range_without_shuffle(spark, awkward_dir):
    batch = create_silver_df(spark, record(5), record(9))
    plan = physical_plan(
        semi_join_with_pruning(
            Extract(spark, awkward_dir).silver, batch, "transaction_id"
        )
    )
    assert (
        _count_operators(plan, "Exchange") == 0
        and "LessThanOrEqual(transaction_id,9)" in plan
    )


def test_top_customers_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = physical_plan(top_customers(Extract(spark, awkward_dir).silver))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("approx_")]
)
def test_sketch_queries_prune_unused_columns(spark, awkward_dir, name):
    assert "customer_name" not in physical_plan(QUERIES[name](spark, awkward_dir))


def test_small_lookup_tables_are_broadcast(spark, awkward_dir):
    extract = Extract(spark, awkward_dir)
    plan = physical_plan(enrich(extract.silver, extract.branches, extract.customers))
    assert (
        _count_operators(plan, "BroadcastHashJoin"),
        _count_operators(plan, "Exchange"),
    ) == (3, 0)


def test_shuffled_lookup_join_splits_hot_key(spark, data_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    extract = Extract(spark, data_dir / "sf0.01")
    amount = F.col("amount")
    customers = extract.customers.select("customer_id", "risk_level")
    hot_customer_id = customers.first().customer_id
    skewed_key = F.when(amount > 100, hot_customer_id).when(
        amount > 40, F.col("customer_id")
    )
    silver = extract.silver.withColumn("customer_id", skewed_key)

    joined = lookup_join(silver, customers, ["customer_id"])
    assert_same_rows(joined, silver.join(customers, "customer_id", "left"))
    rows = joined.select(F.spark_partition_id(), "risk_level").collect()
    partition_sizes = Counter(partition_id for partition_id, _ in rows)
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_lookup_join_spreads_identical_rows_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    duplicates = spark.range(6400, numPartitions=64).select(
        F.least("id", F.lit(0)).alias("key")
    )
    joined = lookup_join(duplicates, spark.range(10).toDF("key"), ["key"], "inner")
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined.select(F.spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == 6400
        and max(partition_sizes.values()) < partition_sizes.total() / 3
    )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_land",
        "enrich_transactions",
        "retry_conflicts",
        "branch_feed_gaps",
        "stream_high_risk_alerts",
    ],
)
def test_query_matches_reference_sql_with_auto_broadcast_disabled(
    spark, awkward_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )
