"""Graph analysis of customers linked by shared accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators.graph import connected_components, find_nearest_sources
from txnlake.operators.joins import lookup_join
from txnlake.sources.scratch import materialize


def _build_customer_account_graph(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return customer vertices (``member``) and customer-account edges from one scan of silver."""
    pairs_df = silver.select("customer_id", "account_number").toDF("member", "hub")
    distinct_pairs_df = materialize(
        pairs_df.filter("member IS NOT NULL").distinct(), "account-use"
    )
    return distinct_pairs_df.select("member").distinct(), distinct_pairs_df.filter(
        "hub IS NOT NULL"
    )


def customer_groups(silver: DataFrame) -> DataFrame:
    """Return the id and size of each customer's connected component.

    The group id is the smallest customer id in the component. Paths may have any length.
    """
    vertices_df, edges_df = _build_customer_account_graph(silver)
    components_df = connected_components(edges_df)
    sized_components_df = lookup_join(
        components_df, components_df.groupBy("component").count(), ["component"]
    )
    return vertices_df.join(sized_components_df, "member", "left").select(
        F.col("member").alias("customer_id"),
        F.coalesce("component", "member").alias("group_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
    )


def distance_to_high_risk(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Find each customer's nearest HIGH-risk customer and the distance in hops.

    Ties are broken by the smallest id. Customers with no path to a HIGH-risk customer are omitted.
    """
    vertices_df, edges_df = _build_customer_account_graph(silver)
    high_risk_df = customers.filter(F.col("risk_level") == "HIGH")
    sources_df = vertices_df.join(
        high_risk_df, F.col("member") == F.col("customer_id"), "left_semi"
    )
    return find_nearest_sources(edges_df, sources_df).select(
        F.col("member").alias("customer_id"),
        "hops",
        F.col("source").alias("nearest_source_id"),
    )
