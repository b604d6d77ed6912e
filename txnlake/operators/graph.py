"""Connectivity operators for a bipartite graph of members and hubs.

The input is a table of distinct (``member``, ``hub``) pairs with integer members. The members of
a hub are never joined pairwise, so the row count is linear in the size of the hub. Each iteration
is written to shared storage, which truncates the lineage and survives executor loss.
"""

from collections import defaultdict
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.joins import lookup_join
from txnlake.sources.scratch import materialize, create_scratch_folder, materialize_in


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``member`` that shares a hub with its ``component``, the smallest connected member.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations is logarithmic in the path length.
    """
    star_links = _filter_shared_hub_links(links).filter("member != low")
    folder = create_scratch_folder(links.sparkSession, "edges")
    edges = materialize_in(
        folder, "", star_links.select(F.col("member").alias("high"), "low").distinct()
    )
    while not _is_star_forest(edges):
        previous_folder = folder
        folder = create_scratch_folder(links.sparkSession, "edges")
        edges = materialize_in(folder, "", _small_star(_large_star(edges)))
        previous_folder.remove()
    endpoints = F.explode(F.array("high", "low"))
    return edges.select(
        endpoints.alias("member"), F.col("low").alias("component")
    ).distinct()


def _filter_shared_hub_links(links: DataFrame) -> DataFrame:
    """Keep links to hubs with multiple ``members``, adding the hub's smallest member as ``low``."""
    hubs = links.groupBy("hub").agg(
        F.min("member").alias("low"), F.count("*").alias("members")
    )
    return lookup_join(links, hubs.filter("members > 1"), ["hub"], "inner")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("high")
    )
    return degrees.filter("high = 1 AND edges > 1").isEmpty()


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, links_per_block: int = 200_000
) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``member``.

    Ties go to the smallest source. Links are partitioned once into blocks of about
    ``links_per_block``, and each block is searched in full by one task. Labels are then propagated
    through boundary nodes (members and hubs in multiple blocks), and only blocks that receive a
    better label are searched again.
    """
    spark = links.sparkSession
    blocks = materialize(_partition_links(links, links_per_block), "blocks")
    member, hub = _node_columns(blocks)
    block_nodes = blocks.select(
        "block", F.explode(F.array(member, hub)).alias("node")
    ).distinct()
    shared_nodes = block_nodes.groupBy("node").count().filter("count > 1")
    boundary_nodes = materialize(
        block_nodes.join(shared_nodes, "node", "left_semi"), "borders"
    )

    initial_label = F.struct(F.lit(0).alias("steps"), F.col("member").alias("source"))
    block_sources = (
        blocks.select("block", "member").distinct().join(sources, "member", "left_semi")
    )
    updates = block_sources.select(
        "block", member.alias("node"), initial_label.alias("label")
    )
    folder = create_scratch_folder(spark, "labels")
    iteration = 0
    while True:
        updates = materialize_in(folder, f"pass={iteration}", updates)
        known_labels = (
            spark.read.schema(updates.schema).parquet(folder.path).drop("pass")
        )
        if (updates if iteration else boundary_nodes).isEmpty():
            break
        active_blocks = updates.select("block").distinct()
        new_labels = _search_blocks(
            blocks.join(active_blocks, "block", "left_semi"), known_labels
        )
        updates = _propagate_boundary_labels(new_labels, boundary_nodes, known_labels)
        iteration = iteration + 1

    reachable = (
        _search_blocks(blocks, known_labels)
        .select("node.member", "label")
        .filter("member IS NOT NULL")
    )
    labels = reachable.unionByName(
        sources.select("member", initial_label.alias("label"))
    )
    nearest = labels.groupBy("member").agg(F.min("label").alias("label"))
    return nearest.select(
        "member", "label.source", F.shiftright("label.steps", 1).alias("hops")
    )


def _node_columns(links: DataFrame) -> tuple[Column, Column]:
    """Return a link's member and hub as structs of the same type."""
    typed_nulls = {
        name: F.lit(None).cast(dtype).alias(name) for name, dtype in links.dtypes
    }
    return F.struct("member", typed_nulls["hub"]), F.struct(
        typed_nulls["member"], "hub"
    )


def _partition_links(links: DataFrame, links_per_block: int) -> DataFrame:
    """Assign each link a ``block``, splitting components and hubs only as much as needed to fit."""
    labelled = lookup_join(
        _filter_shared_hub_links(links),
        materialize(connected_components(links), "members"),
        ["member"],
    )
    labelled = materialize(labelled.drop("low"), "links")
    with_sizes = lookup_join(
        labelled, labelled.groupBy("component").count(), ["component"]
    )

    def hash_bucket(size_col: str, *keys: Column | str) -> Column:
        return F.pmod(F.xxhash64(*keys), F.ceil(F.col(size_col) / links_per_block))

    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(-(-labelled.count() // links_per_block), parallelism)
    block = F.pmod(
        F.hash("component")
        + hash_bucket("count", "hub", hash_bucket("members", "member")),
        num_blocks,
    )
    return with_sizes.select(block.alias("block"), "member", "hub")


def _propagate_boundary_labels(
    new_labels: DataFrame, boundary_nodes: DataFrame, known_labels: DataFrame
) -> DataFrame:
    """Return, per block, the boundary node labels that improve on the block's known labels."""
    min_new = (
        new_labels.join(boundary_nodes, ["block", "node"])
        .groupBy("node")
        .agg(F.min("label").alias("label"))
    )
    min_known = known_labels.groupBy("block", "node").agg(F.min("label").alias("given"))
    candidates = boundary_nodes.join(min_new, "node").join(
        min_known, ["block", "node"], "left"
    )
    return candidates.filter("given IS NULL OR label < given").select(
        "block", "node", "label"
    )


def _search_blocks(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the minimum (steps, source) of each reachable node per block. One hop is two steps."""

    # Nested so that it is pickled by value and the executors do not need this package.
    def find_shortest_paths(links: pa.Table, seed_labels: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        for member, hub in zip(links["member"].to_pylist(), links["hub"].to_pylist()):
            adjacency["member", member].append(("hub", hub))
            adjacency["hub", hub].append(("member", member))
        queue = [
            (row["label"]["steps"], row["label"]["source"], node)
            for row in seed_labels.to_pylist()
            for node in row["node"].items()
            if node in adjacency
        ]
        heapify(queue)
        block = links["block"][0].as_py() if links.num_rows else None
        results = []
        while queue:
            steps, source, node = heappop(queue)
            if node in adjacency:
                results.append(
                    {"block": block, "node": dict([node]), "label": (steps, source)}
                )
                for neighbour in adjacency.pop(node):
                    if neighbour in adjacency:
                        heappush(queue, (steps + 1, source, neighbour))
        return pa.Table.from_pylist(results, seed_labels.schema)

    labels = labels.select(
        *(F.col(name).alias(name) for name in ("block", "node", "label"))
    )
    cogrouped = blocks.groupBy("block").cogroup(labels.groupBy("block"))
    return cogrouped.applyInArrow(find_shortest_paths, labels.schema)
