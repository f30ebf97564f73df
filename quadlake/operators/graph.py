"""Chain traversal and connected components, in a number of passes logarithmic in graph depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.operators.combine import skew_join
from quadlake.session import run_with_metrics, scratch_table


def traverse_chains(
    start_nodes: DataFrame, edges: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each ``node`` reachable from a key's start, with its 0-based first-visit ``step``.

    ``start_nodes`` has one ``node`` per key, and ``edges`` at most one ``next`` per key and node.
    Traversal stops at a missing edge or a cycle. Each pass doubles the stride (pointer jumping).
    """
    node_keys = [*key_cols, "node"]
    visited = start_nodes.select(*node_keys, F.lit(0).cast("bigint").alias("step"))
    jumps = edges.filter(F.col("next").isNotNull()).select(*node_keys, "next")
    stride = 1
    while True:
        next_nodes = visited.join(jumps, node_keys).select(
            *key_cols, "next", F.col("step") + stride
        )
        visited, n_active_chains = run_with_metrics(
            scratch_table,
            visited.union(next_nodes)
            .groupBy(*node_keys)
            .agg(F.min("step").alias("step")),
            F.count_if(F.col("step") == 2 * stride - 1),
        )
        if not n_active_chains:
            return visited
        first_hop = jumps.withColumnRenamed("next", "via")
        second_hop = jumps.withColumnRenamed("node", "via")
        jumps = scratch_table(
            skew_join(first_hop, second_hop, [*key_cols, "via"]).drop("via")
        )
        stride *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in two-column ``edges`` with its smallest reachable node, ``component``.

    The smallest node of each component is omitted from the output. Alternating large-star and
    small-star steps rewire the edges until every component is a star around that node (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and no
    step collects a node's adjacency list.
    """
    edges = _canonicalize_edges(edges)
    while True:
        symmetric_edges = edges.union(edges.select("low", "high")).toDF(
            "node", "neighbour"
        )
        node_stats = symmetric_edges.groupBy("node").agg(
            F.least(F.min("neighbour"), F.col("node")).alias("lowest"),
            F.count("*").alias("edges"),
        )
        is_unconverged = (F.col("lowest") < F.col("node")) & (F.col("edges") > 1)
        node_stats, n_unconverged = run_with_metrics(
            scratch_table, node_stats, F.count_if(is_unconverged)
        )
        if not n_unconverged:
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges, node_stats))


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = node_stats.select(F.col("node").alias("low"), "lowest")
    rewired = skew_join(edges, min_nodes, ["low"]).select(
        "high", F.col("lowest").alias("low")
    )
    return scratch_table(rewired)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _canonicalize_edges(
        skew_join(edges, min_nodes, ["high"]).select(
            source_node.alias("moved"), "lowest"
        )
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.select(
        F.greatest(*edges.columns), F.least(*edges.columns)
    ).toDF("high", "low")
    return scratch_table(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct()
    )
