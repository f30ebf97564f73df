"""Aggregations over a hierarchy of any depth, without building its transitive closure.

Uses binary lifting: jump tables map each node to its 1st, 2nd, 4th, ... ancestor. Every distance
is a unique sum of powers of two, so propagating a value through each table once reaches each
ancestor exactly once. Each table has at most one row per node, and the number of passes is
logarithmic in the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadlake.operators.combine import skew_join
from quadlake.operators.graph import connected_components
from quadlake.operators.ordered import with_running_totals
from quadlake.session import run_with_metrics, scratch_table


class Hierarchy:
    """A forest built from an adjacency list with one (``node``, ``parent``) row per node.

    A node whose parent is not in the table is a root. Nodes in a cycle are all ancestors of each
    other, so they are collapsed into a single root. ``units`` maps each ``node`` to its
    representative ``unit``: the smallest node in its cycle, or the node itself. All method inputs
    and outputs are keyed by unit.
    """

    def __init__(self, tree: DataFrame):
        tree = scratch_table(tree)
        edges = skew_join(
            tree, tree.select(F.col("node").alias("parent")), ["parent"], "left_semi"
        )
        self.units = tree.select("node", F.col("node").alias("unit"))
        self._jumps, cycle_units = _build_jump_tables(edges.toDF("unit", "up"))
        if cycle_units is not None:
            cycles = connected_components(self._jumps[0].join(cycle_units, "unit"))
            unit_id = F.coalesce("component", "node").alias("unit")
            self.units = scratch_table(
                tree.join(cycles, "node", "left").select("node", unit_id)
            )
            acyclic_edges = self._jumps[0].join(cycle_units, "unit", "left_anti")
            remapped = skew_join(
                acyclic_edges, self.units.toDF("up", "root"), ["up"]
            ).drop("up")
            self._jumps, _ = _build_jump_tables(remapped.toDF("unit", "up"))

    def sums_below(self, values: DataFrame) -> DataFrame:
        """Sum every value column over each ``unit`` and its descendants."""
        for jump in self._jumps:
            targets = F.explode(F.array_compact(F.array("unit", "up")))
            values = _sum_by_unit(
                values.join(jump, "unit", "left").withColumn("unit", targets)
            )
        return scratch_table(_sum_by_unit(values))

    def sums_above(self, values: DataFrame) -> DataFrame:
        """Sum every value column over each ``unit`` and its ancestors."""
        for jump in self._jumps:
            values = scratch_table(values)
            inherited = skew_join(jump, values.withColumnRenamed("unit", "up"), ["up"])
            values = _sum_by_unit(values.unionByName(inherited.drop("up")))
        return scratch_table(values)

    def distinct_below(self, members: DataFrame, member_col: str) -> DataFrame:
        """Return the ``count`` of distinct members in the subtree rooted at each ``unit``.

        A member contributes +1 at each of its units and -1 at the lowest common ancestor (LCA) of
        each consecutive pair of those units in depth-first order. It therefore adds exactly 1 to
        the sum of any subtree that contains it.
        """
        preorder = self._depth_first_order()
        memberships = skew_join(
            members.select("unit", member_col).distinct(), preorder, ["unit"]
        )
        previous = F.lag("entry").over(Window.partitionBy(member_col).orderBy("entry"))
        pairs = (
            memberships.withColumn("previous", previous)
            .groupBy("unit", "previous")
            .count()
        )
        pairs = scratch_table(pairs)
        lifted = pairs.filter(F.col("previous").isNotNull())
        for jump in reversed(self._jumps):
            ancestors = skew_join(
                jump, preorder.withColumnRenamed("unit", "up"), ["up"]
            )
            ancestor_below_lca = F.when(F.col("entry") > F.col("previous"), F.col("up"))
            lifted = skew_join(lifted, ancestors, ["unit"], "left").select(
                F.coalesce(ancestor_below_lca, "unit").alias("unit"),
                "previous",
                "count",
            )
        counts = pairs.select("unit", "count")
        for parents in self._jumps[:1]:
            lca_corrections = skew_join(lifted, parents, ["unit"]).select(
                "up", -F.col("count")
            )
            counts = counts.union(lca_corrections)
        return self.sums_below(_sum_by_unit(counts))

    def _depth_first_order(self) -> DataFrame:
        """Return each unit's depth-first preorder index as ``entry``."""
        ones = self.units.select("unit").distinct().withColumn("size", F.lit(1))
        sizes = self.sums_below(ones).withColumn(
            "up", F.when(F.lit(False), F.col("unit"))
        )
        for parents in self._jumps[:1]:
            sizes = sizes.drop("up").join(parents, "unit", "left")
        cumulative = with_running_totals(sizes, ["up", "unit"], {"through": "size"})
        preceding_size = F.col("through") - F.col("size")
        base_offsets = cumulative.groupBy("up").agg(
            F.min(preceding_size).alias("first")
        )
        offset = (preceding_size - F.col("first") + 1).alias("entry")
        return self.sums_above(
            skew_join(cumulative, base_offsets, ["up"]).select("unit", offset)
        )


def _build_jump_tables(jump: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Return the ``unit``-to-``up`` jump tables and the units in cycles (``None`` if acyclic).

    The set of target units shrinks as the jump distance doubles, until it is empty or contains
    only units in cycles.
    """
    jumps, target_count = [], None
    while True:
        jump, row_count = run_with_metrics(scratch_table, jump, F.count("*"))
        if not row_count:
            return jumps, None
        targets = jump.select(F.col("up").alias("unit")).distinct()
        target_count, previous_count = targets.count(), target_count
        if target_count == previous_count:
            return jumps, targets
        jumps.append(jump)
        jump = skew_join(
            jump.toDF("unit", "via"), jump.toDF("via", "up"), ["via"]
        ).drop("via")


def _sum_by_unit(values: DataFrame) -> DataFrame:
    value_cols = [name for name in values.columns if name not in ("unit", "up")]
    return values.groupBy("unit").agg(*(F.sum(name).alias(name) for name in value_cols))
