"""Joins and unions.

No broadcast hints are used: Spark broadcasts a side that is below its size threshold and falls
back to a shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def skew_join(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an arbitrarily skewed ``fact_df`` to ``dim_df`` using null-safe equality.

    Adaptive query execution splits a hot key across tasks, but only if both sides are shuffled for
    the join itself and no downstream step relies on the join's partitioning. A regular join to a
    dimension that was just deduplicated on the join key meets neither condition. A null-safe join
    partitions on expressions that no grouping shares, so it meets both. Two such joins on the same
    key do share those expressions, so join their dimensions to each other first.
    """
    aliases = {name: f"_dimension_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return fact_df.join(dim_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_aggregates(
    df: DataFrame, join_keys: Sequence[str], *agg_dfs: DataFrame
) -> DataFrame:
    """Left-join each of ``agg_dfs`` to ``df``, filling missing metrics with 0.

    Each source must be pre-aggregated to one row per key, so join fan-out cannot inflate metrics.
    """
    metric_cols = [
        name for agg_df in agg_dfs for name in agg_df.columns if name not in join_keys
    ]
    for agg_df in agg_dfs:
        df = df.join(agg_df, list(join_keys), "left")
    return df.withColumns({name: F.coalesce(name, F.lit(0)) for name in metric_cols})
