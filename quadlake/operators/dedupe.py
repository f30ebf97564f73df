"""Deduplication by key and duplicate key detection.

DataFrames are unordered, so "first" and "last" always refer to the given sort columns. Spark also
applies the rank limit before the shuffle, so deduplicating a hot key shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, with their 1-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` values."""
    return top_n_per_key(
        df, key_cols, [F.asc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values."""
    return top_n_per_key(
        df, key_cols, [F.desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Find duplicate keys, with their total (``records``) and distinct (``versions``) row counts.

    Nulls compare as equal. ``extra_aggs`` are additional aggregates over each key's distinct rows.
    """
    versions_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        versions_df.groupBy(*key_cols)
        .agg(
            F.sum("_copies").alias("records"),
            F.count("*").alias("versions"),
            *extra_aggs,
        )
        .filter(F.col("records") > 1)
    )
