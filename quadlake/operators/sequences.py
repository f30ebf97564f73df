"""Gap detection for integer sequences, using aggregation to avoid single-task sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_missing(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the smallest positive integer missing from each key's sequence as ``first_missing``.

    The result is either 1 or an existing value plus 1, so only those candidates are checked.
    """
    value = F.col(sequence_col).cast("bigint")
    candidates = df.select(
        *key_cols,
        F.posexplode(F.array(value, value + 1, F.lit(1))).alias("kind", "candidate"),
    )
    return (
        candidates.filter(F.col("candidate") >= 1)
        .groupBy(*key_cols, "candidate")
        .agg(F.bool_or(F.col("kind") == 0).alias("present"))
        .filter(~F.col("present"))
        .groupBy(*key_cols)
        .agg(F.min("candidate").alias("first_missing"))
    )
