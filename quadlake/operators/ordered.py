"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, sorted and checkpointed so that later passes and retried tasks see
the same partitions. Each partition's values are then offset by the totals of the preceding
partitions. Only those totals, one row per partition, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlake.session import materialize

# monotonically_increasing_id() stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, in the given order, starting at ``first``."""
    partitioned = materialize(
        _range_partition(df, order_by).withColumn(
            output_col, F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
        )
    )
    (offset,) = _compute_partition_offsets(partitioned, [F.count("*")])
    return partitioned.withColumn(output_col, F.col(output_col) + offset + first).drop(
        "_range"
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals; ``totals`` maps each output column to the integer column to sum."""
    partitioned = materialize(_range_partition(df, order_by))
    offsets = _compute_partition_offsets(
        partitioned, [F.sum(source) for source in totals.values()]
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    running_totals = {
        name: offset + F.sum(source).over(window)
        for (name, source), offset in zip(totals.items(), offsets)
    }
    return partitioned.withColumns(running_totals).drop("_range")


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_range", F.spark_partition_id())


def _compute_partition_offsets(
    df: DataFrame, agg_exprs: Sequence[Column]
) -> list[Column]:
    totals = {row[0]: row[1:] for row in df.groupBy("_range").agg(*agg_exprs).collect()}
    zeros = [0] * len(agg_exprs)
    ordered_totals = [
        totals.get(index, zeros) for index in range(max(totals, default=0) + 1)
    ]
    return [
        F.from_json(F.lit(str(list(accumulate(values, initial=0)))), "array<bigint>")[
            F.col("_range")
        ]
        for values in zip(*ordered_totals)
    ]
