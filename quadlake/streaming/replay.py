"""Replay a stored table through a streaming job to backfill the job's tables.

A file stream reads a few of the table's files per trigger, so historical data arrives unchanged,
in micro-batches, through the same code path as live data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.functions.times import utc_literal
from quadlake.session import new_scratch_folder
from quadlake.sources.landed import (
    SCHEMAS,
    create_file_stream_reader,
    read_landed,
    stream_landed,
)

BATCHES = 3


def replay(
    spark: SparkSession,
    folder: str,
    table: str,
    num_batches: int = BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Stream a landed table in roughly ``num_batches`` micro-batches, in no particular order.

    The table is first copied, without a shuffle, into enough files for that many batches.
    ``in_place`` skips the copy, so the table's existing file count limits the number of batches.
    """
    if not in_place:
        df = read_landed(spark, folder, table)
        folder = new_scratch_folder(spark, "replay")
        target_files = num_batches * max(df.rdd.getNumPartitions(), 1)
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / target_files)
        )
        writer.parquet(f"{folder}/{table}.parquet")
    num_files = len(read_landed(spark, folder, table).inputFiles())
    return stream_landed(spark, folder, table, math.ceil(num_files / num_batches))


def replay_in_order(
    spark: SparkSession,
    folder: str,
    table: str,
    time_col: str,
    num_periods: int = BATCHES,
) -> Iterator[DataFrame]:
    """Replay a landed table in consecutive periods of ``time_col`` so that no row arrives late.

    The table is staged in one partitioned write. Each yielded stream includes one more period than
    the previous one. Run it to completion with the same checkpoint before requesting the next.
    """
    df = read_landed(spark, folder, table)
    staging_dir = new_scratch_folder(spark, "replay")
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return
    boundaries = [
        utc_literal(min_time + (max_time - min_time) * i / num_periods)
        for i in range(1, num_periods)
    ]
    period = sum(
        ((F.col(time_col) >= boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    df.withColumn("period", period).write.parquet(staging_dir, partitionBy="period")
    for latest_period in range(num_periods):
        included_periods = ",".join(map(str, range(latest_period + 1)))
        reader = create_file_stream_reader(spark, None).schema(SCHEMAS[table])
        yield reader.parquet(f"{staging_dir}/period={{{included_periods}}}")
