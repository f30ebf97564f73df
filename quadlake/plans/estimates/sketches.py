"""Approximate aggregations that use small, mergeable sketches to avoid large shuffles.

Each task builds partial sketches from its own rows, so hot course or video keys add no extra cost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadlake.functions.times import interval_to_microseconds, week_start
from quadlake.operators.combine import skew_join
from quadlake.plans.media.starts import event_date

# 2^14 HyperLogLog buckets give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_DELAY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}

# Per-task frequent-items sketches are merged in groups of this size before the final merge.
_SKETCHES_PER_MERGE = 512


def estimate_weekly_viewers(starts: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct video viewers per course."""
    viewer_hash = F.when(F.isnotnull("viewer"), F.xxhash64("viewer"))
    weekly_sketches = starts.groupBy(
        "course_id", week_start(F.col("event_time")).alias("week_start")
    ).agg(
        F.count("*").alias("starts"),
        F.hll_sketch_agg(viewer_hash, _HLL_BITS).alias("sketch"),
    )
    cumulative_window = Window.partitionBy("course_id").orderBy("week_start")
    return weekly_sketches.select(
        *("course_id", "week_start", "starts"),
        F.hll_sketch_estimate("sketch").alias("viewers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "viewers_to_date"
        ),
    )


def estimate_student_reach(students: DataFrame, courses: DataFrame) -> DataFrame:
    """Estimate distinct students by term and account, merging those sketches for the rollups."""
    group_keys = ["term_id", "account_id"]
    base_sketches = (
        skew_join(
            students, courses.select("course_id", *group_keys).dropna(), ["course_id"]
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("user_id", _HLL_BITS).alias("sketch"),
        )
    )
    level = F.lit(["term_account", "term", "account", "all"])[
        F.grouping_id().cast("int")
    ]
    rollups = base_sketches.cube(group_keys).agg(
        level.alias("level"),
        F.sum("rows").alias("enrollments"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students"),
    )
    return rollups.select("level", *group_keys, "enrollments", "students")


def estimate_arrival_delays(events: DataFrame) -> DataFrame:
    """Compute daily ingestion latency in microseconds: approximate quantiles and exact maximum."""
    delay = F.col("stored_at") - F.col("event_time")
    daily_delays = events.groupBy(event_date()).agg(
        F.count("*").alias("row_count"),
        interval_to_microseconds(F.max(delay)).alias("max_delay_us"),
        F.percentile_approx(
            delay, list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("at"),
    )
    quantiles = {
        name: interval_to_microseconds(F.col("at")[i])
        for i, name in enumerate(_DELAY_QUANTILES)
    }
    return daily_delays.withColumns(quantiles).drop("at")


def find_frequent_media(starts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every item with at least ``min_share`` of all starts, and none below half of that.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of the row count. It is
    sized to keep that well under ``min_share / 4``. The threshold is midway between the two bounds.
    """
    num_counters = math.ceil(24 / min_share)
    top_k = math.ceil(2 / min_share)
    merge_group = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias(
        "merge_group"
    )
    partial_sketches = (
        starts.filter(F.col("media_id").isNotNull())
        .select("media_id", merge_group)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(media_id, {num_counters})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_starts"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_items = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (media_id, starts)",
        "total_starts",
    )
    return top_items.filter(F.col("starts") >= 0.75 * min_share * F.col("total_starts"))
