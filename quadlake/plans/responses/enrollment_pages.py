"""Fetch progress of each course's cursor-paginated enrollment listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.times import minute_start
from quadlake.operators.combine import skew_join, join_aggregates
from quadlake.operators.ordered import with_running_totals
from quadlake.operators.sequences import first_missing
from quadlake.plans.catalog.enrollments import build_page_schema
from quadlake.session import materialize
from quadlake.sources.pages import course_request_key, read_pages

_PAGE_INFO = "pageInfo: struct<endCursor: string, hasNextPage: boolean>"
_NODE_IDS = "nodes: array<struct<_id: string>>"
_PAGES_PER_BLOCK = 256


def assemble_listings(log: DataFrame) -> DataFrame:
    """Merge each course's pages in order and flag whether the listing is complete.

    Ids are concatenated per page, then per block of pages, so the final task for a long listing
    only merges a few pre-aggregated strings. If ``enrollment_ids`` is not selected, Spark prunes
    the concatenation entirely.
    """
    pages = _read_valid_pages(log, _PAGE_INFO, _NODE_IDS)
    ids = F.col("nodes._id")
    page_ids = F.when(
        F.exists(ids, lambda node_id: node_id.isNotNull()), F.array_join(ids, ",")
    )
    page_segments = pages.select(
        "request_key",
        F.lit(1).alias("pages"),
        F.col("page").alias("first_page"),
        F.col("page").alias("last_page"),
        F.coalesce(F.array_size("nodes"), F.lit(0)).alias("nodes"),
        page_ids.alias("enrollment_ids"),
        "pageInfo",
    )
    blocks = _merge_segments(
        page_segments, F.floor(F.col("first_page") / _PAGES_PER_BLOCK)
    )
    return _merge_segments(blocks).select(
        *("request_key", "pages", "last_page", "nodes"),
        F.coalesce("enrollment_ids", F.lit("")).alias("enrollment_ids"),
        F.col("pageInfo.endCursor").alias("end_cursor"),
        F.col("pageInfo.hasNextPage").alias("has_next_page"),
        _is_complete().alias("complete"),
    )


def find_incomplete_courses(courses: DataFrame, log: DataFrame) -> DataFrame:
    """Return courses with an incomplete listing, with the page and cursor to resume from."""
    pages = materialize(_read_valid_pages(log, _PAGE_INFO).drop("requested_at"))
    listings = pages.groupBy("request_key").agg(
        F.count("*").alias("pages"),
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
        F.max_by("pageInfo", "page").alias("pageInfo"),
    )
    gaps = first_missing(pages, ["request_key"], "page")
    cursors = pages.select(
        "request_key",
        (F.col("page").cast("bigint") + 1).alias("first_missing"),
        F.col("pageInfo.endCursor").alias("resume_cursor"),
    )
    attempts = (
        log.filter(F.col("source") == "enrollments")
        .groupBy("request_key")
        .agg(F.count_distinct("response_id").alias("attempts"))
    )
    incomplete_courses = (
        join_aggregates(
            courses.select("course_id", course_request_key()), ["request_key"], attempts
        )
        .join(listings, "request_key", "left")
        .filter(~_is_complete())
        .join(gaps, "request_key", "left")
    )
    state = F.when(F.isnotnull("pages"), "in_progress").when(
        F.col("attempts") > 0, "stalled"
    )
    return skew_join(
        incomplete_courses, cursors, ["request_key", "first_missing"], "left"
    ).select(
        "course_id",
        state.otherwise("unstarted").alias("state"),
        "attempts",
        F.coalesce("first_missing", F.lit(1)).cast("int").alias("resume_page"),
        "resume_cursor",
    )


def aggregate_progress_by_minute(log: DataFrame) -> DataFrame:
    """Count course fetches started and completed per minute, with running totals."""
    is_last_page = ~F.col("pageInfo.hasNextPage")
    listings = (
        _read_valid_pages(log, _PAGE_INFO)
        .groupBy("request_key")
        .agg(
            F.min("requested_at").alias("started"),
            F.min(F.when(is_last_page, F.col("requested_at"))).alias("completed"),
        )
    )
    steps = ["started", "completed"]
    counts = (
        listings.unpivot([], steps, "step", "time")
        .dropna()
        .groupBy(minute_start(F.col("time")).alias("minute_start"))
        .agg(*(F.count_if(F.col("step") == step).alias(step) for step in steps))
    )
    return with_running_totals(
        counts, ["minute_start"], {f"{step}_total": step for step in steps}
    )


def _read_valid_pages(log: DataFrame, *fields: str) -> DataFrame:
    """Read the given fields from pages that contain a course, which excludes error payloads."""
    pages = read_pages(log, "enrollments", build_page_schema(*fields))
    return pages.filter(F.col("payload.data.course").isNotNull()).select(
        "request_key",
        "page",
        "requested_at",
        "payload.data.course.enrollmentsConnection.*",
    )


def _merge_segments(segments: DataFrame, *group_columns: Column) -> DataFrame:
    segment_ids = F.when(
        F.isnotnull("enrollment_ids"), F.struct("first_page", "enrollment_ids")
    )
    sorted_ids = F.sort_array(F.collect_list(segment_ids))["enrollment_ids"]
    return segments.groupBy("request_key", *group_columns).agg(
        F.sum("pages").alias("pages"),
        F.min("first_page").alias("first_page"),
        F.max("last_page").alias("last_page"),
        F.sum("nodes").alias("nodes"),
        F.when(F.count("enrollment_ids") > 0, F.array_join(sorted_ids, ",")).alias(
            "enrollment_ids"
        ),
        F.max_by("pageInfo", "last_page").alias("pageInfo"),
    )


def _is_complete() -> Column:
    has_no_gaps = (F.col("first_page") == 1) & (F.col("pages") == F.col("last_page"))
    return (has_no_gaps & ~F.col("pageInfo.hasNextPage")).eqNullSafe(True)
