"""Courses parsed from the paginated course listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.times import parse_utc_time
from quadlake.operators.dedupe import keep_last
from quadlake.sources.pages import LISTING_ORDER, read_pages

PAGE_SCHEMA = """array<struct<
    id: bigint, sis_course_id: string, name: string, account_id: bigint,
    enrollment_term_id: bigint, created_at: string, workflow_state: string,
    published: boolean, total_students: bigint>>"""

LISTING_COLUMNS = (
    "sis_id",
    "name",
    "account_id",
    "term_id",
    "created_at",
    "workflow_state",
)


def is_available() -> Column:
    """Return a non-null predicate for whether the course is available to students."""
    return F.col("workflow_state").eqNullSafe("available")


def course_records(log: DataFrame) -> DataFrame:
    """Flatten the listing pages into typed course records with their response ID and position."""
    exploded = read_pages(log, "courses", PAGE_SCHEMA).select(
        "response_id", F.posexplode("payload").alias("position", "course")
    )
    return exploded.select(
        *LISTING_ORDER,
        F.col("course.id").alias("course_id"),
        F.col("course.sis_course_id").alias("sis_id"),
        "course.name",
        "course.account_id",
        F.col("course.enrollment_term_id").alias("term_id"),
        parse_utc_time(F.col("course.created_at")).alias("created_at"),
        "course.workflow_state",
        "course.published",
        (F.coalesce("course.total_students", F.lit(0)) > 0).alias("has_students"),
    )


def filter_courses_with_students(records: DataFrame) -> DataFrame:
    """Return records with a non-null course ID and at least one student."""
    return records.filter(F.col("course_id").isNotNull() & F.col("has_students"))


def get_latest_courses(records: DataFrame) -> DataFrame:
    """Return the latest record for each course, considering only records with students."""
    latest = keep_last(
        filter_courses_with_students(records), ["course_id"], LISTING_ORDER
    )
    return latest.select("course_id", *LISTING_COLUMNS)


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the courses added, removed or changed between the ``old`` and ``new`` snapshots."""
    before = old.select("course_id", F.struct(*LISTING_COLUMNS).alias("old"))
    after = new.select("course_id", F.struct(*LISTING_COLUMNS).alias("new"))
    changed_cols = [
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in LISTING_COLUMNS
    ]
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        before.join(after, "course_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "course_id",
            change_type.alias("change_type"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            F.col("old.workflow_state").alias("old_state"),
            F.col("new.workflow_state").alias("new_state"),
        )
    )
