"""Adoption of external tools, online meetings and video by course and account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadlake.functions.times import week_start
from quadlake.operators.combine import skew_join, join_aggregates
from quadlake.plans.catalog.usage import aggregate_course_usage
from quadlake.plans.dashboards.people import count_distinct_students
from quadlake.session import materialize

UNGROUPED = "Ungrouped"


def compute_tool_adoption(
    courses: DataFrame, placements: DataFrame, tool_types: DataFrame
) -> DataFrame:
    """Compute the share of each account's courses that have a tool from each report group.

    Report groups come from the manually maintained list of supported tools, so their cardinality
    does not grow with the data.
    """
    group_keys = ["account_id", "report_group"]
    report_groups = tool_types.select("type_id", "report_group").fillna(
        {"report_group": UNGROUPED}
    )
    adoption_counts = (
        skew_join(placements, report_groups, ["type_id"])
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("placements"),
            F.count_distinct("course_id").alias("adopting_courses"),
        )
    )
    account_groups = (
        courses.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count("*").alias("courses"))
        .withColumn("groups", report_groups.agg(F.collect_set("report_group")).scalar())
        .select(
            "account_id", F.explode_outer("groups").alias("report_group"), "courses"
        )
        .dropna()
    )
    adoption_share = F.col("adopting_courses") / F.col("courses")
    return join_aggregates(account_groups, group_keys, adoption_counts).withColumn(
        "adoption_share", adoption_share
    )


def aggregate_weekly_account_meetings(meetings: DataFrame) -> DataFrame:
    """Count meetings, hosts and courses per account and week, deduplicating meetings per course."""
    group_keys = ["account_id", "week_start"]
    valid_meetings = materialize(
        meetings.select(
            "account_id", "course_id", "meeting_id", "start_time", "host_id"
        )
        .dropna(subset=["account_id", "meeting_id", "start_time"])
        .withColumn("week_start", week_start(F.col("start_time")))
    )
    first_week = F.min("week_start").over(Window.partitionBy("course_id"))
    weekly_counts = (
        valid_meetings.groupBy(*group_keys, "course_id")
        .agg(F.count_distinct("meeting_id", "start_time").alias("meetings"))
        .withColumn("is_new", F.col("week_start") == first_week)
        .groupBy(group_keys)
        .agg(
            F.sum("meetings").alias("meetings"),
            F.count("*").alias("courses"),
            F.count_if("is_new").alias("new_courses"),
        )
    )
    host_counts = valid_meetings.groupBy(group_keys).agg(
        F.count_distinct("host_id").alias("hosts")
    )
    return weekly_counts.join(host_counts, group_keys).select(
        *group_keys, "meetings", "hosts", "courses", "new_courses"
    )


def with_usage_metrics(
    courses: DataFrame, usage: DataFrame, starts: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Add ``views``, ``participations``, video ``starts`` and ``meetings`` to ``courses``."""
    start_counts = starts.groupBy("course_id").agg(F.count("*").alias("starts"))
    meeting_counts = meetings.groupBy("course_id").agg(
        F.count_distinct("meeting_id", "start_time").alias("meetings")
    )
    return join_aggregates(
        courses,
        ["course_id"],
        aggregate_course_usage(usage),
        start_counts,
        meeting_counts,
    )


def build_course_profiles(
    usage_metrics: DataFrame,
    students: DataFrame,
    links: DataFrame,
    placements: DataFrame,
) -> DataFrame:
    """Add student, media and tool counts and ``mode`` to the output of ``with_usage_metrics``."""
    media_counts = links.groupBy("course_id").agg(
        F.count_distinct("media_id").alias("media")
    )
    tool_counts = placements.groupBy("course_id").agg(
        F.count_distinct("type_id").alias("tools")
    )
    has_starts = F.col("starts") > 0
    has_meetings = F.col("meetings") > 0
    mode = (
        F.when(has_starts & has_meetings, "both")
        .when(has_starts, "video")
        .when(has_meetings, "meetings")
    )
    aggregates = (
        count_distinct_students(students, "course_id"),
        media_counts,
        tool_counts,
    )
    return join_aggregates(usage_metrics, ["course_id"], *aggregates).select(
        *("course_id", "term_id", "account_id", "students", "views", "participations"),
        *("media", "starts", "tools", "meetings"),
        mode.otherwise("neither").alias("mode"),
    )
