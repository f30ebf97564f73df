"""Dashboard tables, computed from a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadlake.plans.dashboards import activity, people, technology, video
from quadlake.plans.gathered import StagingTables
from quadlake.settings import DEFAULTS, Settings


def course_roster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count students, teachers and sections for each taught course in the configured terms."""
    staging = StagingTables(spark, folder)
    return people.compute_roster_counts(
        staging.courses, staging.terms, staging.enrollments
    )


def student_course_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count students by term, number of courses and number of unavailable courses."""
    staging = StagingTables(spark, folder)
    return people.compute_course_load_distribution(staging.courses, staging.students)


def account_term_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize course counts, availability, distinct students and activity by account and term."""
    staging = StagingTables(spark, folder)
    return people.aggregate_by_account_term(
        staging.courses,
        staging.fetched_accounts,
        staging.terms,
        staging.students,
        staging.usage,
    )


def account_tree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up course and student counts so that each account includes its sub-accounts."""
    staging = StagingTables(spark, folder).reusing("fetched_accounts")
    return people.roll_up_account_hierarchy(
        staging.fetched_accounts, staging.courses, staging.students
    )


def term_publication_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative share of published courses by day, relative to each term's start."""
    staging = StagingTables(spark, folder)
    return activity.compute_publication_curves(staging.dated_courses, staging.terms)


def weekly_activity_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly views and participations per account, with week-over-week change in views."""
    staging = StagingTables(spark, folder)
    return activity.aggregate_weekly_account_activity(staging.courses, staging.usage)


def top_courses_by_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most viewed courses per account and term."""
    staging = StagingTables(spark, folder)
    return activity.rank_courses_by_views(staging.courses, staging.usage)


def silent_courses(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return available courses in current terms with no views in the last two weeks."""
    staging = StagingTables(spark, folder)
    return activity.find_inactive_courses(
        staging.courses,
        staging.terms,
        staging.activity_pages,
        staging.students,
        settings.run_time,
    )


def media_starts_by_account_day(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count video starts per account and day, with a rolling seven-day total."""
    staging = StagingTables(spark, folder, settings)
    return video.aggregate_daily_account_starts(staging.counted_starts, staging.courses)


def media_hour_of_week_profile(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate video starts by term and hour of the week for capacity planning."""
    staging = StagingTables(spark, folder, settings)
    return video.aggregate_starts_by_hour_of_week(
        staging.counted_starts, staging.courses
    )


def course_media_library(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each course's video library size and how much was never played in that course."""
    staging = StagingTables(spark, folder, settings)
    return video.summarize_course_libraries(
        staging.link_records, staging.media, staging.counted_starts
    )


def media_creation_weekly(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the volume of new course video per account and week, with a running total."""
    staging = StagingTables(spark, folder, settings)
    return video.aggregate_weekly_media_creation(
        staging.link_records, staging.media, staging.courses
    )


def tool_adoption_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each account's covered courses that have a tool in each report group."""
    staging = StagingTables(spark, folder)
    return technology.compute_tool_adoption(
        staging.covered_courses, staging.placed_tools, staging.landed("tool_types")
    )


def meetings_weekly_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Count online meetings, their hosts and their courses per account and week."""
    return technology.aggregate_weekly_account_meetings(
        StagingTables(spark, folder).course_meetings
    )


def course_technology_profile(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine student, site activity, video, tool and meeting metrics for each course."""
    staging = StagingTables(spark, folder, settings)
    usage = technology.with_usage_metrics(
        staging.courses, staging.usage, staging.counted_starts, staging.course_meetings
    )
    return technology.build_course_profiles(
        usage, staging.students, staging.link_records, staging.placed_tools
    )
