"""Tool placement and meeting queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadlake.plans.gathered import StagingTables
from quadlake.plans.tools import launch, meetings, placements


def placement_course_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the courses in scope for the tool report: published term courses and extra courses."""
    return StagingTables(spark, folder).covered_courses


def tool_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Return visible tabs of supported tools for the courses in scope, numbered from 1."""
    return StagingTables(spark, folder).placements


def meeting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return past meetings for each meeting tool placement, numbered from 0."""
    return StagingTables(spark, folder).meetings


def meeting_page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each course's expected meeting page count and first missing page."""
    return meetings.compute_page_coverage(StagingTables(spark, folder).meeting_pages)


def external_tool_census(spark: SparkSession, folder: str) -> DataFrame:
    """List all tools found in course navigation, to help identify popular unsupported tools."""
    staging = StagingTables(spark, folder)
    return placements.build_tool_inventory(
        staging.tool_tabs, staging.landed("tool_types")
    )


def restricted_tool_type_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Report which tool types can be deleted and which are still referenced by placements."""
    staging = StagingTables(spark, folder)
    return placements.check_tool_type_deletions(
        staging.landed("tool_types"), staging.placements
    )


def launch_form_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the launch form's target, input names and values from each landed page."""
    return launch.extract_form_fields(
        StagingTables(spark, folder).landed("launch_pages")
    )


def launch_script_values(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the two session values from each launch script and flag whether both are present."""
    return launch.extract_session_values(
        StagingTables(spark, folder).landed("launch_pages")
    )


def meeting_launch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the step at which the meeting fetch stopped for each course with the meeting tool."""
    staging = StagingTables(spark, folder)
    return launch.classify_launch_outcomes(
        meetings.get_meeting_courses(staging.placed_tools),
        staging.landed("launch_pages"),
        meetings.get_expected_page_counts(staging.meeting_pages),
    )
