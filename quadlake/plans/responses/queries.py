"""Reports on the response log in a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadlake.operators.combine import union_all
from quadlake.plans.catalog.publication import build_lookup_worklist
from quadlake.plans.gathered import StagingTables
from quadlake.plans.responses import (
    chains,
    enrollment_pages,
    health,
    lookups,
    needs,
    retries,
)
from quadlake.settings import DEFAULTS, Settings


def accepted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first usable response per page, with failure and duplicate counts."""
    return health.get_accepted_responses(StagingTables(spark, folder).log)


def response_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, empty, malformed and failed responses by source and status."""
    return health.count_attempt_outcomes(StagingTables(spark, folder).log)


def requests_by_url_course(spark: SparkSession, folder: str) -> DataFrame:
    """Count activity and audit attempts and failures by the course id in the URL."""
    return health.count_attempts_by_url_course(StagingTables(spark, folder).log)


def retry_worklist(
    spark: SparkSession,
    folder: str,
    policy: retries.RetryPolicy = retries.STANDARD_POLICY,
) -> DataFrame:
    """Return the retry decision for each page that has no usable response yet."""
    return retries.failing_pages(StagingTables(spark, folder).log, policy)


def request_coverage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare required and fetched listings to find missing and unnecessary requests."""
    staging = StagingTables(spark, folder, settings).reusing("course_records")
    return needs.compute_listing_coverage(
        union_all(stage(staging) for stage in needs.STAGES), staging.log
    )


def page_chain_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each listing's chain of next links as complete, broken or a loop."""
    return chains.traverse_listings(StagingTables(spark, folder).log)


def enrollment_page_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each course's enrollment pages and flag whether the listing is complete."""
    return enrollment_pages.assemble_listings(StagingTables(spark, folder).log)


def enrollment_fetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged courses with enrollments left to fetch, and the position to resume from."""
    staging = StagingTables(spark, folder)
    return enrollment_pages.find_incomplete_courses(staging.courses, staging.log)


def enrollment_fetch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Count the courses whose enrollment fetch started or completed in each minute."""
    return enrollment_pages.aggregate_progress_by_minute(
        StagingTables(spark, folder).log
    )


def publication_lookup_state(
    spark: SparkSession,
    folder: str,
    policy: retries.RetryPolicy = retries.STANDARD_POLICY,
) -> DataFrame:
    """Return the audit log lookup state of each course without a stored publication date."""
    staging = StagingTables(spark, folder)
    worklist = build_lookup_worklist(staging.courses, staging.landed("stored_courses"))
    return lookups.compute_lookup_states(worklist, staging.log, policy)
