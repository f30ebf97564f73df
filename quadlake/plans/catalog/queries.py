"""Catalog tables, computed from a folder of landed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quadlake.plans.catalog import courses, publication, terms, usage
from quadlake.plans.gathered import StagingTables

logger = logging.getLogger(__name__)


def term_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the configured terms with typed columns, logging each value that fails to parse."""
    staging = StagingTables(spark, folder)
    for row in terms.find_parse_failures(
        staging.landed("term_objects")
    ).toLocalIterator():
        logger.warning(
            "Term %s: cannot read %s %r", row.term_id, row.column_name, row.value
        )
    return staging.terms


def course_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current record for each course that has students."""
    return StagingTables(spark, folder).courses


def referenced_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts referenced by a listed course."""
    return StagingTables(spark, folder).accounts


def enrollment_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each enrollment."""
    return StagingTables(spark, folder).enrollments


def section_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Return sections that have enrollments, enriched with SIS IDs from the warehouse."""
    return StagingTables(spark, folder).sections


def course_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated daily views and participations for each course."""
    return StagingTables(spark, folder).usage


def usage_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (course, date) pairs that the activity service reported more than once."""
    return usage.find_duplicate_course_days(StagingTables(spark, folder).usage_records)


def latest_published(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest publication event in each course's audit log."""
    return StagingTables(spark, folder).publications


def published_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listed course's publication timestamp and its origin (stored, audit or none)."""
    dated_courses = StagingTables(spark, folder).dated_courses
    return dated_courses.select("course_id", "workflow_state", "published_at", "origin")


def published_backfill_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return available courses whose publication timestamp must be fetched from the audit log."""
    staging = StagingTables(spark, folder)
    return publication.build_lookup_worklist(
        staging.courses, staging.landed("stored_courses")
    )


def course_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, deletes and updates a refresh would apply to the stored course table."""
    staging = StagingTables(spark, folder)
    return courses.diff_snapshots(staging.landed("stored_courses"), staging.courses)
