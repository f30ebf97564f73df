"""Pre-load data quality checks of staged rows against the constraints in ``quadlake.model``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.model import (
    ACCOUNT,
    COURSE,
    ENROLLMENT,
    HOURLY,
    LINK,
    MEDIA,
    SECTION,
    TERM,
    USAGE,
)
from quadlake.operators import constraints
from quadlake.operators.combine import union_all
from quadlake.operators.dedupe import find_duplicate_keys
from quadlake.plans.catalog import courses, enrollments
from quadlake.plans.gathered import StagingTables
from quadlake.plans.quality import load_audit


def catalog_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw records by load outcome: missing id, no students, duplicate or kept."""
    staging = StagingTables(spark, folder)
    return load_audit.count_record_outcomes(
        staging.course_records, staging.enrollment_records, staging.usage_records
    )


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate primary keys in incoming records, with their distinct version counts."""
    staging = StagingTables(spark, folder)
    course_records = courses.filter_courses_with_students(staging.course_records)
    incoming = {
        COURSE: course_records.select(*COURSE.key, *courses.LISTING_COLUMNS),
        ENROLLMENT: enrollments.filter_valid_ids(staging.enrollment_records).select(
            ENROLLMENT.columns
        ),
        MEDIA: staging.landed("media_entries").select(
            *MEDIA.key, "created_epoch", "name", "duration"
        ),
        LINK: staging.link_records,
    }
    return union_all(
        find_duplicate_keys(records, table.key).select(
            F.lit(table.name).alias("table_name"),
            F.concat_ws("|", *table.key).alias("key_value"),
            *("records", "versions"),
        )
        for table, records in incoming.items()
    )


def unique_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report terms and accounts that violate a unique constraint."""
    staging = StagingTables(spark, folder).reusing("accounts")
    return union_all(
        constraints.find_unique_violations(staging.rows_for(table), table)
        for table in (TERM, ACCOUNT)
    )


def not_null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column."""
    staging = StagingTables(spark, folder)
    tables = (TERM, ACCOUNT, COURSE, SECTION, ENROLLMENT, USAGE, MEDIA)
    return union_all(
        constraints.count_required_nulls(staging.rows_for(table), table)
        for table in tables
    )


def text_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report strings that exceed the maximum length of their target column."""
    staging = StagingTables(spark, folder)
    tables = (TERM, ACCOUNT, COURSE, SECTION, ENROLLMENT, MEDIA)
    return union_all(
        constraints.check_string_lengths(staging.rows_for(table), table)
        for table in tables
    )


def int32_range_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids that overflow the 32-bit columns of the reporting database."""
    staging = StagingTables(spark, folder)
    tables = (COURSE, ENROLLMENT, USAGE, LINK, HOURLY)
    return union_all(
        constraints.check_int32_ranges(staging.rows_for(table), table)
        for table in tables
    )


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing or incomplete parent rows referenced by staged rows."""
    staging = StagingTables(spark, folder)
    parents = {
        table: staging.rows_for(table) for table in (TERM, ACCOUNT, COURSE, SECTION)
    }
    return union_all(
        constraints.find_missing_parents(staging.rows_for(table), table, parents)
        for table in (COURSE, ENROLLMENT, USAGE)
    )
