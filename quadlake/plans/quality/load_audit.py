"""Record count reconciliation for a catalog load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.model import COURSE, ENROLLMENT, SECTION, USAGE, Table
from quadlake.operators.combine import union_all


def count_record_outcomes(
    courses: DataFrame, enrollments: DataFrame, usage: DataFrame
) -> DataFrame:
    """Count kept records and dropped records by reason for each table, in one pass per source."""
    has_course_id = F.isnotnull("course_id")
    has_students = F.col("has_students")
    course_count = F.count_distinct(F.when(has_students, F.col("course_id")))
    duplicate_candidate = F.when(
        has_course_id & ~F.col("plain"), F.struct(*USAGE.columns)
    )
    usage_count = F.count_if(has_course_id & F.col("plain")) + F.count_distinct(
        duplicate_candidate
    )
    return union_all(
        [
            _aggregate_audit_rows(
                courses,
                _build_audit_struct(COURSE, "course_id", course_count, ~has_students),
            ),
            _aggregate_audit_rows(
                enrollments,
                _build_audit_struct(
                    ENROLLMENT, "enrollment_id", F.count_distinct("enrollment_id")
                ),
                _build_audit_struct(
                    SECTION, "section_id", F.count_distinct("section_id")
                ),
            ),
            _aggregate_audit_rows(
                usage, _build_audit_struct(USAGE, "course_id", usage_count)
            ),
        ]
    )


def _aggregate_audit_rows(records: DataFrame, *audit_structs: Column) -> DataFrame:
    return records.agg(F.array(*audit_structs).alias("lines")).select(F.inline("lines"))


def _build_audit_struct(
    table: Table, id_column: str, kept_count: Column, is_empty: Column | bool = False
) -> Column:
    no_students_count = F.count_if(F.isnotnull(id_column) & is_empty)
    return F.struct(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("raw_records"),
        F.count_if(F.isnull(id_column)).alias("no_id"),
        no_students_count.alias("no_students"),
        (F.count(id_column) - no_students_count - kept_count).alias("duplicates"),
        kept_count.alias("kept"),
    )
