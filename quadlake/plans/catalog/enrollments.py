"""Enrollments and sections parsed from the nested enrollment pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.text import digits_id
from quadlake.model import ENROLLMENT
from quadlake.operators.dedupe import keep_last
from quadlake.sources.pages import (
    LISTING_ORDER,
    keep_first_per_page,
    parse_usable_responses,
)

STUDENT = "StudentEnrollment"
TEACHER = "TeacherEnrollment"

# Enrollment node fields. Omitting the section field cuts parsing cost by about a sixth.
_NODE_FIELDS = """_id: string, state: string, type: string,
    user: struct<_id: string>, course: struct<_id: string>"""
_SECTION_FIELD = "section: struct<_id: string, name: string>"


def build_page_schema(*fields: str) -> str:
    """Build the enrollment page schema with the given ``enrollmentsConnection`` fields."""
    connection = f"enrollmentsConnection: struct<{', '.join(fields)}>"
    return f"struct<data: struct<course: struct<{connection}>>>"


def is_active(role_type: str) -> Column:
    """Return a predicate matching active enrollments with the given role."""
    return (F.col("role_type") == role_type) & (F.col("workflow_state") == "active")


def enrollment_records(log: DataFrame, with_sections: bool = True) -> DataFrame:
    """Flatten the deduplicated pages into one row per node. Non-numeric IDs become null."""
    return _flatten(keep_first_per_page(_extract_node_arrays(log, with_sections)))


def extract_enrollment_versions(log: DataFrame) -> DataFrame:
    """Flatten the enrollment nodes of every usable response, including refetched pages."""
    return _flatten(_extract_node_arrays(log, with_sections=True))


def filter_valid_ids(records: DataFrame) -> DataFrame:
    """Return records with a valid numeric enrollment ID."""
    return records.filter(F.col("enrollment_id").isNotNull())


def get_latest_enrollments(records: DataFrame) -> DataFrame:
    """Return the latest record for each enrollment, preserving its null values."""
    latest = keep_last(filter_valid_ids(records), ENROLLMENT.key, LISTING_ORDER)
    return latest.select(
        *(name for name in ENROLLMENT.columns if name in records.columns)
    )


def get_active_students(enrollments: DataFrame) -> DataFrame:
    """Return ``course_id`` and ``user_id`` per active student enrollment, keeping duplicates."""
    return (
        enrollments.filter(is_active(STUDENT)).select("course_id", "user_id").dropna()
    )


def get_latest_sections(records: DataFrame) -> DataFrame:
    """Return one row per referenced section, with its latest name."""
    valid_records = records.filter(F.col("section_id").isNotNull())
    # Pre-aggregate to sort fewer rows: most of a section's records share a page and a name.
    grouped = valid_records.groupBy(
        "section_id", "response_id", F.col("section_name").alias("name")
    )
    latest = keep_last(
        grouped.agg(F.max("position").alias("position")), ["section_id"], LISTING_ORDER
    )
    return latest.select("section_id", "name")


def with_sis_ids(sections: DataFrame, section_dim: DataFrame) -> DataFrame:
    """Add each section's SIS ID from the warehouse, taking the maximum if there are several."""
    sis_ids = section_dim.groupBy("section_id").agg(
        F.max("sis_source_id").alias("sis_id")
    )
    return sections.join(sis_ids, "section_id", "left")


def _extract_node_arrays(log: DataFrame, with_sections: bool) -> DataFrame:
    fields = f"{_NODE_FIELDS}, {_SECTION_FIELD}" if with_sections else _NODE_FIELDS
    schema = build_page_schema(f"nodes: array<struct<{fields}>>")
    return parse_usable_responses(log, "enrollments", schema).select(
        "request_key",
        "page",
        "response_id",
        "payload.data.course.enrollmentsConnection.nodes",
    )


def _flatten(pages: DataFrame) -> DataFrame:
    exploded = pages.select(
        "response_id", F.posexplode("nodes").alias("position", "node")
    )
    nodes = exploded.select(*LISTING_ORDER, "node.*")
    columns = {
        "enrollment_id": digits_id(F.col("_id")),
        "user_id": digits_id(F.col("user._id")),
        "course_id": digits_id(F.col("course._id")),
        "role_type": F.col("type"),
        "workflow_state": F.col("state"),
    }
    if "section" in nodes.columns:
        columns["section_id"] = digits_id(F.col("section._id"))
        columns["section_name"] = F.col("section.name")
    return nodes.select(
        *LISTING_ORDER, *(expr.alias(name) for name, expr in columns.items())
    )
