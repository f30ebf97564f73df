"""Course publication timestamps.

The course listing has no publication timestamp, so it comes from each course's audit log. Audit
logs are expensive to fetch, so timestamps stored by earlier runs are reused and only missing
ones are backfilled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.functions.times import parse_utc_time
from quadlake.operators.combine import skew_join
from quadlake.operators.dedupe import keep_first
from quadlake.plans.catalog.courses import is_available
from quadlake.sources.pages import (
    LISTING_ORDER,
    keep_first_per_page,
    parse_usable_responses,
)

PAGE_SCHEMA = """struct<events: array<struct<
    event_type: string, created_at: string, links: struct<course: bigint>>>>"""


def get_latest_publications(log: DataFrame) -> DataFrame:
    """Return each course's latest publication: the first listed, as audit logs are newest first."""
    publications = F.filter(
        "payload.events",
        lambda event: (event["event_type"] == "published")
        & event["links"]["course"].isNotNull(),
    )
    responses = parse_usable_responses(log, "audit", PAGE_SCHEMA).withColumn(
        "payload", publications
    )
    events = (
        keep_first_per_page(responses)
        .select(
            "response_id", "page", F.posexplode("payload").alias("position", "event")
        )
        .select(*LISTING_ORDER, "page", "event.created_at", "event.links.course")
    )
    return keep_first(events, ["course"], LISTING_ORDER).select(
        F.col("course").alias("course_id"),
        parse_utc_time(F.col("created_at")).alias("published_at"),
        "page",
    )


def get_stored_publication_dates(stored_courses: DataFrame) -> DataFrame:
    """Return stored publication timestamps as ``stored_at``.

    A timestamp is only still valid if its course was stored as available.
    """
    published = stored_courses.filter(
        is_available() & F.col("published_at").isNotNull()
    )
    return published.select("course_id", F.col("published_at").alias("stored_at"))


def with_published_at(
    courses: DataFrame, stored: DataFrame, publications: DataFrame
) -> DataFrame:
    """Add ``published_at`` and its ``origin``: stored, audit (available courses only) or none."""
    audit_dates = publications.select(
        "course_id", F.col("published_at").alias("audited_at")
    )
    audited_at = F.when(is_available(), F.col("audited_at"))
    origin = F.when(F.isnotnull("stored_at"), "stored").when(
        audited_at.isNotNull(), "audit"
    )
    return (
        courses.join(stored, "course_id", "left")
        .join(audit_dates, "course_id", "left")
        .select(
            *courses.columns,
            F.coalesce("stored_at", audited_at).alias("published_at"),
            origin.otherwise("none").alias("origin"),
        )
    )


def build_lookup_worklist(courses: DataFrame, stored_courses: DataFrame) -> DataFrame:
    """Return available courses with no valid stored publication timestamp, and the ``reason``.

    ``term_all_empty`` is true when no course in the same term has one.
    """
    stored = stored_courses.select(
        "course_id",
        F.when(~is_available(), "was_unavailable")
        .when(F.isnull("published_at"), "no_date")
        .otherwise("dated")
        .alias("reason"),
    )
    classified = courses.join(stored, "course_id", "left").fillna({"reason": "new"})
    is_undated = F.col("reason") != "dated"
    terms = classified.groupBy("term_id").agg(
        F.bool_and(is_undated).alias("term_all_empty")
    )
    pending = classified.filter(is_available() & is_undated).select(
        "course_id", "term_id", "reason"
    )
    return skew_join(pending, terms, ["term_id"])
