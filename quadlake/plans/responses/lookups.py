"""Progress of the publication time lookup in each course's audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.functions.times import parse_utc_time
from quadlake.operators.sequences import first_missing
from quadlake.plans.catalog.publication import PAGE_SCHEMA
from quadlake.plans.responses.retries import RetryPolicy, failing_pages
from quadlake.session import materialize
from quadlake.sources.pages import (
    course_request_key,
    keep_first_per_page,
    parse_usable_responses,
)

FIRST_AUDIT_URL = (
    "https://lms.campus.example/api/v1/audit/course/courses/{id}?per_page=100"
)


def compute_lookup_states(
    worklist: DataFrame,
    log: DataFrame,
    policy: RetryPolicy,
    first_url: str = FIRST_AUDIT_URL,
) -> DataFrame:
    """Scan each course's audit log from page 1 and return the stopping ``page`` and ``state``.

    At the first publication event, the state is ``dated``, or ``bad_event`` if the event belongs to
    another course or has no parseable timestamp. At a page without events or a next link, it is
    ``ended``. At a missing page, it is ``continue`` (from ``resume_url``), or ``exhausted`` if that
    page has used up its retries.
    """
    pages = materialize(
        keep_first_per_page(_summarize_audit_responses(log)).filter(F.col("page") >= 1)
    )
    is_terminal = F.isnotnull("event") | ~F.col("has_events") | F.isnull("next_url")
    stop_page = F.min_by(F.struct("page", "event"), "page").alias("stop")
    links = pages.select("request_key", F.col("page").cast("bigint") + 1, "next_url")
    failures = failing_pages(log.filter(F.col("source") == "audit"), policy)
    gap_join_keys = ["request_key", "first_missing"]
    courses = (
        worklist.select("course_id", course_request_key())
        .join(
            pages.filter(is_terminal).groupBy("request_key").agg(stop_page),
            "request_key",
            "left",
        )
        .join(first_missing(pages, ["request_key"], "page"), "request_key", "left")
        .fillna({"first_missing": 1})
        .join(links.toDF(*gap_join_keys, "next_url"), gap_join_keys, "left")
        .join(
            failures.withColumnRenamed("page", "first_missing"), gap_join_keys, "left"
        )
    )

    is_at_gap = F.coalesce(F.col("first_missing") < F.col("stop.page"), F.lit(True))
    is_same_course = F.col("stop.event.links.course") == F.col("course_id")
    published_at = F.when(
        ~is_at_gap & is_same_course, parse_utc_time(F.col("stop.event.created_at"))
    )
    state = (
        F.when(is_at_gap & (F.col("decision") == "exhausted"), "exhausted")
        .when(is_at_gap, "continue")
        .when(published_at.isNotNull(), "dated")
        .when(F.isnotnull("stop.event"), "bad_event")
        .otherwise("ended")
    )
    resume_url = F.coalesce(
        "next_url", F.replace(F.lit(first_url), F.lit("{id}"), "request_key")
    )
    return courses.select(
        "course_id",
        state.alias("state"),
        F.least("first_missing", "stop.page").cast("int").alias("page"),
        published_at.alias("published_at"),
        F.when(is_at_gap, resume_url).alias("resume_url"),
    )


def _summarize_audit_responses(log: DataFrame) -> DataFrame:
    """Reduce each usable audit response to its first publication event before the shuffle."""
    published_events = F.filter(
        "payload.events", lambda event: event["event_type"] == "published"
    )
    return parse_usable_responses(log, "audit", PAGE_SCHEMA).select(
        *("request_key", "page", "response_id", "next_url"),
        F.isnotnull("payload.events").alias("has_events"),
        F.get(published_events, 0).alias("event"),
    )
