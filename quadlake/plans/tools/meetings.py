"""Past online meetings, parsed from the meeting tool's paginated history.

The expected page count comes from each course's first page. Totals on later pages are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.functions.times import parse_plain_time
from quadlake.model import MEETING
from quadlake.operators.combine import skew_join, join_aggregates
from quadlake.operators.ordered import with_row_number
from quadlake.operators.sequences import first_missing
from quadlake.session import materialize
from quadlake.sources.pages import course_request_key, read_pages

# Uppercase tab label that identifies the meeting tool.
MEETING_TOOL_LABEL = "ZOOM"

PAGE_SCHEMA = """struct<result: struct<total: bigint, pageSize: bigint, list: array<struct<
    meetingId: string, hostId: string, startTime: string, status: int>>>>"""


def meeting_pages(response_log: DataFrame) -> DataFrame:
    """Return ``request_key``, ``page`` and the result fields for pages with a non-null result."""
    pages = read_pages(response_log, "meetings", PAGE_SCHEMA).filter(
        F.col("payload.result").isNotNull()
    )
    return pages.select("request_key", "page", "payload.result.*")


def get_expected_page_counts(pages: DataFrame) -> DataFrame:
    """Return ``total`` and ``expected_pages`` for courses with valid pagination data on page 1."""
    first_pages = pages.filter(
        (F.col("page") == 1) & (F.col("total") >= 0) & (F.col("pageSize") > 0)
    )
    return first_pages.selectExpr(
        "request_key", "total", "(total + pageSize - 1) DIV pageSize AS expected_pages"
    )


def get_meeting_courses(placements: DataFrame) -> DataFrame:
    """Return the distinct courses with a meeting tool placement, along with their account IDs."""
    return (
        _filter_meeting_placements(placements)
        .select("course_id", "account_id")
        .distinct()
    )


def course_meetings(placements: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the meetings listed for each course with a meeting tool placement."""
    return _with_meetings(get_meeting_courses(placements), pages)


def build_meeting_records(placements: DataFrame, pages: DataFrame) -> DataFrame:
    """Join meeting tool placements to their course's meetings, with IDs from 0 in listing order."""
    order_by = ["placement_id", "page", "position"]
    meeting_placements = _filter_meeting_placements(placements).select(
        "course_id", "placement_id"
    )
    meetings = _with_meetings(meeting_placements, pages).drop("course_id")
    return with_row_number(meetings, order_by, "id", first=0).select(MEETING.columns)


def compute_page_coverage(pages: DataFrame) -> DataFrame:
    """Compute each course's expected and landed page counts and its first missing page."""
    pages = materialize(pages.withColumn("meetings", F.array_size("list")).drop("list"))
    expected_counts = get_expected_page_counts(pages)
    landed_counts = (
        _filter_expected_pages(pages, expected_counts.drop("total"))
        .groupBy("request_key")
        .agg(
            F.count("*").alias("landed_pages"),
            F.sum("meetings").alias("listed_meetings"),
        )
    )
    first_missing_page = F.when(
        F.col("first_missing") <= F.col("expected_pages"), F.col("first_missing")
    )
    return (
        join_aggregates(expected_counts, ["request_key"], landed_counts)
        .join(first_missing(pages, ["request_key"], "page"), "request_key")
        .select(
            *("request_key", "total", "expected_pages", "landed_pages"),
            first_missing_page.alias("first_missing_page"),
            "listed_meetings",
        )
    )


def _filter_meeting_placements(placements: DataFrame) -> DataFrame:
    return placements.filter(F.upper("label") == MEETING_TOOL_LABEL)


def _with_meetings(parents: DataFrame, pages: DataFrame) -> DataFrame:
    parents_with_counts = parents.select("*", course_request_key()).join(
        get_expected_page_counts(pages), "request_key"
    )
    # A course may have many parent rows and many pages, so repartition before exploding.
    parent_pages = _filter_expected_pages(
        pages, parents_with_counts.drop("total")
    ).repartition(*parents.columns, "page")
    exploded = parent_pages.select(
        *parents.columns, "page", F.posexplode("list").alias("position", "meeting")
    )
    return exploded.select(
        *parents.columns,
        "page",
        "position",
        F.col("meeting.meetingId").alias("meeting_id"),
        F.col("meeting.hostId").alias("host_id"),
        parse_plain_time(F.col("meeting.startTime")).alias("start_time"),
        "meeting.status",
    )


def _filter_expected_pages(pages: DataFrame, expected_counts: DataFrame) -> DataFrame:
    pages_with_counts = skew_join(pages, expected_counts, ["request_key"])
    return pages_with_counts.filter(F.col("page").between(1, F.col("expected_pages")))
