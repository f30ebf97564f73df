"""Pagination logic: derive the next page URL or the terminal state of a listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.plans.catalog.enrollments import build_page_schema

# Terminal states in which all required data has been fetched from a listing.
SUCCESS_END_STATES = ("complete", "found")

_PAGE_INFO = build_page_schema(
    "pageInfo: struct<endCursor: string, hasNextPage: boolean>"
)
_EVENT_TYPES = "struct<events: array<struct<event_type: string>>>"


def set_query_parameter(url: Column, name: str, value: Column) -> Column:
    """Append ``name=value`` to the query string of ``url``, replacing any existing value."""
    base_url = F.regexp_replace(url, rf"(?<=[?&]){name}=[^&]*&|[?&]{name}=[^&]*\z", "")
    return F.concat(
        base_url,
        F.when(base_url.contains("?"), "&").otherwise("?"),
        F.lit(f"{name}="),
        value,
    )


def with_continuation(attempts: DataFrame) -> DataFrame:
    """Set either ``follow_url`` (next page) or ``ending`` (terminal state) on each usable attempt.

    The next page comes from ``next_url`` or, for enrollments, from adding the page's cursor to
    ``request_url``. The terminal state is ``complete`` at the last page; ``found`` at an audit
    log's first publication event, which is the most recent; ``foreign_link`` if ``link_withheld``
    flags a link to another site; or ``cut_off`` if more pages are reported without a link or cursor.
    """

    def parse_body(source: str, schema: str) -> Column:
        return F.when(
            F.col("usable") & (F.col("source") == source), F.from_json("body", schema)
        )

    connection = parse_body("enrollments", _PAGE_INFO)["data"]["course"][
        "enrollmentsConnection"
    ]
    temp_columns = {
        "_info": connection["pageInfo"],
        "_events": parse_body("audit", _EVENT_TYPES)["events"],
    }
    has_next_page = F.col("_info.hasNextPage")
    cursor_url = set_query_parameter(
        F.col("request_url"), "after", F.url_encode("_info.endCursor")
    )
    next_page_url = F.coalesce("next_url", F.when(has_next_page, cursor_url))
    end_state = (
        F.when(~F.col("usable"), None)
        .when(F.array_contains("_events.event_type", "published"), "found")
        .when((F.col("source") == "audit") & F.isnull("_events"), "complete")
        .when(next_page_url.isNotNull(), None)
        .when(F.col("link_withheld"), "foreign_link")
        .when(has_next_page, "cut_off")
        .otherwise("complete")
    )
    return (
        attempts.withColumns(temp_columns)
        .withColumn("ending", end_state)
        .withColumn(
            "follow_url", F.when(F.col("usable") & F.isnull("ending"), next_page_url)
        )
        .drop(*temp_columns)
    )
