"""Parse typed pages from the response log, which has one row per request attempt.

A response is usable if its status is 200 and its body is exactly one valid JSON value. If a page
has multiple usable responses, the earliest is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.json_text import is_json, parse_json_if_valid
from quadlake.operators.dedupe import keep_first

STATUS_OK = 200

LISTING_KEY = ("source", "request_key")
PAGE_KEY = (*LISTING_KEY, "page")

# Sort order that defines the "first" and "last" records of a listing.
LISTING_ORDER = ("response_id", "position")


def is_usable() -> Column:
    """Return a predicate that is true for usable response log rows. It is never null."""
    return (F.col("status") == STATUS_OK) & is_json(F.col("body"))


def course_request_key() -> Column:
    """Derive the request key for a course's pages from ``course_id``."""
    return F.col("course_id").cast("string").alias("request_key")


def answered(response_log: DataFrame, source: str) -> DataFrame:
    """Return the responses for ``source`` with status 200, without validating the body."""
    return response_log.filter(
        (F.col("source") == source) & (F.col("status") == STATUS_OK)
    )


def parse_usable_responses(
    response_log: DataFrame, source: str, schema: str
) -> DataFrame:
    """Parse each usable response body for ``source`` into ``payload``, keeping duplicates."""
    payload = F.explode(parse_json_if_valid(F.col("body"), schema)).alias("payload")
    return answered(response_log, source).select(
        "request_key", "page", "response_id", "requested_at", "url", "next_url", payload
    )


def keep_first_per_page(responses: DataFrame) -> DataFrame:
    """Deduplicate a single source's usable responses, keeping the earliest for each page."""
    return keep_first(responses, ("request_key", "page"), ("response_id",))


def read_pages(response_log: DataFrame, source: str, schema: str) -> DataFrame:
    """Return the earliest usable response per page of ``source``, parsed into ``payload``.

    Bodies are parsed before deduplication, so only the fields in ``schema`` are shuffled.
    """
    return keep_first_per_page(parse_usable_responses(response_log, source, schema))
