"""Daily views and participations per course, parsed from the activity pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.text import digits_id, extract_segment_after
from quadlake.functions.times import parse_dates
from quadlake.model import USAGE
from quadlake.operators.combine import skew_join
from quadlake.operators.dedupe import find_duplicate_keys
from quadlake.sources.pages import answered, keep_first_per_page, parse_usable_responses

PAGE_SCHEMA = "array<struct<date: string, views: bigint, participations: bigint>>"


def extract_activity_course_id() -> Column:
    """Extract the course ID from the activity ``url``, since the response body omits it."""
    return digits_id(extract_segment_after(F.col("url"), "courses/")).alias("course_id")


def activity_pages(log: DataFrame) -> DataFrame:
    """Return each page's ``request_key``, ``course_id`` (if in the URL) and typed daily activity.

    Daily activity is stored as three parallel arrays, which produce far less shuffle data than an
    array of structs. ``plain`` flags the common case: the page is the only one for its course and
    has no duplicate dates.
    """
    parsed = parse_usable_responses(log, "activity", PAGE_SCHEMA).select(
        *("request_key", "page", "response_id"),
        extract_activity_course_id(),
        parse_dates(F.col("payload.date")).alias("usage_date"),
        *("payload.views", "payload.participations"),
    )
    has_unique_dates = F.array_size(F.array_distinct("usage_date")) == F.array_size(
        "usage_date"
    )
    multi_page_courses = _find_multi_page_courses(log)
    return skew_join(
        keep_first_per_page(parsed), multi_page_courses, ["course_id"], "left"
    ).select(
        "request_key",
        *USAGE.columns,
        (F.isnull("pages") & has_unique_dates).alias("plain"),
    )


def zip_daily_activity() -> Column:
    """Zip a page's parallel arrays into one array of daily activity structs."""
    return F.arrays_zip("usage_date", "views", "participations")


def usage_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per reported day, keeping duplicates and null course IDs."""
    return pages.select("course_id", F.inline(zip_daily_activity()), "plain")


def deduplicate_daily_usage(records: DataFrame) -> DataFrame:
    """Drop exact duplicates and rows without a course ID. Conflicting counts for a day are kept.

    Rows from ``plain`` pages are already unique, so they bypass the shuffle. This also keeps them
    colocated for downstream aggregations by course.
    """
    valid_records = records.filter(F.col("course_id").isNotNull())
    possible_duplicates = valid_records.filter(~F.col("plain")).drop("plain")
    return (
        valid_records.filter("plain")
        .drop("plain")
        .union(possible_duplicates.distinct())
    )


def aggregate_course_usage(usage: DataFrame) -> DataFrame:
    """Sum ``views`` and ``participations`` per course, including rows with a null date."""
    return usage.groupBy("course_id").agg(
        F.sum("views").alias("views"), F.sum("participations").alias("participations")
    )


def find_duplicate_course_days(records: DataFrame) -> DataFrame:
    """Return duplicate (course, date) pairs, whether their counts are identical or conflicting."""
    key_cols = ["course_id", "usage_date"]
    view_aggs = [F.min("views").alias("min_views"), F.max("views").alias("max_views")]
    candidates = (
        records.filter(~F.col("plain")).select(USAGE.columns).dropna(subset=key_cols)
    )
    return find_duplicate_keys(candidates, key_cols, *view_aggs).select(
        *key_cols,
        F.col("records").alias("elements"),
        "versions",
        (F.col("records") - F.col("versions")).alias("extra_copies"),
        "min_views",
        "max_views",
    )


def _find_multi_page_courses(log: DataFrame) -> DataFrame:
    """Return courses with more than one activity page.

    Response bodies are not read, so the count may include unusable pages.
    """
    page_counts = (
        answered(log, "activity")
        .groupBy(extract_activity_course_id())
        .agg(F.count_distinct("request_key", "page").alias("pages"))
    )
    return page_counts.filter(F.col("pages") > 1)
