"""API response health metrics. Log rows that share a ``response_id`` count as one attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.json_text import is_empty_json, is_json
from quadlake.functions.text import digits_id, last_path_segment
from quadlake.operators.combine import skew_join
from quadlake.plans.catalog.usage import extract_activity_course_id
from quadlake.session import materialize
from quadlake.sources.pages import LISTING_KEY, PAGE_KEY, STATUS_OK, is_usable


def classify_attempts(log: DataFrame) -> DataFrame:
    """Deduplicate attempts, replacing each body with its length and a ``usable`` flag."""
    return log.select(
        *PAGE_KEY,
        *("response_id", "requested_at", "status"),
        F.length("body").cast("bigint").alias("body_length"),
        is_usable().alias("usable"),
    ).distinct()


def get_accepted_responses(log: DataFrame) -> DataFrame:
    """Return each page's first usable response, counting earlier failures and later successes."""
    attempts = materialize(classify_attempts(log))
    first_response = F.min(
        F.struct("response_id", "requested_at", "body_length")
    ).alias("first")
    accepted = attempts.filter("usable").groupBy(*PAGE_KEY).agg(first_response)
    is_later = F.col("response_id") > F.col("first.response_id")
    is_earlier = F.col("response_id") < F.col("first.response_id")
    return (
        skew_join(attempts, accepted, PAGE_KEY)
        .groupBy(*PAGE_KEY, "first")
        .agg(
            F.count_if(is_earlier).alias("failures_before"),
            F.count_if(is_later & F.col("usable")).alias("later_usable"),
        )
        .select(*PAGE_KEY, "first.*", "failures_before", "later_usable")
    )


def count_attempt_outcomes(log: DataFrame) -> DataFrame:
    """Count attempts by source, status and outcome (bad_status, bad_json, empty or ok)."""
    outcome = (
        F.when(F.col("status") != STATUS_OK, "bad_status")
        .when(~is_json(F.col("body")), "bad_json")
        .when(is_empty_json(F.col("body")), "empty")
        .otherwise("ok")
    )
    classified = log.select(
        "source", "status", "response_id", "request_key", outcome.alias("outcome")
    )
    attempts = classified.groupBy(*classified.columns).count()
    return attempts.groupBy("source", "status", "outcome").agg(
        F.count("*").alias("attempts"),
        F.sum("count").alias("landed_rows"),
        F.count_distinct("request_key").alias("request_keys"),
    )


def count_attempts_by_url_course(log: DataFrame) -> DataFrame:
    """Count activity and audit attempts by the course id in the URL (null if there is none)."""
    audit_course_id = digits_id(last_path_segment(F.col("url")))
    course_id = F.when(
        F.col("source") == "activity", extract_activity_course_id()
    ).otherwise(audit_course_id)
    attempts = log.filter(F.col("source").isin("activity", "audit")).select(
        *("source", "response_id", "requested_at"),
        course_id.alias("course_id"),
        is_usable().alias("usable"),
    )
    return (
        attempts.distinct()
        .groupBy("source", "course_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~F.col("usable")).alias("failures"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def aggregate_page_states(attempts: DataFrame) -> DataFrame:
    """Return each page's attempt count, success flag, and latest response id, status and time."""
    attempt_states = attempts.withColumns(
        {"attempts": F.lit(1), "good": F.col("usable")}
    )
    return attempt_states.groupBy(*PAGE_KEY).agg(*page_state_merge_aggregates())


def page_state_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge multiple state rows for the same page."""
    return [
        F.sum("attempts").alias("attempts"),
        F.bool_or("good").alias("good"),
        F.max("response_id").alias("response_id"),
        *(
            F.max_by(name, "response_id").alias(name)
            for name in ("status", "requested_at")
        ),
    ]


def aggregate_listing_states(page_states: DataFrame) -> DataFrame:
    """Aggregate page states by source and request key, counting successful and failing pages."""
    return page_states.groupBy(*LISTING_KEY).agg(
        F.sum("attempts").alias("attempts"),
        F.count_if("good").alias("good_pages"),
        F.count_if(~F.col("good")).alias("failing_pages"),
        F.max_by("status", "response_id").alias("last_status"),
        F.max_by("requested_at", "response_id").alias("last_requested_at"),
    )
