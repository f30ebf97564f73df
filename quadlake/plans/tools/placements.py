"""Tool placements: course navigation tabs that link to an external tool."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.functions.text import digits_id, substring_after_last
from quadlake.model import PLACEMENT
from quadlake.operators.combine import skew_join
from quadlake.operators.dedupe import keep_last
from quadlake.operators.ordered import with_row_number
from quadlake.sources.pages import (
    LISTING_ORDER,
    course_request_key,
    keep_first_per_page,
    parse_usable_responses,
)

# The API sends "hidden" only for hidden tabs, so check for its presence rather than its value.
# The variant type distinguishes an explicit JSON null from a missing field.
PAGE_SCHEMA = "array<struct<id: string, label: string, hidden: variant>>"


def covered_courses(
    course_records: DataFrame, terms: DataFrame, extra_courses: DataFrame
) -> DataFrame:
    """Return published courses in the configured terms plus extra courses, deduplicated by ID."""
    published = course_records.filter(
        F.col("course_id").isNotNull() & F.col("published")
    )
    term_courses = skew_join(
        published, terms.select("term_id"), ["term_id"], "left_semi"
    )
    candidates = term_courses.withColumn("origin", F.lit("term")).unionByName(
        extra_courses.withColumn("origin", F.lit("extra")), allowMissingColumns=True
    )
    # Extra courses have null ordering columns, so records from the listing take precedence.
    return keep_last(candidates, ["course_id"], LISTING_ORDER).select(
        "course_id", "account_id", F.col("name").alias("course_name"), "origin"
    )


def tool_tabs(response_log: DataFrame) -> DataFrame:
    """Return tabs whose ID ends in a numeric tool ID, with their position among course tools."""
    tools = F.filter(
        "payload",
        lambda tab: digits_id(substring_after_last(tab["id"], "_")).isNotNull(),
    )
    pages = keep_first_per_page(
        parse_usable_responses(response_log, "tabs", PAGE_SCHEMA).withColumn(
            "payload", tools
        )
    )
    tabs = pages.select(
        "request_key", "page", F.posexplode("payload").alias("position", "tab")
    )
    return tabs.select(
        *("request_key", "page", "position", "tab.label"),
        digits_id(substring_after_last(F.col("tab.id"), "_")).alias("type_id"),
        F.col("tab.hidden").isNotNull().alias("hidden"),
    )


def placed_tools(
    courses: DataFrame, tabs: DataFrame, tool_types: DataFrame
) -> DataFrame:
    """Return visible tabs of supported tools in the given courses, including duplicates."""
    visible_tabs = tabs.filter(~F.col("hidden"))
    supported_tabs = skew_join(
        visible_tabs, tool_types.select("type_id"), ["type_id"], "left_semi"
    )
    return skew_join(
        supported_tabs, courses.select("*", course_request_key()), ["request_key"]
    )


def assign_placement_ids(placements: DataFrame) -> DataFrame:
    """Assign IDs from 1, with term courses before extra courses and tabs in listing order."""
    order_by = [F.col("origin") == "extra", "course_id", "page", "position"]
    projected = placements.drop("request_key", "hidden")
    return with_row_number(projected, order_by, "placement_id").select(
        PLACEMENT.columns
    )


def build_tool_inventory(tabs: DataFrame, tool_types: DataFrame) -> DataFrame:
    """Return one row per tool found in any course's navigation, including unsupported tools."""
    counts = tabs.groupBy("type_id").agg(
        F.count("*").alias("tabs"),
        F.count_if("hidden").alias("hidden_tabs"),
        F.count_distinct(F.when(~F.col("hidden"), F.col("request_key"))).alias(
            "visible_courses"
        ),
    )
    most_common_labels = (
        tabs.filter(F.col("label").isNotNull())
        .groupBy("type_id", "label")
        .count()
        .groupBy("type_id")
        .agg(
            F.min_by("label", F.struct(-F.col("count"), "label")).alias("common_label")
        )
    )
    supported_types = tool_types.select("type_id", F.lit(True).alias("supported"))
    return (
        counts.join(most_common_labels, "type_id", "left")
        .join(supported_types, "type_id", "left")
        .select(
            F.col("type_id").alias("tool_id"),
            F.col("supported").isNotNull().alias("supported"),
            *("tabs", "hidden_tabs", "visible_courses", "common_label"),
        )
    )


def check_tool_type_deletions(
    tool_types: DataFrame, placements: DataFrame
) -> DataFrame:
    """Mark each tool type as blocked if any placement references it, or deletable otherwise."""
    usage = placements.groupBy("type_id").agg(
        F.count("*").alias("placements"),
        F.count_distinct("course_id").alias("courses"),
        F.min("placement_id").alias("first_placement_id"),
    )
    return (
        tool_types.select("type_id", "description")
        .join(usage, "type_id", "left")
        .fillna(0, ["placements", "courses"])
        .withColumn(
            "verdict", F.when(F.col("placements") > 0, "blocked").otherwise("deletable")
        )
    )
