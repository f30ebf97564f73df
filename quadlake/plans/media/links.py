"""Extract links between media and courses from the category paths of media entries.

A course's path is ``<root>>site>channels>COURSE_ID``. It ends with ``>InContext`` if the item is
embedded in a course page rather than listed in the course gallery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.text import digits_id
from quadlake.functions.times import week_start
from quadlake.model import LINK
from quadlake.operators.combine import skew_join
from quadlake.operators.graph import connected_components
from quadlake.session import materialize
from quadlake.settings import MediaRules

EMBEDDED_SUFFIX = ">InContext"


def category_paths(entries: DataFrame, rules: MediaRules) -> DataFrame:
    """Explode comma-separated categories into one row per ``path`` and parse its ``course_id``.

    Null categories are treated as a single empty path.
    """
    paths = F.split(F.coalesce("categories", F.lit("")), ",")
    path_suffix = F.substr(F.col("path"), F.lit(len(rules.course_prefix) + 1))
    course_id = F.when(
        _is_course_path(rules), digits_id(F.substring_index(path_suffix, ">", 1))
    )
    return entries.select(
        "delivery_id", "fetched_at", "media_id", F.explode(paths).alias("path")
    ).withColumn("course_id", course_id)


def link_records(paths: DataFrame) -> DataFrame:
    """Return a link and its ``delivery_id`` for each path with a course ID, keeping duplicates."""
    in_context = F.col("path").endswith(EMBEDDED_SUFFIX).alias("in_context")
    course_paths = paths.filter(F.col("course_id").isNotNull())
    return course_paths.select("media_id", "course_id", in_context, "delivery_id")


def deduplicate_links(records: DataFrame) -> DataFrame:
    """Deduplicate links, keeping the earliest ``delivery_id`` for each."""
    return records.groupBy(*LINK.key).agg(F.min("delivery_id").alias("delivery_id"))


def find_invalid_course_paths(paths: DataFrame, rules: MediaRules) -> DataFrame:
    """Return course paths whose course ID is missing or malformed, such as a word or a hash."""
    invalid_paths = paths.filter(_is_course_path(rules) & F.isnull("course_id"))
    return invalid_paths.select("delivery_id", "media_id", "path")


def count_path_outcomes(paths: DataFrame, rules: MediaRules) -> DataFrame:
    """Count paths by delivery week and outcome: linked, or the reason for exclusion."""
    outcome = (
        F.when(F.col("path") == "", "empty")
        .when(~_is_course_path(rules), "other_tree")
        .when(F.isnull("course_id"), "invalid_id")
        .otherwise("linked")
    )
    week = week_start(F.col("fetched_at")).alias("week_start")
    return paths.groupBy(week, outcome.alias("outcome")).agg(
        F.count("*").alias("pieces"), F.count_distinct("media_id").alias("media")
    )


def group_courses_by_shared_media(links: DataFrame) -> DataFrame:
    """Assign each linked course to its connected component in the graph of shared media.

    Each item connects its courses to the one with the lowest ID instead of pairwise, so the edge
    count is linear rather than quadratic in the number of courses that share it.
    """
    pairs = materialize(links.select("media_id", "course_id").distinct())
    anchors = pairs.groupBy("media_id").agg(F.min("course_id").alias("anchor"))
    edges = materialize(
        skew_join(pairs, anchors, ["media_id"]).groupBy("course_id", "anchor").count()
    )
    components = connected_components(edges.select("course_id", "anchor"))
    anchor_media_count = F.when(
        F.col("course_id") == F.col("anchor"), F.col("count")
    ).otherwise(0)
    group_members = (
        edges.groupBy("course_id")
        .agg(F.sum(anchor_media_count).alias("media"))
        .join(components.withColumnRenamed("node", "course_id"), "course_id", "left")
        .select(
            "course_id", F.coalesce("component", "course_id").alias("group_id"), "media"
        )
    )
    group_sizes = group_members.groupBy("group_id").agg(
        F.count("*").alias("group_courses"), F.sum("media").alias("group_media")
    )
    return skew_join(group_members.drop("media"), group_sizes, ["group_id"])


def _is_course_path(rules: MediaRules) -> Column:
    return F.col("path").startswith(rules.course_prefix)
