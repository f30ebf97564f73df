"""Queries for video starts, media items and course links over a folder of landed tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quadlake.plans.gathered import StagingTables
from quadlake.plans.media import items, links, starts
from quadlake.settings import DEFAULT_LOAD_TIMES, DEFAULTS, Settings


def media_started_hourly(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count video starts per course and UTC hour, from the default watermark up to the run date."""
    return StagingTables(spark, folder, settings).hourly


def media_event_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events by day and outcome: counted as a video start, or the reason for exclusion."""
    events = StagingTables(spark, folder).landed("media_events")
    return starts.count_event_outcomes(events, settings.media, settings.run_time)


def late_start_loss(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    load_times: Sequence[datetime] = DEFAULT_LOAD_TIMES,
) -> DataFrame:
    """Count the late-arriving starts that watermark-based incremental loads miss, per day."""
    counted_starts = StagingTables(spark, folder, settings).counted_starts
    return starts.audit_late_arrivals(
        counted_starts, settings.media.default_mark, load_times
    )


def media_created(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per media item, taken from its first delivery."""
    return StagingTables(spark, folder).media


def media_keyset_pages(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split media created since the default watermark into pages of 500, with keyset cursors."""
    entries = StagingTables(spark, folder).landed("media_entries")
    return items.paginate_by_keyset(
        items.filter_created_since(entries, settings.media.default_mark)
    )


def media_course_links(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct links between media and courses."""
    return StagingTables(spark, folder, settings).links


def media_category_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count category paths by week and outcome: linked to a course, or the reason for exclusion."""
    return links.count_path_outcomes(
        StagingTables(spark, folder, settings).category_paths, settings.media
    )


def shared_media_course_groups(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group courses that share videos, to show the impact of archiving a course."""
    return links.group_courses_by_shared_media(
        StagingTables(spark, folder, settings).link_records
    )
