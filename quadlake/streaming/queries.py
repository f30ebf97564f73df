"""Queries that replay a landed table through a streaming job and read its scratch store output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.model import LINK
from quadlake.settings import DEFAULTS, Settings
from quadlake.sinks.store import TableStore
from quadlake.sources.landed import read_landed
from quadlake.streaming import responses, video
from quadlake.streaming.replay import replay, replay_in_order
from quadlake.streaming.sink import run_available_now


def stream_media_started_hourly(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return hourly video starts per course, aggregated from the stream including late events."""
    store = TableStore.in_scratch(spark)
    run_available_now(
        video.keep_hours_current(
            replay(spark, folder, "media_events"), store, settings.media
        )
    )
    return store.read(video.LIVE_HOURLY)


def stream_closed_hours(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the counts appended as each hourly window closed. Open windows produce no rows."""
    store = TableStore.in_scratch(spark)
    for events in replay_in_order(spark, folder, "media_events", "event_time"):
        run_available_now(video.append_closed_hours(events, store, settings.media))
    return store.read(video.CLOSED_HOURLY)


def stream_starts_by_account(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily video starts per account by joining the stream to the stored course table."""
    store = TableStore.in_scratch(spark)
    courses = read_landed(spark, folder, "stored_courses")
    events = replay(spark, folder, "media_events")
    run_available_now(
        video.keep_account_days_current(events, courses, store, settings.media)
    )
    return store.read(video.ACCOUNT_DAY)


def stream_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the event stream and count the stored events by date, type and action."""
    store = TableStore.in_scratch(spark)
    run_available_now(
        video.store_events_once(replay(spark, folder, "media_events"), store)
    )
    return (
        store.read(video.CLEAN_EVENT)
        .groupBy("event_date", "type", "action")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("object_id").alias("media"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def stream_media_links(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the media-course links, each inserted when first seen in the entry stream."""
    store = TableStore.in_scratch(spark)
    run_available_now(
        video.add_new_links(
            replay(spark, folder, "media_entries"), store, settings.media
        )
    )
    return store.read(LINK).select(*LINK.key)


def stream_enrollment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each enrollment, regardless of page arrival order."""
    store = TableStore.in_scratch(spark)
    run_available_now(
        responses.keep_enrollments_current(replay(spark, folder, "response_log"), store)
    )
    return store.read(responses.LIVE_ENROLLMENT).drop("position")


def stream_fetch_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of successful and still-failing pages per request key."""
    store = TableStore.in_scratch(spark)
    run_available_now(
        responses.track_fetch_state(replay(spark, folder, "response_log"), store)
    )
    return store.read(responses.FETCH_STATE)
