"""Extract video starts from the event store. Redelivered events are counted, not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.json_text import parse_json_if_valid
from quadlake.functions.text import signed_integer
from quadlake.functions.times import hour_text, utc_literal
from quadlake.session import materialize
from quadlake.settings import MediaRules, start_of_day

# The type and action of a video start event, and the payload fields for its course and viewer.
EVENT_TYPE = "MediaEvent"
START_ACTION = "Started"
_COURSE_FIELD = "object: struct<extensions: struct<`kaf:course_id`: string>>"
_VIEWER_FIELD = "actor: struct<id: string>"
_COURSE_ID_PATH = "parsed.object.extensions.`kaf:course_id`"


def event_date() -> Column:
    """Return the UTC date of an event."""
    return F.col("event_time").cast("date").alias("event_date")


def is_in_load_window(watermark: datetime, run_time: datetime) -> Column:
    """Check whether an event is strictly between ``watermark`` and the start of the run date."""
    event_time = F.col("event_time")
    return (event_time > utc_literal(watermark)) & (
        event_time < utc_literal(start_of_day(run_time))
    )


def is_visible_to_load(watermark: datetime, run_time: datetime) -> Column:
    """Check whether an event is in the load window and had been stored by ``run_time``."""
    return is_in_load_window(watermark, run_time) & (
        F.col("stored_at") <= utc_literal(run_time)
    )


def prune_to_load_window(
    events: DataFrame, watermark: datetime, run_time: datetime
) -> DataFrame:
    """Prune partitions outside the load window if the events are partitioned by ``event_date``.

    Spark doesn't skip Parquet row groups for TIMESTAMP_NTZ filters, so a nightly load relies on
    partition pruning to avoid a full table scan.
    """
    if "event_date" not in events.columns:
        return events
    start_date = F.lit(start_of_day(watermark).date())
    run_date = F.lit(start_of_day(run_time).date())
    return events.filter(
        (F.col("event_date") >= start_date) & (F.col("event_date") < run_date)
    )


def prune_loaded_partitions(events: DataFrame, last_load_time: datetime) -> DataFrame:
    """Prune the landed event partitions that the load at ``last_load_time`` fully processed.

    That load covered all events except those dated on or after its run date or stored after it ran.
    """
    if not {"event_date", "stored_date"} <= set(events.columns):
        return events
    last_load_date = F.lit(start_of_day(last_load_time).date())
    return events.filter(F.greatest("event_date", "stored_date") >= last_load_date)


def video_starts(
    events: DataFrame, rules: MediaRules, with_viewer: bool = False
) -> DataFrame:
    """Extract video starts with a valid course ID from batch or streaming events.

    Timestamp filters are pushed down to the scan, and JSON is parsed only for events that pass
    the app, type and action filters.
    """
    schema_fields, viewer_cols = _COURSE_FIELD, []
    if with_viewer:
        schema_fields = f"{schema_fields}, {_VIEWER_FIELD}"
        viewer_cols = [F.col("parsed.actor.id").alias("viewer")]
    parsed = F.explode(parse_json_if_valid(F.col("event"), f"struct<{schema_fields}>"))
    course_id = signed_integer(F.col(_COURSE_ID_PATH)).alias("course_id")
    return (
        events.filter(_is_from_player(rules) & _is_start())
        .withColumn("parsed", parsed)
        .select(
            "event_time",
            "stored_at",
            course_id,
            F.col("object_id").alias("media_id"),
            *viewer_cols,
        )
        .filter(F.col("course_id").isNotNull())
    )


def count_hourly_starts(
    starts: DataFrame, hour_window: Column | None = None
) -> DataFrame:
    """Compute the start count and latest event time per course and UTC hour.

    Streaming callers pass their watermarked window as ``hour_window``.
    """
    hour_keys = (
        [event_date(), F.hour("event_time")] if hour_window is None else [hour_window]
    )
    hourly_counts = starts.groupBy(*hour_keys, "course_id").agg(
        F.max("event_time").alias("event_time_utc_latest"),
        F.count("*").alias("event_count"),
    )
    return hourly_counts.select(
        hour_text(F.col("event_time_utc_latest")).alias("event_hour_utc"),
        *("course_id", "event_time_utc_latest", "event_count"),
    )


def hourly_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial counts for the same hour and course."""
    return [
        F.max("event_time_utc_latest").alias("event_time_utc_latest"),
        F.sum("event_count").alias("event_count"),
    ]


def count_event_outcomes(
    events: DataFrame, rules: MediaRules, run_time: datetime
) -> DataFrame:
    """Count events by day and outcome: counted as a start, or the first check that failed."""
    is_candidate = _is_from_player(rules) & _is_start()
    payloads = F.when(
        is_candidate, parse_json_if_valid(F.col("event"), f"struct<{_COURSE_FIELD}>")
    )
    parsed_events = events.select(
        "*", F.posexplode_outer(payloads).alias("value_index", "parsed")
    )
    outcome = (
        F.when(~_is_from_player(rules).eqNullSafe(True), "other_app")
        .when(~_is_start().eqNullSafe(True), "other_action")
        .when(F.isnull("value_index"), "bad_json")
        .when(F.isnull(_COURSE_ID_PATH), "no_course")
        .when(signed_integer(F.col(_COURSE_ID_PATH)).isNull(), "bad_course")
        .when(~is_in_load_window(rules.default_mark, run_time), "out_of_period")
        .otherwise("counted")
    )
    return parsed_events.groupBy(event_date(), outcome.alias("outcome")).agg(
        F.count("*").alias("row_count"), F.count_distinct("event_id").alias("event_ids")
    )


def audit_late_arrivals(
    starts: DataFrame, default_watermark: datetime, load_times: Sequence[datetime]
) -> DataFrame:
    """Count loaded, pending and lost starts per day for incremental loads run at ``load_times``.

    Each load advances the watermark to the latest start visible to it, so all watermarks can be
    computed in a single pass.
    """
    starts = materialize(starts.select("event_time", "stored_at", "course_id"))
    event_time = F.col("event_time")
    max_event_times = starts.agg(
        *(
            F.max(F.when(is_visible_to_load(default_watermark, run_time), event_time))
            for run_time in load_times
        )
    ).first()
    watermarks = list(
        accumulate(
            (max_time or default_watermark for max_time in (None, *max_event_times)),
            max,
        )
    )
    is_loaded = F.lit(False)
    for watermark, run_time in zip(watermarks, load_times):
        is_loaded |= is_visible_to_load(watermark, run_time)
    load_status = F.when(is_loaded, "loaded").when(
        event_time > utc_literal(watermarks[-1]), "pending"
    )
    classified_starts = starts.select(
        event_date(), "course_id", load_status.otherwise("lost").alias("fate")
    )
    return classified_starts.groupBy("event_date").agg(
        F.count("*").alias("starts"),
        *(
            F.count_if(F.col("fate") == status).alias(status)
            for status in ("loaded", "pending", "lost")
        ),
        F.count_distinct(F.when(F.col("fate") == "lost", F.col("course_id"))).alias(
            "lost_courses"
        ),
    )


def _is_from_player(rules: MediaRules) -> Column:
    return F.col("ed_app").isin(*rules.apps)


def _is_start() -> Column:
    return (F.col("type") == EVENT_TYPE) & (F.col("action") == START_ACTION)
