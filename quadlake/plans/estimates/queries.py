"""Approximate aggregation, forecasting and clustering queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadlake.plans.dashboards.technology import with_usage_metrics
from quadlake.plans.estimates import clusters, forecast, sketches
from quadlake.plans.gathered import StagingTables
from quadlake.plans.media.starts import video_starts
from quadlake.settings import DEFAULTS, Settings, start_of_day

NUM_USAGE_CLUSTERS = 5
USAGE_METRIC_COLUMNS = ("views", "participations", "starts", "meetings")


def approx_weekly_viewers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate weekly and cumulative distinct video viewers per course, to within 5%."""
    events = StagingTables(spark, folder).landed("media_events")
    return sketches.estimate_weekly_viewers(
        video_starts(events, settings.media, with_viewer=True)
    )


def approx_student_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct students by term, by account, by both and overall, to within 5%."""
    staging = StagingTables(spark, folder)
    return sketches.estimate_student_reach(staging.students, staging.courses)


def approx_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily ingestion latency, which indicates how long to wait for late events."""
    return sketches.estimate_arrival_delays(
        StagingTables(spark, folder).landed("media_events")
    )


def approx_most_started_media(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the videos that account for at least 0.2% of all starts."""
    return sketches.find_frequent_media(StagingTables(spark, folder, settings).starts)


def course_views_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each course's views on the run date, training on earlier usage of all courses."""
    run_date = start_of_day(settings.run_time).date()
    return forecast.forecast_views(StagingTables(spark, folder).usage, run_date)


def course_usage_clusters(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group courses into five clusters by site activity, video starts and meetings."""
    staging = StagingTables(spark, folder, settings)
    usage_metrics = with_usage_metrics(
        staging.courses, staging.usage, staging.counted_starts, staging.course_meetings
    )
    return clusters.with_clusters(
        usage_metrics.select("course_id", *USAGE_METRIC_COLUMNS),
        USAGE_METRIC_COLUMNS,
        NUM_USAGE_CLUSTERS,
    )
