"""Summaries of job output, read from consistent snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake import model
from quadlake.jobs.fetch import FETCH_ATTEMPT
from quadlake.jobs.runner import JOBS
from quadlake.operators.combine import skew_join, union_all, join_aggregates
from quadlake.plans.catalog.publication import get_stored_publication_dates
from quadlake.sinks.export import CsvExport
from quadlake.sinks.store import Snapshot
from quadlake.sources.pages import course_request_key
from quadlake.sources.web import STATUS_NO_RESPONSE


def summarize_courses(snapshot: Snapshot) -> DataFrame:
    """Return each course with its term and account names, and its enrollment and usage totals."""
    sis_flags = snapshot.read(model.SECTION).select(
        "section_id", F.isnotnull("sis_id").alias("known")
    )
    section_counts = (
        snapshot.read(model.ENROLLMENT).groupBy("course_id", "section_id").count()
    )
    enrollment_stats = (
        skew_join(section_counts, sis_flags, ["section_id"], "left")
        .groupBy("course_id")
        .agg(
            F.sum("count").alias("enrollments"),
            F.count("*").alias("sections"),
            F.count_if("known").alias("sis_sections"),
        )
    )
    usage_stats = (
        snapshot.read(model.NUMBERED_USAGE)
        .groupBy("course_id")
        .agg(F.count("*").alias("usage_rows"), F.sum("views").alias("views"))
    )
    courses = snapshot.read(model.COURSE)
    for parent in model.COURSE.parents:
        parent_names = snapshot.read(parent).select(
            *parent.key, F.col("name").alias(f"{parent.name}_name")
        )
        courses = skew_join(courses, parent_names, parent.key, "left")
    course_details = courses.select(
        "course_id", "name", "term_name", "account_name", "published_at"
    )
    return join_aggregates(course_details, ["course_id"], enrollment_stats, usage_stats)


def summarize_fetched_courses(
    before: Snapshot, after: Snapshot, responses: Snapshot
) -> DataFrame:
    """Return each loaded course with the source of its publication date and audit response count."""
    is_audit_response = (F.col("source") == "audit") & (
        F.col("status") != STATUS_NO_RESPONSE
    )
    audit_counts = (
        responses.read(FETCH_ATTEMPT)
        .filter(is_audit_response)
        .groupBy("request_key")
        .count()
    )
    courses = summarize_courses(after).select("*", course_request_key())
    courses = courses.join(
        get_stored_publication_dates(before.read(model.COURSE)), "course_id", "left"
    )
    origin = F.when(F.isnotnull("stored_at"), "stored").when(
        F.isnotnull("published_at"), "audit"
    )
    return join_aggregates(courses, ["request_key"], audit_counts).select(
        "course_id",
        origin.otherwise("none").alias("origin"),
        F.col("count").alias("audit_attempts"),
        *("published_at", "account_name", "enrollments", "sis_sections", "views"),
    )


def summarize_placements(snapshot: Snapshot) -> DataFrame:
    """Return each placement with its meeting count, distinct host count and latest meeting start."""
    meeting_stats = (
        snapshot.read(model.MEETING)
        .groupBy("placement_id")
        .agg(
            F.count("*").alias("meetings"),
            F.count_distinct("host_id").alias("hosts"),
            F.max("start_time").alias("last_meeting_at"),
        )
    )
    placements = snapshot.read(model.PLACEMENT).drop("label")
    return placements.join(meeting_stats, "placement_id", "left").fillna(
        0, ["meetings", "hosts"]
    )


def summarize_media(snapshot: Snapshot) -> DataFrame:
    """Return each media item with its link count."""
    link_counts = (
        snapshot.read(model.LINK).groupBy("media_id").agg(F.count("*").alias("links"))
    )
    return join_aggregates(snapshot.read(model.MEDIA), ["media_id"], link_counts)


def summarize_video_usage(snapshot: Snapshot) -> DataFrame:
    """Return video start and media link totals for each course that has either."""
    start_stats = (
        snapshot.read(model.HOURLY)
        .groupBy("course_id")
        .agg(
            F.count("*").alias("hourly_rows"),
            F.sum("event_count").alias("starts"),
            F.max("event_time_utc_latest").alias("last_start_at"),
        )
    )
    link_counts = snapshot.read(model.LINK).groupBy("course_id", "media_id").count()
    media_stats = (
        skew_join(link_counts, snapshot.read(model.MEDIA), ["media_id"], "left")
        .groupBy("course_id")
        .agg(
            F.sum("count").alias("links"),
            F.count("*").alias("media"),
            F.sum("duration").alias("media_seconds"),
        )
    )
    return start_stats.join(media_stats, "course_id", "full").fillna(0)


def summarize_landed_events(events: DataFrame) -> DataFrame:
    """Aggregate the landed events by event date and run."""
    return events.groupBy("event_date", "run").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_ids"),
        F.sum(F.zeroifnull(F.length("event"))).alias("event_length"),
        F.max("stored_at").alias("last_stored_at"),
    )


def summarize_source_statuses(snapshot: Snapshot) -> DataFrame:
    """Return each source status with its job name and the total row count of the job's tables."""
    row_counts_by_job = F.create_map(
        *(
            F.lit(value)
            for name, job in JOBS.items()
            for value in (name, sum(map(snapshot.row_count, job.tables)))
        )
    )
    return (
        snapshot.read(model.SOURCE_STATUS)
        .join(snapshot.read(model.JOB_RUN), "job_run_id")
        .select(
            *("job_run_id", "source_name", "job_name", "data_updated_at"),
            row_counts_by_job[F.col("job_name")].cast("bigint").alias("job_rows"),
        )
    )


def compute_table_stats(export: CsvExport, tables: Sequence[model.Table]) -> DataFrame:
    """Compute each table's row count, null count and total string length, for reconciliation."""

    def compute_stats(table: model.Table) -> DataFrame:
        string_columns = [
            field.name for field in table.fields if field.type == "string"
        ]
        return export.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            _added([F.count_if(F.isnull(name)) for name in table.columns]).alias(
                "null_cells"
            ),
            _added([F.sum(F.length(name)) for name in string_columns]).alias(
                "text_length"
            ),
        )

    return union_all(map(compute_stats, tables))


def count_deleted_rows(
    before: Snapshot, after: Snapshot, parent_columns: Mapping[model.Table, str]
) -> DataFrame:
    """Count each table's rows deleted between two snapshots and its remaining distinct parents."""
    return union_all(
        after.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(before.row_count(table)).cast("bigint").alias("rows_before"),
            (before.row_count(table) - F.count("*")).alias("rows_deleted"),
            F.count("*").alias("rows_after"),
            F.count_distinct(column).alias("parents_after"),
        )
        for table, column in parent_columns.items()
    )


def _added(totals: Sequence[Column]) -> Column:
    return sum((F.zeroifnull(total) for total in totals), F.lit(0).cast("bigint"))
