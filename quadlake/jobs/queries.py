"""Dry runs of the jobs: each runs against an empty scratch store and reads the result back.

They preview a job's output for a directory of landed tables without touching the live tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake import model
from quadlake.functions.times import utc_literal
from quadlake.jobs import (
    catalog,
    landing,
    media,
    migration,
    readback,
    retention,
    run_log,
    runner,
    tools,
)
from quadlake.jobs.drills import run_until_written
from quadlake.jobs.loading import replace_all
from quadlake.operators.constraints import conform_to_schema, count_violations
from quadlake.plans.gathered import StagingTables
from quadlake.settings import (
    DEFAULT_LOAD_TIMES,
    DEFAULTS,
    MediaRules,
    Settings,
    start_of_day,
)
from quadlake.sinks.export import CsvExport
from quadlake.sinks.store import TableStore
from quadlake.sources.landed import read_landed


def run_selected_jobs(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    job_names: Sequence[str] = ("catalog", "MEDIA", "rosters", "Tools"),
) -> DataFrame:
    """Run the named jobs and list the data sources of each recorded run."""
    store = TableStore.in_scratch(spark)
    runner.run_jobs(StagingTables(spark, input_dir, settings), store, job_names)
    return readback.summarize_source_statuses(store.live())


def job_run_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the run history from the landed job reports."""
    reports = read_landed(spark, input_dir, "job_reports")
    return run_log.record_reports(reports, TableStore.in_scratch(spark)).read(
        model.JOB_RUN
    )


def catalog_full_refresh(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the six catalog tables and summarize the output per course."""
    store = TableStore.in_scratch(spark)
    catalog.refresh_catalog(StagingTables(spark, input_dir, settings), store)
    return readback.summarize_courses(store.live())


def catalog_quarantine_reasons(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the catalog and count the quarantined rows by table and violated constraint."""
    store = TableStore.in_scratch(spark)
    catalog.refresh_catalog(StagingTables(spark, input_dir, settings), store)
    return count_violations(store.read(model.CATALOG_QUARANTINE))


def catalog_csv_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the unvalidated catalog staging tables as CSV and compute statistics on the export."""
    staging = StagingTables(spark, input_dir).reusing("courses", "enrollment_records")
    other_tables = (
        model.TERM,
        model.ACCOUNT,
        model.SECTION,
        model.ENROLLMENT,
        model.USAGE,
    )
    table_dfs = {
        model.COURSE: staging.dated_courses,
        **{table: staging.rows_for(table) for table in other_tables},
    }
    export = CsvExport.of(TableStore.in_scratch(spark)).write(table_dfs)
    return readback.compute_table_stats(export, list(table_dfs))


def course_snapshot_restart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the live course table after an interrupted refresh and after its restart."""
    staging = StagingTables(spark, input_dir)
    store = TableStore.in_scratch(spark)
    txn = store.draft()
    txn.replace(model.COURSE, staging.landed("stored_courses"))
    txn.publish()

    refresh = partial(
        catalog.refresh_courses, staging.reusing("courses", "publications")
    )
    run_until_written(refresh, store, model.COURSE)
    after_stop = store.read(model.COURSE).withColumn("moment", F.lit("after_stop"))
    after_restart = (
        refresh(store).read(model.COURSE).withColumn("moment", F.lit("after_restart"))
    )
    output_columns = ("moment", "course_id", "name", "workflow_state", "published_at")
    return after_stop.union(after_restart).select(*output_columns)


def course_schema_migration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Migrate the archived courses to the current schema and merge them into the course table."""
    staging = StagingTables(spark, input_dir)
    store = TableStore.in_scratch(spark)
    archived = staging.landed("legacy_courses")
    stored = staging.landed("stored_courses")
    migration.merge_archived_courses(archived, stored, store)
    return store.read(migration.MERGED_COURSE)


def cascade_delete_ended_terms(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the unvalidated catalog, cascade-delete ended terms and count the deleted rows."""
    staging = StagingTables(spark, input_dir)
    store = TableStore.in_scratch(spark)
    tables = (model.TERM, model.COURSE, model.ENROLLMENT, model.USAGE)
    txn = store.draft()
    replace_all(
        txn,
        {table: conform_to_schema(staging.rows_for(table), table) for table in tables},
    )
    before = txn.publish()
    after = retention.delete_ended_terms(store, start_of_day(settings.run_time), tables)
    parent_columns = dict(zip(tables, ("term_id", "term_id", "course_id", "course_id")))
    return readback.count_deleted_rows(before, after, parent_columns)


def tool_placement_refresh(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh placements and meetings, and summarize the meetings per loaded placement."""
    store = TableStore.in_scratch(spark)
    tools.refresh_tools(StagingTables(spark, input_dir, settings), store)
    return readback.summarize_placements(store.live())


def media_extract_job(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Interrupt the media job after the media write, restart it and summarize usage by course."""
    store = TableStore.in_scratch(spark)
    extract = partial(media.extract_media, StagingTables(spark, input_dir, settings))
    run_until_written(extract, store, model.MEDIA)
    extract(store)
    return readback.summarize_video_usage(store.live())


def media_event_landing(
    spark: SparkSession,
    input_dir: str,
    load_times: Sequence[datetime] = DEFAULT_LOAD_TIMES,
) -> DataFrame:
    """Land events up to each of ``load_times``, then the remainder; count them by date and run."""
    events = read_landed(spark, input_dir, "media_events")
    store = TableStore.in_scratch(spark)
    for until in (*load_times, None):
        landing.land_events(events, store, until)
    return readback.summarize_landed_events(landing.read_landed_events(store.live()))


def media_hourly_incremental_load(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    load_times: Sequence[datetime] = DEFAULT_LOAD_TIMES,
) -> DataFrame:
    """Return the append-only hourly table after a high-water-mark load at each of ``load_times``."""
    events = StagingTables(spark, input_dir).landed("media_events")
    store = _run_incremental_loads(
        media.append_hourly_starts, events, settings, load_times
    )
    return store.read(model.HOURLY).drop("merged_rows")


def media_hourly_compaction(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    load_times: Sequence[datetime] = DEFAULT_LOAD_TIMES,
) -> DataFrame:
    """Return the append-only hourly table after compaction to one row per hour and course."""
    events = StagingTables(spark, input_dir).landed("media_events")
    store = _run_incremental_loads(
        media.append_hourly_starts, events, settings, load_times
    )
    media.compact_hourly_starts(store)
    value_columns = ("id", "event_time_utc_latest", "event_count", "merged_rows")
    return store.read(model.HOURLY).select(*model.HOUR_KEY, *value_columns)


def media_hourly_upsert(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    load_times: Sequence[datetime] = DEFAULT_LOAD_TIMES,
) -> DataFrame:
    """Return the hourly counts after incremental upserts, which include late-arriving starts."""
    event_store = TableStore.in_scratch(spark)
    landing.land_events(read_landed(spark, input_dir, "media_events"), event_store)
    events = landing.read_landed_events(event_store.live())
    store = _run_incremental_loads(
        media.merge_hourly_starts, events, settings, load_times
    )
    return store.read(model.EXACT_HOURLY)


def media_creation_incremental_load(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    load_times: Sequence[datetime] = DEFAULT_LOAD_TIMES,
) -> DataFrame:
    """Return the stored media with their link counts after a load at each of ``load_times``."""
    entries = read_landed(spark, input_dir, "media_entries")
    store = _run_incremental_loads(
        media.append_new_media, entries, settings, load_times
    )
    return readback.summarize_media(store.live())


def media_links_insert_ignore(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    overlap: tuple[datetime, datetime] = (datetime(2020, 3, 25), datetime(2020, 4, 1)),
) -> DataFrame:
    """Return the link table after two batches that share the entries fetched during ``overlap``."""
    entries = read_landed(spark, input_dir, "media_entries")
    store = TableStore.in_scratch(spark)
    since, until = map(utc_literal, overlap)
    for batch_id, in_batch in enumerate(
        (entries.fetched_at < until, entries.fetched_at >= since), 1
    ):
        txn = store.draft()
        media.insert_links(txn, entries.filter(in_batch), settings.media, batch_id)
        txn.publish()
    return store.read(model.LINK)


def _run_incremental_loads(
    load_fn: Callable[[DataFrame, TableStore, datetime, MediaRules], object],
    df: DataFrame,
    settings: Settings,
    load_times: Sequence[datetime],
) -> TableStore:
    store = TableStore.in_scratch(df.sparkSession)
    for run_time in load_times:
        load_fn(df, store, run_time, settings.media)
    return store
