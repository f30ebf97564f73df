"""The media job: incremental loads of hourly video starts, new media and their course links.

Each load commits its rows and its progress in one transaction, so it is atomic and idempotent:
a failed load changes nothing, and a rerun finds no new rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.jobs.loading import InsertCounts, insert_ignore, upsert_totals
from quadlake.jobs.outcome import JobResult, SourceStatus
from quadlake.model import (
    EXACT_HOURLY,
    HOURLY,
    LINK,
    MEDIA,
    MEDIA_FINDING,
    MEDIA_TABLES,
    Table,
)
from quadlake.operators.constraints import to_violation_records, with_violation_reason
from quadlake.operators.incremental import get_high_water_mark, filter_new_rows
from quadlake.operators.ordered import with_row_number
from quadlake.plans.gathered import StagingTables
from quadlake.plans.media import items, links, starts
from quadlake.session import run_concurrently
from quadlake.settings import MediaRules, as_utc
from quadlake.sinks.store import StagedBatch, Transaction, TableStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MediaLoadResult:
    """Counts from one media load. ``flawed_media`` are still loaded, and recorded as findings."""

    media: int
    links: InsertCounts
    flawed_media: int
    invalid_course_ids: int


def extract_media(data: StagingTables, store: TableStore) -> JobResult:
    """Load the hourly starts, then the new media and their links, using ``data.settings``."""
    run_time = data.settings.run_time
    rules = data.settings.media
    append_hourly_starts(data.landed("media_events"), store, run_time, rules)
    append_new_media(data.landed("media_entries"), store, run_time, rules)
    snapshot = store.live()
    return JobResult(
        (SourceStatus("EVENT_STORE", run_time), SourceStatus("MEDIA_API", run_time)),
        {table.name: snapshot.row_count(table) for table in MEDIA_TABLES},
    )


def append_hourly_starts(
    events: DataFrame, store: TableStore, run_time: datetime, rules: MediaRules
) -> int:
    """Append hourly start counts from the table's high-water mark up to the last midnight.

    Late-arriving starts behind the mark are never counted; ``merge_hourly_starts`` handles those.
    """
    txn = store.draft()
    watermark = get_high_water_mark(
        txn.read(HOURLY), "event_time_utc_latest", rules.default_mark
    )
    recent_df = starts.prune_to_load_window(events, watermark, run_time)
    new_df = starts.video_starts(
        recent_df.filter(starts.is_visible_to_load(watermark, run_time)), rules
    )
    progress = _advance_progress(txn, HOURLY, run_time)
    last_id = progress.get("last_id", 0)
    order_by = ["event_time_utc_latest", "course_id"]
    hourly_df = with_row_number(
        starts.count_hourly_starts(new_df), order_by, "id", first=last_id + 1
    )
    audit_columns = {"run": F.lit(progress["run"]), "merged_rows": F.lit(1)}
    num_appended = txn.append(HOURLY, hourly_df.withColumns(audit_columns))
    progress["last_id"] = last_id + num_appended
    txn.publish()
    logger.info("Appended %d hourly rows for starts after %s", num_appended, watermark)
    return num_appended


def compact_hourly_starts(store: TableStore) -> int:
    """Compact the hourly table to one row per hour and course, preserving totals and watermark."""
    txn = store.draft()
    compacted_df = (
        txn.read(HOURLY)
        .groupBy(*EXACT_HOURLY.key)
        .agg(
            F.min("id").alias("id"),
            F.min("run").alias("run"),
            F.sum("merged_rows").alias("merged_rows"),
            *starts.hourly_merge_aggregates(),
        )
    )
    num_rows = txn.replace(HOURLY, compacted_df)
    txn.publish()
    return num_rows


def merge_hourly_starts(
    events: DataFrame, store: TableStore, run_time: datetime, rules: MediaRules
) -> None:
    """Upsert all unprocessed starts into the hourly counts, including late-arriving ones.

    Each load sees a superset of the previous load's events, so the previous run time identifies
    those already processed. For a landed event store, only the days that have ended or received
    events since then are read.
    """
    txn = store.draft()
    events = starts.prune_to_load_window(events, rules.default_mark, run_time)
    is_new = starts.is_visible_to_load(rules.default_mark, run_time)
    if last_run_time := _get_last_run_time(txn, EXACT_HOURLY):
        if as_utc(run_time) <= last_run_time:
            return
        events = starts.prune_loaded_partitions(events, last_run_time)
        is_new &= ~starts.is_visible_to_load(rules.default_mark, last_run_time)
    run_number = F.lit(_advance_progress(txn, EXACT_HOURLY, run_time)["run"])
    hourly_df = starts.count_hourly_starts(
        starts.video_starts(events.filter(is_new), rules)
    )
    run_aggs = [
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    ]
    batch_df = hourly_df.withColumns({"first_run": run_number, "last_run": run_number})
    upsert_totals(
        txn, EXACT_HOURLY, batch_df, starts.hourly_merge_aggregates() + run_aggs
    )
    txn.publish()


def append_new_media(
    entries: DataFrame, store: TableStore, run_time: datetime, rules: MediaRules
) -> MediaLoadResult:
    """Insert the media created since the high-water mark, and their links; ignore existing keys.

    Media and links are committed atomically. Otherwise a failure between the two writes would
    advance the mark past links that were never written.
    """
    txn = store.draft()
    watermark = get_high_water_mark(txn.read(MEDIA), "created_at", rules.default_mark)
    batch = StagedBatch.of(
        items.filter_entries_to_load(entries, rules, watermark, run_time), MEDIA
    )
    run_number = _advance_progress(txn, MEDIA, run_time)["run"]

    existing_df = txn.read_matching(MEDIA, batch)
    new_df = filter_new_rows(
        items.deduplicate_entries(batch.rows), existing_df, MEDIA.key
    )
    counts = run_concurrently(
        store.spark,
        lambda: txn.append(MEDIA, new_df.withColumn("run", F.lit(run_number))),
        lambda: insert_links(txn, batch.rows, rules, run_number),
        lambda: txn.append(
            MEDIA_FINDING,
            to_violation_records(with_violation_reason(new_df, MEDIA), MEDIA),
        ),
        lambda: links.find_invalid_course_paths(
            links.category_paths(batch.rows, rules), rules
        ).count(),
    )
    txn.publish()
    result = MediaLoadResult(*counts)
    logger.info("Loaded media created since %s: %s", watermark, result)
    return result


def insert_links(
    txn: Transaction, entries: DataFrame, rules: MediaRules, batch_id: int
) -> InsertCounts:
    """Insert the links in ``entries`` that don't exist yet, tagged with ``batch_id``."""
    links_df = links.deduplicate_links(
        links.link_records(links.category_paths(entries, rules))
    )
    counts = insert_ignore(txn, LINK, links_df.withColumn("batch", F.lit(batch_id)))
    logger.info("Link batch %d: %d keys inserted, %d ignored", batch_id, *counts)
    return counts


def _get_last_run_time(txn: Transaction, table: Table) -> datetime | None:
    run_time_iso = txn.notes.get(table.name, {}).get("run_time")
    return datetime.fromisoformat(run_time_iso) if run_time_iso else None


def _advance_progress(txn: Transaction, table: Table, run_time: datetime) -> dict:
    """Return the table's progress metadata, incrementing the run number unless this is a rerun."""
    last_run_time = _get_last_run_time(txn, table)
    progress = txn.notes.setdefault(table.name, {"run": 0})
    if last_run_time is None or as_utc(run_time) > last_run_time:
        progress.update(run=progress["run"] + 1, run_time=as_utc(run_time).isoformat())
    return progress
