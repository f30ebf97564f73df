"""Streaming jobs for video events and media entries.

Only ``append_closed_hours`` keeps Spark state, bounded by its watermark. The other jobs must accept
arbitrarily late rows, so they use the output table as state and hold no history on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quadlake.functions.times import to_instant
from quadlake.jobs.loading import insert_ignore, upsert_totals
from quadlake.jobs.media import insert_links
from quadlake.model import (
    HOUR_PARTITION_EXPR,
    HOUR_FIELDS,
    HOUR_KEY,
    LINK,
    Table,
    parse_fields,
)
from quadlake.operators.dedupe import keep_first
from quadlake.plans.media.starts import (
    event_date,
    count_hourly_starts,
    hourly_merge_aggregates,
    video_starts,
)
from quadlake.settings import MediaRules
from quadlake.sinks.store import Transaction, TableStore
from quadlake.sources.landed import SCHEMAS
from quadlake.streaming.sink import create_store_writer

LIVE_HOURLY = Table("live_hourly", HOUR_KEY, HOUR_FIELDS, HOUR_PARTITION_EXPR)
CLOSED_HOURLY = Table("closed_hourly", HOUR_KEY, HOUR_FIELDS)
ACCOUNT_DAY = Table(
    "account_day",
    ("event_date", "account_id"),
    parse_fields(
        "account_id bigint, event_date date, starts bigint, last_start_at timestamp_ntz"
    ),
    "event_date",
)
CLEAN_EVENT = Table(
    "clean_event",
    ("event_id", "event_time", "digest"),
    parse_fields(f"{SCHEMAS['media_events']}, event_date date, digest binary"),
    "CAST(event_time AS date)",
)


def keep_hours_current(
    events: DataFrame, store: TableStore, rules: MediaRules
) -> DataStreamWriter:
    """Merge each micro-batch's video starts into hourly counts per course, including late events."""

    def write_batch(txn: Transaction, starts: DataFrame, _: int) -> None:
        upsert_totals(
            txn, LIVE_HOURLY, count_hourly_starts(starts), hourly_merge_aggregates()
        )

    starts = video_starts(events, rules).select("event_time", "course_id")
    return create_store_writer(starts, store, LIVE_HOURLY.name, write_batch)


def append_closed_hours(
    events: DataFrame,
    store: TableStore,
    rules: MediaRules,
    watermark_delay: str = "1 hour",
) -> DataStreamWriter:
    """Append each hourly window's counts once the watermark closes it, then evict its state.

    A window closes when a start is seen with an event time ``watermark_delay`` past its end.
    Late starts for a closed window are dropped.
    """

    def write_batch(txn: Transaction, hourly_counts: DataFrame, _: int) -> None:
        txn.append(CLOSED_HOURLY, hourly_counts)

    starts = video_starts(events, rules).withColumn(
        "instant", to_instant(F.col("event_time"))
    )
    counts = count_hourly_starts(
        starts.withWatermark("instant", watermark_delay), F.window("instant", "1 hour")
    )
    return create_store_writer(counts, store, CLOSED_HOURLY.name, write_batch)


def keep_account_days_current(
    events: DataFrame, courses: DataFrame, store: TableStore, rules: MediaRules
) -> DataStreamWriter:
    """Maintain daily start totals per account. Courses not in ``courses`` get a null account."""
    aggregates = [
        F.sum("starts").alias("starts"),
        F.max("last_start_at").alias("last_start_at"),
    ]
    course_accounts = courses.select("course_id", "account_id")

    def write_batch(txn: Transaction, starts: DataFrame, _: int) -> None:
        daily_by_course = starts.groupBy("course_id", event_date()).agg(
            F.count("*").alias("starts"), F.max("event_time").alias("last_start_at")
        )
        daily_by_account = (
            daily_by_course.join(course_accounts, "course_id", "left")
            .groupBy(*ACCOUNT_DAY.key)
            .agg(*aggregates)
        )
        upsert_totals(txn, ACCOUNT_DAY, daily_by_account, aggregates)

    starts = video_starts(events, rules).select("event_time", "course_id")
    return create_store_writer(starts, store, ACCOUNT_DAY.name, write_batch)


def store_events_once(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append deduplicated events. Rows that differ only in ``stored_at`` are duplicates.

    An event's string columns are compared by their SHA-256 digest. Each micro-batch is checked
    only against the stored ids and digests in its own date partitions, never against the raw
    strings or the rest of the history.
    """
    # Length-prefix each value to distinguish null from empty and keep field boundaries unambiguous.
    string_cols = [field.name for field in CLEAN_EVENT.fields if field.type == "string"]
    hash_input = F.concat_ws(
        ";", *(F.concat_ws(":", F.octet_length(name), name) for name in string_cols)
    )
    digest = F.unhex(F.sha2(hash_input, 256))
    hashed_events = events.withColumns({"event_date": event_date(), "digest": digest})

    def write_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        insert_ignore(
            txn, CLEAN_EVENT, keep_first(batch_df, CLEAN_EVENT.key, ["stored_at"])
        )

    return create_store_writer(hashed_events, store, CLEAN_EVENT.name, write_batch)


def add_new_links(
    entries: DataFrame, store: TableStore, rules: MediaRules
) -> DataStreamWriter:
    """Append the media-course links from each micro-batch of entries, skipping existing links."""

    def write_batch(txn: Transaction, batch_df: DataFrame, batch_number: int) -> None:
        insert_links(txn, batch_df, rules, batch_number)

    return create_store_writer(entries, store, LINK.name, write_batch)
