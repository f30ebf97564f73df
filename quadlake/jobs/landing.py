"""Ingest raw events into a date-partitioned store so that later loads avoid a full scan.

Events are partitioned by event date and arrival date. Loads are append-only and commit the
watermark atomically with the data, so a failed or repeated load never loses or duplicates rows.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.functions.times import utc_literal
from quadlake.model import Table, parse_fields
from quadlake.settings import as_utc
from quadlake.sinks.store import PARTITION, Snapshot, TableStore
from quadlake.sources.landed import SCHEMAS

logger = logging.getLogger(__name__)

LANDED_EVENT = Table(
    "landed_event",
    (),
    parse_fields(f"{SCHEMAS['media_events']}, run int"),
    "concat_ws('_', CAST(event_time AS date), CAST(stored_at AS date))",
)


def land_events(
    arrivals: DataFrame, store: TableStore, until: datetime | None = None
) -> int:
    """Append the raw events with ``stored_at`` after the last watermark and up to ``until``, if set.

    Returns the number of rows appended. ``arrivals`` may hold only recent files or the full history.
    """
    txn, stored_at = store.draft(), F.col("stored_at")
    until = as_utc(until) if until else arrivals.agg(F.max(stored_at)).first()[0]
    progress = txn.notes.get(LANDED_EVENT.name, {"run": 0})
    since = datetime.fromisoformat(progress["until"]) if progress["run"] else None
    if not until or since and until <= since:
        return 0
    new_df = arrivals.filter(stored_at <= utc_literal(until))
    new_df = new_df.filter(stored_at > utc_literal(since)) if since else new_df
    num_appended = txn.append(
        LANDED_EVENT, new_df.withColumn("run", F.lit(progress["run"] + 1))
    )
    txn.notes[LANDED_EVENT.name] = {
        "run": progress["run"] + 1,
        "until": until.isoformat(),
    }
    txn.publish()
    logger.info("Landed %d events, stored up to %s", num_appended, until)
    return num_appended


def read_landed_events(snapshot: Snapshot) -> DataFrame:
    """Read the event store. Filters on ``event_date`` and ``stored_date`` prune partitions."""
    date_columns = {
        "event_date": F.substring_index(PARTITION, "_", 1).cast("date"),
        "stored_date": F.substring_index(PARTITION, "_", -1).cast("date"),
    }
    return (
        snapshot.read_with_partition(LANDED_EVENT)
        .withColumns(date_columns)
        .drop(PARTITION)
    )
