"""Streaming jobs for responses. State lives in the output tables, so any arrival order works."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quadlake.jobs.loading import upsert_totals
from quadlake.model import (
    ENROLLMENT,
    Table,
    hash_partition_expr,
    id_block_partition_expr,
    parse_fields,
)
from quadlake.operators.dedupe import keep_first, keep_last
from quadlake.operators.incremental import (
    filter_new_rows,
    materialize_with_range_filter,
)
from quadlake.plans.catalog.enrollments import (
    extract_enrollment_versions,
    filter_valid_ids,
)
from quadlake.plans.responses import health
from quadlake.sinks.store import StagedBatch, Transaction, TableStore
from quadlake.sources.json_lines import parse_lines
from quadlake.sources.landed import RESPONSE
from quadlake.sources.pages import LISTING_ORDER, LISTING_KEY, PAGE_KEY
from quadlake.streaming.sink import create_store_writer

LINE_QUARANTINE = Table(
    "line_quarantine", (), parse_fields("file string, reason string, line string")
)
LIVE_ENROLLMENT = Table(
    "live_enrollment",
    ENROLLMENT.key,
    parse_fields(f"{ENROLLMENT.schema}, response_id bigint, position int"),
    id_block_partition_expr("enrollment_id"),
)
ATTEMPT = Table(
    "attempt",
    ("response_id",),
    parse_fields("response_id bigint"),
    id_block_partition_expr("response_id"),
)
PAGE_STATE = Table(
    "page_state",
    PAGE_KEY,
    parse_fields(
        "source string, request_key string, page int, attempts bigint, good boolean, "
        "response_id bigint, status int, requested_at timestamp_ntz"
    ),
    hash_partition_expr("source, request_key"),
)
FETCH_STATE = Table(
    "fetch_state",
    LISTING_KEY,
    parse_fields(
        "source string, request_key string, attempts bigint, good_pages bigint, "
        "failing_pages bigint, last_status int, last_requested_at timestamp_ntz"
    ),
    PAGE_STATE.partitioning,
)


def ingest_lines(lines: DataFrame, store: TableStore) -> DataStreamWriter:
    """Ingest deduplicated responses from the landing files and quarantine malformed lines.

    The checkpoint tracks processed files, so rerunning the stream is idempotent.
    """
    # Duplicates share a source. Putting it first in the key sorts files by source for data skipping.
    dedup_key = ["source", *RESPONSE.key]

    def write_batch(txn: Transaction, parsed_df: DataFrame, _: int) -> None:
        parsed_df, range_filter = materialize_with_range_filter(
            parsed_df, "response_id"
        )
        txn.append(LINE_QUARANTINE, parsed_df.filter(F.isnotnull("reason")))
        deduped_df = keep_first(
            parsed_df.filter(F.isnull("reason")), dedup_key, ["file"]
        )
        existing_df = txn.read(RESPONSE).filter(range_filter)
        txn.append(RESPONSE, filter_new_rows(deduped_df, existing_df, dedup_key))

    return create_store_writer(parse_lines(lines), store, RESPONSE.name, write_batch)


def keep_enrollments_current(log: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert each micro-batch's enrollments, keeping the latest version by listing order."""
    table = LIVE_ENROLLMENT

    def write_batch(txn: Transaction, versions: DataFrame, _: int) -> None:
        batch = StagedBatch.of(keep_last(versions, table.key, LISTING_ORDER), table)
        combined_df = batch.rows.unionByName(txn.read_matching(table, batch))
        txn.upsert(table, batch, keep_last(combined_df, table.key, LISTING_ORDER))

    versions = filter_valid_ids(extract_enrollment_versions(log)).select(table.columns)
    return create_store_writer(versions, store, table.name, write_batch)


def track_fetch_state(log: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain counts of successful and still-failing pages per request key.

    Attempts are deduplicated across micro-batches by their stored ids. New attempts are merged
    into per-page totals, and only the affected keys are re-aggregated.
    """

    def write_batch(txn: Transaction, responses: DataFrame, _: int) -> None:
        batch = StagedBatch.of(health.classify_attempts(responses), ATTEMPT)
        new_attempts = filter_new_rows(
            batch.rows, txn.read_matching(ATTEMPT, batch), ATTEMPT.key
        )
        if txn.append(ATTEMPT, new_attempts):
            updated_batch = upsert_totals(
                txn,
                PAGE_STATE,
                health.aggregate_page_states(new_attempts),
                health.page_state_merge_aggregates(),
            )
            page_states = txn.read_matching(PAGE_STATE, updated_batch, LISTING_KEY)
            txn.upsert(
                FETCH_STATE, updated_batch, health.aggregate_listing_states(page_states)
            )

    return create_store_writer(log, store, FETCH_STATE.name, write_batch)
