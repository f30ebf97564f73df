"""Write the run history: one record per finished job, and one per data source that it used."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.jobs.outcome import SourceStatus
from quadlake.model import JOB_RUN, SOURCE_STATUS, Table, parse_fields
from quadlake.operators.incremental import filter_new_rows
from quadlake.plans.runs import history
from quadlake.session import run_concurrently
from quadlake.settings import as_utc
from quadlake.sinks.store import Transaction, Snapshot, TableStore

logger = logging.getLogger(__name__)

UNKNOWN_JOB = Table("unknown_job", (), parse_fields("job_name string, reports bigint"))


def record_run(
    store: TableStore,
    job_name: str,
    started_at: datetime,
    finished_at: datetime,
    statuses: Sequence[SourceStatus],
) -> int:
    """Append one run and its source statuses, and return the run id."""
    txn = store.draft()
    job_run_id = _get_next_run_id(txn)
    source_structs = (
        F.struct(
            F.lit(status.name), F.lit(_to_aware_utc(status.updated_at).isoformat())
        )
        for status in statuses
    )
    run_df = store.spark.range(1, numPartitions=1).select(
        F.lit(job_run_id).alias("job_run_id"),
        F.lit(None).alias("report_id"),
        F.lit(job_name).alias("job_name"),
        F.lit(_to_aware_utc(started_at).timestamp()).alias("started_epoch"),
        F.lit(_to_aware_utc(finished_at).timestamp()).alias("finished_epoch"),
        F.array(*source_structs)
        .cast("array<struct<name:string,updated_at:string>>")
        .alias("sources"),
    )
    _append_runs(txn, run_df)
    txn.publish()
    return job_run_id


def record_reports(reports: DataFrame, store: TableStore) -> Snapshot:
    """Append runs for the landed job reports that are not in the run history yet.

    Cancelled runs are skipped. Unknown job names are written to a separate table.
    """
    txn = store.draft()
    new_reports = filter_new_rows(reports, txn.read(JOB_RUN), ["report_id"])
    _, num_unknown = run_concurrently(
        store.spark,
        lambda: _append_runs(
            txn, history.assign_run_ids(new_reports, _get_next_run_id(txn))
        ),
        lambda: txn.replace(UNKNOWN_JOB, history.find_unknown_job_names(reports)),
    )
    if num_unknown:
        logger.warning(
            "%d unknown job names are listed in table %s", num_unknown, UNKNOWN_JOB.name
        )
    return txn.publish()


def _append_runs(txn: Transaction, runs: DataFrame) -> None:
    run_concurrently(
        txn.store.spark,
        lambda: txn.append(JOB_RUN, history.build_run_records(runs)),
        lambda: txn.append(SOURCE_STATUS, history.build_status_records(runs)),
    )


def _get_next_run_id(txn: Transaction) -> int:
    return (txn.read(JOB_RUN).agg(F.max("job_run_id")).first()[0] or 0) + 1


def _to_aware_utc(timestamp: datetime) -> datetime:
    return as_utc(timestamp).replace(tzinfo=timezone.utc)
