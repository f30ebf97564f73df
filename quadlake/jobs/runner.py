"""Run the selected jobs sequentially."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from quadlake.jobs.catalog import refresh_catalog
from quadlake.jobs.media import extract_media
from quadlake.jobs.migration import prepare_tables
from quadlake.jobs.outcome import JobCancelled, JobResult
from quadlake.jobs.run_log import record_run
from quadlake.jobs.tools import refresh_tools
from quadlake.model import CATALOG_TABLES, MEDIA_TABLES, RUN_TABLES, TOOL_TABLES, Table
from quadlake.plans.gathered import StagingTables
from quadlake.settings import utc_now
from quadlake.sinks.store import TableStore

logger = logging.getLogger(__name__)


class Job(NamedTuple):
    """A job's entry point and the reporting tables that it owns."""

    run: Callable[[StagingTables, TableStore], JobResult]
    tables: tuple[Table, ...]


JOBS = {
    "CATALOG": Job(refresh_catalog, CATALOG_TABLES),
    "MEDIA": Job(extract_media, MEDIA_TABLES),
    "TOOLS": Job(refresh_tools, TOOL_TABLES),
}

ALL_TABLES = (*(table for job in JOBS.values() for table in job.tables), *RUN_TABLES)


@dataclass
class RunSummary:
    """Results of finished jobs, reasons for cancelled jobs, and unknown job names."""

    finished: dict[str, JobResult] = field(default_factory=dict)
    cancelled: dict[str, str] = field(default_factory=dict)
    unknown: list[str] = field(default_factory=list)


def run_jobs(
    staging: StagingTables, store: TableStore, job_names: Iterable[str]
) -> RunSummary:
    """Run the named jobs in order and record each one that finishes. Names are case-insensitive.

    Cancelled jobs and unknown names are reported and skipped. Any other error aborts the run.
    """
    prepare_tables(store, ALL_TABLES)
    summary = RunSummary()
    for raw_name in job_names:
        name = raw_name.upper()
        if name not in JOBS:
            logger.warning(
                "Skipping %r, which is none of the jobs %s", raw_name, ", ".join(JOBS)
            )
            summary.unknown.append(raw_name)
            continue
        started_at = utc_now()
        try:
            result = summary.finished[name] = JOBS[name].run(staging, store)
        except JobCancelled as exc:
            logger.error("%s was cancelled: %s", name, exc)
            summary.cancelled[name] = str(exc)
            continue
        finished_at = utc_now()
        run_id = record_run(store, name, started_at, finished_at, result.statuses)
        logger.info(
            "%s finished as run %d in %s", name, run_id, finished_at - started_at
        )
    return summary
