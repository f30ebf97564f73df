"""The catalog job: a full refresh of terms, accounts, courses, sections, enrollments and usage."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.jobs.loading import replace_with_valid
from quadlake.jobs.outcome import JobCancelled, JobResult, SourceStatus
from quadlake.model import (
    ACCOUNT,
    CATALOG_FINDING,
    CATALOG_QUARANTINE,
    CATALOG_TABLES,
    COURSE,
    ENROLLMENT,
    NUMBERED_USAGE,
    SECTION,
    TERM,
)
from quadlake.operators.combine import skew_join, union_all
from quadlake.operators.constraints import to_violation_records, find_unique_violations
from quadlake.operators.incremental import filter_new_rows
from quadlake.plans.catalog.courses import is_available
from quadlake.plans.catalog.publication import (
    get_stored_publication_dates,
    with_published_at,
)
from quadlake.plans.catalog.terms import find_parse_failures
from quadlake.plans.catalog.usage import deduplicate_daily_usage, usage_records
from quadlake.plans.gathered import StagingTables
from quadlake.plans.responses import needs
from quadlake.plans.responses.chains import traverse_listings
from quadlake.plans.responses.retries import STANDARD_POLICY, failing_pages
from quadlake.plans.runs.history import get_warehouse_update_time
from quadlake.session import run_concurrently
from quadlake.sinks.export import CsvExport
from quadlake.sinks.store import Transaction, Snapshot, TableStore
from quadlake.sources.pages import LISTING_KEY

logger = logging.getLogger(__name__)

# A failed page from these sources drops entire courses, not just course details.
REQUIRED_SOURCES = ("courses", "accounts")


def refresh_catalog(
    data: StagingTables, store: TableStore, listings: DataFrame | None = None
) -> JobResult:
    """Overwrite the six catalog tables in a single transaction.

    Rows with missing values, values that are too long, or no parent row are quarantined.
    Duplicate names and unparseable term values are recorded in the findings table.

    With ``require_complete``, the run is cancelled and the live tables are left unchanged unless
    the course ``listings`` (by default, one per configured term) and their courses' accounts were
    fetched completely.
    """
    settings = data.settings
    if settings.require_complete:
        _cancel_if_incomplete(
            data, needs.course_listings(data) if listings is None else listings
        )
    warehouse_time = _get_warehouse_time(data)
    txn = store.draft()
    txn.replace(CATALOG_QUARANTINE, _load_tables(data, txn))
    snapshot = txn.publish()
    if settings.write_csv:
        CsvExport.of(store).write(
            {table: snapshot.read(table) for table in CATALOG_TABLES}
        )
    result = JobResult(
        (
            SourceStatus("LMS_API", settings.run_time),
            SourceStatus("WAREHOUSE", warehouse_time),
        ),
        {table.name: snapshot.row_count(table) for table in CATALOG_TABLES},
        snapshot.row_count(CATALOG_QUARANTINE),
    )
    logger.info(
        "Catalog refreshed: %s; %d rows quarantined", result.rows, result.quarantined
    )
    return result


def refresh_courses(data: StagingTables, store: TableStore) -> Snapshot:
    """Overwrite only the course table, without validation, preserving its publication times."""
    txn = store.draft()
    stored_dates = get_stored_publication_dates(txn.read(COURSE))
    txn.replace(
        COURSE, with_published_at(data.courses, stored_dates, data.publications)
    )
    return txn.publish()


def _load_tables(data: StagingTables, txn: Transaction) -> DataFrame:
    """Load parent tables, then child tables, parsing each source once. Return the rejected rows."""
    *parent_rejects, _ = run_concurrently(
        data.spark,
        lambda: _load_courses(data, txn),
        lambda: replace_with_valid(
            txn, SECTION, data.reusing("enrollment_records").sections
        ),
        lambda: data.reusing("activity_pages"),
    )
    child_rejects = run_concurrently(
        data.spark,
        lambda: replace_with_valid(txn, ENROLLMENT, data.enrollments),
        lambda: replace_with_valid(
            txn, NUMBERED_USAGE, _get_available_course_usage(data), "id"
        ),
    )
    return union_all([*parent_rejects, *child_rejects])


def _load_courses(data: StagingTables, txn: Transaction) -> DataFrame:
    """Load findings, terms, accounts and courses. Return the rejected rows.

    Publication times come from the landed course table, falling back to the live table and then
    the audit log.
    """
    data.reusing("courses", "publications", "fetched_accounts")
    _, *rejected = run_concurrently(
        data.spark,
        lambda: txn.replace(CATALOG_FINDING, _build_findings(data)),
        lambda: replace_with_valid(txn, TERM, data.terms),
        lambda: replace_with_valid(txn, ACCOUNT, data.accounts),
    )
    stored_dates = get_stored_publication_dates(txn.read(COURSE))
    if data.has("stored_courses"):
        landed_dates = get_stored_publication_dates(data.landed("stored_courses"))
        stored_dates = landed_dates.union(
            filter_new_rows(stored_dates, landed_dates, COURSE.key)
        )
    courses = with_published_at(data.courses, stored_dates, data.publications)
    return union_all([*rejected, replace_with_valid(txn, COURSE, courses)])


def _get_available_course_usage(data: StagingTables) -> DataFrame:
    available_course_ids = data.courses.filter(is_available()).select("course_id")
    pages = skew_join(
        data.activity_pages, available_course_ids, ["course_id"], "left_semi"
    )
    return deduplicate_daily_usage(usage_records(pages))


def _build_findings(data: StagingTables) -> DataFrame:
    findings = [
        (TERM, "is unreadable", find_parse_failures(data.landed("term_objects"))),
        (TERM, "is not unique", find_unique_violations(data.terms, TERM)),
        (ACCOUNT, "is not unique", find_unique_violations(data.accounts, ACCOUNT)),
    ]
    return union_all(
        to_violation_records(
            df.withColumn("reason", F.concat_ws(" ", "column_name", F.lit(reason))),
            table,
        )
        for table, reason, df in findings
    )


def _get_warehouse_time(data: StagingTables) -> datetime:
    updated_at = (
        get_warehouse_update_time(data.landed("warehouse_metadata"))
        .first()
        .data_updated_at
    )
    if updated_at is None:
        logger.warning("The warehouse has no readable data date; using the run time")
    return updated_at or data.settings.run_time


def _cancel_if_incomplete(data: StagingTables, listings: DataFrame) -> None:
    required_responses = data.log.filter(F.col("source").isin(*REQUIRED_SOURCES))
    if failed := failing_pages(required_responses, STANDARD_POLICY).first():
        raise JobCancelled(
            f"No usable response for page {failed.page} of {failed.source} {failed.request_key}"
        )
    required_listings = (
        listings.select(*LISTING_KEY).distinct().union(needs.get_account_listings(data))
    )
    states = needs.compute_listing_coverage(required_listings, required_responses)
    traversals = traverse_listings(required_responses).join(
        required_listings, list(LISTING_KEY), "left_semi"
    )
    states = states.union(traversals.select(*LISTING_KEY, "outcome"))
    if incomplete := states.filter(
        ~F.col("state").isin("answered", "unneeded", "complete")
    ).first():
        raise JobCancelled(
            f"The listing of {incomplete.source} {incomplete.request_key} is {incomplete.state}"
        )
    if required_listings.isEmpty():
        raise JobCancelled("No course listing is asked for")
