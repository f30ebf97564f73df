"""The tools job: a full refresh of tool placements and their past meetings."""

from __future__ import annotations

import logging

from quadlake.jobs.loading import replace_with_valid
from quadlake.jobs.outcome import JobResult, SourceStatus
from quadlake.model import MEETING, PLACEMENT, TOOL_QUARANTINE, TOOL_TABLES
from quadlake.plans.gathered import StagingTables
from quadlake.sinks.export import CsvExport
from quadlake.sinks.store import TableStore

logger = logging.getLogger(__name__)


def refresh_tools(data: StagingTables, store: TableStore) -> JobResult:
    """Overwrite the placement and meeting tables in one transaction.

    Ids are assigned before validation, so a quarantined row keeps its id.
    """
    meetings, txn = data.meetings, store.draft()
    placement_violations = replace_with_valid(txn, PLACEMENT, data.placements)
    txn.replace(
        TOOL_QUARANTINE,
        placement_violations.union(replace_with_valid(txn, MEETING, meetings)),
    )
    snapshot = txn.publish()
    if data.settings.write_csv:
        CsvExport.of(store).write(
            {table: snapshot.read(table) for table in TOOL_TABLES}
        )
    result = JobResult(
        (SourceStatus("LMS_TOOLS", data.settings.run_time),),
        {table.name: snapshot.row_count(table) for table in TOOL_TABLES},
        snapshot.row_count(TOOL_QUARANTINE),
    )
    logger.info(
        "Tools refreshed: %s; %d rows quarantined", result.rows, result.quarantined
    )
    return result
