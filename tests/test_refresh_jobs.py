"""Full refresh tests: quarantine, reruns, interruptions, cancellation and cascading deletes."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import partial

import pytest

from quadlake import model
from quadlake.jobs.catalog import refresh_catalog
from quadlake.jobs.drills import run_until_written
from quadlake.jobs.loading import replace_all
from quadlake.jobs.migration import merge_archived_courses
from quadlake.jobs.outcome import JobCancelled, SourceStatus
from quadlake.jobs.retention import delete_ended_terms
from quadlake.jobs.tools import refresh_tools
from quadlake.plans.gathered import StagingTables
from quadlake.settings import DEFAULTS
from quadlake.sinks.export import CsvExport
from quadlake.sinks.store import TableStore
from tests.campus import at, course
from tests.compare import collect_tables, collect_sorted_rows
from tests.odd_campus import FLOAT_UNSAFE_INT, build_edge_case_campus

WITH_CSV = replace(DEFAULTS, write_csv=True)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("catalog")))
    return store, refresh_catalog(build_edge_case_campus().gathered(WITH_CSV), store)


@pytest.fixture
def catalog(refreshed, store) -> TableStore:
    """Return a copy of the refreshed tables that a test can safely modify."""
    draft = store.draft()
    replace_all(
        draft, {table: refreshed[0].read(table) for table in model.CATALOG_TABLES}
    )
    draft.publish()
    return store


def reasons(store: TableStore, problems: model.Table, table: model.Table) -> dict:
    rows = store.read(problems).filter(f"table_name = '{table.name}'").collect()
    return {json.loads(row.record)[table.key[0]]: row.reason for row in rows}


def test_result_reports_row_counts_and_source_statuses(refreshed):
    _, result = refreshed
    expected_counts = {
        "term": 2,
        "account": 3,
        "course": 4,
        "section": 2,
        "enrollment": 6,
        "usage": 5,
    }
    assert result.rows == expected_counts
    assert result.statuses == (
        SourceStatus("LMS_API", DEFAULTS.run_time),
        SourceStatus("WAREHOUSE", at("04-28 21:40:00.12")),
    )


def test_quarantine_records_reasons_and_cascades_to_child_rows(refreshed):
    get_quarantine_reasons = partial(reasons, refreshed[0], model.CATALOG_QUARANTINE)
    assert get_quarantine_reasons(model.TERM) == {
        3: "sis_id is null; start_at is null; end_at is null"
    }
    assert get_quarantine_reasons(model.COURSE) == {
        103: "term is missing",
        104: "account_id is null",
        105: "term_id is null; workflow_state is null",
        107: "name is longer than 256",
        108: "account is missing; term_id is null",
        FLOAT_UNSAFE_INT: "name is null",
    }
    assert (
        get_quarantine_reasons(model.ENROLLMENT)[8]
        == "section is missing; role_type is null"
    )
    assert (
        list(get_quarantine_reasons(model.NUMBERED_USAGE).values()).count(
            "course is missing"
        )
        == 2
    )


def test_duplicate_names_are_loaded_and_reported(refreshed):
    assert collect_sorted_rows(
        refreshed[0].read(model.CATALOG_FINDING), "table_name", "reason"
    ) == [
        *[("account", "name is not unique")] * 2,
        *[("term", "name is not unique")] * 2,
        ("term", "sis_term_id is unreadable"),
        ("term", "start_at is unreadable"),
    ]


def test_primary_keys_are_unique_and_csv_export_matches_tables(refreshed):
    store, _ = refreshed
    stored_tables = collect_tables(store, model.CATALOG_TABLES)
    assert all(
        len({row[0] for row in rows}) == len(rows) for rows in stored_tables.values()
    )
    assert collect_tables(CsvExport.of(store), model.CATALOG_TABLES) == stored_tables


def test_rerun_preserves_rows_without_audit_log(catalog):
    before = collect_tables(catalog, model.CATALOG_TABLES[:-1])
    campus = build_edge_case_campus()
    campus.rows["response_log"] = [
        r for r in campus.rows["response_log"] if r["source"] != "audit"
    ]
    assert refresh_catalog(campus.gathered(), catalog).rows["usage"] == 5
    assert collect_tables(catalog, model.CATALOG_TABLES[:-1]) == before


def test_interrupted_refresh_leaves_all_tables_unchanged(catalog, campus):
    before = collect_tables(catalog, model.CATALOG_TABLES)
    run_until_written(
        partial(refresh_catalog, campus.gathered()), catalog, model.ENROLLMENT
    )
    assert collect_tables(catalog, model.CATALOG_TABLES) == before


def test_failed_account_request_cancels_refresh_when_completeness_is_required(store):
    with pytest.raises(JobCancelled, match="accounts 99"):
        refresh_catalog(
            build_edge_case_campus().gathered(replace(DEFAULTS, require_complete=True)),
            store,
        )
    assert store.live().number == 0


@pytest.mark.parametrize(
    ("pages", "reason"),
    [
        ({}, "courses 1-1 is unrequested"),
        ({1: "second"}, "courses 1-1 is partial|broken"),
        ({2: None}, "courses 1-1 is partial"),
        ({1: "elsewhere", 2: None}, "courses 1-1 is broken"),
        ({1: None}, "accounts 10 is unrequested"),
    ],
)
def test_missing_or_broken_listing_cancels_refresh_without_commit(
    catalog, campus, pages, reason
):
    campus.term(1, "Winter")
    for page, next_url in pages.items():
        campus.respond("courses", "1-1", [course(page)], page=page, next_url=next_url)
    if "accounts" not in reason:
        campus.respond("accounts", 10, {"id": 10, "name": "Arts"})
    with pytest.raises(JobCancelled, match=reason):
        refresh_catalog(
            campus.gathered(replace(DEFAULTS, require_complete=True)), catalog
        )
    assert catalog.live().number == 1


def test_complete_initial_load_does_not_require_existing_course_table(
    spark, store, campus, tmp_path
):
    campus.term(1, "Winter")
    campus.respond("courses", "1-1", [course(100)])
    campus.respond("accounts", 10, {"id": 10, "name": "Arts"})
    del campus.rows["stored_courses"]
    strict_settings = replace(DEFAULTS, require_complete=True)
    refresh_catalog(
        StagingTables(spark, campus.write(tmp_path / "landed"), strict_settings), store
    )
    assert collect_sorted_rows(
        store.read(model.COURSE), "course_id", "published_at"
    ) == [(100, None)]


def test_archive_merge_preserves_existing_courses(catalog):
    existing_rows = collect_sorted_rows(catalog.read(model.COURSE))
    campus = build_edge_case_campus()
    merge_archived_courses(
        campus.table("legacy_courses"), campus.table("stored_courses"), catalog
    )
    merged_rows = collect_sorted_rows(catalog.read(model.COURSE), *model.COURSE.columns)
    assert set(existing_rows) < set(merged_rows) and len(
        {row[0] for row in merged_rows}
    ) == len(merged_rows)


def test_cascading_delete_is_atomic_and_idempotent(catalog):
    before = collect_tables(catalog, model.CATALOG_TABLES)
    delete = partial(delete_ended_terms, before=at("04-30"))
    run_until_written(delete, catalog, model.COURSE)
    assert collect_tables(catalog, model.CATALOG_TABLES) == before

    snapshot = delete(catalog)
    assert [snapshot.row_count(table) for table in model.CATALOG_TABLES] == [
        1,
        3,
        3,
        2,
        5,
        3,
    ]
    assert delete(catalog).number == snapshot.number


def test_tool_refresh_assigns_ids_before_validation_and_replaces_tables_atomically(
    store, campus
):
    result = refresh_tools(build_edge_case_campus().gathered(WITH_CSV), store)
    assert result.statuses == (SourceStatus("LMS_TOOLS", DEFAULTS.run_time),)
    stored_tables = collect_tables(store, model.TOOL_TABLES)
    assert [[row[0] for row in rows] for rows in stored_tables.values()] == [
        [1, 2, 7, 8],
        [0, 1, 3, 4],
    ]
    assert collect_tables(CsvExport.of(store), model.TOOL_TABLES) == stored_tables
    assert reasons(store, model.TOOL_QUARANTINE, model.MEETING) == {
        2: "host_id is null",
        5: "host_id is null",
        6: "placement is missing",
        7: "start_time is null",
        8: "meeting_id is longer than 100",
    }

    run_until_written(partial(refresh_tools, campus.gathered()), store, model.PLACEMENT)
    assert collect_tables(store, model.TOOL_TABLES) == stored_tables
    assert refresh_tools(campus.gathered(), store).rows == {
        "placement": 0,
        "meeting": 0,
    }
