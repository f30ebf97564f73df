"""Audit and data quality report tests, using synthetic bad data and hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from quadlake.registry import get_all_queries
from tests.campus import (
    CHANNEL,
    at,
    make_audit_page,
    course,
    day,
    make_enrollment_page,
    to_epoch,
    make_meeting_page,
    node,
    tab,
)
from tests.compare import collect_sorted_rows

MARCH_2 = date(2020, 3, 2)
MARCH_8 = date(2020, 3, 8)


@pytest.fixture
def report(spark, campus, tmp_path):
    """Return a function that runs a query on the current campus data and collects sorted rows."""

    def run_query(query_name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            get_all_queries()[query_name](spark, campus.write(tmp_path / query_name)),
            *columns,
        )

    return run_query


def test_load_audit_assigns_each_record_to_first_matching_category(campus, report):
    courses = [
        course(None, total_students=0),
        course(1),
        course(1),
        course(1, total_students=None),
    ]
    campus.respond("courses", "1-1", courses, copies=2)
    nodes = [node("x"), node(1), node(1, section="x"), node(2), node(3, section=51)]
    campus.respond("enrollments", 1, make_enrollment_page(*nodes))
    campus.respond("activity", 1, [day("03-02"), day("03-02"), day("03-02", 5)])
    campus.respond("activity", 2, [day("03-02")], url="https://lms.test/login")
    assert report("catalog_load_audit") == [
        ("course", 4, 1, 1, 1, 1),
        ("enrollment", 5, 1, 0, 1, 3),
        ("section", 5, 1, 0, 2, 2),
        ("usage", 4, 1, 0, 1, 2),
    ]


def test_primary_key_violations_count_rows_and_distinct_versions(campus, report):
    courses = [course(1, name=None)] * 2 + [
        course(1),
        course(2),
        course(2, total_students=0),
    ]
    campus.respond("courses", "1-1", courses)
    campus.respond(
        "enrollments", 1, make_enrollment_page(node(5), node("05", section_name="B"))
    )
    campus.entry("m", "03-02", f"{CHANNEL}1,{CHANNEL}1>InContext")
    campus.entry("m", "03-02", f"{CHANNEL}01", name="clip")
    assert report("primary_key_violations") == [
        ("course", "1", 3, 2),
        ("enrollment", "5", 2, 1),
        ("link", "m|1|false", 2, 1),
        ("media", "m", 2, 2),
    ]


def test_uniqueness_check_includes_empty_strings_and_ignores_nulls(campus, report):
    for term_id, name in enumerate(["Fall", "fall", "Fall", None, None], 1):
        campus.term(term_id, name)
    campus.respond("courses", "1-1", [course(1), course(2, account_id=11)])
    for account_id in (10, 11, 12):
        campus.respond("accounts", account_id, {"id": account_id, "sis_account_id": ""})
    assert report("unique_value_violations") == [
        ("account", "sis_id", 10, "", 2, 10),
        ("account", "sis_id", 11, "", 2, 10),
        ("term", "name", 1, "Fall", 2, 1),
        ("term", "name", 3, "Fall", 2, 1),
    ]


def test_null_check_accepts_empty_strings_and_marks_empty_tables_all_null(
    campus, report
):
    campus.entry("a", "03-02", None, name="", duration=None)
    campus.entry("b", "03-02", None, name=None, duration=None)
    rows = report("not_null_report")
    expected = [("media", "duration", 2, 2, True), ("media", "name", 2, 1, False)]
    assert [row for row in rows if row[2:] != (0, 0, True)] == expected and len(
        rows
    ) == 20


def test_text_length_counts_code_points_without_trimming(campus, report):
    campus.entry("\N{GRINNING FACE}" * 20, "03-02", None, name="n" * 200 + " ")
    rows = report("text_length_report")
    expected = [("media", "media_id", 20, 0, 20), ("media", "name", 200, 1, 201)]
    assert [row for row in rows if row[3:] != (0, None)] == expected and len(rows) == 12


def test_int32_range_report_accepts_boundary_values(campus, report):
    for course_id in (-(2**31) - 1, -(2**31), 2**31 - 1, 2**31, 2**53 + 1):
        campus.event("03-02 10:00", course_id)
    rows = report("int32_range_report")
    expected = [("hourly", "course_id", 3, -(2**31) - 1, 2**53 + 1)]
    assert [row for row in rows if row[2:] != (0, None, None)] == expected and len(
        rows
    ) == 9


@pytest.fixture
def broken_references(campus):
    campus.term(1, "Winter", end=None)
    campus.respond("courses", "1-1", [course(1), course(2, account_id=None)])
    nodes = [node(1, 1), node(2, 2), node(3, 3), node(4, 3)]
    campus.respond("enrollments", 1, make_enrollment_page(*nodes))


def test_foreign_key_check_accepts_orphaned_but_not_incomplete_parents(
    broken_references, report
):
    assert report("foreign_key_orphans") == [
        ("course_account", 10, "absent", 1),
        ("course_term", 1, "incomplete", 2),
        ("enrollment_course", 2, "incomplete", 1),
        ("enrollment_course", 3, "absent", 2),
    ]


def test_quarantine_reasons_count_rows_with_no_other_violation(
    broken_references, report
):
    assert report("catalog_quarantine_reasons") == [
        ("course", "account is missing", 1, 0),
        ("course", "account_id is null", 1, 0),
        ("course", "term is missing", 2, 0),
        ("enrollment", "course is missing", 4, 4),
        ("term", "end_at is null", 1, 1),
    ]


@pytest.fixture
def retried(campus):
    campus.respond("tabs", 1, "[]", status=500, copies=2)
    campus.respond("tabs", 1, "[] []")
    campus.respond("tabs", 1, ' ["\N{GRINNING FACE}"] ', copies=2)
    campus.respond("tabs", 1, "[ ]")
    campus.respond("tabs", 2, "null")
    campus.respond("tabs", 3, None)


def test_first_usable_attempt_is_accepted(retried, report):
    columns = (
        "request_key",
        "response_id",
        "body_length",
        "failures_before",
        "later_usable",
    )
    assert report("accepted_pages", *columns) == [("1", 4, 7, 2, 1), ("2", 7, 4, 0, 0)]


def test_response_validity_counts_distinct_attempts_and_all_landed_rows(
    retried, report
):
    assert report("response_validity") == [
        ("tabs", 200, "bad_json", 2, 2, 2),
        ("tabs", 200, "empty", 2, 2, 2),
        ("tabs", 200, "ok", 1, 2, 1),
        ("tabs", 500, "bad_status", 1, 2, 1),
    ]


def test_course_id_is_parsed_from_url_not_request_key(campus, report):
    campus.respond("activity", 1, [], url="/courses/07/courses/8", copies=2)
    campus.respond("activity", 2, "[", url="/courses/7")
    campus.respond("activity", 3, [], url="/Courses/7")
    campus.respond("activity", 4, [], url=None, status=404)
    campus.respond("audit", 5, {}, url="/courses/9?page=mark/2")
    assert report(
        "requests_by_url_course", "source", "course_id", "attempts", "failures"
    ) == [
        ("activity", None, 2, 1),
        ("activity", 7, 2, 1),
        ("audit", 9, 1, 0),
    ]


def test_request_coverage_is_evaluated_per_page(campus, report):
    campus.term(1, "Winter")
    campus.add("tool_types", (1, "Meet", None))
    campus.respond("courses", "1-1", [course(100)])
    campus.respond("enrollments", 100, make_enrollment_page(more=True, cursor="c"))
    campus.respond("activity", 100, None, status=500)
    campus.respond(
        "audit", 100, make_audit_page(("published", 100, None)), next_url="unwanted"
    )
    campus.respond("tabs", 100, [tab(1)])
    campus.respond("tabs", 100, "[", page=2)
    campus.respond("tabs", 999, [])
    campus.respond("meetings", 100, make_meeting_page(5))
    campus.respond("meetings", 100, make_meeting_page(5), page=3)
    assert report("request_coverage") == [
        ("accounts", "10", "unrequested"),
        ("activity", "100", "failed"),
        ("audit", "100", "answered"),
        ("courses", "1-1", "answered"),
        ("enrollments", "100", "partial"),
        ("meetings", "100", "partial"),
        ("tabs", "100", "partial"),
        ("tabs", "999", "unneeded"),
    ]


def test_publication_lookup_stops_at_publish_event_last_page_or_missing_page(
    campus, report
):
    published_at = "2020-02-01T00:00:00Z"
    campus.respond("courses", "1-1", [course(course_id) for course_id in range(1, 7)])
    campus.respond("audit", 1, make_audit_page(), next_url="1b")
    campus.respond(
        "audit",
        1,
        make_audit_page(("published", 1, published_at)),
        page=2,
        next_url="1c",
    )
    campus.respond(
        "audit",
        2,
        make_audit_page(("published", 9, published_at), ("published", 2, published_at)),
    )
    campus.respond("audit", 3, {}, next_url="3b")
    campus.respond(
        "audit", 4, make_audit_page(("Published", 4, published_at)), next_url="4b"
    )
    campus.respond("audit", 4, make_audit_page(("published", 4, published_at)), page=3)
    for _ in range(4):
        campus.respond("audit", 5, None, status=500)
    first_page_url = (
        "https://lms.campus.example/api/v1/audit/course/courses/{}?per_page=100"
    )
    assert report("publication_lookup_state") == [
        (1, "dated", 2, at("02-01"), None),
        (2, "bad_event", 1, None, None),
        (3, "ended", 1, None, None),
        (4, "continue", 2, None, "4b"),
        (5, "exhausted", 1, None, first_page_url.format(5)),
        (6, "continue", 1, None, first_page_url.format(6)),
    ]


def test_listing_completes_when_response_reports_no_next_page(campus, report):
    pages = [(1, 1, True, "00:59"), (1, 3, False, "02:00"), (2, 1, None, "01:00")]
    for key, page, has_next_page, time in pages:
        body = make_enrollment_page(more=has_next_page)
        requested_at = at(f"03-08 02:{time}")
        campus.respond("enrollments", key, body, page=page, requested_at=requested_at)
    campus.respond("enrollments", 3, {"data": {"course": None}})
    assert report("enrollment_fetch_progress") == [
        (at("03-08 02:00"), 1, 0, 1, 0),
        (at("03-08 02:01"), 1, 0, 2, 0),
        (at("03-08 02:02"), 0, 1, 2, 1),
    ]


def test_usage_report_distinguishes_exact_duplicates_from_conflicting_versions(
    campus, report
):
    daily_usage = [
        day("03-02", 3),
        day("03-02", 3),
        day("03-02", None),
        day("03-03"),
        *[day(None)] * 2,
    ]
    for _ in range(2):
        campus.respond("activity", 1, daily_usage + [day("03-08", None)] * 2)
    assert report("usage_duplicate_report") == [
        (1, MARCH_2, 3, 2, 1, 3, 3),
        (1, MARCH_8, 2, 1, 1, None, None),
    ]


@pytest.fixture
def stored_and_listed(campus):
    other_term_courses = [
        course(4, enrollment_term_id=None),
        course(5, enrollment_term_id=2, name=None),
    ]
    campus.respond(
        "courses",
        "1-1",
        [course(1, workflow_state=None), course(2), *other_term_courses],
    )
    campus.stored(1, published="02-01")
    campus.stored(2)
    campus.stored(3)
    campus.stored(5, "unpublished", published="02-01")


def test_backfill_flags_term_only_if_no_listed_course_has_publication_date(
    stored_and_listed, report
):
    assert report("published_backfill_worklist") == [
        (2, 1, "no_date", False),
        (4, None, "new", True),
        (5, 2, "was_unavailable", True),
    ]


def test_snapshot_change_detection_is_null_safe(stored_and_listed, report):
    assert report("course_snapshot_changes") == [
        (1, "changed", "workflow_state", "available", None),
        (3, "removed", None, "available", None),
        (4, "added", None, None, "available"),
        (5, "changed", "name,term_id,workflow_state", "unpublished", "available"),
    ]


def test_event_audit_assigns_first_matching_outcome(campus, report):
    invalid_cases = [
        {"ed_app": None, "event": None},
        {"type": None},
        {"event": "{"},
        {"course_id": None},
    ]
    for overrides in [
        *invalid_cases,
        {"course_id": "1.5"},
        {"event_id": 9},
        {"event_id": 9},
    ]:
        campus.event("03-02 10:00", **overrides)
    campus.event("03-01 00:00")
    assert report("media_event_audit") == [
        (date(2020, 3, 1), "out_of_period", 1, 1),
        (MARCH_2, "bad_course", 1, 1),
        (MARCH_2, "bad_json", 1, 1),
        (MARCH_2, "counted", 2, 1),
        (MARCH_2, "no_course", 1, 1),
        (MARCH_2, "other_action", 1, 1),
        (MARCH_2, "other_app", 1, 1),
    ]


def test_late_start_event_is_lost_at_high_water_mark_and_pending_after_last_run(
    campus, report
):
    campus.event("03-08 10:00", stored="03-20 06:00")
    campus.event("03-08 10:00", 7, stored="03-20 06:00:01")
    campus.event("03-08 10:00:01", stored="03-20 06:00:01")
    campus.event("03-08 10:00:02", stored="04-30 06:00:01")
    assert report("late_start_loss") == [(MARCH_8, 4, 2, 1, 1, 1)]


def test_category_paths_are_counted_by_fetch_week(campus, report):
    categories = f"{CHANNEL}1,{CHANNEL}1, {CHANNEL}1,{CHANNEL},"
    campus.entry("a", "01-01", categories, fetched="03-08 23:59:59")
    campus.entry("b", "01-01", None, fetched="03-02")
    campus.entry("b", "01-01", "", fetched="03-09")
    assert report("media_category_audit") == [
        (MARCH_2, "empty", 2, 2),
        (MARCH_2, "invalid_id", 1, 1),
        (MARCH_2, "linked", 2, 1),
        (MARCH_2, "other_tree", 1, 1),
        (date(2020, 3, 9), "empty", 1, 1),
    ]


def test_courses_are_grouped_transitively_by_shared_media(campus, report):
    for media_id, (course_a, course_b) in {
        "a": (3, 2),
        "b": (2, "1>InContext"),
        "c": (9, 9),
    }.items():
        campus.entry(media_id, "03-02", f"{CHANNEL}{course_a},{CHANNEL}{course_b}")
    expected = [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (9, 9, 1, 1)]
    assert report("shared_media_course_groups") == expected


@pytest.fixture
def tabs(campus):
    campus.add("tool_types", (1, "Meet", None), (2, None, None))
    campus.add("extra_courses", (100, 10, None))
    campus.respond(
        "tabs", 100, [tab(1, "b"), tab(1, "B"), tab(2, None, hidden=None), tab("x")]
    )
    campus.respond("tabs", 999, [tab(2, None), {"id": "7", "label": "New"}])


def test_tool_census_counts_all_courses_and_breaks_ties_by_code_point(tabs, report):
    expected = [
        (1, True, 2, 0, 1, "B"),
        (2, True, 2, 1, 1, None),
        (7, False, 1, 0, 1, "New"),
    ]
    assert report("external_tool_census") == expected


def test_only_visible_tabs_of_in_scope_courses_block_tool_type_deletion(tabs, report):
    expected = [(1, "Meet", 2, 1, 1, "blocked"), (2, None, 0, 0, None, "deletable")]
    assert report("restricted_tool_type_delete") == expected


def test_freshness_uses_last_source_status_of_latest_run_per_day(campus, report):
    def make_source_statuses(*times: str) -> list[dict]:
        return [
            {"name": "LMS_API", "updated_at": f"2020-03-08T{time}"} for time in times
        ]

    start = to_epoch("03-08 10:00")
    campus.add(
        "job_reports",
        (1, "CATALOG", start, start + 10, make_source_statuses("09:00:00Z")),
    )
    later_statuses = make_source_statuses("09:30:00Z", "10:02:05.9Z", "11:00:00+01:00")
    campus.add("job_reports", (2, "tools", start + 60, start + 120.9, later_statuses))
    campus.add(
        "job_reports",
        (3, "CATALOG", start + 600, None, make_source_statuses("10:10:00Z")),
    )
    columns = ("run_date", "runs", "job_run_id", "job_name", "age_seconds")
    assert report("source_freshness", *columns) == [(MARCH_8, 2, 2, "TOOLS", -5)]
