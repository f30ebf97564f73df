"""Tests for the business rules, using the edge-case campus dataset."""

from __future__ import annotations

from datetime import date

import pytest

from quadlake.plans.catalog import terms
from quadlake.plans.media import items
from quadlake.plans.responses import enrollment_pages, retries
from quadlake.plans.runs import history
from quadlake.plans.tools import meetings
from tests.campus import at
from tests.compare import collect_sorted_rows
from tests.odd_campus import FLOAT_UNSAFE_INT, build_edge_case_campus


@pytest.fixture(scope="module")
def data():
    return build_edge_case_campus().gathered()


def test_unparseable_term_values_become_null_and_are_reported(data):
    assert collect_sorted_rows(data.terms, "term_id", "sis_id") == [
        (1, 7),
        (2, 70),
        (3, None),
    ]
    assert collect_sorted_rows(
        terms.find_parse_failures(data.landed("term_objects"))
    ) == [
        (3, "sis_term_id", "7x"),
        (3, "start_at", "2020-02-30T00:00:00Z"),
    ]


def test_courses_keep_latest_record_with_students_from_accepted_pages(data):
    names_by_id = dict(collect_sorted_rows(data.courses, "course_id", "name"))
    assert list(names_by_id) == [
        100,
        101,
        102,
        103,
        104,
        105,
        107,
        108,
        109,
        FLOAT_UNSAFE_INT,
    ]
    assert (names_by_id[100], names_by_id[101]) == ("Course 100", "Course 101")


def test_keeps_latest_version_of_accounts_with_courses_only(data):
    assert collect_sorted_rows(data.accounts, "account_id", "name") == [
        (10, "Music"),
        (11, "Arts"),
        (12, "Arts"),
    ]


def test_enrollments_are_deduplicated_by_response_order_not_page_order(data):
    enrollments_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_rows(data.enrollments.drop("course_id", "role_type"))
    }
    assert enrollments_by_id[1] == (7, 50, "active")
    assert enrollments_by_id[2] == (7, 51, "active")
    assert (
        enrollments_by_id[4][0],
        enrollments_by_id[5][0],
        enrollments_by_id[6][1],
    ) == (8, None, None)


def test_warehouse_join_does_not_duplicate_sections(data):
    assert collect_sorted_rows(data.sections) == [
        (50, "A", "b"),
        (51, "A", None),
        (52, None, None),
    ]


def test_usage_rows_are_deduplicated_within_and_across_pages(data):
    usage = collect_sorted_rows(data.usage, "course_id", "usage_date", "views")
    assert usage[:2] == [(100, date(2020, 4, 1), None), (100, date(2020, 4, 1), 5)]
    assert usage.count((102, None, 1)) == usage.count((103, date(2020, 3, 2), 4)) == 1
    assert len(usage) == len(set(usage)) == 11


def test_stored_publication_times_are_reused_only_for_courses_stored_as_available(data):
    assert collect_sorted_rows(
        data.dated_courses, "course_id", "published_at", "origin"
    )[:4] == [
        (100, at("02-01 08:00"), "stored"),
        (101, at("02-02 08:00"), "stored"),
        (102, at("03-08 02:30"), "audit"),
        (103, None, "none"),
    ]


def test_retry_policy_is_applied_per_source(data):
    failing_df = retries.failing_pages(data.log, retries.STANDARD_POLICY)
    assert collect_sorted_rows(
        failing_df, "source", "attempts", "decision", "attempts_left"
    ) == [
        ("accounts", 1, "retry", 2),
        ("activity", 1, "refused", 0),
        ("audit", 4, "exhausted", 0),
        ("enrollments", 1, "retry", 2),
    ]


def test_fetch_resumes_at_first_missing_page(data):
    assert collect_sorted_rows(
        enrollment_pages.find_incomplete_courses(data.courses, data.log)
    )[:6] == [
        (101, "in_progress", 2, 2, "c2"),
        (102, "in_progress", 1, 2, None),
        (103, "stalled", 1, 1, None),
        (104, "in_progress", 1, 1, None),
        (105, "stalled", 1, 1, None),
        (107, "unstarted", 0, 1, None),
    ]


def test_reporting_period_bounds_are_exclusive(data):
    assert collect_sorted_rows(
        data.hourly, "event_hour_utc", "course_id", "event_count"
    ) == [
        ("2020-03-08 02", 100, 1),
        ("2020-03-19 23", 100, 3),
        ("2020-04-02 10", 102, 2),
        ("2020-04-03 10", -5, 1),
        ("2020-04-03 10", FLOAT_UNSAFE_INT, 1),
        ("2020-04-20 12", 101, 1),
        ("2020-04-29 23", 100, 1),
    ]


def test_links_use_all_entry_versions_and_require_exact_category_paths(data):
    assert collect_sorted_rows(data.links) == [
        ("m1", 100, False),
        ("m1", 100, True),
        ("m1", 101, False),
        ("m2", 101, True),
        ("m2", 102, False),
        ("m3", FLOAT_UNSAFE_INT, False),
    ]


def test_keyset_page_boundary_can_split_rows_within_same_second(data):
    pages_df = items.paginate_by_keyset(data.landed("media_entries"), page_size=3)
    assert collect_sorted_rows(
        pages_df, "page", "position", "media_id", "resume_media_id"
    )[2:4] == [
        (1, 3, "m1", None),
        (2, 1, "m2", "m1"),
    ]


def test_placements_exclude_tabs_with_hidden_field_and_number_extra_courses_last(data):
    expected_course_ids = [100, 100, 104, 104, 107, 107, 50, 50]
    assert collect_sorted_rows(data.placements, "placement_id", "course_id") == list(
        enumerate(expected_course_ids, 1)
    )


def test_first_page_determines_expected_meeting_page_count(data):
    expected = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, "a"),
        (8, "c"),
    ]
    actual = collect_sorted_rows(data.meetings, "id", "placement_id", "meeting_id")
    assert actual[:-1] == [
        (row_id, *meeting) for row_id, meeting in enumerate(expected)
    ]
    coverage = collect_sorted_rows(meetings.compute_page_coverage(data.meeting_pages))
    assert (coverage[0], coverage[2]) == (
        ("100", 5, 3, 2, 2, 3),
        ("107", 0, 0, 0, None, 0),
    )


def test_source_statuses_require_known_name_and_utc_timestamp(data):
    validated_df = history.validate_source_statuses(data.landed("job_reports")).filter(
        "report_id = 1"
    )
    expected_verdicts = (
        "ok ok not_utc not_utc bad_time defaulted bad_name bad_name".split()
    )
    assert collect_sorted_rows(validated_df, "position", "verdict") == list(
        enumerate(expected_verdicts, 1)
    )
