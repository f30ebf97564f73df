"""Test dashboards against hand-computed results for a small campus. 2 March 2020 is a Monday."""

from __future__ import annotations

from datetime import date

import pytest

from quadlake.plans.dashboards import queries
from tests.campus import (
    CHANNEL,
    CampusDataBuilder,
    at,
    make_audit_page,
    course,
    day,
    make_enrollment_page,
    make_meeting_page,
    node,
    tab,
)
from tests.compare import collect_sorted_rows


def parse_date(text: str) -> date:
    return at(text).date()


def add_catalog(campus: CampusDataBuilder) -> None:
    """Add courses 100-102 to account 10, 200-205 to its sub-account 11, and 300 with no account."""
    campus.term(1, "Winter")
    campus.term(2, "Autumn", start="2019-09-01T00:00:00Z", end="2020-04-30T00:00:00Z")
    courses = [
        course(100),
        course(101),
        course(102, workflow_state="unpublished", published=False),
    ]
    courses += [course(n, account_id=11, enrollment_term_id=2) for n in range(200, 206)]
    campus.respond("courses", "1-1", [*courses, course(300, account_id=None)])
    campus.respond("accounts", 10, {"id": 10, "name": "Arts", "parent_account_id": 1})
    campus.respond("accounts", 11, {"id": 11, "name": "Music", "parent_account_id": 10})
    enrollments = [
        node(1, 100, user=7),
        node(2, 100, user=7, section=51),
        node(3, 100, user=8),
        node(4, 100, user=8, type="TeacherEnrollment"),
        node(5, 100, user=9, state="invited"),
        node(6, 101, user=9, type="ObserverEnrollment"),
        node(7, 102, user=7),
        node(8, 200, user=7),
        node(9, 200, user=6),
    ]
    campus.respond("enrollments", 100, make_enrollment_page(*enrollments))
    campus.stored(100, published="01-07 23:59:59")
    campus.respond(
        "audit", 101, make_audit_page(("published", 101, "2020-01-10T00:00:00Z"))
    )
    campus.respond(
        "audit", 300, make_audit_page(("published", 300, "2020-01-10T23:00:00Z"))
    )


def add_activity(campus: CampusDataBuilder) -> None:
    activity = [
        day("03-01", 4, 1),
        day("03-02", 5),
        day("03-08", 1),
        day("03-16", 2),
        day(None, 10),
    ]
    campus.respond("activity", 100, [*activity, day("04-16", 1)])
    campus.respond(
        "activity", 101, [day("03-02", 0, 2), day("04-15", 3), day("04-30", 1)]
    )
    for course_id, views in ((205, 9), (203, 2), (204, 2)):
        campus.respond("activity", course_id, [day(None, views)])


def add_video(campus: CampusDataBuilder) -> None:
    starts = [
        ("03-02 09:10", 100, "b"),
        ("03-02 09:50", 101, "b"),
        ("03-08 23:59:59", 100, "a"),
    ]
    for event_time, course_id, media_id in [
        *starts,
        ("03-09 09:00", 100, "z"),
        ("03-02 09:00", 999, "a"),
    ]:
        campus.event(event_time, course_id, media=media_id)
    campus.entry(
        "a", "03-01 23:59:59", f"{CHANNEL}100,{CHANNEL}100>InContext,{CHANNEL}101"
    )
    campus.entry("b", "03-02 00:00", f"{CHANNEL}100,{CHANNEL}200", duration=None)
    campus.entry("c", "03-08 00:00", f"{CHANNEL}100", duration=5)


def add_tools(campus: CampusDataBuilder) -> None:
    campus.add(
        "tool_types", (1, "Meet", "Live"), (2, "Call", "Live"), (3, "Quiz", None)
    )
    campus.respond("tabs", 100, [tab(1), tab(2, "zoom")])
    campus.respond("tabs", 201, [tab(1), tab(3, hidden=False)])
    meetings = [("m", "h1", "2020-03-08 23:59:59")] * 2 + [
        ("m", "h2", "2020-03-09 00:00:00")
    ]
    campus.respond(
        "meetings", 100, make_meeting_page(1, *meetings, ("n", "h1", "soon"))
    )
    campus.respond(
        "meetings", 201, make_meeting_page(1, ("o", None, "2020-03-10 10:00:00"))
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    campus = CampusDataBuilder()
    for populate in (add_catalog, add_activity, add_video, add_tools):
        populate(campus)
    return campus.write(tmp_path_factory.mktemp("dashboards"))


EXPECTED = {
    # User 7 is in two sections and user 8 has both roles. Observer-only courses are excluded.
    "course_roster_counts": [
        (100, 1, 5, 2, 1, 2, 2.0),
        (102, 1, 1, 1, 0, 1, None),
        (200, 2, 2, 2, 0, 1, None),
    ],
    "student_course_load": [(1, 1, 0, 1), (1, 2, 1, 1), (2, 1, 0, 2)],
    # Undated views are included, and multiple enrollments don't inflate view totals.
    "account_term_summary": [
        (10, 1, "Arts", "Winter", 3, 2, 2 / 3, 2, 27, 3),
        (11, 2, "Music", "Autumn", 6, 6, 1.0, 2, 13, 0),
    ],
    # User 7 is enrolled as a student in both accounts.
    "account_tree_rollup": [(10, 0, 2, 3, 9, 3), (11, 1, 1, 6, 6, 2)],
    "term_publication_curve": [
        (1, parse_date("01-07"), -1, 1, 1, 0.25),
        (1, parse_date("01-10"), 2, 2, 3, 0.75),
    ],
    # Weeks end on Sunday. Week-over-week change is null if the previous week has no rows.
    "weekly_activity_by_account": [
        (10, parse_date("02-24"), 1, 4, 1, None),
        (10, parse_date("03-02"), 1, 6, 2, 0.5),
        (10, parse_date("03-16"), 1, 2, 0, None),
        (10, parse_date("04-13"), 2, 4, 0, None),
        (10, parse_date("04-27"), 1, 1, 0, None),
    ],
    # Ties are broken by ascending course ID, so 202 ranks sixth and is excluded.
    "top_courses_by_views": [
        (10, 1, 1, 100, "Course 100", 23, 1),
        (10, 1, 2, 101, "Course 101", 4, 2),
        (11, 2, 1, 205, "Course 205", 9, 0),
        (11, 2, 2, 203, "Course 203", 2, 0),
        (11, 2, 3, 204, "Course 204", 2, 0),
        (11, 2, 4, 200, "Course 200", 0, 0),
        (11, 2, 5, 201, "Course 201", 0, 0),
    ],
    # The lookback window includes 14 days ago but excludes the run date. Term 2 has just ended.
    "silent_courses": [
        (101, 10, parse_date("04-15"), 15, 0, True),
        (300, None, None, None, 0, False),
    ],
    # The rolling seven-day window ending 9 March excludes 2 March.
    "media_starts_by_account_day": [
        (None, parse_date("03-02"), 1, 1, 1),
        (10, parse_date("03-02"), 2, 2, 2),
        (10, parse_date("03-08"), 1, 1, 3),
        (10, parse_date("03-09"), 1, 1, 2),
    ],
    "media_hour_of_week_profile": [(1, 1, 9, 3, 2, 0.75), (1, 7, 23, 1, 1, 0.25)],
    # Media items a and b tie on starts in course 100, and a has no starts in course 101.
    "course_media_library": [
        (100, 3, 1, 65, at("03-08"), 1, "a"),
        (101, 1, 0, 60, at("03-01 23:59:59"), 1, None),
        (200, 1, 0, 0, at("03-02"), 1, None),
    ],
    "media_creation_weekly": [
        (10, parse_date("02-24"), 1, 60, 1),
        (10, parse_date("03-02"), 2, 5, 3),
        (11, parse_date("03-02"), 1, 0, 1),
    ],
    # Tools in the same group count once. Tabs with a `hidden` field are excluded, even if false.
    "tool_adoption_by_account": [
        (10, "Live", 2, 2, 1, 0.5),
        (10, "Ungrouped", 2, 0, 0, 0.0),
        (11, "Live", 6, 1, 1, 1 / 6),
        (11, "Ungrouped", 6, 0, 0, 0.0),
    ],
    # Duplicate records and multiple tool placements don't inflate meeting counts.
    "meetings_weekly_by_account": [
        (10, parse_date("03-02"), 1, 1, 1, 1),
        (10, parse_date("03-09"), 1, 1, 1, 0),
        (11, parse_date("03-09"), 1, 0, 1, 1),
    ],
    "course_technology_profile": [
        (100, 1, 10, 2, 23, 1, 3, 3, 2, 2, "both"),
        (101, 1, 10, 0, 4, 2, 1, 1, 0, 0, "video"),
        (102, 1, 10, 1, 0, 0, 0, 0, 0, 0, "neither"),
        (200, 2, 11, 2, 0, 0, 1, 0, 0, 0, "neither"),
        (201, 2, 11, 0, 0, 0, 0, 0, 1, 1, "meetings"),
        (202, 2, 11, 0, 0, 0, 0, 0, 0, 0, "neither"),
        (203, 2, 11, 0, 2, 0, 0, 0, 0, 0, "neither"),
        (204, 2, 11, 0, 2, 0, 0, 0, 0, 0, "neither"),
        (205, 2, 11, 0, 9, 0, 0, 0, 0, 0, "neither"),
        (300, 1, None, 0, 0, 0, 0, 0, 0, 0, "neither"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_dashboard_matches_expected_rows(spark, folder, name):
    assert collect_sorted_rows(getattr(queries, name)(spark, folder)) == EXPECTED[name]
