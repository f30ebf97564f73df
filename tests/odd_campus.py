"""A small campus dataset in which nearly every row covers an edge case.

All data is synthetic, including the malformed response bodies and the session values.
"""

from __future__ import annotations

from tests.campus import (
    CHANNEL,
    CampusDataBuilder,
    make_audit_page,
    course,
    day,
    make_enrollment_page,
    to_epoch,
    make_meeting_page,
    node,
    tab,
)

FLOAT_UNSAFE_INT = 2**53 + 1


def build_edge_case_campus() -> CampusDataBuilder:
    campus = CampusDataBuilder()
    for populate in (
        _add_courses,
        _add_enrollments,
        _add_activity,
        _add_tools,
        _add_media,
        _add_runs,
    ):
        populate(campus)
    return campus


def _add_courses(campus: CampusDataBuilder) -> None:
    campus.term(1, "Winter", sis=" +007 ", start="2020-03-08T02:30:00Z")
    campus.term(2, "Autumn", end="2020-04-29T23:59:59Z")
    campus.term(3, "Winter", sis="7x", start="2020-02-30T00:00:00Z", end=None)
    campus.respond("courses", "1-1", '[{"id": 100', next_url="second")
    first_page = [
        course(100, name="Replaced"),
        course(101, workflow_state="unpublished", published=False, account_id=11),
        course(102, enrollment_term_id=2, name=' "Quoted",\r\n\\ \N{GRINNING FACE} '),
        course(103, enrollment_term_id=3, sis_course_id=""),
        course(104, account_id=None, created_at="2020-01-05 09:30:00"),
        course(105, enrollment_term_id=None, workflow_state=None),
        course(106, total_students=0),
        course(None),
    ]
    second_page = [
        course(100),
        course(101, total_students=None, name="Has no students now"),
        course(107, name="n" * 257, account_id=12),
        course(108, account_id=99, enrollment_term_id=None),
        course(109, name="\N{GRINNING FACE}" * 256),
        course(FLOAT_UNSAFE_INT, name=None),
    ]
    campus.respond("courses", "1-1", first_page, next_url="second", copies=2)
    campus.respond(
        "courses", "1-1", second_page, page=2, url="second", next_url="third"
    )
    campus.respond("courses", "1-1", [course(666)])
    campus.respond(
        "courses", "1-2", {"errors": [{"message": "gone"}]}, url="me", next_url="me"
    )
    campus.respond("courses", "1-3", " [ ] ")
    accounts = ((10, "Old", None), (11, "Arts", 12), (12, "Arts", 11), (13, None, 13))
    for account_id, name, parent_id in accounts:
        campus.respond(
            "accounts",
            account_id,
            {"id": account_id, "name": name, "parent_account_id": parent_id},
        )
    campus.respond(
        "accounts", "010", {"id": 10, "name": "Music", "parent_account_id": 11}
    )
    campus.respond("accounts", 14, "null")
    campus.respond("accounts", 99, None, status=503)

    campus.stored(100, published="02-01 08:00")
    campus.stored(101, published="02-02 08:00", account=11)
    campus.stored(102, "unpublished", published="02-03 08:00")
    campus.stored(103)
    campus.stored(900)
    events = (
        ("updated", 102, "2020-03-09T00:00:00Z"),
        ("published", 102, "2020-03-08T02:30:00Z"),
    )
    campus.respond(
        "audit",
        102,
        make_audit_page(*events, ("published", 102, "2020-04-01T00:00:00Z")),
    )
    invalid_first = (
        ("published", 103, "soon"),
        ("published", 103, "2020-01-01T00:00:00Z"),
    )
    campus.respond(
        "audit",
        103,
        make_audit_page(*invalid_first),
        page=2,
        url="https://lms.test/103?p=a/2",
    )
    campus.respond(
        "audit",
        100,
        make_audit_page(("published", None, None), ("Published", 100, None)),
    )
    for _ in range(4):
        campus.respond("audit", 104, "<html>", url=None)
    campus.add(
        "legacy_courses",
        (1, 800, None, "Older", 10, None, "completed"),
        (2, 800, FLOAT_UNSAFE_INT, "Newer", 10, "2020-03-08T02:30:00Z", "completed"),
        (3, 100, 5, "Also stored", 10, "2019-02-29T00:00:00Z", "completed"),
    )


def _add_enrollments(campus: CampusDataBuilder) -> None:
    teacher = node(3, user=9, type="TeacherEnrollment")
    second_page = (
        node(1, state="inactive"),
        node("x", section_name="Renamed"),
        node("004", user=8),
    )
    campus.respond("enrollments", 100, make_enrollment_page(*second_page), page=2)
    first_page = (
        node(1),
        node(2, section=51),
        teacher,
        node(5, user="u"),
        node(6, section="-1"),
    )
    campus.respond(
        "enrollments",
        100,
        make_enrollment_page(*first_page, more=True, cursor="c1"),
        copies=2,
    )
    campus.respond("enrollments", 100, make_enrollment_page(node(2, user=70)))
    campus.respond(
        "enrollments",
        101,
        make_enrollment_page(node(FLOAT_UNSAFE_INT, 101), more=True, cursor="c2"),
    )
    campus.respond(
        "enrollments", 101, make_enrollment_page({"_id": None}, {"_id": ""}), page=3
    )
    unnamed = node(8, 102, section=52, section_name=None, type=None)
    campus.respond(
        "enrollments",
        102,
        make_enrollment_page(unnamed, node(9, 102), node(10, 555), more=None),
    )
    campus.respond("enrollments", 103, {"data": {"course": None}})
    campus.respond("enrollments", 104, {"data": {"course": {}}}, page=2)
    campus.respond("enrollments", 105, "", status=500)
    campus.add("section_dim", (50, "a"), (50, "b"), (50, None), (51, None), (77, "z"))


def _add_activity(campus: CampusDataBuilder) -> None:
    days = [
        day("04-01", 5),
        day("04-01", 5),
        day("04-01", None),
        day("04-08", 0),
        day("04-15", 2),
    ]
    campus.respond("activity", 100, days)
    campus.respond(
        "activity", 102, [day("04-16", 3), day("02-30"), day(None), day("04-30", 9)]
    )
    campus.respond("activity", 103, [day("03-02", 4), day("03-03")])
    campus.respond(
        "activity", "other", [day("03-02", 4)], url="https://lms.test/courses/103"
    )
    campus.respond("activity", 101, [day("04-20", participations=None)])
    campus.respond("activity", 109, [day("04-20")], url="https://lms.test/login")
    campus.respond("activity", FLOAT_UNSAFE_INT, [])
    campus.respond("activity", 555, [day("04-20")])
    campus.respond("activity", 104, "{}", status=404)


def _add_tools(campus: CampusDataBuilder) -> None:
    campus.add(
        "tool_types",
        (1, "Meet", "Meetings"),
        (2, None, None),
        (3, "Unused", "Meetings"),
    )
    campus.add(
        "extra_courses",
        (50, 11, None),
        (50, 11, None),
        (100, 77, "Other"),
        (101, 11, "x"),
    )
    hidden_variants = [tab(1, hidden=value) for value in (True, False, None)]
    campus.respond(
        "tabs",
        100,
        [{"id": "home"}, tab(1, "zoom"), *hidden_variants, tab(9, "New"), tab(1)],
    )
    campus.respond(
        "tabs", 50, [{"id": "2", "label": " Zoom"}, tab("01"), tab("1x"), {"id": None}]
    )
    for course_id in (104, 107, 555):
        campus.respond("tabs", course_id, [tab(1), tab(2, None)])
    meeting = ("a", "h1", "2020-03-08 02:30:00")
    campus.respond("meetings", 100, make_meeting_page(5, meeting, meeting))
    campus.respond(
        "meetings",
        100,
        make_meeting_page(9, ("b", None, "2020-03-20 10:00:00")),
        page=3,
    )
    campus.respond(
        "meetings",
        100,
        make_meeting_page(9, ("beyond", "h", "2020-03-21 10:00:00")),
        page=4,
    )
    campus.respond(
        "meetings",
        50,
        make_meeting_page(2, ("c", "h2", "never"), ("d" * 101, "h2", meeting[2])),
    )
    campus.respond("meetings", 104, make_meeting_page(1, meeting))
    campus.respond("meetings", 107, make_meeting_page(0, meeting))
    campus.respond("meetings", 555, make_meeting_page(1, meeting, size=0))
    campus.respond("meetings", 556, {"status": False})
    campus.add(
        "launch_pages",
        (
            1,
            100,
            "t",
            "session",
            '// scid "\r\nscid: "a", b: "c"\r\nX-XSRF-TOKEN", v: "t"',
        ),
        (2, 100, "t", "session", 'scid: ""'),
        (3, 100, "t", "session", None),
        (4, 100, "t", "form", "<form><input name=a></form>"),
    )


def _add_media(campus: CampusDataBuilder) -> None:
    for event_time in (
        "03-01",
        "03-08 02:30",
        "03-19 23:10",
        "04-29 23:59:59.999999",
        "04-30",
    ):
        campus.event(event_time)
    campus.event("03-19 23:20", stored="03-25 00:00", viewer=None)
    campus.event("03-19 23:10", stored="03-25 00:00", media="m2")
    campus.event("04-20 12:00", 101, stored="05-01 00:00", media=None)
    campus.event("04-30 01:00", stored="04-30 00:30")
    for _ in range(2):
        campus.event("04-02 10:00", " +0102 ", event_id=0)
    for course_id in (
        None,
        "",
        100.0,
        "0x64",
        {"id": 100},
        True,
        "9" * 19,
        -5,
        FLOAT_UNSAFE_INT,
        "100\n",
    ):
        campus.event("04-03 10:00", course_id)
    for overrides in (
        {"ed_app": None},
        {"type": None},
        {"action": "started"},
        {"event": None},
    ):
        campus.event("04-03 11:00", **overrides)
    campus.event("04-03 11:00", event="{")

    campus.entry(
        "m1",
        "03-02 00:00",
        f"{CHANNEL}100,{CHANNEL}100>InContext,{CHANNEL}100",
        name=None,
    )
    campus.entry("m1", "03-02 00:00", f"{CHANNEL}101", fetched="03-26 00:00")
    campus.entry(
        "m2",
        "03-02 00:00",
        f"{CHANNEL}0101>a>InContext,{CHANNEL}102",
        fetched="03-27 00:00",
    )
    campus.entry(
        "m3",
        "03-01 12:00",
        f"{CHANNEL}{FLOAT_UNSAFE_INT}",
        fetched="04-02 00:00",
        duration=None,
    )
    campus.entry(
        "m4", "04-20 00:00", f"{CHANNEL}ab12,{CHANNEL}, {CHANNEL}100,,{CHANNEL}7\n"
    )
    campus.entry("m5", "02-29 23:59:59", None)
    campus.entry("m" * 21, "04-21 00:00", "Other>x,Campus_LMS_old", name="n" * 201)


def _add_runs(campus: CampusDataBuilder) -> None:
    timestamps = (
        "2020-03-08T02:30:00.5+00:00",
        "2020-03-09T00:00:00Z",
        "2020-03-08T02:30:00",
        "2020-03-08T02:30:00-00:00",
        "2020-02-30T00:00:00Z",
        None,
    )
    sources = [{"name": "LMS_API", "updated_at": timestamp} for timestamp in timestamps]
    start = to_epoch("03-08 02:00") + 0.9
    campus.add(
        "job_reports",
        (
            1,
            "catalog",
            start,
            start + 400_000.5,
            [*sources, {"name": "lms_api"}, {"name": None}],
        ),
        (2, "MEDIA", start, start - 5, sources[:2]),
        (3, "Tools", start, start - 5, None),
        (4, "MEDIA", start, None, sources[-1:]),
        (5, " MEDIA", start, start, []),
        (6, None, start, start, sources),
    )
    dates = (
        "2020-04-29 03:10:00.12+0530",
        "2020-04-29 03:10:00.1+1801",
        "2020-04-29 03:10:00+0000",
    )
    campus.add(
        "warehouse_metadata", *(("canvasdatadate", value) for value in (*dates, None))
    )
    campus.add("warehouse_metadata", ("other", "2019-01-01 00:00:00.0+0000"))
