"""Tests for launch form parsing. The HTML pages are synthetic."""

from __future__ import annotations

from html.parser import HTMLParser

from quadlake.plans.tools.launch import extract_form_fields, classify_launch_outcomes
from quadlake.plans.tools.queries import launch_form_fields
from tests.campus import make_df
from tests.compare import sort_rows, collect_sorted_rows, run_sql


def assert_fields(expected: dict) -> None:
    pages = list(expected)
    actual = {page: {} for page in pages}
    for row in extract_form_fields(
        make_df("page_id bigint, html string", enumerate(pages))
    ).collect():
        actual[pages[row.page_id]][row.field_name] = row.field_value
    assert actual == expected


def test_extracts_only_valid_inputs_from_first_form():
    fields = {"a": None}
    assert_fields(
        {
            None: {},
            "<input name=a>": {},
            "<formula><input name=a>": {},
            "</form><input name=x><FORM><InPuT\nNAME=a></Form ><form><input name=z>": fields,
            "<!-- <form><input name=x></form> --><form><input name=a><!-- <input name=y>": fields,
            "<form><script>'</form><input name=x>'</SCRIPT><input name=a>": fields,
            "<form><textarea><input name=x></textarea><input name=a><inputs name=y>": fields,
            "<form><a title='<input name=x>'>1 < 2 <input name=a><input name=\"cut>": fields,
            "<form name=f><form name=g><input name=a><input value=v>": fields,
            "<form>"
            + "<p>text</p>" * 20_000
            + "<input "
            + "x=1 " * 20_000
            + "name=a>": fields,
        }
    )


def test_parses_attributes_in_any_order_and_quote_style():
    cases = {
        '<input value = \'a > "b"\' name="x"/>': {"x": 'a > "b"'},
        "<input data-name=no name=x data-value=no>": {"x": None},
        "<input title='name=no' name=x value=a/b>": {"x": "a/b"},
        '<input name="" value="">': {"": ""},
        "<input value name=x>": {"x": ""},
        "<input name=x value=1 value=2>": {"x": "1"},
        "<input name=x value=1><input name=X value=2><input name=x>": {
            "x": None,
            "X": "2",
        },
        "<input name=&#120; value=1><input name=x value=2>": {"x": "2"},
    }
    assert_fields({f"<form>{tags}</form>": fields for tags, fields in cases.items()})


def test_character_references_are_decoded_once():
    cases = {
        "&amp;lt; &#39;&#x1F600;&eacute;": "&lt; '\N{GRINNING FACE}\xe9",
        "a&copy=1&b &amp &unknown; & &#;": "a&copy=1&b & &unknown; & &#;",
        "&#0;&#xD800;&#99999999999;&#128;&#xFEFF;": "\ufffd\ufffd\ufffd\N{EURO SIGN}\ufeff",
    }
    assert_fields(
        {f'<form><input name=x value="{raw}">': {"x": v} for raw, v in cases.items()}
    )


def test_course_outcome_is_first_step_no_launch_passed(campus):
    form = "<form></form>"
    script = 'scid "a"\nX-XSRF-TOKEN "b"'
    steps_by_course = {
        2: [("form", "<!-- <form> -->"), ("form", None), ("session", form + script)],
        3: [("form", form + script), ("session", 'scid "a"')],
        4: [("form", None), ("form", form), ("session", None), ("session", script)],
        5: [("form", form), ("session", script)],
    }
    pages = [
        (course_id, "t", *page)
        for course_id, steps in steps_by_course.items()
        for page in steps
    ]
    campus.add(
        "launch_pages", *((page_id, *page) for page_id, page in enumerate(pages))
    )
    courses_df = make_df("course_id bigint", zip(range(1, 6)))
    reported_totals_df = make_df("request_key string, total bigint", [("5", 0)])
    assert collect_sorted_rows(
        classify_launch_outcomes(
            courses_df, campus.table("launch_pages"), reported_totals_df
        )
    ) == [
        (1, "not_opened", None),
        (2, "no_form", None),
        (3, "no_session", None),
        (4, "no_pages", None),
        (5, "fetched", 0),
    ]


class FirstFormParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.form = None
        self.ended = False
        self.fields = {}

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        if tag == "form" and self.form is None:
            self.form = attributes
        elif (
            tag == "input"
            and self.form is not None
            and not self.ended
            and "name" in attributes
        ):
            self.fields[attributes["name"]] = attributes.get("value")

    def handle_endtag(self, tag):
        self.ended |= tag == "form" and self.form is not None


def test_sample_page_fields_match_reference_html_parser(spark, sample_data):
    folder, expected = sample_data / "sf0.1", []
    for page_id, html in run_sql(folder, "SELECT page_id, html FROM launch_pages")[1]:
        parser = FirstFormParser()
        parser.feed(html or "")
        expected += [
            (page_id, *field, parser.form.get("action"))
            for field in parser.fields.items()
        ]
    assert expected
    assert collect_sorted_rows(launch_form_fields(spark, str(folder))) == sort_rows(
        expected
    )
