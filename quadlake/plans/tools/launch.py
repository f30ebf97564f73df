"""Parse the meeting tool's launch pages for the form to post and the session credentials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.html_forms import (
    decode_attribute,
    extract_first_form_tags,
    extract_raw_attribute,
)
from quadlake.functions.text import extract_script_value
from quadlake.operators.dedupe import keep_last
from quadlake.sources.pages import course_request_key

# Keys of the session id and the XSRF token in the session script.
SESSION_KEY = "scid"
TOKEN_KEY = "X-XSRF-TOKEN"


def extract_form_fields(launch_pages: DataFrame) -> DataFrame:
    """Extract the named inputs of each page's first form, keeping the last input per name."""
    forms = launch_pages.filter(F.col("html").rlike("(?i)<form")).select(
        "page_id",
        F.explode(F.array(extract_first_form_tags(F.col("html")))).alias("tags"),
    )
    inputs = forms.withColumn(
        "action", extract_raw_attribute(F.get("tags", 0), "action")
    ).select("page_id", "action", F.posexplode("tags").alias("position", "tag"))
    tag = F.col("tag")
    raw_attrs = F.array(
        extract_raw_attribute(tag, "name"),
        extract_raw_attribute(tag, "value"),
        "action",
    )
    decoded = inputs.filter(F.col("position") > 0).select(
        "page_id",
        "position",
        F.explode(F.array(F.transform(raw_attrs, decode_attribute))).alias("texts"),
    )
    columns = ("field_name", "field_value", "form_action")
    fields = decoded.select(
        "page_id",
        "position",
        *(F.col("texts")[i].alias(name) for i, name in enumerate(columns)),
    ).filter(F.col("field_name").isNotNull())
    return keep_last(fields, ["page_id", "field_name"], ["position"]).drop("position")


def extract_session_values(launch_pages: DataFrame) -> DataFrame:
    """Extract each session page's session id and XSRF token; fetching meetings requires both."""
    sessions = _with_session_values(launch_pages.filter(F.col("step") == "session"))
    is_ready = _has_session_credentials().alias("ready")
    return sessions.select("page_id", "course_id", "scid", "xsrf_token", is_ready)


def classify_launch_outcomes(
    courses: DataFrame, launch_pages: DataFrame, meeting_totals: DataFrame
) -> DataFrame:
    """Label each course with the first launch step that never succeeded, or else ``fetched``.

    The steps are opening the tool, finding a form, extracting both session credentials, and
    fetching the first page of meetings, as recorded in ``meeting_totals``.
    """
    has_form = (F.col("step") == "form") & extract_first_form_tags(
        F.col("html")
    ).isNotNull()
    is_ready = (F.col("step") == "session") & _has_session_credentials()
    launches = (
        _with_session_values(launch_pages)
        .groupBy("course_id")
        .agg(F.bool_or(has_form).alias("has_form"), F.bool_or(is_ready).alias("ready"))
    )
    outcome = (
        F.when(F.isnull("has_form"), "not_opened")
        .when(~F.col("has_form"), "no_form")
        .when(~F.col("ready"), "no_session")
        .when(F.isnull("total"), "no_pages")
        .otherwise("fetched")
    )
    return (
        courses.select("*", course_request_key())
        .join(launches, "course_id", "left")
        .join(meeting_totals, "request_key", "left")
        .select(
            *courses.columns, outcome.alias("outcome"), F.col("total").alias("meetings")
        )
    )


def _with_session_values(pages: DataFrame) -> DataFrame:
    html = F.col("html")
    columns = {
        "scid": extract_script_value(html, SESSION_KEY),
        "xsrf_token": extract_script_value(html, TOKEN_KEY),
    }
    return pages.withColumns(columns)


def _has_session_credentials() -> Column:
    return ((F.col("scid") != "") & (F.col("xsrf_token") != "")).eqNullSafe(True)
