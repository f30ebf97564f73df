"""Test data builders for small landed tables. All names, addresses and ids are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadlake.plans.gathered import StagingTables
from quadlake.settings import DEFAULTS, Settings
from quadlake.sources.landed import SCHEMAS

PLAYER = "https://video.campus.example/app"
CHANNEL = "Campus_LMS>site>channels>"


def at(text: str) -> datetime:
    """Parse a string such as ``03-08 02:30`` as a datetime in 2020."""
    return datetime.fromisoformat(f"2020-{text}")


def to_epoch(text: str) -> int:
    return int(at(text).replace(tzinfo=timezone.utc).timestamp())


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and rows given as tuples or dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def course(course_id, **changes) -> dict:
    """Build a record for the course listing."""
    return {
        "id": course_id,
        "sis_course_id": f"S{course_id}",
        "name": f"Course {course_id}",
        "account_id": 10,
        "enrollment_term_id": 1,
        "created_at": "2020-01-05T09:30:00Z",
        "workflow_state": "available",
        "published": True,
        "total_students": 3,
        **changes,
    }


def node(
    enrollment_id, course_id=100, user=7, section=50, section_name="A", **changes
) -> dict:
    """Build a GraphQL node for an enrollment page."""
    return {
        "_id": str(enrollment_id),
        "state": "active",
        "type": "StudentEnrollment",
        "section": {"_id": str(section), "name": section_name},
        "user": {"_id": str(user)},
        "course": {"_id": str(course_id)},
        **changes,
    }


def make_enrollment_page(
    *nodes: dict, more: bool | None = False, cursor: str | None = None
) -> dict:
    connection = {
        "nodes": nodes,
        "pageInfo": {"endCursor": cursor, "hasNextPage": more},
    }
    return {"data": {"course": {"enrollmentsConnection": connection}}}


def day(date: str | None, views=1, participations=0) -> dict:
    return {
        "date": date and f"2020-{date}",
        "views": views,
        "participations": participations,
    }


def make_audit_page(*events: tuple) -> dict:
    """Build an audit page from ``(event_type, course_id, created_at)`` tuples."""
    records = [
        {
            "event_type": event_type,
            "created_at": created_at,
            "links": {"course": course_id},
        }
        for event_type, course_id, created_at in events
    ]
    return {"events": records}


def tab(tool_id, label="Zoom", **more) -> dict:
    return {"id": f"context_external_tool_{tool_id}", "label": label, **more}


def make_meeting_page(total, *meetings: tuple, size=2) -> dict:
    """Build a meeting page from ``(meeting_id, host_id, start)`` tuples."""
    records = [
        {"meetingId": meeting_id, "hostId": host_id, "startTime": start, "status": 0}
        for meeting_id, host_id, start in meetings
    ]
    return {"result": {"total": total, "pageSize": size, "list": records}}


class CampusDataBuilder:
    """Builds a test's landed tables row by row."""

    def __init__(self):
        self.rows = {table: [] for table in SCHEMAS}

    def add(self, table: str, *rows) -> None:
        self.rows[table] += rows

    def respond(self, source, key, body, page=1, status=200, copies=1, **more) -> None:
        """Add a response to the log. Bodies other than strings or None are serialized as JSON."""
        response_id = len(self.rows["response_log"]) + 1
        row = {
            "response_id": response_id,
            "source": source,
            "request_key": str(key),
            "page": page,
            "attempt": 1,
            "requested_at": at("03-08 01:58") + timedelta(seconds=25 * response_id),
            "status": status,
            "url": f"https://lms.test/courses/{key}/{source}?page={page}",
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
            **more,
        }
        self.add("response_log", *[row] * copies)

    def event(
        self, time, course_id=100, stored=None, media="m1", viewer="u1", **more
    ) -> None:
        extensions = {"kaf:course_id": course_id}
        payload = json.dumps(
            {"actor": {"id": viewer}, "object": {"extensions": extensions}}
        )
        row = {
            "event_id": len(self.rows["media_events"]) + 1,
            "event_time": at(time),
            "stored_at": at(stored or time),
            "ed_app": PLAYER,
            "type": "MediaEvent",
            "action": "Started",
            "object_id": media,
            "event": payload,
        }
        self.add("media_events", row | more)

    def entry(
        self, media, created, categories, fetched=None, name="Clip", duration=60
    ) -> None:
        row_id = len(self.rows["media_entries"]) + 1
        row = (
            row_id,
            at(fetched or created),
            media,
            to_epoch(created),
            name,
            duration,
            categories,
        )
        self.add("media_entries", row)

    def term(
        self,
        term_id,
        name,
        sis="70",
        start="2020-01-08T05:00:00Z",
        end="2020-05-02T04:00:00Z",
    ):
        self.add("term_objects", (term_id, name, sis, start, end))

    def stored(self, course_id, state="available", published=None, account=10) -> None:
        timestamps = (at("01-05 09:30"), published and at(published))
        names = (f"S{course_id}", f"Course {course_id}")
        self.add("stored_courses", (course_id, *names, account, 1, *timestamps, state))

    def table(self, name: str) -> DataFrame:
        return make_df(SCHEMAS[name], self.rows[name])

    def gathered(self, settings: Settings = DEFAULTS) -> StagingTables:
        inputs = {name: self.table(name) for name in SCHEMAS}
        return StagingTables(SparkSession.active(), "", settings, inputs)

    def write(self, folder: Path) -> str:
        folder.mkdir(parents=True, exist_ok=True)
        for name, rows in self.rows.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
            )
        return str(folder)
