"""Schemas, keys and constraints of the reporting tables.

Readers, writers, data quality reports and the quarantine all use these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        required: Whether the column is NOT NULL. Key columns are never null by construction.
        max_length: The maximum length in Unicode code points.
        unique: Whether values should be unique across rows.
        int32: Whether the reporting database stores the column as a 32-bit integer.
        parent: The referenced table, if the column is a foreign key.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    unique: bool = False
    int32: bool = False
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. An empty ``key`` means that duplicate rows are allowed.

    ``partitioning`` is a SQL expression that maps each row to a date or bucket partition. It
    depends only on the key, so a load can look up a key by reading a single partition.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    partitioning: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference a parent table."""
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[Table]:
        """The tables referenced by this table's foreign keys."""
        return [field.parent for field in self.foreign_keys]

    def extended(self, ddl: str) -> Table:
        """Return a copy of the table with the columns in ``ddl`` appended."""
        return replace(self, fields=self.fields + parse_fields(ddl))


def parse_fields(ddl: str) -> tuple[Field, ...]:
    """Parse a DDL string like ``"page int, url string"`` into fields without constraints."""
    return tuple(Field(*column.split()) for column in ddl.split(", "))


def hash_partition_expr(columns: str, count: int = 16) -> str:
    """Build a hash partition expression that distributes unordered keys evenly."""
    return f"pmod(xxhash64({columns}), {count})"


def id_block_partition_expr(
    column: str, block_size: int = 1 << 24, count: int = 4096
) -> str:
    """Build a partition expression for sequential ids that colocates recent ones."""
    return f"pmod({column} DIV {block_size}, {count})"


TERM = Table(
    "term",
    ("term_id",),
    (
        Field("term_id", "bigint"),
        Field("name", "string", required=True, max_length=100, unique=True),
        Field("sis_id", "bigint", required=True),
        Field("start_at", "timestamp_ntz", required=True),
        Field("end_at", "timestamp_ntz", required=True),
    ),
)

ACCOUNT = Table(
    "account",
    ("account_id",),
    (
        Field("account_id", "bigint"),
        Field("name", "string", required=True, max_length=100, unique=True),
        Field("sis_id", "string", max_length=256, unique=True),
    ),
)

COURSE = Table(
    "course",
    ("course_id",),
    (
        Field("course_id", "bigint", int32=True),
        Field("sis_id", "string", max_length=256),
        Field("name", "string", required=True, max_length=256),
        Field("account_id", "bigint", required=True, int32=True, parent=ACCOUNT),
        Field("term_id", "bigint", required=True, int32=True, parent=TERM),
        Field("created_at", "timestamp_ntz"),
        Field("published_at", "timestamp_ntz"),
        Field("workflow_state", "string", required=True, max_length=25),
    ),
)

SECTION = Table(
    "section",
    ("section_id",),
    (
        Field("section_id", "bigint"),
        Field("name", "string", required=True, max_length=200),
        Field("sis_id", "string", max_length=256),
    ),
)

ENROLLMENT = Table(
    "enrollment",
    ("enrollment_id",),
    (
        Field("enrollment_id", "bigint", int32=True),
        Field("user_id", "bigint", required=True),
        Field("course_id", "bigint", required=True, int32=True, parent=COURSE),
        Field("section_id", "bigint", required=True, int32=True, parent=SECTION),
        Field("role_type", "string", required=True, max_length=25),
        Field("workflow_state", "string", required=True, max_length=25),
    ),
)

USAGE = Table(
    "usage",
    (),
    (
        Field("course_id", "bigint", int32=True, parent=COURSE),
        Field("usage_date", "date", required=True),
        Field("views", "bigint", required=True),
        Field("participations", "bigint", required=True),
    ),
)

# Usage rows have no natural key; a catalog refresh assigns a surrogate key on write.
NUMBERED_USAGE = Table(USAGE.name, ("id",), (Field("id", "bigint"), *USAGE.fields))

MEDIA = Table(
    "media",
    ("media_id",),
    (
        Field("media_id", "string", max_length=20),
        Field("run", "int"),
        Field("created_at", "timestamp_ntz"),
        Field("name", "string", required=True, max_length=200),
        Field("duration", "bigint", required=True),
    ),
)

LINK = Table(
    "link",
    ("media_id", "course_id", "in_context"),
    (
        Field("media_id", "string", parent=MEDIA),
        Field("course_id", "bigint", int32=True),
        Field("in_context", "boolean"),
        Field("delivery_id", "bigint"),
        Field("batch", "int"),
    ),
    hash_partition_expr("media_id"),
)

HOUR_KEY = ("event_hour_utc", "course_id")
HOUR_PARTITION_EXPR = "left(event_hour_utc, 10)"
HOUR_FIELDS = (
    Field("event_hour_utc", "string"),
    Field("course_id", "bigint", int32=True),
    Field("event_time_utc_latest", "timestamp_ntz"),
    Field("event_count", "bigint"),
)

# Append-only: the same hour and course can have multiple rows, one per load.
HOURLY = Table(
    "hourly",
    ("id",),
    (
        Field("id", "bigint"),
        Field("run", "int"),
        *HOUR_FIELDS,
        Field("merged_rows", "bigint"),
    ),
)

# One row per hour and course, including late-arriving events.
EXACT_HOURLY = Table(
    "exact_hourly",
    HOUR_KEY,
    (*HOUR_FIELDS, Field("first_run", "int"), Field("last_run", "int")),
    HOUR_PARTITION_EXPR,
)

PLACEMENT = Table(
    "placement",
    ("placement_id",),
    (
        Field("placement_id", "bigint"),
        Field("course_id", "bigint"),
        Field("account_id", "bigint", required=True),
        Field("course_name", "string", max_length=200),
        Field("type_id", "bigint"),
        Field("label", "string"),
    ),
)

MEETING = Table(
    "meeting",
    ("id",),
    (
        Field("id", "bigint"),
        Field("placement_id", "bigint", parent=PLACEMENT),
        Field("meeting_id", "string", required=True, max_length=100),
        Field("host_id", "string", required=True, max_length=100),
        Field("start_time", "timestamp_ntz", required=True),
        Field("status", "int"),
    ),
)

JOB_RUN = Table(
    "job_run",
    ("job_run_id",),
    (
        Field("job_run_id", "bigint"),
        Field("report_id", "bigint"),
        Field("job_name", "string", required=True, max_length=50),
        Field("started_at", "timestamp_ntz", required=True),
        Field("finished_at", "timestamp_ntz", required=True),
        Field("duration_seconds", "bigint"),
        Field("duration_text", "string"),
        Field("sources", "bigint"),
    ),
)

SOURCE_STATUS = Table(
    "source_status",
    ("job_run_id", "position"),
    (
        Field("job_run_id", "bigint", parent=JOB_RUN),
        Field("position", "int"),
        Field("source_name", "string", required=True, max_length=50),
        Field("data_updated_at", "timestamp_ntz", required=True),
    ),
)

# Listed in dependency order: parent tables before their children.
CATALOG_TABLES = (TERM, ACCOUNT, COURSE, SECTION, ENROLLMENT, NUMBERED_USAGE)
MEDIA_TABLES = (HOURLY, MEDIA, LINK)
TOOL_TABLES = (PLACEMENT, MEETING)
RUN_TABLES = (JOB_RUN, SOURCE_STATUS)


def define_violation_table(name: str) -> Table:
    """Define a table of constraint violations: the target table, the reason and the row as JSON."""
    return Table(
        name, (), parse_fields("table_name string, reason string, record string")
    )


# Quarantined rows were rejected from their table. Findings were loaded but flagged for review.
CATALOG_QUARANTINE = define_violation_table("catalog_quarantine")
CATALOG_FINDING = define_violation_table("catalog_finding")
TOOL_QUARANTINE = define_violation_table("tool_quarantine")
MEDIA_FINDING = define_violation_table("media_finding")
