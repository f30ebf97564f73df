"""Readers for the landed input tables, which always use an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quadlake.model import Table, parse_fields
from quadlake.sinks.folders import Folder

SCHEMAS = {
    "response_log": (
        "response_id bigint, source string, request_key string, page int, attempt int, "
        "requested_at timestamp_ntz, status int, url string, next_url string, body string"
    ),
    "media_events": (
        "event_id bigint, event_time timestamp_ntz, stored_at timestamp_ntz, ed_app string, "
        "type string, action string, object_id string, event string"
    ),
    "media_entries": (
        "delivery_id bigint, fetched_at timestamp_ntz, media_id string, created_epoch bigint, "
        "name string, duration bigint, categories string"
    ),
    "launch_pages": "page_id bigint, course_id bigint, tab_id string, step string, html string",
    "section_dim": "section_id bigint, sis_source_id string",
    "stored_courses": (
        "course_id bigint, sis_id string, name string, account_id bigint, term_id bigint, "
        "created_at timestamp_ntz, published_at timestamp_ntz, workflow_state string"
    ),
    "legacy_courses": (
        "warehouse_id bigint, course_id bigint, sis_id bigint, name string, account_id bigint, "
        "created_at string, workflow_state string"
    ),
    "extra_courses": "course_id bigint, account_id bigint, name string",
    "job_reports": (
        "report_id bigint, job_name string, started_epoch double, finished_epoch double, "
        "sources array<struct<name:string,updated_at:string>>"
    ),
    "fetch_requests": "request_id bigint, source string, request_key string, url string",
    "term_objects": (
        "term_id bigint, name string, sis_term_id string, start_at string, end_at string"
    ),
    "tool_types": "type_id bigint, description string, report_group string",
    "warehouse_metadata": "key string, value string",
}

# Table definition for the stored response log, populated by the ingest stream and the fetch job.
RESPONSE = Table("response", ("response_id",), parse_fields(SCHEMAS["response_log"]))

# Config key for the number of tasks that parse raw text. If unset, the input is not repartitioned.
PARSE_TASKS = "spark.quadlake.parseTasks"

_TEXT_TABLE_ID_COLUMNS = {
    "response_log": "response_id",
    "media_events": "event_id",
    "launch_pages": "page_id",
}


def read_landed(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet``, which may be a single file or a folder.

    The folder may be partitioned. Partitioning ``response_log`` by ``source`` and ``media_events``
    by ``event_date`` (the UTC date of ``event_time``) lets jobs prune unneeded partitions.
    """
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def is_landed(spark: SparkSession, folder: str, table_name: str) -> bool:
    """Return whether the table exists in ``folder``."""
    return bool(Folder(spark, folder).names(f"{table_name}.parquet"))


def repartition_for_parsing(df: DataFrame, table_name: str) -> DataFrame:
    """Repartition a raw text table if ``PARSE_TASKS`` is set in the session.

    A few megabytes of Parquet can take seconds to parse, so the shuffle is worthwhile for
    single-file tables. Filter pushdown and column pruning still apply before the shuffle.
    """
    num_tasks = int(df.sparkSession.conf.get(PARSE_TASKS, "0"))
    if not num_tasks or table_name not in _TEXT_TABLE_ID_COLUMNS:
        return df
    return df.repartition(num_tasks, _TEXT_TABLE_ID_COLUMNS[table_name])


def stream_landed(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files arriving in ``<folder>/<table_name>.parquet``, oldest first."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        SCHEMAS[table_name]
    )
    return reader.parquet(f"{folder}/{table_name}.parquet")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that also picks up files copied in with an old modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
