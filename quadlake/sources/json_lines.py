"""JSON Lines landing files: one response per line, with the response log's columns as fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.functions.json_text import parse_json_if_valid
from quadlake.sources.landed import SCHEMAS, create_file_stream_reader

REQUIRED_FIELDS = (
    "response_id",
    "source",
    "request_key",
    "page",
    "attempt",
    "requested_at",
    "status",
)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each ``line`` of the files arriving in ``folder``, with its source ``file`` path."""
    lines = create_file_stream_reader(spark, files_per_batch).text(folder)
    return lines.selectExpr("_metadata.file_path AS file", "value AS line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into response columns. Invalid rows keep the raw ``line`` with a ``reason``."""
    values = parse_json_if_valid(F.col("line"), f"struct<{SCHEMAS['response_log']}>")
    parsed = lines.select(
        "*", F.posexplode_outer(values).alias("value_index", "response")
    )
    is_incomplete = F.greatest(
        *(F.isnull(f"response.{name}") for name in REQUIRED_FIELDS)
    )
    reason = F.when(F.isnull("value_index"), "not valid JSON").when(
        is_incomplete, "not a response"
    )
    return parsed.withColumn("reason", reason).select(
        "file",
        "reason",
        F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
        "response.*",
    )
