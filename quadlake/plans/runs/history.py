"""Build run records and data source statuses from job reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.times import (
    TIME_PATTERN,
    DATE_PATTERN,
    duration_text,
    from_epoch_seconds,
    parse_offset_time,
    to_epoch_seconds,
)
from quadlake.operators.ordered import with_row_number

JOB_NAMES = ("CATALOG", "MEDIA", "TOOLS")
SOURCE_NAMES = ("LMS_API", "LMS_TOOLS", "MEDIA_API", "EVENT_STORE", "WAREHOUSE")

# Warehouse metadata key that holds the time of the last data update.
DATA_DATE_KEY = "canvasdatadate"

_REPORTED_TIME_PATTERN = rf"\A({DATE_PATTERN}T{TIME_PATTERN}(?:\.[0-9]{{1,6}})?)(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})?\z"
_ACCEPTED_VERDICTS = ("ok", "defaulted")


def validate_source_statuses(
    reports: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return a ``verdict`` for each reported source, requiring a known name and a UTC timestamp.

    A missing timestamp is accepted and defaults to the run's finish time, or else its start time.
    """
    exploded = reports.select("*", F.posexplode("sources").alias("index", "source"))
    source = F.col("source")
    run_end = from_epoch_seconds(F.coalesce("finished_epoch", "started_epoch"))
    return exploded.withColumn("verdict", _validate_source(source)).select(
        *passthrough_columns,
        "report_id",
        (F.col("index") + 1).alias("position"),
        source["name"].alias("source_name"),
        "verdict",
        F.when(F.col("verdict") == "ok", _parse_reported_time(source))
        .when(F.col("verdict") == "defaulted", run_end)
        .alias("data_updated_at"),
    )


def assign_run_ids(reports: DataFrame, first_id: int = 1) -> DataFrame:
    """Filter to finished runs of known jobs and assign ``job_run_id`` in completion order."""
    finished = reports.filter(_is_known_job() & F.col("finished_epoch").isNotNull())
    normalized = finished.withColumn("job_name", F.upper("job_name"))
    return with_row_number(
        normalized, ["finished_epoch", "report_id"], "job_run_id", first_id
    )


def build_run_records(runs: DataFrame) -> DataFrame:
    """Build the run table with each run's UTC timestamps, duration and accepted source count."""
    seconds = F.greatest(
        F.floor(F.col("finished_epoch") - F.col("started_epoch")), F.lit(0)
    )
    accepted = F.filter(
        "sources", lambda source: _validate_source(source).isin(*_ACCEPTED_VERDICTS)
    )
    return runs.select(
        *("job_run_id", "report_id", "job_name"),
        from_epoch_seconds(F.col("started_epoch")).alias("started_at"),
        from_epoch_seconds(F.col("finished_epoch")).alias("finished_at"),
        seconds.alias("duration_seconds"),
        duration_text(seconds).alias("duration_text"),
        F.coalesce(F.array_size(accepted), F.lit(0)).cast("bigint").alias("sources"),
    )


def build_status_records(runs: DataFrame) -> DataFrame:
    """Build the status table from the accepted sources of each run."""
    validated = validate_source_statuses(
        runs, "job_run_id", "job_name", "finished_epoch"
    )
    return validated.filter(F.col("verdict").isin(*_ACCEPTED_VERDICTS))


def find_unknown_job_names(reports: DataFrame) -> DataFrame:
    """Return unrecognized job names with the number of ``reports`` for each."""
    unknown = reports.filter(~_is_known_job().eqNullSafe(True))
    return unknown.groupBy("job_name").agg(F.count("*").alias("reports"))


def compute_daily_freshness(statuses: DataFrame) -> DataFrame:
    """Compute each source's data age as of its last finished run of each day."""
    timestamped = statuses.withColumn(
        "finished_at", from_epoch_seconds(F.col("finished_epoch"))
    )
    latest = F.max(
        F.struct("job_run_id", "position", "job_name", "data_updated_at", "finished_at")
    )
    daily = timestamped.groupBy(
        "source_name", F.col("finished_at").cast("date").alias("run_date")
    ).agg(F.count_distinct("job_run_id").alias("runs"), latest.alias("latest"))
    finished_at = F.col("latest.finished_at")
    updated_at = F.col("latest.data_updated_at")
    return daily.select(
        *("source_name", "run_date", "runs"),
        *("latest.job_run_id", "latest.job_name", "latest.data_updated_at"),
        (to_epoch_seconds(finished_at) - to_epoch_seconds(updated_at)).alias(
            "age_seconds"
        ),
    )


def get_warehouse_update_time(metadata: DataFrame) -> DataFrame:
    """Return one row with the warehouse update time, using the earliest if there are several."""
    updated_at = parse_offset_time(F.col("value"))
    return metadata.filter(F.col("key") == DATA_DATE_KEY).agg(
        F.min(updated_at).alias("data_updated_at"),
        F.count("*").alias("key_rows"),
        F.count_if(updated_at.isNull()).alias("unreadable_rows"),
    )


def _is_known_job() -> Column:
    return F.upper("job_name").isin(*JOB_NAMES)


def _parse_reported_time(source: Column) -> Column:
    return F.regexp_extract(source["updated_at"], _REPORTED_TIME_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def _validate_source(source: Column) -> Column:
    updated_at = source["updated_at"]
    return (
        F.when(~source["name"].isin(*SOURCE_NAMES).eqNullSafe(True), "bad_name")
        .when(updated_at.isNull(), "defaulted")
        .when(_parse_reported_time(source).isNull(), "bad_time")
        .when(updated_at.endswith("Z") | updated_at.endswith("+00:00"), "ok")
        .otherwise("not_utc")
    )
