"""Data source status and freshness reports over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadlake.plans.runs import history
from quadlake.sources.landed import read_landed


def source_status_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that each reported data source has a known name and a UTC timestamp."""
    return history.validate_source_statuses(read_landed(spark, folder, "job_reports"))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each data source's freshness as of its last finished run of each day."""
    runs = history.assign_run_ids(read_landed(spark, folder, "job_reports"))
    return history.compute_daily_freshness(history.build_status_records(runs))


def warehouse_data_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse's last data update time from its metadata table."""
    return history.get_warehouse_update_time(
        read_landed(spark, folder, "warehouse_metadata")
    )
