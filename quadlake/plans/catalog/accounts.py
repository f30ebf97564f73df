"""Accounts: the schools and units that own courses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.operators.dedupe import keep_last
from quadlake.sources.pages import read_pages

PAGE_SCHEMA = "struct<id: bigint, name: string, sis_account_id: string, parent_account_id: bigint>"


def fetched_accounts(log: DataFrame) -> DataFrame:
    """Return the latest record for each fetched account, including its ``parent_id``."""
    records = read_pages(log, "accounts", PAGE_SCHEMA).select(
        "response_id",
        F.col("payload.id").alias("account_id"),
        "payload.name",
        F.col("payload.sis_account_id").alias("sis_id"),
        F.col("payload.parent_account_id").alias("parent_id"),
    )
    valid_records = records.filter(F.col("account_id").isNotNull())
    return keep_last(valid_records, ["account_id"], ["response_id"]).drop("response_id")


def filter_referenced_accounts(courses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the ``accounts`` referenced by at least one row in ``courses``."""
    referenced = accounts.join(
        courses.select("account_id").distinct(), "account_id", "left_semi"
    )
    return referenced.select("account_id", "name", "sis_id")
