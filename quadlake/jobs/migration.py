"""Migrate stored tables to the current schema."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.functions.times import parse_utc_time
from quadlake.model import COURSE, Table
from quadlake.operators.constraints import conform_to_schema
from quadlake.operators.dedupe import keep_last
from quadlake.operators.incremental import filter_new_rows
from quadlake.sinks.store import TableStore

logger = logging.getLogger(__name__)

Migration = Callable[[DataFrame], DataFrame]

# Snapshot metadata key that lists the migrations applied to each table.
APPLIED_MIGRATIONS_KEY = "applied_changes"

# The course table plus an origin column that distinguishes archived rows from stored ones.
MERGED_COURSE = COURSE.extended("origin string")

# Migrations from the archived course schema to the current one, oldest first.
COURSE_MIGRATIONS: dict[str, Migration] = {
    "key_by_course_id": lambda df: keep_last(df, COURSE.key, ["warehouse_id"]),
    "drop_warehouse_id": lambda df: df.drop("warehouse_id"),
    "add_published_at": lambda df: df.withColumn("published_at", F.lit(None)),
    "parse_created_at": lambda df: df.withColumn(
        "created_at", parse_utc_time(df.created_at)
    ),
    "add_term_id": lambda df: df.withColumn("term_id", F.lit(None)),
    "sis_id_as_text": lambda df: df.withColumn("sis_id", df.sis_id.cast("string")),
}


def prepare_tables(store: TableStore, tables: Iterable[Table]) -> None:
    """Create missing tables and rewrite those whose stored schema differs from the current one.

    A rewrite adds, drops, reorders and casts columns, and fails if a value cannot be cast.
    """
    txn = store.draft()
    for table in tables:
        stored_schema = txn.schema_of(table)
        if stored_schema is None:
            txn.clear(table)
        elif stored_schema != table.schema:
            logger.info(
                "Migrating %s from (%s) to (%s)",
                table.name,
                stored_schema,
                table.schema,
            )
            txn.replace(table, conform_to_schema(txn.read(table), table))
    txn.publish()


def apply_migrations(
    store: TableStore,
    table: Table,
    initial_df: DataFrame,
    migrations: Mapping[str, Migration],
) -> list[str]:
    """Apply the pending ``migrations`` and return their names.

    The input is ``initial_df``, or the stored table if any migration was already applied. The result
    is written in one pass and committed with the migration history, so a rerun skips them.
    """
    txn = store.draft()
    applied = txn.notes.setdefault(APPLIED_MIGRATIONS_KEY, {}).setdefault(
        table.name, []
    )
    pending = [name for name in migrations if name not in applied]
    if pending:
        df = txn.read(table) if applied else initial_df
        for name in pending:
            df = migrations[name](df)
        txn.replace(table, df)
        applied.extend(pending)
        txn.publish()
    return pending


def merge_archived_courses(
    archived: DataFrame, stored: DataFrame, store: TableStore
) -> list[str]:
    """Add missing courses to the course table, first from ``stored``, then from ``archived``.

    Live courses are left unchanged, so rows that reference them are not orphaned.
    """
    live_df = store.read(COURSE).select(COURSE.columns)
    stored = live_df.union(
        filter_new_rows(stored.select(COURSE.columns), live_df, COURSE.key)
    )
    migrations = {
        **COURSE_MIGRATIONS,
        "merge_stored_courses": partial(_union_stored_and_archived, stored),
    }
    return apply_migrations(store, MERGED_COURSE, archived, migrations)


def _union_stored_and_archived(stored: DataFrame, archived: DataFrame) -> DataFrame:
    legacy_df = filter_new_rows(archived, stored, COURSE.key).withColumn(
        "origin", F.lit("legacy")
    )
    return (
        stored.select(COURSE.columns)
        .withColumn("origin", F.lit("stored"))
        .unionByName(legacy_df)
    )
