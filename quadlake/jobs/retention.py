"""Table retention and maintenance: cascading deletes, truncation and compaction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadlake.functions.times import utc_literal
from quadlake.jobs.loading import replace_all
from quadlake.model import CATALOG_TABLES, TERM, Table
from quadlake.operators.constraints import exclude_referencing_rows
from quadlake.sinks.store import Snapshot, TableStore


def delete_ended_terms(
    store: TableStore, before: datetime, tables: Sequence[Table] = CATALOG_TABLES
) -> Snapshot:
    """Delete terms that ended earlier than ``before``, with their courses, enrollments and usage."""
    return delete_cascading(store, TERM, F.col("end_at") < utc_literal(before), tables)


def delete_cascading(
    store: TableStore, table: Table, condition: Column, tables: Sequence[Table]
) -> Snapshot:
    """Delete the rows of ``table`` that match ``condition``, and their descendants in ``tables``.

    ``tables`` must list parents before children. Rows with a null foreign key and existing orphans
    are kept. All tables are committed atomically, so readers never see a partial cascade.
    """
    txn = store.draft()
    deleted_dfs = {table: txn.read(table).filter(condition)}
    if deleted_dfs[table].isEmpty():
        return txn.publish()
    retained_dfs = {table: txn.read(table).filter(~condition.eqNullSafe(True))}
    parent_tables = {parent for child in tables for parent in child.parents}
    for child in tables:
        df = original_df = txn.read(child)
        for fk in child.foreign_keys:
            if fk.parent in deleted_dfs:
                df = retained_dfs[child] = exclude_referencing_rows(
                    df, fk, deleted_dfs[fk.parent]
                )
        if df is not original_df and child in parent_tables:
            deleted_dfs[child] = original_df.join(df, list(child.key), "left_anti")
    replace_all(txn, retained_dfs)
    return txn.publish()


def clear_tables(store: TableStore, tables: Sequence[Table]) -> Snapshot:
    """Truncate the tables and reset their load progress. Data files are not deleted."""
    txn = store.draft()
    for table in tables:
        txn.clear(table)
        txn.notes.pop(table.name, None)
    return txn.publish()


def compact_tables(store: TableStore, tables: Sequence[Table]) -> Snapshot:
    """Rewrite the non-empty tables to compact the small directories left by appends."""
    txn = store.draft()
    non_empty_tables = (table for table in tables if not txn.is_empty(table))
    replace_all(
        txn, {table: txn.read(table).hint("rebalance") for table in non_empty_tables}
    )
    return txn.publish()
