"""Write strategies that jobs use within a transaction: overwrite, insert-ignore and upsert."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.model import Table
from quadlake.operators.constraints import to_violation_records, with_violation_reason
from quadlake.operators.incremental import filter_new_rows
from quadlake.session import run_concurrently
from quadlake.sinks.store import StagedBatch, Transaction


class InsertCounts(NamedTuple):
    """Number of keys in a batch that were inserted, and that were ignored as already present."""

    inserted: int
    ignored: int


def replace_all(txn: Transaction, table_dfs: Mapping[Table, DataFrame]) -> None:
    """Overwrite each table with its DataFrame concurrently, without validation."""
    writes = (partial(txn.replace, table, df) for table, df in table_dfs.items())
    run_concurrently(txn.store.spark, *writes)


def replace_with_valid(
    txn: Transaction, table: Table, df: DataFrame, id_column: str | None = None
) -> DataFrame:
    """Overwrite the table with the valid rows of ``df``; return the rest as violation records.

    Foreign keys are checked within the transaction, so parent tables must be loaded first, and
    rejections cascade to dependent rows. If given, ``id_column`` is filled with unique ids in
    the write tasks; no shuffle follows, so a task retry cannot produce duplicate ids.
    """
    checked_df = with_violation_reason(
        df, table, {parent: txn.read(parent) for parent in table.parents}
    )
    if id_column:
        checked_df = checked_df.withColumn(
            id_column, F.monotonically_increasing_id() + 1
        )
    return to_violation_records(txn.replace_unless(table, checked_df, "reason"), table)


def insert_ignore(txn: Transaction, table: Table, df: DataFrame) -> InsertCounts:
    """Append the rows whose key is not in the table yet. ``df`` must have one row per key."""
    batch = StagedBatch.of(df, table)
    new_df = filter_new_rows(batch.rows, txn.read_matching(table, batch), table.key)
    num_inserted = txn.append(table, new_df)
    return InsertCounts(num_inserted, batch.count - num_inserted)


def upsert_totals(
    txn: Transaction, table: Table, df: DataFrame, agg_exprs: Sequence[Column]
) -> StagedBatch:
    """Upsert the totals in ``df``, combining them with existing rows by key using ``agg_exprs``."""
    batch = StagedBatch.of(df, table)
    combined_df = batch.rows.unionByName(txn.read_matching(table, batch))
    txn.upsert(table, batch, combined_df.groupBy(*table.key).agg(*agg_exprs))
    return batch
