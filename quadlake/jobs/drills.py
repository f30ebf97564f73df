"""Fault injection: crash a job at a chosen point to test read consistency and recovery."""

from __future__ import annotations

from collections.abc import Callable

from quadlake.model import Table
from quadlake.sinks.store import TableStore


class _SimulatedCrash(Exception):
    pass


def run_until_written(
    job: Callable[[TableStore], object], store: TableStore, table: Table
) -> None:
    """Run ``job`` and simulate a crash immediately after it writes files for ``table``."""

    def crash_after_write(table_name: str) -> None:
        if table_name == table.name:
            raise _SimulatedCrash

    try:
        job(TableStore(store.spark, store.root, crash_after_write))
    except _SimulatedCrash:
        return
    raise RuntimeError(f"The job finished without writing table {table.name}")
