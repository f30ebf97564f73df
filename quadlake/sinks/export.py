"""CSV exports for external tools, with each table at a fixed path."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadlake.model import Table
from quadlake.operators.constraints import conform_to_schema
from quadlake.session import run_concurrently
from quadlake.sinks.folders import Folder
from quadlake.sinks.formats import CSV
from quadlake.sinks.store import TableStore


@dataclass(frozen=True)
class CsvExport:
    """A CSV export location where each ``<root>/<table>`` folder holds only the latest export."""

    spark: SparkSession
    root: str

    @classmethod
    def of(cls, store: TableStore) -> CsvExport:
        """Return the CSV export location for ``store``."""
        return cls(store.spark, f"{store.root}/csv")

    def write(self, tables: Mapping[Table, DataFrame]) -> CsvExport:
        """Write all tables to staging folders, then replace their current exports.

        Previous exports are archived under ``_earlier`` so a bad export can be rolled back.
        """
        run_id = uuid.uuid4().hex[:12]
        root = Folder(self.spark, self.root)
        writes = (
            partial(
                CSV.write,
                conform_to_schema(df, table),
                f"{self.root}/_new-{run_id}-{table.name}",
            )
            for table, df in tables.items()
        )
        run_concurrently(self.spark, *writes)
        for table in tables:
            if root.names(table.name):
                root.rename(table.name, f"_earlier/{run_id}/{table.name}")
            root.rename(f"_new-{run_id}-{table.name}", table.name)
        return self

    def read(self, table: Table) -> DataFrame:
        """Read an exported table using its declared schema."""
        return CSV.read(self.spark, table.schema, [f"{self.root}/{table.name}"])
