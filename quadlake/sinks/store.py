"""A file-based table store with atomic multi-table commits.

Spark writes every change to a new folder. A small manifest, the *release*, lists the folders that
make up each table, and changes become visible to readers only when the next release is published.
An interrupted run leaves only unreferenced folders, so no cleanup is required, and a job can safely
read the table it is replacing. The store never overwrites or deletes files.

The folders are plain Parquet and contain exactly the table's rows. Incrementally loaded tables have
separate folders per partition, and a batch reads and rewrites only the partitions its keys fall in.

A store supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.model import Table
from quadlake.operators.combine import skew_join
from quadlake.operators.constraints import conform_to_schema
from quadlake.session import run_with_metrics, new_scratch_folder, scratch_table
from quadlake.sinks.folders import Folder
from quadlake.sinks.manifests import ManifestLog

# Name of the partition column in partitioned tables.
PARTITION = "partition"


class StagedBatch(NamedTuple):
    """A batch staged in scratch storage, with its row count and target partitions."""

    rows: DataFrame
    count: int
    partitions: frozenset[str]

    @classmethod
    def of(cls, df: DataFrame, table: Table) -> StagedBatch:
        """Materialize ``df`` so Spark knows its size and can broadcast small batches."""
        partition_set = F.collect_set(_partition_expression(table))
        df, count, partitions = run_with_metrics(
            scratch_table, df, F.count("*"), partition_set
        )
        return cls(df, count, frozenset(partitions))


class TableStore:
    """A store of versioned tables under ``root``.

    ``on_write`` is called with each table's name after its files are written, before the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_write: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.on_write = on_write
        self.manifests = ManifestLog(spark, f"{self.root}/_releases")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the cluster's shared scratch storage."""
        return cls(spark, new_scratch_folder(spark, "tables"))

    def live(self) -> Snapshot:
        """Return the latest committed snapshot, which is unaffected by later commits."""
        return Snapshot(self, self._latest_manifest())

    def read(self, table: Table) -> DataFrame:
        """Read a committed table. Use one ``live()`` snapshot for consistent multi-table reads."""
        return self.live().read(table)

    def draft(self) -> Transaction:
        """Begin a transaction from the latest committed snapshot."""
        return Transaction(self, self._latest_manifest())

    def _latest_manifest(self) -> dict:
        return self.manifests.latest() or {"release": 0, "tables": {}, "notes": {}}


class Snapshot:
    """A consistent point-in-time view of all tables.

    ``notes`` holds small JSON metadata values committed with the data, such as load watermarks.
    """

    def __init__(self, store: TableStore, manifest: dict):
        self.store = store
        self.number: int = manifest["release"]
        self.notes: dict = manifest["notes"]
        self._tables: dict = manifest["tables"]

    @property
    def table_names(self) -> list[str]:
        """The sorted names of the tables in this snapshot."""
        return sorted(self._tables)

    def schema_of(self, table: Table) -> str | None:
        """Return the schema the table was written with, or None if the table doesn't exist."""
        return (
            self._tables[table.name]["schema"] if table.name in self._tables else None
        )

    def folders(self, table_name: str) -> list[str]:
        """Return the Parquet folders containing exactly the table's rows, for external readers."""
        return self._paths(self._tables[table_name]["parts"])

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to ``partitions``. A missing table reads as empty."""
        entry = self._entry(table)
        parts = [
            p
            for p in entry["parts"]
            if partitions is None or _may_contain_partitions(p, partitions)
        ]
        return self._scan(entry["schema"], parts)

    def read_with_partition(self, table: Table) -> DataFrame:
        """Read a partitioned table with its ``partition`` column to allow partition pruning."""
        entry = self._entry(table)
        base_path = f"{self.store.root}/{table.name}"
        df = self._scan(
            f"{entry['schema']}, {PARTITION} string", entry["parts"], basePath=base_path
        )
        return df.drop("write")

    def read_matching(
        self, table: Table, batch: StagedBatch, join_keys: Collection[str] = ()
    ) -> DataFrame:
        """Read existing rows that match ``batch`` on ``join_keys`` (default: the table's key)."""
        join_keys = list(join_keys or table.key)
        existing = self.read(table, batch.partitions)
        return skew_join(existing, batch.rows.select(join_keys), join_keys, "left_semi")

    def is_empty(self, table: Table) -> bool:
        """Return whether the table is empty or doesn't exist."""
        return all(part["rows"] == 0 for part in self._entry(table)["parts"])

    def row_count(self, table: Table) -> int:
        """Return the row count from the manifest, or from a scan if the table is partitioned."""
        counts = [part["rows"] for part in self._entry(table)["parts"]]
        return self.read(table).count() if None in counts else sum(counts)

    def _entry(self, table: Table) -> dict:
        return self._tables.get(table.name) or _build_manifest_entry(table, [])

    def _scan(self, schema: str, parts: list[dict], **options: str) -> DataFrame:
        spark = self.store.spark
        if not parts:
            return spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        return spark.read.schema(schema).options(**options).parquet(*self._paths(parts))

    def _paths(self, parts: list[dict]) -> list[str]:
        return [f"{self.store.root}/{part['folder']}" for part in parts]


class Transaction(Snapshot):
    """Pending changes for the next release, visible only to this transaction until ``publish``.

    Different tables may be written from different threads.
    """

    def __init__(self, store: TableStore, manifest: dict):
        super().__init__(store, copy.deepcopy(manifest))
        self._published = manifest

    def clear(self, table: Table) -> None:
        """Create or truncate the table, using its current schema."""
        self._tables[table.name] = _build_manifest_entry(table, [])

    def replace(self, table: Table, df: DataFrame) -> int:
        """Replace the table's contents with ``df`` and return the number of rows written."""
        parts, rows_written = self._write(table, _cluster_by_partition(df, table))
        self._tables[table.name] = _build_manifest_entry(table, parts)
        return rows_written

    def replace_unless(self, table: Table, df: DataFrame, error_col: str) -> DataFrame:
        """Replace the table with the rows where ``error_col`` is null and return the rejected rows.

        Both sets are written in one pass, so the table's files also contain that all-null column.
        """
        folder = self._new_folder(table)
        is_valid = F.isnull(error_col)
        df = conform_to_schema(df, table.extended(f"{error_col} string")).withColumn(
            "good", is_valid
        )
        valid_count = self._save(table, df, folder, ["good"], F.count_if("good"))
        parts = (
            [{"folder": f"{folder}/good=true", "rows": valid_count}]
            if valid_count
            else []
        )
        self._tables[table.name] = _build_manifest_entry(table, parts)
        all_rows = self.store.spark.read.schema(df.schema).parquet(
            f"{self.store.root}/{folder}"
        )
        return all_rows.filter(~F.col("good")).drop("good")

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` without modifying existing files and return the number of rows written."""
        return self._exchange(table, (), _cluster_by_partition(df, table))

    def upsert(
        self, table: Table, batch: StagedBatch, replacements: DataFrame | None = None
    ) -> None:
        """Delete rows matching the batch's keys and insert ``replacements`` (default: the batch).

        Only the batch's partitions are read and rewritten.
        """
        if batch.count:
            existing = self.read(table, batch.partitions)
            unchanged = skew_join(
                existing, batch.rows.select(*table.key), table.key, "left_anti"
            )
            changed = _cluster_by_partition(
                batch.rows if replacements is None else replacements, table
            )
            self._exchange(table, batch.partitions, unchanged.unionByName(changed))

    def publish(self) -> Snapshot:
        """Commit all changes atomically. No new release is created if nothing changed."""
        manifest = {"release": self.number, "tables": self._tables, "notes": self.notes}
        if manifest != self._published:
            manifest["release"] += 1
            self.store.manifests.add(manifest["release"], manifest)
        return Snapshot(self.store, copy.deepcopy(manifest))

    def _exchange(
        self, table: Table, replaced_partitions: Collection[str], df: DataFrame
    ) -> int:
        entry = self._tables.setdefault(table.name, _build_manifest_entry(table, []))
        if entry["schema"] != table.schema:
            raise ValueError(
                f"Table {table.name} has an older schema; migrate it first"
            )
        new_parts, rows_written = self._write(table, df)
        retained_parts = [
            part
            for part in entry["parts"]
            if not _may_contain_partitions(part, replaced_partitions)
        ]
        entry["parts"] = retained_parts + new_parts if rows_written else retained_parts
        return rows_written

    def _write(self, table: Table, df: DataFrame) -> tuple[list[dict], int]:
        folder = self._new_folder(table)
        if not table.partitioning:
            rows_written = self._save(table, df, folder, [], F.count("*"))
            return [{"folder": folder, "rows": rows_written}], rows_written
        df = df.withColumn(PARTITION, _partition_expression(table))
        rows_written = self._save(table, df, folder, [PARTITION], F.count("*"))
        partition_folders = Folder(
            self.store.spark, f"{self.store.root}/{folder}"
        ).names(f"{PARTITION}=*")
        parts = [
            {
                "folder": f"{folder}/{name}",
                "rows": None,
                PARTITION: name.partition("=")[2],
            }
            for name in partition_folders
        ]
        return parts, rows_written

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/write={self.number + 1:06d}-{uuid.uuid4().hex[:12]}"

    def _save(
        self,
        table: Table,
        df: DataFrame,
        folder: str,
        partition_by: list[str],
        count: Column,
    ) -> int:
        path = f"{self.store.root}/{folder}"
        _, rows_written = run_with_metrics(
            lambda observed: observed.write.parquet(path, partitionBy=partition_by),
            df,
            count,
        )
        if self.store.on_write:
            self.store.on_write(table.name)
        return rows_written


def _partition_expression(table: Table) -> Column:
    return F.coalesce(
        F.expr(table.partitioning or "NULL").cast("string"), F.lit("none")
    )


def _may_contain_partitions(part: dict, partitions: Collection[str]) -> bool:
    """Return whether ``part`` may hold rows of ``partitions``. Unpartitioned folders match any."""
    return part[PARTITION] in partitions if PARTITION in part else bool(partitions)


def _cluster_by_partition(df: DataFrame, table: Table) -> DataFrame:
    """Conform ``df`` to the table schema and rebalance by partition; Spark splits large ones."""
    df = conform_to_schema(df.select(table.columns), table)
    if not table.partitioning:
        return df
    with_partition = df.withColumn(PARTITION, _partition_expression(table))
    return with_partition.hint("rebalance", PARTITION).drop(PARTITION)


def _build_manifest_entry(table: Table, parts: list[dict]) -> dict:
    return {"schema": table.schema, "parts": parts}
