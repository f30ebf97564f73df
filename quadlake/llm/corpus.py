"""Spark helpers shared by the operators: table reads, document deduplication and scratch space."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.session import run_with_metrics, scratch_table

# Broadcast threshold, assuming narrow rows. Larger inputs use a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000

Batches = Iterator[pa.RecordBatch]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents with each other.

    Rows with a null ``doc_id`` are dropped because results cannot reference them. Among rows that
    share an id, the one whose text sorts last is kept. Uniqueness is checked on the ids first, to
    avoid shuffling text when there are no duplicates.
    """
    documents = documents.filter(F.col("doc_id").isNotNull())
    if documents.groupBy("doc_id").count().agg(F.max("count")).first()[0] in (None, 1):
        return documents
    row = F.struct(*map(named, documents.columns))
    selected_row = F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    return documents.groupBy("doc_id").agg(selected_row).select("row.*")


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's location on the driver to the Python workers' ``PYTHONPATH``.

    This lets a checkout run locally without installation. On a cluster, the library must be
    installed or passed with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    existing_paths = filter(None, environment.get("PYTHONPATH", "").split(os.pathsep))
    library_root = str(Path(__file__).resolve().parents[2])
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, library_root])
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with this library importable, releasing unused worker memory afterwards."""

    def apply_with_cleanup(batches: Batches) -> Batches:
        yield from func(batches)
        _release_unused_memory()

    add_library_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(apply_with_cleanup, schema)


def broadcast_if_few(
    rows: DataFrame, count: int, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to ``rows`` if the measured ``count`` is at most ``limit``."""
    return F.broadcast(rows) if count <= limit else rows


def join_texts(
    rows: DataFrame, texts: DataFrame, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join ``rows`` to ``texts`` on ``doc_id``, which must be unique in ``rows``.

    With at most ``limit`` rows, a broadcast semi join filters ``texts`` first so that only matching
    texts are shuffled.
    """
    rows, count = run_with_metrics(scratch_table, rows, F.count("*"))
    trigger_spark_cleanup(rows.sparkSession)
    if count <= limit:
        texts = texts.join(F.broadcast(rows.select("doc_id")), "doc_id", "left_semi")
    return texts.join(rows.hint("shuffle_hash"), "doc_id")


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 128-bit hash of the given columns, which must not contain nulls."""
    return F.struct(
        F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files and checkpoints that no DataFrame references.

    Spark's ContextCleaner relies on garbage collection, which may not run for half an hour.
    Without this, a multi-step job retains the disk space of every step. Memory used by completed
    steps is also returned to the operating system.
    """
    # Spark's listeners keep a reference to the last query, so run an empty one to release it.
    spark.range(0).collect()
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    _trim_native_heap(spark)
    _release_unused_memory()


def _trim_native_heap(spark: SparkSession) -> None:
    """Run the JVM diagnostic command ``System.trim_native_heap``, if supported."""
    jvm = spark.sparkContext._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    with suppress(Py4JJavaError):
        next(method for method in methods if method.getName() == "invoke").invoke(
            mbean_server, arguments
        )


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
