"""Helpers for Spark session setup, shared scratch storage and concurrent actions."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings never affect results. Adaptive execution picks broadcast joins and handles skew.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for the jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("quadlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or posixpath.normpath(urlsplit(configured_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quadlake-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder, giving Spark accurate size statistics.

    Use this instead of ``materialize`` in loops. A checkpoint retains its size estimate and each
    join multiplies the estimates, so after a dozen iterations that arithmetic dominates planning.
    """
    folder = new_scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_with_metrics(
    action: Callable[[DataFrame], Any], rows: DataFrame, *metrics: Column
) -> tuple[Any, ...]:
    """Run ``action`` on ``rows`` and return its result, then the metrics observed in that pass."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    result = action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in named_metrics.items())
        )
    )
    values = observation.get
    return result, *(values[name] for name in named_metrics)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks don't leave executors idle.

    Results are returned in the order of ``actions``. All actions finish before any error is raised.
    """
    get_shared_folder(spark)
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
    return [future.result() for future in futures]
