"""Helpers for incrementally loading a batch into a much larger target table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.session import materialize, run_with_metrics


def get_high_water_mark(target: DataFrame, column: str, default: datetime) -> datetime:
    """Return the latest timestamp in ``column`` (microsecond precision), or ``default`` if none."""
    return target.agg(F.max(column)).first()[0] or default


def materialize_with_range_filter(
    batch: DataFrame, column: str
) -> tuple[DataFrame, Column]:
    """Return the materialized batch and a predicate for the min/max range of its ``column``.

    The bounds are literals, so a scan of the target table can skip row groups outside the range.
    """
    batch, low, high = run_with_metrics(
        materialize, batch, F.min(column), F.max(column)
    )
    return batch, F.col(column).between(F.lit(low), F.lit(high))


def filter_new_rows(
    batch: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``batch`` rows whose key is not in ``target``, reading only the target key columns."""
    return batch.join(target.select(*key_cols), list(key_cols), "left_anti")
