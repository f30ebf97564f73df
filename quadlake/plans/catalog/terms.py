"""Parsing for the configured academic terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.functions.text import signed_integer
from quadlake.functions.times import parse_utc_time


def parse_terms(raw_terms: DataFrame) -> DataFrame:
    """Return one typed row per term. Unparseable values become null for validation to reject."""
    parsed = raw_terms.withColumns(_build_parse_expressions()).withColumnRenamed(
        "sis_term_id", "sis_id"
    )
    return parsed.select("term_id", "name", "sis_id", "start_at", "end_at")


def find_parse_failures(raw_terms: DataFrame) -> DataFrame:
    """Return ``term_id``, ``column_name`` and ``value`` for values ``parse_terms`` cannot parse."""
    failures = {
        name: F.when(parsed.isNull(), F.col(name))
        for name, parsed in _build_parse_expressions().items()
    }
    unpivoted = raw_terms.withColumns(failures).unpivot(
        "term_id", list(failures), "column_name", "value"
    )
    return unpivoted.filter(F.col("value").isNotNull())


def _build_parse_expressions() -> dict[str, Column]:
    return {
        "sis_term_id": signed_integer(F.col("sis_term_id"), max_digits=18),
        "start_at": parse_utc_time(F.col("start_at")),
        "end_at": parse_utc_time(F.col("end_at")),
    }
