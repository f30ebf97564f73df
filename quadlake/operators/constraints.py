"""Table constraint checks: row-level validation and data quality reports."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.model import Field, Table
from quadlake.operators.combine import skew_join, union_all

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1
_REASON_SEPARATOR = "; "


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Reorder and cast ``df`` to the table's schema, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_cols else 'NULL'} AS {field.type}) {field.name}"
            for field in table.fields
        )
    )


def with_violation_reason(
    df: DataFrame, table: Table, parent_dfs: Mapping[Table, DataFrame] | None = None
) -> DataFrame:
    """Add a ``reason`` column listing every constraint a row violates, or null for a valid row.

    Nulls and lengths are always checked. Foreign keys are checked for the tables in ``parent_dfs``.
    """
    input_cols = df.columns
    violations = []
    for field in table.fields:
        if field.required:
            violations.append(F.when(F.isnull(field.name), f"{field.name} is null"))
        if field.max_length is not None:
            too_long = F.length(field.name) > field.max_length
            violations.append(
                F.when(too_long, f"{field.name} is longer than {field.max_length}")
            )
        if parent_dfs and field.parent in parent_dfs:
            match_col = f"_has_{field.parent.name}"
            keys_df = _select_parent_keys(parent_dfs[field.parent], field).withColumn(
                match_col, F.lit(True)
            )
            df = skew_join(df, keys_df, [field.name], "left")
            is_orphan = F.isnotnull(field.name) & F.isnull(match_col)
            violations.append(F.when(is_orphan, f"{field.parent.name} is missing"))
    reason = F.nullif(F.concat_ws(_REASON_SEPARATOR, *violations), F.lit(""))
    return df.select(*input_cols, reason.alias("reason"))


def to_violation_records(checked_df: DataFrame, table: Table) -> DataFrame:
    """Convert the rows with a non-null ``reason`` to the violation table schema."""
    record = F.struct(*(name for name in checked_df.columns if name != "reason"))
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return checked_df.filter(F.col("reason").isNotNull()).select(
        F.lit(table.name).alias("table_name"),
        "reason",
        F.to_json(record, options).alias("record"),
    )


def count_violations(violations_df: DataFrame) -> DataFrame:
    """Count violating rows per table and constraint, and how many violate only that constraint."""
    reasons = F.split("reason", _REASON_SEPARATOR)
    exploded_df = violations_df.select(
        "table_name",
        F.explode(reasons).alias("reason"),
        (F.size(reasons) == 1).alias("is_sole"),
    )
    return exploded_df.groupBy("table_name", "reason").agg(
        F.count("*").alias("row_count"), F.count_if("is_sole").alias("sole_reason")
    )


def count_required_nulls(df: DataFrame, table: Table) -> DataFrame:
    """Count the nulls in each required column and flag columns that are entirely null."""

    def build_metrics(field: Field) -> list[Column]:
        return [
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
            (F.count(field.name) == 0).alias("all_null"),
        ]

    return _aggregate_per_column(
        df, table, (f for f in table.fields if f.required), build_metrics
    )


def check_string_lengths(df: DataFrame, table: Table) -> DataFrame:
    """Report the over-limit row count and maximum length for each length-limited column."""

    def build_metrics(field: Field) -> list[Column]:
        return [
            F.lit(field.max_length).alias("length_limit"),
            F.count_if(F.length(field.name) > field.max_length).alias("too_long"),
            F.max(F.length(field.name)).alias("max_length"),
        ]

    return _aggregate_per_column(
        df, table, (f for f in table.fields if f.max_length), build_metrics
    )


def check_int32_ranges(df: DataFrame, table: Table) -> DataFrame:
    """Report the out-of-range row count and the min and max values for each int32 column."""

    def build_metrics(field: Field) -> list[Column]:
        return [
            F.count_if(~F.col(field.name).between(_INT32_MIN, _INT32_MAX)).alias(
                "out_of_range"
            ),
            F.min(field.name).alias("min_value"),
            F.max(field.name).alias("max_value"),
        ]

    return _aggregate_per_column(
        df, table, (f for f in table.fields if f.int32), build_metrics
    )


def find_unique_violations(df: DataFrame, table: Table) -> DataFrame:
    """Find the rows with a duplicate value in a unique column. Nulls are ignored."""
    (id_col,) = table.key
    unique_cols = [field.name for field in table.fields if field.unique]
    unpivoted_df = df.unpivot(
        F.col(id_col).alias("row_id"), unique_cols, "column_name", "value"
    ).dropna()
    duplicates_df = (
        unpivoted_df.groupBy("column_name", "value")
        .agg(F.count("*").alias("sharing_rows"), F.min("row_id").alias("first_row_id"))
        .filter(F.col("sharing_rows") > 1)
    )
    return skew_join(unpivoted_df, duplicates_df, ["column_name", "value"]).select(
        F.lit(table.name).alias("table_name"),
        *("column_name", "row_id", "value", "sharing_rows", "first_row_id"),
    )


def find_missing_parents(
    df: DataFrame, table: Table, parent_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Find the parent rows referenced by ``df`` that are absent or lack a required value.

    A single pass counts the rows per parent for all foreign keys, and only the counts are joined.
    """
    fk_cols = [
        F.col(field.name).alias(field.parent.name) for field in table.foreign_keys
    ]
    references_df = df.unpivot([], fk_cols, "parent", "parent_id").dropna()
    parent_status_df = union_all(
        _check_parent_completeness(parent_dfs[parent], parent)
        for parent in table.parents
    )
    return (
        references_df.groupBy("parent", "parent_id")
        .count()
        .join(parent_status_df, ["parent", "parent_id"], "left")
        .filter(~F.col("complete").eqNullSafe(True))
        .select(
            F.concat_ws("_", F.lit(table.name), "parent").alias("relation"),
            "parent_id",
            F.when(F.isnull("complete"), "absent")
            .otherwise("incomplete")
            .alias("reason"),
            F.col("count").alias("orphan_rows"),
        )
    )


def exclude_referencing_rows(
    df: DataFrame, field: Field, parent_df: DataFrame
) -> DataFrame:
    """Return the rows whose foreign key ``field`` is null or has no match in ``parent_df``."""
    return skew_join(
        df, _select_parent_keys(parent_df, field), [field.name], "left_anti"
    )


def _check_parent_completeness(df: DataFrame, table: Table) -> DataFrame:
    not_null_checks = [
        F.isnotnull(field.name) for field in table.fields if field.required
    ]
    return df.select(
        F.lit(table.name).alias("parent"),
        F.col(*table.key).alias("parent_id"),
        reduce(operator.and_, not_null_checks, F.lit(True)).alias("complete"),
    )


def _select_parent_keys(parent_df: DataFrame, field: Field) -> DataFrame:
    return parent_df.select(F.col(*field.parent.key).alias(field.name))


def _aggregate_per_column(
    df: DataFrame,
    table: Table,
    fields: Iterable[Field],
    build_metrics: Callable[[Field], list[Column]],
) -> DataFrame:
    """Compute one row of metrics per field in a single pass, even if ``df`` is empty."""
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), *build_metrics(f)) for f in fields
    ]
    return df.agg(F.array(*structs).alias("lines")).select(
        F.lit(table.name).alias("table_name"), F.inline("lines")
    )
