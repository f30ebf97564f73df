"""Tests for table commits: atomicity, upserts, and lossless CSV export."""

from __future__ import annotations

import csv
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from quadlake.jobs.loading import insert_ignore
from quadlake.jobs.retention import compact_tables
from quadlake.model import Table, parse_fields
from quadlake.operators.ordered import with_row_number
from quadlake.sinks.export import CsvExport
from quadlake.sinks.manifests import ConcurrentWriteError
from quadlake.sinks.store import StagedBatch
from tests.campus import at, make_df
from tests.compare import sort_rows, collect_sorted_rows

ITEM_TABLE = Table("item", ("key",), parse_fields("key bigint, value string"))
OTHER_TABLE = Table("other", ITEM_TABLE.key, ITEM_TABLE.fields)
PARTITIONED_TABLE = Table("filed", ITEM_TABLE.key, ITEM_TABLE.fields, "key DIV 4")


def items(*rows):
    return make_df(ITEM_TABLE.schema, rows)


def publish(store, *rows):
    txn = store.draft()
    txn.replace(ITEM_TABLE, items(*rows))
    return txn.publish()


def test_missing_table_reads_as_empty_with_schema(store):
    assert store.read(ITEM_TABLE).dtypes == [("key", "bigint"), ("value", "string")]
    assert collect_sorted_rows(store.read(ITEM_TABLE)) == []


def test_changes_become_visible_atomically_on_commit(store):
    old_snapshot = publish(store, (1, "old"))
    txn = store.draft()
    txn.replace(ITEM_TABLE, txn.read(ITEM_TABLE).selectExpr("key + 1 AS key", "value"))
    txn.append(OTHER_TABLE, items((7, "x")))
    txn.notes["progress"] = 1
    assert (store.live().table_names, store.live().notes) == (["item"], {})
    assert collect_sorted_rows(store.read(ITEM_TABLE)) == [(1, "old")]

    txn.publish()
    assert (
        collect_sorted_rows(store.read(ITEM_TABLE)),
        collect_sorted_rows(store.read(OTHER_TABLE)),
    ) == ([(2, "old")], [(7, "x")])
    assert collect_sorted_rows(old_snapshot.read(ITEM_TABLE)) == [(1, "old")]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    values_df = spark.range(5_000, numPartitions=2).selectExpr(
        "format_string('%04d', id) AS value"
    )
    numbered_df = with_row_number(
        values_df.mapInArrow(fail_first_attempt, values_df.schema),
        ["value"],
        "key",
        first=0,
    )
    txn = store.draft()
    assert (
        txn.append(
            ITEM_TABLE, numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema)
        )
        == 5_000
    )
    assert collect_sorted_rows(txn.read(ITEM_TABLE)) == [
        (key, f"{key:04d}") for key in range(5_000)
    ]


def test_concurrent_write_fails_the_later_commit(store):
    stale_txn = store.draft()
    stale_txn.replace(ITEM_TABLE, items((1, "slower")))
    publish(store, (1, "faster"))
    with pytest.raises(ConcurrentWriteError):
        stale_txn.publish()
    assert collect_sorted_rows(store.read(ITEM_TABLE)) == [(1, "faster")]


def test_read_raises_on_missing_data_directory(store):
    publish(store, (1, "a"))
    (manifest,) = Path(store.root, "_releases").glob("*.json")
    # Simulate corruption: a newer manifest references a directory that doesn't exist.
    manifest.with_name("000000000002.json").write_text(
        manifest.read_text().replace("item/", "no/")
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store.read(ITEM_TABLE)


def test_append_rejects_schema_mismatch(store):
    publish(store, (1, "a"))
    extended_table = ITEM_TABLE.extended("more int")
    with pytest.raises(ValueError, match="migrate"):
        store.draft().append(
            extended_table, make_df(extended_table.schema, [(2, "b", 3)])
        )


def test_insert_ignore_preserves_existing_rows(store):
    publish(store, (1, "stored"))
    for expected in ((1, 1), (0, 2)):
        txn = store.draft()
        assert (
            insert_ignore(txn, ITEM_TABLE, items((1, "changed"), (2, "new")))
            == expected
        )
        assert txn.publish().number == 2
    assert collect_sorted_rows(store.read(ITEM_TABLE)) == [(1, "stored"), (2, "new")]


@pytest.mark.parametrize(
    "table", [ITEM_TABLE, PARTITIONED_TABLE], ids=["whole", "partitioned"]
)
def test_upsert_keeps_latest_value_per_key_in_table_and_parquet_reads(
    spark, store, table
):
    rng = random.Random(7)
    expected = {}
    txn = store.draft()
    for step in range(20 if table.partitioning else 3):
        batch = {key: f"{step}" for key in rng.sample([None, *range(12)], 3)}
        expected |= batch
        txn.upsert(table, StagedBatch.of(items(*batch.items()), table))
        if step < 6 or step == 19:
            parquet_df = spark.read.parquet(*txn.folders(table.name))
            assert (
                collect_sorted_rows(txn.read(table))
                == collect_sorted_rows(parquet_df)
                == sort_rows(expected.items())
            )
    assert txn.row_count(table) == len(expected)
    assert len(txn.folders(table.name)) < 5


def test_upsert_rewrites_only_affected_partitions(store):
    txn = store.draft()
    txn.replace(PARTITIONED_TABLE, items(*((key, "old") for key in range(12))))
    original_dirs = set(txn.folders(PARTITIONED_TABLE.name))
    txn.upsert(PARTITIONED_TABLE, StagedBatch.of(items((5, "new")), PARTITIONED_TABLE))
    changed_dirs = original_dirs ^ set(txn.folders(PARTITIONED_TABLE.name))
    assert [Path(directory).name for directory in changed_dirs] == ["partition=1"] * 2


def test_compaction_merges_appended_directories(store):
    txn = store.draft()
    for key in range(35):
        txn.append(ITEM_TABLE, items((key, "x")))
    txn.publish()
    snapshot = compact_tables(store, [ITEM_TABLE, OTHER_TABLE])
    assert collect_sorted_rows(snapshot.read(ITEM_TABLE)) == [
        (key, "x") for key in range(35)
    ]
    assert (snapshot.table_names, len(snapshot.folders(ITEM_TABLE.name))) == (
        ["item"],
        1,
    )


def test_csv_round_trip_is_lossless(store):
    schema_ddl = "id bigint, a string, b string, time timestamp_ntz, day date"
    table = Table("mixed", (), parse_fields(schema_ddl))
    rng = random.Random(8)
    special_tokens = [
        *",\"'\\ \t\n\r#\0\ufeff\u2028",
        "\r\n",
        "null",
        "\\N",
        "\N{GRINNING FACE}",
    ]
    texts = [
        None,
        "",
        *special_tokens,
        *("".join(rng.choices(special_tokens, k=4)) for _ in range(1_500)),
    ]
    timestamps = [
        None,
        at("03-08 02:30:00.000001"),
        datetime(1, 1, 1),
        datetime(9999, 12, 31),
    ]
    rows = [(None,) * 5] + [
        (
            2**63 - 1 - n,
            text,
            texts[-n],
            timestamps[n % 4],
            [None, date(1500, 1, 1)][n % 2],
        )
        for n, text in enumerate(texts)
    ]
    export = CsvExport.of(store).write({table: make_df(schema_ddl, rows)})
    assert collect_sorted_rows(export.read(table)) == sort_rows(rows)


def test_export_overwrites_previous_output_with_standard_csv(store):
    CsvExport.of(store).write({ITEM_TABLE: items((1, "old"))}).write(
        {ITEM_TABLE: items((2, 'a,"b"\n'))}
    )
    (csv_path,) = Path(store.root, "csv", ITEM_TABLE.name).rglob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [["key", "value"], ["2", 'a,"b"\n']]
