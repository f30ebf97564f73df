"""Tests for the generic operators, mostly against brute-force results on random data."""

from __future__ import annotations

import random
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from quadlake.model import ACCOUNT, COURSE, TERM, Field, Table
from quadlake.operators import constraints, dedupe, graph, incremental, ordered
from quadlake.operators.combine import skew_join, join_aggregates
from quadlake.operators.hierarchy import Hierarchy
from quadlake.operators.sequences import first_missing
from tests.campus import at, make_df
from tests.compare import sort_rows, collect_sorted_rows


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_deduplication_preserves_all_columns_of_selected_row():
    df = make_df(
        "key int, a int, b int, name string",
        [(1, 1, 9, "x"), (1, 2, 0, "y"), (1, 2, 1, None)],
    )
    assert collect_sorted_rows(dedupe.keep_last(df, ["key"], ["a", "b"])) == [
        (1, 2, 1, None)
    ]
    assert collect_sorted_rows(dedupe.keep_first(df, ["key"], ["a", "b"])) == [
        (1, 1, 9, "x")
    ]


def test_find_duplicate_keys_treats_nulls_as_equal():
    df = make_df("key int, name string", [(1, None), (1, None), (1, "a"), (2, "a")])
    assert collect_sorted_rows(dedupe.find_duplicate_keys(df, ["key"])) == [(1, 3, 2)]


def test_joins_are_null_safe():
    fact_df = make_df("key int, a int", [(1, 10), (None, 20), (3, None)])
    lookup_df = make_df("key int, b int", [(1, 5), (None, 6)])
    assert collect_sorted_rows(skew_join(fact_df, lookup_df, ["key"])) == [
        (None, 20, 6),
        (1, 10, 5),
    ]
    assert collect_sorted_rows(skew_join(fact_df, lookup_df, ["key"], "left_anti")) == [
        (3, None)
    ]
    assert collect_sorted_rows(join_aggregates(fact_df, ["key"], lookup_df)) == [
        (None, 20, 0),
        (1, 10, 5),
        (3, None, 0),
    ]


def test_rows_are_numbered_across_partitions(many_partitions):
    values = random.Random(3).sample(range(-5_000, 5_000), 3_000)
    numbered_df = ordered.with_row_number(
        make_df("v int", zip(values)), [F.desc("v")], "id", first=2**40
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df, "id", "v") == list(
        zip(count(2**40), sorted(values, reverse=True))
    )


def test_running_totals_accumulate_across_partitions(many_partitions):
    amounts = random.Random(4).choices(range(-5, 9), k=500)
    df = make_df("step int, amount bigint", enumerate(amounts))
    totals_df = ordered.with_running_totals(df, ["step"], {"total": "amount"})
    assert collect_sorted_rows(totals_df, "step", "total") == list(
        enumerate(accumulate(amounts))
    )


def test_first_missing_returns_smallest_missing_positive_integer():
    sequences = {
        1: [1, 2, 3],
        2: [2, 3],
        3: [1, 1, 3, 5],
        4: [-1, 0],
        5: [1, 2**31 - 1],
    }
    df = make_df(
        "key int, n int",
        [(key, n) for key, numbers in sequences.items() for n in numbers],
    )
    assert collect_sorted_rows(first_missing(df, ["key"], "n")) == [
        (1, 4),
        (2, 1),
        (3, 2),
        (4, 1),
        (5, 2),
    ]


def follow_links(start, parents: dict) -> list:
    path = [start]
    while (parent := parents[path[-1]]) in parents and parent not in path:
        path.append(parent)
    return path


def test_hierarchy_aggregates_handle_long_paths_cycles_and_unknown_parents():
    rng = random.Random(5)
    parents = {node: rng.choice([None, *range(70)]) for node in range(60)}
    parents |= {100 + node: 100 + (node + 1) % 19 for node in range(19)} | {
        200: 200,
        201: 105,
    }
    members = [(rng.choice(list(parents)), rng.randrange(25)) for _ in range(120)]
    subtrees = {
        root: {node for node in parents if root in follow_links(node, parents)}
        for root in parents
    }
    expected = [
        (
            root,
            len(follow_links(root, parents)),
            len(nodes),
            len({m for n, m in members if n in nodes}),
        )
        for root, nodes in subtrees.items()
    ]

    tree = Hierarchy(make_df("node bigint, parent bigint", parents.items()))
    sizes_df = tree.units.groupBy("unit").count()
    aggregates = (
        tree.sums_above(sizes_df.toDF("unit", "above")),
        tree.sums_below(sizes_df.toDF("unit", "below")),
        tree.distinct_below(
            make_df("node bigint, m int", members).join(tree.units, "node"), "m"
        ),
    )
    assert collect_sorted_rows(
        join_aggregates(tree.units, ["unit"], *aggregates).drop("unit")
    ) == sort_rows(expected)


def test_hierarchy_scales_to_50k_levels_without_materializing_ancestors(spark):
    tree = Hierarchy(spark.range(50_000).selectExpr("id AS node", "id - 1 AS parent"))
    sizes_df = tree.sums_below(tree.units.groupBy("unit").count())
    assert sizes_df.filter("count = 50000 - unit").count() == 50_000


def test_connected_components_of_paths_stars_and_random_edges():
    rng = random.Random(6)
    path = rng.sample(range(1_000, 1_100), 100)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [*zip(path, path[1:]), *((2_500, leaf) for leaf in range(2_000, 3_000))]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted_rows(
        graph.connected_components(make_df("a int, b int", edges))
    ) == sort_rows(expected)


def test_connected_components_handles_long_path_without_plan_growth(spark):
    components_df = graph.connected_components(
        spark.range(10_000).selectExpr("id", "id + 1 AS next")
    )
    assert collect_sorted_rows(components_df.groupBy("component").count()) == [
        (0, 10_000)
    ]


def test_high_water_mark_preserves_microseconds():
    latest = at("03-08 02:30:00.000001")
    df = make_df("time timestamp_ntz", [(latest,), (None,)])
    assert incremental.get_high_water_mark(df, "time", at("04-01")) == latest
    assert incremental.get_high_water_mark(df.limit(0), "time", at("04-01")) == at(
        "04-01"
    )


def test_conform_to_schema_adds_drops_reorders_and_casts_columns():
    df = constraints.conform_to_schema(
        make_df("sis_id int, extra int, account_id int", [(5, 0, 1)]), ACCOUNT
    )
    assert df.dtypes == [(field.name, field.type) for field in ACCOUNT.fields]
    assert collect_sorted_rows(df) == [(1, None, "5")]


def test_violation_reason_lists_every_failed_constraint():
    fields = (
        Field("id", "int"),
        Field("name", "string", required=True, max_length=2),
        Field("term_id", "bigint", parent=TERM),
    )
    table = Table("child", ("id",), fields)
    rows = [(1, "\N{GRINNING FACE}" * 2, 1), (2, "", None), (3, None, 9), (4, "ab ", 1)]
    terms_df = make_df("term_id bigint", [(1,)])
    validated_df = constraints.with_violation_reason(
        make_df(table.schema, rows), table, {TERM: terms_df}
    )
    assert collect_sorted_rows(validated_df, "id", "reason") == [
        (1, None),
        (2, None),
        (3, "name is null; term is missing"),
        (4, "name is longer than 2"),
    ]


def test_int32_bounds_are_inclusive():
    ids = [-(2**31) - 1, -(2**31), 2**31 - 1, 2**31, None]
    df = constraints.conform_to_schema(make_df("course_id bigint", zip(ids)), COURSE)
    assert collect_sorted_rows(constraints.check_int32_ranges(df, COURSE)) == [
        ("course", "account_id", 0, None, None),
        ("course", "course_id", 2, -(2**31) - 1, 2**31),
        ("course", "term_id", 0, None, None),
    ]
