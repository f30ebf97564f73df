"""Tests for the URL rule range join against a brute-force match of every rule on every URL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quadlake.llm.url_rules import apply_url_rules, create_rule_table
from tests.campus import make_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "a/",
    "://",
    "x://A?q=/",
    "x://a#/",
    "x://a:80/",
    "?u=x://a/\n/",
    "x://É.a/",
]


def pages(rows):
    return with_conflicting_columns(make_df("page_id bigint, url string", rows))


@pytest.mark.parametrize("ranges", ["1", "13"])
def test_applies_longest_matching_rule_across_range_partitions(
    spark, configure, ranges
):
    configure({"spark.sql.shuffle.partitions": ranges})
    rng = random.Random(3)

    def generate_host_and_path(num_labels: int, num_segments: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "a-b", "ab", "é", ""], k=num_labels))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=num_segments))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(n % 3 + 1, n % 4))
        for n in range(90)
    ]
    urls = [
        "http://" + "".join(generate_host_and_path(n % 4 + 1, n % 5))
        for n in range(1_500)
    ]
    rows = [
        *enumerate([*urls, *EDGE_CASE_URLS, "x://a/" + "y" * 100_000]),
        (0, urls[0]),
        (None, urls[1]),
    ]
    invalid_rules = [(None, "a", "/"), ("block", None, "/")]
    result_df = apply_url_rules(
        pages(rows), create_rule_table(spark, rules + invalid_rules)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (page_id, *plain.classify_url(url, rules)) for page_id, url in rows
    )


def test_skewed_host_is_distributed_across_range_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "6"})
    skewed_df = pages(
        [(page_id, "http://www.example.com/") for page_id in range(6_000)]
    )
    result_df = apply_url_rules(
        skewed_df, create_rule_table(spark, [("allow", "COM", None)]), default="block"
    )
    partition_counts = collect_sorted_rows(
        result_df.groupBy(F.spark_partition_id(), "rule").count(), "rule", "count"
    )
    assert {rule for rule, _ in partition_counts} == {"com"} and max(partition_counts)[
        1
    ] < 2_000


def test_applies_default_when_rules_are_empty(spark):
    result_df = apply_url_rules(
        pages([(1, "x://a/b")]), create_rule_table(spark, []), default="block"
    )
    assert collect_sorted_rows(result_df) == [(1, "a", "/b", None, "block")]
