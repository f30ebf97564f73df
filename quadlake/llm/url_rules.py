"""Allow and block rules for URLs, applied as a sort-merge range join.

Reversing its labels turns ``www.example.com`` into the sort key ``com.example.www.``, so a host and
its subdomains form the interval of keys with that prefix. These intervals are either nested or
disjoint. Rules and URLs are therefore sorted together and scanned once, with a stack of the hosts
whose intervals are open. Neither side is broadcast, and a task holds only the rules on the stack.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadlake.llm.corpus import Batches, ascii_lower, map_batches, sanitize_text

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 50
_MAX_BOUNDARY_LENGTH = 300


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    rows = [dict(zip(("verdict", "host", "path"), rule, strict=True)) for rule in rules]
    schema = pa.schema(
        {"verdict": pa.string(), "host": pa.string(), "path": pa.string()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` per page.

    The host is the lowercased part of ``url`` after the first ``://``, and the path runs from there
    to the query or fragment; both are empty for a null URL or one without ``://``. A rule
    (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a prefix of
    the page's path. The longest rule takes precedence; ties go to the longer host, then to
    ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each input page produces one row, regardless of URL length, duplicates or null ids. Rules with
    a null host or verdict are ignored, and a rule without a path matches every path.
    """
    url = sanitize_text("url")
    urls_df = pages.select(
        F.col("page_id").cast("bigint"),
        ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    # Salt the key so range boundaries can fall within a host, spreading large hosts across tasks.
    salt = F.hex(F.pmod(F.xxhash64("page_id", "path"), F.lit(1 << 32)))
    urls_df = urls_df.withColumn(
        "key", F.concat(_reverse_host(F.col("host")), F.lit("./"), salt)
    )
    boundaries = _sample_range_boundaries(urls_df)

    reversed_host = _reverse_host(F.col("host"))
    start_key = F.concat(reversed_host, F.lit("."))
    end_key = F.concat(reversed_host, F.lit("/"))
    intervals_df = (
        rules.filter(F.col("host").isNotNull() & F.col("verdict").isNotNull())
        .select(
            ascii_lower(sanitize_text("host")).alias("host"),
            sanitize_text("path"),
            "verdict",
        )
        .withColumn("key", start_key)
        .withColumn(
            "range",
            F.explode(
                F.sequence(
                    _find_range_index(start_key, boundaries),
                    _find_range_index(end_key, boundaries),
                )
            ),
        )
    )
    merged_df = urls_df.withColumn(
        "range", _find_range_index(F.col("key"), boundaries)
    ).unionByName(intervals_df, allowMissingColumns=True)
    sorted_df = merged_df.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("key")
    schema = "page_id bigint, host string, path string, rule string, verdict string"
    result_df = map_batches(sorted_df.drop("range"), _match_sorted_urls, schema)
    return result_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _reverse_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _sample_range_boundaries(urls_df: DataFrame) -> list[str]:
    """Sample boundary keys that split the URLs into balanced ranges, one per shuffle partition.

    The choice of boundaries does not affect correctness.
    """
    sample_size = _SAMPLES_PER_RANGE * int(
        urls_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = urls_df.sample(min(1.0, sample_size / max(urls_df.count(), 1)), seed=0)
    keys = (
        sample_df.select(F.substring("key", 1, _MAX_BOUNDARY_LENGTH))
        .limit(2 * sample_size)
        .toArrow()
    )
    return sorted(keys[0].to_pylist())[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _find_range_index(key: Column, boundaries: list[str]) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    boundary_array = F.lit(boundaries).cast("array<string>")
    strides = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(boundary_array, index + stride) <= key
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


@dataclass
class _HostRules:
    """The rules for a single host, indexed by path prefix."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = max(verdict, self.verdicts.get(path, verdict))
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield the rules that match ``path`` as tuples that sort by precedence."""
        for prefix in (path[:length] for length in self.path_lengths):
            if prefix in self.verdicts:
                rule = self.host + prefix
                yield len(rule), len(self.host), rule, self.verdicts[prefix]


def _match_sorted_urls(batches: Batches) -> Batches:
    stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    rule for host_rules in stack for rule in host_rules.fitting(path)
                )
                *_, rule, verdict = max(matches, default=(None, None))
                rules.append(rule)
                verdicts.append(verdict)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))
